"""Aligns the tokens that two tokenizers, A and B, produce for the same texts.

A shared boundary is a byte offset where both tokenizers end a token, and a group is the tokens
between two adjacent shared boundaries. Boundaries are found by divide and conquer: binary search
locates one near the middle of an interval, both halves are processed recursively, and an interval
with no boundary is a group. A link is the pair of tokens that end a group. Link counts over a
corpus give the token id mapping needed to distill a model into another vocabulary.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, try_validate_utf8, when

from logsieve.llm import encoders
from logsieve.llm.arrays import (
    as_binaries,
    as_lists,
    from_binaries,
    parent_indices,
    concat_ranges,
    start_offsets,
)
from logsieve.llm.batches import bounded, map_batches
from logsieve.plans.scratch import stored

_BATCH_BYTES = 2**20
_ALIGNED_SCHEMA = (
    "doc_id long, a_ids binary, a_closes binary, b_ids binary, b_closes binary"
)


@dataclass(frozen=True)
class _Tokens:
    """One tokenizer's flattened `ids`, per-text token `counts` and end-of-group mask `closes`."""

    ids: np.ndarray
    counts: np.ndarray
    closes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, side: str, vocab: pa.Array) -> "_Tokens":
        ids, counts = from_binaries(batch[f"{side}_ids"], _id_dtype(vocab))
        return cls(
            ids.astype(np.int32), counts, from_binaries(batch[f"{side}_closes"], "?")[0]
        )

    def packed(self, side: str, vocab: pa.Array) -> dict:
        return {
            f"{side}_ids": as_binaries(self.ids.astype(_id_dtype(vocab)), self.counts),
            f"{side}_closes": as_binaries(self.closes, self.counts),
        }

    def group_sizes(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self.closes), prepend=-1)


@dataclass(frozen=True)
class Alignment:
    """A materialized table of packed tokens per text, with each tokenizer's id-to-bytes mapping."""

    packed: DataFrame
    a_spellings: pa.Array
    b_spellings: pa.Array

    def groups(self) -> DataFrame:
        """Return one row per group: `doc_id`, a zero-based `group` index, `a_ids` and `b_ids`.

        `start` and the exclusive `end` are UTF-8 byte offsets, not counting the prepended space.
        """
        token_lengths = pc.binary_length(self.a_spellings).to_numpy()

        def list_groups(doc_ids: pa.Array, a: _Tokens, b: _Tokens) -> dict:
            counts = _segment_sums(a.closes, a.counts)
            sizes = _segment_sums(token_lengths[a.ids], a.group_sizes())
            ends = (
                np.cumsum(sizes)
                - np.repeat(start_offsets(_segment_sums(sizes, counts)), counts)
                - 1
            )
            return {
                "doc_id": doc_ids.take(parent_indices(counts)),
                "group": concat_ranges(0, counts),
                "start": np.maximum(ends - sizes, 0),
                "end": ends,
                "a_ids": as_lists(a.ids, a.group_sizes()),
                "b_ids": as_lists(b.ids, b.group_sizes()),
            }

        schema = "doc_id long, group long, start long, end long, a_ids array<int>, b_ids array<int>"
        return self._map(list_groups, schema)

    def link_counts(self) -> DataFrame:
        """Count links per (`a_id`, `b_id`), flagging the most frequent per `b_id` as `is_best`.

        One token of a link is always a suffix of the other, so the result has at most a few rows
        per byte of the two vocabularies, regardless of corpus size.
        """

        def count_links(_: pa.Array, a: _Tokens, b: _Tokens) -> dict:
            pair_counts = pc.value_counts(
                _pack_id_pairs(a.ids[a.closes], b.ids[b.closes])
            )
            pairs = pair_counts.field("values").to_numpy()
            ids = {
                "a_id": (pairs >> 32).astype(np.int32),
                "b_id": pairs.astype(np.int32),
            }
            return {**ids, "count": pair_counts.field("counts")}

        partial_counts = self._map(count_links, "a_id int, b_id int, count long")
        counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("count").alias("count")
        )
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        return counts.withColumn("is_best", col("count") == max_count)

    def summaries(self) -> DataFrame:
        """Return one row per text: `doc_id`, token counts `n_a` and `n_b`, `n_groups`, `n_links`.

        `n_best` is the number of its links that `link_counts` flags as best, and `count_sum` is the
        total corpus count of all its links. `groups` formats the ids as `a1,a2|b1;a3|b2,b3`.
        """
        table = (
            self.link_counts()
            .toArrow()
            .sort_by([("a_id", "ascending"), ("b_id", "ascending")])
        )
        link_keys = _pack_id_pairs(table["a_id"].to_numpy(), table["b_id"].to_numpy())
        counts = table["count"].to_numpy()
        is_best = table["is_best"].to_numpy()

        def summarize(doc_ids: pa.Array, a: _Tokens, b: _Tokens) -> dict:
            links = pa.array(
                _pack_id_pairs(a.ids[a.closes], b.ids[b.closes])
            ).dictionary_encode()
            indices = link_keys.searchsorted(links.dictionary.to_numpy())[
                links.indices.to_numpy()
            ]
            n_groups = _segment_sums(a.closes, a.counts)
            return {
                "doc_id": doc_ids,
                "n_a": a.counts,
                "n_b": b.counts,
                "n_groups": n_groups,
                # Tokens are never empty, so exactly one pair ends at each shared boundary.
                "n_links": n_groups,
                "n_best": _segment_sums(is_best[indices], n_groups),
                "count_sum": _segment_sums(counts[indices], n_groups),
                "groups": _format_groups(a, b),
            }

        long_cols = (
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
        )
        return self._map(
            summarize, "".join(f"{name} long, " for name in long_cols) + "groups string"
        )

    def _map(
        self, func: Callable[[pa.Array, _Tokens, _Tokens], dict], schema: str
    ) -> DataFrame:
        vocabs = {"a": self.a_spellings, "b": self.b_spellings}

        def unpack_and_apply(batch: pa.RecordBatch) -> dict:
            return func(
                batch["doc_id"], *(_Tokens.of(batch, *item) for item in vocabs.items())
            )

        return map_batches(
            self.packed, unpack_and_apply, schema, sized_by=["a_ids", "b_ids"]
        )


def align_tokenizers(
    documents: DataFrame, a_file: str | None = None, b_file: str | None = None
) -> Alignment:
    """Encode each full `text`, with a space prepended, once per tokenizer and align the tokens.

    The files must be local: byte-level `.json` files from the `tokenizers` library or SentencePiece
    models, by default one of each from `$TOKENIZER_DIR`. Special tokens are treated as plain text.

    A text yields no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip
    exactly through both tokenizers. Rows are processed independently, including duplicates and rows
    with a null `doc_id`. Other columns are ignored, and empty input gives empty results. No text is
    shuffled. If a task's longest text exceeds 1 MB, it needs about 100 times that much memory.
    """
    factories = (
        _encoder_factory(encoders.tokenizer_path(a_file, encoders.BYTE_LEVEL_FILE)),
        _encoder_factory(encoders.tokenizer_path(b_file, encoders.SENTENCE_PIECE_FILE)),
    )
    a_vocab, b_vocab = (factory().spellings() for factory in factories)

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = list(zip((factory() for factory in factories), (a_vocab, b_vocab)))
        for batch in bounded(batches, ["text"], _BATCH_BYTES):
            a, b = _align_texts(batch["text"], tokenizers)
            packed = {**a.packed("a", a_vocab), **b.packed("b", b_vocab)}
            yield pa.record_batch({"doc_id": batch["doc_id"], **packed})

    prefixed_text = when(col("text") != "", concat(lit(" "), try_validate_utf8("text")))
    texts = documents.select(col("doc_id").cast("long"), prefixed_text.alias("text"))
    packed = stored(
        texts.mapInArrow(align_partition, _ALIGNED_SCHEMA),
        "alignment",
        compression="zstd",
    )
    return Alignment(packed, a_vocab, b_vocab)


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the A tokens and the B tokens that end at a shared boundary.

    The ends are byte offsets into the concatenated texts, and `a_counts` is the number of A tokens
    per text. The search is vectorized across all intervals at the same recursion depth.
    """
    a_is_boundary = np.zeros(len(a_ends), bool)
    # An interval covers A's tokens from `low` to `high`. Its last token ends at a shared boundary.
    lows = start_offsets(a_counts)[a_counts > 0]
    highs = np.cumsum(a_counts)[a_counts > 0] - 1
    a_is_boundary[highs] = True
    while (splittable := np.flatnonzero(lows < highs)).size:
        lows, highs = lows[splittable], highs[splittable]
        boundaries = _find_boundaries_near_middle(a_ends, b_ends, lows, highs)
        found = np.flatnonzero(boundaries >= 0)
        boundaries = boundaries[found]
        a_is_boundary[boundaries] = True
        lows = np.column_stack([lows[found], boundaries + 1]).ravel()
        highs = np.column_stack([boundaries, highs[found]]).ravel()
    return a_is_boundary, np.isin(b_ends, a_ends[a_is_boundary], kind="table")


def _find_boundaries_near_middle(
    a_ends: np.ndarray, b_ends: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the index of the token nearest each midpoint that ends at a shared boundary, or -1.

    Only tokens before `high` are candidates. The search expands outward from the midpoint, doubling
    the number of candidates on each pass and binary searching for their end offsets in `b_ends`.
    """
    boundaries = np.full(len(lows), -1)
    pending = np.arange(len(lows))
    n_probed = 0
    while len(pending):
        probes = np.arange(n_probed, 2 * n_probed + 1)
        offsets = np.where(probes % 2, -(probes + 1) // 2, probes // 2)
        low = lows[pending, None]
        high = highs[pending, None]
        candidates = np.clip((low + high) // 2 + offsets, low, high - 1)
        ends = a_ends[candidates]
        rows, columns = np.nonzero(b_ends[b_ends.searchsorted(ends)] == ends)
        nearest = np.flatnonzero(np.diff(rows, prepend=-1))
        boundaries[pending[rows[nearest]]] = candidates[rows[nearest], columns[nearest]]
        n_probed += len(probes)
        pending = pending[(boundaries[pending] < 0) & ((high - low).ravel() > n_probed)]
    return boundaries


def _align_texts(
    texts: pa.Array, tokenizers: list[tuple[encoders.Encoder, pa.Array]]
) -> tuple[_Tokens, _Tokens]:
    encoded, is_lossless = [], np.ones(len(texts), bool)
    for encoder, vocab in tokenizers:
        ids, counts = encoder.encode(texts)
        decoded, token_lengths = from_binaries(vocab.take(ids))
        matches = pc.equal(
            as_binaries(decoded, _segment_sums(token_lengths, counts)),
            texts.cast(pa.binary()),
        )
        is_lossless &= matches.fill_null(False).to_numpy(zero_copy_only=False)
        encoded.append((ids, token_lengths, counts))

    def filter_lossless(
        ids: np.ndarray, token_lengths: np.ndarray, counts: np.ndarray
    ) -> tuple:
        token_mask = np.repeat(is_lossless, counts)
        return (
            ids[token_mask],
            np.cumsum(token_lengths[token_mask]),
            counts * is_lossless,
        )

    (a_ids, a_ends, a_counts), (b_ids, b_ends, b_counts) = (
        filter_lossless(*e) for e in encoded
    )
    a_is_boundary, b_is_boundary = find_shared_boundaries(a_ends, b_ends, a_counts)
    return _Tokens(a_ids, a_counts, a_is_boundary), _Tokens(
        b_ids, b_counts, b_is_boundary
    )


def _format_groups(a: _Tokens, b: _Tokens) -> pa.Array:
    """Format each text's groups as a string, using a lookup table of all id-delimiter pairs."""
    delimiters = [",", "|", ";", ""]
    id_strings = pa.array(
        np.arange(max(a.ids.max(initial=0), b.ids.max(initial=0)) + 1)
    ).cast("str")
    lookup = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, delim, "") for delim in delimiters]
    )
    a_delimiters = a.closes * delimiters.index("|")
    b_delimiters = b.closes * delimiters.index(";")
    b_delimiters[np.cumsum(b.counts)[b.counts > 0] - 1] = delimiters.index("")

    sizes = np.column_stack([a.group_sizes(), b.group_sizes()]).ravel()
    from_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    indices = np.empty(len(from_b), np.int32)
    indices[~from_b] = a_delimiters * len(id_strings) + a.ids
    indices[from_b] = b_delimiters * len(id_strings) + b.ids
    formatted, lengths = from_binaries(lookup.take(indices))
    return as_binaries(formatted, _segment_sums(lengths, a.counts + b.counts)).view(
        pa.string()
    )


def _encoder_factory(path: Path) -> Callable[[], encoders.Encoder]:
    if path.suffix == ".json":
        return encoders.ByteLevelEncoder.factory(path, plain=True)
    return encoders.SentencePieceEncoder.factory(path)


def _id_dtype(vocab: pa.Array) -> str:
    return "<u2" if len(vocab) <= 2**16 else "<u4"


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values` with the given `lengths`."""
    sums = np.zeros(len(lengths), np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, start_offsets(lengths)[non_empty], dtype=np.int64
    )
    return sums
