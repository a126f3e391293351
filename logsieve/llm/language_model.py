"""Text likelihood scoring with a hidden Markov language model.

Texts are tokenized on whitespace, ASCII-lowercased, and terminated with an end-of-text token.
The hidden states emit symbols. Frequent tokens have dedicated symbols. Other tokens are bucketed by
shape (a hash of their first and last characters) and split that symbol's probability in proportion
to their add-one smoothed counts. The model therefore covers every word, and its scores are
comparable with those of a unigram model.

The token count table stays distributed. A lexicon of the most frequent tokens is shipped with each
task, and the rest are looked up by a join, which keeps frequent tokens out of every shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from logsieve.llm.arrays import as_binaries, as_lists, from_binaries, start_offsets
from logsieve.llm.batches import map_batches, sum_batches
from logsieve.llm.markov import HiddenMarkov
from logsieve.llm.tables import top_k_by_weight
from logsieve.llm.words import Words, lookup_indices
from logsieve.plans.joins import join_salted
from logsieve.plans.scratch import stored

_END_TOKEN = "\n"
_NUM_SHAPES = 2039
_MIN_OWN_COUNT = 5
# Longer tokens are always looked up by the join, which caps the lexicon's size in bytes.
_MAX_LISTED_BYTES = 64
_SYMBOL_DTYPE = "<u2"


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent tokens by descending count. The first `own` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    own: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in the lexicon."""
        indices = lookup_indices(tokens, self.tokens)
        has_own_symbol = (indices >= 0) & (indices < self.own)
        symbols = np.where(
            has_own_symbol, _NUM_SHAPES + indices, _hash_token_shapes(tokens)
        )
        return symbols.astype(_SYMBOL_DTYPE), np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `masses` holds the sum of add-one token counts for each symbol."""

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    masses: np.ndarray
    states: HiddenMarkov

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row of `documents`, including duplicates. Null text is treated as empty.

        `n_tokens` includes the end token, and `n_known` counts the tokens seen in training. `score`
        is the text's exact log10 probability, and `base_score` is the add-one unigram baseline.
        """
        scored_df = stored(self._score_by_lexicon(documents), "scored-texts")
        misses_df = scored_df.select("row", explode("unlisted").alias("token"))
        rare_token_stats = (
            join_salted(misses_df, self.counts.select("token", "count"), ["token"])
            .groupBy("row")
            .agg(
                count("*").alias("rare"),
                F.sum(log10(col("count") + 1)).alias("rare_log"),
            )
        )
        log_counts = col("listed_log") + coalesce("rare_log", lit(0.0))
        log_total = math.log10(self.total_tokens + self.distinct_tokens + 1)
        return scored_df.join(rare_token_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("listed") + coalesce("rare", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("symbols_log")).alias("score"),
        )

    def _score_by_lexicon(self, documents: DataFrame) -> DataFrame:
        """Compute partial scores from the forward algorithm and the lexicon's token counts."""
        lexicon = self.lexicon
        hmm = self.states
        log_masses = np.log10(self.masses)

        def score_batch(batch: pa.RecordBatch) -> dict:
            tokens = _tokens(batch)
            symbols, counts = lexicon.look_up(tokens.vocabulary)
            num_hits = tokens.sum_per_text(counts > 0).astype(np.int64)
            misses = tokens.vocabulary.take(tokens.ids[(counts == 0)[tokens.ids]])
            log_likelihoods = hmm.log10_likelihoods(symbols[tokens.ids], tokens.lengths)
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.lengths,
                "listed": num_hits,
                "listed_log": tokens.sum_per_text(np.log10(counts + 1)),
                "symbols_log": log_likelihoods
                - tokens.sum_per_text(log_masses[symbols]),
                "unlisted": as_lists(misses, tokens.lengths - num_hits),
            }

        schema = (
            "doc_id long, n_tokens long, listed long, listed_log double, symbols_log double,"
            " unlisted array<string>"
        )
        texts = documents.select(col("doc_id").cast("long"), "text")
        scored_df = map_batches(texts, score_batch, schema)
        return scored_df.withColumn("row", monotonically_increasing_id())


def train_language_model(
    documents: DataFrame,
    states: int = 12,
    iterations: int = 6,
    lexicon_size: int = 500_000,
    own_symbols: int = 4096,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in every `text` and train the HMM on all texts with Baum-Welch.

    Texts are never truncated. Up to `own_symbols` of the most frequent tokens get dedicated
    symbols. Beyond those, `lexicon_size` limits the token counts shipped with each task and does
    not affect scores. Null text is treated as empty, duplicate rows are counted, and other columns
    are ignored. Empty input gives a model with an empty vocabulary and a uniform distribution over
    shapes.
    """
    if not 0 <= own_symbols <= np.iinfo(_SYMBOL_DTYPE).max - _NUM_SHAPES:
        raise ValueError("The symbols must fit 16 bits")
    texts = documents.select("text")
    counts = stored(_count_tokens(texts), "token-counts")
    lexicon = _build_lexicon(counts, max(lexicon_size, own_symbols), own_symbols)
    shape_counts = np.zeros((_NUM_SHAPES, 2), np.int64)
    for shape, *sums in (
        counts.groupBy("shape").agg(F.sum("count"), count("*")).collect()
    ):
        shape_counts[shape] = sums

    # Reserve one pseudocount per shape for unseen tokens.
    masses = (
        np.concatenate([shape_counts.sum(axis=1), lexicon.counts[: lexicon.own]]) + 1
    )
    np.subtract.at(
        masses,
        _hash_token_shapes(lexicon.tokens[: lexicon.own]),
        masses[_NUM_SHAPES:].copy(),
    )
    symbol_probs = masses / masses.sum()

    sequences = stored(_encode_symbols(texts, lexicon), "symbols")
    hmm = HiddenMarkov.around(symbol_probs, states, seed)
    for _ in range(iterations):
        hmm = hmm.reestimated(_expected_counts(sequences, hmm), symbol_probs)
    total_tokens, distinct_tokens = shape_counts.sum(axis=0).tolist()
    return LanguageModel(counts, total_tokens, distinct_tokens, lexicon, masses, hmm)


def _tokens(batch: pa.RecordBatch) -> Words:
    return Words.between_spaces(batch["text"]).ended_by(_END_TOKEN)


def _hash_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's first two bytes and last byte into a shape bucket."""
    data, lengths = from_binaries(tokens)
    first = start_offsets(lengths)
    last = first + lengths - 1
    shape_bytes = data[np.stack([first, np.minimum(first + 1, last), last], axis=1)]
    return (shape_bytes @ np.array([65_599, 257, 1]) % _NUM_SHAPES).astype(np.int32)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = _tokens(batch)
        vocabulary = tokens.vocabulary
        return {
            "token": vocabulary,
            "shape": _hash_token_shapes(vocabulary),
            "count": np.bincount(tokens.ids),
        }

    partial_counts = map_batches(
        texts, count_batch, "token string, shape int, count long"
    )
    return partial_counts.groupBy("token", "shape").agg(F.sum("count").alias("count"))


def _build_lexicon(counts: DataFrame, size: int, own_symbols: int) -> _Lexicon:
    short_tokens = counts.where(octet_length("token") <= _MAX_LISTED_BYTES).select(
        "token", "count"
    )
    top_tokens = top_k_by_weight(short_tokens, "count", size, "token").toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    frequencies = top_tokens["count"].to_numpy()
    num_dedicated = min(own_symbols, int((frequencies >= _MIN_OWN_COUNT).sum()))
    return _Lexicon(top_tokens["token"].combine_chunks(), frequencies, num_dedicated)


def _encode_symbols(texts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    def encode(batch: pa.RecordBatch) -> dict:
        tokens = _tokens(batch)
        symbols, _ = lexicon.look_up(tokens.vocabulary)
        return {"symbols": as_binaries(symbols[tokens.ids], tokens.lengths)}

    # A batch takes one step per token of its longest text, so sort to batch long texts together.
    return map_batches(texts, encode, "symbols binary").sortWithinPartitions(
        length("symbols")
    )


def _expected_counts(sequences: DataFrame, hmm: HiddenMarkov) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        return hmm.expected_counts(*from_binaries(batch["symbols"], _SYMBOL_DTYPE))

    return sum_batches(sequences, count_batch, hmm.size, sized_by=["symbols"])
