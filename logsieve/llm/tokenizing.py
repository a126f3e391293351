"""Tokenizes documents and splits the token ids into pieces that fit a training sequence."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logsieve.llm.arrays import as_binaries, parent_indices, concat_ranges
from logsieve.llm.batches import (
    BATCH_BYTES,
    bounded,
    release_unused,
    with_memory_release,
)
from logsieve.llm.encoders import BYTE_LEVEL_FILE, ByteLevelEncoder, tokenizer_path

# Use smaller batches to leave worker memory for the tokenizer and its word cache.
_BATCH_BYTES = BATCH_BYTES // 2


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    piece_tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize into one row per piece: `doc_id`, `piece` (its index), `start`, `length` and `ids`.

    `eos_token_id` is appended to every document, so a null or empty text yields one token. Only
    documents longer than `piece_tokens` are split, and only the first piece may be shorter than
    that. `ids` holds little-endian uint32 values. Every row is treated as a separate document,
    even if its id is null or duplicated.

    `tokenizer_file` is a local file in the `tokenizers` library's format, and defaults to
    `BYTE_LEVEL_FILE` under `$TOKENIZER_DIR`. Its contents are sent to the executors.
    """
    encoder_factory = ByteLevelEncoder.factory(
        tokenizer_path(tokenizer_file, BYTE_LEVEL_FILE)
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in bounded(batches, ["text"], _BATCH_BYTES):
            ids, doc_lengths = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(doc_lengths), eos_token_id).astype("<u4")
            yield _cut(batch["doc_id"], ids, doc_lengths + 1, piece_tokens)
            release_unused()

    texts = documents.select(col("doc_id").cast("long"), "text")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(with_memory_release(tokenize_partition), schema)


def _cut(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, limit: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // limit)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * limit
    )
    lengths = np.minimum(ends, limit)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": as_binaries(ids, lengths),
        }
    )
