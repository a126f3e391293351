"""Runs NumPy code over size-bounded Arrow batches.

Batches are split only at row boundaries. A text larger than the batch limit is still processed
whole, so a task needs roughly 40 times the size of its longest text in memory.

This memory is outside the executor heap, so Spark neither tracks nor spills it. The same applies to
rows in transit to Python and to memory that an idle worker retains from its last task.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from logsieve.plans.settings import ARROW_BATCH_BYTES_KEY, overridden

# A batch's intermediate arrays take roughly 40 times the size of its text.
BATCH_BYTES = 3 * 2**20
_BYTES_PER_ROW = 512
_SUMMED_COLUMNS = 16
# Arrow buffers grow by doubling, so leave headroom for a transfer's last row to fit within 8 MiB.
_TRANSFER_BYTES = 7 * 2**20

PartitionMap = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to a few megabytes for jobs run in a `with` block.

    Spark's default is 64 MiB, and a task holds several times that before `bounded` can split it.
    A limit already set on the session takes precedence.
    """
    return overridden(
        spark,
        {
            ARROW_BATCH_BYTES_KEY: spark.conf.get(
                ARROW_BATCH_BYTES_KEY, str(_TRANSFER_BYTES)
            )
        },
    )


def release_unused() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers use the libc allocator. Only glibc supports trimming.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_memory_release(func: PartitionMap) -> PartitionMap:
    """Wrap a `mapInArrow` function to release unused memory before and after each partition."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused()
        yield from func(batches)
        release_unused()

    return wrapper


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    sized_by: Sequence[str] = ("text",),
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func`, which returns a dict of output columns, to each size-bounded batch."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, sized_by, limit):
            yield pa.record_batch(func(batch))

    return rows.mapInArrow(with_memory_release(map_partition), schema)


def map_texts(
    texts: Column | str, func: Callable[[pa.Array], pa.Array], kind: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF with return type `kind`."""

    @arrow_udf(kind)
    def map_texts_udf(batch: pa.Array) -> pa.Array:
        chunks = bounded([pa.record_batch({"text": batch})], ["text"])
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    return map_texts_udf(texts)


def sum_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    sized_by: Sequence[str] = ("text",),
    limit: int = BATCH_BYTES,
) -> np.ndarray:
    """Sum the vectors of length `size` that `func` returns for each batch.

    Each partition computes a partial sum, and a shuffle aggregates those by slice, so neither a
    single task nor the driver receives one vector per partition.
    """
    sum_cols = [f"sum_{index}" for index in range(_SUMMED_COLUMNS)]
    shape = (-(-size // _SUMMED_COLUMNS), _SUMMED_COLUMNS)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in bounded(batches, sized_by, limit):
            partial_sum.ravel()[:size] += func(batch)
        nonzero_slices = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch(
            [nonzero_slices, *partial_sum[nonzero_slices].T], ["slice", *sum_cols]
        )

    schema = ", ".join(["slice long", *(f"{name} double" for name in sum_cols)])
    sums = (
        rows.mapInArrow(with_memory_release(sum_partition), schema)
        .groupBy("slice")
        .sum(*sum_cols)
        .toArrow()
    )
    total = np.zeros(shape)
    total[sums["slice"].to_numpy()] = np.column_stack(sums.columns[1:])
    return total.ravel()[:size]


def bounded(
    batches: Iterable[pa.RecordBatch], sized_by: Sequence[str], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that the `sized_by` columns hold about `limit` bytes."""
    for batch in batches:
        row_bytes = np.full(batch.num_rows, _BYTES_PER_ROW)
        for name in sized_by:
            row_bytes += pc.binary_length(batch[name]).fill_null(0).to_numpy()
        split_points = np.flatnonzero(
            np.diff(np.cumsum(row_bytes) // limit, prepend=-1)
        )
        for start, stop in pairwise([*split_points, batch.num_rows]):
            yield batch.slice(start, stop - start)
