"""Range-partitions a table into shards of nearly equal byte size using histogram sort.

Following Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993): each pass
counts the exact bytes between candidate key boundaries, and adds new candidates only where a
splitter is still too far from its target. These passes read only keys and sizes, so the full rows
are shuffled just once.

Each shard is split into enough ranges to use all shuffle partitions, so no task handles a whole
shard. The histograms also count rows, which gives each range its starting slot offset.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from logsieve.plans.scratch import stored
from logsieve.plans.settings import get_shuffle_partitions

DOCUMENT_OVERHEAD_BYTES = 16

_KEY_TYPE = "decimal(38,0)"
_KEYS_PER_TEXT = 2**56
_PROBES_PER_INTERVAL = 32
# Ranges within a shard only add parallelism, so they can tolerate more skew than shards.
_RANGE_TOLERANCE = 0.25


@dataclass(frozen=True)
class _Interval:
    """A histogram bucket between adjacent probes: min key, max key, total bytes and row count."""

    low: int
    high: int
    size: int
    rows: int


@dataclass(frozen=True)
class _Splitter:
    """A range's inclusive lower bound and the number of rows with a smaller key."""

    key: int
    rows_below: int


def shard_documents(
    documents: DataFrame,
    shards: int,
    tolerance: float = 0.001,
    whole_groups: float = 0.05,
) -> DataFrame:
    """Assign documents to shards, adding or overwriting the `size`, `shard` and `slot` columns.

    The size is the text's UTF-8 byte length (0 for null) plus a fixed overhead. Documents are
    ordered by text hash and then id hash, which randomizes the corpus order and keeps duplicates
    adjacent. A group of identical texts stays in one shard if its size does not exceed the largest
    document, or `whole_groups` times the mean shard size. With `math.inf`, groups are never split,
    regardless of the resulting skew.

    Rows with the same text and id always share a shard, and get consecutive slots in arbitrary
    order. Empty input returns no rows.
    """
    size = coalesce(octet_length("text"), lit(0)).cast("long") + DOCUMENT_OVERHEAD_BYTES
    text_key = xxhash64("text").cast(_KEY_TYPE) * _KEYS_PER_TEXT
    key = text_key + pmod(xxhash64("doc_id"), lit(_KEYS_PER_TEXT))
    sized_df = documents.withColumn("size", size)
    return shard_by_key(
        sized_df, key, col("size"), shards, tolerance, _KEYS_PER_TEXT, whole_groups
    )


def shard_by_key(
    df: DataFrame,
    key: Column,
    size: Column,
    shards: int,
    tolerance: float = 0.001,
    group_span: int = 1,
    whole_groups: float = 0.0,
) -> DataFrame:
    """Add `shard` and a zero-based `slot` within each shard, both in ascending `key` order.

    `key` must be a deterministic integer of up to 37 digits, and `size` must be positive. Neither
    may be null. Each shard's size is within a relative `tolerance` of the mean, unless a skewed key
    prevents it, in which case the boundary moves to the nearer side of that key's rows. Keys with
    the same `key // group_span` form a group, treated as one key as described in `shard_documents`.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    ranges_per_shard = math.ceil(get_shuffle_partitions(df.sparkSession) / shards)
    key = key.cast(_KEY_TYPE).alias("key")
    key_sizes = stored(df.select(key, size.alias("size")), "shard-keys")
    splitters = _find_splitters(
        key_sizes, shards, ranges_per_shard, tolerance, group_span, whole_groups
    )

    slot_offsets = [
        splitter.rows_below - splitters[i - i % ranges_per_shard].rows_below
        for i, splitter in enumerate(splitters)
    ]
    partitioned_df = (
        df.drop("shard", "slot")
        .select(struct("*").alias("row"), key)
        .withColumn("range", _bisect_right([s.key for s in splitters[1:]], col("key")))
        .repartitionById(len(splitters), "range")
    )
    row_index = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    sharded_df = partitioned_df.select(
        "row",
        floor(col("range") / ranges_per_shard).cast("int").alias("shard"),
        (_numbers(slot_offsets, "long")[col("range")] + row_index).alias("slot"),
    )
    return sharded_df.select("row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with one file per range and no shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    key_sizes: DataFrame,
    shards: int,
    ranges_per_shard: int,
    tolerance: float,
    group_span: int,
    whole_groups: float,
) -> list[_Splitter]:
    """Return the splitter at the start of each range in each shard."""
    max_row_size = key_sizes.agg(F.max("size")).first()[0]
    if max_row_size is None:
        return [_Splitter(0, 0)] * (shards * ranges_per_shard)
    intervals = _build_histogram(key_sizes, {})
    mean_shard_size = intervals[0].size / shards

    def get_shard_step(interval: _Interval) -> int:
        is_single_group = interval.low // group_span == interval.high // group_span
        return (
            1
            if is_single_group
            and interval.size > max(max_row_size, whole_groups * mean_shard_size)
            else group_span
        )

    targets = [mean_shard_size * i for i in range(shards)]
    max_error = tolerance * mean_shard_size / 2
    intervals, shard_starts = _refine_intervals(
        key_sizes, intervals, targets, max_error, get_shard_step
    )

    # Ranges may split any group, so even a shard holding one huge group is written in parallel.
    byte_offsets = [0, *accumulate(interval.size for interval in intervals)]
    shard_bounds = pairwise(
        [*(byte_offsets[start] for start in shard_starts), byte_offsets[-1]]
    )
    targets = [
        low + (high - low) * i / ranges_per_shard
        for low, high in shard_bounds
        for i in range(ranges_per_shard)
    ]
    max_error = _RANGE_TOLERANCE * mean_shard_size / ranges_per_shard / 2
    intervals, range_starts = _refine_intervals(
        key_sizes, intervals, targets, max_error, lambda interval: 1
    )

    keys = [*(interval.low for interval in intervals), intervals[-1].high + 1]
    rows_below = [0, *accumulate(interval.rows for interval in intervals)]
    return [
        _Splitter(keys[boundary], rows_below[boundary]) for boundary in range_starts
    ]


def _refine_intervals(
    key_sizes: DataFrame,
    intervals: list[_Interval],
    targets: Sequence[float],
    max_error: float,
    get_step: Callable[[_Interval], int],
) -> tuple[list[_Interval], list[int]]:
    """Return the refined intervals and the index of the boundary nearest each target byte offset.

    An interval is probed only at multiples of its step, and only while a target inside it is more
    than `max_error` bytes from a boundary.
    """
    while True:
        byte_offsets = [0, *accumulate(interval.size for interval in intervals)]
        boundaries, to_refine = [], {}
        for target in targets:
            index = min(bisect_right(byte_offsets, target), len(intervals)) - 1
            error, boundary = min(
                (abs(byte_offsets[i] - target), i) for i in (index, index + 1)
            )
            boundaries.append(boundary)
            interval, step = intervals[index], get_step(intervals[index])
            if error > max_error and interval.low // step < interval.high // step:
                to_refine[interval] = step
        if not to_refine:
            return intervals, boundaries
        unchanged = (interval for interval in intervals if interval not in to_refine)
        intervals = sorted(
            [*unchanged, *_build_histogram(key_sizes, to_refine)],
            key=lambda interval: interval.low,
        )


def _build_histogram(
    key_sizes: DataFrame, to_refine: Mapping[_Interval, int]
) -> list[_Interval]:
    """Aggregate rows between probes in the sorted `to_refine` intervals, or all rows if it is empty."""
    bucket = lit(0)
    if to_refine:
        probes = [
            probe
            for interval, step in to_refine.items()
            for probe in _generate_probes(interval, step)
        ]
        bucket = _bisect_right(probes, col("key"))
        key_sizes = key_sizes.where(bucket % (_PROBES_PER_INTERVAL + 1) != 0)
    grouped = key_sizes.groupBy(bucket.alias("cell"))
    bucket_stats = grouped.agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    ).collect()
    return [
        _Interval(int(low), int(high), size, num_rows)
        for _, low, high, size, num_rows in bucket_stats
    ]


def _generate_probes(interval: _Interval, step: int) -> list[int]:
    """Return the interval's bounds and evenly spaced multiples of `step` between them."""
    first_step = interval.low // step
    num_steps = interval.high // step + 1 - interval.low // step
    multiples = (
        first_step + num_steps * i // _PROBES_PER_INTERVAL
        for i in range(_PROBES_PER_INTERVAL)
    )
    return [
        *(max(multiple * step, interval.low) for multiple in multiples),
        interval.high + 1,
    ]


def _bisect_right(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the values less than or equal to `key` using binary search."""
    if not sorted_values:
        return lit(0)
    values_array = _numbers(sorted_values, _KEY_TYPE)
    strides = [
        2**exponent for exponent in reversed(range(len(sorted_values).bit_length()))
    ]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(values_array, index + stride - 1) <= key
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)


def _numbers(values: Sequence[int], element_type: str) -> Column:
    """Build a constant array, sent to the JVM as one string rather than element by element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
