"""Split skewed groups into ordered blocks so that order-dependent work can run in parallel.

A window partitioned by key processes each group in one Spark task, and a single log, task or
attempt can hold a large share of all rows. A small sample identifies these groups and their split
points. Other groups are not split, and if no group is oversized the plan is an ordinary window.

Sampling only affects the split points. Results are the same for any choice of split points.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    bool_or,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from logsieve.plans.joins import broadcast_if_small, join_null_safe
from logsieve.plans.scratch import materialize
from logsieve.plans.settings import min_block_rows, get_shuffle_partitions

# Maximum number of split points, which also bounds the size of tables with one row per block.
MAX_CUTS = 131_072

_MIN_PARTITION_ROWS = 2_000
_MAX_PARTITION_ROWS = 4_000_000
_BLOCKS_PER_PARTITION = 8
_SAMPLES_PER_BLOCK = 32
_PROBE_ROWS = 2_000
_SEED = 1


@dataclass(frozen=True)
class Blocks:
    """A plan for distributing the groups of `keys`, each sorted by `order`, over `partitions`.

    `cuts` has one row per oversized group with its split points: the ascending order values that
    start each block after the first. It is None if no group is split. `crowded` means that a single
    order value fills much of a block. Splitting cannot fix that, so the caller must pre-aggregate
    those rows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    partitions: int
    cuts: DataFrame | None = None
    most_cuts: int = 0
    crowded: bool = False

    @property
    def any_split(self) -> bool:
        return self.cuts is not None

    @property
    def columns(self) -> list[str]:
        """The grouping or partitioning columns for per-block operations on assigned rows."""
        return (
            [*self.keys, "block", "split", "lane"]
            if self.any_split
            else list(self.keys)
        )

    def window(self, descending: bool = False) -> WindowSpec:
        """Return a window partitioned by block and sorted by the order columns."""
        direction = desc if descending else asc
        return Window.partitionBy(*self.columns).orderBy(*map(direction, self.order))

    def assign(self, rows: DataFrame) -> "Blocked":
        """Repartition the rows by block.

        If any group is split, this adds `split` (true for rows of split groups), `block` (an index
        that increases with the sort order) and `lane` (the partition ID, assigned round-robin to a
        group's blocks).
        """
        if not self.any_split:
            return Blocked(rows.repartition(self.partitions, *self.keys), self)
        rows = self._with_cuts(rows).withColumn("block", lit(0))
        # Unroll the binary search into one projection per step to stay in whole-stage codegen.
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate = col("block") + 2**power
            reached = get("cuts", candidate - 1) <= struct(*self.order)
            rows = rows.withColumn(
                "block", when(reached, candidate).otherwise(col("block"))
            )
        # The optimizer traces a join key back through projections by inlining them, which would
        # triple the expression size at every step. A generator acts as an optimization barrier.
        rows = rows.withColumn("block", explode(array("block")))
        return Blocked(self._into_lanes(rows), self)

    def copy_to_each(self, per_group: DataFrame) -> DataFrame:
        """Replicate each group's row to every block of that group."""
        if not self.any_split:
            return per_group.repartition(self.partitions, *self.keys)
        block_ids = sequence(lit(0), coalesce(array_size("cuts"), lit(0)))
        replicated = self._with_cuts(per_group).withColumn("block", explode(block_ids))
        return self._into_lanes(replicated)

    def _with_cuts(self, rows: DataFrame) -> DataFrame:
        return join_null_safe(rows, self.cuts, self.keys, "left")

    def _into_lanes(self, rows: DataFrame) -> DataFrame:
        partition_id = pmod(
            F.hash(*self.keys).cast("long") + col("block"), self.partitions
        ).cast("int")
        columns = {"split": isnotnull("cuts"), "lane": partition_id}
        return (
            rows.withColumns(columns)
            .drop("cuts")
            .repartitionById(self.partitions, "lane")
        )


@dataclass(frozen=True)
class Blocked:
    """A DataFrame partitioned into `blocks`, with operations that preserve the partitioning."""

    rows: DataFrame
    blocks: Blocks

    def where(self, condition: Column | str) -> "Blocked":
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> "Blocked":
        return replace(self, rows=self.rows.withColumns(columns))

    def join(self, per_group: DataFrame, how: str = "inner") -> "Blocked":
        """Join a table of any size that has one row per group. Only that table is shuffled."""
        replicated = self.blocks.copy_to_each(per_group).hint("shuffle_hash")
        return replace(self, rows=self.rows.join(replicated, self.blocks.columns, how))

    def release(self) -> DataFrame:
        """Return the rows without the block assignment columns."""
        return self.rows.drop("block", "split", "lane")


def plan_blocks(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Blocks:
    """Plan splits for groups too large for one task, in one pass over the key and order columns.

    Blocks are sized so that a few fill a partition, with a minimum target size of
    `spark.logsieve.minBlockRows` rows.
    """
    min_rows = min_block_rows(rows.sparkSession)
    stride = min(_SAMPLES_PER_BLOCK, min_rows)
    positions = rows.select(*keys, struct(*order).alias("position"))
    sample = positions.sample(stride / min_rows, _SEED).persist()
    try:
        # For a small input, such as a micro-batch, this probe is the only action needed.
        probe = sample.select(*keys).take(_PROBE_ROWS)
        is_small = len(probe) < _PROBE_ROWS
        est_rows = (len(probe) if is_small else sample.count()) * min_rows / stride

        partitions = _choose_num_partitions(
            est_rows, get_shuffle_partitions(rows.sparkSession)
        )
        block_rows = max(
            min_rows, est_rows / min(MAX_CUTS, partitions * _BLOCKS_PER_PARTITION)
        )
        unsplit = Blocks(tuple(keys), tuple(order), partitions)
        if is_small and max(Counter(probe).values(), default=0) <= stride:
            return unsplit
        return _cut(unsplit, sample.sample(min_rows / block_rows, _SEED + 1), stride)
    finally:
        sample.unpersist()


def _choose_num_partitions(rows: float, configured: int) -> int:
    """Return the configured partition count, adjusted to avoid very small or large partitions.

    AQE would coalesce partitions by size in bytes, which underestimates the cost of matching.
    """
    target = max(
        min(configured, rows / _MIN_PARTITION_ROWS), rows / _MAX_PARTITION_ROWS, 2
    )
    return min(math.ceil(target), MAX_CUTS)


def _cut(unsplit: Blocks, sample: DataFrame, stride: int) -> Blocks:
    """Split each group at every `stride`-th sampled row."""
    window = Window.partitionBy(*unsplit.keys).orderBy("position")
    is_tied = (
        lag("position", _SAMPLES_PER_BLOCK // 2)
        .over(window)
        .eqNullSafe(col("position"))
    )
    cuts = (
        sample.withColumns({"rank": row_number().over(window) - 1, "tied": is_tied})
        .where((col("rank") > 0) & (col("rank") % stride == 0))
        .limit(MAX_CUTS)
        .groupBy(*unsplit.keys)
        .agg(
            sort_array(collect_set("position")).alias("cuts"),
            bool_or("tied").alias("tied"),
        )
    )
    cuts = materialize(cuts)
    max_group_cuts, has_heavy_ties = cuts.agg(
        F.max(size("cuts")), bool_or("tied")
    ).first()
    if max_group_cuts is None:
        return unsplit
    # Order values may be long strings, so the number of split points does not bound their size.
    cuts = broadcast_if_small(cuts.drop("tied"))
    return replace(unsplit, cuts=cuts, most_cuts=max_group_cuts, crowded=has_heavy_ties)
