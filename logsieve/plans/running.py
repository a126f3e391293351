"""Running sums, minima, maxima and previous values within groups of any size.

Each block of a group computes a local running aggregate with a window. For oversized groups, each
block is also aggregated to one row, and a window over those few rows gives each block its offset:
the aggregate of the preceding or following blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, least, lit, struct

from logsieve.plans.blocks import Blocked, Blocks, plan_blocks
from logsieve.plans.joins import broadcast_if_small, join_null_safe
from logsieve.plans.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding or following rows, excluding the current row.

    `combine` merges any number of partial results, any of which may be null.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[list[Column]], Column]
    after: bool = False


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _sum_partials)


def sum_after(value: Column | str) -> RunningAggregate:
    """Return the sum over the following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _sum_partials, after=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum non-null value over the preceding rows.

    For a struct whose leading fields are the order columns, this is the nearest preceding value.
    """
    return RunningAggregate(value, F.max, lambda parts: greatest(*parts, lit(None)))


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum non-null value over the following rows."""
    return RunningAggregate(
        value, F.min, lambda parts: least(*parts, lit(None)), after=True
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates per `keys` group, sorted by `order`, which must be unique per group.

    `rows` is read up to three times, so materialize it first if it is expensive to compute.
    """
    return add_running_aggregates_to_blocks(
        plan_blocks(rows, keys, order).assign(rows), **columns
    ).release()


def add_running_aggregates_to_blocks(
    blocked: Blocked, **columns: RunningAggregate
) -> Blocked:
    """Like `with_running_aggregates`, but for rows that are already partitioned into blocks."""
    rows, blocks = blocked.rows, blocked.blocks
    partials = {
        name: [spec.aggregate(spec.value).over(_preceding(blocks.window(spec.after)))]
        for name, spec in columns.items()
    }
    if blocks.any_split:
        offsets = _compute_block_offsets(rows, blocks, columns)
        offsets = broadcast_if_small(materialize(offsets))
        rows = join_null_safe(rows, offsets, [*blocks.keys, "block"], "left")
        for name in columns:
            partials[name].append(col("beyond")[name])
    combined = {name: spec.combine(partials[name]) for name, spec in columns.items()}
    return Blocked(rows.withColumns(combined).drop("beyond"), blocks)


def lower_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact median of `value_col` and its `total` count.

    If there are two middle values, the lower is used. `histogram` holds each group's distinct
    values with their `count`.
    """
    sums = {"below": sum_before("count"), "above": sum_after("count")}
    cumulative = with_running_aggregates(
        materialize(histogram), keys, [value_col], **sums
    )
    below = col("below")
    count = col("count")
    above = col("above")
    medians = cumulative.where((below < count + above) & (below + count >= above))
    return medians.select(*keys, (below + count + above).alias("total"), value_col)


def _compute_block_offsets(
    rows: DataFrame, blocks: Blocks, columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Return one row of offsets per block of a split group, so at most two per split point."""
    totals = (
        rows.where("split")
        .groupBy(*blocks.columns)
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
    )
    group_window = Window.partitionBy(*blocks.keys)
    windows = {
        False: group_window.orderBy("block"),
        True: group_window.orderBy(desc("block")),
    }
    offsets = (
        spec.aggregate(name).over(_preceding(windows[spec.after])).alias(name)
        for name, spec in columns.items()
    )
    return totals.select(*blocks.keys, "block", struct(*offsets).alias("beyond"))


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_partials(parts: list[Column]) -> Column:
    first, *rest = (coalesce(part, lit(0)) for part in parts)
    return sum(rest, first)
