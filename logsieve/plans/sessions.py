"""Sessionize each group's events into bursts without sorting individual events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from logsieve.functions.times import time_slot
from logsieve.plans.joins import prepare_for_skew_join


def count_events_by_burst(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return partial event counts per burst, broken down by the `by` columns.

    Each row has the keys, which must not be null, the `burst_start`, the `by` columns, and the
    `last` timestamp of the events it counts. A burst can have several rows with equal `by` values.

    A burst ends when its group is inactive for longer than `gap`. That cannot happen within a time
    slot of that width, so only the slots are sorted, and the number of slots per group is bounded
    by the time range.
    """
    counts = events.groupBy(
        *keys, time_slot(col(time_col), gap).alias("slot"), *by
    ).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        count("*").alias("events"),
    )
    slots = counts.groupBy(*keys, "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    within_gap = col("first") - lag("last").over(window) <= lit(gap)
    marked = slots.withColumn(
        "begins", when(~within_gap.eqNullSafe(True), col("first"))
    )
    burst_starts = marked.select(
        *keys, "slot", F.max("begins").over(window).alias("burst_start")
    )
    sessionized = counts.join(prepare_for_skew_join(burst_starts), [*keys, "slot"])
    return sessionized.select(*keys, "burst_start", *by, "last", "events")
