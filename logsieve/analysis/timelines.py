"""Time-based message analysis: timelines, bursts, spikes, preceding warnings and incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from logsieve.functions.outcomes import has_level
from logsieve.functions.times import micros_between, slot_start, time_slot
from logsieve.plans.graphs import connected_components
from logsieve.plans.joins import join_salted, prepare_for_skew_join
from logsieve.plans.running import max_before, sum_before, with_running_aggregates
from logsieve.plans.scratch import materialize
from logsieve.plans.sessions import count_events_by_burst
from logsieve.schemas import ERROR, WARNING


def attempt_timeline(messages: DataFrame) -> DataFrame:
    """Number each attempt's messages in time order, with microseconds since the previous one."""
    order_cols = [
        "message_time",
        "log_id",
        "head_line",
        "task_id",
        "message_lvl",
        "message",
    ]
    entries = messages.where(isnotnull("pfw_attempt_id")).select(
        "pfw_attempt_id", *order_cols
    )
    # The row ID breaks ties, so even a long run of identical messages can be split into blocks.
    with_row_id = materialize(
        entries.withColumn("row_id", monotonically_increasing_id())
    )
    numbered = with_running_aggregates(
        with_row_id,
        ["pfw_attempt_id"],
        [*order_cols, "row_id"],
        earlier=sum_before(lit(1)),
        previous_time=max_before("message_time"),
    )
    return numbered.select(
        "pfw_attempt_id",
        (col("earlier") + 1).alias("entry_no"),
        *order_cols,
        micros_between(col("previous_time"), col("message_time")).alias("gap_us"),
    )


def error_bursts(
    messages: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionize each attempt's errors into bursts, splitting at gaps longer than `max_gap`."""
    errors = messages.where(has_level(ERROR))
    group_cols = ["task_id", "ops_message_pattern_id"]
    counts = count_events_by_burst(
        errors, ["pfw_attempt_id"], "message_time", max_gap, by=group_cols
    )
    return counts.groupBy("pfw_attempt_id", "burst_start").agg(
        F.max("last").alias("burst_end"),
        F.sum("events").alias("errors"),
        count_distinct("task_id").alias("tasks"),
        count_distinct("ops_message_pattern_id").alias("rules"),
    )


def error_spikes(
    messages: DataFrame, lookback_hours: int = 24, factor: int = 4, min_errors: int = 3
) -> DataFrame:
    """Find the hours when a rule's error count exceeds `factor` times its trailing hourly mean."""
    hour = timedelta(hours=1)
    hourly_counts = (
        messages.where(has_level(ERROR))
        .groupBy(
            col("ops_message_pattern_id").alias("rule_id"),
            time_slot(col("message_time"), hour).alias("hour"),
        )
        .agg(count("*").alias("errors"), count_distinct("task_id").alias("tasks"))
    )
    lookback_window = (
        Window.partitionBy("rule_id").orderBy("hour").rangeBetween(-lookback_hours, -1)
    )
    with_baseline = hourly_counts.select(
        "rule_id",
        slot_start(col("hour"), hour).alias("hour_start"),
        "errors",
        "tasks",
        coalesce(F.sum("errors").over(lookback_window), lit(0)).alias(
            "previous_errors"
        ),
    )
    errors = col("errors")
    return with_baseline.where(
        (errors >= min_errors)
        & (errors * lookback_hours > col("previous_errors") * factor)
    )


def warning_before_error(messages: DataFrame) -> DataFrame:
    """As-of join each error to the latest strictly earlier warning from the same task, if any."""
    key_cols = ["task_id", "message_time"]

    def prefix_columns(prefix: str) -> list:
        return [
            col("message_time").alias(f"{prefix}_time"),
            col("ops_message_pattern_id").alias(f"{prefix}_rule_id"),
            col("message").alias(f"{prefix}_message"),
        ]

    warning = when(has_level(WARNING), struct(*prefix_columns("warning")))
    per_timestamp = (
        messages.where(has_level(ERROR, WARNING))
        .groupBy(key_cols)
        .agg(
            F.max(warning).alias("given"), bool_or(has_level(ERROR)).alias("has_error")
        )
    )
    latest_warnings = with_running_aggregates(
        materialize(per_timestamp),
        key_cols[:1],
        key_cols[1:],
        warning=max_before("given"),
    )
    preceding_warnings = latest_warnings.where("has_error").select(*key_cols, "warning")
    errors = messages.where(has_level(ERROR)).select(
        *key_cols, "ops_message_pattern_id", "message"
    )
    joined = join_salted(errors, preceding_warnings, key_cols, "left")
    lead_us = micros_between(col("warning.warning_time"), col("message_time"))
    return joined.select(
        "task_id", *prefix_columns("error"), "warning.*", lead_us.alias("lead_us")
    )


def incident_groups(
    messages: DataFrame, tasks: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Group tasks into incidents, linking those that share an error burst on a host or attempt.

    Incidents are connected components, identified by their minimum task ID. All tasks in a burst
    are connected, so each gets one edge to the burst's minimum task ID instead of one per pair.
    """
    errors = messages.where(has_level(ERROR)).select("task_id", "message_time")
    task_runs = tasks.select("task_id", "pfw_attempt_id", "exec_host")
    errors = materialize(join_salted(errors, task_runs, ["task_id"]).distinct())
    scopes = array(
        concat(lit("attempt "), "pfw_attempt_id"), concat(lit("host "), "exec_host")
    )
    scoped_errors = errors.withColumn("place", explode(array_compact(scopes)))
    burst_key = ["place", "burst_start"]
    burst_tasks = count_events_by_burst(
        scoped_errors, ["place"], "message_time", max_gap, by=["task_id"]
    )
    burst_tasks = materialize(burst_tasks.select(*burst_key, "task_id").distinct())
    min_task_ids = burst_tasks.groupBy(burst_key).agg(F.min("task_id").alias("other"))
    edges = join_salted(burst_tasks, min_task_ids, burst_key).select(
        col("task_id").alias("node"), "other"
    )

    components = connected_components(edges).withColumnRenamed("node", "task_id")
    first_errors = errors.groupBy("task_id").agg(
        F.min("message_time").alias("first_error")
    )
    task_incidents = first_errors.join(components, "task_id", "left").select(
        "task_id", coalesce("component", "task_id").alias("incident_id"), "first_error"
    )
    incidents = task_incidents.groupBy("incident_id").agg(
        count("*").alias("incident_tasks"), F.min("first_error").alias("incident_start")
    )
    return task_incidents.join(prepare_for_skew_join(incidents), "incident_id").select(
        "task_id", "incident_id", "incident_tasks", "incident_start"
    )
