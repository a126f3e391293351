"""Counts of stored messages by task, signature, executable, host and rule."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    isnotnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from logsieve.functions import tracebacks
from logsieve.functions.outcomes import has_level
from logsieve.functions.text import signature
from logsieve.plans.scratch import materialize
from logsieve.schemas import ERROR, LEVELS, NOTICE, WARNING


def task_severity_summary(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each task's status and its counts of errors, warnings, notices and other messages."""
    has_known_level = has_level(*LEVELS)
    count_aggs = {
        "errors": count_if(has_level(ERROR)),
        "warnings": count_if(has_level(WARNING)),
        "notices": count_if(has_level(NOTICE)),
        "others": count_if(~has_known_level.eqNullSafe(True)),
    }
    per_task = messages.groupBy("task_id").agg(
        *(agg.alias(name) for name, agg in count_aggs.items()),
        F.min(when(has_known_level, col("message_lvl"))).alias("worst_lvl"),
        F.min("message_time").alias("first_time"),
        F.max("message_time").alias("last_time"),
    )
    summary = tasks.select("task_id", "status").join(per_task, "task_id", "full")
    return summary.fillna(0, list(count_aggs))


def attempt_first_error(messages: DataFrame) -> DataFrame:
    """Return each attempt's earliest error, error count and number of tasks with errors."""
    error = struct("message_time", "task_id", "log_id", "head_line", "message")
    per_attempt = (
        messages.where(has_level(ERROR))
        .groupBy("pfw_attempt_id")
        .agg(
            F.min(error).alias("first"),
            count("*").alias("errors"),
            count_distinct("task_id").alias("error_tasks"),
        )
    )
    return per_attempt.select("pfw_attempt_id", "first.*", "errors", "error_tasks")


def message_signatures(messages: DataFrame) -> DataFrame:
    """Group messages that differ only in their numbers, keeping one full `example` per group."""
    per_task = (
        messages.where(isnotnull("message"))
        .groupBy(signature("message").alias("signature"), "task_id", "pfw_attempt_id")
        .agg(
            count("*").alias("messages"),
            *_first_last_seen_aggs(),
            F.min("message").alias("example"),
        )
    )
    return per_task.groupBy("signature").agg(
        F.sum("messages").alias("messages"),
        count_distinct("task_id").alias("tasks"),
        count_distinct("pfw_attempt_id").alias("attempts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    )


def crash_groups(messages: DataFrame) -> DataFrame:
    """Group tracebacks by exception name and the file and function that raised the exception."""
    crashes = (
        messages.where(tracebacks.is_traceback("message"))
        .withColumn("frame", tracebacks.last_frame("message"))
        .where(isnotnull("frame"))
        .select("*", *tracebacks.frame_fields("frame"))
    )
    exception = tracebacks.exception_name("message").alias("exception_name")
    return crashes.groupBy(exception, "source_file", "function_name").agg(
        count("*").alias("crashes"),
        count_distinct("task_id").alias("tasks"),
        *_first_last_seen_aggs(),
    )


def top_errors_per_executable(
    messages: DataFrame, tasks: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each executable's `top_n` error signatures, ranked by number of affected tasks."""
    per_task = (
        messages.where(has_level(ERROR) & isnotnull("message"))
        .groupBy("task_id", signature("message").alias("signature"))
        .count()
    )
    executables = array_remove(array_distinct(split("execname", ",")), "")
    per_signature = (
        per_task.join(tasks.select("task_id", "execname"), "task_id")
        .withColumn("executable", explode(executables))
        .groupBy("executable", "signature")
        .agg(count("*").alias("tasks"), F.sum("count").alias("messages"))
    )
    # Spark applies the limit before and after the shuffle, so no task gets all of an executable's rows.
    rank_window = Window.partitionBy("executable").orderBy(
        desc("tasks"), desc("messages"), "signature"
    )
    ranked = per_signature.withColumn("place", row_number().over(rank_window))
    top_errors = ranked.where(col("place") <= top_n)
    return top_errors.select("executable", "place", "signature", "tasks", "messages")


def message_rollup(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count messages by day, executable list and level, with subtotals.

    `grain` is the number of those three columns that a row is grouped by.
    """
    day = to_date("message_time").alias("message_day")
    per_task = messages.groupBy("task_id", day, "message_lvl").agg(
        count("*").alias("messages"), count_if(~col("complete")).alias("incomplete")
    )
    dimensions = ["message_day", "execname", "message_lvl"]
    totals = (
        per_task.join(tasks.select("task_id", "execname"), "task_id", "left")
        .rollup(dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("grain"),
            F.sum("messages").alias("messages"),
            F.sum("incomplete").alias("incomplete"),
            count_distinct("task_id").alias("tasks"),
        )
    )
    return totals.select("grain", *dimensions, "messages", "incomplete", "tasks")


def host_error_rates(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute each host's share of tasks with errors and its `z_score` against the overall rate."""
    error_tasks = (
        messages.where(has_level(ERROR)).select("task_id", "message_lvl").distinct()
    )
    per_host = materialize(
        tasks.where(isnotnull("exec_host"))
        .join(error_tasks, "task_id", "left")
        .groupBy("exec_host")
        .agg(count("*").alias("tasks"), count("message_lvl").alias("error_tasks"))
    )
    (overall_rate,) = per_host.agg(F.sum("error_tasks") / F.sum("tasks")).first()
    overall_rate = lit(overall_rate).cast("double")
    host_rate = col("error_tasks") / col("tasks")
    z_score = try_divide(
        host_rate - overall_rate, sqrt(overall_rate * (1 - overall_rate) / col("tasks"))
    )
    return per_host.withColumns({"error_rate": host_rate, "z_score": z_score})


def rule_cooccurrence(messages: DataFrame, min_tasks: int = 2) -> DataFrame:
    """Return pairs of rules that fire in the same tasks, with their `lift` over independence.

    Tasks are first grouped by their set of rules. Pairs are generated only within each distinct
    set, so the pair count is bounded by the catalog size rather than by any task's message count.
    """
    rules = sort_array(collect_set("ops_message_pattern_id")).alias("rules")
    rule_sets = materialize(
        messages.groupBy("task_id").agg(rules).groupBy("rules").count()
    )
    (total_tasks,) = rule_sets.agg(F.sum("count")).first()
    exploded_rules = rule_sets.select("*", posexplode("rules").alias("place", "rule_a"))
    later_rules = F.slice("rules", col("place") + 2, size("rules"))
    pairs = (
        exploded_rules.withColumn("rule_b", explode(later_rules))
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("count").alias("both_tasks"))
        .where(col("both_tasks") >= min_tasks)
    )
    per_rule = exploded_rules.groupBy("rule_a").agg(F.sum("count"))
    pair_counts = pairs.join(per_rule.toDF("rule_a", "tasks_a"), "rule_a").join(
        per_rule.toDF("rule_b", "tasks_b"), "rule_b"
    )
    marginal_product = col("tasks_a").cast("double") * col("tasks_b")
    lift = col("both_tasks").cast("double") * lit(total_tasks) / marginal_product
    return pair_counts.select(*pairs.columns, "tasks_a", "tasks_b", lift.alias("lift"))


def _first_last_seen_aggs() -> list[Column]:
    return [
        F.min("message_time").alias("first_seen"),
        F.max("message_time").alias("last_seen"),
    ]
