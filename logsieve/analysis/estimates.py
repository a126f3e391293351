"""Approximate aggregates based on mergeable sketches, and message sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    to_date,
    unix_date,
    xxhash64,
)

from logsieve.functions.outcomes import has_level
from logsieve.functions.text import signature
from logsieve.functions.times import micros_between
from logsieve.operators.lines import clean_chunks, split_lines
from logsieve.plans.joins import join_salted
from logsieve.rules import RuleSet
from logsieve.schemas import ERROR

DAILY_SKETCHES_SCHEMA = (
    "rule_id BIGINT, message_day DATE, messages BIGINT, tasks BINARY"
)

# 2**15 registers give a standard error of about 0.6 percent, in at most 32 KiB.
_LOG2_REGISTERS = 15

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# At this capacity, the frequent-items sketch's count error is under 0.05 percent of all lines.
_TRACKED_SIGNATURES = 8192

# Merge per-partition sketches in this many groups first, so no single Spark task merges them all.
_SKETCH_GROUPS = 256


def daily_task_sketches(messages: DataFrame) -> DataFrame:
    """Return the message count and a HyperLogLog sketch of task ids for each rule and day."""
    return messages.groupBy(
        col("ops_message_pattern_id").alias("rule_id"),
        to_date("message_time").alias("message_day"),
    ).agg(
        count("*").alias("messages"),
        hll_sketch_agg("task_id", _LOG2_REGISTERS).alias("tasks"),
    )


def affected_tasks(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each rule's daily and trailing-window distinct tasks from `daily_task_sketches`."""
    by_day = Window.partitionBy("rule_id").orderBy(unix_date("message_day"))
    trailing_window = by_day.rangeBetween(1 - days, 0)
    return sketches.select(
        "rule_id",
        "message_day",
        "messages",
        hll_sketch_estimate("tasks").alias("day_tasks"),
        hll_sketch_estimate(hll_union_agg("tasks").over(trailing_window)).alias(
            "week_tasks"
        ),
    )


def time_to_error(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Estimate quantiles of the microseconds from task start to each error, per executable list."""
    runs = tasks.select("task_id", "execname", "start_time").dropna()
    delay = micros_between(col("start_time"), col("message_time"))
    errors = messages.where(has_level(ERROR)).select("task_id", "message_time")
    delays = join_salted(errors, runs, ["task_id"]).withColumn("delay", delay)
    percentiles = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
    summary = delays.groupBy("execname").agg(
        count("*").alias("errors"),
        percentile_approx("delay", list(percentiles.values()), _RANK_ACCURACY).alias(
            "quantiles"
        ),
        F.min("delay").alias("shortest"),
        F.max("delay").alias("longest"),
    )
    # Clamp to the observed range: the sketch stores doubles, which lose precision on the
    # centuries-long delays that a badly skewed clock can produce.
    estimates = (
        least(greatest(col("quantiles")[i], "shortest"), "longest").alias(name)
        for i, name in enumerate(percentiles)
    )
    return summary.select("execname", "errors", *estimates)


def noisy_lines(
    chunks: DataFrame, rules: RuleSet, min_share: float = 0.0075
) -> DataFrame:
    """Return the line signatures estimated to account for at least `min_share` of all lines.

    Signatures are counted in bounded-size sketches, so the long tail is never shuffled.
    """
    lines = split_lines(clean_chunks(chunks, rules))
    group = pmod(spark_partition_id(), _SKETCH_GROUPS).alias("group")
    capacity = lit(_TRACKED_SIGNATURES)
    partial_sketches = (
        lines.select(group, signature("line").alias("signature"))
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", col("signature"), capacity).alias(
                "sketch"
            ),
            count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input yields no rows, as there would be no sketch to read.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), capacity).alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    estimates = merged.select(
        inline(top_k).alias("signature", "estimated_lines"), "total_lines"
    )
    return estimates.where(col("estimated_lines") >= col("total_lines") * min_share)


def sample_for_review(messages: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample each rule's distinct messages. Deterministic for the same seed and data."""
    sample_cols = ["rule_id", "task_id", "message_time", "message"]
    population = (
        messages.where(isnotnull("message"))
        .withColumnRenamed("ops_message_pattern_id", "rule_id")
        .select(sample_cols)
        .distinct()
    )
    # Spark applies the limit before and after the shuffle, so no task receives all rows of a rule.
    hash_order = Window.partitionBy("rule_id").orderBy(
        xxhash64(lit(seed), *sample_cols), *sample_cols[1:]
    )
    sampled = population.withColumn("lot", row_number().over(hash_order)).where(
        col("lot") <= size
    )
    population_sizes = population.groupBy("rule_id").agg(count("*").alias("population"))
    return sampled.join(population_sizes, "rule_id").drop("lot")
