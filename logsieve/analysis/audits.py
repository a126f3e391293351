"""Reconcile ingested log chunks and stored messages against the site's other records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from logsieve.functions.outcomes import has_level
from logsieve.operators.lines import CHUNK_KEY, arrange_chunks
from logsieve.plans.joins import prepare_for_skew_join
from logsieve.plans.running import add_running_aggregates_to_blocks, min_after
from logsieve.schemas import INLINE_RULE_ID, LEVELS, MESSAGE_KEY, POSTED_RULE_ID


def audit_log_intake(
    chunks: DataFrame, files: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Report each known log's manifest status and duplicate, late and mislabelled chunk counts."""
    labels = struct("task_id", "pfw_attempt_id", "execname", "log_file")
    chunk_metadata = chunks.select(
        *CHUNK_KEY,
        "ingest_time",
        labels.alias("labels"),
        isnull("text").alias("no_text"),
    )
    arrivals = add_running_aggregates_to_blocks(
        arrange_chunks(chunk_metadata), overtaken=min_after("ingest_time")
    ).rows
    per_labels = arrivals.groupBy("log_id", "labels").agg(
        count("*").alias("chunks"),
        count_if("no_text").alias("null_texts"),
        count_if(col("overtaken") < col("ingest_time")).alias("late_chunks"),
    )
    manifest_labels = manifest.select("log_id", labels.alias("opened_with"))
    relabelled = when(col("labels") != col("opened_with"), col("chunks"))
    per_log = (
        per_labels.join(manifest_labels, "log_id", "full")
        .groupBy("log_id")
        .agg(
            bool_or(isnotnull("opened_with")).alias("listed"),
            *(
                F.sum(name).alias(name)
                for name in ("chunks", "null_texts", "late_chunks")
            ),
            F.sum(relabelled).alias("relabelled"),
        )
    )
    file_status = files.select("log_id", isnotnull("file_text").alias("has_file"))
    count_cols = ["chunks", "repeats", "null_texts", "late_chunks", "relabelled"]
    return (
        per_log.join(chunks.groupBy("log_id").count(), "log_id", "left")
        .join(file_status, "log_id", "full")
        .withColumn("repeats", col("count") - col("chunks"))
        .select("log_id", "listed", "has_file", *count_cols)
        .fillna(0)
        .fillna(False)
    )


def audit_message_table(
    messages: DataFrame, tasks: DataFrame, match_rules: DataFrame
) -> DataFrame:
    """Count the stored messages that fail data quality checks, by task and `problem`."""
    rule_id = col("ops_message_pattern_id")
    n_rows = col("n_rows")
    unknown_rule = isnull("id") & ~rule_id.isin(POSTED_RULE_ID, INLINE_RULE_ID)
    per_attempt = (
        messages.join(match_rules.select("id"), rule_id == col("id"), "left")
        .groupBy("task_id", "pfw_attempt_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(unknown_rule).alias("unknown_rule"),
            count_if(~has_level(*LEVELS).eqNullSafe(True)).alias("bad_level"),
        )
    )
    recorded_attempts = tasks.select(
        "task_id", col("pfw_attempt_id").alias("recorded_attempt")
    )
    problem_counts = {
        "unknown_task": when(isnull("recorded_attempt"), n_rows),
        "wrong_attempt": when(col("recorded_attempt") != col("pfw_attempt_id"), n_rows),
        "unknown_rule": col("unknown_rule"),
        "bad_level": col("bad_level"),
    }
    checked = per_attempt.join(recorded_attempts, "task_id", "left").withColumns(
        problem_counts
    )
    problems = checked.unpivot(
        "task_id", list(problem_counts), "problem", "n_rows"
    ).where(n_rows > 0)

    per_key_and_task = (
        messages.dropna(subset=MESSAGE_KEY).groupBy(*MESSAGE_KEY, "task_id").count()
    )
    per_key = per_key_and_task.groupBy(MESSAGE_KEY).agg(F.sum("count").alias("n_rows"))
    duplicates = per_key_and_task.join(
        prepare_for_skew_join(per_key.where(n_rows > 1)), MESSAGE_KEY, "semi"
    ).select(
        "task_id", lit("repeated_key").alias("problem"), col("count").alias("n_rows")
    )
    all_problems = problems.unionByName(duplicates)
    return all_problems.groupBy("task_id", "problem").agg(F.sum(n_rows).alias("n_rows"))
