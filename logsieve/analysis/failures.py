"""Task failure analysis: rule coverage gaps, task tree rollups and error prioritization."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
)

from logsieve.functions.outcomes import failed, has_level
from logsieve.functions.text import signature
from logsieve.plans.graphs import resolve_forest
from logsieve.plans.scratch import materialize
from logsieve.schemas import ERROR, WARNING

_PICK_SCHEMA = pa.struct(
    [
        ("pick_no", pa.int32()),
        ("signature", pa.string()),
        ("new_tasks", pa.int64()),
        ("covered_tasks", pa.int64()),
    ]
)


def silent_failures(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the failed tasks that have no error messages."""
    per_task = messages.groupBy("task_id").agg(
        count("*").alias("other_messages"),
        count_if(has_level(WARNING)).alias("warnings"),
        count_if(has_level(ERROR)).alias("errors"),
    )
    failures = tasks.where(failed()).select(
        "task_id", "pfw_attempt_id", "execname", "status"
    )
    with_counts = failures.join(per_task, "task_id", "left").fillna(
        0, per_task.columns[1:]
    )
    return with_counts.where(col("errors") == 0).drop("errors")


def task_tree_rollup(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each task's root and depth, with task, error and warning counts for its subtree."""
    per_task = messages.groupBy("task_id").agg(
        count_if(has_level(ERROR)).alias("errors"),
        count_if(has_level(WARNING)).alias("warnings"),
    )
    nodes = tasks.join(per_task, "task_id", "left").select(
        col("task_id").alias("node"),
        col("parent_task_id").alias("parent"),
        lit(1).cast("long").alias("subtree_tasks"),
        coalesce("errors", lit(0)).alias("subtree_errors"),
        coalesce("warnings", lit(0)).alias("subtree_warnings"),
    )
    rollup_cols = nodes.columns[2:]
    return resolve_forest(nodes, rollup_cols).select(
        col("node").alias("task_id"),
        col("root").alias("root_task_id"),
        col("depth").cast("int"),
        *rollup_cols,
    )


def failure_origins(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the failed tasks that have no failed child, each with its last error.

    `top_task_id` is the highest task reachable through failed parents, `hops` levels up.
    """
    failures = tasks.where(failed()).select(
        col("task_id").alias("node"), col("parent_task_id").alias("parent")
    )
    with_failed_child = failures.select(col("parent").alias("node")).distinct()
    origins = (
        resolve_forest(failures)
        .join(with_failed_child, "node", "anti")
        .select(
            col("node").alias("task_id"),
            col("root").alias("top_task_id"),
            col("depth").cast("int").alias("hops"),
        )
    )
    last_error = F.max(struct("message_time", "message")).message.alias("last_error")
    last_errors = messages.where(has_level(ERROR)).groupBy("task_id").agg(last_error)
    return origins.join(last_errors, "task_id", "left")


def failure_cover(
    messages: DataFrame, tasks: DataFrame, max_signatures: int = 10
) -> DataFrame:
    """Select error signatures by greedy set cover, each covering the most remaining failed tasks."""
    errors = messages.where(has_level(ERROR) & isnotnull("message"))
    task_signatures = errors.select(
        "task_id", signature("message").alias("signature")
    ).distinct()
    coverage = materialize(
        task_signatures.join(tasks.where(failed()).select("task_id"), "task_id")
    )

    selected, report_rows, covered_count = [], [], 0
    for pick_no in range(1, max_signatures + 1):
        covered = coverage.where(col("signature").isin(selected)).select("task_id")
        gains = coverage.join(covered, "task_id", "anti").groupBy("signature").count()
        best = gains.orderBy(desc("count"), "signature").first()
        if best is None:
            break
        selected.append(best["signature"])
        covered_count += best["count"]
        report_rows.append((pick_no, best["signature"], best["count"], covered_count))
    report_table = pa.Table.from_struct_array(pa.array(report_rows, _PICK_SCHEMA))
    return messages.sparkSession.createDataFrame(report_table)
