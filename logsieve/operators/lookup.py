"""Looks up stored messages by task ID."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from logsieve.plans.joins import join_salted
from logsieve.plans.running import sum_before, with_running_aggregates
from logsieve.plans.scratch import materialize

# Maximum size of an IN list pushed down to the source. Some databases reject longer lists.
_MAX_PUSHDOWN_IDS = 1000


def messages_for_tasks(
    messages: DataFrame, tasks: DataFrame | Iterable[int | None]
) -> DataFrame:
    """Return all messages for `tasks`, a DataFrame with a `task_id` column or an iterable of IDs.

    For a table written by this library, the table's own `lookup` reads less data.
    """
    if not isinstance(tasks, DataFrame):
        tasks = sorted({int(task_id) for task_id in tasks if task_id is not None})
        if len(tasks) <= _MAX_PUSHDOWN_IDS:
            return messages.where(col("task_id").isin(tasks))
    task_id = col("task_id").cast(messages.schema["task_id"].dataType)
    requested_ids = to_task_df(messages.sparkSession, tasks).select(task_id).distinct()
    return join_salted(messages, requested_ids, ["task_id"], "semi").select(
        messages.columns
    )


def to_task_df(
    spark: SparkSession, tasks: DataFrame | Iterable[int | None]
) -> DataFrame:
    """Normalize a DataFrame or iterable of task IDs to a DataFrame with one `task_id` column."""
    if isinstance(tasks, DataFrame):
        return tasks.select(col("task_id").cast("long"))
    return spark.createDataFrame(
        pa.table({"task_id": pa.array(list(tasks), pa.int64())})
    )


def group_by_task(messages: DataFrame, page_size: int = 1000) -> DataFrame:
    """Collect each task's `messages` into an array sorted by time, log and line.

    A task with more than `page_size` messages spans multiple rows, numbered by `page` from 1.
    """
    sort_columns = ["message_time", "log_id", "head_line"]
    fields = [name for name in messages.columns if name != "task_id"]
    # The fingerprint breaks ties deterministically, and the row ID distinguishes exact duplicates.
    with_tiebreakers = materialize(
        messages.withColumns(
            {"fingerprint": xxhash64(*fields), "row_id": monotonically_increasing_id()}
        )
    )
    order = [
        *(name for name in sort_columns if name in fields),
        "fingerprint",
        "row_id",
    ]
    ranked = with_running_aggregates(
        with_tiebreakers, ["task_id"], order, place=sum_before(lit(1))
    )
    page = (floor(col("place") / page_size) + 1).alias("page")
    sorted_rows = sort_array(
        collect_list(struct("place", struct(*fields).alias("row")))
    )
    return ranked.groupBy("task_id", page).agg(sorted_rows.row.alias("messages"))
