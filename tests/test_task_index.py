"""Looking up a few tasks scans only a fraction of a message table, after any number of loads."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_name,
    lit,
    md5,
    pmod,
    when,
    xxhash64,
)

from logsieve import TaskIndex, messages_for_tasks, schemas
from logsieve.sources import table as table_module
from logsieve.sources.filesystem import Folder
from logsieve.sources.task_index import MessageTable
from tests.builders import frame, message, collect_sorted_rows
from tests.metrics import collect_query_metrics

NUM_ROWS = 60_000


def load(spark, batch_id: int, task_id=None):
    """Generate a batch of messages, by default with even task IDs in pseudorandom order."""
    task_id = pmod(xxhash64("id"), lit(5000)) * 2 if task_id is None else task_id
    ids_df = spark.range(
        batch_id * NUM_ROWS, (batch_id + 1) * NUM_ROWS, numPartitions=2
    )
    base_df = ids_df.join(broadcast(frame(spark, [message()], schemas.MESSAGES)))
    return base_df.withColumns({"task_id": task_id, "message": md5(F.bin("id"))}).drop(
        "id"
    )


@pytest.fixture
def index(spark, tmp_path):
    return TaskIndex(spark, str(tmp_path), rows_per_bucket=4000, row_group_bytes=32_000)


def test_lookup_prunes_most_files_and_row_groups_after_every_load(
    spark, index, tmp_path
):
    assert index.lookup([1]).count() == 0
    task_ids_df = frame(spark, [{"task_id": 10}, {"task_id": 5000}, {}], "task_id INT")
    for batch_id in range(3):
        index.append(load(spark, batch_id), f"load-{batch_id}")
        for task_ids in ([10, 5000], task_ids_df):
            metrics = collect_query_metrics(index.lookup(task_ids))
            assert (
                metrics["rows"]
                == messages_for_tasks(index.read(), [10, 5000]).count()
                > 0
            )
            assert metrics["rows_read"] < 0.04 * NUM_ROWS * (batch_id + 1)
            assert metrics["files_read"] < 0.25 * len(list(tmp_path.rglob("part-*")))


def test_bloom_filters_skip_absent_task_ids_within_stored_range(spark, tmp_path):
    table = MessageTable(spark, str(tmp_path), row_group_bytes=32_000)
    table.append(load(spark, 0))
    assert (
        collect_query_metrics(table.lookup(range(1, 10_000, 200)))["rows_read"]
        < 0.25 * NUM_ROWS
    )
    assert collect_query_metrics(table.lookup([4001]))["rows_read"] == 0
    assert 0 < collect_query_metrics(table.lookup([4000]))["rows_read"] < 0.1 * NUM_ROWS


def test_duplicate_interrupted_or_empty_load_adds_no_rows(spark, index, monkeypatch):
    monkeypatch.setattr(table_module, "_COMMITS_PER_MERGE", 2)
    rows = [message(None), message(None), message("é", task_id=-(2**63), log_id="a")]
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "claim")
        index.append(frame(spark, rows, schemas.MESSAGES), "load")
    for batch, label in (([], "empty"), (rows, "load"), (rows, "load")):
        index.append(frame(spark, batch, schemas.MESSAGES), label)
        index.merge_recent()
    for task_ids in ([1, 1, None, -(2**63)], [-(2**63), *range(20_000)]):
        assert collect_sorted_rows(index.lookup(task_ids)) == collect_sorted_rows(rows)
    assert index.lookup([]).count() == 0


def test_skewed_task_is_split_across_multiple_files(spark, index):
    index.append(load(spark, 0, when(col("id") % 3 > 0, col("id")).otherwise(-1)))
    rows_per_file = index.lookup([-1]).groupBy(input_file_name()).count().collect()
    assert sum(count for _, count in rows_per_file) == NUM_ROWS // 3
    assert max(count for _, count in rows_per_file) < 2 * 4000
