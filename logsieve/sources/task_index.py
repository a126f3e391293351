"""Message tables with a file layout optimized for lookups by task.

Lookups use three levels of data skipping, all built into Spark or Parquet. Partition pruning selects
the tasks' buckets in each load. Rows are sorted by task, so min/max statistics exclude most row
groups. Bloom filters exclude row groups whose range covers an ID that they do not contain.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import xxhash64

from logsieve import schemas
from logsieve.operators.lookup import to_task_df
from logsieve.plans.keys import KeySet, bucket_id, choose_num_buckets
from logsieve.sources.table import Table

ROW_GROUP_BYTES = 8 * 2**20
ROWS_PER_BUCKET = 2_000_000


class MessageTable(Table):
    """A message table keyed by `log_id`, so that a log's rows can be replaced together.

    Each file is sorted by task and has Bloom filters, which requires no shuffle. A lookup opens
    every file but reads only a few row groups.
    """

    def __init__(
        self, spark: SparkSession, path: str, row_group_bytes: int = ROW_GROUP_BYTES
    ):
        super().__init__(spark, path, schemas.MESSAGES, key=["log_id"])
        self._row_group_bytes = row_group_bytes

    def lookup(self, tasks: DataFrame | Iterable[int | None]) -> DataFrame:
        """Return all messages for `tasks`, a DataFrame with `task_id` or an iterable of IDs."""
        task_keys = KeySet(to_task_df(self.spark, tasks), "task_id")
        messages = self._current_rows(
            self.commits.live(), lambda rows: self._of_tasks(rows, task_keys)
        )
        return messages.select(self.schema.names)

    def _of_tasks(self, rows: DataFrame, task_keys: KeySet) -> DataFrame:
        return task_keys.pick(rows)

    def _write_rows(self, rows: DataFrame, path: str) -> None:
        self._writer(rows.sortWithinPartitions("task_id")).parquet(path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        options = {
            "parquet.block.size": self._row_group_bytes,
            "parquet.bloom.filter.enabled#task_id": True,
            # Size each Bloom filter for the actual number of distinct IDs in its row group.
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        return rows.write.options(**options)


class TaskIndex(MessageTable):
    """A `MessageTable` that also buckets each load by task, so a lookup opens few files.

    A load is an `append`: it shuffles and writes only its own rows, is atomic, and is idempotent if
    given a label. The input is read three times, so it should be materialized. After many loads,
    `merge_recent` keeps the number of files to open small.
    """

    _partition_columns = "commit STRING, bucket INT"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
        row_group_bytes: int = ROW_GROUP_BYTES,
    ):
        super().__init__(spark, path, row_group_bytes)
        self._rows_per_bucket = rows_per_bucket

    def _of_tasks(self, rows: DataFrame, task_keys: KeySet) -> DataFrame:
        return task_keys.pick(rows.where(task_keys.in_buckets))

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write_rows(self, rows: DataFrame, path: str) -> None:
        num_buckets = choose_num_buckets(rows.count(), self._rows_per_bucket)
        sort_columns = ["bucket", "task_id", "message_time"]
        # Use range rather than hash partitioning, so that a skewed task spans several files.
        partitioned = rows.withColumn(
            "bucket", bucket_id("task_id", num_buckets)
        ).repartitionByRange(num_buckets, *sort_columns, xxhash64(*rows.columns))
        self._writer(partitioned.sortWithinPartitions(*sort_columns)).parquet(
            path, partitionBy="bucket"
        )
