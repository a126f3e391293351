"""A streaming source that reports the size of each log file in a directory, once per micro-batch.

Partitions list the directory in parallel, and the source offset is just the poll timestamp.
`streaming.following` tracks per-file byte offsets in a table, because storing them in Spark's
offset log would send every file name through the driver in every batch.
"""

import json
import sys
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from logsieve.sources.filesystem import Folder
from logsieve.sources.log_folder import plan_listing
from logsieve.sources.plain_files import LISTING_SCHEMA, ListingAssignments, list_files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def watch_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream in which each micro-batch is a full, current `list_logs` snapshot."""
    spark.dataSource.register(LogFolderSource)
    options = {
        "uri": Folder(spark, folder).uri,
        "teams": json.dumps(plan_listing(spark, folder)),
    }
    return spark.readStream.format(LogFolderSource.name()).options(**options).load()


class LogFolderSource(DataSource):
    """Directory listing source with options `uri` and `teams` (listing assignments as JSON)."""

    @classmethod
    def name(cls) -> str:
        return "log_folder"

    def schema(self) -> StructType:
        return from_arrow_schema(LISTING_SCHEMA)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _LogFolderStreamReader(
            self.options["uri"], json.loads(self.options["teams"])
        )


class _LogFolderStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str, teams: ListingAssignments):
        self._uri, self._teams = uri, teams

    def initialOffset(self) -> dict:
        return {"polled_at": 0}

    def latestOffset(self) -> dict:
        return {"polled_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(task_id) for task_id in self._teams[""]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return list_files(self._uri, partition.value, self._teams)
