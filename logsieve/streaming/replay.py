"""Replays stored tables unchanged through a streaming job, for backfills or testing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    length,
    lit,
    percentile_approx,
    pmod,
    substring,
)

from logsieve.plans.joins import join_salted
from logsieve.plans.scratch import create_scratch_folder
from logsieve.plans.settings import (
    SHUFFLE_PARTITIONS_KEY,
    overridden,
    get_shuffle_partitions,
)
from logsieve.session import STREAM_SETTINGS
from logsieve.sources.filesystem import Folder
from logsieve.sources.log_folder import write_log_files
from logsieve.sources.plain_files import FINISHED_MARKER
from logsieve.streaming.job import StreamJob, await_termination, read_stream

NUM_DELIVERIES = 3

_MIN_FILE_ROWS = 5_000
_ROWS_PER_STATE_PARTITION = 250_000


class TableReplay:
    """Replays a table into `stream` in roughly equal batches, split by numeric `arrival_order`.

    `not_before` maps each `log_id` to the earliest `delivery` that may contain its rows.
    `schedule` holds the input rows with their assigned `delivery` number.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_order: Column,
        num_deliveries: int = NUM_DELIVERIES,
        not_before: DataFrame | None = None,
    ):
        self.deliveries = num_deliveries
        self.spark = rows.sparkSession
        self._folder = create_scratch_folder(self.spark, "replay")

        quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
        bounds, self.rows = rows.agg(
            percentile_approx(arrival_order, quantiles, 100), count("*")
        ).first()
        exceeds_bound = (
            (arrival_order > bound).cast("int") for bound in (bounds or [])[:-1]
        )
        self.schedule = rows.withColumn("delivery", sum(exceeds_bound, lit(0)))
        if not_before is not None:
            earliest_df = not_before.select("log_id", col("delivery").alias("earliest"))
            joined_df = join_salted(self.schedule, earliest_df, ["log_id"], "left")
            delivery = greatest("delivery", "earliest").alias("delivery")
            self.schedule = joined_df.select(*rows.columns, delivery)
        # Write enough files for all cores to read each delivery in parallel.
        files = num_deliveries * self.spark.sparkContext.defaultParallelism
        (
            self.schedule.write.option(
                "maxRecordsPerFile", max(self.rows // files, _MIN_FILE_ROWS)
            ).parquet(f"{self._folder}/pending", partitionBy="delivery")
        )

        Folder(self.spark, f"{self._folder}/inbox").create()
        self.stream = read_stream(
            self.spark, f"{self._folder}/inbox", rows.schema.toDDL()
        )

    def deliver(self, delivery_index: int) -> None:
        """Moves one delivery's partition into the stream's input folder."""
        pending = Folder(
            self.spark, f"{self._folder}/pending/delivery={delivery_index}"
        )
        if pending.names():
            pending.move_to(f"{self._folder}/inbox/{delivery_index}")


class FileReplay:
    """Writes collected logs as files to the `inbox` folder, in batches."""

    def __init__(self, files: DataFrame, num_deliveries: int = NUM_DELIVERIES):
        self.deliveries = num_deliveries
        self.spark = files.sparkSession
        self.rows = files.count()
        self.inbox = create_scratch_folder(self.spark, "inbox")
        self._files = files

    def deliver(self, delivery_index: int) -> None:
        """Writes the log files whose `log_id` hashes to the given delivery."""
        delivery = pmod(F.hash("log_id"), self.deliveries)
        write_log_files(self._files.where(delivery == delivery_index), self.inbox)


class GrowthReplay:
    """Appends collected logs to files in `inbox`, in equal steps that may end at any byte."""

    def __init__(self, files: DataFrame, num_steps: int):
        self.steps = num_steps
        self.inbox = create_scratch_folder(files.sparkSession, "inbox")
        self._files = files

    def grow(self, step: int) -> None:
        """Extends every file up to `step`. Past the last step, writes the finished marker."""
        if step > self.steps:
            Folder(self._files.sparkSession, self.inbox).claim(FINISHED_MARKER)
            return
        content = col("file_text").cast("binary")
        num_bytes = floor(length(content).cast("long") * step / self.steps).cast("int")
        prefixes_df = self._files.withColumn(
            "file_text", substring(content, 1, num_bytes)
        )
        write_log_files(prefixes_df, self.inbox, append=True)


def run_replay(
    job: StreamJob, replays: Sequence[TableReplay | FileReplay]
) -> DataFrame:
    """Replays all deliveries, restarting the job for each one, and returns its result.

    Adaptive query execution cannot coalesce streaming state partitions, and each one writes files
    in every micro-batch. Small replays are therefore capped at one partition per core.
    """
    spark = replays[0].spark
    rows = sum(replay.rows for replay in replays)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, rows // _ROWS_PER_STATE_PARTITION
    )
    settings = {
        SHUFFLE_PARTITIONS_KEY: str(min(num_partitions, get_shuffle_partitions(spark))),
        **STREAM_SETTINGS,
    }
    for delivery_index in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            replay.deliver(delivery_index)
        with overridden(spark, settings):
            running_job = job.start()
        await_termination(running_job)
    return job.result()
