"""Shared streaming job utilities: the file source, checkpointing and labelled micro-batches."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logsieve.sources.table import Table

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 10


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output so far."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query in the background, triggered every `interval` or `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return self.writer.trigger(**trigger).start()

    def catch_up(self) -> int:
        """Process all available input and block until done. See `await_termination`."""
        return await_termination(self.start())


def await_termination(query: StreamingQuery) -> int:
    """Wait for the query to end. Warn about rows dropped by watermarks and return their count."""
    total_dropped = 0
    last_reported_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            num_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if num_dropped and progress.batchId > last_reported_id:
                log.warning(
                    "Batch %d dropped %d rows that came too late",
                    progress.batchId,
                    num_dropped,
                )
                total_dropped = total_dropped + num_dropped
                last_reported_id = progress.batchId
    return total_dropped


def read_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the Parquet files that land in `folder` or its subdirectories."""
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


def create_checkpointed_writer(stream: DataFrame, output: str) -> DataStreamWriter:
    """Return a writer that checkpoints its progress and state under the job's output directory."""
    return stream.writeStream.option("checkpointLocation", f"{output}/progress")


def for_each_batch(
    stream: DataFrame,
    output: str,
    handler: Callable[[DataFrame, str], object],
    tables: Sequence[Table] = (),
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each micro-batch and its commit label.

    The label is an idempotency key: unique to the batch, and unchanged on replay after a failure.
    Recent commits in `tables` are merged after each batch to limit how many readers must open.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}-{batch_id}")
        for table in tables:
            table.merge_recent()

    return create_checkpointed_writer(stream, output).foreachBatch(process_batch)
