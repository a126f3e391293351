"""Maintain an archive by file name while logs are being opened and written.

Logs that share a file name are concatenated in the order they were opened, but their chunks arrive
interleaved. Text is therefore stored append-only by `log_id`, and a table of open events maps each
name to its logs. Overwriting a name takes one small row, and late text is still ordered correctly.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from logsieve import schemas
from logsieve.jobs.archiving import report_refused, surviving_logs
from logsieve.operators.lines import arrange_chunks, number_lines
from logsieve.operators.options import has_valid_mode
from logsieve.plans.joins import join_salted
from logsieve.plans.running import sum_before, with_running_aggregates
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet
from logsieve.sources.archive import Archive
from logsieve.sources.state import KeyedState
from logsieve.streaming.job import StreamJob, for_each_batch

# Maximum number of logs for shard pruning. More would touch most shards anyway.
_MAX_FILTER_LOGS = 100


class LiveArchive:
    """An incremental archive. After each `receive`, it matches `archive_by_name` on all input so far."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.text = Archive(spark, f"{output}/text")
        self.openings = KeyedState(spark, f"{output}/openings", schemas.LOG_MANIFEST)
        self.written = KeyedState(
            spark, f"{output}/written", "log_id STRING, written_seq BIGINT"
        )

    def receive(
        self, open_events: DataFrame, chunks: DataFrame, rules: RuleSet, label: str
    ) -> None:
        """Ingest manifest rows and chunks. A log's chunks must arrive in order, after its open event."""
        if self.written.has_update(label):
            return
        report_refused(open_events, self.output, label)
        self.openings.update(
            open_events.where(has_valid_mode() & isnotnull("log_file")), label
        )
        opened_logs = self.openings.of(chunks).select("log_id")
        log_state = materialize(
            opened_logs.join(self.written.of(chunks), "log_id", "left")
        )

        is_new = isnull("written_seq") | (col("chunk_seq") > col("written_seq"))
        new_chunks = arrange_chunks(chunks).join(log_state).where(is_new)
        lines = number_lines(new_chunks, rules).select(
            col("log_id").alias("name"), "line_no", "line"
        )
        self.text.for_lines_in(new_chunks.blocks).append(lines, label)
        max_seqs = chunks.groupBy("log_id").agg(F.max("chunk_seq").alias("chunk_seq"))
        updates = max_seqs.join(log_state, "log_id").where(is_new)
        self.written.update(
            updates.select("log_id", col("chunk_seq").alias("written_seq")), label
        )

    def read(self, name: str | None = None) -> DataFrame:
        """Return `log_file`, 1-based `file_line` and `line` for one file name, or all by default."""
        open_events = self.openings.read()
        lines = self.text.read()
        if name is not None:
            open_events = open_events.where(col("log_file") == name)
            logs = surviving_logs(open_events).take(_MAX_FILTER_LOGS + 1)
            if len(logs) <= _MAX_FILTER_LOGS:
                lines = self.text.read_log(*(log.log_id for log in logs))
        lines = lines.withColumnRenamed("name", "log_id")
        line_counts = lines.groupBy("log_id").count()
        logs_with_counts = materialize(
            surviving_logs(open_events).join(line_counts, "log_id")
        )
        offsets = with_running_aggregates(
            logs_with_counts,
            ["log_file"],
            ["opened_at", "log_id"],
            before=sum_before("count"),
        )
        joined = join_salted(
            lines, offsets.select("log_id", "log_file", "before"), ["log_id"]
        )
        file_line = (col("before") + col("line_no")).alias("file_line")
        return joined.select("log_file", file_line, "line")


@dataclass(frozen=True)
class ArchiveJob(StreamJob):
    """A streaming job that writes to `archive`."""

    archive: LiveArchive


def archive_live(
    open_events: DataFrame, chunks: DataFrame, rules: RuleSet, output: str
) -> ArchiveJob:
    """Write a stream of manifest rows and a stream of chunks to a `LiveArchive`."""
    archive = LiveArchive(chunks.sparkSession, output)
    events = open_events.select(struct("*").alias("opening")).unionByName(
        chunks.select(struct("*").alias("chunk")), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        batch_opens, batch_chunks = (
            batch.dropna(subset=kind).select(f"{kind}.*") for kind in events.columns
        )
        archive.receive(batch_opens.distinct(), batch_chunks, rules, label)

    writer = for_each_batch(events, output, process_batch, [archive.text])
    return ArchiveJob(writer, archive.read, archive)
