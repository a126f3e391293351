"""Resumable incremental scan of growing logs, for both scheduled batch runs and streaming."""

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    date_add,
    greatest,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from logsieve import schemas
from logsieve.functions.times import ntz_literal
from logsieve.operators.incremental import (
    BOOKMARK_SCHEMA,
    IncrementalScanResult,
    flush_open_messages,
    scan_incremental,
    find_stale_chunks,
)
from logsieve.operators.lines import arrange_chunks
from logsieve.operators.options import with_config_rules
from logsieve.plans.joins import join_lookup, join_salted
from logsieve.plans.scratch import materialize, create_scratch_folder
from logsieve.rules import RuleSet
from logsieve.sources.archive import Archive
from logsieve.sources.state import KeyedState
from logsieve.sources.table import Table

# Receives a run's messages and label. Must be idempotent, skipping labels it has already written.
MessageSink = Callable[[DataFrame, str], object]

# Returns the current manifest, which grows while a scan is running.
ManifestReader = Callable[[], DataFrame]


@dataclass(frozen=True)
class IdleRelease:
    """Idle timeout that flushes an open message once its log is idle for longer than `after`.

    By default, the timeout is only detected when the log's next chunk arrives. If no chunk of a
    live feed ever lags the latest by more than `max_delay`, timestamps from other logs trigger it
    too. Neither case uses wall-clock time, so a replay produces the same messages.

    With `max_delay` set, a log's state can also be evicted after it is idle for `forget_after`,
    which bounds the state size by the number of active logs. If an evicted log resumes, it restarts
    at line 1.
    """

    after: timedelta
    max_delay: timedelta | None = None
    forget_after: timedelta | None = None

    def __post_init__(self) -> None:
        if self.forget_after is not None and self.max_delay is None:
            raise ValueError(
                "Only a feed with a max_delay tells when a log can be forgotten"
            )

    def expiry(self) -> Column | None:
        """Return a bookmark's expiry time: for flushing if a message is open, else for eviction."""
        if self.max_delay is None:
            return None
        last_seen_at = col("last.heard_at")
        expiry = when(col("last.owed") > 0, last_seen_at)
        if self.forget_after is None:
            return expiry
        # Round up to whole days to keep the number of expiry buckets small.
        next_day = date_add((last_seen_at + lit(self.forget_after)).cast("date"), 1)
        return expiry.otherwise(next_day.cast("timestamp_ntz"))


class ResumableScan:
    """Incremental scan that stores each log's bookmark in a `KeyedState` under `folder`.

    A run writes its outputs first and commits its bookmarks last, all under the run's label.
    Retrying an interrupted run starts from the same bookmarks and writes only what is missing.
    A run reads and writes bookmarks only for the logs it processes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleSet,
        sink: MessageSink,
        archive: Archive | None = None,
        idle: IdleRelease | None = None,
    ):
        expires = idle.expiry() if idle else None
        self.bookmarks = KeyedState(
            spark, f"{folder}/bookmarks", BOOKMARK_SCHEMA, expires=expires
        )
        self.stale = Table(spark, f"{folder}/stale", schemas.LOG_CHUNKS, key=["log_id"])
        self.rules = rules
        self.sink = sink
        self.archive = archive
        self.idle = idle

    def using(self, rules: RuleSet, sink: MessageSink) -> "ResumableScan":
        """Return a shallow copy of this scan with the given rules and sink."""
        new_scan = copy(self)
        new_scan.rules, new_scan.sink = rules, sink
        return new_scan

    def run(self, chunks: DataFrame, label: str) -> None:
        """Scan new chunks. Each log's chunks must arrive in order across runs."""
        if not self.bookmarks.has_update(label):
            self._scan(chunks, self._bookmarks_of(chunks), label, None)

    def receive(
        self,
        chunks: DataFrame,
        label: str,
        options: DataFrame | None = None,
        min_seqs: DataFrame | None = None,
    ) -> None:
        """Like `run`, but for a live feed. Chunks that arrive too late to scan go to `stale`.

        If `options` is given, only the logs it lists are scanned, each using its `usedb` and
        `config_id`, plus its `archived` flag when archiving. Callers that already have the minimum
        `chunk_seq` per `log_id` can pass it as `min_seqs` to avoid extra passes over the chunks.
        """
        if not self.bookmarks.has_update(label):
            min_seqs = chunks if min_seqs is None else min_seqs
            bookmarks = self._bookmarks_of(min_seqs)
            stale = (
                find_stale_chunks(chunks, bookmarks, min_seqs)
                if self.bookmarks.version
                else None
            )
            if stale is not None:
                self.stale.append(stale, label)
                self.stale.merge_recent()
            self._scan(chunks, bookmarks, label, options)
        if self.idle and self.idle.max_delay is not None:
            (latest_time,) = chunks.agg(F.max("ingest_time")).first()
            if latest_time is not None:
                self.release(
                    f"{label}-idle", latest_time - self.idle.max_delay - self.idle.after
                )

    def release(self, label: str, silent_since: datetime | None = None) -> None:
        """Flush open messages as incomplete, for all logs or those idle since `silent_since`."""
        if silent_since is None:
            expired = self.bookmarks.read()
        elif self.bookmarks.expires is None:
            expired = self.bookmarks.read().where(
                col("last.heard_at") < ntz_literal(silent_since)
            )
        else:
            expired = self.bookmarks.expiring(silent_since)
        self._release(expired, label, silent_since)

    def release_logs(self, logs: DataFrame, label: str) -> None:
        """Flush the open message of each given `log_id` as incomplete because its log has ended."""
        self._release(self.bookmarks.of(logs), label)

    def _release(
        self, bookmarks: DataFrame, label: str, watermark: datetime | None = None
    ) -> None:
        open_bookmarks = materialize(bookmarks.where(col("last.owed") > 0))
        self._save(flush_open_messages(open_bookmarks), label, watermark)

    def _bookmarks_of(self, chunks: DataFrame) -> DataFrame:
        bookmarks = self.bookmarks.of(chunks)
        return materialize(bookmarks) if self.bookmarks.version else bookmarks

    def _scan(
        self,
        chunks: DataFrame,
        bookmarks: DataFrame,
        label: str,
        options: DataFrame | None,
    ) -> None:
        arranged = arrange_chunks(chunks)
        rules = self.rules
        archived = lit(True)
        if options is not None:
            arranged = arranged.join(with_config_rules(options, rules))
            rules = rules.chosen_per_log()
            archived = col("archived")
        keep_lines = None if self.archive is None else archived
        idle_after = self.idle.after if self.idle else None
        result = scan_incremental(arranged, bookmarks, rules, idle_after, keep_lines)
        if self.archive is not None:
            lines = result.lines.withColumnRenamed("log_id", "name")
            self.archive.for_lines_in(arranged.blocks).append(lines, label)
        self._save(result, label)

    def _save(
        self,
        result: IncrementalScanResult,
        label: str,
        watermark: datetime | None = None,
    ) -> None:
        self.sink(result.messages, label)
        self.bookmarks.update(result.bookmarks, label, watermark)


def scan_day_by_day(chunks: DataFrame, rules: RuleSet, output: str) -> Table:
    """Backfill unprocessed chunks with one run per day and return the messages table.

    A chunk is due on the day by which it and all earlier chunks of its log have arrived. Each
    message is stored with the `run_day` that completed it. Bookmarks determine which chunks are
    new, so this can be called again whenever the logs have grown, even within the same day.

    Each run first records its end offset for every log. If it is interrupted, the next call
    completes that run with the same offsets before processing newer chunks.
    """
    spark = chunks.sparkSession
    table = Table(spark, f"{output}/messages", schemas.MESSAGES + ", run_day DATE")

    def write_messages(messages: DataFrame, label: str) -> None:
        day = lit(label.partition(".")[0]).cast("date")
        table.append(messages.withColumn("run_day", day), label)

    scan = ResumableScan(spark, output, rules, write_messages)
    runs = Table(spark, f"{output}/runs", "log_id STRING, last_seq BIGINT")
    for last_run in runs.commits.all()[-1:]:
        if not scan.bookmarks.has_update(last_run.label):
            with_offsets = join_salted(
                chunks, runs.read_commits(last_run.number, last_run.number), ["log_id"]
            )
            planned_chunks = with_offsets.where(col("chunk_seq") <= col("last_seq"))
            scan.run(planned_chunks.select(chunks.columns), last_run.label)

    backlog = _partition_by_due_day(chunks, scan.bookmarks.read())
    for (day,) in backlog.select("due_day").distinct().orderBy("due_day").collect():
        day_chunks = backlog.where(col("due_day") == day).drop("due_day")
        label = f"{day.isoformat()}.{runs.commits.last_number() + 1}"
        runs.append(
            day_chunks.groupBy("log_id").agg(F.max("chunk_seq").alias("last_seq")),
            label,
        )
        scan.run(day_chunks, label)
    return table


def _partition_by_due_day(chunks: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Stage unprocessed chunks partitioned by `due_day`, so each run reads only its partition."""
    spark = chunks.sparkSession
    chunk_seq = col("chunk_seq")
    new_chunks = chunks.withColumn("day", to_date("ingest_time"))
    if not bookmarks.isEmpty():
        last_scanned_seq = col("last.chunk_seq").alias("scanned")
        offsets = materialize(
            bookmarks.select("log_id", last_scanned_seq, "last.heard_at")
        )
        is_new = isnull("scanned") | (chunk_seq > col("scanned"))
        new_chunks = join_lookup(chunks, offsets, ["log_id"], "left").where(is_new)
        new_chunks = new_chunks.withColumn(
            "day", to_date(greatest("heard_at", "ingest_time"))
        )
    with_delays = join_lookup(
        new_chunks, materialize(_find_delays(new_chunks)), ["log_id"], "left"
    )
    blocked_until = array_max(
        F.filter("delays", lambda delay: delay.first <= chunk_seq).day
    )
    backlog = with_delays.select(
        *chunks.columns, greatest("day", blocked_until).alias("due_day")
    )
    path = f"{create_scratch_folder(spark, 'backlog')}/chunks"
    backlog.write.partitionBy("due_day").parquet(path)
    return spark.read.schema(backlog.schema).parquet(path)


def _find_delays(chunks: DataFrame) -> DataFrame:
    """For each log with late chunks, list the days whose `first` chunk blocks an earlier `day`.

    Works on one aggregated row per log and day, which avoids shuffling or sorting the log text.
    """
    seq_ranges = chunks.groupBy("log_id", "day").agg(
        F.min("chunk_seq").alias("first"), F.max("chunk_seq").alias("last")
    )
    prior_days = (
        Window.partitionBy("log_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    late = seq_ranges.withColumn("reached", F.max("last").over(prior_days)).where(
        "first < reached"
    )
    return late.groupBy("log_id").agg(
        collect_list(struct("first", "day")).alias("delays")
    )
