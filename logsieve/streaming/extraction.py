"""Extract messages from streaming log text.

Per-log state is kept in a bookmark table rather than in Spark's state store. The state store assigns
each key to a single task, so a high-volume log would delay every batch. With a table, a micro-batch
is scanned like any other input, with long logs split across many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from logsieve.jobs.reporting import COUNT_COLUMNS, outcome, output_totals
from logsieve.jobs.resumable import IdleRelease, ManifestReader, ResumableScan
from logsieve.operators.options import has_valid_mode, resolve_log_options
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet
from logsieve.sources.archive import Archive
from logsieve.sources.database import Database
from logsieve.sources.message_store import DatabaseStore, MessageStore
from logsieve.sources.state import KeyedState
from logsieve.sources.task_index import MessageTable
from logsieve.streaming.job import StreamJob, for_each_batch


@dataclass(frozen=True)
class ScanJob(StreamJob):
    """A streaming scan job. While it is stopped, `scan.release` flushes any pending messages."""

    scan: ResumableScan


def extract_live(
    chunks: DataFrame,
    rules: RuleSet,
    output: str,
    idle_policy: IdleRelease | None = None,
) -> ScanJob:
    """Append each message to `messages` exactly once, when its last line arrives.

    Across batches, each log's chunks must first arrive in order. Out-of-order chunks and duplicates
    are written to `stale`. To process out-of-order chunks instead, use `extract_unordered`.
    """
    spark = chunks.sparkSession
    table = MessageTable(spark, f"{output}/messages")
    scan = ResumableScan(spark, output, rules, table.append, idle=idle_policy)
    return ScanJob(
        for_each_batch(chunks, output, scan.receive, [table]), table.read, scan
    )


def extract_into_database(
    chunks: DataFrame, rules: RuleSet, database: Database, output: str
) -> ScanJob:
    """Like `extract_live`, but insert each message into a SQL database exactly once."""
    scan = ResumableScan(
        chunks.sparkSession, output, rules, DatabaseStore(database, output).append
    )
    return ScanJob(
        for_each_batch(chunks, output, scan.receive), database.messages, scan
    )


def monitor_live(
    chunks: DataFrame,
    rules: RuleSet,
    output: str,
    idle_policy: IdleRelease | None = None,
    read_manifest: ManifestReader | None = None,
    database: Database | None = None,
) -> ScanJob:
    """Like `extract_live`, but write to `archive`, `messages` and `rejects` together.

    The job's result is the totals per log. With `read_manifest`, it applies each log's options and
    records its `outcome` as `monitor_logs` does, so that rejected logs are reported too. With a
    `database`, complete messages are also inserted there.
    """
    spark = chunks.sparkSession
    archive = Archive(spark, f"{output}/archive")
    store = MessageStore(spark, output)
    outcomes = KeyedState(spark, f"{output}/outcomes", "log_id STRING, outcome STRING")
    db_store = database and DatabaseStore(database, output)

    def write_messages(messages: DataFrame, label: str) -> None:
        commit_no = store.append(messages, label)
        if db_store:
            db_store.offer(
                store.messages.read_commits(commit_no, commit_no).where("complete"),
                label,
            )

    scan = ResumableScan(spark, output, rules, write_messages, archive, idle_policy)
    tables = [archive, *store.tables]
    if read_manifest is None:
        writer = for_each_batch(chunks, output, scan.receive, tables)
        return ScanJob(writer, lambda: output_totals(archive, store), scan)

    def process_batch(batch: DataFrame, label: str) -> None:
        log_options = materialize(resolve_log_options(batch, read_manifest()))
        outcomes.update(log_options.select("log_id", outcome().alias("outcome")), label)
        scan.receive(batch, label, log_options.where(has_valid_mode()))

    def build_report() -> DataFrame:
        totals = output_totals(archive, store)
        return outcomes.read().join(totals, "log_id", "left").fillna(0, COUNT_COLUMNS)

    return ScanJob(
        for_each_batch(chunks, output, process_batch, tables), build_report, scan
    )


def store_posts(posts: DataFrame, output: str) -> StreamJob:
    """Write each posted message exactly once to `messages` or `rejects`. The result includes both."""
    store = MessageStore(posts.sparkSession, output)
    writer = for_each_batch(posts, output, store.append_posts, store.tables)
    return StreamJob(writer, store.read_both)
