"""Queries that replay a site's stored tables through streaming jobs in batches, with restarts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logsieve.functions.times import epoch_micros
from logsieve.jobs.resumable import IdleRelease
from logsieve.plans.scratch import create_scratch_folder
from logsieve.sources.message_store import MessageStore
from logsieve.sources.site import Site
from logsieve.streaming import dashboards, extraction
from logsieve.streaming.archiving import archive_live
from logsieve.streaming.following import scan_growing_files, scan_landing_files
from logsieve.streaming.ordering import divert_late_chunks
from logsieve.streaming.replay import FileReplay, GrowthReplay, TableReplay, run_replay
from logsieve.streaming.revision import extract_unordered

IDLE_POLICY = IdleRelease(after=timedelta(minutes=10))


def stream_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract messages from a stream, carrying incomplete messages across micro-batches."""
    site = Site(spark, folder)
    chunks = _replay_in_log_order(site.chunks)
    return run_replay(
        extraction.extract_live(chunks.stream, site.load_rules(), _output(spark)),
        [chunks],
    )


def stream_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Write one stream to the archive, message and reject sinks, and return their totals."""
    site = Site(spark, folder)
    chunks = _replay_in_log_order(site.chunks)
    job = extraction.monitor_live(chunks.stream, site.load_rules(), _output(spark))
    return run_replay(job, [chunks]).drop("stored_errors")


def stream_monitor_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Like `stream_sinks`, but apply the options and rules that each log was opened with."""
    site = Site(spark, folder)
    chunks = _replay_in_log_order(site.chunks)
    rules = site.with_configs(site.load_rules())
    job = extraction.monitor_live(
        chunks.stream, rules, _output(spark), read_manifest=lambda: site.manifest
    )
    return run_replay(job, [chunks])


def stream_archive_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Archive text by log name as logs are opened and written, then read it back."""
    site = Site(spark, folder)
    open_events = _replay_by_time(site.manifest, "opened_at")
    chunks = TableReplay(site.chunks, col("chunk_seq"), not_before=open_events.schedule)
    job = archive_live(
        open_events.stream, chunks.stream, site.load_filters(), _output(spark)
    )
    return run_replay(job, [open_events, chunks])


def stream_idle_flush(spark: SparkSession, folder: str) -> DataFrame:
    """Extract from a stream, flushing incomplete messages on idle timeout and at end of input."""
    site = Site(spark, folder)
    chunks = _replay_in_log_order(site.chunks)
    job = extraction.extract_live(
        chunks.stream, site.load_rules(), _output(spark), IDLE_POLICY
    )
    run_replay(job, [chunks])
    job.scan.release("end-of-input")
    return job.result()


def stream_unordered_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Replay chunks in ingestion order, keeping the message table correct despite late arrivals."""
    site = Site(spark, folder)
    chunks = _replay_by_time(site.chunks)
    return run_replay(
        extract_unordered(chunks.stream, site.load_rules(), _output(spark)), [chunks]
    )


def stream_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Watch a folder and scan each finished log once on arrival."""
    site = Site(spark, folder)
    files = FileReplay(site.table("log_files"))
    rules = site.load_rules()
    job = scan_landing_files(
        spark, files.inbox, lambda: site.manifest, rules, _output(spark)
    )
    return run_replay(job, [files])


def stream_growing_logs(spark: SparkSession, folder: str, steps: int = 4) -> DataFrame:
    """Tail growing log files and store each message once its last line arrives.

    The files are written in `steps` equal increments and then marked as finished. `stored_round`
    is the 1-based step in which each message was stored.
    """
    site = Site(spark, folder)
    output_path = _output(spark)
    files = GrowthReplay(site.table("log_files"), steps)
    rules = site.load_rules()
    message_table = MessageStore(spark, output_path).messages
    stored_round = lit(1)
    for step in range(1, steps + 2):
        files.grow(step)
        scan_growing_files(
            spark, files.inbox, lambda: site.manifest, rules, output_path
        ).catch_up()
        stored_round += (col("commit_no") > message_table.commits.last_number()).cast(
            "int"
        )
    stored_messages = message_table.read_commits(1, message_table.commits.last_number())
    return stored_messages.withColumn("stored_round", stored_round).drop("commit_no")


def stream_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Store posted messages as they arrive and return both stored and rejected rows."""
    posts = _replay_by_time(Site(spark, folder).posts)
    return run_replay(extraction.store_posts(posts.stream, _output(spark)), [posts])


def stream_late_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Divert and return chunks that arrive after a later chunk of the same log."""
    chunks = _replay_by_time(Site(spark, folder).chunks)
    late_chunks = run_replay(
        divert_late_chunks(chunks.stream, _output(spark)), [chunks]
    )
    return late_chunks.select(
        "log_id", "chunk_seq", "ingest_time", "text", "passed_seq"
    )


def stream_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly counts of matching lines by level."""
    site = Site(spark, folder)
    chunks = _replay_by_time(site.chunks)
    return run_replay(
        dashboards.count_hits(chunks.stream, site.load_rules(), _output(spark)),
        [chunks],
    )


def stream_error_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when an attempt logs five or more error lines within ten minutes."""
    site = Site(spark, folder)
    chunks = _replay_by_time(site.chunks)
    job = dashboards.alert_on_errors(chunks.stream, site.load_rules(), _output(spark))
    return run_replay(job, [chunks])


def stream_task_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a status table with each task's message counts and latest error."""
    messages = _replay_by_time(Site(spark, folder).messages, "message_time")
    return run_replay(
        dashboards.track_task_status(messages.stream, _output(spark)), [messages]
    )


def stream_posted_error_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each posted error with the error lines that its task logged shortly before it."""
    site = Site(spark, folder)
    chunks = _replay_by_time(site.chunks)
    posts = _replay_by_time(site.posts)
    job = dashboards.attach_evidence(
        chunks.stream, posts.stream, site.load_rules(), _output(spark)
    )
    return run_replay(job, [chunks, posts])


def _replay_in_log_order(chunks: DataFrame) -> TableReplay:
    return TableReplay(chunks, col("chunk_seq"))


def _replay_by_time(df: DataFrame, time_col: str = "ingest_time") -> TableReplay:
    return TableReplay(df, epoch_micros(col(time_col)))


def _output(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")
