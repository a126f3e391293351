"""Jobs that read log files, write the archive and message table, and look up messages.

The database queries create their own tables, so they require a fresh database. Without a JDBC URL
they use an embedded in-process database, which only works with a local Spark session.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, size, to_json

from logsieve import schemas
from logsieve.analysis.archive_search import search_archive
from logsieve.functions.times import ntz_literal
from logsieve.jobs import finished_logs, maintenance, rejects
from logsieve.jobs.archiving import archive_by_name, archived_logs, prune_archive
from logsieve.jobs.monitor import monitor_site
from logsieve.jobs.resumable import scan_day_by_day
from logsieve.operators import lookup, messages
from logsieve.plans.joins import join_salted
from logsieve.plans.scratch import create_managed_folder, create_scratch_folder
from logsieve.queries.extraction import extract_messages
from logsieve.sources.archive import Archive
from logsieve.sources.database import MESSAGE_TABLE, Database
from logsieve.sources.log_folder import write_log_files
from logsieve.sources.message_store import DatabaseStore, MessageStore
from logsieve.sources.site import Site
from logsieve.sources.task_index import TaskIndex

# Default retention cutoff: notices from before this time have expired.
NOTICE_RETENTION_CUTOFF = datetime(2025, 3, 8)

# Default retention cutoff: logs of tasks that succeeded before this time have expired.
LOG_RETENTION_CUTOFF = datetime(2025, 3, 26)

# Posts ingested at or after this time are written to the database in a second load.
SECOND_LOAD_START = datetime(2025, 3, 25)

# End times of the incremental index loads. A final load covers the remaining messages.
LOAD_END_TIMES = (datetime(2025, 3, 8), datetime(2025, 3, 15))

# Patterns for problems that no catalog rule covers.
SEARCH_PATTERNS = ("swap use|nearly full", "volume (amber|birch)", "TEMPÉRATURE [0-9]+")

# CHECK constraints for a strict site's message table.
STRICT_CHECK_CONSTRAINTS = (
    "task_id IS NOT NULL",
    "pfw_attempt_id IS NOT NULL",
    "message_lvl IN (1, 2, 3)",
)


def monitor_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Archive, scan and store each log according to its options, and return a per-log report."""
    return monitor_site(
        spark, logs=folder, rules=folder, output=create_scratch_folder(spark, "monitor")
    )


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the collected logs as files and read them into ordered, tagged lines."""
    site = Site(spark, folder)
    return finished_logs.read_logs(
        _restore_log_folder(site), site.manifest, create_scratch_folder(spark, "read")
    )


def scan_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the collected logs as files and scan them into a message table."""
    site = Site(spark, folder)
    output_path = create_scratch_folder(spark, "scan")
    log_folder = _restore_log_folder(site)
    rules = site.load_rules()
    return finished_logs.scan_log_folder(
        log_folder, site.manifest, rules, output_path
    ).messages.read()


def archive_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each log's cleaned text by name, overwriting or appending based on its write mode."""
    archive = _build_archive(
        Site(spark, folder), create_scratch_folder(spark, "archive")
    )
    return archive.read().toDF("log_file", "file_line", "line")


def search_log_archive(
    spark: SparkSession, folder: str, patterns: Sequence[str] = SEARCH_PATTERNS
) -> DataFrame:
    """Build and search the full archive, returning each matching line with its log and task."""
    site = Site(spark, folder)
    return search_archive(
        _build_archive(site, create_scratch_folder(spark, "archive")),
        patterns,
        site.manifest,
    )


def prune_log_archive(
    spark: SparkSession, folder: str, cutoff: datetime = LOG_RETENTION_CUTOFF
) -> DataFrame:
    """Build the archive, delete expired logs of successful tasks and report on each log name."""
    site = Site(spark, folder)
    output_folder = create_managed_folder(spark, "archive")
    archive = _build_archive(site, output_folder.path)
    prune_result = prune_archive(
        archive, archived_logs(archive, site.manifest), site.tasks, cutoff
    )
    # This run created and owns the archive, so it is allowed to delete from it.
    output_folder.discard(prune_result.superseded)
    return prune_result.report


def write_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Append the messages from all logs to a copy of the message table."""
    store = _copy_message_store(Site(spark, folder))
    store.append(extract_messages(spark, folder))
    return store.messages.read()


def post_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Store the messages posted directly by job wrappers."""
    store = _create_empty_store(spark)
    store.append_posts(Site(spark, folder).posts)
    return store.messages.read()


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all scanned and posted messages, and return the rejected rows with their reasons."""
    return _create_populated_store(Site(spark, folder)).rejects.read()


def replay_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Populate a store, move repairable rejects to the message table and return both tables."""
    site = Site(spark, folder)
    store = _create_populated_store(site)
    rejects.replay_rejects(store, site.tasks)
    return store.read_both()


def index_message_table(
    spark: SparkSession,
    folder: str,
    load_end_times: Sequence[datetime] = LOAD_END_TIMES,
) -> DataFrame:
    """Index stored messages by task incrementally, looking up requested tasks after each load."""
    site = Site(spark, folder)
    index = TaskIndex(spark, create_scratch_folder(spark, "index"))
    past_end_flags = (
        (col("message_time") >= ntz_literal(end)).cast("int") for end in load_end_times
    )
    assigned_load = sum(past_end_flags, lit(1))
    lookups = []
    for load_number in range(1, len(load_end_times) + 2):
        index.append(
            site.messages.where(assigned_load == load_number), f"load-{load_number}"
        )
        task_messages = index.lookup(site.table("task_ids"))
        lookups.append(task_messages.select(lit(load_number).alias("after_load"), "*"))
    return reduce(DataFrame.union, lookups)


def messages_for_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored messages for the requested tasks."""
    site = Site(spark, folder)
    return lookup.messages_for_tasks(site.messages, site.table("task_ids"))


def group_by_task(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested task's messages as a JSON array, paginating large results."""
    pages = lookup.group_by_task(messages_for_tasks(spark, folder))
    messages_json = to_json(
        "messages", {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return pages.withColumns(
        {"n_messages": size("messages"), "messages": messages_json}
    )


def store_messages_in_database(
    spark: SparkSession, folder: str, database_url: str | None = None
) -> DataFrame:
    """Scan logs using rules from an SQL database and insert the complete messages into it."""
    site = Site(spark, folder)
    database = _database(spark, database_url)
    database.install(site.catalog)
    scanned = messages.extract_messages(site.chunks, database.catalog.load())
    DatabaseStore(database, create_scratch_folder(spark, "store")).append(scanned)
    return database.messages()


def post_messages_to_database(
    spark: SparkSession,
    folder: str,
    database_url: str | None = None,
    second_load_start: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Insert posted messages into an SQL table in two idempotent loads and read it back."""
    posts = Site(spark, folder).posts
    database = _database(spark, database_url)
    database.create_message_table()
    store = DatabaseStore(database, create_scratch_folder(spark, "store"))
    in_first_load = col("ingest_time") < ntz_literal(second_load_start)
    store.append_posts(posts.where(in_first_load), "first")
    store.append_posts(posts.where(~in_first_load), "second")
    return database.messages()


def keep_database_refusals(
    spark: SparkSession, folder: str, database_url: str | None = None
) -> DataFrame:
    """Insert complete messages into a constrained SQL table and flag each as stored or rejected."""
    database = _database(spark, database_url)
    database.create_message_table(STRICT_CHECK_CONSTRAINTS)
    store = DatabaseStore(database, create_scratch_folder(spark, "store"))
    store.offer(extract_messages(spark, folder).where("complete"))
    all_messages = database.messages().unionByName(
        store.refusals.read(), allowMissingColumns=True
    )
    is_stored = isnull("error_code").alias("stored")
    return all_messages.select(*schemas.LEGACY_MESSAGE_COLUMNS, is_stored, "error_code")


def lookup_messages_in_database(
    spark: SparkSession, folder: str, database_url: str | None = None
) -> DataFrame:
    """Load the message table into an SQL database and fetch the rows for the requested tasks."""
    site = Site(spark, folder)
    database = _database(spark, database_url)
    database.create(MESSAGE_TABLE, site.messages)
    database.execute(f"CREATE INDEX {MESSAGE_TABLE}_i ON {MESSAGE_TABLE} (task_id)")
    return database.messages_for_tasks(site.table("task_ids"), MESSAGE_TABLE)


def resume_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the logs in daily runs, each resuming from the previous run's checkpoint."""
    site = Site(spark, folder)
    return scan_day_by_day(
        site.chunks, site.load_rules(), create_scratch_folder(spark, "daily")
    ).read()


def upsert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a fresh scan into a copy of the message table and report each row's `origin`."""
    store = _copy_message_store(Site(spark, folder))
    changes = store.merge(extract_messages(spark, folder))
    merged = join_salted(store.messages.read(), changes, schemas.MESSAGE_KEY, "left")
    return merged.select(*schemas.MESSAGE_COLUMNS, "origin").fillna("kept", "origin")


def rescan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the current logs' rows in a copy of the message table and compare row counts."""
    site = Site(spark, folder)
    return maintenance.rescan_logs(
        site.chunks, site.load_rules(), _copy_message_store(site)
    )


def compact_message_table(
    spark: SparkSession, folder: str, notice_cutoff: datetime = NOTICE_RETENTION_CUTOFF
) -> DataFrame:
    """Rewrite the message table partitioned by day, dropping duplicates and expired notices."""
    site = Site(spark, folder)
    path = f"{create_scratch_folder(spark, 'compact')}/messages"
    return maintenance.compact_messages(site.messages, path, notice_cutoff).messages


def _database(spark: SparkSession, url: str | None) -> Database:
    return Database(spark, url) if url else Database.embedded(spark)


def _build_archive(site: Site, output_path: str) -> Archive:
    return archive_by_name(site.chunks, site.manifest, site.load_filters(), output_path)


def _restore_log_folder(site: Site) -> str:
    folder = create_scratch_folder(site.spark, "logs")
    write_log_files(site.table("log_files"), folder)
    return folder


def _create_empty_store(spark: SparkSession) -> MessageStore:
    return MessageStore(spark, create_scratch_folder(spark, "store"))


def _create_populated_store(site: Site) -> MessageStore:
    store = _create_empty_store(site.spark)
    posted = messages.post_messages(site.posts)
    store.append(extract_messages(site.spark, site.folder).unionByName(posted))
    return store


def _copy_message_store(site: Site) -> MessageStore:
    store = _create_empty_store(site.spark)
    store.messages.append(site.messages)
    return store
