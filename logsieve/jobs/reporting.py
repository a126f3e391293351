"""Operational reporting for jobs: per-log output totals and skipped input."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, when

from logsieve.operators.options import has_valid_mode
from logsieve.schemas import ERROR
from logsieve.sources.archive import Archive
from logsieve.sources.message_store import MessageStore
from logsieve.sources.table import Table

log = logging.getLogger(__name__)

COUNT_COLUMNS = [
    "archived_lines",
    "archived_chars",
    "stored_messages",
    "stored_errors",
    "stored_chars",
    "rejected_messages",
]


def outcome() -> Column:
    """Derive a log's monitor outcome from its options: `scanned`, `not_scanned` or `refused`."""
    scan_status = when(col("usedb"), "scanned").otherwise("not_scanned")
    return when(has_valid_mode(), scan_status).otherwise("refused")


def output_totals(archive: Archive, store: MessageStore) -> DataFrame:
    """Return output counts and the maximum stored `head_line` for each log with any output."""
    archived = archive.sizes().toDF("log_id", "archived_lines", "archived_chars")
    stored = store.messages.read().select(
        "log_id",
        "head_line",
        lit(1).alias("stored_messages"),
        (col("message_lvl") == ERROR).cast("int").alias("stored_errors"),
        length("message").alias("stored_chars"),
    )
    rejected = store.rejects.read().select("log_id", lit(1).alias("rejected_messages"))
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS)
    return (
        archived.unionByName(stored, allowMissingColumns=True)
        .unionByName(rejected, allowMissingColumns=True)
        .groupBy("log_id")
        .agg(*totals, F.max("head_line").alias("last_head_line"))
    )


def report_logs(
    logs: DataFrame, path: str, reason: str, label: str | None = None
) -> None:
    """Upsert skipped logs into the report table at `path`, and warn if there are any."""
    report = Table(
        logs.sparkSession, path, logs.schema.toNullable().toDDL(), key=["log_id"]
    )
    report.upsert(logs, label)
    latest_commit = report.commits.last_number()
    if count := report.read_commits(latest_commit, latest_commit).count():
        log.warning("%d logs %s; see %s", count, reason, report.path)
    report.merge_recent()


def report_unlisted(logs: DataFrame, output: str, label: str | None = None) -> None:
    """Record log files missing from the manifest in the `unlisted` table under `output`."""
    report_logs(
        logs.select("log_id"),
        f"{output}/unlisted",
        "are missing from the manifest",
        label,
    )
