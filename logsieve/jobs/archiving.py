"""Archives logs by file name. Retries of a task share the same file name."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    when,
)

from logsieve.functions.matching import scope_columns
from logsieve.functions.times import ntz_literal
from logsieve.jobs.reporting import report_logs
from logsieve.operators.lines import CHUNK_KEY, arrange_chunks, number_lines
from logsieve.operators.options import OVERWRITE, has_valid_mode, open_mode
from logsieve.plans.joins import join_salted
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet
from logsieve.sources.archive import Archive


def archive_by_name(
    chunks: DataFrame,
    manifest: DataFrame,
    rules: RuleSet,
    output: str,
    label: str | None = None,
) -> Archive:
    """Write each named log's cleaned text to the `archive` under `output`.

    Logs that share a name are applied in the order they were opened: mode "w" overwrites the
    existing content and mode "a" appends to it. Logs with any other mode are recorded in `refused`.
    """
    report_refused(manifest, output, label)

    # Skip cleaning and writing text that a later log would overwrite.
    name = col("log_file").alias("name")
    retained_logs = surviving_logs(manifest).select("log_id", "opened_at", name)
    projected_chunks = chunks.select(*CHUNK_KEY, "text", *scope_columns(rules))
    retained_chunks = join_salted(
        projected_chunks, materialize(retained_logs), ["log_id"]
    )
    chunks_by_name = arrange_chunks(
        retained_chunks, ["name"], ["opened_at", "log_id", "chunk_seq"]
    )
    # Tag the first chunk of each log and each block so the archive can identify the source log.
    is_first = ~col("previous.log_id").eqNullSafe(col("log_id"))
    tagged_chunks = chunks_by_name.with_columns(opens=when(is_first, col("log_id")))
    log_id = col("opens").alias("log_id")
    lines = number_lines(tagged_chunks, rules).select("name", "line_no", "line", log_id)

    archive = Archive(chunks.sparkSession, f"{output}/archive")
    overwritten_names = manifest.where(open_mode() == OVERWRITE).select(name)
    archive.for_lines_in(chunks_by_name.blocks).replace(overwritten_names, lines, label)
    return archive


@dataclass(frozen=True)
class PruneResult:
    """A `report` with one row per name that had archived lines, and the `superseded` folders."""

    report: DataFrame
    superseded: list[str]


def prune_archive(
    archive: Archive, logs: DataFrame, tasks: DataFrame, cutoff: datetime
) -> PruneResult:
    """Remove expired names and all overwritten text from an archive.

    `logs` holds the `log_file` and `task_id` of each log with lines in the archive. A name is
    `expired` if all its logs belong to tasks that succeeded before `cutoff`. Only shards with
    expired or overwritten text are rewritten. Retained names stay readable throughout, and a rerun
    completes an interrupted run. The archive's owner must delete the superseded folders.
    """
    is_old = (col("status") == 0) & (col("end_time") < ntz_literal(cutoff))
    task_expiry = tasks.select("task_id", is_old.alias("is_old"))
    log_expiry = join_salted(
        logs.select("log_file", "task_id"), task_expiry, ["task_id"], "left"
    )
    is_expired = bool_and(col("is_old").eqNullSafe(True)).alias("expired")
    name_expiry = log_expiry.groupBy(col("log_file").alias("name")).agg(is_expired)
    archive_stats = archive.tally()
    sizes_before = archive.sizes(archive_stats).select(
        "name", col("lines").alias("lines_before")
    )
    names = materialize(sizes_before.join(name_expiry, "name", "left").fillna(False))
    if not names.where("expired").isEmpty():
        archive.remove(names.where("expired"))
    superseded = archive.reclaim(tally=archive_stats)

    sizes_after = archive.sizes().toDF("name", "lines_after", "chars_after")
    report = (
        names.join(sizes_after, "name", "left")
        .fillna(0)
        .withColumnRenamed("name", "log_file")
    )
    columns = ["log_file", "expired", "lines_before", "lines_after", "chars_after"]
    return PruneResult(report.select(columns), superseded)


def archived_logs(archive: Archive, manifest: DataFrame) -> DataFrame:
    """Return the `log_file` and `task_id` of each archived log, based on the archive's contents.

    If no line under a name has a `log_id`, as in the monitor's archive, the name is the log ID.
    """
    lines = archive.read_with_logs().where(isnotnull("log_id") | (col("line_no") == 1))
    logs = lines.select("name", coalesce("log_id", "name")).toDF("log_file", "log_id")
    return materialize(
        logs.distinct().join(manifest.select("log_id", "task_id"), "log_id", "left")
    )


def surviving_logs(manifest: DataFrame) -> DataFrame:
    """Return manifest rows for named logs that were opened for writing and not overwritten."""
    named_logs = manifest.where(isnotnull("log_file") & has_valid_mode())
    open_order = struct("opened_at", "log_id")
    overwrites = named_logs.where(open_mode() == OVERWRITE)
    last_overwrites = overwrites.groupBy("log_file").agg(
        F.max(open_order).alias("last_overwrite")
    )
    return (
        join_salted(named_logs, last_overwrites, ["log_file"], "left")
        .where(isnull("last_overwrite") | (open_order >= col("last_overwrite")))
        .drop("last_overwrite")
    )


def report_refused(manifest: DataFrame, output: str, label: str | None) -> None:
    """Record logs with an invalid open mode in the `refused` table under `output`."""
    invalid_logs = manifest.where(~has_valid_mode()).select(
        "log_id", "log_file", "open_mode"
    )
    report_logs(invalid_logs, f"{output}/refused", "were not opened for writing", label)
