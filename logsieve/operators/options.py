"""Resolves the options each log was opened with, as recorded in the manifest.

The manifest grows with the number of logs and cannot be broadcast. It is joined to the chunks
after they are partitioned for the scan, to avoid shuffling their text twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from logsieve.operators.lines import Chunks, arrange_chunks
from logsieve.plans.blocks import Blocked
from logsieve.plans.joins import join_salted
from logsieve.rules import RuleSet

OVERWRITE, APPEND = "w", "a"

_LABEL_COLUMNS = ["log_id", "task_id", "pfw_attempt_id", "execname", "log_file"]


def open_mode() -> Column:
    """Return the log's open mode, defaulting to overwrite."""
    return coalesce("open_mode", lit(OVERWRITE))


def has_valid_mode() -> Column:
    """Check whether the log was opened for writing."""
    return open_mode().isin(OVERWRITE, APPEND)


def resolve_log_options(chunks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return `open_mode`, `usedb`, `config_id` and `archived` for each log in `chunks`.

    Logs missing from the manifest get the defaults: they are scanned but not archived.
    """
    options = manifest.select(
        "log_id",
        "open_mode",
        "usedb",
        "config_id",
        isnotnull("log_file").alias("archived"),
    )
    defaults = {"open_mode": OVERWRITE, "usedb": True, "archived": False}
    return (
        chunks.select("log_id")
        .distinct()
        .join(options, "log_id", "left")
        .fillna(defaults)
    )


def with_config_rules(logs: DataFrame, rules: RuleSet) -> DataFrame:
    """Join each log to the rules for its `config_id`, unless they are inlined in the query plan."""
    return (
        join_salted(logs, rules.joined.table, ["config_id"], "left")
        if rules.joined
        else logs
    )


def with_configs(chunks: Chunks, manifest: DataFrame, rules: RuleSet) -> Blocked:
    """Add the config columns required by per-log rules, and enable scanning for all logs."""
    log_configs = manifest.where(isnotnull("config_id")).select("log_id", "config_id")
    joined = arrange_chunks(chunks).join(with_config_rules(log_configs, rules), "left")
    return joined.with_columns(usedb=lit(True))


def get_log_tags(manifest: DataFrame) -> DataFrame:
    """Return the task, attempt, executables and file name of each log in the manifest."""
    return manifest.select(_LABEL_COLUMNS)


def get_chunk_labels(manifest: DataFrame) -> DataFrame:
    """Return the chunk metadata for each log file's lines, using `opened_at` as `ingest_time`."""
    null_tid = lit(None).cast("long").alias("tid")
    return manifest.select(
        *_LABEL_COLUMNS, null_tid, col("opened_at").alias("ingest_time")
    )


def lines_to_chunks(lines: DataFrame, manifest: DataFrame) -> Blocked:
    """Convert the lines of log files in the manifest to chunks, partitioned for scanning."""
    return arrange_chunks(lines).join(get_chunk_labels(manifest))
