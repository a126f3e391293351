"""The main job: archive and scan every log according to the options it was opened with."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsieve.jobs.reporting import outcome, output_totals
from logsieve.operators.assembly import assemble_messages_with_lines
from logsieve.operators.lines import arrange_chunks
from logsieve.operators.messages import TRUNCATION_CHECK_LENGTH, message_columns
from logsieve.operators.options import (
    OVERWRITE,
    has_valid_mode,
    resolve_log_options,
    with_config_rules,
)
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet
from logsieve.sources.archive import Archive
from logsieve.sources.database import Database
from logsieve.sources.message_store import DatabaseStore, MessageStore
from logsieve.sources.site import Site


def monitor_site(
    spark: SparkSession,
    logs: str,
    rules: str,
    output: str,
    label: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Run `monitor_logs` on the chunks and manifest in `logs`, with the rule tables in `rules`.

    If `database` is given, the catalog is read from it and only inline configs come from `rules`.
    """
    log_site = Site(spark, logs)
    rule_site = Site(spark, rules)
    rule_set = rule_site.with_configs((database or rule_site).catalog.load())
    return monitor_logs(
        log_site.chunks, log_site.manifest, rule_set, output, label, database
    )


def monitor_logs(
    chunks: DataFrame,
    manifest: DataFrame,
    rules: RuleSet,
    output: str,
    label: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Archive and scan logs, writing `archive`, `messages` and `rejects` under `output`.

    Logs not opened for writing are rejected and nothing is written for them. Logs with `usedb`
    off are not scanned, and are cleaned only by their caller's own filters. Unnamed logs are not
    archived. A `label` makes reruns of a completed or interrupted run idempotent. If `database` is
    given, complete messages are also inserted there, and rows it rejects are stored in `refusals`.
    The text is shuffled, cleaned and labelled once for all outputs.

    Returns one row per log with its `outcome` and its total counts in the outputs after the run.
    """
    spark = chunks.sparkSession
    rules = rules.chosen_per_log()
    archive = Archive(spark, f"{output}/archive")
    store = MessageStore(spark, output)
    logs = materialize(resolve_log_options(chunks, manifest))
    writable_chunks = arrange_chunks(chunks).join(
        with_config_rules(logs.where(has_valid_mode()), rules)
    )
    messages, lines = assemble_messages_with_lines(
        writable_chunks, rules, col("archived"), TRUNCATION_CHECK_LENGTH
    )

    name = col("log_id").alias("name")
    archive_lines = lines.select(name, "line_no", "line")
    overwritten_names = logs.where(
        col("archived") & (col("open_mode") == OVERWRITE)
    ).select(name)
    archive.for_lines_in(writable_chunks.blocks).replace(
        overwritten_names, archive_lines, label
    )

    commit = store.append(messages.select(message_columns(col("last.stamp"))), label)
    if database is not None:
        new_messages = store.messages.read_commits(commit, commit)
        DatabaseStore(database, output).offer(new_messages.where("complete"), label)
    return _build_report(logs, output_totals(archive, store))


def _build_report(logs: DataFrame, totals: DataFrame) -> DataFrame:
    count_columns = [
        "archived_lines",
        "stored_messages",
        "stored_errors",
        "rejected_messages",
    ]
    report = logs.join(totals, "log_id", "left")
    return report.select("log_id", outcome().alias("outcome"), *count_columns).fillna(0)
