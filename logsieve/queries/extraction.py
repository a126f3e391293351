"""Queries that extract messages from logs using catalog rules, inline rules or both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length

from logsieve.functions import text
from logsieve.operators import assembly, messages
from logsieve.operators.options import with_configs
from logsieve.rules import RuleSet, with_joined_configs
from logsieve.schemas import LEGACY_MESSAGE_COLUMNS, MESSAGE_KEY
from logsieve.sources.site import Site


def extract_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract errors, warnings and notices from all raw task output using the catalog rules."""
    site = Site(spark, folder)
    return messages.extract_messages(site.chunks, site.load_rules())


def extract_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Extract messages, resolving rule conflicts by rule order instead of match position."""
    site = Site(spark, folder)
    return messages.extract_messages(site.chunks, site.load_rules(), resolve="priority")


def scan_catalog_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Extract complete messages using the catalog rules, in the legacy eight-column SQL schema."""
    return (
        extract_messages(spark, folder).where("complete").select(LEGACY_MESSAGE_COLUMNS)
    )


def scan_inline_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Extract messages from each log using only its caller-supplied inline rules."""
    site = Site(spark, folder)
    rules = site.with_configs(RuleSet())
    configured_chunks = with_configs(site.chunks, site.manifest, rules).where(
        isnotnull("config_id")
    )
    return messages.extract_messages(configured_chunks, rules)


def scan_merged_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Extract messages from each log using its inline rules followed by the catalog rules."""
    return _scan_with_configs(Site(spark, folder), allow_override=False)


def scan_override_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Like `scan_merged_rules`, but inline configs may override catalog match and ignore rules."""
    return _scan_with_configs(Site(spark, folder), allow_override=True)


def scan_joined_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Like `scan_override_rules`, but always join the inline config table, regardless of size."""
    site = Site(spark, folder)
    rules = with_joined_configs(site.load_rules(), site.table("inline_configs"))
    return messages.extract_messages(
        with_configs(site.chunks, site.manifest, rules), rules
    )


def time_from_message(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all messages, with timestamps parsed from the message text."""
    site = Site(spark, folder)
    return messages.extract_messages_with_text_time(site.chunks, site.load_rules())


def normalize_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert scanned and posted messages to the legacy eight-column schema, normalizing quotes."""
    posted = messages.post_messages(Site(spark, folder).posts)
    return messages.to_legacy_schema(
        extract_messages(spark, folder).unionByName(posted)
    )


def attribute_task(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's task and attempt IDs, taken from the chunk containing its last line."""
    return extract_messages(spark, folder).select(
        *MESSAGE_KEY, "task_id", "pfw_attempt_id"
    )


def label_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log file name as of each message's last line."""
    return extract_messages(spark, folder).select(*MESSAGE_KEY, "log_file")


def shared_log_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's display line number, or 0 if it started in a shared log."""
    return extract_messages(spark, folder).select(*MESSAGE_KEY, "log_line")


def truncate_message(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message as stored, with a flag indicating whether it was truncated."""
    site = Site(spark, folder)
    check_length = messages.TRUNCATION_CHECK_LENGTH
    return assembly.assemble_messages(
        site.chunks, site.load_rules(), needed_length=check_length
    ).select(
        *MESSAGE_KEY,
        (length("message") >= check_length).alias("was_cut"),
        text.truncate_message(col("message")).alias("message"),
    )


def assemble_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each untruncated message with its first and last line numbers."""
    return _select_spans(_assemble_site_messages(Site(spark, folder)))


def multiline_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages from multiline rules with a fixed line count."""
    site = Site(spark, folder)
    rules = site.load_rules()
    multiline_rule_ids = [
        r.rule_id for r in rules.matches if r.number_of_lines > 1 and not r.only_matched
    ]
    assembled = assembly.assemble_messages(site.chunks, rules)
    return _select_spans(assembled.where(col("head.rule_id").isin(multiline_rule_ids)))


def multiline_colon(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages whose first line ends in a colon, which adds one continuation line."""
    return _select_spans(
        _assemble_site_messages(Site(spark, folder)).where(
            text.first_line("message").endswith(":")
        )
    )


def multiline_traceback(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages from the traceback rule, which extends them for each stack frame."""
    return _select_spans(
        _assemble_site_messages(Site(spark, folder)).where("last.in_traceback")
    )


def _scan_with_configs(site: Site, allow_override: bool) -> DataFrame:
    rules = site.with_configs(site.load_rules(), allow_override)
    return messages.extract_messages(
        with_configs(site.chunks, site.manifest, rules), rules
    )


def _assemble_site_messages(site: Site) -> DataFrame:
    return assembly.assemble_messages(site.chunks, site.load_rules())


def _select_spans(assembled: DataFrame) -> DataFrame:
    return assembled.select(
        *MESSAGE_KEY,
        col("last.line_no").alias("last_line"),
        "head.rule_id",
        "message",
        (col("last.owed") == 0).alias("complete"),
    )
