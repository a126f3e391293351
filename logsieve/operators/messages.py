"""Builds and validates message table rows, whether extracted from logs or posted directly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, lit, when

from logsieve.functions.text import legacy_quotes, truncate_message
from logsieve.functions.times import parse_timestamp
from logsieve.operators.assembly import (
    assemble_messages,
    extract_fragments,
    merge_fragments_with_timestamp,
)
from logsieve.operators.lines import Chunks
from logsieve.rules import RuleSet
from logsieve.schemas import (
    LEGACY_MESSAGE_COLUMNS,
    MAX_MESSAGE_LENGTH,
    POSTED_RULE_ID,
    SHARED_LOG_NAME,
)

# One code point over the limit is enough to detect that a message needs truncating.
TRUNCATION_CHECK_LENGTH = MAX_MESSAGE_LENGTH + 1


def extract_messages(
    chunks: Chunks, rules: RuleSet, resolve: str = "leftmost"
) -> DataFrame:
    """Extract message table rows from raw log chunks.

    A message takes its timestamp from the text of the chunk that completes it, and inherits that
    chunk's task, attempt and log name. If the log ends mid-message, the message is kept with
    `complete` set to false.
    """
    assembled = assemble_messages(chunks, rules, resolve, TRUNCATION_CHECK_LENGTH)
    return assembled.select(message_columns(col("last.stamp")))


def extract_messages_with_text_time(
    chunks: Chunks, rules: RuleSet, resolve: str = "leftmost"
) -> DataFrame:
    """Like `extract_messages`, but take the timestamp from anywhere in the message text.

    Useful for logs that arrive line by line. `from_text` indicates whether a timestamp was found.
    """
    assembled = merge_fragments_with_timestamp(
        extract_fragments(chunks, rules, resolve), TRUNCATION_CHECK_LENGTH
    )
    from_text = parse_timestamp("stamp").isNotNull().alias("from_text")
    return assembled.select(*message_columns(col("stamp")), from_text)


def message_columns(timestamp: Column) -> list[Column]:
    """Return the message table columns for an assembled message, using the given timestamp."""
    head, last = col("head"), col("last")
    return [
        last.task_id.alias("task_id"),
        last.pfw_attempt_id.alias("pfw_attempt_id"),
        coalesce(parse_timestamp(timestamp), last.ingest_time).alias("message_time"),
        head.lvl.alias("message_lvl"),
        head.rule_id.alias("ops_message_pattern_id"),
        truncate_message(col("message")).alias("message"),
        coalesce(last.log_file, lit("")).alias("log_file"),
        head.log_line.alias("log_line"),
        col("log_id"),
        col("head_line"),
        (last.owed == 0).alias("complete"),
    ]


def post_messages(posts: DataFrame) -> DataFrame:
    """Map directly posted messages to the message table schema, leaving their text unchanged."""
    return posts.select(
        "task_id",
        "pfw_attempt_id",
        col("ingest_time").alias("message_time"),
        col("level").alias("message_lvl"),
        lit(POSTED_RULE_ID).cast("long").alias("ops_message_pattern_id"),
        col("text").alias("message"),
        coalesce("log_file", lit(SHARED_LOG_NAME)).alias("log_file"),
        coalesce("line_no", lit(0)).alias("log_line"),
        lit(None).cast("string").alias("log_id"),
        lit(None).cast("long").alias("head_line"),
        lit(True).alias("complete"),
    )


def reject_reason() -> Column:
    """Return the reason a row fails message table validation, or null if it is valid."""
    return (
        when(isnull("task_id"), "null_task_id")
        .when(isnull("pfw_attempt_id"), "null_attempt_id")
        .when(length("message") > MAX_MESSAGE_LENGTH, "too_long")
    )


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Return the rows that pass message table validation."""
    return messages.where(reject_reason().isNull())


def filter_rejected(messages: DataFrame) -> DataFrame:
    """Return the rows that fail message table validation, with their `reject_reason`."""
    return messages.withColumn("reject_reason", reject_reason()).where(
        isnotnull("reject_reason")
    )


def to_legacy_schema(messages: DataFrame) -> DataFrame:
    """Convert complete messages to the legacy eight-column schema and apostrophe handling."""
    legacy_text = legacy_quotes("message", posted=isnull("log_id"))
    complete_messages = messages.where("complete").withColumn("message", legacy_text)
    return complete_messages.select(LEGACY_MESSAGE_COLUMNS)
