"""Trimming, splitting, truncation and fingerprinting of log text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    length,
    lit,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    substring_index,
    when,
)

from logsieve.schemas import MAX_MESSAGE_LENGTH, SHARED_LOG_NAME

# Unicode whitespace and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Oversized messages are truncated to this many code points, followed by the marker.
_TRUNCATED_LENGTH = 3998
_TRUNCATION_MARKER = "?"


def trim_end(text: Column | str) -> Column:
    """Strip trailing whitespace, treating null as an empty string."""
    return rtrim(coalesce(text, lit("")), lit(WHITE_SPACE))


def lines_of(text: Column | str) -> Column:
    """Split the text on line feeds only. An empty string yields one empty line."""
    return split(text, "\n")


def first_line(text: Column | str) -> Column:
    """Return the text before the first line feed."""
    return substring_index(text, "\n", 1)


def signature(text: Column | str) -> Column:
    """Return the first line with numbers masked, as a fingerprint for recurring messages."""
    return regexp_replace(first_line(text), "[0-9]+", "#")


def truncate_message(message: Column) -> Column:
    """Truncate the message and append a marker if it exceeds the message table's length limit."""
    truncated = concat(
        substring(message, 1, _TRUNCATED_LENGTH), lit(_TRUNCATION_MARKER)
    )
    return when(length(message) > MAX_MESSAGE_LENGTH, truncated).otherwise(message)


def legacy_quotes(message: Column | str, posted: Column) -> Column:
    """Escape apostrophes for legacy consumers: `"` in posted messages, `''` otherwise."""
    return replace(message, lit("'"), when(posted, '"').otherwise("''"))


def is_shared_log(log_file: Column | str) -> Column:
    """Return whether the file name identifies a log shared by parallel tasks."""
    return coalesce(contains(log_file, lit(SHARED_LOG_NAME)), lit(False))


def reported_line(line_no: Column, log_file: Column | str) -> Column:
    """Return the line number to display, or 0 (unknown) for a shared log."""
    return when(is_shared_log(log_file), 0).otherwise(line_no)
