"""Column expressions for parsing Python tracebacks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    element_at,
    lit,
    regexp_extract,
    regexp_extract_all,
    rlike,
    split,
    try_element_at,
)

from logsieve.functions.text import first_line
from logsieve.rules.model import TRACEBACK_MARKER

# Matches a stack frame line, capturing the file, line number and function name.
_FRAME_PATTERN = r' *+File "([^"\n]*)", line ([0-9]{1,9}), in ([^\n]++)'
_LATER_FRAME_PATTERN = r"\n" + _FRAME_PATTERN


def is_traceback(message: Column | str) -> Column:
    """Return whether the message's first line contains the traceback marker."""
    return first_line(message).contains(TRACEBACK_MARKER)


def is_frame(line: Column | str) -> Column:
    """Return whether the line is a stack frame."""
    return rlike(line, lit(f"^{_FRAME_PATTERN}"))


def last_frame(message: Column | str) -> Column:
    """Return the innermost stack frame after the message's first line, or null if there is none."""
    return try_element_at(
        regexp_extract_all(message, lit(_LATER_FRAME_PATTERN), 0), lit(-1)
    )


def frame_fields(frame: Column | str) -> list[Column]:
    """Extract `source_file`, `source_line` and `function_name` from a stack frame."""
    return [
        regexp_extract(frame, _FRAME_PATTERN, 1).alias("source_file"),
        regexp_extract(frame, _FRAME_PATTERN, 2).try_cast("int").alias("source_line"),
        regexp_extract(frame, _FRAME_PATTERN, 3).alias("function_name"),
    ]


def exception_name(message: Column | str) -> Column:
    """Extract the dotted name that starts the first unindented line after the last frame, or ''."""
    after_last_frame = element_at(split(message, _LATER_FRAME_PATTERN), -1)
    return regexp_extract(after_last_frame, r"\n([A-Za-z][A-Za-z0-9_.]*)", 1)
