"""Log timestamp parsing, and `timestamp_ntz` arithmetic independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    instr,
    lit,
    pmod,
    regexp_extract,
    regexp_substr,
    replace,
    right,
    startswith,
    substr,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from logsieve.functions.text import trim_end

# A timestamp is a date, whitespace and a time of day, truncated to microsecond precision.
_DASHED_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SLASHED_DATE = "[0-9]{4}/[0-9]{2}/[0-9]{2}"
_DATE_LENGTH = 10
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

_EPOCH = datetime(1970, 1, 1)


def ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def find_timestamp(text: Column | str) -> Column:
    """Extract the first dash-separated timestamp, else the first slash-separated one, else null."""
    patterns = (
        f"{date_pattern}{_SPACE}++{_TIME_OF_DAY}"
        for date_pattern in (_DASHED_DATE, _SLASHED_DATE)
    )
    return coalesce(*(regexp_substr(text, lit(pattern)) for pattern in patterns))


def timestamp_fragments(lines: Column | str) -> Column:
    """Reduce lines to a short string that `find_timestamp` treats the same in any context.

    Keeps the lines' own timestamp and the fragments of any timestamp spanning their start or end.
    """
    leading_time = regexp_extract(lines, rf"\A{_SPACE}*+({_TIME_OF_DAY})", 1)
    trailing_chars = right(trim_end(lines), lit(_DATE_LENGTH))
    fragments = concat_ws("|", leading_time, find_timestamp(lines), trailing_chars)
    return when(trim_end(lines) == "", "").otherwise(fragments)


def parse_timestamp(timestamp_str: Column | str) -> Column:
    """Parse a `find_timestamp` result as `timestamp_ntz`, returning null if it is invalid."""
    date_str = replace(substring(timestamp_str, 1, _DATE_LENGTH), lit("/"), lit("-"))
    time_of_day = substr(timestamp_str, instr(timestamp_str, ":") - 2)
    parsed = concat(date_str, lit(" "), time_of_day).try_cast("timestamp_ntz")
    return when(~startswith(timestamp_str, lit("0000")), parsed)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    return micros_between(ntz_literal(_EPOCH), timestamp)


def time_slot(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket of size `width` that contains the timestamp."""
    micros = epoch_micros(timestamp)
    width_micros = lit(width // timedelta(microseconds=1))
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def slot_of(timestamp: datetime, width: timedelta) -> int:
    """Compute `time_slot` for a Python datetime."""
    return (timestamp - _EPOCH) // width


def slot_start(slot: Column, width: timedelta) -> Column:
    """Return the start timestamp of a `time_slot` bucket."""
    return ntz_literal(_EPOCH) + slot * lit(width)


def to_instant(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz`, interpreted as UTC, to the `timestamp` type watermarks require."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert an instant back to `timestamp_ntz`; the inverse of `to_instant`."""
    return slot_start(unix_micros(instant), timedelta(microseconds=1))
