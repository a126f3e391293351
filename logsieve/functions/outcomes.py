"""Message and task predicates shared across reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def has_level(*levels: int) -> Column:
    """Return whether `message_lvl` is one of the given levels, or null if it is null."""
    return col("message_lvl").isin(*levels)


def failed() -> Column:
    """Return whether the task's exit `status` is nonzero, or null for a running or lost task."""
    return col("status") != 0
