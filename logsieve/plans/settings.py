"""Spark session settings that control plan sizing."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.logsieve.broadcastBytes"
MAX_PLANNED_CONFIGS_KEY = "spark.logsieve.maxPlannedConfigs"
MAX_RULE_ROWS_KEY = "spark.logsieve.maxRuleRows"
MIN_BLOCK_ROWS_KEY = "spark.logsieve.minBlockRows"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, in measured bytes, for tables that grow with the data."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_max_planned_configs(spark: SparkSession) -> int:
    """Return the limit on caller rule sets inlined in a plan. Above it, they are joined to logs."""
    return int(spark.conf.get(MAX_PLANNED_CONFIGS_KEY, "64"))


def get_max_rule_rows(spark: SparkSession) -> int:
    """Return the limit on rules inlined in a plan. A larger catalog fails the job."""
    return int(spark.conf.get(MAX_RULE_ROWS_KEY, "100000"))


def min_block_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is not worth splitting across tasks."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_KEY, "32768"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, e.g. to start a stream, which keeps its own copy."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
