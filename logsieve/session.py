"""SparkSession builder and default configuration for logsieve jobs."""

from pyspark.sql import SparkSession

# Skip no-data micro-batches: no stream needs a watermark to emit, and the next batch evicts state.
STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints, which long-running streams require.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cache generated classes and their JIT-compiled code across batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    **STREAM_SETTINGS,
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("logsieve").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
