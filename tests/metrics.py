"""Helpers for measuring query cost from the executed plan's operator metrics."""

from collections import Counter
from collections.abc import Iterator

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

_TRACKED_METRICS = {
    ("Scan", "numOutputRows"): "rows_read",
    ("Scan", "numFiles"): "files_read",
    ("Exchange", "shuffleRecordsWritten"): "rows_shuffled",
}


def collect_query_metrics(df: DataFrame) -> Counter:
    """Execute `df` and return its `rows`, `rows_read`, `files_read` and `rows_shuffled` counts."""
    execution = df._jdf.queryExecution()
    metrics = Counter()
    metrics["rows"] = execution.toRdd().count()
    for node in _walk_plan(execution.executedPlan()):
        for (node_type, metric), name in _TRACKED_METRICS.items():
            if node.nodeName().strip() in (node_type, f"{node_type} parquet"):
                metrics[name] += node.metrics().apply(metric).value()
    return metrics


def track_reads(df: DataFrame, read_count: Accumulator) -> DataFrame:
    """Return the same rows, incrementing `read_count` each time any action reads a row."""

    @udf("boolean")
    def count_read() -> bool:
        read_count.add(1)
        return True

    return df.where(count_read.asNondeterministic()())


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    children = node.children()
    for i in range(children.size()):
        yield from _walk_plan(children.apply(i))
