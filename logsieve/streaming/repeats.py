"""Streaming deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Added to the watermark delay, because Spark drops rows that fall exactly on the watermark.
_WATERMARK_MARGIN = timedelta(minutes=1)


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], time_column: str, lateness: timedelta
) -> DataFrame:
    """Deduplicate by key and event time, with a watermark on `time_column` that allows for `lateness`.

    Streaming deduplication has no map-side step and would send all duplicates of a row to one task,
    so each Arrow batch is deduplicated before the shuffle.
    """
    dedup_columns = [*key, time_column]

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(dedup_columns)).append_column(
                "at", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(
                dedup_columns, use_threads=False
            ).aggregate([("at", "min")])
            yield batch.take(first_indices["at_min"].to_numpy())

    locally_deduped = stream.mapInArrow(deduplicate_batches, stream.schema)
    return locally_deduped.withWatermark(
        time_column, format_interval(lateness + _WATERMARK_MARGIN)
    ).dropDuplicates(dedup_columns)


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for watermarks and time windows."""
    return f"{duration // timedelta(microseconds=1)} microseconds"
