"""Filter out late, out-of-order chunks before they reach a streaming scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, when

from logsieve import schemas
from logsieve.operators.lines import arrange_chunks
from logsieve.plans.running import add_running_aggregates_to_blocks, max_before
from logsieve.plans.scratch import materialize
from logsieve.sources.state import KeyedState
from logsieve.sources.table import Table
from logsieve.streaming.job import StreamJob, for_each_batch

_ARRIVAL_ORDER = ["ingest_time", "chunk_seq"]

# Per-log state: the latest arrival and the highest chunk_seq seen so far.
_PROGRESS_SCHEMA = """
    log_id STRING, latest STRUCT<ingest_time: TIMESTAMP_NTZ, chunk_seq: BIGINT>, highest BIGINT"""


def divert_late_chunks(chunks: DataFrame, output: str) -> StreamJob:
    """Write each chunk once: to `late` if its log already had a higher `chunk_seq`, else to `passed`.

    The stream must be ordered by `ingest_time`, then `chunk_seq`. `passed` can serve as the source
    of a streaming scan. The job's result is `late`, where `passed_seq` is the highest `chunk_seq`
    received earlier. Chunks that violate the stream's ordering, such as duplicates in a later batch,
    are written to `behind`.
    """
    spark = chunks.sparkSession
    passed_table = Table(spark, f"{output}/passed", schemas.LOG_CHUNKS)
    late_table = Table(
        spark, f"{output}/late", schemas.LOG_CHUNKS + ", passed_seq BIGINT", ["log_id"]
    )
    behind_table = Table(spark, f"{output}/behind", schemas.LOG_CHUNKS, ["log_id"])
    progress = KeyedState(spark, f"{output}/logs", _PROGRESS_SCHEMA)

    def route_batch(batch: DataFrame, label: str) -> None:
        if progress.has_update(label):
            return
        annotated = materialize(_with_max_prior_seq(batch, progress.of(batch)))
        if not (out_of_order := annotated.where(~col("unseen"))).isEmpty():
            behind_table.append(out_of_order.select(batch.columns), label)
        new_chunks = annotated.where("unseen").drop("unseen")
        is_late = (col("passed_seq") > col("chunk_seq")).eqNullSafe(True)
        late_table.append(new_chunks.where(is_late), label)
        passed_table.append(new_chunks.where(~is_late).drop("passed_seq"), label)
        updates = new_chunks.groupBy("log_id").agg(
            F.max(struct(*_ARRIVAL_ORDER)).alias("latest"),
            F.max(greatest("chunk_seq", "passed_seq")).alias("highest"),
        )
        progress.update(updates, label)

    # Never compact `passed`: a downstream stream would treat the merged files as new input.
    return StreamJob(
        for_each_batch(chunks, output, route_batch, [late_table, behind_table]),
        late_table.read,
    )


def _with_max_prior_seq(batch: DataFrame, progress: DataFrame) -> DataFrame:
    """Add an `unseen` flag and `passed_seq`, the log's highest `chunk_seq` before each chunk arrived.

    Chunks with equal timestamps arrive in ascending order, so any preceding chunk with a higher
    `chunk_seq` has a strictly earlier timestamp.
    """
    is_unseen = isnull("latest") | (struct(*_ARRIVAL_ORDER) > col("latest"))
    ordered_chunks = arrange_chunks(batch, order=_ARRIVAL_ORDER).join(progress, "left")
    with_running_max = add_running_aggregates_to_blocks(
        ordered_chunks, ahead=max_before(when(is_unseen, col("chunk_seq")))
    ).rows
    passed_seq = greatest("ahead", "highest").alias("passed_seq")
    return with_running_max.select(
        *batch.columns, passed_seq, is_unseen.alias("unseen")
    )
