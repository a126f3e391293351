"""Keeps the message table consistent when chunks arrive out of order.

A late chunk can renumber, extend, add or retract any later message in its log, but never an earlier
one. Each micro-batch therefore saves a bookmark for every log it affects, so a log only needs to be
rescanned from the last bookmark before its lowest new `chunk_seq`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from logsieve import schemas
from logsieve.operators.incremental import (
    BOOKMARK_SCHEMA,
    flush_open_messages,
    scan_incremental,
)
from logsieve.operators.lines import CHUNK_KEY
from logsieve.plans.joins import make_lookup_joiner
from logsieve.plans.scratch import materialize, temporary_folder, stored_in
from logsieve.rules import RuleSet
from logsieve.sources.table import Table
from logsieve.streaming.job import StreamJob, for_each_batch

# `since` is the first chunks table commit with a chunk between this bookmark and the previous one.
_HISTORY_SCHEMA = BOOKMARK_SCHEMA + ", chunk_seq BIGINT, since BIGINT"


def extract_unordered(chunks: DataFrame, rules: RuleSet, output_path: str) -> StreamJob:
    """Keeps `messages` equal to a scan of all chunks received so far, including open messages."""
    spark = chunks.sparkSession
    chunk_table = Table(spark, f"{output_path}/chunks", schemas.LOG_CHUNKS)
    bookmark_table = Table(
        spark, f"{output_path}/bookmarks", _HISTORY_SCHEMA, key=CHUNK_KEY
    )
    message_table = Table(
        spark, f"{output_path}/messages", schemas.MESSAGES, key=schemas.MESSAGE_KEY
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if bookmark_table.has_commit(label):
            return
        commit = chunk_table.append(batch_df, label)
        # Read the stored copy, which supports column pruning, unlike the micro-batch itself.
        new_chunks = chunk_table.read_commits(commit, commit).select(batch_df.columns)
        affected_logs = materialize(
            new_chunks.groupBy("log_id").agg(F.min("chunk_seq").alias("lowest"))
        )
        bookmarks = materialize(bookmark_table.read_matching(affected_logs))
        rescan_ranges = materialize(
            _find_rescan_starts(affected_logs, bookmarks, commit)
        )
        (first_commit,) = rescan_ranges.agg(F.min("since")).first()
        join_ranges = make_lookup_joiner(rescan_ranges.drop("start"), ["log_id"])

        chunks_to_scan = new_chunks.where(isnotnull("log_id"))
        start_bookmarks = rescan_ranges.where(isnotnull("start")).select(
            "log_id", "start.*"
        )
        # The scan makes several passes, so filter and stage the chunks from earlier commits once.
        # It materializes its results, so they stay valid after the temporary folder is deleted.
        with temporary_folder(spark, "rewound") as folder:
            if first_commit is not None and first_commit < commit:
                earlier_chunks = join_ranges(
                    chunk_table.read_commits(first_commit, commit - 1)
                )
                replayed_chunks = earlier_chunks.where(
                    col("commit_no") >= col("since")
                ).select(batch_df.columns)
                chunks_to_scan = chunks_to_scan.union(
                    stored_in(folder, replayed_chunks)
                )
            scan_result = scan_incremental(chunks_to_scan, start_bookmarks, rules)
        end_bookmarks = materialize(
            scan_result.bookmarks.join(
                rescan_ranges.select("log_id", "since"), "log_id"
            )
        )

        stored_messages = join_ranges(message_table.read_matching(rescan_ranges))
        stale_messages = stored_messages.where(col("head_line") >= col("from_line"))
        message_table.replace(
            stale_messages,
            scan_result.messages.union(flush_open_messages(end_bookmarks).messages),
            label,
        )
        stale_bookmarks = join_ranges(bookmarks).where(
            col("chunk_seq") >= col("lowest")
        )
        bookmark_table.replace(
            stale_bookmarks,
            end_bookmarks.withColumn("chunk_seq", col("last.chunk_seq")),
            label,
        )

    return StreamJob(
        for_each_batch(
            chunks, output_path, process_batch, [message_table, bookmark_table]
        ),
        message_table.read,
    )


def _find_rescan_starts(
    affected_logs: DataFrame, bookmarks: DataFrame, commit: int
) -> DataFrame:
    """Returns each log with its `lowest` new chunk and the `start` bookmark to resume from, if any.

    `since` is the first commit with chunks after that bookmark. Messages that begin before
    `from_line` are final.
    """
    is_valid = col("chunk_seq") < col("lowest")
    bookmark = struct("last", "head_line", "head", "message")
    first_commit = F.min(when(~is_valid, col("since")))
    rescan_ranges = (
        affected_logs.join(bookmarks, "log_id", "left")
        .groupBy("log_id", "lowest")
        .agg(
            F.max(when(is_valid, bookmark)).alias("start"),
            coalesce(first_commit, lit(commit)).alias("since"),
        )
    )
    open_head_line = when(col("start.last.owed") > 0, col("start.head_line"))
    from_line = coalesce(open_head_line, col("start.last.line_no") + 1, lit(1))
    return rescan_ranges.withColumn("from_line", from_line)
