"""Scans growing logs incrementally, with each batch resuming where the previous one stopped.

A log's entire state is a single bookmark row: the line number and chunk of its last line, and the
message that is open there, if any. Batches use the same block-parallel scan as full logs.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from logsieve.operators import assembly
from logsieve.operators.lines import Chunks, arrange_chunks
from logsieve.operators.messages import TRUNCATION_CHECK_LENGTH, message_columns
from logsieve.plans.blocks import Blocked
from logsieve.plans.joins import join_salted
from logsieve.plans.running import add_running_aggregates_to_blocks, max_before
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet

BOOKMARK_SCHEMA = """
    log_id STRING, head_line BIGINT, head STRUCT<rule_id: BIGINT, lvl: INT, log_line: BIGINT>,
    message STRING,
    last STRUCT<line_no: BIGINT, owed: BIGINT, in_traceback: BOOLEAN, task_id: BIGINT,
                pfw_attempt_id: BIGINT, log_file: STRING, stamp: STRING,
                ingest_time: TIMESTAMP_NTZ, chunk_seq: BIGINT, heard_at: TIMESTAMP_NTZ>"""


@dataclass(frozen=True)
class IncrementalScanResult:
    """The `messages` that ended in a batch and the updated `bookmarks` of the affected logs.

    `lines` holds the cleaned, numbered lines, if any were requested.
    """

    messages: DataFrame
    bookmarks: DataFrame
    lines: DataFrame | None


def scan_incremental(
    chunks: Chunks,
    bookmarks: DataFrame,
    rules: RuleSet,
    idle_after: timedelta | None = None,
    keep_lines: Column | None = None,
) -> IncrementalScanResult:
    """Scan the chunks after each log's bookmark. For the others, see `find_stale_chunks`.

    `bookmarks` should cover only the logs in `chunks`, since all its open messages are carried
    forward. If `idle_after` is set, a chunk arriving after its log has been idle for longer than
    that does not continue an open message, which is emitted as incomplete instead. `keep_lines` is
    a predicate selecting the chunks whose lines are also returned.
    """
    new_chunks = _get_chunks_after_bookmarks(chunks, bookmarks, idle_after)
    labels = ["chunk_seq", "heard_at"]
    fragments, selected_lines = assembly.resume_block_scan(
        new_chunks, rules, labels, TRUNCATION_CHECK_LENGTH, keep_lines
    )
    fragments = materialize(fragments)

    # Shuffle only the messages that cross a block or batch boundary.
    is_open = col("last.owed") > 0
    is_partial = isnotnull("head_line") & (isnull("head") | is_open)
    partial_messages = fragments.where(is_partial).unionByName(
        bookmarks.where(is_open), allowMissingColumns=True
    )
    merged = materialize(
        assembly.merge_fragments(partial_messages, TRUNCATION_CHECK_LENGTH)
    )
    complete = fragments.where(~is_partial).drop("first_line_no")
    fragments = complete.unionByName(merged.withColumn("may_end", lit(True)))

    open_text = when(is_open, col("message")).alias("message")
    bookmark = F.max(struct("last", "head_line", "head", open_text)).alias("end")
    new_bookmarks = (
        fragments.where("may_end")
        .groupBy("log_id")
        .agg(bookmark)
        .select("log_id", "end.*")
    )
    closed_messages = fragments.where(isnotnull("head_line") & ~is_open).drop("may_end")
    if idle_after is not None:
        timed_out = merged.where(is_open).join(
            new_bookmarks, ["log_id", "head_line"], "anti"
        )
        closed_messages = closed_messages.unionByName(timed_out)
    return IncrementalScanResult(
        closed_messages.select(message_columns(col("last.stamp"))),
        new_bookmarks,
        selected_lines,
    )


def find_stale_chunks(
    chunks: DataFrame, bookmarks: DataFrame, min_seqs: DataFrame | None = None
) -> DataFrame | None:
    """Return duplicate or late chunks (at or before their log's bookmark), or None if none exist.

    If `min_seqs` (each log's lowest `chunk_seq`) is given, `chunks` is read only if some are stale.
    """
    min_seqs = chunks if min_seqs is None else min_seqs
    min_seq_by_log = min_seqs.groupBy("log_id").agg(
        F.min("chunk_seq").alias("chunk_seq")
    )
    scanned_seqs = bookmarks.select(
        "log_id", col("last.chunk_seq").alias("scanned_seq")
    )
    is_stale = col("chunk_seq") <= col("scanned_seq")
    affected_logs = (
        min_seq_by_log.join(scanned_seqs, "log_id").where(is_stale).drop("chunk_seq")
    )
    if affected_logs.isEmpty():
        return None
    return (
        join_salted(chunks, affected_logs, ["log_id"])
        .where(is_stale)
        .drop("scanned_seq")
        .distinct()
    )


def flush_open_messages(bookmarks: DataFrame) -> IncrementalScanResult:
    """Emit the bookmarks' open messages as incomplete, preserving each log's line count."""
    open_bookmarks = bookmarks.where(col("last.owed") > 0)
    closed_state = col("last").withField("owed", lit(0).cast("long"))
    return IncrementalScanResult(
        messages=open_bookmarks.select(message_columns(col("last.stamp"))),
        bookmarks=open_bookmarks.withColumn("last", closed_state),
        lines=None,
    )


def _get_chunks_after_bookmarks(
    chunks: Chunks, bookmarks: DataFrame, idle_after: timedelta | None
) -> Blocked:
    head_line = coalesce("head_line", lit(0)).alias("head_line")
    saved_state = bookmarks.select(
        "log_id",
        struct("last.line_no", head_line, "last.owed", "last.in_traceback").alias(
            "carried"
        ),
        col("last.chunk_seq").alias("scanned_seq"),
        col("last.heard_at"),
    )

    def is_new(chunk_seq: Column) -> Column:
        return isnull("scanned_seq") | (chunk_seq > col("scanned_seq"))

    new_chunks = (
        arrange_chunks(chunks).join(saved_state, "left").where(is_new(col("chunk_seq")))
    )
    last_seen_at = col("heard_at")
    restart = lit(False)
    if idle_after is not None:
        new_chunks = add_running_aggregates_to_blocks(
            new_chunks, heard_earlier=max_before("ingest_time")
        )
        last_seen_at = greatest("heard_at", "heard_earlier")
        restart = (col("ingest_time") - last_seen_at > lit(idle_after)).eqNullSafe(True)
    return new_chunks.with_columns(
        previous=when(is_new(col("previous")), col("previous")),
        carried=coalesce("carried", assembly.initial_log_state()),
        restart=restart,
        heard_at=greatest(last_seen_at, "ingest_time"),
    )
