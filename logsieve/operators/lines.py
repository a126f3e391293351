"""Converts raw chunks into cleaned, numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    posexplode,
    size,
    struct,
)

from logsieve.functions.matching import clean_text, scope_columns
from logsieve.functions.text import lines_of, reported_line
from logsieve.functions.times import find_timestamp, parse_timestamp
from logsieve.plans.blocks import Blocked, plan_blocks
from logsieve.plans.running import add_running_aggregates_to_blocks, sum_before
from logsieve.rules import RuleSet

CHUNK_KEY = ["log_id", "chunk_seq"]

# Either raw chunks or the output of `arrange_chunks`.
Chunks = DataFrame | Blocked


def owning_task_id() -> Column:
    """Return the ID of the task that wrote a chunk: its `tid`, falling back to the log's task."""
    return coalesce("tid", "task_id")


def deduplicate_chunks(chunks: DataFrame, *columns: str) -> DataFrame:
    """Select the chunk key and the given columns, dropping duplicate deliveries."""
    return chunks.select(*dict.fromkeys([*CHUNK_KEY, *columns])).distinct()


def clean_chunks(chunks: DataFrame, rules: RuleSet, *columns: str) -> DataFrame:
    """Return deduplicated chunks with their key, cleaned `text`, scope and the given columns."""
    deduplicated = deduplicate_chunks(chunks, "text", *scope_columns(rules), *columns)
    return deduplicated.withColumn("text", clean_text("text", rules))


def split_lines(chunks: DataFrame) -> DataFrame:
    """Explode `text` into one row per `line`, with its zero-based `position` in the chunk."""
    return chunks.select(
        "*", posexplode(lines_of("text")).alias("position", "line")
    ).drop("text")


def with_chunk_time(chunks: DataFrame) -> DataFrame:
    """Add `chunk_time` (the timestamp in `text`, or else `ingest_time`) and a `from_text` flag."""
    timestamped = chunks.withColumn("printed", find_timestamp("text"))
    timestamped = timestamped.withColumn("printed", parse_timestamp("printed"))
    return timestamped.withColumns(
        {
            "chunk_time": coalesce("printed", "ingest_time"),
            "from_text": isnotnull("printed"),
        }
    ).drop("printed")


def arrange_chunks(
    chunks: Chunks,
    keys: Sequence[str] = ("log_id",),
    order: Sequence[str] = ("chunk_seq",),
) -> Blocked:
    """Deduplicate chunks into sorted blocks. `previous` is the preceding sort key in the block.

    Deduplication reuses the block shuffle. A separate aggregation runs only if a single chunk has
    enough duplicates to overload a task.
    """
    if isinstance(chunks, Blocked):
        return chunks
    blocks = plan_blocks(chunks, keys, order)
    if blocks.crowded:
        chunks = chunks.distinct()
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    sorted_chunks = blocks.assign(chunks).with_columns(
        previous=lag(sort_key).over(blocks.window())
    )
    return sorted_chunks.where(~sort_key.eqNullSafe(col("previous")))


def number_lines(chunks: Chunks, rules: RuleSet) -> DataFrame:
    """Return one row per cleaned `line`, with its chunk's other columns.

    `line_no` is consecutive from 1 within each log, or within the key the chunks were arranged by.
    """
    cleaned = arrange_chunks(chunks).with_columns(
        lines=lines_of(clean_text("text", rules))
    )
    return (
        add_running_aggregates_to_blocks(
            cleaned, lines_before=sum_before(size("lines"))
        )
        .release()
        .select("*", posexplode("lines").alias("position", "line"))
        .withColumn("line_no", col("lines_before") + col("position") + 1)
        .drop("text", "lines", "lines_before", "position", "previous")
    )


def with_log_line(lines: DataFrame) -> DataFrame:
    """Add `log_line`, the user-facing line number."""
    return lines.withColumn("log_line", reported_line(col("line_no"), "log_file"))
