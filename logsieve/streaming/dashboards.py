"""Streaming counts, alerts and evidence, using Spark's built-in stateful operators.

Rows delayed by more than a job's `lateness` are dropped. `streaming.job.await_termination` counts
them and logs a warning.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from logsieve.functions.matching import (
    are_ignored,
    clean_text,
    leftmost_rule,
    rule_matches_of_each,
)
from logsieve.functions.text import lines_of
from logsieve.functions.times import from_instant, time_slot, to_instant
from logsieve.operators.lines import CHUNK_KEY, owning_task_id
from logsieve.rules import RuleSet
from logsieve.schemas import ERROR
from logsieve.sources.table import Table
from logsieve.streaming.job import StreamJob, create_checkpointed_writer, for_each_batch
from logsieve.streaming.repeats import format_interval, deduplicate_stream


def count_hits(
    chunks: DataFrame,
    rules: RuleSet,
    output: str,
    lateness: timedelta = timedelta(days=2),
) -> StreamJob:
    """Maintain hit counts per clock hour and level."""
    hits = _get_chunks_with_hits(chunks, rules, lateness).withColumn(
        "lvl", explode("levels")
    )
    counts = hits.groupBy(F.window("arrived", "1 hour"), "lvl").agg(
        count("*").alias("hits"), F.max("ingest_time").alias("last_seen")
    )
    hour_start = from_instant(col("window.start")).alias("hour_start")
    hourly_counts = counts.select(hour_start, "lvl", "hits", "last_seen")
    return _upsert_aggregate(hourly_counts, ["hour_start", "lvl"], output, "hit_counts")


def alert_on_errors(
    chunks: DataFrame,
    rules: RuleSet,
    output: str,
    threshold: int = 5,
    window_duration: timedelta = timedelta(minutes=10),
    slide_duration: timedelta = timedelta(minutes=5),
    lateness: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Maintain an alert for each attempt and sliding window with at least `threshold` error lines.

    An alert is created in the batch that reaches the threshold and updated as more lines arrive.
    """
    attempt_chunks = chunks.where(isnotnull("pfw_attempt_id"))
    errors = _get_chunks_with_hits(attempt_chunks, rules, lateness, only_level=ERROR)
    window = F.window(
        "arrived", format_interval(window_duration), format_interval(slide_duration)
    )
    counts = errors.groupBy("pfw_attempt_id", window).agg(
        F.sum(size("levels")).alias("error_lines"),
        F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("last_seen"),
    )
    alerts = counts.where(col("error_lines") >= threshold).select(
        "pfw_attempt_id",
        from_instant(col("window.start")).alias("window_start"),
        "error_lines",
        "first_seen",
        "last_seen",
    )
    return _upsert_aggregate(
        alerts, ["pfw_attempt_id", "window_start"], output, "alerts"
    )


def track_task_status(messages: DataFrame, output: str) -> StreamJob:
    """Maintain each task's message counts and latest error. Messages may arrive in any order."""
    is_error = col("message_lvl") == ERROR
    error = struct(
        col("message_time").alias("last_error_time"), col("message").alias("last_error")
    )
    status = messages.groupBy("task_id").agg(
        count("*").alias("messages"),
        count_if(is_error).alias("errors"),
        F.max("message_time").alias("last_seen"),
        F.max(when(is_error, error)).alias("latest"),
    )
    flattened = status.select("task_id", "messages", "errors", "last_seen", "latest.*")
    return _upsert_aggregate(flattened, ["task_id"], output, "task_status")


def attach_evidence(
    chunks: DataFrame,
    posts: DataFrame,
    rules: RuleSet,
    output: str,
    lookback: timedelta = timedelta(minutes=5),
    lateness: timedelta = timedelta(hours=1),
    num_salts: int = 8,
) -> StreamJob:
    """Join each posted error to its task's error chunks from the preceding `lookback` period.

    The join key includes task and time slot, so a busy task is spread across partitions and a report
    is compared only with nearby chunks. To handle skew within one slot, chunks are salted with
    `num_salts` values and the far fewer reports are replicated for each salt.
    """
    evidence = _get_chunks_with_hits(chunks, rules, lateness, only_level=ERROR).select(
        "task_id",
        time_slot(col("ingest_time"), lookback).alias("slot"),
        pmod(F.hash(*CHUNK_KEY), num_salts).alias("lane"),
        *CHUNK_KEY,
        col("ingest_time").alias("printed_at"),
        col("first_hit").alias("error_line"),
        "arrived",
    )
    posted_at = col("ingest_time")
    reported_at = col("reported")
    slot = time_slot(col("posted_at"), lookback)
    posted_errors = posts.where((col("level") == ERROR) & isnotnull("task_id")).select(
        "task_id", posted_at.alias("posted_at"), to_instant(posted_at).alias("reported")
    )
    reports = deduplicate_stream(posted_errors, ["task_id"], "reported", lateness)
    joined = (
        reports.withColumn("slot", explode(array(slot - 1, slot)))
        .withColumn("lane", explode(sequence(lit(0), lit(num_salts - 1))))
        .join(evidence, ["task_id", "slot", "lane"])
        .where(col("arrived").between(reported_at - lit(lookback), reported_at))
        .select("task_id", "posted_at", *CHUNK_KEY, "printed_at", "error_line")
    )
    path = f"{output}/evidence"
    writer = (
        create_checkpointed_writer(joined, output)
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        writer, lambda: chunks.sparkSession.read.schema(joined.schema).parquet(path)
    )


def _get_chunks_with_hits(
    chunks: DataFrame,
    rules: RuleSet,
    lateness: timedelta,
    only_level: int | None = None,
) -> DataFrame:
    """Return the deduplicated chunks that contain hits, with the hit `levels` and `first_hit`.

    Chunks are classified before deduplication, so that only those with hits enter the state store.
    """

    def to_match_struct(line: Column, matches: Column) -> Column:
        level = leftmost_rule(matches).lvl
        is_match = level.isNotNull() if only_level is None else level == only_level
        return when(is_match, struct(level.alias("lvl"), line.alias("line")))

    def compact_and_drop_empty(items: Column) -> Column:
        return explode(F.filter(array(array_compact(items)), lambda arr: size(arr) > 0))

    lines = col("lines")
    line_matches = zip_with(lines, rule_matches_of_each(lines, rules), to_match_struct)
    ignore_mask = are_ignored(col("matching.line"), rules)
    hits = zip_with(
        "matching", ignore_mask, lambda match, is_ignored: when(~is_ignored, match)
    )
    with_lines = chunks.withColumn("lines", lines_of(clean_text("text", rules)))
    with_hits = with_lines.withColumn(
        "matching", compact_and_drop_empty(line_matches)
    ).withColumn("hits", compact_and_drop_empty(hits))
    summaries = with_hits.select(
        *CHUNK_KEY,
        owning_task_id().alias("task_id"),
        "pfw_attempt_id",
        "ingest_time",
        to_instant(col("ingest_time")).alias("arrived"),
        col("hits.lvl").alias("levels"),
        col("hits")[0].line.alias("first_hit"),
    )
    return deduplicate_stream(summaries, CHUNK_KEY, "arrived", lateness)


def _upsert_aggregate(
    aggregate: DataFrame, key: Sequence[str], output: str, name: str
) -> StreamJob:
    """Upsert each micro-batch's updated groups into a table."""
    schema = aggregate.schema.toNullable().toDDL()
    table = Table(aggregate.sparkSession, f"{output}/{name}", schema, key)

    def upsert_batch(updates: DataFrame, label: str) -> None:
        if table.has_commit(label):
            # A replayed batch must still run, or its state store version would be missing.
            updates.write.format("noop").mode("append").save()
        else:
            table.upsert(updates, label)
            table.merge_recent()

    return StreamJob(
        for_each_batch(aggregate, output, upsert_batch).outputMode("update"), table.read
    )
