"""Read and write directories of plain-text logs, where a file's relative path is its `log_id`.

Files are listed and read on executors, so the listing is an ordinary DataFrame that is never
collected to the driver. Subdirectories, such as one per day or job, are traversed in parallel.
"""

import json
import math
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from logsieve.functions.text import lines_of
from logsieve.plans.scratch import materialize
from logsieve.sources import plain_files
from logsieve.sources.filesystem import Folder

# Files with more unread bytes than this are split across multiple tasks.
SPLIT_BYTES = 8 * 2**20

_BYTES_PER_TASK = 128 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 2**16
# Capped because every task assigned to a directory scans all of its entry names.
_MAX_LISTING_TASKS = 64


def write_log_files(files_df: DataFrame, folder: str, append: bool = False) -> int:
    """Write collected logs to a directory, byte for byte, and return the number of files written.

    Rows with a null `file_text` represent unreadable files and are skipped. With `append`, an
    existing file is assumed to contain a prefix of its text, and only the remainder is written.
    """
    target_dir = Folder(files_df.sparkSession, folder)
    target_dir.create()
    write_fn = plain_files.extend_files if append else plain_files.write_files
    readable_df = files_df.where(isnotnull("file_text")).select("log_id", "file_text")
    counts_df = readable_df.mapInArrow(
        partial(write_fn, folder_uri=target_dir.uri), "files BIGINT"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def plan_listing(spark: SparkSession, folder: str) -> plain_files.ListingAssignments:
    """Scan the top of the directory tree on an executor and assign directories to listing tasks."""
    num_tasks = min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)
    plan_fn = partial(plain_files.plan_teams, Folder(spark, folder).uri, num_tasks)

    def build_plan_json(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch({"teams": [json.dumps(plan_fn())]})

    plan_df = spark.range(1, numPartitions=1).mapInArrow(
        build_plan_json, "teams STRING"
    )
    return json.loads(plan_df.collect()[0].teams)


def list_logs(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's `log_id`, `path` and current `size` without opening it.

    `finished` is true if the file's directory or an ancestor has a `plain_files.FINISHED_MARKER`.
    Empty files are included. Names that start with a dot or an underscore are skipped.
    """
    assignments = plan_listing(spark, folder)
    list_fn = partial(
        plain_files.list_files, Folder(spark, folder).uri, teams=assignments
    )

    def list_assigned_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_id in batch["id"].to_pylist():
                yield from list_fn(task_id)

    tasks_df = spark.range(len(assignments[""]), numPartitions=len(assignments[""]))
    return materialize(
        tasks_df.mapInArrow(
            list_assigned_files, from_arrow_schema(plain_files.LISTING_SCHEMA)
        )
    )


def has_changed(folder: Folder, path: Column, position: Column, tail: Column) -> Column:
    """Return whether the bytes immediately before `position` in a file differ from `tail`."""
    compare_fn = partial(plain_files.have_changed, folder_uri=folder.uri)

    @arrow_udf("boolean")
    def has_tail_changed(paths: pa.Array, ends: pa.Array, tails: pa.Array) -> pa.Array:
        return compare_fn(paths, ends, tails)

    return has_tail_changed.asNondeterministic()(path, position, tail)


def read_log_files(
    files_df: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the files from `list_logs` into one row per line: `log_id`, `chunk_seq` and `text`.

    Lines are delimited by line feeds only, and `chunk_seq` starts at 1. Invalid UTF-8 is replaced
    with U+FFFD. Files ending in .bz2, .gz, .lz4 or .zst are decompressed. Extra columns in
    `files_df` are passed through to each line. File contents are never shuffled.
    """
    zero = lit(0).cast("long")
    whole_files_df = files_df.withColumns(
        {"position": zero, "lines": zero, "finished": lit(True)}
    )
    return explode_lines(read_new_text(whole_files_df, folder, split_bytes))


def read_new_text(
    files_df: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each file incrementally, from byte offset `position` up to `size`.

    The input column `lines` is the number of lines before `position`. Each file produces one or
    more rows with a `text` of `count` complete lines, and with `position` and `lines` advanced past
    that text. An unterminated last line is deferred until the file is `finished`.
    """
    uri = Folder(files_df.sparkSession, folder).uri
    unread_bytes = col("size") - col("position")
    needs_split = (unread_bytes > split_bytes) & ~col("path").rlike(
        plain_files.COMPRESSED_SUFFIX_PATTERN
    )
    cost_bytes, any_needs_split = files_df.agg(
        F.sum(unread_bytes + _FILE_OPEN_COST_BYTES), bool_or(needs_split)
    ).first()

    ranges_df = files_df.withColumns({"start": col("position"), "end": col("size")})
    if any_needs_split:
        splits_df = _plan_splits(
            ranges_df.where(needs_split),
            uri,
            split_bytes,
            _estimate_task_count(files_df, cost_bytes),
        )
        ranges_df = ranges_df.where(~needs_split).unionByName(materialize(splits_df))
    ranges_df = ranges_df.withColumn(
        "final", col("finished") & (col("end") == col("size"))
    )
    schema = StructType(
        [*ranges_df.schema, *from_arrow_schema(plain_files.READ_SCHEMA)]
    )
    text_df = ranges_df.repartition(
        _estimate_task_count(files_df, cost_bytes), "path", "start"
    ).mapInArrow(partial(plain_files.read_ranges, folder_uri=uri), schema)
    total_lines = col("lines") + col("earlier") + col("count")
    updated_df = text_df.withColumns({"position": col("reached"), "lines": total_lines})
    return updated_df.drop("start", "end", "final", "earlier", "reached")


def explode_lines(text_df: DataFrame) -> DataFrame:
    """Explode the output of `read_new_text` into one row per line, as in `read_log_files`."""
    passthrough_cols = text_df.drop(
        *plain_files.LISTING_SCHEMA.names, "position", "lines", "count", "text"
    ).columns
    line_array = lines_of(make_valid_utf8(col("text").cast("string")))
    exploded_lines = posexplode(F.slice(line_array, 1, col("count").cast("int"))).alias(
        "place", "text"
    )
    first_line_number = (col("lines") - col("count") + 1).alias("first")
    lines_df = text_df.select(
        "log_id", first_line_number, *passthrough_cols, exploded_lines
    )
    chunk_seq = (col("first") + col("place")).alias("chunk_seq")
    return lines_df.select("log_id", chunk_seq, "text", *passthrough_cols)


def _plan_splits(
    ranges_df: DataFrame, uri: str, split_bytes: int, num_tasks: int
) -> DataFrame:
    """Divide byte ranges into line-aligned splits, each with its count of preceding lines.

    A first pass counts the line feeds in all splits in parallel. Each line belongs to the split
    that contains its terminating line feed.
    """
    count_fn = partial(plain_files.count_line_feeds, folder_uri=uri)

    @arrow_udf("count BIGINT, after BIGINT")
    def count_line_feeds(paths: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return count_fn(paths, starts, ends)

    start, size = col("start"), col("size")
    line_counts_df = (
        ranges_df.withColumn(
            "start", explode(sequence(start, size - 1, lit(split_bytes)))
        )
        .withColumn("end", least(start + split_bytes, size))
        .repartition(num_tasks, "path", "start")
        .withColumn("feeds", count_line_feeds("path", "start", "end"))
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aligned_df = line_counts_df.withColumns(
        {
            "start": coalesce(F.max("feeds.after").over(preceding_window), "position"),
            "lines": col("lines")
            + coalesce(F.sum("feeds.count").over(preceding_window), lit(0)),
        }
    )
    return aligned_df.where((col("feeds.count") > 0) | (col("end") == size)).drop(
        "feeds"
    )


def _estimate_task_count(files_df: DataFrame, cost_bytes: int | None) -> int:
    """Estimate a task count that limits bytes per task and uses all cores, given enough work."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    cost_bytes = cost_bytes or 1
    return math.ceil(
        max(
            cost_bytes / _BYTES_PER_TASK,
            min(num_cores, cost_bytes / _FILE_OPEN_COST_BYTES),
        )
    )
