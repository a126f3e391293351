"""Tail the log files in a directory as they grow, or scan complete files as they land.

Each file has one state row: the byte offset read so far, which is always at a line boundary, and
the number of lines before it. A batch compares the directory listing with this state and reads only
the appended bytes, so a partial line or character is not consumed until it is complete. The row
also stores the last bytes read as `tail`. If they no longer match the file, a retry has rewritten
it, even if the file is now longer than before.

Files keep growing while a batch runs, so each batch first saves a read plan with the end offset of
every file. If the batch is interrupted, its replay reads up to exactly the same offsets.
"""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    least,
    length,
    lit,
    some,
    struct,
    substring,
    when,
)

from logsieve.jobs.reporting import report_unlisted
from logsieve.jobs.resumable import ManifestReader, ResumableScan
from logsieve.operators.messages import extract_messages
from logsieve.operators.options import get_chunk_labels
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet
from logsieve.sources.filesystem import Folder, validate_label
from logsieve.sources.folder_stream import watch_log_folder
from logsieve.sources.log_folder import has_changed, explode_lines, read_new_text
from logsieve.sources.message_store import MessageStore
from logsieve.sources.state import KeyedState
from logsieve.streaming.job import StreamJob, for_each_batch

log = logging.getLogger(__name__)

_POSITIONS_SCHEMA = """
    log_id STRING, path STRING, size BIGINT, finished BOOLEAN, listed BOOLEAN, position BIGINT,
    lines BIGINT, tail BINARY"""
_TAIL_BYTES = 128

# Called with a batch's new lines as chunks, the logs that end in this batch, and a commit label.
LineSink = Callable[[DataFrame, DataFrame, str], None]


def scan_growing_files(
    spark: SparkSession,
    folder: str,
    read_manifest: ManifestReader,
    rules: RuleSet,
    output: str,
) -> StreamJob:
    """Write each message to `messages` or `rejects` in the batch that reads its final newline.

    A `_FINISHED` marker file finalizes the logs in its directory: an unterminated last line is
    scanned, and a pending message is stored as incomplete. The tables then match the output of
    `scan_log_folder`. Each trigger, and each `catch_up`, lists the directory once.
    """
    store = MessageStore(spark, output)
    scan = ResumableScan(spark, output, rules, store.append)

    def scan_lines(chunks: DataFrame, finished_logs: DataFrame, label: str) -> None:
        scan.run(chunks, label)
        if not finished_logs.isEmpty():
            scan.release_logs(finished_logs, f"{label}-end")

    follower = FolderFollower(spark, folder, read_manifest, output, scan_lines)
    writer = for_each_batch(
        watch_log_folder(spark, folder), output, follower.advance, store.tables
    )
    return StreamJob(writer, store.messages.read)


def scan_landing_files(
    spark: SparkSession,
    folder: str,
    read_manifest: ManifestReader,
    rules: RuleSet,
    output: str,
) -> StreamJob:
    """Scan each finished log once as it lands in the directory, like `scan_log_folder`."""
    store = MessageStore(spark, output)

    def scan_files(chunks: DataFrame, _: DataFrame, label: str) -> None:
        store.append(extract_messages(chunks, rules), label)

    follower = FolderFollower(spark, folder, read_manifest, output, scan_files)
    finished_files = watch_log_folder(spark, folder).withColumn("finished", lit(True))
    writer = for_each_batch(finished_files, output, follower.advance, store.tables)
    return StreamJob(writer, store.messages.read)


class FolderFollower:
    """Tails a directory's files and passes each line once to `sink`, which must be idempotent by label.

    A file missing from the manifest is reported in `unlisted`, and is read from the start once it
    appears in the manifest. When a file is rewritten, the sink is first notified that the old content
    has ended. The file is then reread from the start without resetting its line count. A finished
    file is never read again, so it can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_manifest: ManifestReader,
        output: str,
        sink: LineSink,
    ):
        self.positions = KeyedState(spark, f"{output}/positions", _POSITIONS_SCHEMA)
        self._plans = Folder(spark, f"{output}/reads")
        self._folder, self._output = folder, output
        self._read_manifest = read_manifest
        self._sink = sink

    def advance(self, listing: DataFrame, label: str) -> None:
        """Read each file from its saved offset up to its size in the directory listing."""
        if self.positions.has_update(label):
            return
        manifest = self._read_manifest()
        listing = materialize(listing)
        read_plan = self._planned(listing, manifest, label)
        if read_plan is None:
            return
        is_rewritten = (col("position") == 0) & (col("lines") > 0)
        unlisted = read_plan.where("NOT listed")
        rewritten = read_plan.where(is_rewritten)
        all_listed, any_rewritten = read_plan.agg(
            every("listed"), some(is_rewritten)
        ).first()
        if not all_listed:
            report_unlisted(unlisted, self._output, label)

        # A file may have been deleted since an interrupted batch saved its read plan.
        existing_files = (
            read_plan.where("listed").drop("listed").join(listing, "log_id", "semi")
        )
        files = materialize(existing_files.join(get_chunk_labels(manifest), "log_id"))
        new_text = read_new_text(
            files.withColumn("resumed_at", col("position")), self._folder
        )
        new_text = materialize(new_text)
        lines = explode_lines(new_text.drop("resumed_at", "tail"))
        if any_rewritten:
            self._sink(lines.limit(0), rewritten.select("log_id"), f"{label}-rewritten")
        self._sink(lines, files.where("finished").select("log_id"), label)
        self.positions.update(unlisted.unionByName(_advance_positions(new_text)), label)

    def _planned(
        self, listing: DataFrame, manifest: DataFrame, label: str
    ) -> DataFrame | None:
        """Get or create the batch's read plan of files and offsets. Retries reuse the saved plan."""
        name = f"for-{validate_label(label)}"
        if not self._plans.has(name):
            changed_files = self._changed(listing, manifest)
            if changed_files is None:
                return None
            staging_dir = self._plans.below(f"_staged/{uuid.uuid4().hex}")
            changed_files.write.parquet(staging_dir.path)
            staging_dir.move_to(f"{self._plans.path}/{name}")
        return listing.sparkSession.read.schema(_POSITIONS_SCHEMA).parquet(
            f"{self._plans.path}/{name}"
        )

    def _changed(self, listing: DataFrame, manifest: DataFrame) -> DataFrame | None:
        """Return the files that are new or changed since last seen, or None if there are none."""
        saved_state = self.positions.of(listing).select(
            "log_id", struct("*").alias("before")
        )
        previous, size = col("before"), col("size")
        is_done = (previous.finished & previous.listed).eqNullSafe(True)
        manifest_logs = manifest.select("log_id", lit(True).alias("listed"))
        files = listing.join(saved_state, "log_id", "left").where(~is_done)
        files = files.join(manifest_logs, "log_id", "left").fillna(False, "listed")

        needs_read = ~previous.listed | (size != previous["size"]) | col("finished")
        changed_files = files.where(previous.isNull() | (col("listed") & needs_read))
        is_rewritten = (size < previous.position).eqNullSafe(True)
        if self.positions.version:
            spark = listing.sparkSession
            tail = when(~is_rewritten, previous.tail)
            changed_files = changed_files.repartition(
                spark.sparkContext.defaultParallelism, "path"
            )
            folder = Folder(spark, self._folder)
            is_rewritten |= has_changed(folder, col("path"), previous.position, tail)
        resume_state = when(~col("rewritten"), previous)
        changed_files = changed_files.withColumn("rewritten", is_rewritten).select(
            *listing.columns,
            "listed",
            coalesce(resume_state.position, lit(0)).alias("position"),
            coalesce(previous.lines, lit(0)).alias("lines"),
            resume_state.tail.alias("tail"),
            "rewritten",
        )
        changed_files = materialize(changed_files)
        num_changed, num_rewritten = changed_files.agg(
            count("*"), count_if("rewritten")
        ).first()
        if num_rewritten:
            log.warning(
                "%d files have been written anew, and are read from their start",
                num_rewritten,
            )
        return changed_files.drop("rewritten") if num_changed else None


def _advance_positions(new_text: DataFrame) -> DataFrame:
    """Return each file's updated state row after reading `new_text`."""
    is_contiguous = col("position") - length("text") == col("resumed_at")
    old_tail = coalesce(when(is_contiguous, col("tail")), lit(b""))
    buffer = concat(old_tail, "text")
    tail = substring(buffer, -least(length(buffer), lit(_TAIL_BYTES)), _TAIL_BYTES)
    end_state = struct("position", "lines", when(~col("finished"), tail).alias("tail"))
    file_columns = ["log_id", "path", "size", "finished"]
    end_states = new_text.select(*file_columns, end_state.alias("reached"))
    latest_states = end_states.groupBy(file_columns).agg(
        F.max("reached").alias("reached")
    )
    return latest_states.select(*file_columns, lit(True).alias("listed"), "reached.*")
