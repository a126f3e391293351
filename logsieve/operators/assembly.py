"""Assembles multi-line messages from rule hits and their continuation lines.

A hit expects `number_of_lines - 1` continuation lines, plus one if it ends in a colon. Each
following line decrements that count, except that a stack frame in a traceback adds one. A line
consumed by one message cannot start another.

Chunks are shuffled once into sorted blocks, where they are cleaned, split, classified and merged.
Most logs fit in a single block. The blocks of an oversized log are first summarized in parallel to
determine each block's first line number and the message, if any, that is open at its start. The
summaries also carry over that message's text, so it is completed in the block where it ends.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BooleanType, StructField, StructType

from logsieve.functions.matching import clean_text, matched_text, traceback_ordinal
from logsieve.functions.text import reported_line
from logsieve.functions.times import find_timestamp, timestamp_fragments
from logsieve.operators import runs, spans
from logsieve.operators.classify import is_excerpt, with_winning_rule
from logsieve.operators.cuts import BlockBoundaries, resolve_block_boundaries
from logsieve.operators.lines import Chunks, arrange_chunks, owning_task_id, split_lines
from logsieve.plans.blocks import Blocked
from logsieve.plans.joins import broadcast_if_small
from logsieve.plans.scratch import materialize, stored
from logsieve.rules.model import FRAME_MARKER, RuleSet
from logsieve.schemas import MESSAGE_KEY

# Number of lines per segment when searching a long message for its timestamp.
_SEGMENT_LINES = 4096

# Columns that a message inherits from the chunk containing its last line.
CHUNK_LABELS = ("task_id", "pfw_attempt_id", "log_file", "stamp", "ingest_time")


def label_lines(
    chunks: Chunks,
    rules: RuleSet,
    columns: Sequence[Column | str] = ("line",),
    all_lines: bool = True,
    resolve: str = "leftmost",
    margin: int = 0,
) -> DataFrame:
    """Number the lines of each log and label them with the message they belong to.

    Returns `log_id`, `line_no`, `head_line` (the message's first line, null outside messages),
    `owed` (continuation lines still expected after this one), `in_traceback` and `columns`.
    `columns` may reference the chunk's columns as well as `line`, `matches` and `rule`.

    If `all_lines` is false, only message lines are returned, plus at least `margin` context lines
    before and after each message.
    """
    lines = _prepare_lines_for_labelling(
        _with_entry_state(_arrange_with_initial_state(chunks), rules, resolve),
        rules,
        columns,
        resolve,
    )
    label_batches = partial(spans.label, all_lines=all_lines, margin=margin)
    labelled = lines.mapInArrow(label_batches, _labelled_schema(lines))
    return labelled if all_lines or margin else labelled.where(isnotnull("head_line"))


def _arrange_with_initial_state(chunks: Chunks) -> Blocked:
    return arrange_chunks(chunks).with_columns(
        carried=initial_log_state(), restart=lit(False)
    )


def initial_log_state() -> Column:
    """Return the scan state of a log before its first line."""
    zeros = (lit(0) for _ in spans.SCAN_STATE.names)
    return struct(*zeros).cast(from_arrow_type(spans.SCAN_STATE))


def resume_block_scan(
    chunks: Blocked,
    rules: RuleSet,
    labels: Sequence[str],
    needed_length: int,
    keep: Column | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Resume a scan from saved state. Return fragments and the lines of chunks matching `keep`.

    Each chunk has `carried`, its log's scan state before any of these chunks, and `restart`, which
    terminates any message open before the chunk. A fragment is the part of a message within one
    block, and its `last` struct includes the extra `labels`. A log's last line is always in a
    fragment flagged `may_end`, whose `head_line` is null if that line is outside any message.
    """
    chunks_with_state = _with_entry_state(chunks, rules, "leftmost")
    message_runs = _build_runs(
        chunks_with_state,
        rules,
        "leftmost",
        needed_length,
        keep,
        labels,
        mark_ends=True,
    )
    lines = None
    if keep is not None:
        scanned = materialize(message_runs)
        is_run = isnotnull("first_line_no")
        message_runs = scanned.where(is_run)
        lines = scanned.where(~is_run).select("log_id", "line_no", "line")
    return _runs_to_fragments(message_runs, needed_length, labels, "may_end"), lines


def _with_entry_state(chunks: Blocked, rules: RuleSet, resolve: str) -> Blocked:
    """Set `carried` to the scan state at the start of each block of a split log."""
    if not chunks.blocks.any_split:
        return chunks
    return resolve_block_boundaries(
        _classify_lines(chunks.where("split"), rules, resolve)
    ).enter(chunks)


def _build_runs(
    chunks: Blocked,
    rules: RuleSet,
    resolve: str,
    needed_length: int | None,
    keep: Column | None,
    labels: Sequence[str] = (),
    mark_ends: bool = False,
) -> DataFrame:
    keep_columns = [] if keep is None else [keep.alias("kept")]
    lines = _prepare_lines_for_labelling(
        chunks, rules, [*fragment_columns(), *labels, *keep_columns], resolve
    )
    end_fields = [StructField("may_end", BooleanType())] if mark_ends else []
    schema = StructType(
        [*_labelled_schema(lines), *end_fields, *from_arrow_type(runs.RUN_FIELDS)]
    )
    options = {
        "needed_length": needed_length,
        "keep_lines": bool(keep_columns),
        "mark_ends": mark_ends,
    }
    return lines.mapInArrow(
        partial(runs.label_and_join, **options), schema.toNullable()
    )


def _prepare_lines_for_labelling(
    chunks: Blocked, rules: RuleSet, columns: Sequence[Column | str], resolve: str
) -> DataFrame:
    """Return classified lines, with the log's scan state on the first line of each block."""
    lines = _classify_lines(chunks, rules, resolve)
    return lines.select("log_id", *columns, *spans.CONTROL_COLUMNS)


def _labelled_schema(lines: DataFrame) -> StructType:
    data_fields = [
        field for field in lines.schema if field.name not in spans.CONTROL_COLUMNS
    ]
    return StructType([*data_fields, *from_arrow_type(spans.SCAN_STATE)])


def _classify_lines(chunks: Blocked, rules: RuleSet, resolve: str) -> DataFrame:
    """Split chunks into lines, sorted within partitions, and add the `spans` control columns."""
    sorted_chunks = chunks.rows.sortWithinPartitions(
        *chunks.blocks.columns, "chunk_seq"
    )
    cleaned = sorted_chunks.withColumn("text", clean_text("text", rules))
    # Defer the timestamp search for a single-line chunk until it is known to end a message.
    timestamp = when(col("text").contains("\n"), find_timestamp("text"))
    lines = split_lines(cleaned.withColumn("stamp", timestamp))
    line = col("line")
    rule = col("rule")
    is_chunk_start = col("position") == 0
    continuation_lines = greatest(
        rule.number_of_lines - 1 + line.endswith(":").cast("int"), lit(0)
    )
    expected_lines = (
        when(rule.isNull(), -1).when(is_excerpt(rule), 0).otherwise(continuation_lines)
    )
    entry_state = when(isnull("previous") & is_chunk_start, col("carried"))
    return with_winning_rule(lines, rules, resolve).withColumns(
        {
            "owes": expected_lines,
            "traceback": rule.isNotNull()
            & rule.ordinal.eqNullSafe(traceback_ordinal(rules)),
            "frame": line.contains(FRAME_MARKER),
            "restart": col("restart") & is_chunk_start,
            **{
                column: entry_state[name]
                for name, column in spans.CARRIED_STATE_COLUMNS.items()
            },
        }
    )


def assemble_messages(
    chunks: Chunks,
    rules: RuleSet,
    resolve: str = "leftmost",
    needed_length: int | None = None,
) -> DataFrame:
    """Return one row per message in each log, with the columns described in `merge_fragments`.

    Lines are concatenated within their block, and each message stays in the block where it ends.
    """
    scan = _BlockScan(chunks, rules, resolve, needed_length)
    return scan.messages(scan.runs(scan.chunks))


def assemble_messages_with_lines(
    chunks: Chunks, rules: RuleSet, keep: Column, needed_length: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return messages and the numbered lines of chunks matching `keep`, from one persisted scan."""
    scan = _BlockScan(chunks, rules, "leftmost", needed_length)
    scanned = stored(scan.runs(scan.chunks, keep), "scan")
    is_run = isnotnull("first_line_no")
    lines = scanned.where(~is_run).select("log_id", "line_no", "line")
    return scan.messages(scanned.where(is_run)), lines


class _BlockScan:
    """Block-parallel scan of full logs, with the entry state resolved for each block."""

    def __init__(
        self, chunks: Chunks, rules: RuleSet, resolve: str, needed_length: int | None
    ):
        self.chunks = _arrange_with_initial_state(chunks)
        self._rules = rules
        self._resolve = resolve
        self._needed_length = needed_length
        self._cuts: BlockBoundaries | None = None
        if self.chunks.blocks.any_split:
            lines = _classify_lines(self.chunks.where("split"), rules, resolve)
            carryover_columns = [
                _cut(col("line"), needed_length),
                "rule.rule_id",
                "rule.lvl",
                "log_file",
            ]
            self._cuts = resolve_block_boundaries(lines, carryover_columns)
            self.chunks = self._cuts.enter(self.chunks)

    def runs(self, chunks: Blocked, keep: Column | None = None) -> DataFrame:
        """Apply `runs.label_and_join` to some or all of the blocks."""
        return _build_runs(
            chunks, self._rules, self._resolve, self._needed_length, keep
        )

    def messages(self, joined: DataFrame) -> DataFrame:
        """Build full messages, prepending any carryover to each message's last run."""
        fragments = _runs_to_fragments(joined, self._needed_length).drop(
            "first_line_no"
        )
        if not (self._cuts and self._cuts.any_crossed):
            return fragments
        carryover = col("earlier")
        is_last_run = carryover.isNull() | (
            col("last.line_no") > carryover.last.line_no
        )
        completed = fragments.join(self._handed_on(), MESSAGE_KEY, "left").where(
            is_last_run
        )
        return completed.select(
            *MESSAGE_KEY,
            coalesce("head", carryover.head).alias("head"),
            concat_ws("\n", carryover.message, "message").alias("message"),
            "last",
        )

    def _handed_on(self) -> DataFrame:
        """Merge the runs preceding each multi-block message's last block into `earlier`."""
        carryover_runs = self._cuts.handed_runs()
        if (long_runs := self._cuts.long_runs()) is not None:
            # Rescan only the blocks whose run was too long to fit in the summary.
            rescanned = self.runs(self._cuts.blocks_of(long_runs, self.chunks))
            rescanned_long_runs = rescanned.join(
                broadcast(long_runs), ["log_id", "line_no"], "semi"
            )
            carryover_runs = carryover_runs.union(
                rescanned_long_runs.select(carryover_runs.columns)
            )
        fragments = carryover_runs.withColumns(
            {
                "head": _head_struct("first_line_no", "first_log_file"),
                "last": struct("line_no"),
            }
        )
        head, text, last = _fragment_aggregations(self._needed_length, "first_line_no")
        carryover = struct(head, _cut(text, self._needed_length).alias("message"), last)
        merged = fragments.groupBy(MESSAGE_KEY).agg(carryover.alias("earlier"))
        return broadcast_if_small(materialize(merged))


def _cut(text: Column, needed_length: int | None) -> Column:
    return text if needed_length is None else substring(text, 1, needed_length)


def _runs_to_fragments(
    joined: DataFrame,
    needed_length: int | None,
    labels: Sequence[str] = (),
    *columns: str,
) -> DataFrame:
    """Return one fragment per message and block, including its `first_line_no`."""
    return _with_timestamp(joined).select(
        "log_id",
        "head_line",
        _head_struct("first_line_no", "first_log_file"),
        _cut(col("message"), needed_length).alias("message"),
        _last_line_struct([*CHUNK_LABELS, *labels]),
        "first_line_no",
        *columns,
    )


def extract_fragments(
    chunks: Chunks, rules: RuleSet, resolve: str = "leftmost"
) -> DataFrame:
    """Return one fragment per message line, as described in `to_message_fragments`."""
    lines = label_lines(
        chunks, rules, fragment_columns(), all_lines=False, resolve=resolve
    )
    return to_message_fragments(lines)


def fragment_columns() -> list[Column]:
    """Return the columns that `to_message_fragments` requires on each labelled line."""
    rule = col("rule")
    return [
        col("line"),
        when(is_excerpt(rule), matched_text("line", rule)).alias("excerpt"),
        rule.rule_id.alias("rule_id"),
        rule.lvl.alias("lvl"),
        owning_task_id().alias("task_id"),
        *map(col, CHUNK_LABELS[1:]),
    ]


def to_message_fragments(lines: DataFrame) -> DataFrame:
    """Convert each message line to a fragment. `head` is set only for a message's first line."""
    is_head = col("line_no") == col("head_line")
    return _with_timestamp(lines).select(
        "log_id",
        "head_line",
        _head_struct("line_no", "log_file"),
        coalesce(when(is_head, col("excerpt")), "line").alias("message"),
        _last_line_struct(CHUNK_LABELS),
    )


def _with_timestamp(lines: DataFrame) -> DataFrame:
    return lines.withColumn("stamp", coalesce("stamp", find_timestamp("line")))


def _head_struct(line_no: str, log_file: str) -> Column:
    """Build the first-line metadata struct, null unless the fragment starts its message."""
    log_line = reported_line(col(line_no), log_file).alias("log_line")
    is_head = col(line_no) == col("head_line")
    return when(is_head, struct("rule_id", "lvl", log_line)).alias("head")


def _last_line_struct(labels: Sequence[str]) -> Column:
    return struct("line_no", "owed", "in_traceback", *labels).alias("last")


def merge_fragments(
    fragments: DataFrame, needed_length: int | None = None
) -> DataFrame:
    """Merge the fragments of each message into a single fragment, which can be merged again.

    `head` holds the first line's `rule_id`, `lvl` and `log_line`. `last` holds the last line's
    `line_no`, remaining line count (`owed`) and `CHUNK_LABELS`. `message` is the full text.

    Pass `needed_length` if messages will be truncated. The text is then exact up to that length,
    and memory use is bounded regardless of the number of lines. This requires `first_line_no` on
    fragments that have no `head`.
    """
    return fragments.groupBy(MESSAGE_KEY).agg(
        *_fragment_aggregations(needed_length, "first_line_no")
    )


def merge_fragments_with_timestamp(
    fragments: DataFrame, needed_length: int
) -> DataFrame:
    """Like `merge_fragments`, but also extract `stamp` from each message's untruncated text."""
    segment = floor((col("last.line_no") - col("head_line")) / _SEGMENT_LINES)
    segments = fragments.groupBy(*MESSAGE_KEY, segment).agg(
        *_fragment_aggregations(None)
    )
    timestamp_candidates = _concat_in_line_order(
        struct("last.line_no", timestamp_fragments("message").alias("text"))
    )
    merged = segments.groupBy(MESSAGE_KEY).agg(
        *_fragment_aggregations(needed_length), timestamp_candidates.alias("outline")
    )
    return merged.withColumn("stamp", find_timestamp("outline")).drop("outline")


def _fragment_aggregations(
    needed_length: int | None, start_line_col: str = "last.line_no"
) -> list[Column]:
    line_no = col("last.line_no")
    text = col("message")
    fragment = struct(line_no, text.alias("text"))
    if needed_length is not None:
        within_limit = isnotnull("head") | (
            col(start_line_col) - col("head_line") <= needed_length
        )
        fragment = when(
            within_limit, struct(line_no, text.substr(1, needed_length).alias("text"))
        )
    message = _concat_in_line_order(fragment).alias("message")
    return [F.max("head").alias("head"), message, F.max("last").alias("last")]


def _concat_in_line_order(fragment: Column) -> Column:
    """Aggregate (line number, `text`) structs into a newline-separated string in line order."""
    return array_join(sort_array(collect_list(fragment)).text, "\n")
