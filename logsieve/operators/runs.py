"""Concatenates the consecutive lines of each message within a partition, on the executors.

A run is the part of a message within one block, so in an unsplit log it is the entire message.
It takes its column values from its last line, except for those in `_FIRST_LINE_COLUMNS`.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from logsieve.operators.spans import label

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fields that a run adds to the schema of a labelled line.
RUN_FIELDS = pa.struct(
    [
        ("first_line_no", pa.int64()),
        ("first_log_file", pa.string()),
        ("message", pa.string()),
    ]
)

_FIRST_LINE_COLUMNS = ("rule_id", "lvl", "first_line_no", "first_log_file")
_MAX_BYTES_PER_CHARACTER = 4


def label_and_join(
    batches: Iterable[pa.RecordBatch],
    needed_length: int | None,
    keep_lines: bool = False,
    mark_ends: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Label the lines of a sorted partition and merge them into one row per run.

    If `needed_length` is set, `message` is exact up to that length and may be truncated
    mid-character beyond it.
    If `keep_lines` is set, each line flagged `kept` also gets its own row, with a null `message`.
    If `mark_ends` is set, `may_end` flags rows that may be the last of their log. A flagged line
    outside any message becomes a run with no text.
    """
    pending = []
    for lines in label(batches, all_lines=keep_lines):
        if mark_ends:
            lines = lines.append_column("may_end", _last_line_mask(lines))
            ends_outside_message = pc.and_(
                lines["may_end"], lines["head_line"].is_null()
            )
            yield _to_single_line_runs(lines.filter(ends_outside_message))
        if keep_lines:
            yield _to_text_only_runs(lines.filter(lines["kept"]))
        lines = lines.filter(lines["head_line"].is_valid())
        if len(lines):
            runs = _merge_adjacent_runs(
                pa.concat_batches([*pending, _to_single_line_runs(lines)]),
                needed_length,
            )
            # Buffer the last run, since it may continue in the next batch.
            pending = [runs.slice(len(runs) - 1)]
            yield runs.slice(0, len(runs) - 1)
    yield from pending


def _last_line_mask(lines: pa.RecordBatch) -> pa.Array:
    log_indices = lines["log_id"].dictionary_encode("encode").indices.to_numpy()
    return pa.array(np.diff(log_indices, append=-1) != 0)


def _to_text_only_runs(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Convert lines to the run schema, populating only `log_id`, `line_no` and `line`."""
    fields = [*lines.schema, *RUN_FIELDS]
    columns = {field.name: pa.nulls(len(lines), field.type) for field in fields}
    return pa.record_batch(
        columns | {name: lines[name] for name in ("log_id", "line_no", "line")}
    )


def _to_single_line_runs(lines: pa.RecordBatch) -> pa.RecordBatch:
    is_head = pc.equal(lines["line_no"], lines["head_line"])
    text = pc.if_else(
        is_head, pc.coalesce(lines["excerpt"], lines["line"]), lines["line"]
    )
    columns = [*lines.columns, lines["line_no"], lines["log_file"], text]
    return pa.record_batch(columns, [*lines.schema.names, *RUN_FIELDS.names])


def _merge_adjacent_runs(
    runs: pa.RecordBatch, needed_length: int | None
) -> pa.RecordBatch:
    """Merge adjacent runs that cover consecutive lines of the same message."""
    log_indices = runs["log_id"].dictionary_encode("encode").indices.to_numpy()
    head, first, last = (
        runs[name].to_numpy() for name in ("head_line", "first_line_no", "line_no")
    )
    is_continuation = (
        (np.diff(log_indices) == 0)
        & (np.diff(head) == 0)
        & (first[1:] == last[:-1] + 1)
    )
    offsets = np.flatnonzero(np.concatenate([[True], ~is_continuation, [True]]))

    # Concatenate as binary, since logs may contain invalid UTF-8.
    parts = pa.LargeListArray.from_arrays(
        offsets, runs["message"].cast(pa.large_binary())
    )
    text = pc.binary_join(parts, pa.scalar(b"\n", pa.large_binary()))
    if needed_length is not None:
        text = pc.binary_slice(text, 0, _MAX_BYTES_PER_CHARACTER * needed_length)

    columns = {
        name: runs[name].take(
            offsets[:-1] if name in _FIRST_LINE_COLUMNS else offsets[1:] - 1
        )
        for name in runs.schema.names
        if name != "message"
    }
    return pa.record_batch(
        {**columns, "message": text.cast(runs["message"].type, safe=False)}
    )
