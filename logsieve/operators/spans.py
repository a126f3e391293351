"""Assign log lines to messages. Runs on executors, over Arrow batches.

A rule hit starts a message only if its line is not part of an earlier message. This sequential
dependency is the only part of the scan that window functions cannot express. It does not need the
line text, only these control columns:

- `owes`: for a hit, the number of additional lines its message would need; -1 on other lines.
- `traceback`: the hit comes from the traceback rule.
- `frame`: the line is a stack frame, which increments a traceback's remaining line count instead
  of decrementing it.
- `restart`: no earlier message may continue into this line.
- `carried_line_no` etc.: on the first line of a block, the log's `SCAN_STATE` just before that
  line; null on other lines. These are flattened because Spark writes nested Arrow columns slowly.

`label` processes blocks whose entry state is known. For the later blocks of a split log, that state
is computed in two steps: `summarize` builds a small table per block that maps each incoming
remaining line count to an exit state, and `chain_blocks` applies those tables in order.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scan state after a line: the line number and the message the line belongs to, if any.
SCAN_STATE = pa.struct(
    [
        ("line_no", pa.int64()),
        ("head_line", pa.int64()),
        ("owed", pa.int64()),
        ("in_traceback", pa.bool_()),
    ]
)

_MARKER_COLUMNS = ["owes", "traceback", "frame", "restart"]
CARRIED_STATE_COLUMNS = {name: f"carried_{name}" for name in SCAN_STATE.names}
CONTROL_COLUMNS = [*_MARKER_COLUMNS, *CARRIED_STATE_COLUMNS.values()]

# Exit state of a block entered with at least `debt` lines remaining. `head` is the position of the
# hit whose message is left open with `owed` lines remaining, or one of the three sentinels below.
# If the incoming message is still open, `owed` is the change in its remaining line count.
_EXIT_STATE = pa.struct(
    [
        ("entered_in_traceback", pa.bool_()),
        ("debt", pa.int64()),
        ("head", pa.int64()),
        ("owed", pa.int64()),
        ("in_traceback", pa.bool_()),
    ]
)
_NOTHING_OPEN = -1
_STILL_OPEN = -2
_NOT_TABULATED = -3

_BLOCK_KEY = [("log_id", pa.string()), ("block", pa.int32())]
BLOCK_SUMMARY_SCHEMA = pa.schema(
    [
        *_BLOCK_KEY,
        ("lines", pa.int64()),
        ("carried", SCAN_STATE),
        ("exits", pa.list_(_EXIT_STATE)),
    ]
)
# The last `handed_lines` lines of a block belong to a message that continues in the next block.
BLOCK_ENTRY_SCHEMA = pa.schema(
    [
        *_BLOCK_KEY,
        ("entry", SCAN_STATE),
        ("exit", SCAN_STATE),
        ("handed_lines", pa.int64()),
    ]
)

# Fields needed to build a message from a line carried over to a later block.
CARRYOVER_LINE = pa.struct(
    [
        ("line", pa.string()),
        ("rule_id", pa.int64()),
        ("lvl", pa.int32()),
        ("log_file", pa.string()),
    ]
)


class _MessageEndFinder:
    """Vectorized lookup of message end positions within a sequence of lines.

    `balance[i]` is the net amount by which the first i lines reduce a traceback's remaining line
    count. It changes by one per line, so a traceback ends where the balance first equals its
    starting value plus the remaining count. That position is found by binary search over the
    sorted (balance, position) pairs, each packed into one integer.
    """

    def __init__(self, frame: np.ndarray, is_barrier: np.ndarray):
        self.width = len(frame) + 1
        self.balance = np.concatenate([[0], np.cumsum(np.where(frame, -1, 1))])
        self.by_balance = np.sort(self.balance * self.width + np.arange(self.width))
        self.barriers = np.append(np.flatnonzero(is_barrier), len(frame))

    def paid(self, start, stop, traceback):
        """Return the net decrease in the remaining line count over lines [`start`, `stop`)."""
        return np.where(
            traceback, self.balance[stop] - self.balance[start], stop - start
        )

    def barrier_after(self, position):
        """Return the first position after `position` that no message may continue into."""
        return self.barriers[np.searchsorted(self.barriers, position, side="right")]

    def stop(self, start, remaining, traceback, limit):
        """Return the exclusive end of a message that needs `remaining` lines from `start`."""
        # Clamp to avoid overflow below. The count cannot drop by more than the number of lines.
        remaining = np.minimum(remaining, self.width)
        target = self.balance[start] + remaining
        index = np.searchsorted(self.by_balance, target * self.width + start)
        balance, position = np.divmod(
            self.by_balance.take(index, mode="clip"), self.width
        )
        traceback_stop = np.where(
            (balance == target) & (position >= start), position, limit
        )
        return np.minimum(np.where(traceback, traceback_stop, start + remaining), limit)


def label(
    batches: Iterable[pa.RecordBatch], all_lines: bool, margin: int = 0
) -> Iterator[pa.RecordBatch]:
    """Replace the control columns of a sorted partition with the `SCAN_STATE` fields.

    Unless `all_lines` is set, lines outside messages are dropped, except at possible block ends
    and within `margin` lines of an actual or possible message.
    """
    state = dict.fromkeys(SCAN_STATE.names, 0)
    for batch in filter(len, batches):
        is_start = _block_start_mask(batch)
        carried = {
            name: _numbers(batch[column])
            for name, column in CARRIED_STATE_COLUMNS.items()
        }
        if not is_start[0]:
            is_start[0] = True
            for name, value in state.items():
                carried[name][0] = value

        labels = _label_batch(batch, is_start, carried)
        state = {name: values[-1] for name, values in labels.items()}
        outside_message = labels["head_line"] == 0
        labels["head_line"] = np.ma.array(labels["head_line"], mask=outside_message)

        batch = batch.drop_columns(CONTROL_COLUMNS)
        for name, values in labels.items():
            batch = batch.append_column(name, pa.array(values))
        keep = ~outside_message | np.append(is_start[1:], True)
        if margin:
            keep = (
                np.convolve(keep | is_start, np.ones(2 * margin + 1))[margin:-margin]
                > 0
            )
        yield batch if all_lines else batch.filter(keep)


def _label_batch(
    batch: pa.RecordBatch, is_start: np.ndarray, carried: dict
) -> dict[str, np.ndarray]:
    owes, traceback, frame, restart = (_values(batch[name]) for name in _MARKER_COLUMNS)
    finder = _MessageEndFinder(frame, is_start | restart)
    index = np.arange(len(batch))
    block_start = np.maximum.accumulate(np.where(is_start, index, 0))
    line_no = carried["line_no"][block_start] + index - block_start + 1

    # A carried-over message takes precedence over one that would start on the same line.
    continues = is_start & ~restart & (carried["owed"] > 0)
    head_line = np.where(continues, carried["head_line"], line_no)
    needed = np.where(continues, carried["owed"], owes)
    traceback = np.where(continues, carried["in_traceback"] > 0, traceback)
    start = index + ~continues

    # Find each candidate message's end, then greedily accept those that do not overlap.
    heads = np.flatnonzero(needed >= 0)
    stops = finder.stop(
        start[heads], needed[heads], traceback[heads], finder.barrier_after(heads)
    )
    accepted_stop = np.zeros(len(batch), np.int64)
    next_free = 0
    for head, stop in zip(heads.tolist(), stops.tolist()):
        if head >= next_free:
            accepted_stop[head] = next_free = stop

    head_idx = np.maximum.accumulate(np.where(accepted_stop > 0, index, 0))
    in_message = index < accepted_stop[head_idx]
    remaining = needed[head_idx] - finder.paid(
        start[head_idx], index + 1, traceback[head_idx]
    )
    return {
        "line_no": line_no,
        "head_line": head_line[head_idx] * in_message,
        "owed": remaining * in_message,
        "in_traceback": traceback[head_idx] & in_message,
    }


class _BlockExitResolver:
    """Resolve which message is open at the end of a block, given where the incoming one ends."""

    def __init__(self, owes, traceback, frame, restart):
        self.debts = _MessageEndFinder(frame, restart)
        self.size = len(frame)
        self.hits = np.flatnonzero(owes > 0)
        self.traceback = traceback[self.hits]
        starts = self.hits + 1
        needed = owes[self.hits]
        limits = self.debts.barrier_after(self.hits)
        stops = self.debts.stop(starts, needed, self.traceback, limits)
        self.owed = needed - self.debts.paid(starts, stops, self.traceback)

        # Each hit points to the first hit after its message, or to itself if the message stays
        # open. Pointer jumping resolves each chain to the open hit, or to one past the last hit.
        count = len(self.hits)
        stays_open = (stops == self.size) & (self.owed > 0)
        successors = np.where(
            stays_open, np.arange(count), self.hits.searchsorted(stops)
        )
        self.final_hit = np.append(successors, count)
        for _ in range(count.bit_length()):
            self.final_hit = self.final_hit[self.final_hit]

    def by_debt(self, in_traceback: bool, depth: int) -> Iterator[tuple]:
        """Yield (incoming remaining count, *exit state) at each change, by ascending count."""
        first_barrier = self.debts.barriers[0]
        max_consumed = self.debts.paid(
            0, np.arange(first_barrier + 1), in_traceback
        ).max()
        incoming_counts = np.arange(min(depth, max_consumed) + 1)
        open_hits = self._open_hit(
            self.debts.stop(0, incoming_counts, in_traceback, first_barrier)
        )
        for remaining in np.flatnonzero(np.diff(open_hits, prepend=-1)):
            yield remaining, *self._ending(open_hits[remaining])
        if max_consumed > depth:
            yield depth + 1, _NOT_TABULATED, 0, False

        # A longer message is either truncated by a restart or continues past the block.
        if first_barrier < self.size:
            yield max_consumed + 1, *self._ending(self._open_hit(first_barrier))
        else:
            delta = -int(self.debts.paid(0, self.size, in_traceback))
            yield max_consumed + 1, _STILL_OPEN, delta, in_traceback

    def _open_hit(self, first_free_line):
        return self.final_hit[self.hits.searchsorted(first_free_line)]

    def _ending(self, hit: int) -> tuple:
        if hit == len(self.hits):
            return _NOTHING_OPEN, 0, False
        return self.hits[hit], self.owed[hit], self.traceback[hit]


def summarize(
    batches: Iterable[pa.RecordBatch], depth: int, tail_lines: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield one `BLOCK_SUMMARY_SCHEMA` row per block of a sorted partition.

    If `tail_lines` is set, each row also has a `tail` list of `CARRYOVER_LINE` structs. It covers
    every message that may be open at the end of the block, except those with more than
    `tail_lines` lines in the block.
    """
    for _, slices in groupby(
        _split_batches_by_block(batches), key=lambda item: item[0]
    ):
        control_batches, tail = [], []
        for _, batch in slices:
            # Copy the rows, since a slice would keep the whole batch's text in memory.
            controls = batch.select([*dict(_BLOCK_KEY), *CONTROL_COLUMNS])
            control_batches.append(controls.take(np.arange(len(batch))))
            if tail_lines:
                lines = _take_last(batch.select(CARRYOVER_LINE.names), tail_lines)
                tail = [_take_last(pa.concat_batches([*tail, lines]), tail_lines)]
        summary = _summarize_block(pa.Table.from_batches(control_batches), depth)
        row = pa.RecordBatch.from_pylist([summary], BLOCK_SUMMARY_SCHEMA)
        yield (
            row.append_column("tail", _build_block_tail(summary, *tail))
            if tail_lines
            else row
        )


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at block boundaries and yield (block number, slice) pairs."""
    block_no = 0
    for batch in filter(len, batches):
        is_start = _block_start_mask(batch)
        for start, stop in pairwise(
            sorted({0, *np.flatnonzero(is_start).tolist(), len(batch)})
        ):
            block_no += int(is_start[start])
            yield block_no, batch[start:stop]


def _summarize_block(lines: pa.Table, depth: int) -> dict:
    """Compute a block's exit state for each incoming remaining line count up to `depth`."""
    resolver = _BlockExitResolver(*(_values(lines[name]) for name in _MARKER_COLUMNS))
    exits = [
        (in_tb, *state)
        for in_tb in (False, True)
        for state in resolver.by_debt(in_tb, depth)
    ]
    (first_row,) = lines.slice(0, 1).to_pylist()
    carried = {
        name: first_row[column] for name, column in CARRIED_STATE_COLUMNS.items()
    }
    return {**first_row, "lines": len(lines), "carried": carried, "exits": exits}


def _build_block_tail(summary: dict, last_lines: pa.RecordBatch) -> pa.Array:
    heads = {0, *(head for _, _, head, *_ in summary["exits"] if head >= 0)}
    lengths = (summary["lines"] - head for head in heads)
    tail_length = max(
        (length for length in lengths if length <= len(last_lines)), default=0
    )
    lines = _take_last(last_lines, tail_length).to_struct_array().cast(CARRYOVER_LINE)
    return pa.ListArray.from_arrays([0, tail_length], lines)


def _take_last(lines: pa.RecordBatch, count: int) -> pa.RecordBatch:
    return lines.slice(max(len(lines) - count, 0))


def chain_blocks(summaries: pa.Table) -> pa.Table:
    """Propagate scan state through one log's block summaries into `BLOCK_ENTRY_SCHEMA` rows.

    If a block's incoming remaining line count exceeds the precomputed depth, propagation stops and
    the last row has a null `entry`.
    """
    blocks = summaries.sort_by("block").to_pylist()
    state, entries = blocks[0]["carried"], []
    for block in blocks:
        after = state and _state_after_block(block, state)
        continues = after and after["owed"] > 0 and block is not blocks[-1]
        carryover = (
            min(block["lines"], after["line_no"] - after["head_line"] + 1)
            if continues
            else 0
        )
        entries.append(
            {**block, "entry": state, "exit": after, "handed_lines": carryover}
        )
        if state is None:
            break
        state = after
    return pa.Table.from_pylist(entries, BLOCK_ENTRY_SCHEMA)


def _state_after_block(block: dict, state: dict) -> dict | None:
    *_, transition = (
        row
        for row in block["exits"]
        if row["entered_in_traceback"] == state["in_traceback"]
        and row["debt"] <= state["owed"]
    )
    if transition["head"] == _NOT_TABULATED:
        return None
    line_no = state["line_no"] + block["lines"]
    if transition["head"] == _STILL_OPEN:
        return {**state, "line_no": line_no, "owed": state["owed"] + transition["owed"]}
    return {
        "line_no": line_no,
        "head_line": state["line_no"] + transition["head"] + 1,
        "owed": transition["owed"],
        "in_traceback": transition["in_traceback"],
    }


def _block_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    return _values(batch[CARRIED_STATE_COLUMNS["line_no"]].is_valid())


def _numbers(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(0).to_numpy().copy()


def _values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
