"""Test that message spans are independent of batch and block boundaries."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logsieve.operators import spans
from tests.brute_force import LineClassification, find_message_spans

INITIAL_STATE = {"line_no": 0, "head_line": 0, "owed": 0, "in_traceback": False}

logs = st.lists(
    st.builds(
        LineClassification,
        owes=st.sampled_from([-1, -1, 0, 1, 1, 2, 5, 2**31]),
        traceback=st.booleans(),
        frame=st.booleans(),
        restart=st.sampled_from([False] * 9 + [True]),
    ),
    min_size=1,
    max_size=40,
)
cuts = st.sets(st.integers(1, 120), max_size=30)


def make_block(
    classifications: list[LineClassification], entry_state: dict, block_id: int = 0
) -> pa.Table:
    rows = [
        {
            "log_id": "a",
            "block": block_id,
            "chunk_seq": seq,
            "position": 0,
            **classification._asdict(),
        }
        for seq, classification in enumerate(classifications)
    ]
    rows[0] |= {
        column: entry_state[name]
        for name, column in spans.CARRIED_STATE_COLUMNS.items()
    }
    return pa.Table.from_pylist(rows)


def pieces(size: int, split_points: set[int]) -> list[tuple[int, int]]:
    return list(
        pairwise([0, *sorted(point for point in split_points if point < size), size])
    )


def split_into_batches(lines: pa.Table, batch_splits: set[int]) -> list[pa.RecordBatch]:
    (batch,) = lines.combine_chunks().to_batches()
    return [batch[start:stop] for start, stop in pieces(len(batch), batch_splits)]


def labelled(
    lines: pa.Table, batch_splits: set[int], all_lines: bool = True
) -> list[dict]:
    return pa.Table.from_batches(
        spans.label(split_into_batches(lines, batch_splits), all_lines)
    ).to_pylist()


def extract_spans(lines: list[dict]) -> list[tuple[int, int, int]]:
    last_line_by_head = {line["head_line"]: line for line in lines if line["head_line"]}
    return [
        (head - 1, last["line_no"] - 1, last["owed"])
        for head, last in last_line_by_head.items()
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(logs, min_size=1, max_size=3), cuts, st.booleans())
def test_logs_in_one_partition_are_labelled_independently(
    input_logs, batch_splits, all_lines
):
    partition = pa.concat_tables(
        make_block(log, INITIAL_STATE, n) for n, log in enumerate(input_logs)
    )
    lines = labelled(partition, batch_splits, all_lines)
    for block_id, log in enumerate(input_logs):
        block_lines = [line for line in lines if line["block"] == block_id]
        assert extract_spans(block_lines) == list(find_message_spans(log))
        assert all(line["line_no"] == line["chunk_seq"] + 1 for line in block_lines)
        assert block_lines[-1]["line_no"] == len(log)


@settings(max_examples=500, deadline=None, database=None)
@given(logs, cuts, cuts, st.integers(0, 3))
def test_split_log_has_same_spans_as_unsplit_log(
    log, block_splits, batch_splits, depth
):
    blocks = [log[start:stop] for start, stop in pieces(len(log), block_splits)]
    initial_blocks = [
        make_block(block, INITIAL_STATE, block_id)
        for block_id, block in enumerate(blocks)
    ]
    batches, entry_states = split_into_batches(
        pa.concat_tables(initial_blocks[::-1]), batch_splits
    ), [None]
    while None in entry_states:
        summaries = pa.Table.from_batches(spans.summarize(batches, depth))
        entry_states = spans.chain_blocks(summaries)["entry"].to_pylist()
        depth += 1

    resolved_blocks = [
        make_block(block, state) for block, state in zip(blocks, entry_states)
    ]
    lines = labelled(pa.concat_tables(resolved_blocks), batch_splits)
    assert [line["line_no"] for line in lines] == list(range(1, len(log) + 1))
    assert extract_spans(lines) == list(find_message_spans(log))


@settings(max_examples=300, deadline=None, database=None)
@given(logs, cuts, cuts, st.integers(1, 6))
def test_block_summary_contains_carryover_lines(
    log, block_splits, batch_splits, max_tail_lines
):
    log, bounds = [line._replace(restart=False) for line in log], pieces(
        len(log), block_splits
    )
    blocks = (
        make_block(log[start:stop], INITIAL_STATE, n)
        for n, (start, stop) in enumerate(bounds)
    )
    texts = pa.array([{"line": str(n)} for n in range(len(log))], spans.CARRYOVER_LINE)
    lines = pa.concat_tables(blocks)
    for name, column in zip(spans.CARRYOVER_LINE.names, texts.flatten()):
        lines = lines.append_column(name, column)
    summaries = pa.Table.from_batches(
        spans.summarize(split_into_batches(lines, batch_splits), 99, max_tail_lines)
    )
    carryover_counts = spans.chain_blocks(summaries)["handed_lines"].to_pylist()
    for (start, stop), count, tail in zip(
        bounds, carryover_counts, summaries["tail"].to_pylist()
    ):
        open_span_starts = [
            first for first, last, _ in find_message_spans(log) if first < stop <= last
        ]
        assert (
            count == stop - max(start, min(open_span_starts, default=stop))
            and len(tail) <= max_tail_lines
        )
        if 0 < count <= max_tail_lines:
            assert [int(row["line"]) for row in tail[-count:]] == list(
                range(stop - count, stop)
            )


def test_summary_size_is_bounded_for_many_consecutive_messages():
    block = make_block(
        [LineClassification(1, False, False, False)] * 20_000, INITIAL_STATE
    )
    (summary,) = spans.summarize(block.to_batches(), depth=16)
    assert len(summary["exits"][0]) < 50
