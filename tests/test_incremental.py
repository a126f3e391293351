"""Test that incremental scans assemble messages without reshuffling their lines."""

from pyspark.sql.functions import col, lit

from logsieve.operators import incremental
from logsieve.operators.lines import number_lines
from tests import brute_force
from tests.builders import (
    RULES,
    make_chunks_df,
    frame,
    log,
    make_random_chunks,
    collect_sorted_rows,
)
from tests.metrics import collect_query_metrics


def test_lines_of_complete_messages_are_not_reshuffled(spark, monkeypatch):
    chunks = log(["error:", "why", "fine"] * 200)
    original_materialize = incremental.materialize
    rows_shuffled = []

    def materialize_spy(df):
        rows_shuffled.append(collect_query_metrics(df)["rows_shuffled"])
        return original_materialize(df)

    monkeypatch.setattr(incremental, "materialize", materialize_spy)
    empty_bookmarks = frame(spark, [], incremental.BOOKMARK_SCHEMA)
    result = incremental.scan_incremental(
        make_chunks_df(spark, chunks), empty_bookmarks, RULES
    )
    assert collect_sorted_rows(result.messages) == collect_sorted_rows(
        brute_force.scan(chunks, RULES)
    )
    assert collect_sorted_rows(result.bookmarks.select("log_id", "last.line_no")) == [
        ("a", len(chunks))
    ]
    assert sum(rows_shuffled) == len(chunks)


def test_two_incremental_scans_of_split_logs_match_full_scan(spark, tiny_blocks):
    chunks = make_random_chunks(1, {"a": 40, "b": 12, "c": 1})
    seqs = sorted(chunk["chunk_seq"] for chunk in chunks if chunk["log_id"] == "a")
    chunks_df = make_chunks_df(spark, chunks)
    bookmarks = frame(spark, [], incremental.BOOKMARK_SCHEMA)
    first_batch_df = chunks_df.where(
        (col("log_id") == "a") & (col("chunk_seq") < seqs[20])
    )
    first = incremental.scan_incremental(
        first_batch_df, bookmarks, RULES, keep_lines=lit(True)
    )
    second = incremental.scan_incremental(
        chunks_df, first.bookmarks, RULES, keep_lines=lit(True)
    )
    flushed_df = incremental.flush_open_messages(second.bookmarks).messages
    messages_df = first.messages.union(second.messages).union(flushed_df)
    assert collect_sorted_rows(messages_df) == collect_sorted_rows(
        brute_force.scan(chunks, RULES)
    )
    lines_df = number_lines(chunks_df, RULES).select(first.lines.columns)
    assert collect_sorted_rows(first.lines.union(second.lines)) == collect_sorted_rows(
        lines_df
    )
