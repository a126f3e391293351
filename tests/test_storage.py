"""Round-trip tests for tables, the archive, log directories and the database."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from logsieve import (
    Archive,
    MessageStore,
    group_by_task,
    messages_for_tasks,
    schemas,
)
from logsieve.plans import keys
from logsieve.plans.blocks import Blocks
from logsieve.sources import table as table_module
from logsieve.sources.filesystem import Folder
from logsieve.sources.table import Table
from tests.builders import frame, message, at_minute, collect_sorted_rows

KEY_VALUE_SCHEMA = "key STRING, value INT"
ARCHIVE_SCHEMA = "name STRING, line_no BIGINT, line STRING"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(
        spark, [{"key": key, "value": value} for key, value in rows], KEY_VALUE_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "my table"), KEY_VALUE_SCHEMA, key=["key"])


def archived(spark, lines_by_name: dict[str, list[str]]):
    rows = [
        {"name": name, "line_no": line_no, "line": line}
        for name, lines in lines_by_name.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return frame(spark, rows[::-1], ARCHIVE_SCHEMA)


def test_append_upsert_and_replace_do_not_modify_existing_files(table, pairs, tmp_path):
    assert collect_sorted_rows(table.read()) == []
    table.append(pairs(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)))
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    snapshot_df = table.read()
    table.upsert(pairs(("a", 5), (None, 6)))
    table.replace(pairs(("b", 0), ("c", 0)), pairs(("c", 7)))
    table.append(pairs(("b", 8)))
    assert collect_sorted_rows(table.read()) == [
        (None, 4),
        (None, 6),
        ("a", 5),
        ("b", 8),
        ("c", 7),
    ]
    assert snapshot_df.count() == 5
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_commits_are_idempotent_per_label(table, pairs):
    table.append(pairs(("a", 1)), "run-1")
    table.append(pairs(("a", 1)), "run-1")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(pairs(), "../elsewhere")


def test_failed_commit_leaves_table_unchanged_and_can_be_retried(table, pairs):
    table.append(pairs(("a", 1)))
    failing_df = (
        pairs(("a", 2))
        .repartition(1)
        .withColumn("value", raise_error("key").cast("int"))
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(failing_df, "merge")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(pairs(("a", 2)), "merge")
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_concurrent_append_during_compaction_is_not_lost(
    spark, table, pairs, monkeypatch
):
    other_writer = Table(spark, table.path, KEY_VALUE_SCHEMA)
    original_write = table._write_rows

    def write_with_concurrent_append(df, path):
        original_write(df, path)
        other_writer.append(pairs(("other", 0)))

    monkeypatch.setattr(table, "_write_rows", write_with_concurrent_append)
    assert table.append(pairs(("a", 1))) == 2
    with pytest.raises(RuntimeError, match="Another job"):
        table.compact()
    assert collect_sorted_rows(table.read()) == [("a", 1), ("other", 0), ("other", 0)]


def test_append_rejects_schema_mismatch(table, pairs):
    with pytest.raises(ValueError, match="value"):
        table.append(pairs(("a", 1)).withColumn("value", lit("text")))


def test_concurrent_writes_with_same_label_commit_once(spark, table, pairs):
    def append(label: str) -> int:
        return Table(spark, table.path, KEY_VALUE_SCHEMA).append(
            pairs((label, 1)), label
        )

    with ThreadPoolExecutor(6) as pool:
        commit_numbers = list(pool.map(append, "aabbcc"))
    assert sorted(commit_numbers) == [1, 1, 2, 2, 3, 3]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1), ("c", 1)]


def test_table_skips_directory_listing_without_external_writes(
    table, pairs, monkeypatch
):
    table.append(pairs(("a", 1)))
    monkeypatch.delattr(Folder, "names")
    table.upsert(pairs(("a", 2)), "next")
    assert table.has_commit("next") and collect_sorted_rows(table.read()) == [("a", 2)]


def test_merge_recent_compacts_commits_incrementally(table, pairs, monkeypatch):
    monkeypatch.setattr(table_module, "_COMMITS_PER_MERGE", 3)
    for value in range(9):
        batch_df = pairs(("a", value), (str(value), value))
        if value == 4:
            table.replace(pairs(("a", 0), ("0", 0)), batch_df, "batch-4")
        else:
            table.upsert(batch_df, f"batch-{value}")
        table.merge_recent()
        if value == 5:
            assert [
                (commit.since, commit.number) for commit in table.commits.live()
            ] == [(1, 4), (5, 8)]
            assert collect_sorted_rows(table.read(), "key") == [
                (key,) for key in "12345a"
            ]
    table.upsert(pairs(("a", 0)), "batch-0")
    assert len(table.commits.live()) == 1
    assert collect_sorted_rows(table.read()) == [
        *((str(value), value) for value in range(1, 9)),
        ("a", 8),
    ]


@pytest.mark.parametrize("pushed_values", [1, 100])
def test_read_matching_filters_rows_by_key(table, pairs, monkeypatch, pushed_values):
    monkeypatch.setattr(keys, "_MAX_PUSHED_KEYS", pushed_values)
    table.append(pairs(("it's \\é", 1), ("", 2), ("other", 3), (None, 4)))
    table.upsert(pairs(("", 5)))
    keys_df = pairs(("it's \\é", 0), ("", 0), ("", 0), ("unknown", 0), (None, 0))
    assert collect_sorted_rows(table.read_matching(keys_df)) == [
        ("", 5),
        ("it's \\é", 1),
    ]
    assert collect_sorted_rows(table.read_matching(pairs())) == []


def test_repeated_overwrites_of_one_log_do_not_rewrite_other_logs(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    replacement_df = archived(spark, {"own": ["text"]})
    archive.append(archived(spark, {"other": ["untouched"]}))
    for _ in range(40):
        archive.replace(replacement_df, replacement_df)
    file_contents = (path.read_text() for path in tmp_path.rglob("part-*.txt"))
    assert sum("untouched" in text for text in file_contents) == 1
    archive.compact()
    assert collect_sorted_rows(archive.read()) == [
        ("other", 1, "untouched"),
        ("own", 1, "text"),
    ]


def test_every_message_is_either_stored_or_rejected(spark, tmp_path):
    valid_rows = [message("\U0001f4a5" * 4000), message(None)]
    invalid_rows = [
        message(task_id=None, pfw_attempt_id=None),
        message(pfw_attempt_id=None),
        message("x" * 4001),
    ]
    store = MessageStore(spark, str(tmp_path))
    store.append(frame(spark, valid_rows + invalid_rows, schemas.MESSAGES))
    reasons = ["null_task_id", "null_attempt_id", "too_long"]
    expected_rejects = [
        {**row, "reject_reason": reason} for row, reason in zip(invalid_rows, reasons)
    ]
    assert collect_sorted_rows(store.messages.read()) == collect_sorted_rows(valid_rows)
    assert collect_sorted_rows(store.rejects.read()) == collect_sorted_rows(
        expected_rejects
    )


def test_message_store_merge_is_idempotent(spark, tmp_path):
    stale_rows = [message("stale", log_id="a", head_line=1)] * 2
    unmatched_rows = [message("post")] * 2 + [
        message("other", log_id="a", head_line=line) for line in (None, 9, 9)
    ]
    new_rows = [message("fresh", log_id="a", head_line=line) for line in (1, 2)]
    store = MessageStore(spark, str(tmp_path))
    store.append(frame(spark, stale_rows + unmatched_rows, schemas.MESSAGES))
    for second_row_action in ("inserted", "updated"):
        changes_df = store.merge(frame(spark, new_rows, schemas.MESSAGES))
        assert collect_sorted_rows(changes_df) == [
            ("a", 1, "updated"),
            ("a", 2, second_row_action),
        ]
        assert collect_sorted_rows(store.messages.read()) == collect_sorted_rows(
            unmatched_rows + new_rows
        )


def test_archive_append_and_replace_affect_only_named_logs(spark, tmp_path):
    special_name = f"{BYTE_ORDER_MARK}a/\t%09\n"
    special_lines = ["", "\ttab\r", f"{BYTE_ORDER_MARK}é", "\x00", ""]
    archive = Archive(spark, str(tmp_path))
    assert collect_sorted_rows(archive.read()) == []
    archive.append(
        archived(
            spark,
            {special_name: special_lines, "b": ["1", "2"], "c": ["old"], "d": ["gone"]},
        )
    )
    archive.append(archived(spark, {"b": ["3"], "c": ["older"]}))
    archive.replace(
        archived(spark, {"c": [""], "d": [""]}), archived(spark, {"c": ["new"]})
    )
    expected = {special_name: special_lines, "b": ["1", "2", "3"], "c": ["new"]}
    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(
        archived(spark, expected)
    )
    for name, lines in expected.items():
        assert collect_sorted_rows(archive.read_log(name)) == collect_sorted_rows(
            archived(spark, {name: lines})
        )
    archive.export_log("b", str(tmp_path / "text"))
    assert (
        "".join(map(Path.read_text, sorted(tmp_path.glob("text/part-*"))))
        == "1\n2\n3\n"
    )


def test_block_partitioned_lines_are_written_as_one_file_per_shard(spark, tmp_path):
    blocks = Blocks(("name",), ("line_no",), partitions=5)
    lines_df = blocks.assign(
        archived(spark, {f"log{n}": ["a", "b"] for n in range(50)})
    ).release()
    Archive(spark, str(tmp_path)).for_lines_in(blocks).append(lines_df)
    assert (
        len(list(tmp_path.rglob("part-*"))) == len(list(tmp_path.rglob("shard=*"))) == 5
    )


def test_log_is_stored_as_ordered_text_and_read_from_a_single_shard(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.append(archived(spark, {f"log{n}": list("abcdefghijk") for n in range(20)}))
    expected_text = "".join(
        f"log3\t{n}\t{line}\n" for n, line in enumerate("abcdefghijk", start=1)
    )
    other_shard_files = [
        path
        for path in tmp_path.rglob("part-*")
        if expected_text not in path.read_text()
    ]
    # Corrupt the other shards so that reading any of them would fail checksum validation.
    for path in other_shard_files:
        path.write_text("damaged")
    assert other_shard_files and archive.read_log("log3").count() == 11


def test_messages_for_tasks_accepts_short_list_long_list_or_dataframe(spark):
    rows = [message(task_id=task_id) for task_id in (1, 1, 2, 3)]
    messages_df = frame(spark, rows, schemas.MESSAGES)
    task_ids = [1, 1, None, 3, -1]
    task_ids_df = frame(
        spark, [{"task_id": task_id} for task_id in task_ids], schemas.TASK_IDS
    )
    for tasks in (task_ids, [*task_ids, *range(10, 2000)], task_ids_df):
        assert collect_sorted_rows(
            messages_for_tasks(messages_df, tasks)
        ) == collect_sorted_rows([rows[0], rows[1], rows[3]])
    assert messages_for_tasks(messages_df, []).count() == 0


def test_group_by_task_sorts_and_paginates_messages(spark, any_blocks):
    rows = [
        message(str(minute), message_time=at_minute(minute))
        for minute in (5, 1, 4, 1, 1, 3, 2)
    ]
    pages_df = group_by_task(
        frame(spark, [*rows, message(None, task_id=2)], schemas.MESSAGES), page_size=3
    )
    assert collect_sorted_rows(
        pages_df.select("task_id", "page", "messages.message")
    ) == [
        (1, 1, ["1", "1", "1"]),
        (1, 2, ["2", "3", "4"]),
        (1, 3, ["5"]),
        (2, 1, [None]),
    ]
