"""Test that whole-file, split and incremental reads yield the same lines and messages."""

import gzip
import random
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException

from logsieve import MessageStore, schemas
from logsieve.jobs.finished_logs import scan_log_folder
from logsieve.sources import log_folder, plain_files
from logsieve.sources.filesystem import Folder
from logsieve.sources.state import KeyedState
from logsieve.streaming.following import (
    FolderFollower,
    scan_growing_files,
    scan_landing_files,
)
from tests.builders import LINES, RULES, START_TIME, frame, collect_sorted_rows

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "my logs").mkdir()
    return tmp_path / "my logs"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def manifest(spark, *names: str):
    rows = [
        {"log_id": n, "task_id": 1, "pfw_attempt_id": 1, "opened_at": START_TIME}
        for n in names
    ]
    return frame(spark, rows, schemas.LOG_MANIFEST)


def read(spark, folder: Path, split_bytes: int = log_folder.SPLIT_BYTES) -> list[tuple]:
    files_df = log_folder.list_logs(spark, str(folder))
    return collect_sorted_rows(
        log_folder.read_log_files(files_df, str(folder), split_bytes)
    )


def list_files_by_partition(
    uri: str, teams: plain_files.ListingAssignments
) -> list[list[dict]]:
    partitions = (
        plain_files.list_files(uri, partition_id, teams) for partition_id in teams[""]
    )
    return [
        [row for batch in partition for row in batch.to_pylist()]
        for partition in partitions
    ]


def add(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(content)


@pytest.mark.parametrize("split_bytes", [log_folder.SPLIT_BYTES, 700, 4])
def test_log_lines_round_trip_at_any_split_size(spark, folder, split_bytes):
    texts = {
        "long": "".join(f"line {n} é\r\n" for n in range(500)),
        "_unterminated.gz": f"{BYTE_ORDER_MARK}a\rb\n\n\N{LINE SEPARATOR}c",
        "dir/a b+c%41:[1]": "same\nsame\n\n",
        "": "\n",
        "empty": "",
    }
    files = [{"log_id": log_id, "file_text": text} for log_id, text in texts.items()]
    files_df = frame(spark, [*files, {"log_id": "lost"}], schemas.LOG_FILES)
    assert log_folder.write_log_files(files_df, str(folder)) == 5
    assert sorted(map(Path.read_bytes, folder.iterdir())) == sorted(
        map(str.encode, texts.values())
    )
    assert read(spark, folder, split_bytes) == sorted(
        (log_id, seq, line)
        for log_id, text in texts.items()
        if text
        for seq, line in enumerate(text.removesuffix("\n").split("\n"), start=1)
    )


def test_invalid_utf8_decodes_identically_in_whole_file_and_split_reads(spark, folder):
    # Synthetic test data with deliberately invalid UTF-8.
    add(folder / "log", b"caf\xe9\n\xf0\x9f ok\nerror caf\xe9s\n")
    for split_bytes in (1000, 4):
        lines = [row[2] for row in read(spark, folder, split_bytes)]
        assert lines == ["caf�", "� ok", "error caf�s"]


def test_compressed_file_is_read_in_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(plain_files, "_BYTES_PER_BATCH", 50)
    add(folder / "log.gz", gzip.compress("\n".join(map(str, range(1, 200))).encode()))
    assert read(spark, folder, 4) == [
        ("log.gz", number, str(number)) for number in range(1, 200)
    ]


def test_distributed_listing_is_recursive_and_includes_empty_files(
    spark, folder, monkeypatch
):
    names = [
        "top",
        "day1/a",
        "day1/job/b",
        "day2/a",
        ".hidden",
        "_tmp/x",
        "day2/c._COPYING_",
    ]
    for name in [*names, "day1/_FINISHED"]:
        add(folder / name, b"text" * (name != "day2/a"))
    monkeypatch.delattr(Folder, "names")
    expected = [("day1/a", 4, True), ("day1/job/b", 4, True)]
    expected += [("day2/a", 0, False), ("top", 4, False)]
    assert (
        collect_sorted_rows(log_folder.list_logs(spark, str(folder)).drop("path"))
        == expected
    )

    # Simulate a remote filesystem, whose directory listings include file sizes.
    remote_fs = fs.SubTreeFileSystem(str(folder.parent), fs.LocalFileSystem())
    monkeypatch.setattr(plain_files, "_open", lambda uri: (remote_fs, folder.name))
    listing = sum(list_files_by_partition("", plain_files.plan_teams("", 3)), [])
    assert collect_sorted_rows(listing, "log_id", "size", "finished") == expected


def test_listing_is_balanced_across_partitions_with_few_top_level_folders(folder):
    names = [
        f"2025/03/{day}/log-{number}" for day in ("01", "02") for number in range(400)
    ]
    for name in names:
        add(folder / name, b"")
    partitions = list_files_by_partition(
        folder.as_uri(), plain_files.plan_teams(folder.as_uri(), 8)
    )
    assert sorted(
        row["path"] for partition in partitions for row in partition
    ) == sorted(names)
    assert all(70 < len(partition) < 130 for partition in partitions)


def test_each_file_is_listed_once_when_tree_changes_after_planning(folder):
    for name in ("kept", "removed", "now a file"):
        (folder / "top" / name).mkdir(parents=True)
    assignments = plain_files.plan_teams(folder.as_uri(), 8)
    for name in ("removed", "now a file"):
        (folder / "top" / name).rmdir()
    names = ["new/a", "top/kept/a", "top/kept/deeper/b", "top/new/c", "top/now a file"]
    for name in names:
        add(folder / name, b"")
    partitions = list_files_by_partition(folder.as_uri(), assignments)
    assert sorted(row["path"] for partition in partitions for row in partition) == names


def test_listing_tolerates_deleted_subfolder_but_raises_on_missing_root(
    folder, monkeypatch
):
    add(folder / "log", b"")
    (folder / "done").mkdir()
    original_entries = plain_files._entries

    def delete_then_list(system, path, may_be_gone):
        if path.endswith("done/"):
            (folder / "done").rmdir()
        return original_entries(system, path, may_be_gone)

    monkeypatch.setattr(plain_files, "_entries", delete_then_list)
    assert collect_sorted_rows(
        list_files_by_partition(folder.as_uri(), {"": [0]})[0], "path"
    ) == [("log",)]
    with pytest.raises(FileNotFoundError):
        list_files_by_partition((folder / "mistyped").as_uri(), {"": [0]})


def test_tailing_files_with_arbitrary_append_sizes_matches_batch_scan(
    spark, folder, output, tmp_path, monkeypatch
):
    rng = random.Random(0)
    texts = {
        f"job{n % 3}/{n}": "\n".join(rng.choices(LINES, k=n)).encode()
        for n in range(40)
    }
    manifest_df = manifest(spark, *texts)
    offsets = {
        name: sorted(rng.choices(range(len(text) + 1), k=2))
        for name, text in texts.items()
    }

    def append_and_create_job(step: int):
        for name, text in texts.items():
            bounds = [0, *offsets[name], len(text)]
            add(folder / name, text[bounds[step] : bounds[step + 1]])
        return scan_growing_files(
            spark, str(folder), lambda: manifest_df, RULES, output
        )

    append_and_create_job(0).catch_up()
    # Simulate a crash after writing messages, with more data appended before the restart.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(KeyedState, "update")
        append_and_create_job(1).catch_up()
    job = append_and_create_job(2)
    job.catch_up()
    (folder / "_FINISHED").touch()
    job.catch_up()
    batch_store = scan_log_folder(
        str(folder), manifest_df, RULES, str(tmp_path / "at once")
    )
    assert (
        collect_sorted_rows(MessageStore(spark, output).read_both())
        == collect_sorted_rows(batch_store.read_both())
        != []
    )


def test_follower_reads_only_new_complete_lines(spark, folder, output, caplog):
    names, batches = ["a", "b"], []

    def sink(chunks, finished, label):
        batches.append(
            (
                collect_sorted_rows(chunks, "log_id", "chunk_seq", "text"),
                collect_sorted_rows(finished),
            )
        )

    follower = FolderFollower(
        spark, str(folder), lambda: manifest(spark, *names), output, sink
    )

    def advance(label: str, **appends: bytes) -> list:
        for name, content in appends.items():
            add(folder / name, content)
        batches.clear()
        follower.advance(log_folder.list_logs(spark, str(folder)), label)
        return batches

    first_line = "one" + "." * 200
    partial_char = "é".encode()[:1]
    initial_bytes = f"{first_line}\ncaf".encode() + partial_char
    assert advance("1", a=initial_bytes, b=b"old text\n", stray=b"s\n") == [
        ([("a", 1, first_line), ("b", 1, "old text")], [])
    ]
    assert advance("2", stray=b"t\n") == [] and follower.positions.version == 1
    assert collect_sorted_rows(spark.read.parquet(f"{output}/unlisted"), "log_id") == [
        ("stray",)
    ]

    # Modify bytes that were already consumed to verify that they are not read again.
    (folder / "a").write_bytes(f"X\nX{first_line[3:]}\ncafé\nrest".encode())
    (folder / "b").write_bytes(b"anew\n")
    names.append("stray")
    assert advance("3") == [
        ([], [("b",)]),
        (
            [("a", 2, "café"), ("b", 2, "anew"), ("stray", 1, "s"), ("stray", 2, "t")],
            [],
        ),
    ]
    assert "1 files have been written anew" in caplog.text
    assert advance("4", _FINISHED=b"") == [
        ([("a", 3, "rest")], [("a",), ("b",), ("stray",)])
    ]
    assert advance("5", a=b"too late\n") == []


def test_file_overwritten_by_retry_loses_no_lines_and_flushes_open_message(
    spark, folder, output
):
    manifest_df = manifest(spark, "longer", "as long", "goes on")
    job = scan_growing_files(spark, str(folder), lambda: manifest_df, RULES, output)
    for name in ("longer", "as long", "goes on"):
        add(folder / name, b"try 1\nerror in:\n")
    job.catch_up()
    (folder / "longer").write_bytes(b"fatal 2\nand more text than before\n")
    (folder / "as long").write_bytes(b"try 2\nerror two\n")
    add(folder / "goes on", b"stage 3\n")
    (folder / "_FINISHED").touch()
    job.catch_up()
    assert collect_sorted_rows(
        job.result(), "log_id", "head_line", "message", "complete"
    ) == [
        ("as long", 2, "error in:", False),
        ("as long", 4, "error two", True),
        ("goes on", 2, "error in:\nstage 3", True),
        ("longer", 2, "error in:", False),
        ("longer", 3, "fatal 2", True),
    ]


def test_landing_files_are_scanned_once_or_reported_as_unlisted(spark, folder, output):
    manifest_df = manifest(spark, "a", "b")
    for names in (["a", "a [1] {é}+100%"], ["a", "b", "empty"]):
        for name in names:
            (folder / name).write_text(
                f"error in delivery {len(names)}\n" * (name != "empty")
            )
        job = scan_landing_files(spark, str(folder), lambda: manifest_df, RULES, output)
        job.catch_up()
    actual = collect_sorted_rows(job.result(), "log_id", "message")
    assert actual == [("a", "error in delivery 2"), ("b", "error in delivery 3")]
    unlisted = collect_sorted_rows(spark.read.parquet(f"{output}/unlisted"), "log_id")
    assert unlisted == [("a [1] {é}+100%",), ("empty",)]
