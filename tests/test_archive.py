"""Tests for reclaiming archive space per shard and searching the archive in place."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from logsieve import Archive, schemas
from logsieve.analysis.archive_search import search_archive
from logsieve.jobs.archiving import archive_by_name, prune_archive
from logsieve.plans.scratch import create_managed_folder
from logsieve.sources.filesystem import Folder
from tests.builders import RULES, frame, log, at_minute, collect_sorted_rows
from tests.metrics import track_reads

LOGS = {f"log{i}": [f"first of {i}", "", f"last of {i}"] for i in range(40)}


def lines(spark, logs: dict[str, list[str]]):
    rows = [
        {"name": name, "line_no": line_no, "line": line}
        for name, texts in logs.items()
        for line_no, line in enumerate(texts, start=1)
    ]
    return frame(spark, rows, "name STRING, line_no BIGINT, line STRING")


def read_part_files(folder: Path) -> dict[Path, str]:
    return {path: path.read_text() for path in folder.rglob("part-*.txt")}


def delete(folders: list[str]) -> None:
    for folder in folders:
        shutil.rmtree(urlparse(folder).path)


def test_reclaim_rewrites_only_shards_with_overwritten_text(spark, tmp_path, plan_of):
    archive = Archive(spark, str(tmp_path))
    updates = {"log3": ["new"], "fresh": ["also new"]}
    archive.append(lines(spark, LOGS))
    archive.replace(lines(spark, updates), lines(spark, updates))
    files_before = read_part_files(tmp_path)
    superseded = archive.reclaim()
    assert (
        len(superseded) == 1 and len(read_part_files(tmp_path)) == len(files_before) + 1
    )

    delete(superseded)
    files_after = read_part_files(tmp_path)
    assert [
        path for path in files_before if files_before[path] != files_after.get(path)
    ] == [path for path in files_before if "first of 3\n" in files_before[path]]
    assert not any("first of 3\n" in text for text in files_after.values())
    reopened = Archive(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read()) == collect_sorted_rows(
        lines(spark, LOGS | updates)
    )
    assert collect_sorted_rows(reopened.read_log("log3", "log4"), "line_no") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert "Join" not in plan_of(reopened.sizes())
    assert reopened.reclaim() == [] and read_part_files(tmp_path) == files_after


def test_reclaim_handles_interruption_retry_and_emptied_shards(
    spark, tmp_path, monkeypatch
):
    archive = Archive(spark, str(tmp_path))
    for _ in range(2):
        archive.append(lines(spark, LOGS))
    archive.remove(lines(spark, {"log1": [""]}))
    assert archive.reclaim(min_share=0.9) == []
    original_move_to = Folder.move_to

    def move_then_fail(*args):
        original_move_to(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_to", move_then_fail)
        archive.reclaim()
    expected_logs = {name: texts * 2 for name, texts in LOGS.items() if name != "log1"}
    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(
        lines(spark, expected_logs)
    )

    archive.remove(lines(spark, LOGS).where("name != 'log7'"))
    delete(archive.reclaim())
    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(
        lines(spark, {"log7": expected_logs["log7"]})
    )
    assert "".join(read_part_files(tmp_path).values()).count("\n") == 6
    archive.compact()
    delete(archive.superseded())
    assert (
        archive.read().count()
        == "".join(read_part_files(tmp_path).values()).count("\n")
        == 6
    )


def prune(spark, archive: Archive, *logs: tuple[str | None, int | None]):
    """Prune using (log file, task ID) pairs. Only task 1 succeeded before the cutoff."""
    manifest_rows = [{"log_file": name, "task_id": task_id} for name, task_id in logs]
    task_runs = [
        {"task_id": 1, "status": 0, "end_time": at_minute(0)},
        {"task_id": 2},
    ] * 2
    manifest_df = frame(spark, manifest_rows, schemas.LOG_MANIFEST)
    return prune_archive(
        archive, manifest_df, frame(spark, task_runs, schemas.TASK_RUNS), at_minute(1)
    )


def test_prune_computes_sizes_in_one_pass(spark, tmp_path, monkeypatch):
    archive = Archive(spark, str(tmp_path))
    archive.append(lines(spark, {"old": ["text"] * 10}))
    read_count = spark.sparkContext.accumulator(0)
    original_read_rows = archive._read_rows
    monkeypatch.setattr(
        archive,
        "_read_rows",
        lambda paths: track_reads(original_read_rows(paths), read_count),
    )
    assert collect_sorted_rows(prune(spark, archive, ("old", 1)).report) == [
        ("old", True, 10, 0, 0)
    ]
    # The other two passes detect skewed log names in the shard and copy the shard.
    assert read_count.value == 3 * 10


def test_prune_handles_empty_archive_overwrites_nulls_and_duplicates(spark, tmp_path):
    archive = Archive(spark, f"{tmp_path}/commit=0/part-1")
    updates = {"a\t%": ["", "é"]}
    assert collect_sorted_rows(prune(spark, archive).report) == []
    archive.append(
        lines(spark, {"a\t%": ["gone"] * 3, "old": ["gone"], "": ["kept"]}), "part-1"
    )
    archive.replace(lines(spark, updates), lines(spark, updates))
    archive.append(lines(spark, {"old": ["gone"]}))
    result = prune(
        spark, archive, ("old", 1), ("old", 1), ("", 1), ("", None), (None, 2)
    )
    delete(result.superseded)
    expected = [("", False, 1, 1, 4), ("a\t%", False, 2, 2, 1), ("old", True, 2, 0, 0)]
    assert collect_sorted_rows(result.report) == expected
    assert not any("gone" in text for text in read_part_files(tmp_path).values())


def test_reclaims_text_appended_after_stats_were_computed(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.append(lines(spark, {"a": ["early"], "b": ["kept"]}))
    stats = archive.tally()
    assert collect_sorted_rows(archive.sizes(stats)) == collect_sorted_rows(
        archive.sizes()
    )
    archive.append(lines(spark, {"a": ["late"]}))
    archive.remove(lines(spark, {"a": [""]}))
    archive.reclaim(tally=stats)
    assert collect_sorted_rows(archive.read()) == [("b", 1, "kept")]


def test_discard_is_restricted_to_managed_folders(spark, tmp_path):
    managed_folder = create_managed_folder(spark, "test")
    managed_folder.below("part").create()
    for folder, name in (
        (managed_folder, "../other"),
        (Folder(spark, managed_folder.path), "part"),
    ):
        with pytest.raises(PermissionError):
            folder.discard([f"{managed_folder.path}/{name}"])
    managed_folder.discard([f"{managed_folder.path}/part"])
    assert managed_folder.names() == []


def test_search_maps_matches_to_source_logs(spark, tmp_path, any_blocks):
    open_modes = {"lost": "w", "a b\t%": "w", "": "a", "c": "a"}
    manifest_rows = [
        {
            "log_id": log_id,
            "log_file": "out",
            "open_mode": mode,
            "task_id": n,
            "opened_at": at_minute(n),
        }
        for n, (log_id, mode) in enumerate(open_modes.items())
    ]
    manifest_df = frame(spark, manifest_rows, schemas.LOG_MANIFEST)
    filler_lines = ["quiet"] * 30
    chunks = log(["swap"], "lost") + log([*filler_lines, "x\nSWAP É swap"], "a b\t%")
    chunks += log(["swap"], "") + log(["é", *filler_lines], "c")
    archive_by_name(
        frame(spark, chunks, schemas.LOG_CHUNKS), manifest_df, RULES, str(tmp_path)
    )
    new_chunks_df = frame(
        spark, log(["so" + " so" * 40_000 + "!"], "", 2), schemas.LOG_CHUNKS
    )
    archive = archive_by_name(
        new_chunks_df, manifest_df.where("log_id = ''"), RULES, str(tmp_path)
    )
    files_before = read_part_files(tmp_path)

    matches_df = search_archive(
        archive, ["swap", "é", "swap", "^(so ?)+!"], manifest_df
    )
    assert collect_sorted_rows(
        matches_df, "file_line", "pattern", "log_id", "line_no", "task_id"
    ) == [
        (32, "swap", "a b\t%", 32, 1),
        (32, "é", "a b\t%", 32, 1),
        (33, "swap", "", 1, 2),
        (34, "é", "c", 1, 3),
        (65, "^(so ?)+!", "", 2, 2),
    ]
    assert collect_sorted_rows(matches_df.where("file_line = 32"), "matched") == [
        ("SWAP",),
        ("É",),
    ]
    assert read_part_files(tmp_path) == files_before
    with pytest.raises(ValueError, match=r"Malformed patterns: \['\(\('\]"):
        search_archive(archive, ["fine", "(("], manifest_df)
