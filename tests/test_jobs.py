"""Test that batch jobs can be rerun or interrupted without data loss or duplicates."""

import shutil
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from logsieve import Archive, MessageStore, cli, monitor_logs, schemas
from logsieve.jobs import resumable
from logsieve.jobs.archiving import archive_by_name, archived_logs, prune_archive
from logsieve.jobs.finished_logs import read_logs, scan_log_folder
from logsieve.jobs.maintenance import compact_messages, rescan_logs
from logsieve.jobs.rejects import replay_rejects
from logsieve.jobs.resumable import ResumableScan, scan_day_by_day
from logsieve.operators.incremental import BOOKMARK_SCHEMA
from logsieve.sources.state import KeyedState
from logsieve.sources.table import Table
from logsieve.sources.task_index import MessageTable
from tests import brute_force
from tests.builders import (
    RULES,
    START_TIME,
    make_chunks_df,
    frame,
    log,
    message,
    at_minute,
    collect_sorted_rows,
)
from tests.metrics import collect_query_metrics

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def run_command(spark, monkeypatch, capsys):
    """Provide a function that runs the CLI on the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run


def manifest(spark, *logs: dict):
    defaults = {
        "task_id": 1,
        "pfw_attempt_id": 1,
        "log_file": "out.log",
        "opened_at": START_TIME,
    }
    return frame(spark, [{**defaults, **entry} for entry in logs], schemas.LOG_MANIFEST)


def test_monitor_logs_applies_per_log_options_and_is_idempotent_per_label(
    spark, tmp_path
):
    options = {
        "appending": {"open_mode": "a"},
        "nameless": {"log_file": None},
        "quiet": {"usedb": False},
        "reading": {"open_mode": "r"},
    }
    manifest_df = manifest(
        spark, *({"log_id": log_id, **opts} for log_id, opts in options.items())
    )
    chunks = [
        chunk for log_id in options for chunk in log(["[dbg] error", "warning"], log_id)
    ]
    chunks += log(["error"], "unlisted", task_id=None)
    for _ in range(2):
        assert collect_sorted_rows(
            monitor_logs(
                make_chunks_df(spark, chunks), manifest_df, RULES, str(tmp_path), "run"
            )
        ) == [
            ("appending", "scanned", 2, 2, 1, 0),
            ("nameless", "scanned", 0, 2, 1, 0),
            ("quiet", "not_scanned", 2, 0, 0, 0),
            ("reading", "refused", 0, 0, 0, 0),
            ("unlisted", "scanned", 0, 0, 0, 1),
        ]
    first_lines = Archive(spark, str(tmp_path / "archive")).read().where("line_no = 1")
    assert collect_sorted_rows(first_lines, "name", "line") == [
        ("appending", "error"),
        ("quiet", "[dbg] error"),
    ]


def test_later_run_appends_to_or_truncates_archived_file(spark, tmp_path, caplog):
    chunks_df = make_chunks_df(
        spark, [chunk for name in "abcd" for chunk in log([name], name)]
    )
    first_manifest_df = manifest(
        spark, {"log_id": "a"}, {"log_id": "b", "log_file": "emptied"}
    )
    second_manifest_df = manifest(
        spark,
        {"log_id": "c", "open_mode": "a"},
        {"log_id": "d", "open_mode": "r"},
        {"log_id": "no text", "log_file": "emptied"},
    )
    archive_by_name(chunks_df, first_manifest_df, RULES, str(tmp_path))
    archive = archive_by_name(chunks_df, second_manifest_df, RULES, str(tmp_path))
    assert collect_sorted_rows(archive.read()) == [
        ("out.log", 1, "a"),
        ("out.log", 2, "c"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "refused")), "log_id"
    ) == [("d",)]
    assert "not opened for writing" in caplog.text


def test_archived_file_expires_only_if_all_tasks_succeeded_before_cutoff(
    spark, tmp_path
):
    outcomes = {
        1: (0, at_minute(-1)),
        2: (0, START_TIME),
        3: (1, at_minute(-1)),
        4: (None, None),
    }
    tasks = [
        {"task_id": key, "status": status, "end_time": end}
        for key, (status, end) in outcomes.items()
    ]
    tasks_by_file = {
        "old": [1, 1],
        "just in time": [1, 2],
        "failed": [3],
        "lost": [4],
        "unknown": [None],
    }
    logs = [
        {"log_id": f"{name}{n}", "log_file": name, "task_id": task_id, "open_mode": "a"}
        for name, task_ids in tasks_by_file.items()
        for n, task_id in enumerate(task_ids)
    ]
    chunks_df = make_chunks_df(
        spark, [chunk for entry in logs for chunk in log(["é"], entry["log_id"])]
    )
    manifest_df = manifest(spark, *logs)
    runs_df = frame(spark, tasks, schemas.TASK_RUNS)
    archive = archive_by_name(chunks_df, manifest_df, RULES, str(tmp_path))

    def prune(cutoff) -> list[tuple]:
        return collect_sorted_rows(
            prune_archive(
                archive, archived_logs(archive, manifest_df), runs_df, cutoff
            ).report
        )

    retained = [(name, False, 1, 1, 1) for name in ("failed", "lost", "unknown")]
    at_cutoff = ("just in time", False, 2, 2, 2)
    assert prune(START_TIME) == sorted([*retained, at_cutoff, ("old", True, 2, 0, 0)])
    files = sorted(tmp_path.rglob("part-*"))
    assert (
        prune(START_TIME) == sorted([*retained, at_cutoff])
        and sorted(tmp_path.rglob("part-*")) == files
    )
    assert prune(at_minute(1)) == sorted([*retained, ("just in time", True, 2, 0, 0)])


@pytest.mark.parametrize("dies_in", [None, "append", "rewrite"])
def test_rejects_are_replayed_exactly_once(spark, tmp_path, monkeypatch, dies_in):
    too_long = message("x" * 4001)
    null_attempt = message("twice", pfw_attempt_id=None)
    unrepairable = [
        message("y" * 4001, task_id=None),
        message(task_id=9, pfw_attempt_id=None),
    ]
    tasks_df = frame(spark, [{"task_id": 1, "pfw_attempt_id": 7}], schemas.TASK_RUNS)
    store = MessageStore(spark, str(tmp_path))
    store.append(
        frame(
            spark, [message(), too_long, null_attempt, null_attempt], schemas.MESSAGES
        )
    )
    if dies_in:
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(MessageTable if dies_in == "append" else Table, dies_in, None)
            replay_rejects(store, tasks_df)
    store.append(frame(spark, [null_attempt, *unrepairable], schemas.MESSAGES))
    assert [replay_rejects(store, tasks_df) for _ in range(2)] == [
        1 if dies_in else 4,
        0,
    ]
    repaired = [message("x" * 3998 + "?"), *[message("twice", pfw_attempt_id=7)] * 3]
    assert collect_sorted_rows(store.messages.read()) == collect_sorted_rows(
        [message(), *repaired]
    )
    assert collect_sorted_rows(
        store.rejects.read().drop("reject_reason")
    ) == collect_sorted_rows(unrepairable)


def test_empty_files_are_reported_and_clear_stale_messages(spark, tmp_path):
    folder = tmp_path / "logs"
    manifest_df = manifest(spark, {"log_id": "a"})
    folder.mkdir()
    (folder / "stray").touch()
    for text in ("error\n", ""):
        (folder / "a").write_text(text)
        store = scan_log_folder(
            str(folder), manifest_df, RULES, str(tmp_path / "scanned")
        )
        assert store.messages.read().count() == bool(text)
    read_logs(str(folder), manifest_df, str(tmp_path / "read"))
    for job in ("scanned", "read"):
        unlisted_df = spark.read.parquet(str(tmp_path / job / "unlisted"))
        assert set(collect_sorted_rows(unlisted_df, "log_id")) == {("stray",)}


def test_scan_log_folder_is_idempotent(spark, tmp_path):
    folder = tmp_path / "logs"
    output = tmp_path / "output"
    folder.mkdir()
    for name in ("a 100%.log", "taskless", "stray"):
        (folder / name).write_bytes(b"ok\r\nerror: \r\n")
    manifest_df = manifest(
        spark, {"log_id": "a 100%.log"}, {"log_id": "taskless", "task_id": None}
    )
    for _ in range(2):
        store = scan_log_folder(str(folder), manifest_df, RULES, str(output))
        stored = collect_sorted_rows(
            store.messages.read(), "log_id", "head_line", "message", "complete"
        )
        assert stored == [("a 100%.log", 2, "error:", False)]
        assert collect_sorted_rows(store.rejects.read(), "log_id") == [("taskless",)]
    assert set(
        collect_sorted_rows(spark.read.parquet(str(output / "unlisted")), "log_id")
    ) == {("stray",)}


def test_rescan_removes_stale_messages(spark, tmp_path):
    store = MessageStore(spark, str(tmp_path))
    stored = [
        message("old", log_id=log_id, head_line=5)
        for log_id in ("a", "clean", "gone", None)
    ]
    store.append(frame(spark, stored, schemas.MESSAGES))
    chunks_df = make_chunks_df(spark, log(["error"]) + log(["fine"], "clean"))
    report = collect_sorted_rows(rescan_logs(chunks_df, RULES, store))
    assert report == [
        ("a", True, 1, 1, 1, 1),
        ("clean", True, 1, 0, 0, 1),
        ("gone", False, 1, 1, 1, 0),
    ]
    rescan_logs(chunks_df, RULES, store)
    assert collect_sorted_rows(store.messages.read(), "log_id", "message") == [
        (None, "old"),
        ("a", "error"),
        ("gone", "old"),
    ]


def test_compaction_reports_dropped_rows_and_is_idempotent(spark, tmp_path):
    old = {"message_time": at_minute(-MINUTES_PER_DAY)}
    rows = [
        message(message_lvl=3, **old),
        message(message_lvl=None, **old),
        message(message_lvl=3),
    ]
    rows += [message(None, log_id="a")] * 3 + [message("post")] * 2
    first = compact_messages(
        frame(spark, rows, schemas.MESSAGES), str(tmp_path / "1"), START_TIME
    )
    second = compact_messages(first.messages, str(tmp_path / "2"), START_TIME)
    assert (first.expired, first.repeats, second.expired, second.repeats) == (
        1,
        2,
        0,
        0,
    )
    assert collect_sorted_rows(first.messages) == collect_sorted_rows(second.messages)
    assert (
        spark.read.parquet(
            str(tmp_path / "1" / f"message_day={START_TIME.date()}")
        ).count()
        == 4
    )


def test_retry_completes_interrupted_run(spark, tmp_path):
    table = MessageTable(spark, str(tmp_path / "messages"))
    first = log(["error", "Traceback:", " File a"])
    second = log(["  f()", "KeyError", "warn"], first_seq=4)

    def append_then_fail(messages, label):
        table.append(messages, label)
        raise ConnectionError

    scan = ResumableScan(spark, str(tmp_path), RULES, table.append)
    scan.run(make_chunks_df(spark, first), "one")
    with pytest.raises(ConnectionError):
        ResumableScan(spark, str(tmp_path), RULES, append_then_fail).run(
            make_chunks_df(spark, second), "two"
        )
    for label in ("two", "two", "redelivered"):
        scan.run(make_chunks_df(spark, second), label)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        brute_force.scan(first + second, RULES)
    )


def test_release_flushes_only_idle_logs_and_preserves_line_numbering(spark, tmp_path):
    table = MessageTable(spark, str(tmp_path / "messages"))
    scan = ResumableScan(spark, str(tmp_path), RULES, table.append)
    scan.run(
        make_chunks_df(
            spark,
            log(["error:"], "silent")
            + log(["error:"], "busy", ingest_time=at_minute(9)),
        ),
        "1",
    )
    scan.release("2", silent_since=at_minute(5))
    scan.run(
        make_chunks_df(spark, log(["warn"], "silent", 2) + log(["warn"], "busy", 2)),
        "3",
    )
    assert collect_sorted_rows(
        table.read(), "log_id", "head_line", "message", "complete"
    ) == [
        ("busy", 1, "error:\nwarn", True),
        ("silent", 1, "error:", False),
        ("silent", 2, "warn", True),
    ]


def test_late_chunk_defers_subsequent_chunks_until_its_ingest_day(spark, tmp_path):
    chunks = (
        log(["warn", "error:"])
        + log(["late"], first_seq=3, ingest_time=at_minute(MINUTES_PER_DAY))
        + log(["fatal"], first_seq=4)
    )
    today = START_TIME.date()
    tomorrow = START_TIME.date() + timedelta(days=1)
    for _ in range(2):
        table = scan_day_by_day(make_chunks_df(spark, chunks), RULES, str(tmp_path))
        actual = collect_sorted_rows(table.read(), "head_line", "message", "run_day")
        assert actual == [
            (1, "warn", today),
            (2, "error:\nlate", tomorrow),
            (4, "fatal", tomorrow),
        ]


def test_backlog_is_partitioned_by_day_without_shuffling_chunks(spark, monkeypatch):
    days = [0, 2, 0, 1, 3, 1, 4]
    chunks = log(["text"] * 50, "b")
    for seq, day in enumerate(days):
        chunks += log(
            ["text"], first_seq=seq, ingest_time=at_minute(day * MINUTES_PER_DAY)
        )
    original_parquet = DataFrameWriter.parquet
    rows_shuffled = []

    def parquet_spy(writer, *args, **kwargs):
        rows_shuffled.append(collect_query_metrics(writer._df)["rows_shuffled"])
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    backlog = resumable._partition_by_due_day(
        make_chunks_df(spark, chunks), frame(spark, [], BOOKMARK_SCHEMA)
    )
    delays = [
        row[-1] - START_TIME.date()
        for row in collect_sorted_rows(backlog, "log_id", "chunk_seq", "due_day")
    ]
    assert [delay.days for delay in delays] == [0, 2, 2, 2, 3, 3, 4] + [0] * 50
    assert rows_shuffled == [0]


@pytest.mark.parametrize("interrupted", [False, True])
def test_day_split_across_two_runs_matches_single_scan(
    spark, tmp_path, monkeypatch, interrupted
):
    early_chunks = log(["error one", "error two:"])
    later_chunks = log(["why"], first_seq=3, ingest_time=at_minute(600))
    later_chunks += log(
        ["error three"], first_seq=4, ingest_time=at_minute(MINUTES_PER_DAY)
    )
    with monkeypatch.context() as patch:
        if interrupted:
            # Simulate a crash after writing messages but before committing the bookmarks.
            patch.setattr(KeyedState, "update", lambda *args: None)
        scan_day_by_day(make_chunks_df(spark, early_chunks), RULES, str(tmp_path))
    table = scan_day_by_day(
        make_chunks_df(spark, early_chunks + later_chunks), RULES, str(tmp_path)
    )
    assert collect_sorted_rows(table.read().drop("run_day")) == collect_sorted_rows(
        brute_force.scan(early_chunks + later_chunks, RULES)
    )


def test_run_does_not_rewrite_open_messages_of_other_logs(spark, tmp_path):
    scan = ResumableScan(spark, str(tmp_path), RULES, lambda messages, label: None)
    for log_id in "ab":
        scan.run(make_chunks_df(spark, log(["error:"], log_id)), log_id)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/bookmarks/version=2"), "log_id"
    ) == [("b",)]


def test_cli_monitors_logs_and_looks_up_messages(
    spark, tmp_path, odd_folder, run_command
):
    output = tmp_path / "output"
    report = tmp_path / "report"
    with pytest.raises(SystemExit, match="Nothing has been written"):
        run_command("lookup", output, 1)
    run_command("monitor", odd_folder, output, "--label", "day-1", "--save", report)
    assert "null_task_id" in run_command("post", odd_folder, output, "--label", "day-1")
    assert "job's done" in run_command("lookup", output, 1, 2, "--rows", 500)

    longest = (
        spark.read.parquet(str(report))
        .orderBy("archived_lines", ascending=False)
        .first()
    )
    run_command("show-log", output, longest.log_id, "--text", tmp_path / "log")
    exported = b"".join(path.read_bytes() for path in tmp_path.glob("log/part-*"))
    assert exported.count(b"\n") == longest.archived_lines > 0
    assert "malformed" in run_command("query", "validate_rules", odd_folder)
    assert longest.log_id in run_command(
        "search", odd_folder, output, "^", "--rows", 10**5
    )
    assert "too_long" not in run_command("replay", odd_folder, output, "--rows", 500)
    archive = Archive(spark, f"{output}/archive")
    archive.remove(archive.read_log(longest.log_id))
    assert "/shard=" in run_command("prune", odd_folder, output, "2030-01-01")


def test_cli_indexes_messages(tmp_path, odd_folder, run_command):
    run_command(
        "index", f"{odd_folder}/task_message.parquet", tmp_path, "--label", "all"
    )
    assert run_command("lookup", tmp_path, 1, 2).count("\n") > 5


def test_cli_scans_and_watches_folders(tmp_path, odd_folder, run_command):
    log_dir = tmp_path / "files"
    landing_dir = tmp_path / "inbox"
    log_dir.mkdir()
    (log_dir / "big").write_text("fatal trouble\n")
    assert "fatal trouble" in run_command(
        "scan-folder", odd_folder, log_dir, tmp_path / "scanned"
    )
    assert "fatal trouble" in run_command(
        "tail", odd_folder, log_dir, tmp_path / "followed"
    )
    landing_dir.mkdir()
    shutil.copy(f"{odd_folder}/log_chunks.parquet", landing_dir)
    assert "log3" in run_command("watch", odd_folder, landing_dir, tmp_path / "watched")
