"""Streaming results match a batch scan regardless of micro-batch boundaries or restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from logsieve import (
    Archive,
    Catalog,
    IgnoreRule,
    MatchRule,
    MessageStore,
    RuleSet,
    number_lines,
    schemas,
)
from logsieve.jobs.resumable import IdleRelease
from logsieve.plans.settings import BROADCAST_BYTES_KEY, overridden
from logsieve.sources import table as table_module
from logsieve.sources.catalog_versions import CatalogVersions
from logsieve.sources.table import Table
from logsieve.streaming import dashboards, extraction, revision
from logsieve.streaming.archiving import archive_live
from logsieve.streaming.job import read_stream
from logsieve.streaming.ordering import divert_late_chunks
from logsieve.streaming.rule_updates import extract_with_rule_updates
from tests import brute_force
from tests.builders import (
    RULES,
    START_TIME,
    make_arrow_table,
    make_chunks_df,
    frame,
    log,
    message,
    at_minute,
    make_random_chunks,
    collect_sorted_rows,
)
from tests.metrics import track_reads


class Inbox:
    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_stream(spark, str(folder), schema)

    def deliver(self, rows: list[dict]) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / filename)

    def feed(self, job, *batches: list[dict]) -> list[tuple]:
        for rows in batches:
            self.deliver(rows)
            job.catch_up()
        return collect_sorted_rows(job.result())


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox", schemas.LOG_CHUNKS)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def crash_after(monkeypatch):
    """Return a runner that crashes a job right after its first call to the given Table method."""

    def run(job, method_name: str) -> None:
        original_method = getattr(Table, method_name)

        def commit_and_crash(*args):
            original_method(*args)
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, method_name, commit_and_crash)
            job.catch_up()

    return run


def make_ordered_batches(chunks: list[dict], num_batches: int) -> list[list[dict]]:
    """Split each log across batches at random points, adding first-batch duplicates to each."""
    rng = random.Random(num_batches)
    batches = [[] for _ in range(num_batches)]
    for log_id in sorted({chunk["log_id"] for chunk in chunks}):
        log_chunks = sorted(
            (c for c in chunks if c["log_id"] == log_id), key=lambda c: c["chunk_seq"]
        )
        for batch_index, chunk in zip(
            sorted(rng.choices(range(num_batches), k=len(log_chunks))), log_chunks
        ):
            batches[batch_index].append(chunk)
    return [batch[::-1] + batches[0][::7] for batch in batches]


def test_all_sinks_recover_from_crash_between_writes(spark, inbox, output, crash_after):
    chunks = make_random_chunks(2, {f"log{n}": 12 for n in range(25)})
    first, second, third = make_ordered_batches(chunks, 3)
    job = extraction.monitor_live(inbox.stream, RULES, output)
    inbox.feed(job, first)
    inbox.deliver(second)
    crash_after(job, "append")
    inbox.feed(extraction.monitor_live(inbox.stream, RULES, output), third)

    written_df = spark.read.parquet(f"{output}/messages").unionByName(
        spark.read.parquet(f"{output}/rejects").drop("reject_reason")
    )
    expected_messages = [
        row for row in brute_force.scan(chunks, RULES) if row["complete"]
    ]
    assert collect_sorted_rows(written_df.drop("commit")) == collect_sorted_rows(
        expected_messages
    )
    expected_lines = collect_sorted_rows(
        number_lines(make_chunks_df(spark, chunks), RULES), "log_id", "line_no", "line"
    )
    assert (
        collect_sorted_rows(Archive(spark, f"{output}/archive").read())
        == expected_lines
    )


def test_late_chunk_is_saved_to_stale_table(inbox, output):
    first, late, third, fourth = log(["ok", "error", "ok", "warning"])
    job = extraction.extract_live(inbox.stream, RULES, output)
    inbox.feed(job, [first, third], [late, late, fourth])
    assert collect_sorted_rows(job.result(), "head_line", "message") == [(3, "warning")]
    assert collect_sorted_rows(job.scan.stale.read(), "chunk_seq", "text") == [
        (2, "error")
    ]


def test_idle_timeout_and_end_of_input_flush_pending_messages(
    inbox, output, any_blocks
):
    chunks = make_random_chunks(3, {"big": 100, **{f"log{n}": 8 for n in range(25)}})
    idle_timeout = timedelta(minutes=10)
    job = extraction.extract_live(
        inbox.stream, RULES, output, IdleRelease(idle_timeout)
    )
    inbox.feed(job, *make_ordered_batches(chunks, 3))
    job.scan.release("end")
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        brute_force.scan(chunks, RULES, idle_timeout)
    )


def test_idle_log_is_flushed_when_other_logs_advance_the_watermark(inbox, output):
    idle = IdleRelease(after=timedelta(minutes=10), max_delay=timedelta(minutes=30))
    job = extraction.extract_live(inbox.stream, RULES, output, idle)
    assert (
        inbox.feed(
            job, log(["error:"]) + log(["error:"], "b", ingest_time=at_minute(40))
        )
        == []
    )
    inbox.feed(job, log(["ok"], "c", ingest_time=at_minute(41)))
    assert collect_sorted_rows(job.result(), "log_id", "message", "complete") == [
        ("a", "error:", False)
    ]


def test_result_matches_full_scan_after_every_unordered_batch(inbox, output):
    chunks = make_random_chunks(4, {f"log{n}": n for n in range(1, 30)})
    batches = make_ordered_batches(chunks, 4)
    for source_index, target_index in ((0, 2), (1, 3), (2, 3)):
        batches[target_index] += batches[source_index][3::11]
        del batches[source_index][3::11]
    job = revision.extract_unordered(inbox.stream, RULES, output)
    received_chunks = []
    for batch in batches:
        received_chunks += batch
        assert inbox.feed(job, batch) == collect_sorted_rows(
            brute_force.scan(received_chunks, RULES)
        )


def test_late_chunks_revise_skewed_log_with_broadcast_disabled(
    spark, inbox, output, tiny_blocks
):
    chunks = make_random_chunks(5, {"busy": 200, "quiet": 3})
    late_chunks = [chunk for chunk in chunks if chunk["chunk_seq"] % 7 == 0]
    job = revision.extract_unordered(inbox.stream, RULES, output)
    with overridden(spark, {BROADCAST_BYTES_KEY: "0"}):
        inbox.feed(job, [chunk for chunk in chunks if chunk not in late_chunks])
        assert inbox.feed(job, late_chunks) == collect_sorted_rows(
            brute_force.scan(chunks, RULES)
        )


def test_unordered_batch_replay_is_idempotent(inbox, output, crash_after):
    first, late, third = chunks = log(["error:", "why", "warning"])
    job = revision.extract_unordered(inbox.stream, RULES, output)
    inbox.feed(job, [first, third])
    inbox.deliver([late])
    crash_after(job, "replace")
    job.catch_up()
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        brute_force.scan(chunks, RULES)
    )


def test_late_chunk_triggers_single_read_of_batch_and_earlier_commits(
    spark, inbox, output, monkeypatch
):
    first, late, third = log(["error:", "why", "warning"])
    initial_chunks = [first, third, *log(["quiet"] * 20, "b")]
    job = revision.extract_unordered(inbox.stream, RULES, output)
    inbox.feed(job, initial_chunks)
    rows_read = spark.sparkContext.accumulator(0)
    original_read_commits = Table.read_commits

    def tracked_read_commits(table: Table, first: int, last: int):
        df = original_read_commits(table, first, last)
        return track_reads(df, rows_read) if first == 1 else df

    monkeypatch.setattr(Table, "read_commits", tracked_read_commits)
    inbox.deliver([late])
    query = job.start()
    query.awaitTermination()
    assert (query.lastProgress.numInputRows, rows_read.value) == (
        1,
        len(initial_chunks),
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        brute_force.scan([*initial_chunks, late], RULES)
    )


def test_extract_unordered_handles_empty_batches_duplicates_and_nulls(inbox, output):
    first, late, *rest = chunks = log(["error:", None, "warning", "", "error:"])
    null_id_chunks = log(["error"], None)
    job = revision.extract_unordered(inbox.stream, RULES, output)
    actual = inbox.feed(
        job, [first, *rest, *rest, *null_id_chunks], [], [late, first, *null_id_chunks]
    )
    assert actual == collect_sorted_rows(brute_force.scan(chunks, RULES))


def test_archive_live_applies_overwrites_and_appends_in_open_order(
    spark, inbox, tmp_path, output
):
    def make_manifest_row(log_id: str, mode: str) -> dict:
        return {
            "log_id": log_id,
            "log_file": "out",
            "open_mode": mode,
            "opened_at": START_TIME,
        }

    manifest_inbox = Inbox(spark, tmp_path / "openings", schemas.LOG_MANIFEST)
    job = archive_live(manifest_inbox.stream, inbox.stream, RULES, output)
    manifest_inbox.deliver(
        [
            make_manifest_row("a", "w"),
            make_manifest_row("b", "a"),
            make_manifest_row("c", "r"),
        ]
    )
    inbox.feed(job, log(["a1"]) + log(["b1"], "b") + log(["refused"], "c"))
    lines = inbox.feed(job, log(["a1", "a2"]))
    assert lines == [("out", 1, "a1"), ("out", 2, "a2"), ("out", 3, "b1")]
    assert (
        collect_sorted_rows(job.archive.read("out")) == lines
        and job.archive.read("other").isEmpty()
    )
    manifest_inbox.deliver([make_manifest_row("d", "w")])
    assert inbox.feed(job, log(["too late"], "b", 2)) == []
    assert collect_sorted_rows(spark.read.parquet(f"{output}/refused"), "log_id") == [
        ("c",)
    ]


def test_open_logs_keep_their_rule_version_after_catalog_update(
    spark, inbox, tmp_path, output, caplog
):
    def make_catalog(*patterns: str) -> Catalog:
        rows = [
            {"id": 1, "pattern": pattern, "execname": "global", "used": "y"}
            for pattern in patterns
        ]
        empty_rule_dfs = (
            frame(spark, [], schema)
            for schema in (schemas.IGNORE_RULES, schemas.FILTER_RULES)
        )
        return Catalog(frame(spark, rows, schemas.MATCH_RULES), *empty_rule_dfs)

    versions = CatalogVersions(spark, str(tmp_path / "catalog"))
    versions.publish(make_catalog("old"), at_minute(5))
    manifest_df = frame(
        spark, [{"log_id": "listed", "opened_at": at_minute(9)}], schemas.LOG_MANIFEST
    )
    job = extract_with_rule_updates(inbox.stream, versions, lambda: manifest_df, output)
    inbox.feed(job, log(["old:"]))
    versions.publish(make_catalog("new", "(("), at_minute(10))
    logs_after_update = (
        log(["why", "old", "new"], log_id, 2, ingest_time=at_minute(10))
        for log_id in ("a", "b", "listed")
    )
    inbox.feed(job, sum(logs_after_update, []))
    assert collect_sorted_rows(job.result(), "log_id", "message", "rule_version") == [
        ("a", "old", 1),
        ("a", "old:\nwhy", 1),
        ("b", "new", 2),
        ("listed", "old", 1),
    ]
    assert "catalog version 2 match rule 1: ((" in caplog.text


@pytest.fixture
def two_versions(spark, tmp_path) -> CatalogVersions:
    """Return a catalog where version 1 matches "old" and version 2, from minute 10, "new"."""
    versions = CatalogVersions(spark, str(tmp_path / "catalog"))
    empty_rule_dfs = [
        frame(spark, [], schema)
        for schema in (schemas.IGNORE_RULES, schemas.FILTER_RULES)
    ]
    for pattern, effective_from in (("old", START_TIME), ("new", at_minute(10))):
        rule = {"id": 1, "pattern": pattern, "execname": "global", "used": "y"}
        versions.publish(
            Catalog(frame(spark, [rule], schemas.MATCH_RULES), *empty_rule_dfs),
            effective_from,
        )
    return versions


def test_rule_versions_and_bookmarks_are_resolved_in_one_pass(
    spark, inbox, output, two_versions
):
    manifest_df = frame(spark, [], schemas.LOG_MANIFEST)
    job = extract_with_rule_updates(
        inbox.stream, two_versions, lambda: manifest_df, output
    )
    inbox.feed(job, log(["old:"]))
    batch = log(["why"], "a", 2) + log(["old", "new"], "b", ingest_time=at_minute(10))
    inbox.deliver(batch)
    query = job.start()
    query.awaitTermination()
    # The other two passes plan the blocks and scan them.
    assert query.lastProgress.numInputRows == 3 * len(batch)
    assert collect_sorted_rows(job.result(), "message", "rule_version") == [
        ("new", 2),
        ("old:\nwhy", 1),
    ]


def test_duplicates_nulls_and_empty_batches_preserve_rule_versions(
    spark, inbox, output, two_versions
):
    manifest_rows = [
        {"log_id": "a", "opened_at": START_TIME},
        {"log_id": "b"},
        {"opened_at": START_TIME},
    ]
    manifest_df = frame(spark, manifest_rows * 2, schemas.LOG_MANIFEST)
    job = extract_with_rule_updates(
        inbox.stream, two_versions, lambda: manifest_df, output
    )
    chunks_a, chunks_b, null_id_chunks = (
        log(["old", None, "new"], log_id, ingest_time=at_minute(10))
        for log_id in ("a", "b", None)
    )
    inbox.feed(
        job,
        chunks_a[:1] * 2 + null_id_chunks,
        [],
        chunks_a + chunks_b * 2 + null_id_chunks,
    )
    assert collect_sorted_rows(job.result(), "log_id", "head_line", "rule_version") == [
        ("a", 1, 1),
        ("b", 3, 2),
    ]
    stale_df = Table(spark, f"{output}/stale", schemas.LOG_CHUNKS).read()
    assert collect_sorted_rows(stale_df, "log_id", "chunk_seq") == [("a", 1)]


def test_alert_windows_are_end_exclusive_and_late_rows_are_reported(inbox, output):
    timestamps = [at_minute(minute) for minute in (0, 1, 2, 3, 9.999, 10)]
    errors = [
        log(["error"], "a", seq, ingest_time=ts)[0] for seq, ts in enumerate(timestamps)
    ]
    job = dashboards.alert_on_errors(inbox.stream, RULES, output)
    alerts = inbox.feed(
        job, errors * 2 + log(["error"], "b", ingest_time=at_minute(500)), []
    )
    assert alerts == [(1, START_TIME, 5, START_TIME, timestamps[4])]
    inbox.deliver(log(["error"], "c"))
    assert job.catch_up() == 1


def test_late_chunks_are_diverted_and_on_time_chunks_are_deduplicated(
    spark, inbox, output
):
    def make_chunks(*arrivals: tuple[int, int]) -> list[dict]:
        return [
            log([None], first_seq=seq, ingest_time=at_minute(minute))[0]
            for minute, seq in arrivals
        ]

    job = divert_late_chunks(inbox.stream, output)
    inbox.feed(
        job,
        make_chunks((0, 1), (0, 1), (1, 5), (2, 2)),
        make_chunks((2, 2), (2, 3), (2, 9), (3, 7)),
    )
    assert collect_sorted_rows(job.result(), "chunk_seq", "passed_seq") == [
        (2, 5),
        (3, 5),
        (7, 9),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/passed"), "chunk_seq") == [
        (1,),
        (5,),
        (9,),
    ]
    inbox.feed(job, make_chunks((1, 4)))
    assert collect_sorted_rows(spark.read.parquet(f"{output}/behind"), "chunk_seq") == [
        (2,),
        (4,),
    ]


def test_long_running_stream_compacts_output_commits(spark, inbox, output, monkeypatch):
    monkeypatch.setattr(table_module, "_COMMITS_PER_MERGE", 2)
    chunks = make_random_chunks(6, {f"log{n}": 12 for n in range(10)})
    inbox.feed(
        extraction.monitor_live(inbox.stream, RULES, output),
        *make_ordered_batches(chunks, 4),
    )
    archive = Archive(spark, f"{output}/archive")
    store = MessageStore(spark, output)
    assert all(len(table.commits.live()) == 1 for table in (archive, *store.tables))
    expected_messages = [
        row for row in brute_force.scan(chunks, RULES) if row["complete"]
    ]
    assert collect_sorted_rows(
        store.read_both().drop("reject_reason")
    ) == collect_sorted_rows(expected_messages)
    expected_lines = collect_sorted_rows(
        number_lines(make_chunks_df(spark, chunks), RULES), "log_id", "line_no", "line"
    )
    assert collect_sorted_rows(archive.read()) == expected_lines


def test_count_hits_handles_deep_regex_recursion(inbox, output):
    rules = RuleSet(
        (MatchRule(r"error( \w+)* failed"),), (IgnoreRule("^(ok |fine )+e"),)
    )
    text = "error" + " so" * 40_000 + " failed\nok error failed\nquiet\nerror failed"
    job = dashboards.count_hits(inbox.stream, rules, output)
    assert inbox.feed(job, log([text, None])) == [(at_minute(-30), 1, 2, START_TIME)]


def test_count_hits_includes_hit_exactly_two_days_late_and_drops_duplicates(
    inbox, output
):
    early_chunks = log(["error\nwarn\nerror"])
    latest_chunks = log(["error"], "b", ingest_time=at_minute(2 * 24 * 60))
    job = dashboards.count_hits(inbox.stream, RULES, output)
    assert inbox.feed(
        job, early_chunks + latest_chunks, early_chunks + log(["fatal"], "c")
    ) == [
        (at_minute(-30), 1, 3, START_TIME),
        (at_minute(-30), 2, 1, START_TIME),
        (at_minute(2 * 24 * 60 - 30), 1, 1, at_minute(2 * 24 * 60)),
    ]


def test_replayed_batch_is_not_double_counted(spark, tmp_path, output, crash_after):
    inbox = Inbox(spark, tmp_path / "inbox", schemas.MESSAGES)
    job = dashboards.track_task_status(inbox.stream, output)
    inbox.deliver(
        [
            message("b"),
            message("a"),
            message(None),
            message(task_id=2, message_lvl=None),
        ]
    )
    crash_after(job, "upsert")
    status = inbox.feed(job, [message("older", message_time=at_minute(-1))])
    assert status == [
        (1, 4, 4, START_TIME, START_TIME, "b"),
        (2, 1, 0, START_TIME, None, None),
    ]


def test_evidence_is_joined_when_chunk_stream_lags_post_stream(
    spark, inbox, tmp_path, output
):
    posts_inbox = Inbox(spark, tmp_path / "posts", schemas.POSTED_MESSAGES)
    job = dashboards.attach_evidence(inbox.stream, posts_inbox.stream, RULES, output)
    posts_inbox.feed(
        job,
        [
            {"task_id": 1, "level": 1, "ingest_time": at_minute(minute)}
            for minute in (7, 7, 9000)
        ],
    )
    timestamps = [at_minute(minute) for minute in (1.999, 2, 7, 7.001)]
    chunks = [
        log([f"warn\nerror {seq}\nfatal"], "a", seq, ingest_time=ts)[0]
        for seq, ts in enumerate(timestamps)
    ]
    expected = [
        (1, at_minute(7), "a", seq, timestamps[seq], f"error {seq}") for seq in (1, 2)
    ]
    assert inbox.feed(job, chunks * 2) == expected
