"""KeyedState returns the latest row per key, with cost proportional to the keys in a batch."""

import random
import shutil
from datetime import timedelta
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, md5

from logsieve.jobs.resumable import IdleRelease, ResumableScan
from logsieve.plans.keys import KeySet, bucket_id
from logsieve.plans.settings import MIN_BLOCK_ROWS_KEY, overridden
from logsieve.sources import state as state_module
from logsieve.sources.filesystem import Folder
from logsieve.sources.state import KeyedState
from logsieve.sources.table import Table
from logsieve.sources.task_index import MessageTable
from tests.builders import (
    RULES,
    make_chunks_df,
    frame,
    log,
    at_minute,
    collect_sorted_rows,
)
from tests.metrics import collect_query_metrics

VALUES_SCHEMA = "log_id STRING, value BIGINT"
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MINUTES_PER_DAY = 24 * 60


def values(spark, values_by_key: dict):
    return frame(
        spark,
        [{"log_id": key, "value": value} for key, value in values_by_key.items()],
        VALUES_SCHEMA,
    )


def make_log_states(spark, count: int, step: int = 1):
    ids_df = spark.range(0, count * step, step)
    return ids_df.select(md5(F.bin("id")), "id").toDF("log_id", "value")


def test_latest_rows_survive_restarts_and_old_version_cleanup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_module, "_RADIX", 3)
    rng, expected = random.Random(0), {}
    for batch_id in range(1, 12):
        state = KeyedState(spark, f"{tmp_path}/my state", VALUES_SCHEMA)
        updates = {
            key: batch_id for key in rng.sample(["", "it's", *"abcdefg"], batch_id % 4)
        }
        state.update(values(spark, updates), f"batch-{batch_id}")
        expected |= updates
        for path in state.superseded():
            shutil.rmtree(urlparse(path).path)
    assert sorted(path.name for path in tmp_path.glob("*/version=*")) == [
        f"version={version}" for version in (10, 11, 9)
    ]
    assert dict(collect_sorted_rows(state.read())) == expected
    expected_matches = {
        key: value for key, value in expected.items() if key in ("", "it's")
    }
    keys_df = values(spark, {"": 0, "it's": 0, "unknown": 0, None: 0})
    assert dict(collect_sorted_rows(state.of(keys_df))) == expected_matches


def test_update_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    state, other_writer = (
        KeyedState(spark, str(tmp_path), VALUES_SCHEMA) for _ in range(2)
    )
    assert (
        collect_sorted_rows(state.read())
        == collect_sorted_rows(state.of(values(spark, {"a": 0})))
        == []
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "move_to")
        state.update(values(spark, {"a": 1}), "one")
    other_writer.update(values(spark, {"b": 2}), "two")
    assert not state.has_update("one") and state.has_update("two")
    for value in (3, 4):
        state.update(values(spark, {"a": value}), "one")
    assert collect_sorted_rows(other_writer.read()) == [("a", 3), ("b", 2)]


def test_state_lookup_prunes_buckets_and_shuffles_only_matching_rows(spark, tmp_path):
    state = KeyedState(spark, str(tmp_path), VALUES_SCHEMA)
    with overridden(spark, {MIN_BLOCK_ROWS_KEY: "20000", **NO_BROADCASTS}):
        state.update(make_log_states(spark, 400_000), "history")
        state.update(make_log_states(spark, 100), "recent")
        small, large = (
            collect_query_metrics(state.of(make_log_states(spark, count, 7)))
            for count in (2, 12_000)
        )
    assert small["rows"] == 2 and small["files_read"] <= 3
    assert len(list(tmp_path.rglob("part-*"))) > 30
    # Four shuffles: the bitmap, the keys, and the matching rows twice (join, then latest per key).
    assert large["rows"] == 12_000 and large["rows_shuffled"] == pytest.approx(
        4 * 12_000, rel=0.01
    )


def test_table_lookup_with_many_keys_shuffles_only_matching_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), VALUES_SCHEMA, key=["log_id"])
    table.append(make_log_states(spark, 400_000))
    table.upsert(make_log_states(spark, 200_000))
    with overridden(spark, NO_BROADCASTS):
        metrics = collect_query_metrics(
            table.read_matching(make_log_states(spark, 12_000, 7))
        )
    assert metrics["rows"] == 12_000 and metrics["rows_shuffled"] == pytest.approx(
        8 * 12_000, rel=0.01
    )


def test_idle_release_reads_only_timed_out_logs(spark, tmp_path, monkeypatch):
    table = MessageTable(spark, f"{tmp_path}/messages")
    rows_read = []
    idle = IdleRelease(after=timedelta(minutes=10), max_delay=timedelta(0))
    scan = ResumableScan(spark, str(tmp_path), RULES, table.append, idle=idle)
    chunks = [chunk for n in range(500) for chunk in log(["fine"], f"settled{n}")]
    for hour in range(5):
        chunks += log(["error:"], f"open{hour}", ingest_time=at_minute(60 * hour))
    scan.run(make_chunks_df(spark, chunks), "first")
    scan.run(
        make_chunks_df(spark, log(["why"], "open1", 2, ingest_time=at_minute(61))),
        "second",
    )
    original_lookup = KeyedState.of

    def tracked_lookup(state, keys):
        rows_read.append(collect_query_metrics(keys)["rows_read"])
        return original_lookup(state, keys)

    monkeypatch.setattr(KeyedState, "of", tracked_lookup)
    for release_id, minute in enumerate([30, 31, 150]):
        scan.release(f"idle-{release_id}", at_minute(minute))
    assert rows_read == [1, 0, 2]
    assert collect_sorted_rows(table.read(), "log_id", "complete") == [
        ("open0", False),
        ("open1", True),
        ("open2", False),
    ]


def test_expired_logs_are_evicted_from_state_after_emitting_messages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_module, "_RADIX", 2)
    table = MessageTable(spark, f"{tmp_path}/messages")
    idle = IdleRelease(
        timedelta(minutes=10), timedelta(0), forget_after=timedelta(days=1)
    )
    for day in (0, 1, 4, 5):
        scan = ResumableScan(spark, str(tmp_path), RULES, table.append, idle=idle)
        chunks = log(
            ["warn"], "lively", day, ingest_time=at_minute(day * MINUTES_PER_DAY)
        )
        scan.receive(
            make_chunks_df(spark, chunks + log(["error:"] * (not day), "silent")),
            str(day),
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/bookmarks/version=8"), "log_id"
    ) == [("lively",)]
    active_log_rows = [("lively", line) for line in (1, 2, 3, 4)]
    assert collect_sorted_rows(table.read(), "log_id", "head_line") == [
        *active_log_rows,
        ("silent", 1),
    ]


def test_bucket_filter_is_exact_and_does_not_grow_with_key_count(spark):
    small_df = make_log_states(spark, 3)
    large_df = make_log_states(spark, 12_000)
    filters = [KeySet(logs_df, "log_id").in_buckets for logs_df in (small_df, large_df)]
    assert len(str(filters[1])) < 2 * len(str(filters[0]))

    buckets_df = spark.range(1, 2**17).select(col("id").cast("int").alias("bucket"))
    key_buckets = explode(
        array(*(bucket_id("log_id", 2**power) for power in range(17)))
    )
    for logs_df, bucket_filter in zip((small_df, large_df), filters):
        assert collect_sorted_rows(
            buckets_df.where(bucket_filter)
        ) == collect_sorted_rows(logs_df.select(key_buckets).distinct())
