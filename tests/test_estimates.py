"""Test queries that have no SQL equivalent against exact results computed in pandas."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from logsieve import schemas
from logsieve.analysis import estimates
from logsieve.queries import log_reports, message_reports, storage
from tests.builders import frame, message, collect_sorted_rows


def test_affected_task_estimates_are_within_five_percent(spark, site_folder, exact):
    messages = exact.table("task_message")
    days = messages.message_time.dt.date
    results = message_reports.approx_affected_tasks(spark, site_folder).collect()
    assert len(results) == messages.groupby(["ops_message_pattern_id", days]).ngroups
    for row in results:
        mask = (messages.ops_message_pattern_id == row.rule_id) & (
            days <= row.message_day
        )
        day_ids, week_ids = (
            messages.task_id[mask & (days > row.message_day - pd.Timedelta(days=n))]
            for n in (1, 7)
        )
        assert row.messages == len(day_ids)
        assert row.day_tasks == pytest.approx(day_ids.nunique(), rel=0.05, abs=2)
        assert row.week_tasks == pytest.approx(week_ids.nunique(), rel=0.05, abs=2)


def test_high_cardinality_sketch_is_compact_and_accurate(spark):
    messages_df = spark.range(500_000).selectExpr(
        "id AS task_id",
        "1L AS ops_message_pattern_id",
        "TIMESTAMP_NTZ '2025-03-01' AS message_time",
    )
    sketches = estimates.daily_task_sketches(messages_df)
    assert len(sketches.first().tasks) < 40_000
    assert estimates.affected_tasks(sketches).first().week_tasks == pytest.approx(
        500_000, rel=0.03
    )


def test_time_to_error_percentiles_are_within_half_percent_rank_error(
    spark, site_folder, exact
):
    errors = (
        exact.table("task_message")
        .query("message_lvl == 1")
        .merge(exact.table("task_runs"), on="task_id")
    )
    errors = errors.dropna(subset=["execname", "start_time"])
    delays = (errors.message_time - errors.start_time) // pd.Timedelta(microseconds=1)
    results = message_reports.approx_time_to_error(spark, site_folder).collect()
    assert {
        row.execname: row.errors for row in results
    } == errors.execname.value_counts().to_dict()
    for row in results:
        sorted_delays = np.sort(delays[errors.execname == row.execname])
        for percentile in (50, 90, 99):
            ranks = np.floor((percentile - 0.5) / 100 * len(sorted_delays)), np.ceil(
                (percentile + 0.5) / 100 * len(sorted_delays)
            )
            low, high = sorted_delays[
                np.clip(ranks, 1, len(sorted_delays)).astype(int) - 1
            ]
            assert low <= row[f"p{percentile}_us"] <= high


def test_noisy_lines_include_all_heavy_hitters_with_accurate_counts(
    spark, site_folder, exact
):
    lines = exact["number_lines"].to_pandas().line
    freqs = lines.str.replace("[0-9]+", "#", regex=True).value_counts(normalize=True)
    results = log_reports.approx_noisy_lines(spark, site_folder).collect()
    assert set(freqs.index[freqs >= 0.01]) <= {row.signature for row in results}
    for row in results:
        assert row.total_lines == len(lines) and freqs[row.signature] >= 0.005
        assert row.estimated_lines / len(lines) == pytest.approx(
            freqs[row.signature], abs=0.002
        )


def test_samples_up_to_twenty_distinct_messages_per_rule(spark, site_folder, exact):
    key_cols = ["rule_id", "task_id", "message_time", "message"]
    messages = exact.table("task_message").rename(
        columns={"ops_message_pattern_id": "rule_id"}
    )
    population = messages[key_cols].dropna().drop_duplicates()
    stratum_sizes = population.rule_id.value_counts()
    sample = message_reports.sample_for_review(spark, site_folder).toArrow().to_pandas()
    assert len(sample.drop_duplicates().merge(population)) == len(sample)
    assert (
        sample.rule_id.value_counts().to_dict()
        == stratum_sizes.clip(upper=20).to_dict()
    )
    assert (sample.population == sample.rule_id.map(stratum_sizes)).all()


def test_sampling_is_uniform_and_depends_only_on_seed_and_data(spark):
    tasks = [*range(10), *[0] * 10]
    rows = [
        message(task_id=task, ops_message_pattern_id=rule)
        for rule in range(500)
        for task in tasks
    ]

    def collect_sample(records: list[dict], seed: int) -> list[tuple]:
        sample_df = estimates.sample_for_review(
            frame(spark, records, schemas.MESSAGES), 2, seed
        )
        return collect_sorted_rows(sample_df, "rule_id", "task_id")

    sample = collect_sample(rows, 1)
    assert sample == collect_sample(rows[::-1], 1) != collect_sample(rows, 2)
    assert all(
        70 < Counter(task for _, task in sample)[task] < 130 for task in range(10)
    )


def test_group_by_task_preserves_all_messages(spark, site_folder, exact):
    pages = storage.group_by_task(spark, site_folder).collect()
    flattened = [
        (page.task_id, msg.get("message"))
        for page in pages
        for msg in json.loads(page.messages)
    ]
    assert Counter(flattened) == Counter(
        collect_sorted_rows(
            exact["messages_for_tasks"].to_pylist(), "task_id", "message"
        )
    )
    assert sum(page.n_messages for page in pages) == len(flattened)
