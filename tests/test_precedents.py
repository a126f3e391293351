"""Tests that the filtered similar-failure search matches a brute-force pairwise comparison."""

import random

import pytest

from logsieve import schemas
from logsieve.analysis import precedents
from logsieve.analysis.precedents import similar_past_failures
from tests.builders import frame, message, collect_sorted_rows
from tests.metrics import collect_query_metrics


def make_task_profiles(rng: random.Random, task_ids: range) -> dict[int, set[str]]:
    """Generate a small signature set per task, skewed to produce many duplicates and ties."""
    weights = [1 / rank**1.5 for rank in range(1, 27)]
    signatures = "abcdefghijklmnopqrstuvwxyz"
    return {
        task: set(rng.choices(signatures, weights, k=rng.randint(1, 14)))
        for task in task_ids
    }


def messages(spark, profiles: dict[int, set[str]]):
    rows = [
        message(f"{sig} {task}\nmore", task_id=task)
        for task in profiles
        for sig in profiles[task]
    ]
    notice_rows = [message("notice", task_id=task, message_lvl=3) for task in profiles]
    return frame(
        spark, [*rows, *rows[::3], *notice_rows, message(None)], schemas.MESSAGES
    )


@pytest.mark.parametrize("min_similarity", [0.25, 0.8])
def test_the_search_equals_brute_force(spark, min_similarity):
    rng = random.Random(0)
    current = make_task_profiles(rng, range(150, 300))
    past = make_task_profiles(rng, range(200))
    current[160] = past[160]
    status = {task: rng.choice([1, 2, 2, 137, 0, None]) for task in range(300)} | {
        160: 1
    }
    runs = [{"task_id": task, "status": code} for task, code in status.items()]
    task_runs_df = frame(spark, runs, schemas.TASK_RUNS)

    expected = []
    for task, profile in current.items():
        scored = [
            (
                len(profile & candidate) / len(profile | candidate),
                past_task,
                len(profile & candidate),
            )
            for past_task, candidate in past.items()
            if status[task] and status[past_task] and past_task != task
        ]
        for rank, (similarity, past_task, overlap) in enumerate(
            sorted(scored)[:-4:-1], start=1
        ):
            if similarity >= min_similarity:
                expected.append(
                    (task, rank, past_task, status[past_task], overlap, similarity)
                )
    input_dfs = messages(spark, current), messages(spark, past)
    assert (
        collect_sorted_rows(
            similar_past_failures(*input_dfs, task_runs_df, 3, min_similarity)
        )
        == expected
    )


def test_long_profiles_and_split_signatures_equal_brute_force(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(precedents, "_MAX_CARRIED", 3)
    test_the_search_equals_brute_force(spark, 0.25)


def test_shuffled_rows_scale_subquadratically_with_profile_count(spark, monkeypatch):
    signatures = [first + second for first in "abcdefgh" for second in "abcdefgh"]
    original_materialize = precedents.materialize
    shuffled_row_counts = []

    def materialize_with_metrics(df):
        shuffled_row_counts[-1] += collect_query_metrics(df)["rows_shuffled"]
        return original_materialize(df)

    monkeypatch.setattr(precedents, "materialize", materialize_with_metrics)
    for count in (100, 400):
        rng = random.Random(count)
        input_dfs = [
            messages(
                spark,
                {
                    task: set(rng.sample(signatures, 8))
                    for task in range(start, start + count)
                },
            )
            for start in (0, count)
        ]
        runs = [{"task_id": task, "status": 1} for task in range(2 * count)]
        shuffled_row_counts.append(0)
        similar_past_failures(*input_dfs, frame(spark, runs, schemas.TASK_RUNS))
    assert shuffled_row_counts[1] < 6 * shuffled_row_counts[0]
