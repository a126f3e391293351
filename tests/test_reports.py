"""Test report edge cases against hand-computed results."""

import pytest

from logsieve import MatchRule, RuleSet, extract_messages, inline_rules, schemas
from logsieve.analysis import logs, measurements, rules, timelines
from logsieve.plans.settings import overridden
from tests.builders import (
    RULES,
    make_chunks_df,
    frame,
    log,
    message,
    at_minute,
    collect_sorted_rows,
)


def test_spike_must_exceed_four_times_trailing_24_hour_mean(spark):
    def make_errors(rule_id: int, hour: int, count: int) -> list[dict]:
        return [
            message(ops_message_pattern_id=rule_id, message_time=at_minute(60 * hour))
        ] * count

    baseline = (
        make_errors(1, -24, 17) + make_errors(2, -24, 18) + make_errors(3, -25, 18)
    )
    current = (
        make_errors(1, 0, 3)
        + make_errors(2, 0, 3)
        + make_errors(3, 0, 3)
        + make_errors(4, 0, 2)
    )
    spikes = collect_sorted_rows(
        timelines.error_spikes(frame(spark, baseline + current, schemas.MESSAGES))
    )
    hour = at_minute(-30)
    assert [row for row in spikes if row[1] == hour] == [
        (1, hour, 3, 1, 17),
        (3, hour, 3, 1, 0),
    ]


def test_warning_before_error_excludes_equal_timestamps(spark):
    warnings = [(None, 0), ("a", 0), ("B", 0), ("same time", 1)]
    rows = [
        message(text, message_lvl=2, message_time=at_minute(minute))
        for text, minute in warnings
    ]
    rows += [message("first"), message("second", message_time=at_minute(1))]
    pairs_df = timelines.warning_before_error(frame(spark, rows, schemas.MESSAGES))
    assert collect_sorted_rows(
        pairs_df, "error_message", "warning_message", "lead_us"
    ) == [
        ("first", None, None),
        ("second", "a", 60_000_000),
    ]


def test_clock_is_skewed_when_lower_median_offset_exceeds_one_minute(spark):
    times_by_task = {
        1: ["01:30:00", "01:31:00", "01:35:00", "09:00:00"],
        2: ["01:28:59.999999"],
    }
    chunks = [
        chunk
        for task_id, times in times_by_task.items()
        for chunk in log(
            [*(f"2025-03-30 {time}" for time in times), "-"],
            str(task_id),
            task_id=task_id,
        )
    ]
    tasks_df = frame(
        spark,
        [{"task_id": n, "exec_host": f"h{n}"} for n in times_by_task],
        schemas.TASK_RUNS,
    )
    skew_df = logs.host_clock_skew(
        make_chunks_df(spark, chunks + chunks[2:4]), tasks_df, RULES
    )
    assert collect_sorted_rows(skew_df) == [
        ("h1", 4, 60_000_000, False),
        ("h2", 1, -60_000_001, True),
    ]


def test_rule_candidate_requires_two_failed_logs_and_ratio_of_two(spark):
    # Logs 0 to 3 failed and logs 4 to 7 did not.
    log_ids_by_line = {
        "twice 1": [0, 1, 2, 4],
        "under": [0, 1, 4],
        "once": [0],
        "0 errors": [0, 1, 2],
    }
    texts = [
        [line for line, log_ids in log_ids_by_line.items() if n in log_ids] * 2
        for n in range(8)
    ]
    chunks_df = make_chunks_df(
        spark, [chunk for n in range(8) for chunk in log(texts[n], str(n))]
    )
    outcomes = [{"log_id": str(n), "failed": n < 4} for n in range(8)]
    outcomes_df = frame(spark, outcomes, "log_id STRING, failed BOOLEAN")
    assert collect_sorted_rows(
        rules.rule_candidates(chunks_df, RULES, outcomes_df)
    ) == [("twice #", 3, 1, 2.0)]


def test_error_context_spans_batches_and_blocks(spark, any_blocks):
    lines = ["error" if n % 11 == 1 else f"line {n}" for n in range(1, 101)]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        actual = collect_sorted_rows(
            logs.error_context(make_chunks_df(spark, log(lines)), RULES), "line_no"
        )
    assert actual == [(n,) for n in range(1, 101) if n % 11 in (9, 10, 0, 2, 3, 4)]


def test_readings_are_scored_by_exact_medians(spark):
    measurement_rules = RuleSet(
        tuple(
            MatchRule(rf"{name}=\S+", n, only_matched=True)
            for n, name in enumerate("xy")
        )
    )
    texts = [
        "7 x=-1.5e1s",
        "x=2.",
        "x=4",
        "x=10",
        "x=1e999",
        "x=none",
        "y=3",
        "y=3",
        "y=9",
    ]
    readings_df = measurements.extract_readings(
        make_chunks_df(spark, log(texts) * 2), measurement_rules
    )
    scores_df = measurements.score_readings(readings_df)
    assert collect_sorted_rows(
        scores_df, "rule_id", "reading", "rule_median", "rule_spread", "score"
    ) == [
        (0, -15, 2, 2, -8.5),
        (0, 2, 2, 2, 0),
        (0, 4, 2, 2, 1),
        (0, 10, 2, 2, 4),
        *[(1, 3, 3, 0, None)] * 2,
        (1, 9, 3, 0, None),
    ]


@pytest.mark.parametrize("count", ["3000000000", "9" * 30])
def test_huge_line_count_consumes_rest_of_log(spark, any_blocks, count):
    rule_set = inline_rules(
        spark, {"patterns": [{"pattern": "Traceback", "number_of_lines": count}]}
    )
    lines = ["Traceback:", "File", *["more"] * 20]
    messages_df = extract_messages(make_chunks_df(spark, log(lines)), rule_set)
    assert collect_sorted_rows(messages_df, "message", "complete") == [
        ("\n".join(lines), False)
    ]
