"""Test message extraction on hand-traced cases, and on random logs against a brute-force scan."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from logsieve import (
    FilterRule,
    MatchRule,
    RuleSet,
    clean_chunks,
    extract_messages,
    number_lines,
)
from logsieve.operators import assembly, cuts
from logsieve.operators.lines import arrange_chunks, with_chunk_time
from logsieve.operators.messages import extract_messages_with_text_time
from logsieve.plans import blocks
from logsieve.plans.settings import (
    MIN_BLOCK_ROWS_KEY,
    SHUFFLE_PARTITIONS_KEY,
    overridden,
)
from tests import brute_force
from tests.builders import (
    RULES,
    START_TIME,
    make_chunks_df,
    log,
    at_minute,
    make_random_chunks,
    collect_sorted_rows,
)

TRACEBACK = ["Traceback:", " File a", "  f()"]

# Each case is (execname, chunk texts, expected messages as (rule ID, first line number, text)).
CASES = {
    "plain hit": ("calib", ["step ok", "ERROR boom"], [(2, 2, "ERROR boom")]),
    "ignored": ("calib", ["finished with 0 errors"], []),
    "ignore rules are regexes": (
        "calib",
        ["with 10 errors"],
        [(2, 1, "with 10 errors")],
    ),
    "ignore rule out of scope": (
        "coadd",
        ["warning: deprecated"],
        [(3, 1, "warning: deprecated")],
    ),
    "scope through a list": ("coadd,calib", ["warning: deprecated"], []),
    "scope is exact": (
        "Calib, calib",
        ["warn deprecated"],
        [(3, 1, "warn deprecated")],
    ),
    "no executables": (None, ["summary begin", "error"], [(2, 2, "error")]),
    "leftmost wins": ("calib", ["Warning then error"], [(3, 1, "Warning then error")]),
    "tie and zero lines": (
        "calib",
        ["error: disk full:", "next"],
        [(6, 1, "error: disk full:")],
    ),
    "colon": (
        "coadd",
        ["error: disk full:", "next"],
        [(2, 1, "error: disk full:\nnext")],
    ),
    "matched text only": (
        "calib",
        ["saw EXIT CODE 3 here:", "next"],
        [(4, 1, "EXIT CODE 3")],
    ),
    "block takes hits and ignored lines": (
        "coadd",
        ["SUMMARY begin", "0 errors", "error x", "error y"],
        [(5, 1, "SUMMARY begin\n0 errors\nerror x"), (2, 4, "error y")],
    ),
    "colon adds to a block": (
        "coadd",
        ["SUMMARY begin:", "a", "b", "c", "d"],
        [(5, 1, "SUMMARY begin:\na\nb\nc")],
    ),
    "taken hit extends nothing": (
        "calib",
        ["error a:", "error b:", "error c"],
        [(2, 1, "error a:\nerror b:"), (2, 3, "error c")],
    ),
    "traceback": (
        "calib",
        [*TRACEBACK, " File b", "  g()", "KeyError: x", "ok"],
        [(1, 1, "Traceback:\n File a\n  f()\n File b\n  g()\nKeyError: x")],
    ),
    "exception name taken for a frame": (
        "calib",
        [*TRACEBACK, "FileNotFoundError", "p", "q", "r"],
        [(1, 1, "Traceback:\n File a\n  f()\nFileNotFoundError\np\nq")],
    ),
    "marker line ends a traceback": (
        "calib",
        [*TRACEBACK, "  ^^^", "KeyError: x"],
        [(1, 1, "Traceback:\n File a\n  f()\n  ^^^"), (2, 5, "KeyError: x")],
    ),
    "trimming exposes a colon": (
        "calib",
        ["error a: ", "next"],
        [(2, 1, "error a:\nnext")],
    ),
    "inner lines are not trimmed": (
        "calib",
        ["error a: \nnext"],
        [(2, 1, "error a: ")],
    ),
    "lines count within a chunk": ("calib", ["ok\nok\nerror x"], [(2, 3, "error x")]),
    "log ends inside a message": ("calib", ["error a:"], [(2, 1, "error a:")]),
    "filters come first": (
        "coadd",
        ["er[dbg] ror in /scratch/a"],
        [(2, 1, "error in $TMP/a")],
    ),
    "blank chunk is one line": (
        "calib",
        ["", "\n\n", None, "error x"],
        [(2, 4, "error x")],
    ),
    "case outside ASCII": ("calib", ["ÉCHEC"], [(2, 1, "ÉCHEC")]),
}

PRINTED_TIMES = {
    "at 2024-01-02 03:04:05.25 x": datetime(2024, 1, 2, 3, 4, 5, 250000),
    "2024/01/02 \n\N{NO-BREAK SPACE}\x1c03:04:05": datetime(2024, 1, 2, 3, 4, 5),
    "2024/01/02 03:04:05 then 2023-12-31 23:59:59": datetime(2023, 12, 31, 23, 59, 59),
    "done at 2024-01-02 03:04:05.": datetime(2024, 1, 2, 3, 4, 5),
    "2024-01-02 03:04:05.123456789": datetime(2024, 1, 2, 3, 4, 5, 123456),
    "2024-01-02 03:04:05,678": datetime(2024, 1, 2, 3, 4, 5),
    "12024-01-02 03:04:0599": datetime(2024, 1, 2, 3, 4, 5),
    "2025-03-30 02:30:00": datetime(2025, 3, 30, 2, 30),
    "0001-01-01 00:00:00": datetime.min,
    "0000-01-01 00:00:00": None,
    "2024-01-02T03:04:05": None,
    "2024-01-02 24:00:00": None,
    "2024-01-02 23:59:60": None,
    "2023-02-29 10:00:00 or 2023-02-28 10:00:00": None,
    "２０２４-01-02 03:04:05": None,
}


def scan_message_texts(
    spark, chunks: list[str], rules: RuleSet = RULES, **options
) -> list[str]:
    messages_df = extract_messages(make_chunks_df(spark, log(chunks)), rules, **options)
    return [
        text for _, text in collect_sorted_rows(messages_df, "head_line", "message")
    ]


@pytest.fixture(scope="module")
def traced(spark):
    logs = [
        log(chunks, name, execname=execname)
        for name, (execname, chunks, _) in CASES.items()
    ]
    messages_df = extract_messages(make_chunks_df(spark, sum(logs, [])), RULES)
    return collect_sorted_rows(
        messages_df,
        "log_id",
        "log_line",
        "ops_message_pattern_id",
        "message",
        "complete",
    )


@pytest.mark.parametrize("case", CASES)
def test_extracts_expected_messages(traced, case):
    actual = [row[1:] for row in traced if row[0] == case]
    is_complete = case != "log ends inside a message"
    assert actual == [
        (line_no, rule_id, text, is_complete)
        for rule_id, line_no, text in CASES[case][2]
    ]


def test_random_logs_match_brute_force_scan(spark, any_blocks):
    chunks = make_random_chunks(1, {"big": 400, **{f"log{n}": n for n in range(30)}})
    messages_df = extract_messages(make_chunks_df(spark, chunks), RULES)
    assert collect_sorted_rows(messages_df) == collect_sorted_rows(
        brute_force.scan(chunks, RULES)
    )


def test_parses_timestamps_from_chunk_text(spark):
    timestamped_df = with_chunk_time(make_chunks_df(spark, log(list(PRINTED_TIMES))))
    actual = {
        text: (time, from_text)
        for text, time, from_text in collect_sorted_rows(
            timestamped_df, "text", "chunk_time", "from_text"
        )
    }
    assert actual == {
        text: (time or START_TIME, bool(time)) for text, time in PRINTED_TIMES.items()
    }


def test_trimming_matches_python_rstrip(spark):
    texts = [f" x{chr(code_point)}" for code_point in [*range(0x3100), 0xFEFF]]
    cleaned_df = clean_chunks(make_chunks_df(spark, log(texts)), RuleSet())
    assert [
        text for _, text in collect_sorted_rows(cleaned_df, "chunk_seq", "text")
    ] == list(map(str.rstrip, texts))


def test_replacements_are_literal_and_applied_sequentially(spark):
    rules = RuleSet(
        filters=(
            FilterRule("....", ".."),
            FilterRule("..", "$1\\ "),
            FilterRule("$", "\n"),
        )
    )
    chunks = log(["wait.........", "a.b", "$", "...\t"])
    cleaned = collect_sorted_rows(
        clean_chunks(make_chunks_df(spark, chunks), rules), "chunk_seq", "text"
    )
    assert [text for _, text in cleaned] == [
        brute_force.clean_chunk_text(chunk, rules) for chunk in chunks
    ]


def test_only_messages_over_length_limit_are_truncated(spark):
    lines = ["error".ljust(length, "\U0001f4a5") for length in (3999, 4000, 4001)]
    assert scan_message_texts(spark, lines) == [
        lines[0],
        lines[1],
        lines[2][:3998] + "?",
    ]


def test_message_uses_metadata_from_last_chunk_and_line_number_from_first(spark):
    chunks = log(["2020-01-01 00:00:00 error:"], log_file="a/runjob.out.1") + log(
        ["why"],
        first_seq=2,
        tid=9,
        pfw_attempt_id=8,
        log_file="b.log",
        ingest_time=at_minute(5),
    )
    metadata_cols = [
        "task_id",
        "pfw_attempt_id",
        "message_time",
        "log_file",
        "log_line",
        "head_line",
    ]
    chunks_df = make_chunks_df(spark, chunks)
    assert collect_sorted_rows(extract_messages(chunks_df, RULES), *metadata_cols) == [
        (9, 8, at_minute(5), "b.log", 0, 1)
    ]
    text_times = collect_sorted_rows(
        extract_messages_with_text_time(chunks_df, RULES), "message_time", "from_text"
    )
    assert text_times == [(datetime(2020, 1, 1), True)]


def test_message_timestamp_is_parsed_across_segments(spark, monkeypatch):
    monkeypatch.setattr(assembly, "_SEGMENT_LINES", 2)
    rng = random.Random(6)
    parts = [
        "at 2021-01-01 ",
        "2022/02/02",
        "",
        " ",
        "x",
        " 03:03:03.5 y",
        "04:04:04 2025-05-05",
    ]
    parts += ["2026/06/06 06:06:06", "y" * 4000]
    bodies = ["\n".join(["begin", *rng.choices(parts, k=7), "end"]) for _ in range(400)]
    rules = RuleSet((MatchRule("begin", number_of_lines=9),))
    actual = collect_sorted_rows(
        extract_messages_with_text_time(make_chunks_df(spark, log(bodies)), rules),
        "head_line",
        "message_time",
    )
    assert [time for _, time in actual] == [
        brute_force.parse_log_timestamp(body) or START_TIME for body in bodies
    ]


def test_matches_can_be_resolved_by_priority_instead_of_position(spark):
    assert scan_message_texts(spark, ["exit code 3 is an error"]) == ["exit code 3"]
    assert scan_message_texts(
        spark, ["exit code 3 is an error"], resolve="priority"
    ) == ["exit code 3 is an error"]
    with pytest.raises(ValueError, match="resolve"):
        scan_message_texts(spark, [], resolve="longest")


def test_only_traceback_rule_consumes_stack_frames_when_inline_rules_share_id(spark):
    rules = RuleSet((MatchRule("Traceback"), MatchRule("(oops)")))
    assert scan_message_texts(spark, ["oops:", "File a", "b"], rules) == [
        "oops:\nFile a"
    ]


def test_empty_rules_or_chunks_produce_no_messages(spark):
    assert scan_message_texts(spark, ["error"], RuleSet()) == []
    assert scan_message_texts(spark, []) == []


def test_consecutive_two_line_messages_stay_paired_across_blocks(spark, tiny_blocks):
    lines = [f"error {i}:" for i in range(200)]
    assert scan_message_texts(spark, lines) == [
        f"{a}\n{b}" for a, b in zip(lines[::2], lines[1::2])
    ]


def test_long_traceback_is_assembled_across_many_blocks(spark, tiny_blocks):
    spark.conf.set(MIN_BLOCK_ROWS_KEY, "1000")
    lines = ["Traceback:", *["File"] * 3000, *[""] * 3001, "error after"]
    chunks_df = make_chunks_df(spark, log(lines))
    assert arrange_chunks(chunks_df).blocks.most_cuts > 2
    full_text = "\n".join(lines[:-1])
    assert scan_message_texts(spark, lines) == [full_text[:3998] + "?", "error after"]
    untruncated = collect_sorted_rows(
        assembly.assemble_messages(chunks_df, RULES), "head_line", "message"
    )
    assert untruncated == [(1, full_text), (len(lines), "error after")]


def test_incomplete_messages_carry_over_whether_or_not_they_fit_in_summary(
    spark, monkeypatch
):
    monkeypatch.setattr(cuts, "_TAIL_LINES", 2)
    chunks = make_random_chunks(8, {"big": 900, "also big": 300, "small": 5})
    settings = {MIN_BLOCK_ROWS_KEY: "8", SHUFFLE_PARTITIONS_KEY: "16"}
    with overridden(
        spark, {**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        monkeypatch.setattr(blocks, "_MIN_PARTITION_ROWS", 1)
        actual = collect_sorted_rows(
            extract_messages(make_chunks_df(spark, chunks), RULES)
        )
    assert actual == collect_sorted_rows(brute_force.scan(chunks, RULES))


def test_messages_are_assembled_across_arrow_batches(spark, any_blocks):
    traceback = ["Traceback:", *["File"] * 4, *["code"] * 5]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = scan_message_texts(
            spark, ["quiet", "error:", "why", *["quiet"] * 4, *traceback, "error:"]
        )
    assert actual == ["error:\nwhy", "\n".join(traceback), "error:"]


def test_long_multibyte_message_is_truncated_by_character_count(spark):
    lines = ["error:", "\U0001f4a5" * 5000]
    assert scan_message_texts(spark, lines) == ["\n".join(lines)[:3998] + "?"]


def test_heavily_duplicated_chunks_are_deduplicated_before_block_processing(
    spark, tiny_blocks
):
    chunks_df = make_chunks_df(
        spark, log(["a", "b\nc", "d"]) + log(["b\nc"], first_seq=2) * 500
    )
    assert arrange_chunks(chunks_df).blocks.crowded
    numbered_lines = collect_sorted_rows(
        number_lines(chunks_df, RULES), "line_no", "line"
    )
    assert numbered_lines == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_skewed_log_is_spread_evenly_across_partitions(spark):
    chunks_df = spark.range(600_000).select(
        when(col("id") % 3 > 0, "hot")
        .otherwise(col("id").cast("string"))
        .alias("log_id"),
        (col("id") * col("id")).alias("chunk_seq"),
    )
    partitioned_df = arrange_chunks(chunks_df).rows
    partition_sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 1.6 * 600_000 / 8
