"""Tests that patterns prone to JVM stack overflow match lines of any length in every scan type."""

from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from logsieve import (
    Catalog,
    IgnoreRule,
    MatchRule,
    RuleSet,
    extract_messages,
    inline_rules,
)
from logsieve.analysis.rules import ignore_rule_audit, ignored_lines
from logsieve.operators.classify import find_hits
from logsieve.rules import deep, patterns
from logsieve.schemas import FILTER_RULES, IGNORE_RULES, MATCH_RULES
from tests import brute_force
from tests.builders import (
    RULES,
    make_chunks_df,
    frame,
    log,
    make_random_chunks,
    collect_sorted_rows,
)

WORDS, PAIRS = r"error( \w+)* failed", "(ab|a)*d"
LONG_WORDS = "error" + " some" * 21_000 + " failed"
LONG_PAIRS = "ab" * 52_500 + "d"


def lines(spark, *texts: str | None):
    return frame(
        spark, [{"line": text} for text in texts], "line STRING, execname STRING"
    )


@pytest.mark.parametrize(
    "pattern",
    [
        WORDS,
        PAIRS,
        "(ab|a)+?d",
        "(ab|a){1,5000}",
        "((ab|a){99}){99}",
        r"(x)(\1y)*",
        "(?x)(ab|a) *",
    ],
)
def test_repeated_groups_are_flagged_as_recursive(pattern):
    assert patterns.recurses(pattern)


@pytest.mark.parametrize(
    "pattern",
    [
        "warn(?:ing)?",
        "(ab|c){1,9}",
        "(ab|c)*+",
        r"(\s|\w)*$",
        r".*\d{2,}x+?",
        "(?x) a b",
    ],
)
def test_jvm_safe_patterns_are_not_flagged_as_recursive(pattern):
    assert not patterns.recurses(pattern)


def test_match_and_ignore_rules_handle_very_long_lines(spark):
    chunks_df = make_chunks_df(
        spark, log([LONG_WORDS, LONG_PAIRS, LONG_WORDS[:-1], LONG_PAIRS[:-1]])
    )
    match_rules = RuleSet((MatchRule(WORDS, 1), MatchRule(PAIRS, 2)))
    messages_df = extract_messages(chunks_df, match_rules)
    assert collect_sorted_rows(messages_df, "head_line", "ops_message_pattern_id") == [
        (1, 1),
        (2, 2),
    ]
    ignore_rules = RuleSet(
        (MatchRule("^."),), (IgnoreRule(WORDS), IgnoreRule(f"^{PAIRS}"))
    )
    assert collect_sorted_rows(
        extract_messages(chunks_df, ignore_rules), "head_line"
    ) == [(3,), (4,)]
    hits_df = find_hits(lines(spark, f"> {LONG_WORDS}!", None), match_rules)
    assert collect_sorted_rows(hits_df, "matched") == [(LONG_WORDS,)]


def test_jvm_and_python_matchers_agree_on_match_offsets(spark):
    emoji_prefix = "\U0001f4a5" * 9
    rules = RuleSet((MatchRule("error", 1), MatchRule(WORDS, 2), MatchRule("warn", 3)))
    lines_df = lines(
        spark, f"{emoji_prefix} error x failed", f"{emoji_prefix} warn error failed"
    )
    assert [
        rule_id
        for _, rule_id in collect_sorted_rows(
            find_hits(lines_df, rules), "line", "rule_id"
        )
    ] == [2, 3]
    assert collect_sorted_rows(find_hits(lines_df, rules, "priority"), "rule_id") == [
        (1,),
        (1,),
    ]


def test_scan_with_jvm_and_python_rules_matches_brute_force(spark, any_blocks):
    rules = replace(
        RULES,
        matches=(
            *RULES.matches,
            MatchRule(r"Traceback( \S+)*:", 7, scope="coadd"),
            MatchRule(r"(\d+[-/])+\d+", 8, only_matched=True),
            MatchRule(r"step( \w+)+$", 9, number_of_lines=2),
        ),
        ignores=(*RULES.ignores, IgnoreRule(r"saw( \w+)* here", scope="calib")),
    )
    chunks = make_random_chunks(5, {"big": 300, **{f"log{n}": 10 for n in range(20)}})
    messages_df = extract_messages(make_chunks_df(spark, chunks), rules)
    assert collect_sorted_rows(messages_df) == collect_sorted_rows(
        brute_force.scan(chunks, rules)
    )


def test_python_udf_receives_only_deep_patterns_and_prefiltered_lines(
    spark, plan_of, monkeypatch
):
    scoped_rule = MatchRule("(ab|a)*", scope="coadd")
    rules = replace(RULES, matches=(*RULES.matches, MatchRule(WORDS), scoped_rule))
    lines_df = lines(spark, "error", "warning", "error so FAILED", None)
    original_matcher = deep._answer

    def matcher_spy(requests: pa.Array) -> pa.Array:
        for request in requests.drop_null().to_pylist():
            if request != {"lines": ["error so FAILED"], "patterns": [WORDS]}:
                raise ValueError(request)
        return original_matcher(requests)

    monkeypatch.setattr(deep, "_answer", matcher_spy)
    assert collect_sorted_rows(find_hits(lines_df, rules), "rule_id") == [
        (2,),
        (3,),
        (9999,),
    ]
    assert plan_of(find_hits(lines_df, rules)).count("ArrowEvalPython") == 1
    assert "Python" not in plan_of(find_hits(lines_df, RULES))


def test_matches_lines_with_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted_df = lines(spark, "").withColumn(
        "line", expr("STRING(X'FF') || ' error so failed'")
    )
    assert (
        find_hits(corrupted_df, RuleSet((MatchRule(WORDS),))).first().matched
        == "error so failed"
    )


def test_deep_pattern_with_java_only_syntax_is_reported_as_malformed(spark):
    regexes = [r"(\p{L}+ )*end", r"(?<word>ab|a)*d", r"(\Qa.\E|b+)*c"]
    rules = inline_rules(
        spark, {"patterns": [{"pattern": pattern} for pattern in regexes]}
    )
    assert [rule.pattern for rule in rules.matches] == regexes[:2] and regexes[
        2
    ] in rules.malformed[0]
    assert collect_sorted_rows(
        find_hits(lines(spark, "1 zu spät end"), rules), "matched"
    ) == [("zu spät end",)]


def test_rule_reports_support_deep_patterns(spark):
    ignore_pattern = r"ok( \w+)* failed"
    base_rule = {"id": 1, "execname": "global", "used": "y"}
    catalog = Catalog(
        frame(spark, [{**base_rule, "pattern": WORDS}], MATCH_RULES),
        frame(spark, [{**base_rule, "pattern": ignore_pattern}], IGNORE_RULES),
        frame(spark, [], FILTER_RULES),
    )
    chunks_df = make_chunks_df(spark, log([LONG_WORDS, f"ok {LONG_WORDS}", "quiet"]))
    assert collect_sorted_rows(
        ignored_lines(chunks_df, catalog.load()), "line_no", "hides_match"
    ) == [(2, True)]
    assert collect_sorted_rows(ignore_rule_audit(chunks_df, catalog)) == [
        (ignore_pattern, "global", 1, 1, 1, 1)
    ]
