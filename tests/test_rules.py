"""Test rule loading and regex matching semantics."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logsieve import (
    Catalog,
    FilterRule,
    IgnoreRule,
    MatchRule,
    RuleSet,
    inline_rules,
    schemas,
)
from logsieve.functions.matching import matched_text, rule_matches
from logsieve.plans.settings import MAX_RULE_ROWS_KEY, overridden
from logsieve.rules import patterns
from tests.builders import RULES, frame

ENABLED = {"execname": "global", "used": "y"}


def catalog(spark, matches=(), ignores=(), filters=()) -> Catalog:
    return Catalog(
        frame(spark, list(matches), schemas.MATCH_RULES),
        frame(spark, list(ignores), schemas.IGNORE_RULES),
        frame(spark, list(filters), schemas.FILTER_RULES),
    )


def spark_match_starts(
    spark, regexes: list[str], lines: list[str]
) -> dict[tuple[str, str], int]:
    rules = RuleSet(tuple(MatchRule(regex) for regex in regexes))
    lines_df = frame(
        spark, [{"line": line} for line in lines], "line STRING, execname STRING"
    )
    matches_df = lines_df.select("line", F.inline(rule_matches("line", rules))).select(
        "line", "start", "rule.ordinal"
    )
    return {
        (regexes[row.ordinal], row.line): row.start - 1 for row in matches_df.collect()
    }


def python_match_starts(
    regexes: list[str], lines: list[str]
) -> dict[tuple[str, str], int]:
    results = (
        (regex, line, re.search(regex, line, re.I | re.S))
        for regex in regexes
        for line in lines
    )
    return {(regex, line): match.start() for regex, line, match in results if match}


def make_random_pattern(rng: random.Random, depth: int = 2) -> str:
    def make_term() -> str:
        if depth and rng.random() < 0.3:
            group_prefix = rng.choice(["(", "(?:", "(?:", "(?=", "(?!"])
            quantifier = (
                ""
                if group_prefix in ("(?=", "(?!")
                else rng.choice(["", "", "?", "+", "??"])
            )
            return f"{group_prefix}{make_random_pattern(rng, depth - 1)}){quantifier}"
        text = rng.choice(
            ["abc", "bca", "abca", "cc", "a", r"\.", ".", "[ab|)]", r"\w", r"\x61"]
        )
        return text + rng.choice([""] * 6 + ["?", "*", "+", "{2}", "{,2}", "*?"])

    branches = range(rng.choice([1, 1, 2]))
    return "|".join(
        "".join(make_term() for _ in range(rng.randint(1, 3))) for _ in branches
    )


def test_catalog_load_sorts_validates_and_applies_defaults(spark, caplog):
    rules = catalog(
        spark,
        matches=[
            {"id": 1, "pattern": "last", **ENABLED},
            {
                "id": 3,
                "pattern": "tied",
                "priority": 5,
                "only_matched": "?",
                "lvl": 4,
                **ENABLED,
            },
            {
                "id": 2,
                "pattern": "first",
                "priority": 5,
                "only_matched": "n",
                **ENABLED,
            },
            {"id": 4, "pattern": "off", **ENABLED, "used": "Y"},
            {"id": 5, "pattern": "nowhere", "used": "y"},
            {"id": 6, "pattern": "[unclosed", **ENABLED},
            {"id": 7, "pattern": "", **ENABLED},
        ],
        ignores=[{"pattern": "twice", **ENABLED}] * 2 + [ENABLED],
        filters=[
            {"seq": 2, "replace_pattern": "b", **ENABLED},
            {"seq": 1, "replace_pattern": "a", "with_pattern": "b", **ENABLED},
            {"seq": 3, "replace_pattern": "", **ENABLED},
        ],
    ).load()
    tied_rule = MatchRule("tied", 3, lvl=4, only_matched=True)
    assert rules.matches == (MatchRule("first", 2), tied_rule, MatchRule("last", 1))
    assert rules.ignores == (IgnoreRule("twice"),)
    assert rules.filters == (FilterRule("a", "b", 1), FilterRule("b", "", 2))
    assert rules.malformed == ("catalog match rule 6: [unclosed",)
    assert "[unclosed" in caplog.text


def test_rule_table_over_row_limit_is_rejected(spark):
    with overridden(spark, {MAX_RULE_ROWS_KEY: "2"}), pytest.raises(
        ValueError, match="more than 2 rows"
    ):
        catalog(spark, ignores=[{"pattern": "x", **ENABLED}] * 3).load()


def test_inline_rules_apply_defaults_and_deduplicate_by_priority(spark):
    config = {
        "patterns": {
            "a": {"pattern": "heartbeat", "lvl": "3", "number_of_lines": "1.5"},
            "b": {"lvl": "2"},
            "c": {"pattern": "low memory"},
            "d": {
                "pattern": "step",
                "priority": "3",
                "only_matched": "Y",
                "execname": "coadd",
            },
            "e": {"pattern": "early", "priority": -1},
            "f": {"pattern": "(("},
        },
        "excludes": {"a": {"pattern": "bad clock", "exec": "calib"}},
        "filter": {"a": {"replace_pattern": "item"}},
    }
    assert inline_rules(spark, config) == RuleSet(
        matches=(
            MatchRule("early"),
            MatchRule("heartbeat", lvl=3),
            MatchRule("step", only_matched=True, scope="coadd"),
        ),
        ignores=(IgnoreRule("bad clock", scope="calib"),),
        filters=(FilterRule("item", ""),),
        malformed=("inline match rule 9999: ((",),
    )


@pytest.mark.parametrize(
    "override, replaces",
    [("TRUE", True), (True, True), (" true", False), ("yes", False)],
)
def test_override_replaces_catalog_rules_except_filters(spark, override, replaces):
    inline = inline_rules(
        spark, {"override": override, "patterns": [{"pattern": "mine"}]}
    )
    merged = RULES.with_inline(inline)
    assert merged.matches == inline.matches + (() if replaces else RULES.matches)
    assert merged.ignores == (() if replaces else RULES.ignores)
    assert merged.filters == RULES.filters


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("error|fatal", ["error", "fatal"]),
        ("warn(?:ing)?", ["warn"]),
        ("errors?", ["error"]),
        (r"(refused|reset) \d+", ["refused", "reset"]),
        (r"(?!harmless)\.log\b", [".log"]),
        (r"\x41\p{Lu}\d+", []),
        ("long enough|no", []),
        ("(?x) spaced  out", []),
    ],
)
def test_keywords_include_only_required_literals(pattern, expected):
    assert patterns.keywords(pattern) == expected


def test_patterns_follow_python_regex_semantics(spark):
    regexes = [
        r"(?P<the_word>\w+) (?P=the_word)",
        "x{,2}yy",
        "{brace}",
        "a{b",
        r"end\Z",
        "end$",
        "^end.$",
        r"[]a[]{3}",
        r"[\b]",
        r"tab\v",
        "ab(?#note)c?d",
        r"\bnan\b",
        r"code \d",
        r"\U0001F4A5",
        "ошибка",
        "οδός",
        "kiss",
        "straße",
        "(?x) spaced \\  out",
        r"\101BORT",
        r"[\101-\103]\0401\0",
        "(<)?err(?(1)>)$",
        "(?P<open>a)?b(?(open)c|d)",
        r"(?a)err\w",
        r"(?a)\bnan\b",
        r"(?a:\w)\w$",
        r"(o|y)(x|.)?\1",
        r"^(\s|[^a-y]|-|é)+$",
    ]
    lines = [
        "so so",
        "yy",
        "{brace} a{b",
        "end",
        "end\r",
        "[a]",
        "\b",
        "tab\x0b",
        "tab\r",
        "abd",
    ]
    lines += [
        "NaN",
        "nanö",
        "code ٣",
        "\U0001f4a5",
        "ОШИБКА",
        "ΟΔΌΣΟ",
        "STRAẞE",
        "strasse",
    ]
    lines += [
        "\N{KELVIN SIGN}İſS",
        "kıss",
        "spaced out",
        "abort",
        "b 1\0",
        "<err>",
        "<err",
    ]
    lines += ["err>", "abc", "errö", "z -É"]
    assert patterns.malformed(spark, regexes) == set()
    assert spark_match_starts(spark, regexes, lines) == python_match_starts(
        regexes, lines
    )


def test_keyword_prefilter_preserves_all_matches_for_random_rules(spark):
    rng = random.Random(1)
    regexes = list({make_random_pattern(rng) for _ in range(700)})
    parts = ["abc", "BCA", "a", "c", ".", " "]
    lines = list({"".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(150)})
    assert sum(bool(patterns.keywords(regex)) for regex in regexes) > 100
    assert spark_match_starts(spark, regexes, lines) == python_match_starts(
        regexes, lines
    )


def test_repeated_alternation_matches_very_long_line(spark):
    line = "error" + " abc\U00010400" * 21_000
    regexes = [r"error(\s|\w)*$", r"(?:.|\n)+c"]
    assert not any(map(patterns.recurses, regexes))
    assert spark_match_starts(spark, regexes, [line]) == {
        (regex, line): 0 for regex in regexes
    }


def get_first_matches(spark, regexes: list[str], lines: list[str]) -> tuple[list, list]:
    """Return the first match for each (regex, line) pair as (Spark results, Python results)."""
    rules = RuleSet(tuple(map(MatchRule, regexes)))
    lines_df = frame(
        spark, [{"line": line} for line in lines], "line STRING, execname STRING"
    )
    matches_df = lines_df.select("line", F.inline(rule_matches("line", rules)))
    rows = matches_df.select(
        "rule.pattern", "line", matched_text("line", col("rule"))
    ).collect()
    actual = {(regex, line): text for regex, line, text in rows}
    pairs = [(regex, line) for regex in regexes for line in lines]
    expected = [(re.search(*pair, re.I | re.S) or [None])[0] for pair in pairs]
    return list(map(actual.get, pairs)), expected


def test_repeated_multichar_alternation_matches_very_long_line(spark):
    lines = [
        "<" + "abc" * 70_000 + "d",
        '"' + 'so \\"' * 40_000 + '"',
        "error" + " ab" * 70_000,
    ]
    regexes = [
        "<(ab|c)*d",
        "<(ab|c)+?d",
        "<(?:ab|c){2,}ab",
        r'"(\\.|[^"\\])*"',
        r"error(\s+\w+)+",
    ]
    actual, expected = get_first_matches(spark, regexes, lines)
    assert [len(text or "") for text in actual] == [
        len(text or "") for text in expected
    ]


def test_quantified_groups_match_same_text_in_spark_and_python(spark):
    rng = random.Random(2)
    groups = [
        "(ab|c)",
        "(?:ab|a)",
        "(a.|[^a])",
        "(Ab|[^b])",
        "(ab|bc)",
        "(|a|bc)",
        "(a+b?)",
    ]
    quantifiers = ["*", "+", "*?", "+?", "{2,}", "{,}", "*+", "{1,9}"]
    suffixes = ["", "c", "$", "|d", "(?=b)"]
    regexes = [
        group + quantifier + suffix
        for group in groups
        for quantifier in quantifiers
        for suffix in suffixes
    ]
    lines = [
        "".join(rng.choices(["ab", "c", "A", "b", "d"], k=k % 9)) for k in range(40)
    ]
    actual, expected = get_first_matches(
        spark, [*regexes, r"(ab|c)+\1", "((ab|c)*d)+b"], lines
    )
    assert actual == expected


def test_greedy_quantifier_backtracks_over_any_number_of_repetitions(spark):
    counts = [0, 1, 127, 128, 129, 128**2 - 1, 128**2, 128**2 + 1]
    lines = ["ab" * count + "d" + "cab" * 9000 for count in counts]
    actual, _ = get_first_matches(spark, ["^(ab|c|d)*d"], lines)
    assert list(map(len, actual)) == [2 * count + 1 for count in counts]


def test_invalid_patterns_are_reported_as_malformed(spark):
    invalid_patterns = {
        "(a|b",
        "a)",
        "[a",
        "*a",
        r"\2(a)",
        "(?(1)a|b|c)(x)",
        "(?P=unknown)",
    }
    assert patterns.malformed(spark, invalid_patterns) == invalid_patterns
