"""Rule representation used during a scan, for both plan-embedded and joined rules."""

from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, replace, upper

from logsieve.rules.model import IgnoreRule, MatchRule
from logsieve.rules.patterns import MIN_KEYWORD_LENGTH, keywords, recurses, to_java

# Rules that could overflow the JVM stack have no `regex`; their match is supplied in `matched`.
_PATTERN_FIELDS = "ordinal: INT, regex: STRING, pattern: STRING, matched: STRING"
_SCOPE_FIELDS = "scope: STRING, config_id: BIGINT"

IGNORE_RULE_TYPE = f"STRUCT<{_PATTERN_FIELDS}, {_SCOPE_FIELDS}>"
MATCH_RULE_TYPE = f"""STRUCT<{_PATTERN_FIELDS}, rule_id: BIGINT, lvl: INT, number_of_lines: BIGINT,
    only_matched: BOOLEAN, {_SCOPE_FIELDS}>"""
FILTER_RULE_TYPE = (
    f"STRUCT<seq: BIGINT, find: STRING, replacement: STRING, {_SCOPE_FIELDS}>"
)

# Fallback for rules without keywords: every line contains the empty string.
ANY_LINE = ""

# Lowercasing and then uppercasing normalizes all letters that a case-insensitive regex treats as
# equal. Only the dotted capital I leaves a combining mark, which is stripped.
_DOT_ABOVE = "\N{COMBINING DOT ABOVE}"


def assign_ordinals(
    rules: Iterable[MatchRule | IgnoreRule], first: int = 0
) -> list[dict]:
    """Convert each rule to a dict with its Java regex and an ordinal, counting from `first`."""
    return [
        {
            **asdict(rule),
            "ordinal": ordinal,
            "regex": None if recurses(rule.pattern) else to_java(rule.pattern),
        }
        for ordinal, rule in enumerate(rules, first)
    ]


def fold_case(line: Column | str) -> Column:
    """Case-fold a line the same way as `case_folded_keywords`."""
    return upper(replace(lower(line), lit(_DOT_ABOVE)))


def case_folded_keywords(entry: dict) -> list[str]:
    """Return the rule's keywords. Any matching line contains at least one once case-folded."""
    # Even a one-character keyword is worthwhile if it avoids sending a line to Python.
    min_length = MIN_KEYWORD_LENGTH if entry["regex"] else 1
    raw_keywords = keywords(entry["pattern"], min_length)
    folded = [word.lower().replace(_DOT_ABOVE, "").upper() for word in raw_keywords]
    return folded if folded and min(map(len, folded)) >= min_length else [ANY_LINE]
