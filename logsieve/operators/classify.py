"""Classifies each line independently by selecting its winning rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, size, when

from logsieve.functions.matching import (
    first_listed_rule,
    is_ignored,
    leftmost_rule,
    matched_text,
    rule_matches,
)
from logsieve.rules import RuleSet

_RESOLVERS = {"leftmost": leftmost_rule, "priority": first_listed_rule}


def with_winning_rule(
    lines: DataFrame, rules: RuleSet, resolve: str = "leftmost"
) -> DataFrame:
    """Add `matches` (all rules matching `line`) and `rule` (the winning rule).

    `rule` is null unless the line is a hit, meaning it matches a match rule and no ignore rule.
    `resolve` sets how conflicts between rules are resolved: by "leftmost" match or by "priority".
    """
    if resolve not in _RESOLVERS:
        raise ValueError(
            f"resolve must be one of {sorted(_RESOLVERS)}, not {resolve!r}"
        )
    matches = col("matches")
    is_hit = (size(matches) > 0) & ~is_ignored("line", rules)
    matched = lines.withColumn("matches", rule_matches("line", rules))
    return matched.withColumn("rule", when(is_hit, _RESOLVERS[resolve](matches)))


def find_hits(lines: DataFrame, rules: RuleSet, resolve: str = "leftmost") -> DataFrame:
    """Filter lines to hits, adding `matches`, `rule`, `rule_id`, `lvl` and the `matched` text."""
    rule = col("rule")
    hits = with_winning_rule(lines, rules, resolve).withColumn(
        "rule", _explode_non_null(rule)
    )
    return hits.withColumns(
        {
            "rule_id": rule.rule_id,
            "lvl": rule.lvl,
            "matched": matched_text("line", rule),
        }
    )


def is_excerpt(rule: Column) -> Column:
    """Check whether the rule emits only its matched text, with no continuation lines."""
    return rule.only_matched & (rule.number_of_lines > 0)


def _explode_non_null(value: Column) -> Column:
    """Drop rows where `value` is null by exploding it.

    A filter would be pushed down below the projections that compute the value, evaluating it twice.
    """
    return explode(array_compact(array(value)))
