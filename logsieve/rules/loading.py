"""Build rule sets from catalog tables and caller-supplied inline configs."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, struct

from logsieve.plans.settings import MAX_RULE_ROWS_KEY, get_max_rule_rows
from logsieve.rules import patterns
from logsieve.rules.model import (
    GLOBAL_SCOPE,
    FilterRule,
    IgnoreRule,
    MatchRule,
    RuleSet,
)
from logsieve.schemas import ERROR

log = logging.getLogger(__name__)

# No log has this many lines, so larger counts can safely be clamped to it.
_UNBOUNDED = 2**62

ENABLED = "y"


@dataclass(frozen=True)
class Catalog:
    """The match, ignore and filter rule tables, from any data source."""

    matches: DataFrame
    ignores: DataFrame
    filters: DataFrame

    def load(self, name: str = "catalog") -> RuleSet:
        """Load a snapshot of the enabled rules. Malformed rules are logged and skipped."""
        tables = {"match": self.matches, "ignore": self.ignores, "filter": self.filters}
        rows = _collect_enabled_rows(tables)
        match_rows = sorted(
            rows["match"], key=lambda r: (r.priority is None, r.priority or 0, r.id)
        )
        ignore_pairs = sorted(
            {(row.pattern, row.execname) for row in rows["ignore"] if row.pattern}
        )
        rules = RuleSet(
            matches=tuple(
                _parse_catalog_match_rule(row) for row in match_rows if row.pattern
            ),
            ignores=tuple(
                IgnoreRule(pattern, scope=scope) for pattern, scope in ignore_pairs
            ),
            filters=_parse_catalog_filter_rules(rows["filter"]),
        )
        return _validate_rule_sets(self.matches.sparkSession, {name: rules})[name]


def load_filters(filters_df: DataFrame) -> RuleSet:
    """Load a snapshot of only the filter rules, for jobs that clean text without scanning it."""
    return RuleSet(
        filters=_parse_catalog_filter_rules(
            _collect_enabled_rows({"filter": filters_df})["filter"]
        )
    )


def load_inline_configs(configs_df: DataFrame) -> dict[int, RuleSet]:
    """Load the rule sets from an `inline_configs` table, keyed by `config_id`."""
    return parse_inline_config_rows(configs_df.sparkSession, collect_rules(configs_df))


def parse_inline_config_rows(
    spark: SparkSession, rows: Iterable[Row]
) -> dict[int, RuleSet]:
    """Parse collected `inline_configs` rows into validated rule sets, keyed by `config_id`."""
    rows = sorted(rows, key=lambda row: row.config_id)
    parsed = {
        f"config {row.config_id}": parse_inline(row.asDict(recursive=True))
        for row in rows
    }
    validated = _validate_rule_sets(spark, parsed)
    return {row.config_id: validated[f"config {row.config_id}"] for row in rows}


def inline_rules(spark: SparkSession, config: Mapping) -> RuleSet:
    """Build a validated rule set from a single inline config.

    Supported keys are `override`, `patterns`, `excludes` and `filters` (or `filter`). Each of the
    last three is a list of entries, or a dict whose values are the entries. `execname` (or `exec`)
    restricts an entry to one executable. Numbers may be given as strings.
    """
    return _validate_rule_sets(spark, {"inline": parse_inline(config)})["inline"]


def collect_rules(rules_df: DataFrame) -> list[Row]:
    """Collect a rule table to the driver, raising `ValueError` if it exceeds the row limit."""
    limit = get_max_rule_rows(rules_df.sparkSession)
    rows = rules_df.coalesce(1).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"The rule tables hold more than {limit} rows; see {MAX_RULE_ROWS_KEY}"
        )
    return rows


def _collect_enabled_rows(tables: Mapping[str, DataFrame]) -> dict[str, list[Row]]:
    """Collect the enabled rows of several rule tables in a single Spark job."""
    is_enabled = (col("used") == ENABLED) & col("execname").isNotNull()
    struct_dfs = (
        df.where(is_enabled).select(struct("*").alias(kind))
        for kind, df in tables.items()
    )
    rows = collect_rules(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), struct_dfs)
    )
    return {kind: [row[kind] for row in rows if row[kind]] for kind in tables}


def _parse_catalog_match_rule(row: Row) -> MatchRule:
    return MatchRule(
        row.pattern, row.id, **_parse_match_settings(row.asDict()), scope=row.execname
    )


def _parse_catalog_filter_rules(rows: Iterable[Row]) -> tuple[FilterRule, ...]:
    return tuple(
        FilterRule(
            row.replace_pattern, row.with_pattern or "", row.seq, scope=row.execname
        )
        for row in sorted(rows, key=lambda row: row.seq)
        if row.replace_pattern
    )


def _parse_match_settings(entry: Mapping) -> dict:
    level = _parse_int(entry.get("lvl"), ERROR)
    line_count = _parse_int(entry.get("number_of_lines"), 1)
    if level not in range(-(2**31), 2**31):
        log.warning(
            "Level %d does not fit the message table, and counts as an error", level
        )
        level = ERROR
    return {
        "lvl": level,
        "number_of_lines": max(-_UNBOUNDED, min(line_count, _UNBOUNDED)),
        "only_matched": entry.get("only_matched") not in (None, False, "N", "n"),
    }


def parse_inline(config: Mapping) -> RuleSet:
    """Parse an inline config without validating its patterns. See `inline_rules` for the format."""
    # Priority defaults to the entry's position. For duplicate priorities, the last entry is kept.
    by_priority = {
        _parse_int(entry.get("priority"), position): entry
        for position, entry in enumerate(_entries(config.get("patterns")), start=1)
        if entry.get("pattern") is not None
    }
    return RuleSet(
        matches=tuple(
            MatchRule(
                entry["pattern"],
                **_parse_match_settings(entry),
                scope=_get_scope(entry),
            )
            for _, entry in sorted(by_priority.items())
            if entry["pattern"]
        ),
        ignores=tuple(
            IgnoreRule(entry["pattern"], scope=_get_scope(entry))
            for entry in _entries(config.get("excludes"))
            if entry.get("pattern")
        ),
        filters=tuple(
            FilterRule(
                search_text, entry.get("with_pattern") or "", scope=_get_scope(entry)
            )
            for entry in _entries(config.get("filters") or config.get("filter"))
            if (search_text := entry.get("replace_pattern"))
        ),
        override=str(config.get("override")).lower() == "true",
    )


def _entries(section: Mapping | Iterable | None) -> list[Mapping]:
    entries = section.values() if isinstance(section, Mapping) else section or ()
    return [entry or {} for entry in entries]


def _get_scope(entry: Mapping) -> str:
    scope = entry.get("execname", entry.get("exec"))
    return GLOBAL_SCOPE if scope is None else scope


def _parse_int(value: object, default: int) -> int:
    """Parse `value` as an integer, falling back to `default`."""
    try:
        return int(str(value))
    except ValueError:
        return default


def _validate_rule_sets(
    spark: SparkSession, rule_sets: Mapping[str, RuleSet]
) -> dict[str, RuleSet]:
    """Drop and report rules whose patterns do not compile, so that one typo cannot fail a scan."""
    malformed_patterns = patterns.malformed(
        spark,
        (
            rule.pattern
            for rule_set in rule_sets.values()
            for rule in rule_set.matches + rule_set.ignores
        ),
    )
    validated = {}
    for source, rules in rule_sets.items():
        labeled_patterns = [
            (f"match rule {rule.rule_id}", rule.pattern) for rule in rules.matches
        ]
        labeled_patterns += [("ignore rule", rule.pattern) for rule in rules.ignores]
        validated[source] = replace(
            rules,
            matches=tuple(
                rule for rule in rules.matches if rule.pattern not in malformed_patterns
            ),
            ignores=tuple(
                rule for rule in rules.ignores if rule.pattern not in malformed_patterns
            ),
            malformed=tuple(
                f"{source} {label}: {text}"
                for label, text in labeled_patterns
                if text in malformed_patterns
            ),
        )
        for description in validated[source].malformed:
            log.warning("Skipping malformed %s", description)
    return validated
