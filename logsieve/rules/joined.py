"""Inline rule sets as a DataFrame, for deployments with too many to embed in the query plan.

Configs are parsed and validated on the executors. Each becomes one row, which is joined to its logs
on `config_id` before the logs are joined to their text. Each line is then checked only against its
own log's rules, so neither plan size nor per-line cost grows with the number of configs.
"""

import logging
import re
from collections.abc import Iterable, Iterator
from dataclasses import asdict, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    exists,
    explode,
    lit,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsieve.plans.scratch import stored
from logsieve.plans.settings import get_max_planned_configs, get_max_rule_rows
from logsieve.rules.entries import (
    FILTER_RULE_TYPE,
    IGNORE_RULE_TYPE,
    MATCH_RULE_TYPE,
    case_folded_keywords,
    assign_ordinals,
)
from logsieve.rules.loading import parse_inline, parse_inline_config_rows
from logsieve.rules.model import IgnoreRule, JoinedRules, MatchRule, RuleSet
from logsieve.rules.patterns import compiles, is_stack_safe, to_java

log = logging.getLogger(__name__)

_SECTIONS = ("patterns", "excludes", "filters")

# `java` is null if the pattern is malformed in a way that compiling it in Spark would not detect.
# For rules that could overflow the JVM stack, `finder` combines the keywords into a single regex.
_SEARCH_FIELDS = "java: STRING, keywords: ARRAY<STRING>, finder: STRING"
_PARSED_CONFIG_SCHEMA = f"""
    config_id BIGINT, override BOOLEAN, filters ARRAY<{FILTER_RULE_TYPE}>,
    matches ARRAY<STRUCT<{_SEARCH_FIELDS}, rule: {MATCH_RULE_TYPE}>>,
    ignores ARRAY<STRUCT<{_SEARCH_FIELDS}, rule: {IGNORE_RULE_TYPE}>>"""


def with_inline_configs(
    rules: RuleSet, configs_df: DataFrame, allow_override: bool = True
) -> RuleSet:
    """Prepend each log's rules from an `inline_configs` table to `rules`.

    Small config tables are embedded in the plan and larger ones are joined, with identical results.
    """
    spark = configs_df.sparkSession
    rows = configs_df.coalesce(1).take(get_max_planned_configs(spark) + 1)
    rule_count = sum(len(row[section] or ()) for row in rows for section in _SECTIONS)
    if len(rows) > get_max_planned_configs(spark) or rule_count > get_max_rule_rows(
        spark
    ):
        return with_joined_configs(rules, configs_df, allow_override)
    return rules.with_configs(parse_inline_config_rows(spark, rows), allow_override)


def with_joined_configs(
    rules: RuleSet, configs_df: DataFrame, allow_override: bool = True
) -> RuleSet:
    """Apply inline configs via a join. The table is snapshotted, so later changes are ignored."""
    schema = StructType.fromDDL(_PARSED_CONFIG_SCHEMA)
    repartitioned_df = configs_df.repartition(
        configs_df.sparkSession.sparkContext.defaultParallelism, "config_id"
    )
    parsed_df = repartitioned_df.mapInArrow(
        partial(_parse_batches, schema=to_arrow_schema(schema)), schema
    )

    def validate_patterns(kind: str) -> Column:
        return transform(
            kind, lambda entry: entry.withField("java", compiles(entry.java))
        )

    def get_valid_rules(kind: str) -> Column:
        valid_entries = F.filter(kind, lambda entry: entry.java)
        return transform(valid_entries, lambda entry: entry.dropFields("java")).alias(
            kind
        )

    def get_malformed_patterns(kind: str) -> Column:
        return F.filter(kind, lambda entry: ~entry.java).rule.pattern

    def needs_deep_matcher(entry: Column) -> Column:
        return entry.java & entry.rule.regex.isNull()

    override = (col("override") & lit(allow_override)).alias("override")
    validated_df = parsed_df.withColumns(
        {kind: validate_patterns(kind) for kind in ("matches", "ignores")}
    ).select(
        "config_id",
        struct(
            override, get_valid_rules("matches"), get_valid_rules("ignores"), "filters"
        ).alias("own_rules"),
        concat(
            get_malformed_patterns("matches"), get_malformed_patterns("ignores")
        ).alias("broken"),
        (
            exists("matches", needs_deep_matcher)
            | exists("ignores", needs_deep_matcher)
        ).alias("any_deep"),
    )
    validated_df = stored(validated_df, "configs")
    malformed_df = validated_df.select("config_id", explode("broken").alias("pattern"))
    malformed_count, any_deep = validated_df.agg(
        F.sum(size("broken")), bool_or("any_deep")
    ).first()
    if malformed_count:
        log.warning(
            "Skipping %d malformed rules, as in config %s: %s",
            malformed_count,
            *malformed_df.first(),
        )
    joined = JoinedRules(
        validated_df.select("config_id", "own_rules"), malformed_df, bool(any_deep)
    )
    return replace(rules.chosen_per_log(), joined=joined)


def _parse_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(_parse_config_row, batch.to_pylist())), schema
        )


def _parse_config_row(config: dict) -> dict:
    rule_set = parse_inline(config)
    config_key = {"config_id": config["config_id"]}

    def build_search_entries(rules: tuple[MatchRule | IgnoreRule, ...]) -> list[dict]:
        # Negative ordinals sort these rules before all plan-embedded rules.
        return [
            _to_search_entry(entry | config_key)
            for entry in assign_ordinals(rules, first=-len(rules))
        ]

    return {
        **config_key,
        "override": rule_set.override,
        "filters": [asdict(rule) | config_key for rule in rule_set.filters],
        "matches": build_search_entries(rule_set.matches),
        "ignores": build_search_entries(rule_set.ignores),
    }


def _to_search_entry(entry: dict) -> dict:
    keywords = case_folded_keywords(entry)
    pattern = entry["pattern"]
    if entry["regex"]:
        return {"java": entry["regex"], "keywords": keywords, "rule": entry}
    java_regex = to_java(pattern) if is_stack_safe(pattern) else None
    return {
        "java": java_regex,
        "keywords": [],
        "finder": "|".join(map(re.escape, keywords)),
        "rule": entry,
    }
