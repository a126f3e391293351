"""Queries for rule scoping per log and rule-based line classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsieve.analysis.rules import ignored_lines, rules_in_scope
from logsieve.functions.matching import leftmost_rule
from logsieve.operators.classify import find_hits, is_excerpt
from logsieve.operators.lines import number_lines
from logsieve.sources.site import Site

_HIT_COLUMNS = ["log_id", "line_no", "rule_id", "lvl"]


def scope_by_exec(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog match rules that apply to each log, in tie-breaking order."""
    site = Site(spark, folder)
    return rules_in_scope(site.chunks, site.load_rules())


def classify_leftmost(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each matching line by the rule with the leftmost match."""
    return _find_site_hits(Site(spark, folder), "leftmost").select(
        *_HIT_COLUMNS, "matched", "line"
    )


def classify_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Classify matching lines by rule order; `differs` flags a change from the leftmost rule."""
    differs = col("rule.ordinal") != leftmost_rule(col("matches")).ordinal
    return _find_site_hits(Site(spark, folder), "priority").select(
        *_HIT_COLUMNS, "matched", differs.alias("differs")
    )


def attach_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hit with the rule settings that control message assembly."""
    hits = _find_site_hits(Site(spark, folder), "leftmost")
    return hits.select(*_HIT_COLUMNS, "rule.only_matched", "rule.number_of_lines")


def extract_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Return hits whose rule keeps only the matched text, along with the source line."""
    hits = _find_site_hits(Site(spark, folder), "leftmost")
    return hits.where(is_excerpt(col("rule"))).select(*_HIT_COLUMNS, "matched", "line")


def ignore_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ignored lines, flagging those that have a suppressed match or are inside a message."""
    site = Site(spark, folder)
    return ignored_lines(site.chunks, site.load_rules())


def _find_site_hits(site: Site, strategy: str) -> DataFrame:
    rules = site.load_rules()
    return find_hits(number_lines(site.chunks, rules), rules, strategy)
