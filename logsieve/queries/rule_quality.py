"""Queries that evaluate catalog rules against the current logs."""

from pyspark.sql import DataFrame, SparkSession

from logsieve.analysis import rules
from logsieve.sources.site import Site


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalog rules that are invalid or can never apply to these logs."""
    site = Site(spark, folder)
    return rules.validate_rules(site.catalog, site.chunks)


def rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each match rule matches a line, is selected and starts a message."""
    site = Site(spark, folder)
    return rules.rule_usage(site.chunks, site.catalog)


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping match rules and cases where a less severe rule takes precedence."""
    site = Site(spark, folder)
    return rules.rule_overlap(site.chunks, site.load_rules())


def ignore_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each ignore rule suppresses, to find ineffective rules and masked errors."""
    site = Site(spark, folder)
    return rules.ignore_rule_audit(site.chunks, site.catalog)


def filter_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much text each filter rule replaces, to find unused or overly broad filters."""
    site = Site(spark, folder)
    return rules.filter_effect(site.chunks, site.catalog.filters)


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that would be added, removed or changed by enabling all match rules."""
    site = Site(spark, folder)
    all_enabled = rules.with_all_matches_enabled(site.catalog)
    return rules.rule_change_impact(site.chunks, site.load_rules(), all_enabled.load())


def rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find line patterns that match no rule but correlate with task failure."""
    site = Site(spark, folder)
    outcomes = rules.log_outcomes(site.chunks, site.manifest, site.tasks)
    return rules.rule_candidates(site.chunks, site.load_rules(), outcomes)
