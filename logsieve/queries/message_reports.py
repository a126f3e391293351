"""Reports on stored messages and their tasks."""

from pyspark.sql import DataFrame, SparkSession

from logsieve.analysis import audits, estimates, failures, summaries, timelines
from logsieve.plans.scratch import create_scratch_folder
from logsieve.sources.site import Site
from logsieve.sources.table import Table


def audit_message_table(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per task, stored rows that are inconsistent with the tasks, rules or each other."""
    site = Site(spark, folder)
    return audits.audit_message_table(site.messages, site.tasks, site.catalog.matches)


def task_severity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's error, warning and notice counts with its exit status."""
    site = Site(spark, folder)
    return summaries.task_severity_summary(site.messages, site.tasks)


def attempt_first_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return each attempt's first error, the usual starting point for root cause analysis."""
    return summaries.attempt_first_error(Site(spark, folder).messages)


def message_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Group messages that differ only in numbers, with counts and first and last occurrences."""
    return summaries.message_signatures(Site(spark, folder).messages)


def crash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tracebacks by exception and raise location so that each bug is counted once."""
    return summaries.crash_groups(Site(spark, folder).messages)


def top_errors_per_exec(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five error signatures per executable by number of affected tasks."""
    site = Site(spark, folder)
    return summaries.top_errors_per_executable(site.messages, site.tasks)


def message_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages by day, executables and level, with subtotals, for the daily ops report."""
    site = Site(spark, folder)
    return summaries.message_rollup(site.messages, site.tasks)


def host_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Score how anomalous each host's task error rate is."""
    site = Site(spark, folder)
    return summaries.host_error_rates(site.messages, site.tasks)


def rule_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of rules that fire in the same tasks, with the lift of each pair."""
    return summaries.rule_cooccurrence(Site(spark, folder).messages)


def error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each attempt's errors into bursts separated by gaps of over five minutes."""
    return timelines.error_bursts(Site(spark, folder).messages)


def error_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours in which a rule's error count far exceeds its baseline over the preceding day."""
    return timelines.error_spikes(Site(spark, folder).messages)


def warning_before_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return each error with the latest preceding warning from the same task."""
    return timelines.warning_before_error(Site(spark, folder).messages)


def incident_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tasks into incidents when their errors are close in time and share a host or attempt."""
    site = Site(spark, folder)
    return timelines.incident_groups(site.messages, site.tasks)


def task_tree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up error and warning counts from subtasks to all their ancestors."""
    site = Site(spark, folder)
    return failures.task_tree_rollup(site.messages, site.tasks)


def failure_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the originating subtask of each failure chain and how far the failure propagated."""
    site = Site(spark, folder)
    return failures.failure_origins(site.messages, site.tasks)


def failure_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten error signatures to fix first."""
    site = Site(spark, folder)
    return failures.failure_cover(site.messages, site.tasks)


def approx_affected_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct tasks per rule by day and trailing week, from stored daily sketches."""
    sketches = Table(
        spark, create_scratch_folder(spark, "sketches"), estimates.DAILY_SKETCHES_SCHEMA
    )
    sketches.append(estimates.daily_task_sketches(Site(spark, folder).messages))
    return estimates.affected_tasks(sketches.read())


def approx_time_to_error(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the time from task start to error for each executable list."""
    site = Site(spark, folder)
    return estimates.time_to_error(site.messages, site.tasks)


def sample_for_review(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Randomly sample 20 messages per rule so that rare and common rules get equal review."""
    return estimates.sample_for_review(Site(spark, folder).messages, seed=seed)
