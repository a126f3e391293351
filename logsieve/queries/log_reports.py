"""Reports on the current logs and their messages."""

from pyspark.sql import DataFrame, SparkSession

from logsieve.analysis import (
    audits,
    estimates,
    failures,
    logs,
    measurements,
    precedents,
    scans,
    timelines,
)
from logsieve.operators.messages import filter_accepted, post_messages
from logsieve.queries.extraction import extract_messages
from logsieve.sources.site import Site


def audit_log_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile logs with the manifest to find unlisted, duplicate, late and mislabelled text."""
    site = Site(spark, folder)
    return audits.audit_log_intake(site.chunks, site.table("log_files"), site.manifest)


def error_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return three lines of context before and after each error."""
    site = Site(spark, folder)
    return logs.error_context(site.chunks, site.load_rules())


def score_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return numeric values extracted by rules, each with an anomaly score relative to its rule."""
    site = Site(spark, folder)
    readings = measurements.extract_readings(site.chunks, site.load_rules())
    return measurements.score_readings(readings)


def failed_log_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last ten lines of each failed task's log."""
    site = Site(spark, folder)
    return logs.failed_log_tails(
        site.chunks, site.manifest, site.tasks, site.load_filters()
    )


def split_shared_log(spark: SparkSession, folder: str) -> DataFrame:
    """Split shared job logs into one numbered sequence of lines per task."""
    site = Site(spark, folder)
    return logs.split_shared_logs(site.chunks, site.load_filters())


def log_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of over 30 minutes in each log, with the last output before each gap."""
    return logs.log_silences(Site(spark, folder).chunks)


def host_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each host's clock skew and flag skew of over one minute."""
    site = Site(spark, folder)
    return logs.host_clock_skew(site.chunks, site.tasks, site.load_filters())


def log_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log's anomaly score relative to its executables, along with its rarest line."""
    site = Site(spark, folder)
    return logs.log_anomaly_scores(site.chunks, site.load_filters())


def approx_noisy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find line patterns that account for roughly 1% or more of total log volume."""
    site = Site(spark, folder)
    return estimates.noisy_lines(site.chunks, site.load_filters())


def collapse_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return all messages, collapsing each run of repeats into one row with a count."""
    return scans.collapse_repeats(extract_messages(spark, folder))


def retry_log_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report resolved, persisting and new messages for each retry that produced log output."""
    site = Site(spark, folder)
    logs_with_text = site.manifest.join(
        site.chunks.select("log_id").distinct(), "log_id"
    )
    return scans.retry_log_diff(extract_messages(spark, folder), logs_with_text)


def traceback_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the stack frames of all tracebacks in the logs."""
    site = Site(spark, folder)
    return scans.traceback_frames(site.chunks, site.load_rules())


def attempt_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each attempt's scanned and posted messages into one numbered timeline."""
    return timelines.attempt_timeline(_union_scanned_and_posted(spark, folder))


def new_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Find error and warning signatures that appear in the logs but not in the message table."""
    return scans.new_signatures(
        extract_messages(spark, folder), Site(spark, folder).messages
    )


def silent_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find failed tasks with no stored, scanned or posted error."""
    site = Site(spark, folder)
    all_messages = site.messages.unionByName(_union_scanned_and_posted(spark, folder))
    return failures.silent_failures(all_messages, site.tasks)


def similar_past_failures(
    spark: SparkSession, folder: str, min_similarity: float = 0.25
) -> DataFrame:
    """Return the three most similar past failures for each failed task in the current logs."""
    site = Site(spark, folder)
    current_messages = extract_messages(spark, folder)
    return precedents.similar_past_failures(
        current_messages, site.messages, site.tasks, 3, min_similarity
    )


def _union_scanned_and_posted(spark: SparkSession, folder: str) -> DataFrame:
    posted = filter_accepted(post_messages(Site(spark, folder).posts))
    return extract_messages(spark, folder).unionByName(posted)
