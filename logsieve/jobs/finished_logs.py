"""Reads and scans logs delivered as complete files."""

from pyspark.sql import DataFrame

from logsieve.jobs.reporting import report_unlisted
from logsieve.operators.messages import extract_messages
from logsieve.operators.options import lines_to_chunks, get_log_tags
from logsieve.rules import RuleSet
from logsieve.sources.log_folder import list_logs, read_log_files
from logsieve.sources.message_store import MessageStore


def read_logs(folder: str, manifest: DataFrame, output: str) -> DataFrame:
    """Read all files in the folder as numbered lines, with tags from the manifest.

    Files missing from the manifest get null tags and are recorded in `unlisted` under `output`.
    """
    files = list_logs(manifest.sparkSession, folder)
    report_unlisted(files.join(manifest, "log_id", "anti"), output)
    return read_log_files(files.join(get_log_tags(manifest), "log_id", "left"), folder)


def scan_log_folder(
    folder: str, manifest: DataFrame, rules: RuleSet, output: str
) -> MessageStore:
    """Scan all files in the folder and write the `messages` and `rejects` tables under `output`.

    Each line is one chunk. A log's messages replace those from earlier scans, so reruns are
    idempotent. Files missing from the manifest are skipped and recorded in `unlisted`.
    """
    spark = manifest.sparkSession
    store = MessageStore(spark, output)
    files = list_logs(spark, folder)
    report_unlisted(files.join(manifest, "log_id", "anti"), output)
    lines = read_log_files(files.join(manifest, "log_id", "semi"), folder)
    store.replace_logs(files, extract_messages(lines_to_chunks(lines, manifest), rules))
    return store
