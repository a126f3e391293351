"""A streaming scan that hot-reloads new catalog versions without a restart.

Each log is pinned to the version in effect when it was opened, so a message never starts under one
rule set and ends under another.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by, when

from logsieve import schemas
from logsieve.functions.times import ntz_literal
from logsieve.jobs.resumable import ManifestReader, ResumableScan
from logsieve.plans.joins import join_salted
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet
from logsieve.sources.catalog_versions import CatalogVersions
from logsieve.sources.state import KeyedState
from logsieve.sources.table import Table
from logsieve.streaming.job import StreamJob, for_each_batch

_VERSIONED_MESSAGES_SCHEMA = schemas.MESSAGES + ", rule_version INT"
_LOG_VERSIONS_SCHEMA = "log_id STRING, rule_version INT"


def extract_with_rule_updates(
    chunks: DataFrame,
    versions: CatalogVersions,
    read_manifest: ManifestReader,
    output_path: str,
) -> StreamJob:
    """Extracts messages like `extract_live`, adding a `rule_version` column.

    Each micro-batch checks for new versions, which must be published before the logs that need them
    arrive. A log missing from the manifest uses its first chunk's ingest time as its open time.
    A log opened before any version took effect uses the first version.
    """
    spark = chunks.sparkSession
    message_table = Table(
        spark, f"{output_path}/messages", _VERSIONED_MESSAGES_SCHEMA, key=["log_id"]
    )
    version_state = KeyedState(
        spark, f"{output_path}/log_versions", _LOG_VERSIONS_SCHEMA
    )
    scan = ResumableScan(spark, output_path, RuleSet(), message_table.append)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        published = versions.load()
        effective_times = {
            version_id: version.effective_from
            for version_id, version in published.items()
        }
        # The steps before the scan only need one row per log, not the full batch.
        first_chunks = materialize(_get_first_chunks(batch_df))
        new_assignments = _assign_versions_to_new_logs(
            first_chunks,
            version_state.of(first_chunks),
            read_manifest(),
            effective_times,
        )
        version_state.update(materialize(new_assignments), label)
        log_versions = materialize(version_state.of(first_chunks))
        # Include only the versions this batch needs in the query plan.
        active_versions = sorted(
            version_id
            for (version_id,) in log_versions.select("rule_version")
            .distinct()
            .collect()
        )
        rules = RuleSet().with_configs(
            {version_id: published[version_id].rules for version_id in active_versions}
        )

        def write_messages(messages_df: DataFrame, label: str) -> None:
            message_table.append(
                join_salted(messages_df, log_versions, ["log_id"]), label
            )

        options = log_versions.withColumns(
            {"config_id": col("rule_version"), "usedb": lit(True)}
        )
        scan.using(rules, write_messages).receive(
            batch_df, label, options, first_chunks
        )

    return StreamJob(
        for_each_batch(chunks, output_path, process_batch, [message_table]),
        message_table.read,
    )


def _get_first_chunks(chunks: DataFrame) -> DataFrame:
    """Returns each log's lowest `chunk_seq`, with that chunk's ingest time as `received`."""
    return chunks.groupBy("log_id").agg(
        min_by("ingest_time", "chunk_seq").alias("received"),
        F.min("chunk_seq").alias("chunk_seq"),
    )


def _assign_versions_to_new_logs(
    first_chunks: DataFrame,
    known_logs: DataFrame,
    manifest: DataFrame,
    effective_times: dict[int, datetime],
) -> DataFrame:
    new_logs = first_chunks.join(known_logs, "log_id", "anti").join(
        manifest, "log_id", "left"
    )
    opened_at = coalesce("opened_at", "received")
    eligible_versions = (
        when(opened_at >= ntz_literal(start), version_id)
        for version_id, start in effective_times.items()
    )
    return new_logs.select(
        "log_id",
        greatest(lit(min(effective_times)), *eligible_versions).alias("rule_version"),
    )
