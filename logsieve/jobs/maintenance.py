"""Message table maintenance: rescans after rule changes, and compaction."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, to_date

from logsieve import schemas
from logsieve.functions.times import ntz_literal
from logsieve.operators.messages import extract_messages
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet
from logsieve.sources.message_store import MessageStore

log = logging.getLogger(__name__)


def rescan_logs(chunks: DataFrame, rules: RuleSet, store: MessageStore) -> DataFrame:
    """Rescan the logs in `chunks` and replace all their stored rows in one commit.

    Returns a before/after comparison of the table with one row per log, rescanned or not.
    """
    messages_before = store.messages.read()
    logs = materialize(chunks.select("log_id").distinct())
    store.replace_logs(logs, extract_messages(chunks, rules))

    is_after = col("is_after")
    snapshots = messages_before.withColumn("is_after", lit(False)).unionByName(
        store.messages.read().withColumn("is_after", lit(True))
    )
    counts_by_key = (
        snapshots.where(isnotnull("log_id"))
        .groupBy(schemas.MESSAGE_KEY)
        .agg(
            count_if(~is_after).alias("rows_before"),
            count_if(is_after).alias("rows_after"),
            count_if(is_after & (col("message_lvl") == schemas.ERROR)).alias(
                "errors_after"
            ),
        )
    )
    counts_by_log = counts_by_key.groupBy("log_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("rows_before", "rows_after", "errors_after")
        ),
        count_if(isnotnull("head_line") & (col("rows_after") == 0)).alias(
            "heads_dropped"
        ),
    )
    rescanned = logs.withColumn("rescanned", lit(True))
    return rescanned.join(counts_by_log, "log_id", "full").fillna(False).fillna(0)


@dataclass(frozen=True)
class Compaction:
    """The compacted table and the counts of expired and duplicate rows removed."""

    messages: DataFrame
    expired: int
    repeats: int


def compact_messages(
    messages: DataFrame, path: str, notice_cutoff: datetime
) -> Compaction:
    """Write a new, compacted table at `path`, partitioned by `message_day`.

    Drops notices older than `notice_cutoff` and duplicates of scanned messages caused by insert
    retries. Identical posted messages are separate events and are not deduplicated.
    """
    cutoff = ntz_literal(notice_cutoff)
    is_expired = col("message_lvl").eqNullSafe(schemas.NOTICE) & (
        col("message_time") < cutoff
    )
    unexpired = messages.where(~is_expired)
    is_posted = isnull("log_id")
    deduplicated = (
        unexpired.where(~is_posted).distinct().unionByName(unexpired.where(is_posted))
    )
    by_day = deduplicated.withColumn("message_day", to_date("message_time"))
    by_day.hint("rebalance", "message_day").write.partitionBy("message_day").parquet(
        path
    )

    compacted = messages.sparkSession.read.schema(by_day.schema).parquet(path)
    total_count, expired_count = messages.agg(count("*"), count_if(is_expired)).first()
    result = Compaction(
        compacted,
        expired=expired_count,
        repeats=total_count - expired_count - compacted.count(),
    )
    log.info(
        "Compacted %d rows: %d expired, %d repeats",
        total_count,
        result.expired,
        result.repeats,
    )
    return result
