"""Repairs rejected messages from site records where possible and moves them to the message table.

The move updates two tables and cannot be atomic, so it is first recorded in a write-ahead journal,
and both writes are labelled with that entry. A replay completes the last entry before creating a
new one, so no rows are lost or duplicated, even if more rejects arrived after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from logsieve import schemas
from logsieve.functions.text import truncate_message
from logsieve.operators.messages import filter_accepted
from logsieve.plans.joins import join_salted
from logsieve.sources.message_store import MessageStore
from logsieve.sources.table import Table


def replay_rejects(store: MessageStore, tasks: DataFrame) -> int:
    """Move repairable rejects to the message table and return how many were found.

    A missing attempt ID is backfilled from `tasks`, and oversized messages are truncated. A
    missing task ID is never inferred. Rejects that would still fail the message table's validation
    are left unchanged.
    """
    reject_schema = store.rejects.schema.simpleString()
    journal = Table(
        tasks.sparkSession,
        f"{store.folder}/replays",
        f"{schemas.MESSAGES}, refused {reject_schema}",
    )
    if journal.exists():
        _apply_journal_entry(store, journal, journal.commits.last_number())
    repaired = filter_accepted(_repair_rejects(store.rejects.read(), tasks))
    return (
        0
        if repaired.isEmpty()
        else _apply_journal_entry(store, journal, journal.append(repaired))
    )


def _repair_rejects(rejects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Apply repairs to each reject, keeping the original row in the `refused` struct."""
    attempts = tasks.select("task_id", col("pfw_attempt_id").alias("known_attempt"))
    with_original = rejects.withColumn("refused", struct("*"))
    repairs = {
        "pfw_attempt_id": coalesce("pfw_attempt_id", "known_attempt"),
        "message": truncate_message(col("message")),
    }
    repaired = join_salted(with_original, attempts, ["task_id"], "left").withColumns(
        repairs
    )
    return repaired.select(*schemas.MESSAGE_COLUMNS, "refused")


def _apply_journal_entry(store: MessageStore, journal: Table, commit: int) -> int:
    repaired = journal.read_commits(commit, commit)
    label = f"replay-{commit}"
    store.messages.append(repaired.select(schemas.MESSAGE_COLUMNS), label)
    # Identical rows are separate messages, so remove only as many copies as were moved.
    store.rejects.rewrite(
        lambda rejects: rejects.exceptAll(repaired.select("refused.*")), label
    )
    return repaired.count()
