"""Message stores that write accepted and rejected rows to separate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from logsieve import schemas
from logsieve.operators.messages import (
    filter_accepted,
    post_messages,
    reject_reason,
    filter_rejected,
)
from logsieve.plans.joins import join_salted
from logsieve.plans.scratch import materialize
from logsieve.schemas import MESSAGE_KEY
from logsieve.sources.database import Database
from logsieve.sources.message_load import REFUSED_MESSAGES, load_messages
from logsieve.sources.table import Table
from logsieve.sources.task_index import MessageTable


class MessageStore:
    """Routes each message to exactly one of the `messages` and `rejects` tables.

    As in `Table`, `label` is an idempotency key: repeating a write with the same label is a no-op.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.messages = MessageTable(spark, f"{folder}/messages")
        self.rejects = Table(
            spark, f"{folder}/rejects", schemas.REJECTED_MESSAGES, key=["log_id"]
        )
        self.tables = (self.messages, self.rejects)

    def read_both(self) -> DataFrame:
        """Return the union of both tables. `reject_reason` is null for rows from `messages`."""
        return self.messages.read().unionByName(
            self.rejects.read(), allowMissingColumns=True
        )

    def append(self, candidates_df: DataFrame, label: str | None = None) -> int:
        """Append the messages and return the commit number."""
        return self._append(materialize(candidates_df), label)

    def append_posts(self, posts_df: DataFrame, label: str | None = None) -> int:
        """Append directly posted messages. `posts_df` must return the same rows on every read.

        Posts are only reshaped, so reading them once per table is cheaper than materializing them.
        """
        return self._append(post_messages(posts_df), label)

    def _append(self, candidates_df: DataFrame, label: str | None) -> int:
        self.rejects.append(filter_rejected(candidates_df), label)
        return self.messages.append(filter_accepted(candidates_df), label)

    def replace_logs(
        self, logs_df: DataFrame, candidates_df: DataFrame, label: str | None = None
    ) -> None:
        """Replace all stored rows for each `log_id` in `logs_df` with the given messages."""
        candidates_df = materialize(candidates_df)
        self.rejects.replace(logs_df, filter_rejected(candidates_df), label)
        self.messages.replace(logs_df, filter_accepted(candidates_df), label)

    def merge(self, candidates_df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert scanned messages, keyed by log and first line.

        Only logs with new messages are rewritten. Returns the keys of the accepted messages,
        with `origin` set to "updated" or "inserted".
        """
        candidates_df = materialize(candidates_df)
        existing_keys_df = self.messages.read().select(
            *MESSAGE_KEY, lit("updated").alias("origin")
        )
        _merge(self.rejects, filter_rejected(candidates_df), label)
        _merge(self.messages, filter_accepted(candidates_df), label)
        accepted_keys_df = filter_accepted(candidates_df).select(MESSAGE_KEY)
        changes_df = accepted_keys_df.join(
            existing_keys_df.distinct(), MESSAGE_KEY, "left"
        )
        return changes_df.fillna("inserted", "origin")


class DatabaseStore:
    """Like `MessageStore`, but stores messages in a SQL database and `rejects` under `folder`.

    The database table cannot flag a message as incomplete, so those messages are also rejected.
    Rows that the database itself rejects are stored in `refusals` with the database error.
    """

    def __init__(self, database: Database, folder: str):
        self.database = database
        self.rejects = Table(
            database.spark, f"{folder}/rejects", schemas.REJECTED_MESSAGES
        )
        self.refusals = Table(database.spark, f"{folder}/refusals", REFUSED_MESSAGES)

    def append(self, candidates_df: DataFrame, label: str | None = None) -> None:
        """Validate and append the messages without modifying existing rows."""
        reason = coalesce(reject_reason(), when(~col("complete"), "incomplete"))
        validated_df = materialize(candidates_df.withColumn("reject_reason", reason))
        self.rejects.append(validated_df.where(isnotnull("reject_reason")), label)
        self.offer(validated_df.where(isnull("reject_reason")), label)

    def append_posts(self, posts_df: DataFrame, label: str | None = None) -> None:
        """Append directly posted messages."""
        self.append(post_messages(posts_df), label)

    def offer(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Insert messages without validation, relying on database constraints to reject bad rows."""
        load_messages(self.database, messages_df, self.refusals.append, label)


def _merge(table: Table, updates_df: DataFrame, label: str | None) -> None:
    existing_df = materialize(table.read_matching(updates_df))
    unchanged_df = join_salted(
        existing_df, updates_df.select(MESSAGE_KEY), MESSAGE_KEY, "anti"
    )
    table.upsert(updates_df.unionByName(unchanged_df), label)
