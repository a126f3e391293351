"""Parquet tables with atomic, idempotent commits, so that jobs can be rerun safely."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, xxhash64
from pyspark.sql.types import StructType

from logsieve.plans.joins import join_salted
from logsieve.plans.keys import KeySet
from logsieve.sources.commits import Commit, Commits
from logsieve.sources.filesystem import Folder, validate_label

log = logging.getLogger(__name__)

# Number of commits of similar age that are merged into one.
_COMMITS_PER_MERGE = 16

RowSelector = Callable[[DataFrame], DataFrame]


def _select_all(rows: DataFrame) -> DataFrame:
    return rows


class Table:
    """A Parquet table stored as one subdirectory per commit.

    A commit is written to a staging directory and then renamed into place. Data files are never
    modified or deleted: a commit that replaces rows only records their `key`, and `read` filters
    them out (merge-on-read). Rows with a null key are never replaced. A commit writes only its own
    rows. Existing rows are rewritten only by `rewrite`, `compact` and `merge_recent`.

    A commit is skipped if the table already has one with the same `label`, which makes reruns and
    replayed micro-batches idempotent. Concurrent appends are allowed, but any other kind of commit
    fails if the table changed while it was being written.
    """

    _partition_columns = "commit STRING"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.commits = Commits(Folder(spark, path))
        self.path = self.commits.folder.path

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits."""
        return self._resolved(self.commits.live())

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Return the current rows whose first key column matches a value in `rows`.

        Only matching rows are shuffled. Merged commits are sorted by key, so a lookup of a few
        values skips most of their Parquet pages.
        """
        if not self.exists():
            return self.read()
        key_filter = KeySet(rows, self.key[0]).pick
        return self._current_rows(self.commits.live(), key_filter, key_filter).select(
            self.schema.names
        )

    def read_commits(self, first: int, last: int) -> DataFrame:
        """Return the rows added by an inclusive range of commits, as written, with `commit_no`."""
        in_range = (
            commit for commit in self.commits.all() if first <= commit.number <= last
        )
        rows = self._read_rows(
            self._paths([commit for commit in in_range if not commit.is_rewrite])
        )
        commit_no = substring_index("commit", "-", 1).cast("long")
        return rows.select(*self.schema.names, commit_no.alias("commit_no"))

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits.all())

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with the given label exists."""
        return self.commits.labelled(label) is not None

    def append(self, rows: DataFrame, label: str | None = None) -> int:
        """Append the rows and return the commit number."""
        return self._commit("append", rows, label).number

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert the rows, replacing all existing rows with the same keys."""
        self._commit("upsert", rows, label)

    def replace(
        self, keys: DataFrame, rows: DataFrame, label: str | None = None
    ) -> None:
        """Delete the existing rows that match `keys` and insert `rows`."""
        self._commit("replace", rows, label, keys.select(self.key).distinct())

    def rewrite(self, transform: RowSelector, label: str | None = None) -> None:
        """Overwrite the table with `transform` applied to it. The new snapshot uses no older files."""
        based_on = self.commits.last_number()
        rows = transform(self._resolved(self.commits.live()))
        self._commit("snapshot", self._clustered(rows), label, based_on=based_on)

    def compact(self) -> None:
        """Rewrite all current rows as a single commit."""
        self.rewrite(_select_all)

    def merge_recent(self) -> None:
        """Merge the latest commits once enough accumulate. Streams call this after each batch.

        Compaction is tiered: only commits that cover a similar number of batches are merged. Unchanged
        rows are therefore rewritten less and less often, and readers open O(log n) commits.
        """
        live = self.commits.live()
        recent = live[-_COMMITS_PER_MERGE:]
        spans = [commit.number - commit.since + 1 for commit in recent]
        if (
            len(recent) < _COMMITS_PER_MERGE
            or spans[0] >= _COMMITS_PER_MERGE * spans[-1]
        ):
            return
        rows = self._clustered(self._resolved(recent))
        keys = self._superseding([commit for commit in recent if commit != live[0]])
        label = f"{recent[0].since}.{uuid.uuid4().hex}"
        self._commit(
            "merge", rows, label, keys.select(self.key).distinct(), live[-1].number
        )
        self.merge_recent()

    def _write_rows(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _read_rows(self, paths: list[str]) -> DataFrame:
        """Read the given commit directories, including the `commit` partition column."""
        reader = self.spark.read.schema(
            f"{self.schema.toDDL()}, {self._partition_columns}"
        )
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Sort the rows by key. The hash lets a hot key span several files."""
        return rows.orderBy(*self.key, xxhash64(*rows.columns))

    def _paths(self, commits: list[Commit], *kinds: str) -> list[str]:
        return [
            self.commits.path_of(commit)
            for commit in commits
            if not kinds or commit.kind in kinds
        ]

    def _resolved(self, commits: list[Commit]) -> DataFrame:
        """Return the rows that result from merging the commits, without internal columns."""
        return self._current_rows(commits).select(self.schema.names)

    def _current_rows(
        self,
        commits: list[Commit],
        row_filter: RowSelector = _select_all,
        key_filter: RowSelector = _select_all,
    ) -> DataFrame:
        """Return the rows not replaced by a later commit. Both filters apply before the join."""
        replacing_commits = self._replacing(commits)
        rows = row_filter(self._read_rows(self._paths(commits)))
        if not replacing_commits:
            return rows
        return self._marked(
            rows, key_filter(self._superseding(replacing_commits))
        ).where("NOT replaced")

    def _replacing(self, commits: list[Commit]) -> list[Commit]:
        """Return the commits that may have replaced rows from earlier commits."""
        return [commit for commit in commits[1:] if commit.kind != "append"]

    def _marked(self, rows: DataFrame, replaced_keys: DataFrame) -> DataFrame:
        """Add a `replaced` flag, true where the row's key was replaced after its `commit`."""
        latest_commits = replaced_keys.groupBy(self.key).agg(
            F.max("commit").alias("valid_from")
        )
        is_replaced = (col("commit") < col("valid_from")).eqNullSafe(True)
        return join_salted(rows, latest_commits, self.key, "left").withColumn(
            "replaced", is_replaced
        )

    def _superseding(self, commits: list[Commit]) -> DataFrame:
        """Return the keys whose older rows are replaced by each `commit`."""
        key_dfs = [
            self._read_rows(self._paths(commits, "upsert")).select(*self.key, "commit")
        ]
        if commit_paths := self._paths(commits, "replace", "merge"):
            reader = self.spark.read.schema(key_dfs[0].schema)
            key_dfs.append(reader.parquet(*map(_replaced_keys_path, commit_paths)))
        return reduce(DataFrame.union, key_dfs)

    def _commit(
        self,
        kind: str,
        rows: DataFrame,
        label: str | None,
        keys: DataFrame | None = None,
        based_on: int | None = None,
    ) -> Commit:
        self._check_schema(rows)
        attempt_id = uuid.uuid4().hex
        label = attempt_id if label is None else validate_label(label)
        if existing_commit := self.commits.labelled(label):
            log.info("%s has a commit %s already", self.path, label)
            return existing_commit

        based_on = self.commits.last_number() if based_on is None else based_on
        commit = Commit(based_on + 1, kind, label)
        staging_dir = Folder(self.spark, f"{self.path}/_staged/{attempt_id}")
        self._write_rows(rows.select(self.schema.names), staging_dir.path)
        if keys is not None and based_on:
            keys.withColumn("commit", lit(commit.name)).write.parquet(
                _replaced_keys_path(staging_dir.path)
            )
        return self.commits.publish(commit, staging_dir)

    def _check_schema(self, rows: DataFrame) -> None:
        expected = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        if set(rows.dtypes) != expected:
            raise ValueError(
                f"The rows do not fit {self.path}: missing {sorted(expected - set(rows.dtypes))},"
                f" unexpected {sorted(set(rows.dtypes) - expected)}"
            )


def _replaced_keys_path(commit_path: str) -> str:
    return f"{commit_path}/_replaced/keys"
