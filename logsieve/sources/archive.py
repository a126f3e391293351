"""Sharded archive of cleaned log text."""

import re
import uuid
from collections import defaultdict
from copy import copy
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    replace,
    split,
    substr,
    substring_index,
    when,
)

from logsieve.plans.blocks import Blocks
from logsieve.plans.joins import join_salted, prepare_for_skew_join
from logsieve.plans.scratch import materialize
from logsieve.plans.settings import min_block_rows, get_shuffle_partitions
from logsieve.sources.commits import Commit
from logsieve.sources.filesystem import Folder
from logsieve.sources.table import Table

_LINES_SCHEMA = "name STRING, line_no BIGINT, line STRING, log_id STRING"

# Characters that must be escaped in a name, the first field of a tab-separated record.
_ESCAPES = {
    "%": "%25",
    "\t": "%09",
    "\n": "%0A",
    "\N{ZERO WIDTH NO-BREAK SPACE}": "%EF%BB%BF",
}

# Commit subdirectory holding newer versions of some of its shards.
_REWRITE_DIR_PATTERN = r"_rewrite\.\d+"
# Marker added to a commit once no live file contains any of the data it overwrote.
_RECLAIMED = "_reclaimed"

# Captures the commit, shard count and shard ID from a file path.
_SHARD_PATH_PATTERN = (
    rf"/commit=([^/]+)/(?:{_REWRITE_DIR_PATTERN}/)?shards=(\d+)/shard=(\d+)/[^/]+$"
)


class ArchiveStats(NamedTuple):
    """Size statistics for the files in `commits`, including overwritten data.

    `held` contains the `lines`, `chars` and `bytes` counts per `commit`, `shard` and `name`.
    """

    commits: list[Commit]
    held: DataFrame


class Archive(Table):
    """UTF-8 text files of tab-separated records: a log's `name`, a `line_no` and the `line`.

    One file per log would cause a small-files problem, so each commit's logs are hash-partitioned
    by name into shard directories, sorted by name and line number. The shard count can vary by
    commit, and `read_log` prunes each commit to the shard containing the requested name.

    Line numbers for a name start at 1 and are consecutive within a commit. `append` adds lines
    after existing ones, regardless of their starting number. `replace` overwrites the given names.
    When several logs share a name, a line may include a `log_id` identifying the source of that
    line and subsequent ones. The ID is stored after the line number, separated by a space.
    """

    def __init__(self, spark: SparkSession, path: str, blocks: Blocks | None = None):
        super().__init__(spark, path, _LINES_SCHEMA, key=["name"])
        self._blocks = blocks

    def for_lines_in(self, blocks: Blocks) -> "Archive":
        """Return a view of this archive for writing lines already partitioned into blocks by name.

        Such input has one partition per shard, so it is written without a shuffle.
        """
        archive = copy(self)
        archive._blocks = blocks
        return archive

    def read(self) -> DataFrame:
        """Read all lines, numbered from 1 within each name."""
        return self.read_with_logs().drop("log_id")

    def read_with_logs(self) -> DataFrame:
        """Read all lines like `read`, including `log_id` for lines written with one."""
        return self._resolved(self.commits.live())

    def read_log(self, *names: str) -> DataFrame:
        """Read the lines archived under one name or a small number of names."""
        shard_filter = lit(False)
        for name in map(lit, names):
            shard_filter |= col("shard") == _compute_shard_id(name, col("shards"))
        lines_df = self._resolved(
            self.commits.live(), shard_filter & col("name").isin(*names)
        )
        return lines_df.drop("log_id")

    def export_log(self, name: str, output_dir: str) -> None:
        """Export a log as plain text to a new directory. Concatenate the files in name order."""
        self.read_log(name).orderBy("line_no").select("line").write.text(
            output_dir, lineSep="\n"
        )

    def tally(self) -> ArchiveStats:
        """Compute size statistics in a single pass, for reuse by `sizes` and `reclaim`."""
        return self._tally(self.commits.live())

    def sizes(self, tally: ArchiveStats | None = None) -> DataFrame:
        """Return the `lines` and `chars` counts per `name`, excluding line feeds.

        Passing an up-to-date `tally` avoids scanning the text.
        """
        if tally:
            stats_df = self._current_rows(tally.commits, lambda _: tally.held)
            return (
                stats_df.groupBy("name")
                .sum("lines", "chars")
                .toDF("name", "lines", "chars")
            )
        return (
            self._current_rows(self.commits.live())
            .groupBy("name")
            .agg(count("*").alias("lines"), F.sum(length("line")).alias("chars"))
        )

    def remove(self, names_df: DataFrame) -> None:
        """Logically delete all lines for each `name`. Use `reclaim` to free the space."""
        self.replace(names_df, self.spark.read.schema(_LINES_SCHEMA).parquet())

    def reclaim(
        self, min_share: float = 0.0, tally: ArchiveStats | None = None
    ) -> list[str]:
        """Compact shards by rewriting them without overwritten or deleted data. See `superseded`.

        A shard is rewritten only if its fraction of stale bytes exceeds `min_share`. Rewrites are
        atomic per commit and do not change read results, so this is safe to interrupt at any point.
        Passing an earlier `tally` avoids a scan, provided it covers all relevant commits.
        """
        commits = self.commits.live()
        if replace_commits := self._replacing(commits):
            older_commits = [c for c in commits if c < replace_commits[-1]]
            if not (tally and set(older_commits) <= set(tally.commits)):
                tally = self._tally(older_commits)
            lines_df = self._read_rows(self._paths(older_commits))
            shard_key = ["commit", "shards", "shard"]
            stats_df = tally.held.where(
                col("commit").isin([c.name for c in older_commits])
            )
            stats_df = materialize(
                self._marked(stats_df, self._superseding(replace_commits))
            )
            stale_ratio = F.sum(when(col("replaced"), col("bytes"))) / F.sum("bytes")
            stale_shards_df = (
                stats_df.groupBy(shard_key)
                .agg((stale_ratio > min_share).alias("worth"))
                .where("worth")
            )
            # Safe to collect: one ID per input directory, which Spark already lists on the driver.
            shards_to_compact = (
                stale_shards_df.groupBy("commit", "shards")
                .agg(collect_list("shard"))
                .collect()
            )
            for commit, num_shards, shard_ids in shards_to_compact:
                in_commit = col("commit") == commit
                stale_names_df = stats_df.where(in_commit & col("replaced")).select(
                    "name"
                )
                shard_lines_df = lines_df.where(
                    in_commit & col("shard").isin(shard_ids)
                )
                live_df = join_salted(shard_lines_df, stale_names_df, ["name"], "anti")
                self._copy_shards(commit, num_shards, shard_ids, live_df)
            for commit in replace_commits if not min_share else ():
                self.commits.folder.claim(f"commit={commit.name}/{_RECLAIMED}")
        return self.superseded()

    def superseded(self) -> list[str]:
        """Return the obsolete data directories that new readers no longer open.

        The owner can delete them once all in-flight reads have finished.
        """
        live_commits = set(self.commits.live())
        obsolete_paths = []
        for commit in self.commits.all():
            for *older, latest in self._copies(self.commits.path_of(commit)).values():
                obsolete_paths += older if commit in live_commits else [*older, latest]
        return obsolete_paths

    def _commit(self, kind: str, rows: DataFrame, *args, **kwargs) -> Commit:
        if "log_id" not in rows.columns:
            rows = rows.withColumn("log_id", lit(None).cast("string"))
        return super()._commit(kind, rows, *args, **kwargs)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return rows

    def _replacing(self, commits: list[Commit]) -> list[Commit]:
        exists, replace_commits = self.commits.folder.has, super()._replacing(commits)
        return [
            commit
            for commit in replace_commits
            if not exists(f"commit={commit.name}/{_RECLAIMED}")
        ]

    def _resolved(
        self, commits: list[Commit], predicate: Column | str = "true"
    ) -> DataFrame:
        lines_df = self._current_rows(commits, lambda rows: rows.where(predicate))
        return (
            _renumber_lines_across_commits(lines_df) if len(commits) > 1 else lines_df
        ).select(self.schema.names)

    def _tally(self, commits: list[Commit]) -> ArchiveStats:
        """Compute size statistics, aggregating by directory first to avoid per-row path parsing."""
        path_suffix = substring_index("_metadata.file_path", "/commit=", -1)
        stats_df = (
            self._read_rows(self._paths(commits))
            .select(
                substring_index(path_suffix, "/part-", 1).alias("folder"),
                "name",
                "line",
            )
            .groupBy("folder", "name")
            .agg(
                count("*").alias("lines"),
                F.sum(length("line")).alias("chars"),
                F.sum(octet_length("line") + 1).alias("bytes"),
            )
        )
        partition_cols = {
            "commit": substring_index("folder", "/", 1),
            "shards": regexp_extract("folder", r"/shards=(\d+)", 1).cast("int"),
            "shard": regexp_extract("folder", r"/shard=(\d+)", 1).cast("int"),
        }
        return ArchiveStats(
            commits, materialize(stats_df.withColumns(partition_cols).drop("folder"))
        )

    def _copy_shards(
        self, commit: str, num_shards: int, shard_ids: list[int], lines_df: DataFrame
    ) -> None:
        """Write new versions of the given shards. Shards with no lines get an empty directory."""
        staging_dir = self.commits.folder.below(f"_staged/{uuid.uuid4().hex}")
        _write_shards(
            _repartition_by_shard(lines_df, num_shards), staging_dir.path, num_shards
        )
        for shard_id in shard_ids:
            staging_dir.below(f"shards={num_shards}/shard={shard_id}").create()
        path = f"{self.path}/commit={commit}"
        staging_dir.move_to(f"{path}/_rewrite.{len(self._rewrites(path)) + 1:06d}")

    def _rewrites(self, commit_path: str) -> list[str]:
        names = Folder(self.spark, commit_path).names()
        return [
            f"{commit_path}/{name}"
            for name in names
            if re.fullmatch(_REWRITE_DIR_PATTERN, name)
        ]

    def _copies(self, commit_path: str) -> dict[str, list[str]]:
        """Map each shard in a commit to its version directories, oldest first."""
        versions = defaultdict(list)
        for path in [commit_path, *self._rewrites(commit_path)]:
            folder = Folder(self.spark, path)
            for layout in (
                name for name in folder.names() if name.startswith("shards=")
            ):
                for shard in folder.below(layout).names():
                    if shard.startswith("shard="):
                        versions[shard].append(f"{path}/{layout}/{shard}")
        return versions

    def _folders_to_read(self, commit_path: str) -> list[str]:
        if not self._rewrites(commit_path):
            return [commit_path]
        return [versions[-1] for versions in self._copies(commit_path).values()]

    def _write_rows(self, rows: DataFrame, path: str) -> None:
        if self._blocks:
            _write_shards(rows, path, self._blocks.partitions)
        else:
            num_shards = get_shuffle_partitions(self.spark)
            _write_shards(_repartition_by_shard(rows, num_shards), path, num_shards)

    def _read_rows(self, paths: list[str]) -> DataFrame:
        folders = [folder for path in paths for folder in self._folders_to_read(path)]
        raw_df = self.spark.read.text(folders, lineSep="\n", recursiveFileLookup=True)
        path = col("_metadata.file_path")
        commit, num_shards, shard_id = (
            regexp_extract(path, _SHARD_PATH_PATTERN, group) for group in (1, 2, 3)
        )
        fields = split("value", "\t", 3)
        line_no = substring_index(fields[1], " ", 1)
        log_id = _unescape_name(substr(fields[1], length(line_no) + 2))
        return raw_df.select(
            _unescape_name(substring_index("value", "\t", 1)).alias("name"),
            line_no.cast("long").alias("line_no"),
            fields[2].alias("line"),
            when(fields[1].contains(" "), log_id).alias("log_id"),
            commit.alias("commit"),
            num_shards.cast("int").alias("shards"),
            shard_id.cast("int").alias("shard"),
        )


def _repartition_by_shard(lines_df: DataFrame, num_shards: int) -> DataFrame:
    """Repartition to one partition per shard, splitting long logs across several to limit skew."""
    block_index = floor(col("line_no") / min_block_rows(lines_df.sparkSession))
    partition_id = pmod(
        _compute_shard_id(col("name"), lit(num_shards)) + block_index, num_shards
    )
    return lines_df.repartitionById(num_shards, partition_id.cast("int"))


def _write_shards(lines_df: DataFrame, path: str, num_shards: int) -> None:
    line_no_field = concat_ws(" ", "line_no", _escape_name(col("log_id")))
    (
        lines_df.withColumn("shard", _compute_shard_id(col("name"), lit(num_shards)))
        .sortWithinPartitions("shard", "name", "line_no")
        .select(
            "shard", concat_ws("\t", _escape_name(col("name")), line_no_field, "line")
        )
        .write.partitionBy("shard")
        .text(f"{path}/shards={num_shards}", lineSep="\n")
    )


def _escape_name(name: Column) -> Column:
    for char, escaped in _ESCAPES.items():
        name = replace(name, lit(char), lit(escaped))
    return name


def _unescape_name(name: Column) -> Column:
    for char, escaped in reversed(_ESCAPES.items()):
        name = replace(name, lit(escaped), lit(char))
    return name


def _compute_shard_id(name: Column, num_shards: Column) -> Column:
    return pmod(F.hash(name), num_shards)


def _renumber_lines_across_commits(lines_df: DataFrame) -> DataFrame:
    """Offset each name's line numbers so they are consecutive across commits."""
    ranges_df = lines_df.groupBy("name", "commit").agg(
        F.min("line_no").alias("first"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("name").orderBy("commit"))
    offset = cumulative_lines - col("lines") + 1 - col("first")
    offsets_df = ranges_df.select("name", "commit", offset.alias("shift")).where(
        col("shift") != 0
    )
    joined_df = lines_df.join(
        prepare_for_skew_join(offsets_df), ["name", "commit"], "left"
    )
    return joined_df.withColumn("line_no", col("line_no") + coalesce("shift", lit(0)))
