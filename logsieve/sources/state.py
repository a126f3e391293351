"""Per-log state for long-running jobs, stored as Parquet partitioned by time slot and bucket.

    <folder>/version=17/slot=<expiry time slot>/bucket=<key hash>/part-....parquet

Each update writes a delta version containing only the changed rows, and a key's current row is the
one with the highest version. A batch reads only the buckets for its keys and filters out all other
keys before any shuffle. Expiring rows are found by partition pruning on the slot.

Every 16th version also compacts the previous 15, every 256th the previous 255, and so on. The
versions to read can therefore be derived from the base-16 digits of the latest version number.
"""

import uuid
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct
from pyspark.sql.types import StructType

from logsieve.functions.times import slot_of, time_slot, ntz_literal
from logsieve.plans.keys import KeySet, bucket_id, choose_num_buckets
from logsieve.plans.settings import min_block_rows
from logsieve.sources.filesystem import Folder, validate_label

SLOT_DURATION = timedelta(minutes=10)

_RADIX = 16
_DAWN, _NEVER = -(2**31), 2**31 - 1


class KeyedState:
    """A state store that holds the latest row per `key`. Supports one writer at a time.

    `expires` is a row's expiry time, or null for no expiry. A row is evicted once the job advances
    the state's clock past its expiry slot. A key's newer rows must not expire before its older ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str = "log_id",
        expires: Column | None = None,
    ):
        self.spark = spark
        self.key = key
        self.expires = expires
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._folder = Folder(spark, path)
        self._known = max(self._stored_versions(), default=0)
        self._opened: dict[int, DataFrame] = {}

    @property
    def version(self) -> int:
        """The latest version number, which equals the number of committed updates."""
        while self._folder.has(f"version={self._known + 1}"):
            self._known += 1
        return self._known

    def has_update(self, label: str) -> bool:
        """Return whether an update with this label has been committed."""
        attempted_versions = self._folder.below(
            f"_labels/for-{validate_label(label)}"
        ).names()
        return any(
            self._folder.has(f"version={version}/_label.{label}")
            for version in attempted_versions
        )

    def read(self) -> DataFrame:
        """Return a snapshot of all current rows, unaffected by later updates."""
        return self._latest(self._rows()).select(self._columns)

    def of(self, rows: DataFrame) -> DataFrame:
        """Look up the current state for the keys in `rows`."""
        if not self.version:
            return self._rows().select(self._columns)
        keys = KeySet(rows, self.key)
        return self._latest(keys.pick(self._rows().where(keys.in_buckets))).select(
            self._columns
        )

    def expiring(self, before: datetime) -> DataFrame:
        """Return the current rows that expire before the given time, pruning partitions by slot."""
        is_expiring = self.expires < ntz_literal(before)
        candidates_df = self._rows().where(
            col("slot") <= slot_of(before, SLOT_DURATION)
        )
        return self.of(candidates_df.where(is_expiring)).where(is_expiring)

    def update(
        self, rows: DataFrame, label: str, clock: datetime | None = None
    ) -> None:
        """Atomically upsert `rows` (one per key), unless `label` has already been committed.

        `clock` optionally advances the eviction watermark. `rows` is evaluated twice, so it should
        be cheap to compute.
        """
        if self.has_update(label):
            return
        version = self.version + 1
        watermark_slot = max(
            self._clock(), _DAWN if clock is None else slot_of(clock, SLOT_DURATION)
        )
        expiry_slot = (
            lit(_NEVER)
            if self.expires is None
            else time_slot(self.expires, SLOT_DURATION)
        )
        expiry_slot = greatest(
            coalesce(expiry_slot, lit(_NEVER)), lit(watermark_slot)
        ).cast("int")
        rows = rows.select(
            *self._columns, expiry_slot.alias("slot"), lit(version).alias("version")
        )
        if versions_to_compact := sorted(
            set(_get_version_chain(version - 1)) - set(_get_version_chain(version))
        ):
            rows = self._latest(
                rows.union(
                    self._read(versions_to_compact, watermark_slot).drop("bucket")
                )
            )

        num_buckets = choose_num_buckets(rows.count(), min_block_rows(self.spark))
        staging_dir = self._folder.below(f"_staged/{uuid.uuid4().hex}")
        (
            rows.select(
                *self._columns, "slot", bucket_id(self.key, num_buckets).alias("bucket")
            )
            .repartition("slot", "bucket")
            .sortWithinPartitions("slot", "bucket", self.key)
            .write.parquet(staging_dir.path, partitionBy=["slot", "bucket"])
        )
        staging_dir.claim(f"_label.{label}")
        staging_dir.claim(f"_clock/{watermark_slot}")
        self._folder.claim(f"_labels/for-{label}/{version}")
        staging_dir.move_to(f"{self._folder.path}/version={version}")

    def superseded(self) -> list[str]:
        """Return the version directories that new readers do not need and the owner may delete."""
        obsolete_versions = set(self._stored_versions()) - set(
            _get_version_chain(self.version)
        )
        return [
            f"{self._folder.path}/version={version}"
            for version in sorted(obsolete_versions)
        ]

    def _stored_versions(self) -> list[int]:
        name_parts = (name.partition("=") for name in self._folder.names())
        return [int(value) for prefix, _, value in name_parts if prefix == "version"]

    def _clock(self) -> int:
        """Return the eviction watermark: the earliest slot that has not expired."""
        markers = self._folder.below(f"version={self.version}/_clock").names()
        return max(map(int, markers), default=_DAWN)

    def _rows(self) -> DataFrame:
        versions = _get_version_chain(self.version)
        self._opened = {
            version: df for version, df in self._opened.items() if version in versions
        }
        return self._read(versions or [0], self._clock())

    def _read(self, versions: list[int], min_slot: int) -> DataFrame:
        """Read the versions from `min_slot` onward. Each is immutable, so its listing is cached."""
        for version in set(versions) - set(self._opened):
            reader = self.spark.read.schema(f"{self._schema}, slot INT, bucket INT")
            df = reader.parquet(
                *[f"{self._folder.path}/version={version}"] * bool(version)
            )
            version_col = lit(version).alias("version")
            self._opened[version] = df.select(
                *self._columns, "slot", version_col, "bucket"
            )
        df = reduce(DataFrame.union, (self._opened[version] for version in versions))
        return df.where(col("slot") >= min_slot)

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*rows.columns), "version").alias("row")
        return rows.groupBy(self.key).agg(latest_row).select("row.*")


def _get_version_chain(version: int) -> list[int]:
    """Return the versions needed to reconstruct the state as of `version`, newest first.

    The chain counts each base-16 digit down to zero, starting with the least significant.
    """
    versions, step = [], 1
    while version:
        while version % (step * _RADIX) == 0:
            step *= _RADIX
        versions.append(version)
        version -= step
    return versions
