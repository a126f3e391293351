"""Versioned storage for the rule catalog, from which running jobs load new versions."""

import re
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from logsieve.rules import Catalog, RuleSet
from logsieve.sources.filesystem import Folder
from logsieve.sources.site import CATALOG_TABLES, Site

_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"
_VERSION_FOLDER = re.compile(r"version-(\d+)-from-([\dT.]+)")


class Version(NamedTuple):
    """A catalog version whose `rules` apply to logs opened at or after `effective_from`."""

    effective_from: datetime
    rules: RuleSet


class CatalogVersions:
    """Stores each version's three rule tables in a subdirectory. Assumes a single publisher."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._loaded: dict[int, Version] = {}

    def publish(self, catalog: Catalog, effective_from: datetime) -> int:
        """Atomically publish a new catalog version and return its version number."""
        version = max(self._published(), default=0) + 1
        staging_dir = Folder(
            self.spark, f"{self._folder.path}/staged-{uuid.uuid4().hex}"
        )
        for name, df in zip(
            CATALOG_TABLES, (catalog.matches, catalog.ignores, catalog.filters)
        ):
            df.write.parquet(f"{staging_dir.path}/{name}.parquet")
        staging_dir.move_to(
            f"{self._folder.path}/version-{version}-from-{effective_from:{_TIME_FORMAT}}"
        )
        return version

    def load(self) -> dict[int, Version]:
        """Return all published versions, keyed by version number.

        Versions are cached, so each is read and has its malformed rules reported only once.
        """
        for version, match in self._published().items():
            if version not in self._loaded:
                catalog = Site(self.spark, f"{self._folder.path}/{match[0]}").catalog
                effective_from = datetime.strptime(match[2], _TIME_FORMAT)
                self._loaded[version] = Version(
                    effective_from, catalog.load(f"catalog version {version}")
                )
        if not self._loaded:
            raise ValueError(f"No catalog has been published in {self._folder.path}")
        return dict(self._loaded)

    def _published(self) -> dict[int, re.Match]:
        matches = filter(None, map(_VERSION_FOLDER.fullmatch, self._folder.names()))
        return {int(match[1]): match for match in matches}
