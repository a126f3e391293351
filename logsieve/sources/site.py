"""Input tables for a processing site, stored as Parquet under a single directory."""

from pyspark.sql import DataFrame, SparkSession

from logsieve import schemas
from logsieve.rules import Catalog, RuleSet, load_filters, with_inline_configs

TABLES = {
    "log_chunks": schemas.LOG_CHUNKS,
    "log_files": schemas.LOG_FILES,
    "log_manifest": schemas.LOG_MANIFEST,
    "ops_message_pattern": schemas.MATCH_RULES,
    "ops_message_ignore": schemas.IGNORE_RULES,
    "ops_message_filter": schemas.FILTER_RULES,
    "inline_configs": schemas.INLINE_CONFIGS,
    "posted_messages": schemas.POSTED_MESSAGES,
    "task_message": schemas.MESSAGES,
    "task_ids": schemas.TASK_IDS,
    "task_runs": schemas.TASK_RUNS,
}

CATALOG_TABLES = ("ops_message_pattern", "ops_message_ignore", "ops_message_filter")


class Site:
    """Reads `<folder>/<table>.parquet` (a file or a directory) with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def chunks(self) -> DataFrame:
        return self.table("log_chunks")

    @property
    def manifest(self) -> DataFrame:
        return self.table("log_manifest")

    @property
    def posts(self) -> DataFrame:
        return self.table("posted_messages")

    @property
    def messages(self) -> DataFrame:
        return self.table("task_message")

    @property
    def tasks(self) -> DataFrame:
        return self.table("task_runs")

    @property
    def catalog(self) -> Catalog:
        return Catalog(*map(self.table, CATALOG_TABLES))

    def load_rules(self) -> RuleSet:
        """Load a snapshot of the catalog's enabled rules."""
        return self.catalog.load()

    def load_filters(self) -> RuleSet:
        """Load a snapshot of only the catalog's enabled filter (text replacement) rules."""
        return load_filters(self.table("ops_message_filter"))

    def with_configs(self, rules: RuleSet, allow_override: bool = True) -> RuleSet:
        """Return a snapshot with each log's caller-supplied inline rules prepended to `rules`."""
        return with_inline_configs(rules, self.table("inline_configs"), allow_override)
