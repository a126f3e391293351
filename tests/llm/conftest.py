from pathlib import Path

import duckdb
import pytest

from logsieve.plans.settings import BROADCAST_BYTES_KEY, overridden


@pytest.fixture(scope="session")
def corpus_folder(sample_sites) -> str:
    """The path to a sample corpus of 1,000 documents."""
    return str(sample_sites / "sf0.01")


@pytest.fixture
def corpus_sql(corpus_folder):
    """A DuckDB connection with the sample corpus tables registered as views."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in ("documents", "embeddings", "benchmark", "labels"):
            connection.read_parquet(
                str(Path(corpus_folder, f"{table}.parquet"))
            ).create_view(table)
        yield connection


@pytest.fixture
def tiny_broadcasts(spark):
    """Lowers the broadcast threshold so dozens of rows exceed it, as millions do in production."""
    with overridden(spark, {BROADCAST_BYTES_KEY: "4000"}):
        yield
