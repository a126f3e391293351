"""Run the library's SQL statements in DuckDB and compare query results against them."""

import hashlib
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from logsieve.queries import sql
from logsieve.sources.site import TABLES


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Create a database over a site's tables. One thread keeps recursive queries deterministic."""
    conn = duckdb.connect(config={"threads": 1})
    conn.execute("SET enable_progress_bar = false")
    for table in TABLES:
        path = Path(folder, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(files)).create_view(table)
    return conn


class SqlResults:
    """SQL statement results for one site. Shared steps are materialized once and reused."""

    def __init__(self, folder: str):
        self._folder = folder
        self._database = connect(folder)

    def table(self, name: str) -> pd.DataFrame:
        """Return one of the site's input tables as a pandas DataFrame."""
        return self._database.table(name).to_arrow_table().to_pandas()

    def __getitem__(self, name: str) -> pa.Table:
        try:
            return self._compute(name)
        except duckdb.Error:
            # Some errors invalidate the database. Reconnect so that other statements can still run.
            self._database = connect(self._folder)
            raise

    def _compute(self, name: str) -> pa.Table:
        step_tables = {}
        for step, query in sql.steps(name).items():
            inputs = [step_tables[source] for source in sql.sources(query)]
            step_tables[step] = (
                "step_" + hashlib.sha256(repr((query, inputs)).encode()).hexdigest()
            )
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {step_tables[step]} AS {query}"
            )
            self._database.execute(
                f"CREATE OR REPLACE VIEW {step} AS FROM {step_tables[step]}"
            )
        return self._database.table(name).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding floats to 9 places."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus rows, such as {extra[:2]}; {len(missing)} missing: {missing[:2]}"


def _row_counts(table: pa.Table) -> Counter:
    columns = (
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))
