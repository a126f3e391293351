"""Independent DuckDB SQL reference implementations, used to verify query results.

Each file contains one SELECT over the site's tables and can reference another file's result by file
name. A directive such as `-- chunks: file_chunks` in the top-level file overrides a step with
another file wherever it is referenced. The SQL is written for readability and would not scale.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def names() -> frozenset[str]:
    """Return the names of all SQL statements in this package."""
    file_names = (file.name for file in files(__name__).iterdir())
    return frozenset(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def sources(sql: str) -> list[str]:
    """Return the names of the statements that a SELECT directly depends on."""
    return sorted(names().intersection(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)))


def steps(name: str) -> dict[str, str]:
    """Return the named SELECT and its transitive dependencies in topological order."""
    ordered_steps = {}
    overrides = dict(
        re.findall(r"^-- (\w+): (\w+)$", _read_sql_file(name), re.MULTILINE)
    )

    def visit(step: str) -> None:
        sql = _read_sql_file(overrides.get(step, step))
        for dependency in sources(sql):
            if dependency not in ordered_steps:
                visit(dependency)
        ordered_steps[step] = sql

    visit(name)
    return ordered_steps


def load_statement(name: str) -> str:
    """Build a single statement for the named SELECT, with each step as a materialized CTE."""
    ctes = (f"{step} AS MATERIALIZED (\n{sql})" for step, sql in steps(name).items())
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
