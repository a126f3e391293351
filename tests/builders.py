"""Builders for small test inputs. All log text in the tests is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsieve import FilterRule, IgnoreRule, MatchRule, RuleSet, schemas

# Daylight saving time skips 02:00-03:00 on this date in the test session's time zone.
START_TIME = datetime(2025, 3, 30, 1, 30)

RULES = RuleSet(
    matches=(
        MatchRule("Traceback", 1),
        MatchRule("error|fatal|échec", 2),
        MatchRule("warn(?:ing)?", 3, lvl=2),
        MatchRule(r"exit code \d+", 4, only_matched=True),
        MatchRule("summary begin", 5, lvl=3, number_of_lines=3, scope="coadd"),
        MatchRule("error: disk", 6, lvl=2, number_of_lines=0, scope="calib"),
    ),
    ignores=(IgnoreRule(r"\b0 errors"), IgnoreRule("deprecated", scope="calib")),
    filters=(
        FilterRule("[dbg] ", "", 1),
        FilterRule("/scratch/", "$TMP/", 2, scope="coadd"),
    ),
)

LINES = [
    "Traceback (most recent call last):",
    '  File "/scratch/job.py", line 12, in run',
    '  File "io.py", line 7, in load\r',
    "    step()",
    "FileNotFoundError: item 3",
    "pkg.ValueError: can't use 17",
    "2025-03-30 02:15:00.25 ERROR in stage:",
    "2025/03/29 23:59:59 error: disk full:",
    "2025-02-30 10:00:00 Warning then error",
    "warning: deprecated",
    "finished with 0 errors",
    "saw EXIT CODE 3 here:",
    "SUMMARY begin",
    "er[dbg] ror after scrub \t",
    "ÉCHEC \U0001f4a5",
    "heartbeat",
    "step 4 ok",
    "",
]


def at_minute(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Builds an Arrow table from the rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_chunks_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, rows, schemas.LOG_CHUNKS)


def log(
    texts: list[str | None], log_id: str = "a", first_seq: int = 1, **columns
) -> list[dict]:
    """Builds the chunk rows of a single log, one per text."""
    defaults = {
        "task_id": 1,
        "pfw_attempt_id": 1,
        "execname": "calib",
        "ingest_time": START_TIME,
    }
    return [
        {"log_id": log_id, "chunk_seq": seq, "text": text, **defaults, **columns}
        for seq, text in enumerate(texts, first_seq)
    ]


def message(text: str | None = "error", **columns) -> dict:
    """Builds one row of the message table."""
    return {
        "task_id": 1,
        "pfw_attempt_id": 1,
        "message_time": START_TIME,
        "message_lvl": 1,
        "ops_message_pattern_id": 2,
        "message": text,
        "log_file": "",
        "log_line": 0,
        "log_id": None,
        "head_line": None,
        "complete": True,
        **columns,
    }


def make_random_chunks(seed: int, chunk_counts: dict[str, int]) -> list[dict]:
    """Generates logs with overlapping messages, nulls, gaps, duplicates, late data and idle time."""
    rng, chunks = random.Random(seed), []
    for task_id, (log_id, num_chunks) in enumerate(chunk_counts.items(), start=1):
        seq = rng.choice([-5, 0, 2**40])
        elapsed_minutes = 0
        for _ in range(num_chunks):
            seq += rng.choice([1, 1, 7, 2**33])
            elapsed_minutes += rng.choice([0, 0, 0.5, 1, 1, 5, 10, 31])
            text = "\n".join(rng.choices(LINES, k=rng.choice([1, 1, 1, 2, 5])))
            chunk = {
                "log_id": log_id,
                "chunk_seq": seq,
                "text": rng.choice(
                    [text] * 8 + [text + "\r\n\N{IDEOGRAPHIC SPACE}", None]
                ),
                "tid": rng.choice([None] * 5 + [2, 3]),
                "task_id": rng.choice([task_id] * 9 + [None]),
                "pfw_attempt_id": rng.choice([task_id % 2] * 9 + [None]),
                "execname": rng.choice(
                    ["calib", "coadd", "calib,coadd", "o'clock, coadd", None]
                ),
                "log_file": rng.choice(["a.log", "a.log", "x/runjob.out.1", None]),
                "ingest_time": at_minute(elapsed_minutes + rng.choice([0] * 12 + [45])),
            }
            chunks += [chunk] * rng.choice([1] * 9 + [3])
    rng.shuffle(chunks)
    return chunks


def collect_sorted_rows(rows: DataFrame | list[dict], *columns: str) -> list[tuple]:
    """Collects the given columns (all by default) as sorted tuples, nulls first."""
    records = rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows
    projected = [tuple(row[name] for name in columns or row) for row in records]
    return sorted(
        projected, key=lambda values: [(value is not None, value) for value in values]
    )
