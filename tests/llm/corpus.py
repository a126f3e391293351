"""Builders for small test corpora. All texts and languages here are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import frame

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "po", "se"],
    "bb": ["sch", "ör", "ung", "ei", "ßt", "wär", "ich", "pf"],
    "cc": ["до", "ро", "жи", "ва", "ст", "ен", "ку", "ля"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key size shard slot range score words window shingle position node bucket count
    text_hash length offset ids piece sequence_id label content metadata spans pii_spans first
    salt component kept string token""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generates random sentences in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def make_documents(
    texts: list[str | None], first_id: int = 0, lang: str = "aa"
) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[dict]:
    """Builds rows with nulls in every column, blank and huge texts, duplicates and a reused ID."""
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "42 !?",
        "One",
        "É É\N{NO-BREAK SPACE}é \x00 \U0001f4a5\n",
    ]
    rows = make_documents(
        [*texts, "x" * 70_000, generate_text(rng, 30_000)], first_id=9000
    )
    duplicate_rows = make_documents([generate_text(rng, 30)], first_id=-5)
    same_id_rows = [{"doc_id": 2**40, "text": generate_text(rng, 30)} for _ in range(2)]
    return [
        *rows,
        *duplicate_rows,
        *duplicate_rows,
        *same_id_rows,
        {"text": generate_text(rng, 30)},
        {},
        {},
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Builds a documents DataFrame with extra columns to expose name collisions."""
    return frame(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def uses_python_workers(df: DataFrame) -> bool:
    """Returns whether the physical plan sends rows to Python workers."""
    return bool(re.search("Python|InArrow|InPandas", get_physical_plan(df)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
