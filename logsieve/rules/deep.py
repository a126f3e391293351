"""Executor-side Arrow UDF for regex patterns that could overflow the JVM stack.

Java's regex engine recurses on each repetition of a group, so `error( \\w+)* failed` overflows the
stack on a long enough line and crashes the executor. Python's engines keep backtracking state on
the heap. Only such patterns use this fallback, and only on lines containing one of their keywords.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)

_MATCH_RESULTS_TYPE = pa.list_(
    pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string())]))
)


def matcher_of(pattern: str) -> re.Pattern | None:
    """Compile the pattern with the flags shared by all rules, or return None if it is invalid."""
    # Fall back to `regex`, which also supports Perl syntax such as \p{L} and (?<name>...).
    for engine in (re, regex):
        try:
            return engine.compile(pattern, engine.IGNORECASE | engine.DOTALL)
        except (engine.error, OverflowError, RecursionError):
            continue
    return None


def find_first_matches(lines: Column, patterns: Column) -> Column:
    """Return an array per line with the `start` and `text` of each pattern's first match.

    As in Spark, `start` is a 1-based offset in UTF-16 code units, or 0 if there is no match. Rows
    without patterns get an empty array, and their lines are never sent to the Python worker.
    """
    utf8_lines = transform(lines, lambda line: make_valid_utf8(line))
    request = when(
        size(patterns) > 0,
        struct(utf8_lines.alias("lines"), patterns.alias("patterns")),
    )
    return arrow_udf(_answer, "array<array<struct<start: int, text: string>>>")(request)


def _answer(questions: pa.Array) -> pa.Array:
    compile_cached = lru_cache(maxsize=None)(matcher_of)

    def search(pattern: str, line: str | None) -> tuple[int, str | None]:
        return _match_start_and_text(
            None if line is None else compile_cached(pattern).search(line)
        )

    results = [
        [
            [search(pattern, line) for pattern in request["patterns"]]
            for line in request["lines"]
        ]
        for request in questions.drop_null().to_pylist()
    ]
    non_null_mask = questions.is_valid().to_numpy(zero_copy_only=False)
    return pa.array([[], *results], _MATCH_RESULTS_TYPE).take(
        np.cumsum(non_null_mask) * non_null_mask
    )


def _match_start_and_text(match: re.Match | None) -> tuple[int, str | None]:
    if match is None:
        return 0, None
    return len(match.string[: match.start()].encode("utf-16-le")) // 2 + 1, match[0]
