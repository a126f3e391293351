"""Tests the prefix-filtered join against brute-force n-gram matching at every position."""

import random

import pytest

from logsieve.llm import queries, statements
from logsieve.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    documents,
    make_documents,
    make_edge_case_rows,
    split_words,
)
from tests.sql_results import assert_same_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items: list[tuple]):
    return frame(
        spark, [{"item_id": key, "text": text} for key, text in items], BENCHMARK_SCHEMA
    )


def brute_force_contamination(row: dict, items: list[tuple], window_words: int) -> dict:
    words = split_words(row.get("text"), WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, text in items:
        item_words = split_words(text, WORD_PATTERN) if item_id is not None else []
        length = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return {
        "id": row.get("doc_id"),
        "n": len(words),
        "hit": sorted(hit_positions),
        "items": sorted(item_ids),
    }


def assert_equals_brute_force(spark) -> None:
    rng = random.Random(1)

    def make_text(num_words: int) -> str:
        words = (rng.choice(["a", "B", "c", "É", "é", "7"]) for _ in range(num_words))
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\x00"]) for word in words
        )

    items = [(n, make_text(rng.randint(3, 9))) for n in range(12)]
    items += [
        (20, "ONE"),
        (21, "42?"),
        (22, "7 7"),
        (23, None),
        (24, "..."),
        (None, "a"),
        items[0],
    ]
    items += [(25, items[1][1])]
    rows = (
        make_documents([make_text(rng.randint(0, 60)) for _ in range(150)])
        + make_edge_case_rows()
    )
    rows += rows[:20]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window_words=4
    )
    actual = []
    for row in result_df.collect():
        hit_positions = [
            pos for span in row.spans for pos in range(span.start, span.end)
        ]
        assert row.n_hit == len(hit_positions)
        assert all(
            prev.end < curr.start for prev, curr in zip(row.spans, row.spans[1:])
        )
        actual.append(
            {
                "id": row.doc_id,
                "n": row.n_words,
                "hit": hit_positions,
                "items": row.item_ids,
            }
        )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        [brute_force_contamination(row, items, 4) for row in rows]
    )


def test_handles_overlaps_short_items_and_edge_cases(spark):
    assert_equals_brute_force(spark)


def test_handles_benchmark_too_large_to_broadcast(spark, tiny_broadcasts, any_blocks):
    assert_equals_brute_force(spark)


@pytest.mark.parametrize("n_items", [1, 400])
def test_scans_corpus_twice_regardless_of_benchmark_size(
    spark, tiny_broadcasts, n_items
):
    items = [
        (n, " ".join(f"w{n}x{word}" for word in range(11))) for n in range(n_items)
    ]
    texts = [
        f"before {items[0][1]} after",
        "clean words " * 50_000 + items[-1][1],
        "clean",
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    input_df = documents(spark, make_documents(texts)).select("doc_id", "text")
    result_df = find_contamination(
        input_df.mapInArrow(count_rows, input_df.schema), benchmark(spark, items)
    )
    assert collect_sorted_rows(result_df, "doc_id", "spans", "item_ids") == [
        (0, [{"start": 1, "end": 12}], [0]),
        (1, [{"start": 100_000, "end": 100_011}], [n_items - 1]),
        (2, [], []),
    ]
    assert rows_read.value == 2 * len(texts)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    passage = "one two three four five six seven eight nine ten"
    texts = [f"So: {passage.upper()}!", passage.removesuffix(" ten"), None]
    input_df = documents(
        spark, [{"doc_id": key, "text": text} for key in (1, None) for text in texts]
    )
    clean_df = drop_contaminated(input_df, benchmark(spark, [(1, f"{passage} eleven")]))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        input_df.where("text IS NULL OR text LIKE 'one%'")
    )


def test_long_fully_contaminated_text_yields_single_span(spark):
    passage = "one two three four five six seven eight nine ten "
    input_df = documents(spark, make_documents([passage * 20_000]))
    result_df = find_contamination(input_df, benchmark(spark, [(1, passage * 2)]))
    assert collect_sorted_rows(result_df, "n_hit", "spans") == [
        (200_000, [{"start": 0, "end": 200_000}])
    ]


def test_handles_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, make_documents(["a b"])), benchmark(spark, [])
    )
    assert collect_sorted_rows(result_df.drop("text_hash")) == [(0, 2, 0, [], [])]


def test_query_matches_reference_sql(spark, corpus_folder, corpus_sql):
    expected = corpus_sql.sql(statements.BENCHMARK_OVERLAP).to_arrow_table()
    assert_same_table(
        queries.benchmark_overlap(spark, corpus_folder).toArrow(), expected
    )
