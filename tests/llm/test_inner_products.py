"""Tests the pruned top-k inner product search against brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow as pa
import pytest

from logsieve.llm import inner_products, queries, statements
from logsieve.llm.inner_products import top_inner_products
from logsieve.llm.vectors import quantize
from tests.builders import frame, collect_sorted_rows
from tests.sql_results import assert_same_table

VECTORS_SCHEMA = (
    "vec_id BIGINT, vector ARRAY<BIGINT>, score STRING, row STRING, floor STRING"
)


def make_skewed_vectors(count: int) -> np.ndarray:
    """Generates vectors with widely varying norms and most variance in a few directions."""
    rng = np.random.default_rng(0)
    rotation, _ = np.linalg.qr(rng.normal(size=(12, 12)))
    unrotated = rng.normal(size=(count, 12)) * 0.6 ** np.arange(12)
    return (unrotated @ rotation * rng.lognormal(4, 1, (count, 1))).astype(np.int64)


def brute_force_top_k(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id not in (None, query_id) and vector is not None
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def table(spark, rows: list[tuple]):
    return frame(
        spark,
        [{"vec_id": vec_id, "vector": vector} for vec_id, vector in rows],
        VECTORS_SCHEMA,
    )


@pytest.mark.parametrize("block_components", [2**21, 2000])
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, block_components):
    vectors = make_skewed_vectors(1500).tolist()
    edge_cases = [[0] * 12, [], [5], [2**29] * 12, *[vectors[7]] * 600]
    candidates = [
        *enumerate(vectors + edge_cases),
        (7, vectors[7]),
        (None, vectors[0]),
        (-1, None),
    ]
    query_rows = candidates[:1500:7] + candidates[1500:1506]
    result_df = top_inner_products(
        table(spark, query_rows * 2), table(spark, candidates), 4, block_components
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        query_rows, candidates, 4
    )


def test_prunes_most_pairs_before_exact_scoring(monkeypatch):
    matrix = make_skewed_vectors(20_000)
    pair_counts = []
    rows = pa.table({"vec_id": np.arange(len(matrix)), "vector": matrix.tolist()})
    basis = inner_products._Basis(np.linalg.svd(matrix.T @ matrix)[0], leading=4)
    original_exact_scores = inner_products._exact_scores

    def spy_exact_scores(left, left_rows, right, right_rows):
        pair_counts.append(len(left_rows))
        return original_exact_scores(left, left_rows, right, right_rows)

    monkeypatch.setattr(inner_products, "_exact_scores", spy_exact_scores)
    inner_products._search_top_k(
        basis.prepare(rows[:50]), np.full(50, -(2**62)), basis.prepare(rows), 5
    )
    assert sum(pair_counts) < 0.06 * 50 * len(matrix)


def test_prunes_low_norm_candidates_before_shuffle(spark, monkeypatch):
    candidates = [*enumerate(make_skewed_vectors(3000).tolist())]
    shuffle_fractions = []
    query_rows = candidates[::10]
    original_in_cells = inner_products.in_cells

    def spy_in_cells(left, right):
        queries_df, candidates_df = original_in_cells(left, right)
        shuffle_fractions.append(queries_df.count() / (len(query_rows) * right.count))
        shuffle_fractions.append(candidates_df.count() / (len(candidates) * left.count))
        return queries_df, candidates_df

    monkeypatch.setattr(inner_products, "in_cells", spy_in_cells)
    result_df = top_inner_products(
        table(spark, query_rows), table(spark, candidates), 5, 1800
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        query_rows, candidates, 5
    )
    assert max(shuffle_fractions) < 0.25


def test_handles_few_or_no_candidates(spark):
    vectors = [(1, [1, 0]), (2, [-3, 1])]
    assert collect_sorted_rows(
        top_inner_products(table(spark, vectors), table(spark, vectors), 5)
    ) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert top_inner_products(table(spark, vectors), table(spark, []), 5).count() == 0
    assert top_inner_products(table(spark, []), table(spark, vectors), 5).count() == 0


def test_supports_large_norms_unless_returned_score_overflows(spark):
    large_value = 256 * 10**7
    vectors = [
        *enumerate(
            [
                [256, 0],
                [large_value, 0],
                [large_value - 9, 1],
                [2**40, -(2**40)],
                [-(2**62), 0],
            ]
        )
    ]
    query_rows = [vectors[0], (9, [2**31, 2**31])]
    result_df = top_inner_products(table(spark, query_rows), table(spark, vectors), 3)
    assert collect_sorted_rows(result_df) == brute_force_top_k(query_rows, vectors, 3)
    with pytest.raises(Exception, match="exceeds 64 bits"):
        top_inner_products(table(spark, vectors), table(spark, vectors), 3).collect()


def test_quantize_rounds_down_and_rejects_invalid_vectors(spark):
    def collect_quantized(embeddings: list) -> list:
        rows = frame(
            spark, [{"e": embedding} for embedding in embeddings], "e ARRAY<FLOAT>"
        ).select(quantize("e"))
        return [row[0] for row in rows.collect()]

    assert collect_quantized([[0.5, -0.001], [], [1e7]]) == [
        [128, -1],
        [],
        [256 * 10**7],
    ]
    assert (
        collect_quantized([None, [1.0, None], [math.nan], [3e38, -math.inf]])
        == [None] * 4
    )
    with pytest.raises(Exception, match="exceeds 64 bits"):
        collect_quantized([[3e38]])


def test_query_matches_reference_sql(spark, corpus_folder, corpus_sql):
    expected = corpus_sql.sql(statements.NEAREST_EMBEDDINGS).to_arrow_table()
    assert_same_table(
        queries.nearest_embeddings(spark, corpus_folder).toArrow(), expected
    )
