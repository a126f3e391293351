"""Tests that comparing only against moved centroids matches a full search in every iteration."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from logsieve.llm import queries, statements, vector_codes
from logsieve.llm.vector_codes import compress_vectors, nearest, reassign
from tests.builders import frame, collect_sorted_rows
from tests.sql_results import assert_same_table

VECTORS_SCHEMA = (
    "vec_id BIGINT, vector ARRAY<BIGINT>, row STRING, codes STRING, error STRING"
)


def brute_force_lloyd(
    rows: list[tuple], parts: int, entries: int, rounds: int
) -> tuple[list, list]:
    """Run Lloyd's algorithm and return the codebooks and each vector's ID, code and error."""
    rows = sorted(
        (vec_id is None, vec_id, vector)
        for vec_id, vector in rows
        if vector is not None
    )
    subvector_dim = math.ceil(max(len(vector) for *_, vector in rows) / parts)
    padded = [
        vector + [0] * (parts * subvector_dim - len(vector)) for *_, vector in rows
    ]
    codebooks, all_assignments = [], []
    for start in range(0, parts * subvector_dim, subvector_dim):
        points = [vector[start : start + subvector_dim] for vector in padded]
        codebook = points[:entries]
        for remaining in reversed(range(rounds + 1)):
            assignments = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(point, centroid)), n)
                    for n, centroid in enumerate(codebook)
                )
                for point in points
            ]
            for cluster_id in {n for _, n in assignments if remaining}:
                members = [
                    point
                    for point, (_, n) in zip(points, assignments)
                    if n == cluster_id
                ]
                codebook[cluster_id] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codebooks.append(codebook)
        all_assignments.append(assignments)
    errors = [
        sum(distance for distance, _ in assignments)
        for assignments in zip(*all_assignments)
    ]
    return codebooks, [
        {
            "vec_id": row[1],
            "code": bytes(n for _, n in assignments),
            "error": error if error < 2**63 else None,
        }
        for row, assignments, error in zip(rows, zip(*all_assignments), errors)
    ]


def table(spark, rows: list[tuple]):
    records = [
        {"vec_id": vec_id, "vector": vector, "row": "kept"} for vec_id, vector in rows
    ]
    return frame(spark, records, VECTORS_SCHEMA)


def small_int_arrays(*shape: int):
    return arrays(np.int64, shape, elements=st.integers(-2, 2))


@given(
    small_int_arrays(30, 2),
    small_int_arrays(6, 2),
    small_int_arrays(6, 2),
    arrays(bool, 6),
)
def test_reassign_matches_full_search_with_ties(
    points, old_centroids, new_positions, moved
):
    new_centroids = np.where(moved[:, None], new_positions, old_centroids)
    distances = ((points[:, None] - new_centroids) ** 2).sum(axis=2)
    codes, min_distances = reassign(
        points, new_centroids, moved, *nearest(points, old_centroids)
    )
    assert (codes == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_points_with_unchanged_centroid_are_compared_only_with_moved_centroids(
    monkeypatch,
):
    points = np.arange(1000).reshape(-1, 1)
    comparison_counts = []
    old_centroids = points[::10]
    new_centroids = old_centroids + (old_centroids == 500)
    moved = (old_centroids == 500).ravel()

    def nearest_spy(query_points, entries):
        comparison_counts.append(len(query_points) * len(entries))
        return nearest(query_points, entries)

    monkeypatch.setattr(vector_codes, "nearest", nearest_spy)
    reassign(points, new_centroids, moved, *nearest(points, old_centroids))
    assert comparison_counts == [10 * 100, 990 * 1]


def test_codes_match_brute_force_lloyd_with_ties_and_edge_cases(spark):
    rng = random.Random(0)
    vectors = [[rng.randint(-4, 4) for _ in range(8)] for _ in range(400)]
    edge_case_rows = [
        (-2, vectors[0]),
        (-1, None),
        (None, [1] * 8),
        (7, vectors[7]),
        (900, []),
        (901, [-3]),
    ]
    large_value_rows = [
        (902, [2**28 + 1] * 8),
        (903, [2**62] * 8),
        (904, [2**62, 2**61] * 4),
    ]
    rows = [*enumerate(vectors), *edge_case_rows, *large_value_rows]
    codebooks, encoded_df = compress_vectors(
        table(spark, rows), parts=3, entries=9, rounds=3
    )
    expected_codebooks, expected_rows = brute_force_lloyd(
        rows, parts=3, entries=9, rounds=3
    )
    assert codebooks.entries.tolist() == expected_codebooks
    assert collect_sorted_rows(
        encoded_df, "vec_id", "code", "error"
    ) == collect_sorted_rows(expected_rows)
    assert encoded_df.columns == ["vec_id", "row", "codes", "code", "error"]
    assert collect_sorted_rows(
        codebooks.encode(table(spark, rows))
    ) == collect_sorted_rows(encoded_df)


def test_encoding_is_lossless_with_fewer_vectors_than_centroids(spark):
    rows = [(i, [i, -i, 5, i**2]) for i in range(200)]
    codebooks, encoded_df = compress_vectors(table(spark, rows), parts=2)
    decoded_df = encoded_df.select("vec_id", codebooks.decode("code"), "error")
    assert collect_sorted_rows(decoded_df) == [(*row, 0) for row in rows]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    codebooks, encoded_df = compress_vectors(table(spark, [(1, None)]))
    assert codebooks.entries.size == encoded_df.count() == 0
    with pytest.raises(ValueError, match="entries"):
        compress_vectors(table(spark, []), entries=257)


def test_query_matches_sql_with_null_labels_and_invalid_vectors(
    spark, corpus_sql, tmp_path
):
    corrupted_embeddings = corpus_sql.sql("""SELECT vec_id, nullif(label, 3) AS label,
                  CASE vec_id % 40 WHEN 1 THEN NULL WHEN 2 THEN embedding[2:] || ['nan'::FLOAT]
                       WHEN 3 THEN embedding[2:] || [NULL] ELSE embedding END AS embedding
           FROM embeddings""")
    corrupted_embeddings.write_parquet(f"{tmp_path}/embeddings.parquet")
    corpus_sql.read_parquet(f"{tmp_path}/embeddings.parquet").create_view("embeddings")
    expected = corpus_sql.sql(statements.EMBEDDING_CODES).to_arrow_table()
    assert_same_table(queries.embedding_codes(spark, str(tmp_path)).toArrow(), expected)
