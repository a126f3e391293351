"""MinHash estimates similarity, and star clustering finds the all-pairs connected components."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from logsieve.llm import near_duplicates, queries, statements
from logsieve.llm.minhash import ShingleSets, overlaps
from logsieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.metrics import collect_query_metrics
from tests.sql_results import assert_same_table


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_clusters(texts: list[str | None], width: int) -> list[tuple]:
    sets, labels = [shingles(text, width) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            merged = labels[a], labels[b]
            labels = [min(merged) if label in merged else label for label in labels]
    return [(n, len(sets[n]), label, n == label) for n, label in enumerate(labels)]


def make_word_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.mark.parametrize("width", [1, 2, 5])
def test_overlaps_are_exact(width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abA", k=rng.randrange(12))) for _ in range(199)] + [
        None
    ]
    intersection_sizes, union_sizes = overlaps(
        pa.array(texts[:100]), pa.array(texts[100:]), width
    )
    pairs = [
        (shingles(a, width), shingles(b, width)) for a, b in zip(texts, texts[100:])
    ]
    assert list(zip(intersection_sizes, union_sizes)) == [
        (len(a & b), len(a | b)) for a, b in pairs
    ]


@pytest.mark.parametrize("third", [1, 10, 1000])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(third):
    texts = [
        make_word_sequence(f"w{n}-", start, start + 2 * third)
        for n in range(60)
        for start in (0, third)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(512)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        1 / 3, abs=0.015
    )


def test_transitive_matches_threshold_boundaries_and_skewed_buckets(spark, any_blocks):
    rng = random.Random(1)
    chain = [make_word_sequence("c", start, start + 50) for start in range(0, 100, 4)]
    # Pairs with a Jaccard similarity of exactly 0.8, and just under it.
    boundary_texts = [
        make_word_sequence(f"e{n}-", 0, size)
        for n in range(20)
        for size in (51, 41 - n % 2)
    ]
    # These share LSH buckets but fall below the threshold. Every fourth gets one near-duplicate.
    templated_texts = [
        f"{make_word_sequence('f', 0, 60)} {make_word_sequence(f'own{n}-', 0, 9)}"
        for n in range(120)
    ]
    near_duplicate_texts = [f"{text} more" for text in templated_texts[::4]]
    short_texts = ["One", "one\n", "one two", "", " ", None, None]
    texts = (
        chain
        + boundary_texts
        + templated_texts
        + near_duplicate_texts
        + short_texts
        + [generate_text(rng, 40)] * 150
    )
    rng.shuffle(texts)
    clusters_df = find_near_duplicates(
        documents(spark, make_documents(texts)), SimilarityConfig(shingle_words=2)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts, 2)


def test_long_templated_pages_need_few_comparisons_and_repeat_none(spark, monkeypatch):
    rng, compared_pairs = random.Random(2), []
    pages = [
        f"{make_word_sequence('f', 0, 1700)} {generate_text(rng, 300)}"
        for _ in range(300)
    ]
    texts = pages + [f"{page} {generate_text(rng, 400)}" for page in pages[::30]]
    original_confirmed = near_duplicates._confirmed

    def record_comparisons(pairs, *args):
        compared_pairs.extend(collect_sorted_rows(pairs, "node", "other"))
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", record_comparisons)
    clusters_df = find_near_duplicates(
        documents(spark, make_documents(texts)), SimilarityConfig(shingle_words=2)
    )
    assert (
        collect_sorted_rows(clusters_df) == brute_force_clusters(texts, 2)
        and clusters_df.where("NOT kept").count() == 10
    )
    assert len(set(compared_pairs)) == len(compared_pairs) < 15 * len(texts)


def test_template_shingles_are_not_shuffled_for_every_page(spark, monkeypatch):
    pages = [
        (
            n,
            n,
            f"{make_word_sequence('f', 0, 850)} {make_word_sequence(f'own{n}-', 0, 151)}",
        )
        for n in range(40)
    ]
    texts_df = spark.createDataFrame(pages, "node long, component long, text string")
    original_stored = near_duplicates.stored
    shuffled_row_counts = []

    def record_shuffled_rows(df, purpose):
        shuffled_row_counts.append(collect_query_metrics(df)["rows_shuffled"])
        return original_stored(df, purpose)

    monkeypatch.setattr(near_duplicates, "stored", record_shuffled_rows)
    members_df = near_duplicates._bucket_by_rarest_shingles(
        texts_df, SimilarityConfig(shingle_words=2)
    )
    assert members_df.select("node").distinct().count() == len(pages)
    assert sum(shuffled_row_counts) < 1000 * len(pages) / 2


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rows = make_edge_case_rows()
    input_df = documents(
        spark, rows + make_documents([rows[7]["text"] + " end", "ONE"], first_id=9500)
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected_ids = [None, None, None, -5, *range(9000, 9008), 2**40]
    actual = collect_sorted_rows(deduplicated_df)
    assert [row[0] for row in actual] == expected_ids and set(actual) <= set(
        collect_sorted_rows(input_df)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, corpus_folder, corpus_sql):
    expected = corpus_sql.sql(statements.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_table(
        queries.near_duplicate_groups(spark, corpus_folder).toArrow(), expected
    )
