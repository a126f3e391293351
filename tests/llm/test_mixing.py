"""Source mixing meets exact word targets, in disjoint blocks distributed like a uniform shuffle."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, sequence

from logsieve.llm import queries
from logsieve.llm.draws import (
    hypergeometric,
    multivariate_hypergeometric,
    permute_index,
)
from logsieve.llm.mixing import MixConfig, cyclic_weights, mix_sources, write_mix
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_workers,
    split_words,
)


def make_weights_df(spark, weights: dict):
    rows = [{"source": source, "weight": weight} for source, weight in weights.items()]
    return frame(spark, rows, "source STRING, weight DOUBLE")


def redistribute_excess(
    sizes: dict, weights: dict, volume: float, max_repeats: int
) -> dict:
    """Compute per-source targets by iteratively redistributing the excess from capped sources."""
    capped_targets = {}
    while True:
        active_weights = {
            source: weights.get(source) or 0
            for source in sizes
            if source not in capped_targets
        }
        remaining = volume * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining * w / (sum(active_weights.values()) or 1)
            for source, w in active_weights.items()
        }
        over_cap = [
            source
            for source in active_weights
            if targets[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return {**targets, **capped_targets}
        capped_targets |= {source: max_repeats * sizes[source] for source in over_cap}


def source_sizes(rows: list[dict]) -> dict:
    sizes = Counter()
    for row in rows:
        sizes[row.get("source")] += len(split_words(row.get("text")))
    return dict(sizes)


def long(value: int):
    return lit(value).cast("long")


def test_samples_follow_hypergeometric_distribution(spark):
    counts = [5, 0, 3, 2]
    sample_size = 4
    trials = 20_000
    population = lit(counts).cast("array<long>")
    samples_df = spark.range(trials).select(
        multivariate_hypergeometric(population, long(sample_size), col("id"))
    )
    observed = Counter(tuple(row[0]) for row in samples_df.collect())
    probabilities = {
        outcome: math.prod(map(math.comb, counts, outcome))
        / math.comb(sum(counts), sample_size)
        for outcome in observed
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    assert all(
        abs(observed[x] - trials * p) < 4 * math.sqrt(trials * p)
        for x, p in probabilities.items()
    )


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    draw = hypergeometric(
        long(10**10), long(10**5), long(5 * 10**9), col("id")
    ).alias("draw")
    mean, stddev = (
        spark.range(400).select(draw).agg(avg("draw"), F.stddev("draw")).first()
    )
    assert mean == pytest.approx(50_000, abs=30) and stddev == pytest.approx(
        158, rel=0.15
    )


def test_permute_index_is_bijective_for_any_size(spark):
    indices_df = spark.range(1, 60).withColumn(
        "index", explode(sequence(lit(0), col("id") - 1))
    )
    permuted = collect_sorted_rows(
        indices_df.select("id", "index", permute_index(col("index"), col("id"), lit(1)))
    )
    assert sorted((size, new_index) for size, _, new_index in permuted) == [
        row[:2] for row in permuted
    ]
    assert sum(index == new_index for _, index, new_index in permuted) < 2 * 60


def test_mix_with_edge_case_rows_meets_exact_quotas_in_disjoint_blocks(
    spark, any_blocks, tmp_path
):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["small", "", "é", None, "unweighted", "negative"]
    rows = make_edge_case_rows() + [
        {
            "doc_id": n,
            "text": generate_text(rng, rng.randrange(90)),
            "source": rng.choice(sources),
        }
        for n in range(300)
    ]
    weights = {
        "hot": 1,
        "small": 9,
        "": 0.1,
        "é": 0.2,
        None: 0.3,
        "web": 1,
        "negative": -1,
    }
    config = MixConfig(volume=1.2, max_repeats=3, block_words=50, shards=5)
    mix = mix_sources(documents(spark, rows), make_weights_df(spark, weights), config)
    targets = redistribute_excess(
        source_sizes(rows), {**weights, "negative": 0}, 1.2, 3
    )
    assert dict(mix.sources.select("source", "target").collect()) == pytest.approx(
        targets
    )
    assert not uses_python_workers(mix.pieces)

    pieces = mix.pieces.collect()
    words_per_source = Counter()
    word_usage = Counter()
    block_sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == block_sizes[piece.shard, piece.position] and piece.epoch < 3
        )
        block_sizes[piece.shard, piece.position] += piece.length
        words_per_source[piece.source] += piece.length
        word_usage.update(
            (piece.row, piece.epoch, piece.start + n) for n in range(piece.length)
        )
    assert words_per_source == +Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert max(word_usage.values()) == 1 and max(block_sizes.values()) == 50
    blocks_per_shard = Counter(shard for shard, _ in block_sizes)
    assert set(block_sizes) == {
        (shard, n) for shard in range(5) for n in range(blocks_per_shard[shard])
    }
    assert max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1
    assert mix.usage().count() == len(rows)

    write_mix(mix.with_text(documents(spark, rows)), f"{tmp_path}/mix")
    written_pieces = spark.read.parquet(f"{tmp_path}/mix").collect()
    words_by_doc = {
        row.get("doc_id"): split_words(row["text"]) for row in rows if row.get("text")
    }
    assert len(written_pieces) == len(pieces)
    for piece in (piece for piece in written_pieces if piece.doc_id != 2**40):
        assert (
            split_words(piece.text)
            == words_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_shards_match_uniform_shuffle_statistics_and_are_deterministic(spark):
    rows = [
        {"doc_id": n, "text": "word " * 100, "source": str(n % 8)} for n in range(64)
    ]
    corpus_df = documents(spark, rows)
    weights_df = cyclic_weights(corpus_df, [1])
    config = MixConfig(block_words=1, shards=40)
    pieces_df = mix_sources(corpus_df, weights_df, config).pieces.drop("row")
    sorted_pieces = pieces_df.toPandas().sort_values(["shard", "position"])
    variance = sorted_pieces.groupby(["shard", "source"]).size().var()
    assert variance == pytest.approx(160 * (1 / 8) * (7 / 8) * (39 / 40), rel=0.25)
    assert (
        sorted_pieces.source == sorted_pieces.source.shift()
    ).mean() == pytest.approx(1 / 8, abs=0.02)
    rerun_mix = mix_sources(
        documents(spark, rows[::-1]).repartition(3), weights_df, config
    )
    assert collect_sorted_rows(rerun_mix.pieces.drop("row")) == collect_sorted_rows(
        pieces_df
    )


@pytest.mark.parametrize("rows", [[], [{"doc_id": 1, "text": " "}]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    corpus_df = documents(spark, rows)
    usage_df = mix_sources(corpus_df, cyclic_weights(corpus_df, [1])).usage()
    assert collect_sorted_rows(usage_df) == [(1, 0, 0, 0.0, 0)] * len(rows)


def test_query_meets_redistributed_targets(spark, corpus_folder, corpus_sql):
    rows = corpus_sql.table("documents").to_arrow_table().to_pylist()
    sizes = source_sizes(rows)
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = redistribute_excess(sizes, weights, 1.5, 2)
    words_per_source = Counter()
    usage_by_doc = {
        row.doc_id: row for row in queries.mixed_sources(spark, corpus_folder).collect()
    }
    assert len(usage_by_doc) == len(rows)
    for row in rows:
        usage, source = usage_by_doc[row["doc_id"]], row["source"]
        assert (usage.size, usage.source_size) == (
            len(split_words(row["text"])),
            sizes[source],
        )
        assert (
            usage.target == pytest.approx(targets[source])
            and usage.taken <= 2 * usage.size
        )
        words_per_source[source] += usage.taken
    assert words_per_source == pytest.approx(targets, abs=0.5)
