"""Tests that sharding yields balanced, ordered shards with contiguous slots in one shuffle."""

import math
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from logsieve.llm import queries
from logsieve.llm.sharding import shard_by_key, shard_documents, write_shards
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    uses_python_workers,
)


def assert_contiguous_slots(sharded) -> None:
    for _, slots in sharded.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 3, 20])
def test_shard_sizes_are_within_tolerance_for_skewed_keys(spark, shards):
    df = spark.range(60_000).select((col("id") ** 3).cast("long").alias("key"))
    df = df.withColumn("size", col("key") % 7 + 1)
    sharded = shard_by_key(df, col("key"), col("size"), shards).toPandas()
    sizes = sharded.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(shards))
    assert (sizes / sizes.mean() - 1).abs().max() <= 0.001
    assert sharded.sort_values(["shard", "slot"]).key.is_monotonic_increasing
    assert_contiguous_slots(sharded)


def test_splits_only_large_duplicate_groups(spark):
    rng = random.Random(1)
    texts = (
        ["hot " * 30] * 1500
        + [generate_text(rng, 10) for _ in range(1000)] * 3
        + ["long" * 100]
    )
    sharded = shard_documents(documents(spark, make_documents(texts)), 10).toPandas()
    sizes = sharded.groupby("shard")["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= sharded["size"].max()
    assert list(sharded.groupby("text").shard.nunique().loc[lambda n: n > 1].index) == [
        texts[0]
    ]


def test_zero_tolerance_picks_boundaries_nearest_target_offsets(spark):
    df = spark.range(500).select(
        (col("id") * 977).alias("key"), (col("id") ** 2 % 89 + 1)
    )
    df = df.toDF("key", "size").withColumn("size", col("size").cast("long"))
    sharded = (
        shard_by_key(df, col("key"), col("size"), 7, 0).toPandas().sort_values("key")
    )
    offsets = [0, *sharded["size"].cumsum()]
    boundaries = [
        min(range(501), key=lambda n: abs(offsets[n] - offsets[-1] * s / 7))
        for s in range(7)
    ]
    assert list(sharded.shard) == [
        sum(boundary <= n for boundary in boundaries) - 1 for n in range(500)
    ]


def test_groups_are_not_split_when_small_or_splitting_is_disabled(spark):
    duplicate_texts = [f"text {i:04d}" for i in range(1010)] * 2
    sharded = shard_documents(
        documents(spark, make_documents(duplicate_texts)), 40
    ).toPandas()
    assert sharded.groupby("text").shard.nunique().max() == 1
    skewed_df = documents(spark, make_documents(duplicate_texts + ["hot text"] * 5000))
    sharded = shard_documents(skewed_df, 2, whole_groups=math.inf)
    sharded = sharded.withColumn("task", spark_partition_id()).toPandas()
    assert sharded.groupby("text").shard.nunique().max() == 1
    assert sharded[sharded.text == "hot text"].task.nunique() > 2
    assert_contiguous_slots(sharded)


def test_shards_and_writes_edge_case_rows_with_one_shuffle(spark, tmp_path):
    input_df = documents(spark, make_edge_case_rows())
    sharded = shard_documents(input_df, 40)
    assert get_physical_plan(sharded).count(
        "Exchange"
    ) == 1 and not uses_python_workers(sharded)
    write_shards(sharded, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    passthrough_cols = [
        name for name in input_df.columns if name not in ("size", "shard", "slot")
    ]
    assert collect_sorted_rows(written_df, *passthrough_cols) == collect_sorted_rows(
        input_df, *passthrough_cols
    )
    assert all(
        size == len((text or "").encode()) + 16
        for text, size in collect_sorted_rows(written_df, "text", "size")
    )
    assert_contiguous_slots(written_df.toPandas())


def test_handles_empty_table(spark):
    assert shard_documents(documents(spark, []), 40).count() == 0


def test_sample_corpus_produces_forty_balanced_shards(spark, corpus_folder):
    sharded = queries.document_shards(spark, corpus_folder).toPandas()
    sizes = sharded.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 40 and (sizes - sizes.mean()).abs().max() <= sharded["size"].max()
    )
    assert_contiguous_slots(sharded)
