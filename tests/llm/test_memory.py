"""Operator memory use outside the executor heap stays bounded regardless of input size."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, repeat

import corpus_pipeline
from logsieve.llm import batches, language_id, tokenizing
from logsieve.plans.settings import ARROW_BATCH_BYTES_KEY, overridden

MIB = 2**20


@pytest.mark.parametrize("stage", ["language_id", "near_dedup", "packing"])
def test_arrow_batches_sent_to_python_are_size_limited(spark, monkeypatch, stage):
    original_bounded = batches.bounded

    def reject_oversized_batches(arrow_batches, *limits):
        for batch in arrow_batches:
            if batch.nbytes > 8 * MIB:
                raise MemoryError(f"{batch.nbytes} bytes came at once")
            yield from original_bounded([batch], *limits)

    for module in (batches, tokenizing):
        monkeypatch.setattr(module, "bounded", reject_oversized_batches)
    # One partition with 10 MB of distinct synthetic texts.
    text = repeat(concat(lit("longwinded"), col("id"), lit(" ")), 4000)
    input_df = spark.range(100, 280, numPartitions=1).select(
        col("id").alias("doc_id"), text.alias("text"), lit("en").alias("lang")
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, input_df, "")
    assert result_df.select("doc_id").distinct().count() == 180
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_session_arrow_batch_size_is_not_overridden(spark):
    with overridden(
        spark, {ARROW_BATCH_BYTES_KEY: "1024"}
    ), batches.limit_arrow_batch_bytes(spark):
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1024"


def test_finished_task_releases_working_memory():
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGESIZE"
        )

    retained_arrays = []

    def process_partition(arrow_batches):
        arrays = [np.ones(8000) for _ in range(2000)]
        # Retained arrays fragment the heap, so the allocator cannot trim it automatically.
        retained_arrays.extend(arrays[::100])
        yield from arrow_batches

    input_batches = [pa.record_batch({"id": [1, 2]})]
    rss_before = get_rss_bytes()
    assert (
        list(batches.with_memory_release(process_partition)(input_batches))
        == input_batches
    )
    assert get_rss_bytes() - rss_before < 32 * MIB


def test_gains_are_computed_without_python_workers(spark, plan_of):
    counts_df = spark.sql("SELECT 'en' lang, 'the' string, 0 length, 3L count")
    gains_df = language_id._compute_gains(counts_df, ("en",), [("en", 0, 3)])
    assert "ExistingRDD" not in plan_of(gains_df)
    assert gains_df.first().gains == {0: int(np.log(30) * 2**16)}
