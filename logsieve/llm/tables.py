"""DataFrame helpers for top-k selection, bounded sampling, document removal and label cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    floor,
    isnotnull,
    lit,
    log2,
    pmod,
    xxhash64,
)

from logsieve.plans.joins import broadcast_if_small
from logsieve.plans.scratch import stored

_BUCKETS_PER_DOUBLING = 16
_SAMPLING_HASH_RANGE = 2**62


def top_k_by_weight(
    df: DataFrame, weight: Column | str, limit: int, key: str
) -> DataFrame:
    """Return the top `limit` rows by positive `weight`, breaking ties by ascending `key`.

    A histogram locates the cutoff, so only the rows in the boundary bucket need sorting.
    """
    bucket = floor(log2(weight) * _BUCKETS_PER_DOUBLING)
    remaining = limit
    for bucket_id, count in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        if count > remaining:
            boundary = (
                df.where(bucket == bucket_id)
                .orderBy(desc(weight), key)
                .limit(remaining)
            )
            return df.where(bucket > bucket_id).union(boundary)
        remaining -= count
    return df


def bounded_sample(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Sample about `limit` rows, never more, by hashing `keys`. Return all rows if they fit."""
    total = df.count()
    if total <= limit:
        return df
    key_hash = pmod(xxhash64(lit("sample"), *keys), lit(_SAMPLING_HASH_RANGE))
    return (
        df.where(key_hash < _SAMPLING_HASH_RANGE * limit // total)
        .orderBy(key_hash)
        .limit(limit)
    )


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `documents` against `keys`, preserving all document columns.

    The join key is `doc_id` plus `text_hash` (`xxhash64` of the text), so ids may be null or
    duplicated. No text is shuffled as long as the keys are small enough to broadcast.
    """
    excluded = broadcast_if_small(
        stored(keys.select("doc_id", "text_hash").distinct(), "removed")
    )
    join_condition = [
        documents["doc_id"].eqNullSafe(excluded["doc_id"]),
        xxhash64(documents["text"]) == excluded["text_hash"],
    ]
    return documents.join(excluded, join_condition, "left_anti")


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping invalid values and conflicting labels."""
    valid = labels.where(isnotnull("doc_id") & col(label_col).isin(0, 1))
    averaged = valid.groupBy("doc_id").agg(avg(label_col).alias("label"))
    return averaged.where(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )
