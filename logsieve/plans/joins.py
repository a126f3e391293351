"""Join helpers for nullable or skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from logsieve.plans.settings import (
    get_broadcast_bytes,
    min_block_rows,
    get_shuffle_partitions,
)

_HOT_KEYS_PER_PARTITION = 4
_SAMPLES_PER_HOT_KEY = 32
_BYTES_PER_FIELD = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    aliases = {key: f"other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size is within `spark.logsieve.broadcastBytes`.

    A larger table is returned unchanged and uses a shuffle join. Measuring costs one extra scan.
    """
    return broadcast(lookup) if _is_broadcastable(lookup) else lookup


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough, otherwise fall back to `join_salted`."""
    return make_lookup_joiner(lookup, keys, how)(rows)


def make_lookup_joiner(
    lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `join_lookup` function, measuring the size of `lookup` only once."""
    if _is_broadcastable(lookup):
        return lambda rows: rows.join(broadcast(lookup), list(keys), how)
    return lambda rows: join_salted(rows, lookup, keys, how)


def _is_broadcastable(lookup: DataFrame) -> bool:
    row_text = concat_ws("", *(col(name).cast("string") for name in lookup.columns))
    row_bytes = octet_length(row_text) + _BYTES_PER_FIELD * (len(lookup.columns) + 1)
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_bytes(
        lookup.sparkSession
    )


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to skewed data on its own grouping keys.

    AQE splits skewed join partitions only if both sides come directly from a shuffle. Otherwise
    the join would reuse the aggregate's partitioning and process each hot key in a single task.
    """
    return lookup.hint("rebalance")


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `rows` across partitions.

    The matching `lookup` rows are replicated for every salt value. Unlike AQE, this detects skew by
    row count rather than compressed size, at the cost of sampling `rows` first. The join keys must
    have the same types on both sides.
    """
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(prepare_for_skew_join(lookup), list(keys), how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        tagged = df.join(broadcast(hot_keys), xxhash64(*keys) == col("hot_key"), "left")
        return tagged.withColumn("salts", coalesce("salts", lit(1))).drop("hot_key")

    # The partition ID spreads out duplicate rows, and hashing keeps salts stable on task retries.
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), "salts")
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    salted = with_salt_count(rows).withColumn("salt", salt).drop("salts")
    replicated = with_salt_count(lookup).withColumn("salt", all_salts).drop("salts")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count (`salts`) of keys with more rows than a block, or None.

    Four keys per partition are enough: any less frequent key fills under a quarter of a partition.
    """
    spark = rows.sparkSession
    partitions = get_shuffle_partitions(spark)
    block_rows = min_block_rows(spark)
    samples_per_block = min(_SAMPLES_PER_HOT_KEY, block_rows)
    hashes = rows.select(xxhash64(*keys).alias("hot_key"))
    salt_count = least(ceil(col("count") / samples_per_block), lit(partitions))
    hot_keys = (
        hashes.sample(samples_per_block / block_rows, seed=1)
        .groupBy("hot_key")
        .count()
        .where(col("count") > samples_per_block)
        .orderBy(desc("count"))
        .limit(_HOT_KEYS_PER_PARTITION * partitions)
        .select("hot_key", salt_count.cast("int").alias("salts"))
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None
