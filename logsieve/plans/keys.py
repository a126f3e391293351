"""Look up rows by key in a large table without a full scan or shuffle.

A table can be written in parts, each with a bucket count suited to its size. A part with `n`
buckets, where `n` is a power of two, uses the bucket IDs in [n, 2n). A single list of IDs therefore
selects a key's bucket in every part, and Spark's partition pruning skips the rest.
"""

from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    conv,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from logsieve.plans.joins import join_salted
from logsieve.plans.scratch import materialize

_BUCKET_COUNTS = [2**power for power in range(17)]

# Maximum number of keys to push down to the file scan as a filter. Larger key sets use a join.
_MAX_PUSHED_KEYS = 10_000

# Maximum rows (two longs each) in a larger key set's bitmap, so it is always safe to broadcast.
_BITMAP_WORDS = 2**20


def choose_num_buckets(rows: int, rows_per_bucket: int) -> int:
    """Return the number of buckets for one part of a table."""
    return next(
        (n for n in _BUCKET_COUNTS if n * rows_per_bucket >= rows), _BUCKET_COUNTS[-1]
    )


def bucket_id(key: str, buckets: int) -> Column:
    """Return a row's bucket ID in a table part with the given number of `buckets`."""
    return (buckets + pmod(xxhash64(key), lit(buckets))).cast("int")


class KeySet:
    """The distinct non-null values of a string or long column."""

    def __init__(self, rows: DataFrame, name: str):
        self._name = name
        self._values = rows.select(name).dropna().distinct()
        self._finest = bucket_id(name, _BUCKET_COUNTS[-1]).alias("finest")
        self._listed = (
            self._values.select(name, self._finest)
            .limit(_MAX_PUSHED_KEYS + 1)
            .toArrow()
        )
        if len(self._listed) > _MAX_PUSHED_KEYS:
            self._listed, self._values = None, materialize(self._values)

    @cached_property
    def in_buckets(self) -> Column:
        """A predicate that is true if any of these keys hashes to the row's `bucket`.

        The buckets are encoded as a single bitmap literal. With many keys, an IN list takes seconds
        to plan, and that cost is repeated for every table part and every action on it.
        """
        table = self._listed
        if table is None:
            table = self._values.select(self._finest).distinct().toArrow()
        finest_buckets = table["finest"].unique().to_numpy()
        mask = np.zeros(2 * _BUCKET_COUNTS[-1], bool)
        for num_buckets in _BUCKET_COUNTS:
            mask[num_buckets + finest_buckets % num_buckets] = True
        bitmap = lit(np.packbits(mask, bitorder="little").tobytes())
        bucket = col("bucket")
        byte = conv(F.hex(substring(bitmap, shiftright(bucket, 3) + 1, 1)), 16, 10)
        return getbit(byte.cast("int"), bucket % 8) == 1

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set.

        For large key sets, rows are prefiltered with a bitmap of key hashes, so only matching rows
        and a few false positives reach the join.
        """
        if self._listed is not None:
            return rows.where(
                _isin(self._name, set(self._listed[self._name].to_pylist()))
            )
        bit_index = pmod(xxhash64(lit("bitmap"), self._name), lit(64 * _BITMAP_WORDS))
        word = shiftright(bit_index, 6)
        bit = call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        bitmap = (
            self._values.groupBy(word)
            .agg(bit_or(bit))
            .toDF("bitmap_word", "bitmap_bits")
        )
        is_set = (word == col("bitmap_word")) & (
            bit.bitwiseAND(col("bitmap_bits")) != 0
        )
        candidates = rows.join(broadcast(bitmap), is_set, "semi")
        return join_salted(candidates, self._values, [self._name], "semi").select(
            rows.columns
        )


def _isin(column: str, values: set[str] | set[int]) -> Column:
    """Build an `isin` predicate as a single SQL string to avoid one JVM call per value."""
    literals = (
        f"STRING(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
        for value in sorted(values)
    )
    return expr(f"`{column}` IN ({', '.join(literals)})") if values else lit(False)
