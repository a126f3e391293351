"""Co-partitions two tables into bounded-size grid cells for an inequality join on `reach`.

Each row has a finite `reach`, and the join condition is `left.reach + right.reach >= 0`. Both
tables are split into equal-sized blocks by descending reach. The block pairs that can contain
matches then form a staircase in the grid, and all cells outside it are pruned.

A histogram replaces a global sort. Its buckets are logarithmic, so their number is bounded
regardless of row count, and a skewed bucket is spread over as many blocks as it fills.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    sequence,
    signum,
    xxhash64,
)

# Reach values within a bucket have a relative difference of about 1 / _RESOLUTION.
_RESOLUTION = 32


@dataclass(frozen=True)
class Blocks:
    """A table split into `count` blocks, with a histogram of its `reach` column.

    `levels`, `sizes` and `tops` hold each histogram bucket's id, row count and maximum reach.
    The table must have a unique, deterministic `row` column.
    """

    rows: DataFrame
    count: int
    levels: np.ndarray
    sizes: np.ndarray
    tops: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, count: int) -> "Blocks":
        by_bucket = df.groupBy(_log_bucket().alias("level"))
        histogram = by_bucket.agg(
            F.count("*").alias("size"), F.max("reach").alias("top")
        ).toArrow()
        columns = histogram.sort_by([("level", "descending")]).columns
        return cls(df, count, *(column.to_numpy() for column in columns))

    @property
    def block_rows(self) -> int:
        return max(1, -(-int(self.sizes.sum()) // self.count))

    def block_tops(self) -> np.ndarray:
        """Return the maximum reach of each non-empty block, in descending order."""
        block_starts = np.arange(0, self.sizes.sum(), self.block_rows)
        return self.tops[
            np.searchsorted(np.cumsum(self.sizes), block_starts, side="right")
        ]

    def sent_to(self, other: "Blocks") -> DataFrame:
        """Assign each row a `block` and replicate it per candidate `partner` block of `other`."""
        bucket_layout = pa.table(
            {
                "level": self.levels,
                "size": self.sizes,
                "before": np.cumsum(self.sizes) - self.sizes,
                "partners": np.searchsorted(
                    -other.block_tops(), self.tops, side="right"
                ),
            }
        )
        buckets = self.rows.sparkSession.createDataFrame(bucket_layout).where(
            col("partners") > 0
        )
        position = col("before") + pmod(xxhash64("row"), "size")
        return (
            self.rows.withColumn("level", _log_bucket())
            .join(broadcast(buckets), "level")
            .select(
                *self.rows.columns,
                floor(position / self.block_rows).alias("block"),
                explode(sequence(lit(0), col("partners") - 1)).alias("partner"),
            )
        )


def in_cells(left: Blocks, right: Blocks) -> tuple[DataFrame, DataFrame]:
    """Partition both tables by `cell`, so each matching pair of rows shares exactly one cell."""

    def partition_by_cell(
        df: DataFrame, left_block_col: str, right_block_col: str
    ) -> DataFrame:
        cell = (col(left_block_col) * right.count + col(right_block_col)).cast("int")
        assigned = df.withColumn("cell", cell).drop("block", "partner", "reach", "row")
        return assigned.repartitionById(left.count * right.count, "cell")

    return (
        partition_by_cell(left.sent_to(right), "block", "partner"),
        partition_by_cell(right.sent_to(left), "partner", "block"),
    )


def _log_bucket() -> Column:
    return floor(signum("reach") * log1p(F.abs("reach")) * _RESOLUTION)
