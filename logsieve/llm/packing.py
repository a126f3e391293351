"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths. Pieces are placed longest first, each into the best-fitting sequence with
enough capacity in all three dimensions (Panigrahy et al., "Heuristics for Vector Bin Packing").

Pieces are hash-partitioned into pools of bounded size, which are packed in parallel. Each pool has
the corpus's length distribution, so the overhead is at most about one sequence per pool.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from logsieve.llm.batches import limit_arrow_batch_bytes
from logsieve.plans.scratch import stored


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits, and the heuristic for choosing among the sequences that fit a piece.

    `documents` and `attention` default to the maximum possible for `tokens`, in which case they
    only affect scoring. Ties go to the sequence that was opened first. The `norm` rule minimizes
    the weighted norm of the residual capacity, which packs tightest. `dot` maximizes the weighted
    dot product of the residual capacity and the piece's demand, which balances the three
    dimensions. `weights` apply to tokens, documents and attention, each normalized by its limit.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"Unknown rule {self.rule!r}")
        if self.limits.min() < 1:
            raise ValueError("Every capacity must be positive")

    @property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        documents = self.tokens if self.documents is None else self.documents
        return np.array([self.tokens, documents, attention])


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), pool_pieces: int = 8192
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and its contiguous `offset` in that sequence.

    Only `length` is read, and null counts as 0. Other columns, such as the token ids, are passed
    through. A piece that exceeds a capacity by itself gets its own sequence. Pieces of equal length
    are placed in row order, and empty input gives empty output.
    """
    payload = pieces.drop("sequence_id", "offset")
    numbered = payload.select(
        struct("*").alias("piece"),
        coalesce(col("length").cast("long"), lit(0)).alias("length"),
        monotonically_increasing_id().alias("row"),
    )
    # Materialize so that row ids stay stable across task retries.
    with limit_arrow_batch_bytes(pieces.sparkSession):
        numbered = stored(numbered, "pieces")
    is_full = col("length") >= capacity.tokens
    full_pieces = numbered.where(is_full).select("piece", "row", lit(0).cast("long"))
    partial_pieces = numbered.where(~is_full)
    num_pools = max(1, -(-partial_pieces.count() // pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        row_ids = pool["row"].to_numpy()
        lengths = pool["length"].to_numpy()
        order = np.lexsort((row_ids, -lengths))
        first_pieces, offsets = best_fit(lengths[order], capacity)
        # Restore the results to the pool's row order to avoid copying its token ids.
        inverse = np.argsort(order)
        assignments = {
            "sequence_id": row_ids[order][first_pieces][inverse],
            "offset": offsets[inverse],
        }
        return pa.table({"piece": pool["piece"], **assignments})

    schema = (
        StructType([numbered.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pooled = partial_pieces.withColumn(
        "pool", pmod(xxhash64("row"), lit(num_pools)).cast("int")
    )
    packed = (
        pooled.repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed.union(full_pieces).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids`, and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order. For each, return the index of its bin's first piece, and its offset."""
    limits = capacity.limits
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    residual = np.empty((3, len(lengths)), np.int64)
    first_piece_by_bin: list[int] = []
    first_pieces, offsets = np.empty((2, len(lengths)), np.int64)
    for i, demand in enumerate(demands):
        bins = np.flatnonzero(residual[0, : len(first_piece_by_bin)] >= demand[0])
        bins = bins[(residual[1, bins] >= demand[1]) & (residual[2, bins] >= demand[2])]
        if not len(bins):
            best_bin = len(first_piece_by_bin)
            first_piece_by_bin.append(i)
            residual[:, best_bin] = limits
        elif capacity.rule == "norm":
            best_bin = bins[
                np.argmin(weights @ (residual[:, bins] - demand[:, None]) ** 2.0)
            ]
        else:
            best_bin = bins[np.argmax((weights * demand) @ residual[:, bins])]
        first_pieces[i], offsets[i] = (
            first_piece_by_bin[best_bin],
            limits[0] - residual[0, best_bin],
        )
        residual[:, best_bin] -= demand
    return first_pieces, offsets
