"""Exact top-k maximum inner product search.

Pruning follows Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender
Systems" (2017). Candidates are scanned by descending norm, and a query terminates as soon as the
product of the norms falls below its k-th best score. Until then, the leading coordinates in the
SVD basis give a partial inner product, and Cauchy-Schwarz bounds the residual. Exact integer scores
are computed only for pairs that pass both filters.

The candidates with the largest norms give each query a score lower bound, which implies a minimum
candidate norm. Candidates are partitioned into blocks by norm, queries by that minimum norm, and
each task searches one pair of blocks. Block pairs that cannot produce a match are never shuffled.
If all vectors have the same norm, no blocks can be pruned and every block pair is searched.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    sqrt,
    when,
)

from logsieve.llm.arrays import concat_ranges
from logsieve.llm.batches import map_batches, sum_batches
from logsieve.llm.staircase import Blocks, in_cells
from logsieve.llm.vectors import to_matrix
from logsieve.plans.scratch import stored

# The partial inner product uses the leading coordinates holding this fraction of the squared norms.
_LEADING_ENERGY = 0.8
_SEED_VECTORS = 512
_TILE_QUERIES, _TILE_CANDIDATES = 256, 1024
_SCORED_COMPONENTS = 2**20
# Bounds are computed in floating point, so they get a margin well above the rounding error.
_EPSILON = 1e-9
_OVERFLOW = 2**63 - 1
_NO_SCORE = -_OVERFLOW


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_components: int = 2**21
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; rows where either is null are dropped.
    Self-matches by id are excluded, and ties go to the smaller id. Shorter vectors are zero-padded.
    Duplicate candidates are ranked separately. Queries are deduplicated, and distinct queries with
    the same id share one ranking. `block_components` limits the vector components per block.

    Vectors of any norm are supported, and the job fails only if a returned score exceeds 64 bits.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = stored(_filter_valid_vectors(queries).distinct(), "queries")
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    candidates = _with_row_ids(
        _filter_valid_vectors(candidates).withColumn("reach", sqrt(squared_norm)),
        "candidates",
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    dim = max(1, *(max_dim or 0 for _, max_dim in shapes))
    query_blocks, candidate_blocks = (
        count * dim // block_components + 1 for count, _ in shapes
    )
    # With few query blocks, split the candidates into more blocks to avoid idle cores.
    cores = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(candidate_blocks, -(-cores // query_blocks))

    basis = _Basis.of(candidates, dim)
    bounded_queries = _with_row_ids(
        _with_score_lower_bounds(queries, candidates, basis, k), "floors"
    )
    query_cells, candidate_cells = in_cells(
        Blocks.of(bounded_queries, query_blocks),
        Blocks.of(candidates, candidate_blocks),
    )

    def search_cell(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        thresholds = query_rows["floor"].to_numpy()
        top_k = _search_top_k(
            basis.prepare(query_rows), thresholds, basis.prepare(candidate_rows), k
        )
        query_ids = query_rows["vec_id"].take(top_k.queries)
        return pa.table(
            {"query_id": query_ids, "vec_id": top_k.ids, "score": top_k.scores}
        )

    cells = query_cells.groupBy("cell").cogroup(candidate_cells.groupBy("cell"))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    overflow_error = raise_error(
        format_string("A score of %d exceeds 64 bits", "query_id")
    )
    return (
        cells.applyInArrow(search_cell, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
        .withColumn(
            "score",
            when(F.abs("score") < _OVERFLOW, col("score")).otherwise(overflow_error),
        )
    )


@dataclass(frozen=True)
class _Vectors:
    """Vectors with their norms (`lengths`) and `bounding` rows for inner product upper bounds.

    Each bounding row holds the leading rotated coordinates followed by the residual norm.
    """

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    bounding: np.ndarray


@dataclass(frozen=True)
class _Basis:
    """The candidates' right singular vectors. Partial inner products use the first `leading`."""

    rotation: np.ndarray
    leading: int

    @classmethod
    def of(cls, candidates: DataFrame, dim: int) -> "_Basis":
        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            matrix = to_matrix(batch["vector"], dim).astype(np.float64)
            return (matrix.T @ matrix).ravel()

        gram = sum_batches(
            candidates.select("vector"), compute_gram_matrix, dim * dim, sized_by=[]
        )
        rotation, energies, _ = np.linalg.svd(gram.reshape(dim, dim))
        leading = (
            np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum()) + 1
        )
        return cls(rotation, int(leading))

    def prepare(self, rows: pa.Table) -> _Vectors:
        exact = to_matrix(rows["vector"].combine_chunks(), len(self.rotation))
        rotated = exact @ self.rotation
        norms = np.linalg.norm(rotated, axis=1) * (1 + _EPSILON)
        residuals = np.linalg.norm(rotated[:, self.leading :], axis=1)
        bounding = np.column_stack(
            [rotated[:, : self.leading], residuals, _EPSILON**0.5 * norms]
        )
        return _Vectors(rows["vec_id"].to_numpy(), exact, norms, bounding)


@dataclass(frozen=True)
class _Found:
    """Scored matches, each pairing a query's index within its block with a candidate id."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Found"]) -> "_Found":
        columns = [np.stack([part.queries, part.ids, part.scores]) for part in parts]
        return cls(*np.hstack([np.empty((3, 0), np.int64), *columns]))

    def best(self, k: int) -> tuple["_Found", np.ndarray]:
        """Return the top `k` matches per query and their 0-based ranks."""
        order = np.lexsort((self.ids, -self.scores, self.queries))
        ranks = concat_ranges(0, np.unique(self.queries, return_counts=True)[1])
        top_k = order[ranks < k]
        return (
            _Found(self.queries[top_k], self.ids[top_k], self.scores[top_k]),
            ranks[ranks < k],
        )


def _search_top_k(
    queries: _Vectors, thresholds: np.ndarray, candidates: _Vectors, k: int
) -> _Found:
    """Return each query's top `k` candidates among those scoring at least its threshold."""
    norm_order = np.argsort(-candidates.lengths, kind="stable")
    thresholds, results = thresholds.copy(), []
    for active in _tiles(np.arange(len(thresholds)), _TILE_QUERIES):
        top_k = _Found.joined([])
        for tile in _tiles(norm_order, _TILE_CANDIDATES):
            active = active[
                queries.lengths[active] * candidates.lengths[tile[0]]
                >= thresholds[active]
            ]
            if not len(active):
                break
            bounds = queries.bounding[active] @ candidates.bounding[tile].T
            query_idx, candidate_idx = np.nonzero(
                np.maximum(bounds, _NO_SCORE) >= thresholds[active, None]
            )
            query_idx = active[query_idx]
            candidate_idx = tile[candidate_idx]
            not_self_match = queries.ids[query_idx] != candidates.ids[candidate_idx]
            query_idx = query_idx[not_self_match]
            candidate_idx = candidate_idx[not_self_match]
            scores = _exact_scores(queries, query_idx, candidates, candidate_idx)
            mask = scores >= thresholds[query_idx]
            matches = _Found(
                query_idx[mask], candidates.ids[candidate_idx[mask]], scores[mask]
            )
            top_k, ranks = _Found.joined([top_k, matches]).best(k)
            thresholds[top_k.queries[ranks == k - 1]] = top_k.scores[ranks == k - 1]
        results.append(top_k)
    return _Found.joined(results)


def _exact_scores(
    left: _Vectors, left_rows: np.ndarray, right: _Vectors, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs, saturating at +/-`_OVERFLOW` beyond 64 bits."""
    scores = np.empty(len(left_rows), np.int64)
    for pairs in _tiles(
        np.arange(len(scores)), _SCORED_COMPONENTS // left.exact.shape[1] + 1
    ):
        lhs = left.exact[left_rows[pairs]]
        rhs = right.exact[right_rows[pairs]]
        scores[pairs] = np.einsum("ij,ij->i", lhs, rhs)
        may_overflow = (
            left.lengths[left_rows[pairs]] * right.lengths[right_rows[pairs]]
            >= _OVERFLOW
        )
        products = (
            lhs[may_overflow].astype(object) * rhs[may_overflow].astype(object)
        ).sum(axis=1)
        scores[pairs[may_overflow]] = np.clip(products, -_OVERFLOW, _OVERFLOW)
    return scores


def _with_score_lower_bounds(
    queries: DataFrame, candidates: DataFrame, basis: _Basis, k: int
) -> DataFrame:
    """Add `floor`, a lower bound on each query's k-th best score.

    Also add `reach`, the negated minimum norm a candidate needs to achieve that score.
    """
    seeds_df = candidates.orderBy(desc("reach"), "vec_id").limit(_SEED_VECTORS)
    seeds = basis.prepare(seeds_df.toArrow())

    def add_lower_bounds(batch: pa.RecordBatch) -> dict:
        vectors = basis.prepare(pa.table(batch))
        bounds = np.full(batch.num_rows, _NO_SCORE)
        top_k, ranks = _search_top_k(vectors, bounds, seeds, k).best(k)
        bounds[top_k.queries[ranks == k - 1]] = top_k.scores[ranks == k - 1]
        neg_min_norms = np.divide(
            -bounds, vectors.lengths, out=np.zeros(len(bounds)), where=bounds > 0
        )
        return {
            "vec_id": vectors.ids,
            "vector": batch["vector"],
            "floor": bounds,
            "reach": neg_min_norms,
        }

    schema = "vec_id long, vector array<long>, floor long, reach double"
    return map_batches(queries, add_lower_bounds, schema, [])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_df.dropna()


def _with_row_ids(vectors: DataFrame, scratch_label: str) -> DataFrame:
    return stored(
        vectors.withColumn("row", monotonically_increasing_id()), scratch_label
    )


def _tiles(indices: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (indices[start : start + size] for start in range(0, len(indices), size))
