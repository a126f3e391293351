"""Compresses vectors to one byte per subvector ("part") using product quantization.

Each subspace has a codebook of centroids ("entries"), trained with Lloyd's algorithm in exact
integer arithmetic. Each subvector's assignment and distance carry over between iterations. As in
Kaukoranta, Fränti and Nevalainen, "A Fast Exact GLA Based on Code Vector Activity Detection"
(2000), a subvector whose centroid did not move can only be reassigned to one that did, so it is
compared with those alone. Other subvectors are compared with all centroids. The result is
identical to a full search in every iteration.

Vectors are never shuffled. Each iteration shuffles only per-partition sums for the centroids.
"""

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    col,
    conv,
    flatten,
    floor,
    from_json,
    isnotnull,
    lit,
    lpad,
    posexplode,
    size,
    struct,
    substring,
    transform,
    try_add,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from logsieve.llm.arrays import rows_as_lists
from logsieve.llm.batches import map_batches
from logsieve.llm.vectors import to_matrix
from logsieve.plans.scratch import temporary_folder, stored, stored_in

_MAX_CODEBOOK_SIZE = 256
# Sentinel for any distance that overflows int64.
_MAX_DISTANCE = 2**63 - 1


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids for each subspace, indexed as `entries[part, centroid, dimension]`."""

    entries: np.ndarray

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Encode new vectors into `code` and `error` columns, as `compress_vectors` does."""
        return _encode_assignments(self._assigned(_prepare_vectors(vectors), None))

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code, including any padding."""
        codebooks = from_json(
            lit(str(self.entries.tolist())), "array<array<array<long>>>"
        )

        def lookup_centroid(codebook: Column, part: Column) -> Column:
            return codebook[
                conv(F.hex(substring(code, part + 1, 1)), 16, 10).cast("int")
            ]

        return flatten(transform(codebooks, lookup_centroid))

    def _assigned(self, rows: DataFrame, before: "Codebooks | None") -> DataFrame:
        """Assign each subvector to its nearest centroid and record the distance.

        If `before` is given, incrementally update the assignments made with those codebooks.
        """
        entries = self.entries
        parts, _, part_dim = entries.shape
        moved = None if before is None else (entries != before.entries).any(axis=2)

        def assign_batch(batch: pa.RecordBatch) -> dict:
            points = to_matrix(batch["vector"], parts * part_dim).reshape(
                -1, parts, part_dim
            )
            if moved is None:
                results = [
                    nearest(points[:, part], entries[part]) for part in range(parts)
                ]
            else:
                codes, distances = (
                    to_matrix(batch[name], parts) for name in ("codes", "distances")
                )
                results = map(
                    reassign,
                    points.swapaxes(0, 1),
                    entries,
                    moved,
                    codes.T,
                    distances.T,
                )
            codes, distances = (
                rows_as_lists(np.column_stack(arrays)) for arrays in zip(*results)
            )
            passthrough = {name: batch[name] for name in ("row", "vector")}
            return {**passthrough, "codes": codes, "distances": distances}

        new_fields = StructType.fromDDL("codes array<long>, distances array<long>")
        schema = StructType([rows.schema["row"], rows.schema["vector"], *new_fields])
        return map_batches(rows, assign_batch, schema, sized_by=[])

    def _recentred(self, assignments: DataFrame) -> "Codebooks":
        """Return codebooks with each used centroid set to the floored mean of its subvectors."""
        part_dim = self.entries.shape[2]
        entry = col("codes")[floor(col("pos") / part_dim)].alias("entry")
        sums = (
            assignments.select("codes", posexplode("vector"))
            .groupBy("pos", entry)
            .agg(F.sum(col("col").cast("decimal(28,0)")))
        )
        counts = assignments.select(posexplode("codes")).groupBy("pos", "col").count()
        cluster_sizes = {
            (part, index): count for part, index, count in counts.collect()
        }
        entries = self.entries.copy()
        for cluster in cluster_sizes:
            entries[cluster] = 0
        for component, index, total in sums.collect():
            part, position = divmod(component, part_dim)
            entries[part, index, position] = (
                int(total or 0) // cluster_sizes[part, index]
            )
        return Codebooks(entries)


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 256, rounds: int = 10
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on all rows and replace each row's integer `vector` with its `code`.

    The code has one byte per subvector. `error` is the squared distance to the decoded vector, or
    null on int64 overflow. Existing `code` and `error` columns are replaced; others are preserved.

    Codebooks are seeded from the vectors with the smallest `vec_id`s (nulls last), and are smaller
    if there are fewer rows than `entries`. Ties go to the lowest centroid index, and unused
    centroids are left unchanged. Null vectors are dropped, and rows are not deduplicated. Vectors
    are zero-padded to a common length divisible by `parts`. Empty input yields empty codebooks and
    no rows.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= _MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"Give some parts, no negative rounds, and 1 to {_MAX_CODEBOOK_SIZE} entries"
        )
    rows = _prepare_vectors(vectors)
    max_dim = rows.agg(F.max(size("vector"))).first()[0]
    part_dim = max(1, -(-(max_dim or 0) // parts))
    seed_df = (
        rows.orderBy(asc_nulls_last("row.vec_id"), "vector")
        .limit(entries)
        .select("vector")
    )
    seeds = to_matrix(seed_df.toArrow()["vector"].combine_chunks(), parts * part_dim)
    codebooks = Codebooks(seeds.reshape(-1, parts, part_dim).swapaxes(0, 1))
    previous = None

    with ExitStack() as previous_round:
        for _ in range(rounds):
            with ExitStack() as this_round:
                folder = this_round.enter_context(
                    temporary_folder(vectors.sparkSession, "parts")
                )
                rows = stored_in(folder, codebooks._assigned(rows, previous))
                previous_round.close()
                previous_round.push(this_round.pop_all())
            codebooks, previous = codebooks._recentred(rows), codebooks
            if np.array_equal(codebooks.entries, previous.entries):
                break
        return codebooks, stored(
            _encode_assignments(codebooks._assigned(rows, previous)), "codes"
        )


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (lowest on ties) and squared distance."""
    max_diff = sum(
        float(np.abs(arr.astype(float)).max(initial=0)) for arr in (points, entries)
    )
    # Floating point is fastest, and exact as long as every sum stays below 2**53.
    dtype = float if max_diff**2 * points.shape[1] < 2**53 else object
    points, entries = points.astype(dtype), entries.astype(dtype)
    partial_distances = (entries * entries).sum(axis=1) - 2 * points @ entries.T
    codes = partial_distances.argmin(axis=1)
    distances = partial_distances[np.arange(len(points)), codes] + (
        points * points
    ).sum(axis=1)
    return codes, np.minimum(distances, _MAX_DISTANCE).astype(np.int64)


def reassign(
    points: np.ndarray,
    entries: np.ndarray,
    moved: np.ndarray,
    codes: np.ndarray,
    distances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally recompute `nearest`'s `codes` and `distances` after some centroids `moved`."""
    codes, distances = codes.copy(), distances.copy()
    stale = moved[codes] | (distances == _MAX_DISTANCE)
    codes[stale], distances[stale] = nearest(points[stale], entries)
    if moved.any():
        cached = np.flatnonzero(~stale)
        nearest_moved, new_dists = nearest(points[cached], entries[moved])
        new_codes = np.flatnonzero(moved)[nearest_moved]
        old_dists = distances[cached]
        better = (new_dists < old_dists) | (
            (new_dists == old_dists) & (new_codes < codes[cached])
        )
        codes[cached[better]], distances[cached[better]] = (
            new_codes[better],
            new_dists[better],
        )
    return codes, distances


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null vectors and nest the other columns in a `row` struct to avoid name collisions."""
    passthrough = struct("*").dropFields("vector", "code", "error").alias("row")
    return vectors.where(isnotnull("vector")).select(
        passthrough, col("vector").cast("array<long>")
    )


def _encode_assignments(assignments: DataFrame) -> DataFrame:
    def add_distance(acc: Column, distance: Column) -> Column:
        return when(distance < _MAX_DISTANCE, try_add(acc, distance))

    hex_codes = transform("codes", lambda entry: lpad(F.hex(entry), 2, "0"))
    return assignments.select(
        "row.*",
        unhex(array_join(hex_codes, "")).alias("code"),
        aggregate("distances", lit(0).cast("long"), add_distance).alias("error"),
    )
