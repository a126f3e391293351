"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Exact duplicates are linked to the copy with the smallest id, which alone is processed further.
2. Each band of a text's MinHash signature is hashed to an LSH bucket.
3. Each bucket's members are compared with a single hub instead of with each other. Every candidate
   pair is verified on the full sets, and the resulting edges form connected components.
4. A bucket is resolved once its members are all in one component. If only a few are outside its
   largest component, those become additional hubs.
5. If many are, as with pages that share a template, the texts are rebucketed by their rarest
   shingles (prefix filtering). Two similar sets must share one of those, and the template's
   shingles are not among them.

The hub comparisons therefore find everything that an all-pairs comparison within each bucket would,
and no pair is compared twice. With the default bands, LSH misses about one in 100,000 pairs at a
similarity of 0.8, and practically none at 0.85.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
)

from logsieve.llm.arrays import as_lists, parent_indices, concat_ranges, rows_as_lists
from logsieve.llm.batches import (
    BATCH_BYTES,
    map_batches,
    limit_arrow_batch_bytes,
    sum_batches,
)
from logsieve.llm.minhash import PARITY_WORDS, ShingleSets, overlaps
from logsieve.plans.graphs import connected_components
from logsieve.plans.joins import broadcast_if_small, join_salted
from logsieve.plans.scratch import stored

_MAX_EXTRA_HUBS = 8
_SHINGLE_COUNT_CELLS = 2**20
_PROFILE_COLUMNS = ("n_shingles", "parity")
# Shingles need twice the working memory of words.
_BATCH_BYTES = BATCH_BYTES // 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their shingle sets have a Jaccard index of at least `percent` / 100."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    band_size: int = 8


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    The smallest id in a component is its `component_id` and the document kept. Words are split on
    whitespace, with A to Z lowercased. A text shorter than a shingle yields one shingle, and a null
    or blank text matches nothing. Rows that share an id count as one document, with the matches of
    all its texts. A row with a null id matches nothing, has no component and is kept. Other columns
    are ignored, and empty input gives no rows.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    with limit_arrow_batch_bytes(texts.sparkSession):
        sketches = stored(_sketch_texts(texts, similarity), "sketches")
    valid_sketches = sketches.where(isnotnull("doc_id") & (col("n_shingles") > 0))
    unique_sketches = stored(_deduplicate_by_digest(valid_sketches), "distinct-texts")

    duplicate_digests = unique_sketches.where("copied").select("digest", "node")
    exact_duplicates = join_salted(
        valid_sketches.select("digest", "doc_id"), duplicate_digests, ["digest"]
    )
    exact_edges = exact_duplicates.select("node", col("doc_id").alias("other"))

    members = _bucket_members(unique_sketches)
    hub_pairs = stored(members.select("node", "other").distinct(), "spokes")
    texts = stored(
        _get_pair_texts(hub_pairs, texts.toDF("node", "text")).distinct(),
        "candidate-texts",
    )
    components = connected_components(
        _confirmed(hub_pairs, texts, similarity).union(exact_edges)
    )
    pairs = _undecided_pairs(
        members.drop("other"), unique_sketches, texts, components, similarity
    )
    unchecked_pairs = pairs.join(hub_pairs, ["node", "other"], "anti")
    components = _resolve_pairs(unchecked_pairs, texts, components, similarity)

    component = coalesce("component", "doc_id")
    labels = components.withColumnRenamed("node", "doc_id")
    return join_salted(
        sketches.select("doc_id", "n_shingles"), labels, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component of `find_near_duplicates`.

    If several rows share the kept id, the one whose JSON sorts first is kept. All rows with a null
    id are kept.
    """
    id_counts = (
        find_near_duplicates(documents, similarity)
        .where(isnotnull("doc_id"))
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stored(
        id_counts.where(~col("kept") | (col("count") > 1)), "duplicates"
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)

    first_row = min_by(struct("*"), to_json(struct("*"))).alias("first")
    deduplicated = (
        filter_by_ids(duplicate_ids.where("kept"), "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return filter_by_ids(duplicate_ids, "left_anti").union(
        deduplicated.select("first.*")
    )


def _sketch_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_shingles": sets.sizes,
            "parity": rows_as_lists(sets.parities()),
            "buckets": rows_as_lists(
                sets.buckets(similarity.bands, similarity.band_size)
            ),
        }

    schema = "doc_id long, digest binary, n_shingles long, parity array<long>, buckets array<long>"
    with_digest = texts.withColumn("digest", unhex(sha2("text", 256)))
    return map_batches(with_digest, sketch_batch, schema, limit=_BATCH_BYTES)


def _deduplicate_by_digest(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        (count("*") > 1).alias("copied"),
        *(first(name).alias(name) for name in ("n_shingles", "parity", "buckets")),
    )


def _bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Pair each non-hub `node` in a `bucket` with the hub, `other`, the bucket's smallest node."""
    banded = unique_sketches.select("node", explode("buckets").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("other"), count("*").alias("size")
    )
    hubs = buckets.where(col("size") > 1).drop("size")
    members = join_salted(banded, hubs, ["bucket"]).where(col("node") != col("other"))
    return stored(members, "bucket-members")


def _undecided_pairs(
    members: DataFrame,
    unique_sketches: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the candidate pairs that the first round of hub comparisons left unconnected."""
    unresolved = stored(
        _filter_unresolved_buckets(_with_component(members, components)), "open-buckets"
    )
    exceeds_hub_limit = col("outsiders") > _MAX_EXTRA_HUBS
    within_limit = unresolved.where(~exceeds_hub_limit).join(
        unique_sketches.select("node", *_PROFILE_COLUMNS), "node"
    )
    within_limit = stored(within_limit, "open-members")
    pairs = _get_hub_candidate_pairs(
        within_limit, within_limit.where("is_outsider"), similarity.percent
    )

    over_limit = stored(
        unresolved.where(exceeds_hub_limit).select("node", "component").distinct(),
        "crowd",
    )
    if not over_limit.isEmpty():
        rebucketed = _bucket_by_rarest_shingles(
            texts.join(broadcast_if_small(over_limit), "node"), similarity
        )
        # In the smaller set of a similar pair, the first shared shingle falls in a shorter prefix.
        in_short_prefix = _can_reach_threshold(
            col("left"), 2 * col("n_shingles"), similarity.percent
        )
        hubs = rebucketed.where("is_outsider")
        for sides in (
            (rebucketed, hubs.where(in_short_prefix)),
            (rebucketed.where(in_short_prefix), hubs.where(~in_short_prefix)),
        ):
            pairs = pairs.union(_get_hub_candidate_pairs(*sides, similarity.percent))
    return pairs.groupBy("node", "other").agg(F.min("differing").alias("differing"))


def _with_component(
    nodes: DataFrame, components: DataFrame, end: str = "node"
) -> DataFrame:
    """Add the `component` of the node in column `end`. An isolated node is its own component."""
    labelled = join_salted(nodes, components.toDF(end, "component"), [end], "left")
    return labelled.withColumn("component", coalesce("component", end))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Every unresolved pair has an endpoint outside the bucket's largest component, so only those
    members, flagged `is_outsider`, need to be hubs.
    """
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).component.alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .where(col("outsiders") > 0)
    )
    unresolved = join_salted(members, stored(unresolved_buckets, "open"), ["bucket"])
    return unresolved.withColumn("is_outsider", col("component") != col("largest"))


def _bucket_by_rarest_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket each set by its rarest shared shingles and return the members of unresolved buckets.

    `left` counts a set's remaining shingles, including the current one. It bounds the overlap with
    any set that has none of the rarer ones (Xiao et al., "Efficient Similarity Joins", 2008).

    The bound holds for any global ordering, so approximate counts cause no false negatives. Each
    set is thus sorted in the task that shingles it, and its more frequent shingles are never
    materialized or shuffled.
    """
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        _count_shingles(texts, similarity)
    )

    def extract_rarest_shingles(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        cell_counts = broadcast_counts.value
        set_indices = parent_indices(sets.sizes)
        counts = cell_counts[sets.cells(len(cell_counts))]
        order = np.lexsort((sets.hashes, counts, set_indices))
        remaining = sets.sizes[set_indices] - concat_ranges(0, sets.sizes)
        prefix_mask = (
            100 * remaining >= similarity.percent * sets.sizes[set_indices]
        ) & (counts[order] > 1)
        fields = [sets.hashes[order[prefix_mask]].view("i8"), remaining[prefix_mask]]
        rarest = pa.StructArray.from_arrays(fields, ["bucket", "left"])
        return {
            **{name: batch[name] for name in ("node", "component")},
            "n_shingles": sets.sizes,
            "parity": rows_as_lists(sets.parities()),
            "rarest": as_lists(
                rarest, np.bincount(set_indices[prefix_mask], minlength=len(batch))
            ),
        }

    schema = """node long, component long, n_shingles long, parity array<long>,
        rarest array<struct<bucket: long, left: long>>"""
    sets = map_batches(texts, extract_rarest_shingles, schema, limit=_BATCH_BYTES)
    with limit_arrow_batch_bytes(texts.sparkSession):
        sets = stored(sets.withColumn("set", monotonically_increasing_id()), "shingles")
    members = sets.select("set", "node", "component", "n_shingles", inline("rarest"))
    unresolved = _filter_unresolved_buckets(stored(members, "rarest-shingles"))
    return stored(unresolved.join(sets.select("set", "parity"), "set"), "open-members")


def _count_shingles(texts: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Approximate shingle frequencies by hashing the shingles into a fixed number of cells."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        return np.bincount(
            sets.cells(_SHINGLE_COUNT_CELLS), minlength=_SHINGLE_COUNT_CELLS
        )

    with limit_arrow_batch_bytes(texts.sparkSession):
        return sum_batches(
            texts, count_batch, _SHINGLE_COUNT_CELLS, limit=_BATCH_BYTES
        ).astype(np.float32)


def _get_hub_candidate_pairs(
    members: DataFrame, hubs: DataFrame, percent: int
) -> DataFrame:
    """Return unconnected member-hub pairs, pruning those that cannot reach the threshold.

    `differing` is a lower bound on the symmetric difference, from set sizes and parity bitmaps.
    """
    hub, size = col("hub"), col("n_shingles")
    joined = join_salted(
        members, hubs.select("bucket", struct("*").alias("hub")), ["bucket"]
    )
    joined = joined.where(col("component") != hub.component)
    if "left" in members.columns:
        joined = joined.where(
            _can_reach_threshold(
                least("left", hub.left), size + hub.n_shingles, percent
            )
        )
    parity = col("parity")
    hamming_distances = (
        bit_count(parity[n].bitwiseXOR(hub.parity[n])) for n in range(PARITY_WORDS)
    )
    min_difference = greatest(
        F.abs(size - hub.n_shingles), reduce(operator.add, hamming_distances)
    )
    candidates = joined.where(
        min_difference * (100 + percent) <= (size + hub.n_shingles) * (100 - percent)
    )
    endpoints = greatest("node", hub.node), least("node", hub.node)
    return candidates.select(*endpoints, min_difference).toDF(
        "node", "other", "differing"
    )


def _can_reach_threshold(overlap: Column, total_size: Column, percent: int) -> Column:
    """Check whether `overlap` meets the threshold for two sets whose sizes sum to `total_size`."""
    return overlap * (100 + percent) >= total_size * percent


def _resolve_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify the candidate pairs and return the updated components.

    Each component's best candidate is verified first, since a match makes the other pairs between
    the same two components redundant.
    """

    def filter_unconnected(candidates: DataFrame) -> DataFrame:
        labelled = _with_component(candidates, components, "other").withColumnRenamed(
            "component", "far"
        )
        return stored(
            _with_component(labelled, components).where("component != far"), "spokes"
        )

    def verify_and_merge(candidates: DataFrame) -> DataFrame:
        edges = _confirmed(candidates, _get_pair_texts(candidates, texts), similarity)
        return _merge_components(components, edges.select("component", "far"))

    unconnected = filter_unconnected(stored(pairs, "pairs"))
    if unconnected.isEmpty():
        return components
    best_pair = F.min(struct("differing", "node", "other", "component", "far")).alias(
        "best"
    )
    by_component = unconnected.withColumn(
        "end", explode(array("component", "far"))
    ).groupBy("end")
    top_candidates = stored(
        by_component.agg(best_pair).select("best.*").distinct(), "spokes"
    )
    components = verify_and_merge(top_candidates)
    remaining = filter_unconnected(
        unconnected.select("node", "other").join(
            top_candidates, ["node", "other"], "anti"
        )
    )
    return components if remaining.isEmpty() else verify_and_merge(remaining)


def _get_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    endpoints = pairs.select(explode(array("node", "other")).alias("node"))
    return texts.join(
        broadcast_if_small(stored(endpoints.distinct(), "ends")), "node", "left_semi"
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact Jaccard index meets the threshold."""
    columns = pairs.columns

    def verify_batch(batch: pa.RecordBatch) -> dict:
        intersections, unions = overlaps(
            batch["text"], batch["other_text"], similarity.shingle_words
        )
        is_match = (intersections > 0) & (
            100 * intersections >= similarity.percent * unions
        )
        return {name: batch[name].filter(is_match) for name in columns}

    text_pairs = join_salted(pairs, texts.toDF("other", "other_text"), ["other"]).join(
        texts, "node"
    )
    edges = map_batches(
        text_pairs,
        verify_batch,
        pairs.schema.toDDL(),
        ["text", "other_text"],
        _BATCH_BYTES,
    )
    with limit_arrow_batch_bytes(pairs.sparkSession):
        return stored(edges, "links")


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges`, which are pairs of component ids."""
    if edges.isEmpty():
        return components
    merges = connected_components(edges.toDF("node", "other"))
    joined = join_salted(
        components, merges.toDF("component", "merged"), ["component"], "left"
    )
    relabelled = joined.select(
        "node", coalesce("merged", "component").alias("component")
    )
    return stored(relabelled.unionByName(merges), "components")
