"""Find the past failures most similar to a current one, so their diagnoses can be reused.

A task's profile is the set of its error and warning signatures. The Jaccard similarity search is
exact, but compares few pairs. Identical profiles are deduplicated to one representative task.
Prefix filtering sorts signatures rarest first and joins two profiles only on a signature that
leaves both with enough remaining signatures to reach the threshold (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). The threshold starts high, which prunes
common signatures, and is lowered only for profiles that still lack matches.

Candidate pairs can still far outnumber profiles. Each signature row therefore includes its
profile's suffix, so pairs are scored and ranked within the join partition, without being
materialized or shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat_ws,
    conv,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    substring,
)

from logsieve.functions.outcomes import failed, has_level
from logsieve.functions.text import signature
from logsieve.plans.joins import join_salted
from logsieve.plans.running import sum_after, with_running_aggregates
from logsieve.plans.scratch import materialize
from logsieve.plans.settings import min_block_rows, get_shuffle_partitions
from logsieve.schemas import ERROR, WARNING

_HIGHER_THRESHOLDS = (0.75, 0.5)
# Prevents floating-point rounding from excluding a pair exactly at the threshold.
_EPSILON = 1e-9
# Maximum suffix length stored inline. For longer suffixes, the overlap is counted with a join.
_MAX_CARRIED = 128
_CELLS_PER_BLOCK_SIDE = 4

_TASK_KEY = ["is_past", "task_id"]
_CELL_KEY = ["signature", "row", "column"]


def similar_past_failures(
    current: DataFrame,
    past: DataFrame,
    tasks: DataFrame,
    matches: int = 3,
    min_similarity: float = 0.25,
) -> DataFrame:
    """Return the most similar `past` failures for each failed task in `current`, excluding itself.

    `shared` is the number of signatures in both profiles, and `similarity` is their Jaccard
    similarity. `match_rank` starts at 1, with ties going to the higher `past_task_id`.
    """
    if matches < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "There must be at least one match, and a similarity above 0 and up to 1"
        )
    failures = tasks.where(failed()).select("task_id", "status")
    task_signatures = materialize(
        _get_task_signatures(current, False).union(_get_task_signatures(past, True))
    )
    members = materialize(
        _with_representatives(
            _build_profiles(task_signatures).join(failures, "task_id")
        )
    )
    entries = materialize(
        _with_suffixes(
            materialize(_order_signatures_by_rarity(task_signatures, members))
        )
    )

    # Fetch one extra match, since a task may match itself.
    top_n = matches + 1
    latest_first = Window.partitionBy("stand_in").orderBy(desc("task_id"))
    ranked_past = members.where("is_past").withColumn(
        "rank", row_number().over(latest_first)
    )
    past_tasks = ranked_past.where(col("rank") <= top_n).select(
        "stand_in", "task_id", "status"
    )
    past_tasks = materialize(past_tasks.toDF("past", "past_task_id", "past_status"))

    queries = entries.where("NOT is_past")
    candidates = entries.where("is_past")
    results = []
    pruned_candidates = materialize(_prune_candidates(candidates, top_n))

    def find_top_matches(query_entries: DataFrame, threshold: float) -> DataFrame:
        pairs = _find_similar_by_suffix(
            query_entries, pruned_candidates, threshold, top_n
        )
        if (
            long_suffix_pairs := _find_similar_by_join(
                query_entries, candidates, threshold
            )
        ) is not None:
            pairs = pairs.unionByName(long_suffix_pairs)
        return _get_best_matches(pairs, past_tasks, top_n)

    for threshold in (
        threshold for threshold in _HIGHER_THRESHOLDS if threshold > min_similarity
    ):
        top_matches = materialize(find_top_matches(queries, threshold))
        resolved_ids = top_matches.where(col("match_rank") == top_n).select("task_id")
        results.append(top_matches.join(resolved_ids, "task_id", "semi"))
        queries = materialize(join_salted(queries, resolved_ids, ["task_id"], "anti"))
    results.append(find_top_matches(queries, min_similarity))

    by_representative = reduce(DataFrame.unionByName, results).withColumnRenamed(
        "task_id", "stand_in"
    )
    current_tasks = members.where("NOT is_past").select("task_id", "stand_in")
    non_self_matches = join_salted(
        current_tasks, by_representative, ["stand_in"]
    ).where("task_id != past_task_id")
    return _rank_matches(non_self_matches, matches)


def _get_task_signatures(messages: DataFrame, is_past: bool) -> DataFrame:
    errors_and_warnings = messages.where(has_level(ERROR, WARNING)).dropna(
        subset=["task_id", "message"]
    )
    signatures = errors_and_warnings.select(
        lit(is_past), "task_id", signature("message")
    )
    return signatures.toDF(*_TASK_KEY, "signature").distinct()


def _build_profiles(task_signatures: DataFrame) -> DataFrame:
    """Compute each task's signature count and an order-independent 128-bit fingerprint."""
    hash_halves = (substring(md5("signature"), start, 16) for start in (1, 17))
    sums = (F.sum(conv(half, 16, 10).cast("decimal(28,0)")) for half in hash_halves)
    fingerprint = concat_ws(" ", *sums).alias("fingerprint")
    return task_signatures.groupBy(_TASK_KEY).agg(
        F.count("*").alias("size"), fingerprint
    )


def _with_representatives(profiles: DataFrame) -> DataFrame:
    """Add `stand_in`, the representative of all tasks with the same profile and `is_past` value."""
    profiles = materialize(profiles)
    profile_keys = ["is_past", "fingerprint"]
    representatives = profiles.groupBy(profile_keys).agg(
        F.max("task_id").alias("stand_in")
    )
    return join_salted(profiles, representatives, profile_keys).drop("fingerprint")


def _order_signatures_by_rarity(
    task_signatures: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the representatives' signatures that occur in both current and past profiles.

    Each `signature` is replaced by a numeric id. `pairs` is the number of pairs that share it, and
    `left` is the length of the suffix that starts at it, in rarest-first order.
    """
    representatives = members.where("task_id = stand_in").select(*_TASK_KEY, "size")
    entries = materialize(join_salted(task_signatures, representatives, _TASK_KEY))
    pair_count = count_if("is_past") * count_if(~col("is_past"))
    shared_signatures = (
        entries.groupBy("signature").agg(pair_count.alias("pairs")).where("pairs > 0")
    )
    signature_ids = materialize(
        shared_signatures.withColumn("number", monotonically_increasing_id())
    )
    encoded = join_salted(entries, signature_ids, ["signature"]).drop("signature")
    encoded = materialize(encoded.withColumnRenamed("number", "signature"))
    ordered = with_running_aggregates(
        encoded, _TASK_KEY, ["pairs", "signature"], later=sum_after(lit(1))
    )
    return ordered.select(
        *_TASK_KEY, "signature", "pairs", "size", (col("later") + 1).alias("left")
    )


def _with_suffixes(entries: DataFrame) -> DataFrame:
    """Add `rest`, the profile suffix starting at each signature, or null if it is too long."""
    is_short = col("left") <= _MAX_CARRIED
    suffix = collect_list("signature").over(
        Window.partitionBy(_TASK_KEY).orderBy("left")
    )
    with_suffix = entries.where(is_short).withColumn("rest", suffix)
    return with_suffix.unionByName(entries.where(~is_short), allowMissingColumns=True)


def _prune_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Keep the `count` smallest profiles per suffix, since only those can be top matches on it."""
    rank_window = Window.partitionBy("rest").orderBy("size", desc("task_id"))
    ranked = candidates.where(isnotnull("rest")).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.where(col("rank") <= count).drop("rank")


def _find_similar_by_suffix(
    queries: DataFrame, candidates: DataFrame, threshold: float, count: int
) -> DataFrame:
    """Return the top `past` representatives that meet the threshold, per `task_id` and signature.

    `similarity` is computed from suffix overlap, so it is exact at a pair's rarest shared signature
    and an underestimate at later ones. Only a better pair can displace it at that rarest signature.
    """
    current = _salt_by_grid_cell(
        _apply_prefix_filter(queries, threshold).where(isnotnull("rest")),
        "row",
        "column",
    )
    past = _rename_past_columns(
        _salt_by_grid_cell(_apply_prefix_filter(candidates, threshold), "column", "row")
    )
    joined = current.join(past, _CELL_KEY).where(_can_reach_threshold(threshold))
    # Use explode to block predicate pushdown into the join, which would intersect the arrays twice.
    overlap = explode(array(size(array_intersect("rest", "past_rest")).cast("long")))
    pairs = _filter_by_similarity(
        joined.select(
            *_CELL_KEY, "task_id", "past", _total_size(), overlap.alias("shared")
        ),
        threshold,
    )
    return _top_n_per_key(pairs, [*_CELL_KEY, "task_id"], count).drop(*_CELL_KEY)


def _salt_by_grid_cell(
    entries: DataFrame, salt_col: str, replica_col: str
) -> DataFrame:
    """Salt each signature's pairs over a square grid to spread skewed keys across all cores."""
    spark = entries.sparkSession
    cores = spark.sparkContext.defaultParallelism
    target_grid_size = ceil(
        sqrt("pairs") * _CELLS_PER_BLOCK_SIDE / min_block_rows(spark)
    )
    grid_size = least(target_grid_size, lit(math.isqrt(cores) + 1)).cast("int")
    salted = entries.withColumn(salt_col, pmod(F.hash("task_id"), grid_size))
    replicated = salted.withColumn(
        replica_col, explode(sequence(lit(0), grid_size - 1))
    )
    return replicated.repartition(max(cores, get_shuffle_partitions(spark)), *_CELL_KEY)


def _find_similar_by_join(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame | None:
    """Return the pairs that meet the threshold where either suffix is too long to store in `rest`.

    Return None if there are no such entries to join.
    """
    is_long = isnull("rest")
    # Shorter suffixes cannot overlap enough with a profile longer than _MAX_CARRIED.
    meets_min_length = col("left") >= threshold * _MAX_CARRIED
    current, past = (
        _apply_prefix_filter(df, threshold).where(meets_min_length)
        for df in (queries, candidates)
    )
    join_inputs = (past.where(is_long), current), (
        past.where(~is_long),
        current.where(is_long),
    )
    joined_dfs = [
        join_salted(
            _rename_past_columns(past_df.drop("rest")),
            current_df.drop("rest"),
            ["signature"],
        )
        for past_df, current_df in join_inputs
        if not (past_df.isEmpty() or current_df.isEmpty())
    ]
    if not joined_dfs:
        return None
    candidate_pairs = reduce(DataFrame.unionByName, joined_dfs).where(
        _can_reach_threshold(threshold)
    )
    pairs = materialize(
        candidate_pairs.select("task_id", "past", _total_size()).distinct()
    )

    pair_signatures = join_salted(
        pairs, queries.select("task_id", "signature"), ["task_id"]
    )
    past_signatures = candidates.select(col("task_id").alias("past"), "signature")
    shared_signatures = join_salted(
        pair_signatures, past_signatures, ["past", "signature"], "semi"
    )
    return _filter_by_similarity(
        shared_signatures.groupBy(pairs.columns).agg(F.count("*").alias("shared")),
        threshold,
    )


def _apply_prefix_filter(entries: DataFrame, threshold: float) -> DataFrame:
    return entries.where(col("left") >= threshold * col("size") - _EPSILON)


def _rename_past_columns(entries: DataFrame) -> DataFrame:
    renames = {
        "task_id": "past",
        **{name: f"past_{name}" for name in ("size", "left", "rest")},
    }
    return entries.drop("is_past", "pairs").withColumnsRenamed(renames)


def _total_size() -> Column:
    return (col("size") + col("past_size")).alias("total")


def _can_reach_threshold(threshold: float) -> Column:
    return (
        least("left", "past_left")
        >= threshold / (1 + threshold) * _total_size() - _EPSILON
    )


def _filter_by_similarity(pairs: DataFrame, threshold: float) -> DataFrame:
    scored = pairs.withColumn(
        "similarity", col("shared") / (col("total") - col("shared"))
    )
    return scored.where(col("similarity") >= threshold).drop("total")


def _top_n_per_key(pairs: DataFrame, keys: list[str], count: int) -> DataFrame:
    rank_window = Window.partitionBy(keys).orderBy(desc("similarity"), desc("past"))
    ranked = pairs.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= count).drop("rank")


def _get_best_matches(pairs: DataFrame, past_tasks: DataFrame, count: int) -> DataFrame:
    """Expand each task's top matching profiles into its top `count` past tasks.

    A representative has its profile's highest task id, so the top tasks are in the top profiles.
    """
    max_aggs = (F.max(name).alias(name) for name in ("shared", "similarity"))
    profiles = _top_n_per_key(
        pairs.groupBy("task_id", "past").agg(*max_aggs), ["task_id"], count
    )
    return _rank_matches(
        join_salted(materialize(profiles), past_tasks, ["past"]), count
    )


def _rank_matches(pairs: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("task_id").orderBy(
        desc("similarity"), desc("past_task_id")
    )
    rank = row_number().over(rank_window).alias("match_rank")
    ranked = pairs.select(
        "task_id", rank, "past_task_id", "past_status", "shared", "similarity"
    )
    return ranked.where(col("match_rank") <= count)
