"""Cluster failed tasks into failure modes using k-means on the distribution of triggered rules."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    transform,
    transform_values,
)

from logsieve.functions.outcomes import failed, has_level
from logsieve.plans.scratch import materialize
from logsieve.rules.loading import collect_rules
from logsieve.schemas import ERROR, WARNING

CLUSTERS_SCHEMA = "cluster_id BIGINT, tasks BIGINT, mean_profile MAP<BIGINT, DOUBLE>"

_TASKS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class FailureModes:
    """The `clusters`, and the `tasks` with their cluster and squared distance to its centroid."""

    tasks: DataFrame
    clusters: DataFrame


def cluster_failures(
    messages: DataFrame, tasks: DataFrame, num_clusters: int = 8, seed: int = 0
) -> FailureModes:
    """Cluster failed tasks by profile: the fraction of their errors and warnings from each rule.

    Each cluster's ID is its smallest `task_id`.
    """
    rule_id = col("ops_message_pattern_id").alias("rule_id")
    counts = (
        messages.where(has_level(ERROR, WARNING)).groupBy("task_id", rule_id).count()
    )
    profiles = materialize(
        counts.join(tasks.where(failed()).select("task_id"), "task_id")
        .groupBy("task_id")
        .agg(
            F.sum("count").alias("messages"),
            _collect_map_by_rule("count").alias("counts"),
        )
        .withColumn(
            "profile", transform_values("counts", lambda _, n: n / col("messages"))
        )
        .drop("counts")
    )
    assignments = materialize(_with_cluster(profiles, num_clusters, seed))

    sizes = assignments.groupBy("cluster").agg(
        F.min("task_id").alias("cluster_id"), count("*").alias("tasks")
    )
    sums = (
        assignments.select("cluster", explode("profile").alias("rule_id", "share"))
        .groupBy("cluster", "rule_id")
        .agg(F.sum("share").alias("sum"))
        .groupBy("cluster")
        .agg(_collect_map_by_rule("sum").alias("sums"))
    )
    mean = transform_values("sums", lambda _, total: total / col("tasks"))
    centroids = materialize(
        sizes.join(sums, "cluster").withColumn("mean_profile", mean)
    )

    def squared_diff(_: Column, share: Column, mean_share: Column) -> Column:
        return F.pow(coalesce(share, lit(0.0)) - mean_share, 2)

    squared_diffs = map_values(map_zip_with("profile", "mean_profile", squared_diff))
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
        "distance"
    )
    # Safe to broadcast: there is one row per cluster, so at most `num_clusters` rows.
    with_centroids = assignments.join(broadcast(centroids), "cluster")
    return FailureModes(
        tasks=with_centroids.select("task_id", "messages", "cluster_id", distance),
        clusters=centroids.select("cluster_id", "tasks", "mean_profile"),
    )


def _collect_map_by_rule(value_col: str) -> Column:
    """Aggregate a group into a map from `rule_id` to `value_col`. Expects one row per rule."""
    return map_from_entries(sort_array(collect_list(struct("rule_id", value_col))))


def _with_cluster(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    used_rules = profiles.select(explode(map_keys("profile"))).distinct()
    rule_ids = sorted(rule_id for (rule_id,) in collect_rules(used_rules))
    if not rule_ids:
        return profiles.withColumn("cluster", lit(0))
    dims = lit(rule_ids).cast("array<long>")
    shares = transform(
        dims, lambda rule_id: coalesce(col("profile")[rule_id], lit(0.0))
    )
    # K-means initialization samples per partition, so partitioning must depend only on the data.
    num_partitions = profiles.count() // _TASKS_PER_PARTITION + 1
    repartitioned = profiles.repartition(
        num_partitions, "task_id"
    ).sortWithinPartitions("task_id")
    points = repartitioned.withColumn("features", array_to_vector(shares))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit(points)
    return model.transform(points).drop("features")
