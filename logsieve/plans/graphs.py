"""Resolve trees of any depth and connected components in a logarithmic number of iterations."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    try_add,
    try_sum,
    when,
)

from logsieve.plans.joins import join_salted
from logsieve.plans.scratch import materialize
from logsieve.plans.settings import min_block_rows

_JoinFn = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def resolve_forest(nodes: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the `root` and `depth` of each `node`, and sum `sum_cols` over its subtree.

    A node whose `parent` is null or unknown is a root. Nodes on or below a cycle are dropped.

    Uses pointer jumping: each iteration doubles the distance to a node's current ancestor and the
    depth its sums cover. Only unresolved nodes are rewritten, so a few deep trees add little cost.
    """
    parents = nodes.select(col("node").alias("parent"), lit(True).alias("climbing"))
    has_parent = isnotnull("climbing")
    latest = history = materialize(
        join_salted(nodes, parents, ["parent"], "left").select(
            "node",
            when(has_parent, col("parent")).otherwise(col("node")).alias("reached"),
            has_parent.cast("long").alias("depth"),
            has_parent.alias("climbing"),
            *sum_cols,
            *(col(name).alias(f"own_{name}") for name in sum_cols),
        )
    )
    # Each iteration resolves at least one node to its root, unless only cycles remain.
    prev_count = None
    while (count := latest.where("climbing").count()) not in (0, prev_count):
        active = latest.where("climbing")
        advanced = _jump_pointers(active, history.where(~col("climbing")))
        latest = materialize(_add_descendant_sums(advanced, active, sum_cols))
        prev_count = count
        history = history.unionByName(latest)
    own_values = (col(f"own_{name}").alias(name) for name in sum_cols)
    resolved = history.where(~col("climbing")).withColumnRenamed("reached", "root")
    resolved = resolved.select("node", "root", "depth", *own_values)
    return _add_descendant_sums(resolved, history.where("climbing"), sum_cols)


def _jump_pointers(active: DataFrame, resolved: DataFrame) -> DataFrame:
    ancestor_state = struct("reached", "depth", "climbing").alias("ancestor")
    ancestors = active.unionByName(resolved).select(
        col("node").alias("reached"), ancestor_state
    )
    return join_salted(active, ancestors, ["reached"]).select(
        *active.drop("reached", "depth", "climbing").columns,
        "ancestor.reached",
        (col("depth") + col("ancestor.depth")).alias("depth"),
        "ancestor.climbing",
    )


def _add_descendant_sums(
    nodes: DataFrame, active: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the sums of each `active` node to those of the ancestor it points to."""
    if not sum_cols:
        return nodes
    sums = struct(*(try_sum(name).alias(name) for name in sum_cols)).alias("below")
    descendant_sums = active.groupBy(col("reached").alias("node")).agg(sums)
    totals = {
        name: try_add(name, coalesce(f"below.{name}", lit(0))) for name in sum_cols
    }
    return nodes.join(descendant_sums, "node", "left").withColumns(totals).drop("below")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node with its `component`, given undirected edges between `node` and `other`.

    A component is identified by its minimum node, which has no row of its own in the result.

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). A node's edges are salted if its degree exceeds the minimum block size.
    """
    endpoints = ("node", "other")
    edges = links.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
    )
    edges = materialize(edges.where(col("node") != col("other")).distinct())
    while max_degree := _max_degree_if_unconverged(edges):
        if max_degree > min_block_rows(links.sparkSession):
            next_edges = _small_star(
                materialize(_large_star(edges, join_salted)), join_salted
            )
        else:
            next_edges = _small_star(_large_star(edges, DataFrame.join), DataFrame.join)
        edges = materialize(next_edges)
    return edges.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame, join: _JoinFn) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    minima = edges.groupBy("node").agg(F.min("other")).toDF("other", "least")
    joined = join(edges, minima, ["other"], "left")
    return joined.select("node", coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame, join: _JoinFn) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    minima = edges.groupBy("node").agg(F.min("other").alias("least"))
    others = join(edges, minima, ["node"], "inner").where(col("other") != col("least"))
    return (
        minima.union(others.select("other", "least")).toDF("node", "other").distinct()
    )


def _max_degree_if_unconverged(edges: DataFrame) -> int:
    """Return the maximum degree, or 0 if every component is a star centred on its minimum node."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_higher", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        bool_or(col("is_higher") == 1).alias("has_lower"),
        F.count("*").alias("neighbours"),
    )
    is_unconverged = col("has_lower") & (col("neighbours") > 1)
    unconverged, max_degree = node_stats.agg(
        bool_or(is_unconverged), F.max("neighbours")
    ).first()
    return max_degree if unconverged else 0
