"""Test skew-resistant primitives against brute-force results and check the main query plans."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id

from logsieve import Archive, Site, extract_messages, messages_for_tasks, monitor_logs
from logsieve.analysis import estimates, summaries
from logsieve.jobs.finished_logs import read_logs
from logsieve.operators.assembly import assemble_messages
from logsieve.operators.options import with_configs
from logsieve.plans import graphs, running, scratch
from logsieve.plans.blocks import MAX_CUTS, plan_blocks
from logsieve.plans.graphs import connected_components, resolve_forest
from logsieve.plans.joins import broadcast_if_small, join_salted, prepare_for_skew_join
from logsieve.plans.scratch import materialize, create_scratch_folder
from logsieve.plans.sessions import count_events_by_burst
from logsieve.plans.settings import (
    BROADCAST_BYTES_KEY,
    MIN_BLOCK_ROWS_KEY,
    SHUFFLE_PARTITIONS_KEY,
    overridden,
)
from tests.builders import (
    RULES,
    make_chunks_df,
    frame,
    log,
    at_minute,
    collect_sorted_rows,
)


@pytest.fixture
def site(spark, sample_sites):
    return Site(spark, str(sample_sites / "sf0.01"))


def test_running_aggregates(spark, any_blocks):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", "hot", "hot", None, f"k{i % 9}"]),
            "major": rng.choice([None, "", "é", "z"]),
            "minor": i,
            "value": rng.choice([None, *range(-5, 50)]),
        }
        for i in range(300)
    ]
    result_df = running.with_running_aggregates(
        frame(spark, rows, "key STRING, major STRING, minor INT, value BIGINT"),
        ["key"],
        ["major", "minor"],
        before=running.sum_before("value"),
        after=running.sum_after("value"),
        highest=running.max_before("value"),
        lowest=running.min_after("value"),
    )
    sorted_rows = collect_sorted_rows(rows)
    expected = []
    for index, row in enumerate(sorted_rows):
        preceding, following = (
            [
                other[3]
                for other in window_rows
                if other[0] == row[0] and other[3] is not None
            ]
            for window_rows in (sorted_rows[:index], sorted_rows[index + 1 :])
        )
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append((*row, sum(preceding), sum(following), *extremes))
    assert collect_sorted_rows(result_df) == expected


def test_gap_equal_to_session_timeout_continues_burst(spark):
    events = [
        {"key": 1, "at": at_minute(minute)} for minute in (0, 4, 9, 9, 14.001, 19, 60)
    ]
    events.append({"key": 2, "at": at_minute(12)})
    events_df = frame(spark, events, "key INT, at TIMESTAMP_NTZ")
    counts_df = count_events_by_burst(events_df, ["key"], "at", timedelta(minutes=5))
    assert collect_sorted_rows(
        counts_df.groupBy("key", "burst_start").agg(F.max("last"), F.sum("events"))
    ) == [
        (1, at_minute(0), at_minute(9), 4),
        (1, at_minute(14.001), at_minute(19), 2),
        (1, at_minute(60), at_minute(60), 1),
        (2, at_minute(12), at_minute(12), 1),
    ]


def test_resolve_forest_handles_long_chain_and_cycles(spark):
    rng = random.Random(2)
    parents = {node: node - 1 for node in range(1, 130)}
    parents |= {
        node: rng.choice([None, 64, *range(100, 200)]) for node in range(130, 200)
    }
    parents |= {200: 200, 201: 202, 202: 203, 203: 201, 204: 201}
    nodes = [
        {"node": node, "parent": parent, "weight": node}
        for node, parent in parents.items()
    ]
    forest_df = resolve_forest(
        frame(spark, nodes, "node BIGINT, parent BIGINT, weight BIGINT"), ["weight"]
    )

    paths = {node: [node] for node in parents}
    for path in paths.values():
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
    root_paths = {
        node: path for node, path in paths.items() if len(path) <= len(parents)
    }
    assert collect_sorted_rows(forest_df) == [
        (
            node,
            path[-1],
            len(path) - 1,
            sum(
                descendant
                for descendant in root_paths
                if node in root_paths[descendant]
            ),
        )
        for node, path in root_paths.items()
    ]


def test_resolved_nodes_are_not_rematerialized(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        df = materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr("logsieve.plans.graphs.materialize", materialize_spy)
    nodes_df = spark.range(1000).selectExpr(
        "id AS node", "IF(id < 4, id - 1, NULL) AS parent"
    )
    assert resolve_forest(nodes_df).count() == 1000
    assert row_counts == [1000, 3, 2]


def test_connected_components_on_permuted_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(100)]
    labels = {node: node for edge in edges for node in edge}
    for _ in edges:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    edges_df = frame(
        spark, [{"node": a, "other": b} for a, b in edges], "node BIGINT, other BIGINT"
    )
    assert dict(collect_sorted_rows(connected_components(edges_df))) == {
        k: v for k, v in labels.items() if k != v
    }


def test_high_degree_node_edges_are_spread_across_partitions(spark, monkeypatch):
    settings = {
        MIN_BLOCK_ROWS_KEY: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    partition_sizes = []

    def join_salted_spy(*args):
        joined_df = join_salted(*args)
        partition_sizes.extend(
            collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        return joined_df

    monkeypatch.setattr(graphs, "join_salted", join_salted_spy)
    edges_df = spark.range(6000).select(
        col("id").alias("node"), lit(3000).alias("other")
    )
    with overridden(spark, settings):
        actual = collect_sorted_rows(connected_components(edges_df))
    assert (
        actual == [(node, 0) for node in range(1, 6000)]
        and max(partition_sizes)[0] < 2000
    )


def test_aqe_splits_hot_key_joined_to_aggregate(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(20_000).select(least("id", lit(500)).alias("key"), "id")
    joined_df = skewed_df.join(
        prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
    )
    assert joined_df.toArrow().num_rows == 20_000
    assert "skew=true" in plan_of(joined_df)


def test_salted_join_spreads_100_hot_keys_across_partitions(spark):
    settings = {
        MIN_BLOCK_ROWS_KEY: "50",
        SHUFFLE_PARTITIONS_KEY: "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = spark.range(100_000).withColumn("key", col("id") % 100)
    with overridden(spark, settings):
        joined_df = join_salted(df, spark.range(100).toDF("key"), ["key"])
        partitions_pdf = joined_df.select(
            "key", spark_partition_id().alias("task")
        ).toPandas()
    assert (
        len(partitions_pdf) == 100_000
        and partitions_pdf.groupby("key").task.nunique().min() > 4
    )


def test_broadcast_depends_on_byte_size_not_row_count(spark, plan_of):
    with overridden(
        spark,
        {BROADCAST_BYTES_KEY: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        for length in (10, 1000):
            lookup_df = broadcast_if_small(
                spark.range(2).withColumn("text", lit("x" * length))
            )
            assert ("Broadcast" in plan_of(spark.range(5).join(lookup_df, "id"))) == (
                length == 10
            )


def test_monitor_logs_reads_text_once_for_all_outputs(
    site, plan_of, tmp_path, monkeypatch
):
    plans = []

    def capture_plans(target: type, name: str, df_arg_index: int) -> None:
        original = getattr(target, name)

        def wrapper(*args):
            plans.append(plan_of(args[df_arg_index]))
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)

    capture_plans(type(site.chunks), "checkpoint", 0)
    capture_plans(scratch, "stored_in", 1)
    capture_plans(Archive, "_write_rows", 1)
    monitor_logs(site.chunks, site.manifest, RULES, str(tmp_path))
    assert sum("text#" in plan for plan in plans) == 1


def test_files_are_joined_to_manifest_before_exploding_lines(site, plan_of, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a").write_text("line\n")
    with overridden(site.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            read_logs(str(tmp_path / "logs"), site.manifest, str(tmp_path / "out"))
        )
    assert plan.index("Generate") < plan.index("Exchange")


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert create_scratch_folder(spark, "test").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_scan_of_unsplit_logs_has_single_shuffle(site, plan_of):
    plan = plan_of(extract_messages(site.chunks, RULES))
    assert plan.count("Exchange") == 1
    assert plan.count("FileScan") == plan.count("MapInArrow") == 1
    assert "EvalPython" not in plan and "from_json" not in plan


@pytest.mark.parametrize("min_block_rows", ["100", "100000"])
def test_large_manifest_join_does_not_reshuffle_text(site, plan_of, min_block_rows):
    site = Site(site.spark.newSession(), site.folder)
    site.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    site.spark.conf.set(MIN_BLOCK_ROWS_KEY, min_block_rows)
    rules = RULES.with_configs({1: RULES})
    plan = plan_of(
        extract_messages(with_configs(site.chunks, site.manifest, rules), rules)
    )
    assert plan.count("ShuffledHashJoin") == 1
    assert plan.count(" Exchange ") == len(["chunks", "manifest"])


@pytest.mark.parametrize("scan", [extract_messages, assemble_messages])
def test_messages_crossing_block_boundaries_add_no_shuffle(
    spark, plan_of, tiny_blocks, scan
):
    chunks_df = make_chunks_df(
        spark, log(["Traceback:", *["File"] * 3, *["code"] * 4] * 20)
    )
    messages_df = scan(chunks_df, RULES)
    assert (
        "earlier" in plan_of(messages_df)
        and plan_of(messages_df).count(" Exchange ") == 1
    )
    assert messages_df.count() == 20


def test_block_lookup_with_many_boundaries_is_not_inlined(site, plan_of, tiny_blocks):
    block_plan = replace(
        plan_blocks(site.chunks, ["log_id"], ["chunk_seq"]), most_cuts=2**8 - 1
    )
    assert (
        plan_of(block_plan.assign(site.chunks).rows.where("block > 0")).count(
            "CASE WHEN"
        )
        < 20
    )
    joined = (
        replace(block_plan, most_cuts=MAX_CUTS)
        .assign(site.chunks)
        .join(site.manifest, "left")
    )
    assert joined.rows.count() == site.chunks.count()


def test_short_task_id_list_is_pushed_down_to_scan(site, plan_of):
    assert "PushedFilters: [In(task_id, [1,2])]" in plan_of(
        messages_for_tasks(site.messages, [2, 1])
    )


def test_top_n_reports_apply_partial_limit_before_shuffle(site, plan_of):
    for report_df in (
        summaries.top_errors_per_executable(site.messages, site.tasks),
        estimates.sample_for_review(site.messages),
    ):
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in plan_of(report_df).split("\n")
        )
