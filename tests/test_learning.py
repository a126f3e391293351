"""Test the trained models' accuracy on held-out data and their output invariants."""

import random
from itertools import permutations
import re

import pandas as pd
import pytest

from logsieve import IgnoreRule, MatchRule, RuleSet, schemas
from logsieve.learning import failure_modes, levels, risk, suggestions, templates
from logsieve.queries import models
from tests import brute_force
from tests.builders import (
    RULES,
    make_chunks_df,
    frame,
    log,
    message,
    collect_sorted_rows,
)
from tests.sql_results import SqlResults


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def brute_force_auc(scored: pd.DataFrame) -> float:
    positives, negatives = (
        scored.risk[scored.failed == label].to_numpy() for label in (True, False)
    )
    return (
        (positives[:, None] > negatives).mean()
        + (positives[:, None] >= negatives).mean()
    ) / 2


def test_risk_model_ranks_failed_tasks_higher_on_held_out_data(spark, sample_sites):
    scored = to_pandas(models.predict_task_failure(spark, str(sample_sites / "sf0.1")))
    assert scored.task_id.is_unique and scored.risk.between(0, 1).all()
    held_out = scored[scored.held_out].dropna()
    assert brute_force_auc(held_out) >= 0.7
    assert held_out.risk.mean() == pytest.approx(held_out.failed.mean(), abs=0.04)


def test_risk_scores_are_deterministic_and_cover_tasks_with_warnings_or_notices(
    spark, odd_folder
):
    messages = pd.read_parquet(f"{odd_folder}/task_message.parquet").query(
        "message_lvl in (2, 3)"
    )
    known_ids = set(pd.read_parquet(f"{odd_folder}/task_runs.parquet").task_id)
    first, second = (
        collect_sorted_rows(models.predict_task_failure(spark, odd_folder))
        for _ in range(2)
    )
    assert first == second
    assert [task_id for task_id, *_ in first] == sorted(
        known_ids.intersection(messages.task_id)
    )


def test_level_model_is_accurate_on_held_out_messages(spark, sample_sites):
    predictions = to_pandas(
        models.learn_message_level(spark, str(sample_sites / "sf0.01"))
    )
    assert predictions.predicted_lvl.isin(schemas.LEVELS).all()
    assert (predictions.groupby("message").predicted_lvl.nunique() == 1).all()
    held_out = predictions[
        predictions.held_out & predictions.message_lvl.isin(schemas.LEVELS)
    ]
    correct = held_out.predicted_lvl == held_out.message_lvl
    assert (
        correct.mean() >= 0.95
        and correct.groupby(held_out.message_lvl).mean().min() >= 0.9
    )


def test_models_handle_empty_training_data(spark, tmp_path):
    messages_df = frame(
        spark,
        [message("", message_lvl=2), message(None, message_lvl=3)],
        schemas.MESSAGES,
    )
    tasks_df = frame(spark, [{"task_id": 1, "pfw_attempt_id": 1}], schemas.TASK_RUNS)
    levels.train_level_model(messages_df.limit(0), str(tmp_path / "levels"))
    assert collect_sorted_rows(
        levels.predict_levels(messages_df, str(tmp_path / "levels")), "predicted_lvl"
    ) == [(1,), (1,)]
    features_df = risk.task_evidence(messages_df, tasks_df)
    risk.train_risk_model(features_df, str(tmp_path / "risk"))
    assert collect_sorted_rows(
        risk.score_risk(features_df, str(tmp_path / "risk"))
    ) == [(1, None, 0.5)]
    assert failure_modes.cluster_failures(messages_df, tasks_df).tasks.count() == 0


def test_failure_clusters_are_compact_with_exact_centroid_distances(
    spark, site_folder, exact
):
    failures = exact.table("task_runs").dropna(subset="status").query("status != 0")
    messages = (
        exact.table("task_message")
        .query("message_lvl in (1, 2)")
        .merge(failures, on="task_id")
    )
    features = pd.crosstab(
        messages.task_id, messages.ops_message_pattern_id, normalize="index"
    )
    clustered = (
        to_pandas(models.cluster_failures(spark, site_folder))
        .set_index("task_id")
        .sort_index()
    )

    assert clustered.messages.to_dict() == messages.task_id.value_counts().to_dict()
    assert all(
        label == min(members)
        for label, members in clustered.groupby("cluster_id").groups.items()
    )
    assert clustered.cluster_id.nunique() <= 8
    assert (
        clustered.cluster_id.groupby(features.apply(tuple, axis=1)).nunique() == 1
    ).all()
    residuals = features - features.groupby(clustered.cluster_id).transform("mean")
    assert clustered.distance.tolist() == pytest.approx(
        (residuals**2).sum(axis=1).tolist()
    )
    assert (
        clustered.distance.sum()
        <= 0.7 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_templates_are_fewer_than_digit_mask_baseline_and_mostly_literal(
    spark, site_folder, exact
):
    lines = exact["number_lines"].to_pandas()
    lines = lines.assign(tokens=lines.line.str.findall("[^ \t]+")).query(
        "tokens.str.len() > 0"
    )
    result = to_pandas(models.learn_line_templates(spark, site_folder)).merge(lines)
    assert len(result) == len(lines)
    assert (
        result.template_lines == result.groupby("template").template.transform("size")
    ).all()
    assert (result.groupby("line").template.nunique() == 1).all()

    pairs = [
        pair
        for row in result.itertuples()
        for pair in zip(row.tokens, row.template.split(" "), strict=True)
    ]
    assert all(
        template_token in (token, templates.WILDCARD) for token, template_token in pairs
    )
    is_literal = [
        token == template_token
        for token, template_token in pairs
        if not re.search("[0-9]", token)
    ]
    assert sum(is_literal) >= 0.85 * len(is_literal)
    digit_masked = {
        tuple(re.sub("(?s).*[0-9].*", "", token) for token in row)
        for row in result.tokens
    }
    assert result.template.nunique() <= (0.7 if len(lines) >= 10_000 else 1) * len(
        digit_masked
    )


def test_templates_replace_names_with_wildcards_and_keep_common_tokens(spark):
    names = ["ada", "bo", "cy", "di", "ed", "flo"]
    lines = (
        [f" session\topened  for {name} on tty7 " for name in names]
        + names
        + ["heartbeat"] * 100
    )
    lines_df = frame(spark, [{"line": line} for line in lines], "line STRING")
    result = templates.learn_templates(
        lines_df.withColumn("shape", templates.line_shape("line"))
    )
    assert collect_sorted_rows(result.templates) == [
        ("<*>", 6),
        ("heartbeat", 100),
        ("session opened for <*> on <*>", 6),
    ]


def test_suggested_rules_separate_failures_from_successes_in_unseen_logs(spark):
    rng = random.Random(5)

    def make_synthetic_log(number: int) -> list[dict]:
        failed = number % 5 == 0
        lines = [f"step {step} went well" for step in range(3)] + [
            "cache was cold"
        ] * rng.randrange(2)
        lines += [
            f"{number} lost the scratch mount",
            "  host n7",
            "  after 3 tries",
        ] * failed
        lines += [f"error budget at {number} percent"]
        return log(
            lines,
            str(number),
            execname="coadd" if failed else rng.choice(["calib", "coadd"]),
        )

    train_chunks = [
        chunk for number in range(150) for chunk in make_synthetic_log(number)
    ]
    labels = [
        {"log_id": str(number), "failed": number % 5 == 0} for number in range(150)
    ]
    suggested_df = suggestions.suggest_rules(
        make_chunks_df(spark, train_chunks),
        RULES,
        frame(spark, labels, "log_id STRING, failed BOOLEAN"),
    )
    ignore, match = sorted(suggested_df.collect())
    assert (match.lvl, match.number_of_lines, match.execname, ignore.execname) == (
        1,
        3,
        "coadd",
        "global",
    )

    match_rule = MatchRule(
        match.pattern, lvl=match.lvl, number_of_lines=3, scope=match.execname
    )
    updated_rules = RULES.with_inline(
        RuleSet((match_rule,), (IgnoreRule(ignore.pattern),))
    )
    for number in range(150, 170):
        expected = [f"{number} lost the scratch mount\n  host n7\n  after 3 tries"] * (
            number % 5 == 0
        )
        assert [
            row["message"]
            for row in brute_force.scan(make_synthetic_log(number), updated_rules)
        ] == expected


def test_suggestions_count_long_blocks_and_exclude_variable_tokens(spark, any_blocks):
    def make_synthetic_log(number: int) -> list[dict]:
        failed = number % 5 == 0
        volume = ["amber", "cobalt", "ivory"][number % 3]
        lines = [
            f"error reading label on volume {volume}",
            f"warning slow on volume {volume}",
        ]
        return log(
            lines + ["state dump follows", *["  more"] * 30] * failed, str(number)
        )

    labels = [
        {"log_id": str(number), "failed": number % 5 == 0} for number in range(300)
    ]
    suggested_df = suggestions.suggest_rules(
        make_chunks_df(
            spark,
            [chunk for number in range(300) for chunk in make_synthetic_log(number)],
        ),
        RULES,
        frame(spark, labels, "log_id STRING, failed BOOLEAN"),
    )
    ignore, match = sorted(suggested_df.collect())
    assert match.number_of_lines == 31
    assert ignore.pattern == r"\berror reading label\b"


def test_suggested_catalog_rules_generalize_to_unseen_logs(spark, sample_sites):
    suggested = models.suggest_catalog_rules(
        spark, str(sample_sites / "sf0.1")
    ).collect()
    phrases = [(rule.kind, rule.pattern.replace(r"\b", " ")) for rule in suggested]
    assert [
        (a, b) for a, b in permutations(phrases, 2) if a[0] == b[0] and a[1] in b[1]
    ] == []

    held_out = SqlResults(str(sample_sites / "sf0.01"))
    finished_tasks = held_out.table("task_runs").dropna(subset="status")[
        ["task_id", "status"]
    ]
    logs = (
        held_out.table("log_manifest")
        .merge(finished_tasks, on="task_id")
        .set_index("log_id")
    )
    texts = (
        held_out.table("log_chunks")
        .dropna(subset="text")
        .groupby("log_id")
        .text.agg("\n".join)
    )
    logs = logs.join(texts, how="inner")
    pattern = "|".join(rule.pattern for rule in suggested if rule.kind == "match")
    is_match = logs.text.str.contains(pattern, case=False)
    assert (logs[is_match].status != 0).mean() > 2 * (
        logs[~is_match].status != 0
    ).mean()
