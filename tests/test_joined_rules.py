"""Test that joining rule sets to logs gives the same results as embedding them in the plan."""

import pytest
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    from_json,
    inline,
    lit,
    replace,
)

from logsieve import Site, extract_messages, schemas
from logsieve.analysis.rules import ignored_lines
from logsieve.operators.options import with_configs
from logsieve.plans.settings import MAX_PLANNED_CONFIGS_KEY, overridden
from logsieve.queries import extraction, storage, streams
from logsieve.rules import with_inline_configs, with_joined_configs
from tests.builders import RULES, make_chunks_df, frame, log, collect_sorted_rows
from tests.sql_results import SqlResults, assert_same_table


def scan(chunks_df, manifest_df, rules):
    return extract_messages(with_configs(chunks_df, manifest_df, rules), rules)


def make_inline_configs(spark, count: int):
    """Build `count` configs of five rules each, with the config ID embedded in every pattern."""
    template = r"""{"config_id": #, "override": "?",
        "patterns": [{"pattern": "job # (?:died|hung)", "lvl": "3", "number_of_lines": "2"},
                     {"pattern": "Traceback #"}, {"pattern": "code #\\b", "only_matched": "y"}],
        "excludes": [{"pattern": "harmless #$"}],
        "filters": [{"replace_pattern": "<#>", "with_pattern": "job # died"}]}"""
    json_col = replace(lit(template), lit("#"), col("id").cast("string"))
    json_col = replace(json_col, lit('"?"'), format_string('"%s"', col("id") % 2 == 0))
    return spark.range(count).select(
        inline(array(from_json(json_col, schemas.INLINE_CONFIGS)))
    )


def test_over_100k_joined_rules_match_subset_embedded_in_plan(spark, plan_of):
    configs_df = make_inline_configs(spark, 21_000)
    used_ids = [0, 7, 70, 12_345, 20_999]
    templates = [
        "job # hung",
        "why",
        "<#>",
        "why",
        "code #",
        "code # harmless #",
        "error",
    ]
    templates += ["Traceback #:", "File a", "b", "c"]
    lines = [
        text.replace("#", str(config_id))
        for config_id in used_ids
        for text in templates
    ]
    logs = [
        {"log_id": str(config_id), "config_id": config_id}
        for config_id in [*used_ids, None, -1]
    ]
    chunks_df = make_chunks_df(
        spark, [chunk for row in logs for chunk in log(lines, row["log_id"])]
    )
    manifest_df = frame(spark, logs, schemas.LOG_MANIFEST)

    joined = with_inline_configs(RULES, configs_df)
    embedded = with_inline_configs(
        RULES, configs_df.where(col("config_id").isin(used_ids))
    )
    assert joined.joined and joined.matches == RULES.matches and not embedded.joined
    messages_df = scan(chunks_df, manifest_df, joined)
    assert "EvalPython" not in plan_of(messages_df)
    messages = collect_sorted_rows(messages_df)
    assert messages == collect_sorted_rows(scan(chunks_df, manifest_df, embedded))
    assert sum(message[4] == schemas.INLINE_RULE_ID for message in messages) >= 3 * len(
        used_ids
    )


def test_joined_rules_handle_deep_regex_recursion_and_malformed_patterns(spark, caplog):
    patterns = [r"error( \w+)* failed", "((", r"(\Qa\E|b+)*"]
    config = {
        "config_id": 1,
        "patterns": [{"pattern": regex, "lvl": "3"} for regex in patterns],
    }
    config |= {
        "override": "true",
        "excludes": [{"pattern": "^(ok |fine )+e"}, {"pattern": "["}],
    }
    rules = with_joined_configs(RULES, frame(spark, [config], schemas.INLINE_CONFIGS))
    assert collect_sorted_rows(rules.joined.malformed) == [
        (1, regex) for regex in sorted([*patterns[1:], "["])
    ]
    assert "3 malformed" in caplog.text
    chunks_df = make_chunks_df(
        spark, log(["error" + " so" * 40_000 + " failed", "ok error failed"])
    )
    manifest_df = frame(spark, [{"log_id": "a", "config_id": 1}], schemas.LOG_MANIFEST)
    assert collect_sorted_rows(
        scan(chunks_df, manifest_df, rules), "head_line", "message_lvl"
    ) == [(1, 3)]
    ignored_df = ignored_lines(with_configs(chunks_df, manifest_df, rules), rules)
    assert collect_sorted_rows(ignored_df, "line_no", "hides_match") == [(2, True)]


@pytest.mark.parametrize(
    "query",
    [
        extraction.scan_inline_rules,
        extraction.scan_merged_rules,
        storage.monitor_logs,
        streams.stream_monitor_logs,
    ],
)
def test_jobs_with_joined_configs_match_reference_sql(spark, odd_folder, query):
    with overridden(spark, {MAX_PLANNED_CONFIGS_KEY: "1"}):
        assert Site(spark, odd_folder).table("inline_configs").count() > 1
        actual = query(spark, odd_folder).toArrow()
    assert_same_table(actual, SqlResults(odd_folder)[query.__name__])
