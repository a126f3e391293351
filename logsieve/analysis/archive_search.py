"""Search the archive for ad hoc patterns and trace each match to its source log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from logsieve.functions.matching import matched_text, rule_matches
from logsieve.plans.joins import join_salted
from logsieve.plans.running import max_before, min_after, with_running_aggregates
from logsieve.plans.scratch import stored
from logsieve.rules import MatchRule, RuleSet
from logsieve.rules.patterns import malformed
from logsieve.sources.archive import Archive


def search_archive(
    archive: Archive, patterns: Sequence[str], manifest: DataFrame
) -> DataFrame:
    """Return one row per `pattern` and matching archived `line`, using match rule semantics.

    `file_line` is the line number in `log_file`, and `line_no` is the line number in the source log
    `log_id`, whose `task_id` comes from the manifest. `matched` is the first match. If the archive
    records no source log for a line, the file name is used. Malformed patterns raise ValueError.

    All patterns are evaluated in one scan. Only matches and the logs' first lines are shuffled.
    """
    if invalid_patterns := malformed(archive.spark, patterns):
        raise ValueError(f"Malformed patterns: {sorted(invalid_patterns)}")
    rules = RuleSet(tuple(map(MatchRule, dict.fromkeys(patterns))))
    lines = archive.read_with_logs().withColumn("execname", lit(None).cast("string"))
    line = col("line")

    def to_match_struct(rule: Column) -> Column:
        return struct(
            rule.pattern.alias("pattern"), matched_text(line, rule).alias("matched")
        )

    matches = transform(rule_matches(line, rules).rule, to_match_struct)
    # Keep lines that mark the start of a log, even if they have no match.
    match_or_start = F.filter(
        array(matches), lambda arr: (size(arr) > 0) | isnotnull("log_id")
    )
    events = lines.withColumn("finds", explode(match_or_start))
    matched_line = when(size("finds") > 0, line).alias("line")
    events = stored(
        events.select("name", "line_no", "log_id", "finds", matched_line), "finds"
    )

    tasks = manifest.select("log_id", "task_id")
    results = join_salted(
        _with_log_positions(events), tasks, ["log_id"], "left"
    ).select("*", inline("finds"))
    return results.withColumnRenamed("name", "log_file").select(
        "pattern",
        "log_file",
        "file_line",
        "line",
        "matched",
        "log_id",
        "line_no",
        "task_id",
    )


def _with_log_positions(events: DataFrame) -> DataFrame:
    """Return the matches with their `file_line`, `log_id` and `line_no` within that log.

    A section runs from one line with a non-null `log_id` up to the next such line.
    """
    position = col("line_no")
    section = col("section")
    section_start = when(isnotnull("log_id"), position)
    boundaries = {
        "previous": max_before(section_start),
        "next": min_after(section_start),
    }
    sectioned = with_running_aggregates(events, ["name"], ["line_no"], **boundaries)
    sectioned = stored(
        sectioned.withColumn("section", coalesce(section_start, "previous", lit(1))),
        "placed",
    )

    log_window = Window.partitionBy("name", "log_id").orderBy("section")
    line_offset = F.sum(col("next") - section).over(
        log_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sections = sectioned.where(isnotnull("log_id"))
    sections = sections.select(
        "name", "section", "log_id", line_offset.alias("earlier")
    )
    matches = sectioned.where(size("finds") > 0).drop("log_id")
    return join_salted(matches, sections, ["name", "section"], "left").select(
        "name",
        position.alias("file_line"),
        "line",
        "finds",
        coalesce("log_id", "name").alias("log_id"),
        (coalesce("earlier", lit(0)) + position - section + 1).alias("line_no"),
    )
