"""Rule diagnostics: find invalid, unused, shadowed and missing rules for a set of logs."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    bool_or,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from logsieve.functions import matching
from logsieve.functions.outcomes import failed
from logsieve.functions.text import signature, trim_end
from logsieve.operators.assembly import assemble_messages, label_lines
from logsieve.operators.classify import find_hits
from logsieve.operators.lines import (
    arrange_chunks,
    clean_chunks,
    deduplicate_chunks,
    split_lines,
)
from logsieve.plans.scratch import materialize
from logsieve.rules import Catalog, RuleSet, load_filters, patterns
from logsieve.rules.loading import ENABLED, collect_rules
from logsieve.rules.model import GLOBAL_SCOPE
from logsieve.schemas import ERROR, MESSAGE_KEY


def validate_rules(catalog: Catalog, chunks: DataFrame) -> DataFrame:
    """Validate all rules, including disabled ones, and return one row per rule and problem.

    The problem codes are "no_pattern", "malformed", "bad_flag" and "unknown_scope" (no chunk comes
    from the rule's executable).
    """

    def normalize_rules(
        df: DataFrame, kind: str, rule_id: Column, pattern_col: str
    ) -> DataFrame:
        selected = df.select(
            lit(kind), rule_id.cast("long"), pattern_col, "execname", "used"
        )
        return selected.toDF("kind", "rule_id", "pattern", "execname", "used")

    regex_rules = normalize_rules(catalog.matches, "match", col("id"), "pattern").union(
        normalize_rules(catalog.ignores, "ignore", lit(None), "pattern")
    )
    rules = regex_rules.union(
        normalize_rules(catalog.filters, "filter", col("seq"), "replace_pattern")
    )
    regexes = (
        row.pattern
        for row in collect_rules(regex_rules.select("pattern"))
        if row.pattern
    )
    malformed_patterns = sorted(patterns.malformed(chunks.sparkSession, regexes))

    execnames = chunks.select("execname").distinct()
    executables = execnames.select(
        explode(split("execname", ",")).alias("running")
    ).distinct()
    pattern = col("pattern")
    scope = col("execname")
    problems = array(
        when(pattern.isNull() | (pattern == ""), "no_pattern"),
        when((col("kind") != "filter") & pattern.isin(malformed_patterns), "malformed"),
        when(isnull("used") | ~col("used").isin(ENABLED, "n"), "bad_flag"),
        when(isnull("running") & ~scope.eqNullSafe(GLOBAL_SCOPE), "unknown_scope"),
    )
    return rules.join(executables, scope == col("running"), "left").select(
        "kind",
        "rule_id",
        pattern,
        scope,
        explode(array_compact(problems)).alias("problem"),
    )


def rules_in_scope(chunks: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the match rules that apply to each log, with a 1-based `ordinal` for tie-breaking."""
    scopes = chunks.select("log_id", *matching.scope_columns(rules)).distinct()
    scoped_rules = scopes.withColumn(
        "traceback_ordinal", matching.traceback_ordinal(rules)
    ).select(
        "*", posexplode(matching.applicable_match_rules(rules)).alias("place", "rule")
    )
    return scoped_rules.select(
        "log_id",
        "execname",
        "rule.rule_id",
        (col("place") + 1).alias("ordinal"),
        "rule.lvl",
        col("rule.number_of_lines").cast("int").alias("number_of_lines"),
        "rule.only_matched",
        col("rule.ordinal").eqNullSafe(col("traceback_ordinal")).alias("is_traceback"),
    )


def ignored_lines(chunks: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the lines suppressed by ignore rules.

    `hides_match` is true if a match rule also matches the line. `in_message` is true if the line
    was still included in a message that started earlier.
    """
    ignored_line = when(matching.is_ignored("line", rules), col("line")).alias("line")
    lines = label_lines(
        chunks, rules, [ignored_line, (size("matches") > 0).alias("hides_match")]
    )
    return lines.where(isnotnull("line")).select(
        "log_id",
        "line_no",
        "line",
        "hides_match",
        isnotnull("head_line").alias("in_message"),
    )


def rule_usage(chunks: DataFrame, catalog: Catalog) -> DataFrame:
    """Count each match rule's matched lines, lines won, messages and logs with messages."""
    matching_ids = col("matches.rule.rule_id").alias("matching")
    winner_id = col("rule.rule_id").alias("winner")
    # Every hit either starts a message or continues one, so only message lines are needed.
    message_lines = label_lines(
        chunks, catalog.load(), [matching_ids, winner_id], all_lines=False
    )
    hits = message_lines.where(isnotnull("winner"))
    is_winner = col("rule_id") == col("winner")
    per_log = (
        hits.withColumn("rule_id", explode("matching"))
        .groupBy("rule_id", "log_id")
        .agg(
            count("*").alias("matched_lines"),
            count_if(is_winner).alias("won_lines"),
            count_if(is_winner & (col("line_no") == col("head_line"))).alias(
                "messages"
            ),
        )
    )
    totals = per_log.groupBy("rule_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("matched_lines", "won_lines", "messages")
        ),
        count_if(col("messages") > 0).alias("logs"),
    )
    all_rule_ids = catalog.matches.select(col("id").alias("rule_id"))
    return all_rule_ids.join(totals, "rule_id", "left").fillna(0)


def rule_overlap(chunks: DataFrame, rules: RuleSet) -> DataFrame:
    """Count how often each rule shadows another, and flag whether that `downgrades` the severity."""
    hits = find_hits(split_lines(clean_chunks(chunks, rules)), rules)
    overlaps = hits.select(
        "log_id",
        "rule",
        array_min("matches.start").alias("start"),
        explode("matches").alias("loser"),
    ).where(col("loser.rule.ordinal") != col("rule.ordinal"))
    return overlaps.groupBy(
        col("rule.rule_id").alias("winner_id"),
        col("loser.rule.rule_id").alias("loser_id"),
    ).agg(
        count("*").alias("lines"),
        count_distinct("log_id").alias("logs"),
        count_if(col("loser.start") == col("start")).alias("tied_lines"),
        bool_or(col("rule.lvl") > col("loser.rule.lvl")).alias("downgrades"),
    )


def ignore_rule_audit(chunks: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the lines each enabled ignore rule matches, and the hits and errors it suppresses."""
    rules = catalog.load()
    lines = split_lines(clean_chunks(chunks, rules))
    nonempty_matches = F.filter(
        array(matching.matching_ignore_rules("line", rules)), lambda x: size(x) > 0
    )
    suppressed_lines = lines.withColumn("by", explode(nonempty_matches)).select(
        "by",
        matching.leftmost_rule(matching.rule_matches("line", rules)).lvl.alias(
            "hidden_lvl"
        ),
    )
    hides_match = isnotnull("hidden_lvl")
    counts = (
        suppressed_lines.withColumn("rule", explode("by"))
        .groupBy("rule.pattern", col("rule.scope").alias("execname"))
        .agg(
            count("*").alias("matched_lines"),
            count_if(hides_match).alias("hidden_hits"),
            count_if(col("hidden_lvl") == ERROR).alias("hidden_errors"),
            count_if(hides_match & (size("by") == 1)).alias("hidden_alone"),
        )
    )
    join_keys = ["pattern", "execname"]
    enabled_rules = (
        catalog.ignores.where(col("used") == ENABLED)
        .select(join_keys)
        .dropna()
        .distinct()
    )
    return enabled_rules.join(counts, join_keys, "left").fillna(0)


def filter_effect(chunks: DataFrame, filters: DataFrame) -> DataFrame:
    """Measure how much text each replacement rule changes when the rules are applied in order."""

    def apply_filter(acc: Column, rule: Column) -> Column:
        matched_chars = length(acc.text) - length(F.replace(acc.text, rule.find))
        match_count = (matched_chars / length(rule.find)).cast("long")
        effect = struct(
            rule.seq.alias("seq"),
            match_count.alias("replacements"),
            (matched_chars - match_count * length(rule.replacement)).alias(
                "chars_removed"
            ),
        )
        updated_state = struct(
            F.replace(acc.text, rule.find, rule.replacement).alias("text"),
            array_append(acc.effects, effect).alias("effects"),
        )
        return when(contains(acc.text, rule.find), updated_state).otherwise(acc)

    empty_effects = array().cast(
        "ARRAY<STRUCT<seq: LONG, replacements: LONG, chars_removed: LONG>>"
    )
    initial_state = struct(
        trim_end("text").alias("text"), empty_effects.alias("effects")
    )
    final_state = aggregate(
        matching.applicable_filters(load_filters(filters)), initial_state, apply_filter
    )
    # Deduplicate redelivered chunks after computing the metrics, so only the metrics are shuffled.
    effects = chunks.select("*", inline(final_state.effects))
    totals = (
        deduplicate_chunks(effects, "seq", "replacements", "chars_removed")
        .groupBy("seq")
        .agg(
            F.sum("replacements").alias("replacements"),
            count("*").alias("chunks"),
            count_distinct("log_id").alias("logs"),
            F.sum("chars_removed").alias("chars_removed"),
        )
    )
    return filters.select("seq").join(totals, "seq", "left").fillna(0)


def with_all_matches_enabled(catalog: Catalog) -> Catalog:
    """Return a copy of the catalog with every match rule enabled."""
    return replace(catalog, matches=catalog.matches.withColumn("used", lit(ENABLED)))


def rule_change_impact(
    chunks: DataFrame, old_rules: RuleSet, new_rules: RuleSet
) -> DataFrame:
    """Return the messages "added", "removed" or "changed" by switching to `new_rules`."""
    arranged_chunks = arrange_chunks(chunks)

    def scan_messages(rules: RuleSet, side: str) -> DataFrame:
        result = struct(
            "head.rule_id", "message", (col("last.owed") == 0).alias("complete")
        )
        return assemble_messages(arranged_chunks, rules).select(
            *MESSAGE_KEY, result.alias(side)
        )

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    joined = scan_messages(old_rules, "old").join(
        scan_messages(new_rules, "new"), MESSAGE_KEY, "full"
    )
    return joined.where(~col("old").eqNullSafe(col("new"))).select(
        *MESSAGE_KEY,
        change_type.alias("difference"),
        col("old.rule_id").alias("old_rule_id"),
        col("new.rule_id").alias("new_rule_id"),
        col("old.message").alias("old_message"),
        col("new.message").alias("new_message"),
    )


def log_outcomes(chunks: DataFrame, manifest: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the task's `failed` flag for each log that has chunks and whose task has finished."""
    finished_tasks = tasks.where(isnotnull("status")).select(
        "task_id", failed().alias("failed")
    )
    logs_with_chunks = manifest.join(chunks.select("log_id").distinct(), "log_id")
    return logs_with_chunks.join(finished_tasks, "task_id").select("log_id", "failed")


def rule_candidates(
    chunks: DataFrame,
    rules: RuleSet,
    outcomes: DataFrame,
    min_logs: int = 2,
    min_ratio: int = 2,
) -> DataFrame:
    """Find line signatures that no rule covers and that are more common in logs of failed tasks.

    `ratio` is a signature's share of failed logs divided by its share of successful logs, with
    add-one (Laplace) smoothing.
    """
    outcomes = materialize(outcomes)
    total_failed, total_succeeded = outcomes.agg(
        count_if("failed"), count_if(~col("failed"))
    ).first()
    line_signature = when(~matching.is_ignored("line", rules), signature("line")).alias(
        "signature"
    )
    lines = label_lines(
        arrange_chunks(chunks).join(outcomes), rules, [line_signature, "failed"]
    )
    counts = (
        lines.where(isnull("head_line") & isnotnull("signature"))
        .select("signature", "log_id", "failed")
        .distinct()
        .groupBy("signature")
        .agg(
            count_if("failed").alias("failed_logs"),
            count_if(~col("failed")).alias("good_logs"),
        )
    )
    numerator = (col("failed_logs") + 1).cast("decimal(18,0)") * (total_succeeded + 2)
    denominator = (col("good_logs") + 1).cast("decimal(18,0)") * (total_failed + 2)
    candidates = counts.where(
        (col("failed_logs") >= min_logs) & (numerator >= denominator * min_ratio)
    )
    return candidates.withColumn(
        "ratio", numerator.cast("double") / denominator.cast("double")
    )
