"""Suggest catalog rules based on how log phrases correlate with task outcomes.

A phrase is a word bigram or trigram, and only phrases in the literal part of a line template are
candidates. A phrase from unmatched lines becomes a match rule if its logs fail significantly more
often than the baseline. A phrase from error lines becomes an ignore rule if its logs clearly do
not. Both are evaluated on every line they would match or suppress. Only the best phrase for each
line signature is selected, and phrases subsumed by one with wider coverage are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from logsieve.functions.matching import is_ignored
from logsieve.functions.text import signature
from logsieve.learning.templates import learn_templates, line_shape
from logsieve.operators.assembly import label_lines
from logsieve.operators.lines import Chunks, arrange_chunks
from logsieve.plans.joins import join_salted
from logsieve.plans.running import min_after, sum_after, with_running_aggregates
from logsieve.plans.scratch import materialize
from logsieve.rules.model import GLOBAL_SCOPE, RuleSet
from logsieve.schemas import ERROR, WARNING

_WORD, _EDGE = r"\p{L}{2,}+", r"[\p{L}#_]"
_PHRASE_KEY = ["kind", "phrase"]

# Mask templates more aggressively than for display, since an unmasked variable could become a rule.
_MIN_LITERAL_SHARE = 0.5

# Confidence z-score. Thousands of phrases are tested, so the usual 2 would admit false positives.
_CAUTION = 3.0

# An error is harmless if, with confidence, it fails under this fraction of otherwise good tasks.
_HARMLESS_EXCESS = 0.25


def suggest_rules(
    chunks: DataFrame, rules: RuleSet, outcomes: DataFrame, min_logs: int = 5
) -> DataFrame:
    """Return one row per suggested rule, in catalog format, with its supporting evidence.

    `outcomes` has a `log_id` and whether its task `failed`. A match rule gets level 1 if most of
    its logs are confidently expected to fail, and 2 otherwise. A rule is scoped to an executable if
    all its logs ran it. `number_of_lines` includes the indented lines that usually follow.
    """
    outcomes = materialize(outcomes)
    (base_rate,) = outcomes.agg(avg(col("failed").cast("int"))).first()
    lines = materialize(_classify_lines(arrange_chunks(chunks).join(outcomes), rules))
    candidate_lines = lines.where(isnotnull("kind"))

    # Extract phrases once per distinct signature, then join to the logs on its hash (`wording`).
    shortest_line = F.min(struct(F.length("line"), "line")).alias("example")
    signatures = candidate_lines.groupBy("kind", "wording").agg(
        shortest_line, bool_or(col("lvl") != ERROR).alias("not_error")
    )
    signatures = materialize(signatures)
    phrases = materialize(
        signatures.select(
            "wording", "kind", _explode_phrases(signature("example.line"))
        )
    )
    occurrences = materialize(
        candidate_lines.select("wording", "log_id", "failed", "execname").distinct()
    )

    shapes = candidate_lines.select("kind", line_shape("line").alias("shape"))
    templates = learn_templates(shapes, min_literal_share=_MIN_LITERAL_SHARE).by_shape
    literal_phrases = (
        shapes.distinct()
        .join(templates, "shape")
        .select("kind", _explode_phrases(col("template")))
    )
    protected = _get_protected_wordings(signatures, occurrences, base_rate or 0.0)
    excluded = phrases.join(protected, "wording", "semi").where(col("kind") == "ignore")
    candidates = literal_phrases.subtract(excluded.select(_PHRASE_KEY))
    phrases = materialize(join_salted(phrases, candidates, _PHRASE_KEY, "semi"))
    phrase_logs = (
        join_salted(occurrences, phrases, ["wording"]).drop("wording").distinct()
    )
    significant = _find_significant_phrases(
        materialize(phrase_logs), base_rate or 0.0, min_logs
    )

    best_phrases = _select_best_phrases(
        materialize(join_salted(phrases, significant, _PHRASE_KEY))
    )
    examples = (
        best_phrases.join(signatures, "wording")
        .groupBy(_PHRASE_KEY)
        .agg(F.min("example").line.alias("example"))
    )
    suggested = significant.join(examples, _PHRASE_KEY)
    return suggested.join(
        _most_common_line_counts(lines, best_phrases), _PHRASE_KEY, "left"
    ).select(
        "kind",
        concat(lit(r"\b"), "phrase", lit(r"\b")).alias("pattern"),
        "lvl",
        "number_of_lines",
        "execname",
        "failed_logs",
        (col("logs") - col("failed_logs")).alias("good_logs"),
        "example",
    )


def _classify_lines(chunks: Chunks, rules: RuleSet) -> DataFrame:
    """Return all lines, each tagged with the `kind` of rule it is a candidate for, if any."""
    ignored = is_ignored("line", rules).alias("ignored")
    lines = label_lines(
        chunks, rules, ["line", "failed", "execname", "rule.lvl", ignored]
    )
    unmatched = isnull("head_line") & ~col("ignored")
    indented = col("line").rlike(r"^[ \t]++\S")
    kind = when(unmatched & ~indented, "match").when(isnotnull("lvl"), "ignore")
    derived_cols = {
        "kind": kind,
        "wording": xxhash64(kind, signature("line")),
        "indented": indented,
    }
    output_cols = [
        "log_id",
        "line_no",
        "line",
        "failed",
        "execname",
        "lvl",
        *derived_cols,
    ]
    return lines.withColumns(derived_cols).select(output_cols)


def _explode_phrases(text: Column) -> Column:
    """Explode the text into one row per distinct `phrase`, using a lookahead to find overlaps."""
    patterns = (
        rf"(?<!{_EDGE})(?=({' '.join([_WORD] * n)})(?!{_EDGE}))" for n in (2, 3)
    )
    matches = (
        regexp_extract_all(F.lower(text), lit(pattern), 1) for pattern in patterns
    )
    return explode(array_union(*matches)).alias("phrase")


def _get_protected_wordings(
    signatures: DataFrame, occurrences: DataFrame, base_rate: float
) -> DataFrame:
    """Return signatures that must not be ignored: non-errors and errors correlated with failure."""
    by_signature = occurrences.drop("execname").distinct().groupBy("wording")
    lower, _ = _wilson_interval(count_if("failed"), count("*"))
    harmful = by_signature.agg(lower.alias("low")).where(col("low") > base_rate)
    return (
        signatures.where("not_error").select("wording").union(harmful.select("wording"))
    )


def _select_best_phrases(candidates: DataFrame) -> DataFrame:
    """Select each signature's widest-coverage `phrase` among those strongest for any signature.

    A phrase is therefore dropped if all of its signatures also have a wider shortlisted phrase.
    """

    def top_phrase(df: DataFrame, *rank_cols: Column | str) -> DataFrame:
        top_ranked = F.max(struct(*rank_cols, F.length("phrase"), "phrase")).phrase
        return df.groupBy("kind", "wording").agg(top_ranked.alias("phrase"))

    coverage = candidates.groupBy(_PHRASE_KEY).agg(count("*").alias("width"))
    strongest = coverage.join(top_phrase(candidates, "strength"), _PHRASE_KEY, "semi")
    return materialize(
        top_phrase(join_salted(candidates, strongest, _PHRASE_KEY), "width").drop(
            "kind"
        )
    )


def _find_significant_phrases(
    phrase_logs: DataFrame, base_rate: float, min_logs: int
) -> DataFrame:
    """Return statistically significant phrases with their rule level, scope and `strength`."""
    per_log = phrase_logs.select("kind", "phrase", "log_id", "failed").distinct()
    counts = per_log.groupBy("kind", "phrase").agg(
        count("*").alias("logs"), count_if("failed").alias("failed_logs")
    )
    lower, upper = _wilson_interval(col("failed_logs"), col("logs"))
    is_match = col("kind") == "match"
    harmless_rate = base_rate + (1 - base_rate) * _HARMLESS_EXCESS
    strength = when(is_match, lower - base_rate).when(
        lower <= base_rate, harmless_rate - upper
    )
    level = when(is_match, when(lower > 0.5, ERROR).otherwise(WARNING))
    significant = counts.withColumns({"strength": strength, "lvl": level}).where(
        (col("strength") > 0) & (col("logs") >= min_logs)
    )

    top_executables = (
        phrase_logs.withColumn("execname", explode(split("execname", ",")))
        .groupBy("kind", "phrase", "execname")
        .agg(count_distinct("log_id").alias("logs"))
        .groupBy("kind", "phrase")
        .agg(F.max(struct("logs", "execname")).alias("top"))
    )
    in_all_logs = col("top.logs") == col("logs")
    scope = when(in_all_logs, col("top.execname")).otherwise(GLOBAL_SCOPE)
    scoped = significant.join(top_executables, ["kind", "phrase"], "left").withColumn(
        "execname", scope
    )
    return materialize(scoped.drop("top"))


def _wilson_interval(hits: Column, trials: Column) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval for a proportion."""
    z_squared = _CAUTION**2
    centre = (hits + z_squared / 2) / (trials + z_squared)
    margin = (
        sqrt(hits * (1 - hits / trials) + z_squared / 4)
        * _CAUTION
        / (trials + z_squared)
    )
    return centre - margin, centre + margin


def _most_common_line_counts(lines: DataFrame, best_phrases: DataFrame) -> DataFrame:
    """Return each match phrase's most common `number_of_lines`, including its indented lines."""
    line_no = col("line_no")
    line_flags = lines.withColumn("colon", col("line").endswith(":").cast("int")).drop(
        "line"
    )
    with_bounds = with_running_aggregates(
        line_flags,
        ["log_id"],
        ["line_no"],
        next_outside=min_after(when(~col("indented"), line_no)),
        remaining=sum_after(lit(1)),
    )
    block_length = coalesce(col("next_outside") - line_no, col("remaining") + 1)
    # A trailing colon already extends the message by one line.
    length = greatest(block_length - col("colon"), lit(1)).alias("length")
    head_counts = (
        with_bounds.where(col("kind") == "match")
        .groupBy("kind", "wording", length)
        .count()
    )
    length_counts = (
        head_counts.join(best_phrases, "wording")
        .groupBy(*_PHRASE_KEY, "length")
        .sum("count")
    )
    most_common = F.min(struct(-col("sum(count)"), "length")).length
    return length_counts.groupBy(_PHRASE_KEY).agg(most_common.alias("number_of_lines"))
