"""Mine log line templates by classifying each token as a literal or a variable.

Tokens containing a digit are always variables. Any other token is a variable if enough other
templates differ from its own at only that position. These neighbours are found by grouping on a
hash of all the other tokens, which avoids pairwise template comparisons.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_remove,
    ceil,
    col,
    collect_set,
    count,
    inline,
    lit,
    log2,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from logsieve.plans.joins import join_salted, prepare_for_skew_join
from logsieve.plans.scratch import materialize

TEMPLATES_SCHEMA = "template STRING, template_lines BIGINT"

WILDCARD = "<*>"

# A token stays literal if its frequency exceeds this multiple of the mean across its variants.
_DOMINANCE = 4


@dataclass(frozen=True)
class LineTemplates:
    """The learned `templates` with their counts, and a lookup from line `shape` to template."""

    templates: DataFrame
    by_shape: DataFrame

    def apply(self, lines: DataFrame) -> DataFrame:
        """Replace `shape` with `template` and `template_lines`, dropping lines of unknown shape."""
        return join_salted(lines, self.by_shape, ["shape"]).drop("shape")


def learn_templates(
    lines: DataFrame, min_variants: int = 3, min_literal_share: float = 0.85
) -> LineTemplates:
    """Learn templates from the `shape` column (see `line_shape`) of all non-blank lines.

    A position is variable if it has at least `min_variants` distinct tokens. Masking one position
    can reveal others, so this iterates until convergence. At least `min_literal_share` of all
    tokens without a digit stay literal: merges that mask the fewest tokens per eliminated template
    are applied first.
    """
    shape_counts = lines.groupBy("shape").agg(count("*").alias("lines"))
    shapes = (
        materialize(shape_counts)
        .where(col("shape") != "")
        .withColumn("template", col("shape"))
    )
    literal_count = size(array_remove(split("shape", " "), WILDCARD))
    (total_literals,) = shapes.agg(F.sum(literal_count * col("lines"))).first()
    budget = (1 - min_literal_share) * (total_literals or 0)

    while True:
        positions = materialize(
            _find_variable_positions(_template_counts(shapes), min_variants)
        )
        selected_tiers = []
        for cost_tier, cost in sorted(
            positions.groupBy("price").sum("template_lines").collect()
        ):
            if cost <= budget:
                selected_tiers.append(cost_tier)
                budget -= cost
        if not selected_tiers:
            break
        shapes = materialize(
            _mask_tokens(shapes, positions.where(col("price").isin(selected_tiers)))
        )

    templates = _template_counts(shapes)
    by_shape = shapes.join(prepare_for_skew_join(templates), "template").drop("lines")
    return LineTemplates(templates, materialize(by_shape))


def line_shape(line: Column | str) -> Column:
    """Normalize spaces and tabs, and replace each token containing a digit with a wildcard."""
    normalized = trim(regexp_replace(line, r"[ \t]{2,}+|\t", " "))
    return regexp_replace(normalized, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)


def _template_counts(shapes: DataFrame) -> DataFrame:
    return shapes.groupBy("template").agg(F.sum("lines").alias("template_lines"))


def _find_variable_positions(templates: DataFrame, min_variants: int) -> DataFrame:
    """Find literal tokens that are likely variables. `price` ranks the cost of masking them."""

    def build_token_struct(token: Column, pos: Column) -> Column:
        token_hash = xxhash64(pos, token).alias("mark")
        return struct(pos.alias("place"), token_hash, (token == WILDCARD).alias("wild"))

    tokens = transform(split("template", " "), build_token_struct)
    combined_hash = aggregate(
        "tokens.mark", lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)
    )
    positions = (
        templates.withColumn("tokens", tokens)
        .select(
            "tokens",
            "template_lines",
            _template_key(),
            combined_hash.alias("all_marks"),
        )
        .select("template_lines", "key", "all_marks", inline("tokens"))
        .withColumn("context", col("all_marks").bitwiseXOR(col("mark")))
    )
    line_count = col("template_lines")
    variants = col("variants")
    total = col("total")
    contexts = positions.groupBy("context", "place").agg(
        count("*").alias("variants"),
        F.sum(line_count).alias("total"),
        F.sum(when(col("wild"), line_count).otherwise(0)).alias("already_wild"),
    )
    variable_contexts = prepare_for_skew_join(contexts.where(variants >= min_variants))
    candidates = positions.join(variable_contexts, ["context", "place"])
    cost_tier = ceil(log2((total - col("already_wild")) / (variants - 1)) * 4).alias(
        "price"
    )
    variables = candidates.where(
        ~col("wild") & (line_count <= total / variants * _DOMINANCE)
    )
    return variables.select("key", "place", "template_lines", cost_tier)


def _mask_tokens(shapes: DataFrame, positions: DataFrame) -> DataFrame:
    masks = positions.groupBy("key").agg(collect_set("place").alias("places"))
    tokens = transform(
        split("template", " "),
        lambda token, pos: when(array_contains("places", pos), WILDCARD).otherwise(
            token
        ),
    )
    with_masks = shapes.select("*", _template_key()).join(
        prepare_for_skew_join(masks), "key", "left"
    )
    return with_masks.select(
        "shape", "lines", array_join(tokens, " ").alias("template")
    )


def _template_key() -> Column:
    """Hash the template, which may be very long, into a compact join key for its token rows."""
    return xxhash64("template").alias("key")
