"""Numeric readings that rules extract from log lines, such as noise levels and run times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_substr,
    try_divide,
)

from logsieve.functions.times import parse_timestamp
from logsieve.operators.assembly import extract_fragments
from logsieve.plans.running import lower_medians
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet
from logsieve.schemas import MESSAGE_KEY

_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def extract_readings(chunks: DataFrame, rules: RuleSet) -> DataFrame:
    """Extract the first number, if finite, from each message produced by an `only_matched` rule."""
    rule_ids = [
        r.rule_id for r in rules.matches if r.only_matched and r.number_of_lines > 0
    ]
    # These messages consist of a single fragment, so no assembly is needed.
    fragments = extract_fragments(chunks, rules).where(
        col("head.rule_id").isin(rule_ids)
    )
    readings = fragments.select(
        *MESSAGE_KEY,
        "last.task_id",
        coalesce(parse_timestamp("last.stamp"), "last.ingest_time").alias(
            "message_time"
        ),
        "head.rule_id",
        regexp_substr("message", lit(_NUMBER_PATTERN)).cast("double").alias("reading"),
    )
    return readings.where(F.abs("reading") < float("inf"))


def score_readings(readings: DataFrame) -> DataFrame:
    """Add a `score`: each reading's signed deviation from its rule's median, divided by the MAD.

    The median and MAD (median absolute deviation) are both exact. The score is null if the MAD is
    zero, as it is when most of a rule's readings are identical.
    """
    readings = materialize(readings)

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = lower_medians(
            df.groupBy("rule_id", value_col).count(), ["rule_id"], value_col
        )
        # Safe to broadcast: there is one row per rule, and the number of rules is bounded.
        per_rule = broadcast(
            materialize(medians.select("rule_id", col(value_col).alias(output_col)))
        )
        return df.join(per_rule, "rule_id")

    deviation = col("reading") - col("rule_median")
    centred = with_median(readings, "reading", "rule_median").withColumn(
        "distance", F.abs(deviation)
    )
    return with_median(centred, "distance", "rule_spread").select(
        *readings.columns,
        "rule_median",
        "rule_spread",
        try_divide(deviation, col("rule_spread")).alias("score"),
    )
