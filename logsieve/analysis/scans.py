"""Reports on newly scanned messages, which are unique by log and first line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from logsieve.functions import tracebacks
from logsieve.functions.outcomes import has_level
from logsieve.functions.text import signature
from logsieve.operators.assembly import extract_fragments
from logsieve.plans.blocks import plan_blocks
from logsieve.plans.running import (
    add_running_aggregates_to_blocks,
    max_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet
from logsieve.schemas import ERROR, MESSAGE_KEY, WARNING


def collapse_repeats(messages: DataFrame) -> DataFrame:
    """Collapse consecutive messages with the same rule and signature, keeping the first."""
    rule_id = col("ops_message_pattern_id").alias("rule_id")
    messages = materialize(messages.select(*MESSAGE_KEY, rule_id, "message"))
    blocks = plan_blocks(messages, ["log_id"], ["head_line"]).assign(messages)
    keyed_blocks = blocks.with_columns(kind=struct("rule_id", signature("message")))
    with_previous = add_running_aggregates_to_blocks(
        keyed_blocks, previous=max_before(struct("head_line", "kind"))
    )
    run_start = when(~col("kind").eqNullSafe(col("previous.kind")), col("head_line"))
    runs = add_running_aggregates_to_blocks(
        with_previous.with_columns(begins=run_start), begun=max_before("begins")
    ).rows
    return (
        runs.groupBy("log_id", coalesce("begins", "begun").alias("first_head_line"))
        .agg(
            F.max("head_line").alias("last_head_line"),
            F.max("rule_id").alias("rule_id"),
            count("*").alias("repeats"),
            F.max(when(isnotnull("begins"), col("message"))).alias("message"),
        )
        .withColumnRenamed("first_head_line", "head_line")
    )


def retry_log_diff(messages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each log in the manifest with the previously opened log of the same file name.

    Returns one row per signature found in either log, labeled "new", "gone" or "kept".
    """
    order_cols = ["opened_at", "log_id"]
    named_logs = materialize(
        manifest.where(isnotnull("log_file")).select("log_file", *order_cols)
    )
    retries = (
        with_running_aggregates(
            named_logs,
            ["log_file"],
            order_cols,
            previous=max_before(struct(*order_cols)),
        )
        .where(isnotnull("previous"))
        .select(
            col("log_id").alias("retry"),
            col("previous.log_id").alias("previous_log_id"),
        )
    )
    exploded_pairs = retries.withColumn(
        "log_id", explode(array("retry", "previous_log_id"))
    )
    counts = messages.groupBy("log_id", signature("message").alias("signature")).count()
    is_retry = (col("log_id") == col("retry")).cast("long")
    comparison = (
        counts.join(exploded_pairs, "log_id")
        .groupBy("retry", "signature", "previous_log_id")
        .agg(
            F.sum(col("count") * (1 - is_retry)).alias("n_before"),
            F.sum(col("count") * is_retry).alias("n_after"),
        )
    )
    change_type = (
        when(col("n_before") == 0, "new")
        .when(col("n_after") == 0, "gone")
        .otherwise("kept")
    )
    return comparison.withColumnRenamed("retry", "log_id").withColumn(
        "difference", change_type
    )


def traceback_frames(chunks: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one row per stack frame of each traceback in the logs, with its 1-based `depth`.

    Frames are counted line by line, so even the traceback of an infinite recursion is never
    assembled into a single row.
    """
    is_head = isnotnull("head")
    is_traceback_line = when(is_head, tracebacks.is_traceback("message")).otherwise(
        tracebacks.is_frame("message")
    )
    lines = extract_fragments(chunks, rules).where(is_traceback_line)
    lines = lines.select(
        *MESSAGE_KEY, "last.line_no", "message", is_head.alias("is_head")
    )
    with_depth = with_running_aggregates(
        materialize(lines),
        MESSAGE_KEY,
        ["line_no"],
        in_traceback=max_before("is_head"),
        depth=sum_before(lit(1)),
        deeper=sum_after(lit(1)),
    )
    return with_depth.where("in_traceback").select(
        *MESSAGE_KEY,
        col("depth").cast("int"),
        *tracebacks.frame_fields("message"),
        (col("deeper") == 0).alias("innermost"),
    )


def new_signatures(messages: DataFrame, stored_messages: DataFrame) -> DataFrame:
    """Summarize the error and warning signatures in `messages` but not in `stored_messages`."""
    signature_stats = (
        messages.where(has_level(ERROR, WARNING))
        .groupBy(signature("message").alias("signature"))
        .agg(
            count("*").alias("messages"),
            count_distinct("log_id").alias("logs"),
            F.min("message_lvl").alias("worst_lvl"),
            F.min("message_time").alias("first_seen"),
            F.min(struct(*MESSAGE_KEY)).alias("example"),
        )
    )
    known_signatures = stored_messages.select(
        signature("message").alias("signature")
    ).distinct()
    example_cols = {f"example_{name}": col("example")[name] for name in MESSAGE_KEY}
    return (
        signature_stats.join(known_signatures, "signature", "anti")
        .withColumns(example_cols)
        .drop("example")
    )
