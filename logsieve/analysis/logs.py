"""Reports on raw log text, such as error context, log tails and ingestion gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    log,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from logsieve.functions.matching import clean_text
from logsieve.functions.outcomes import failed
from logsieve.functions.text import is_shared_log, lines_of, signature
from logsieve.functions.times import micros_between, time_slot
from logsieve.operators.assembly import label_lines
from logsieve.operators.lines import (
    CHUNK_KEY,
    arrange_chunks,
    deduplicate_chunks,
    number_lines,
    owning_task_id,
    with_chunk_time,
)
from logsieve.plans.joins import join_null_safe, join_salted, prepare_for_skew_join
from logsieve.plans.running import (
    add_running_aggregates_to_blocks,
    lower_medians,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from logsieve.plans.scratch import materialize
from logsieve.rules import RuleSet
from logsieve.schemas import ERROR, MESSAGE_KEY


def error_context(
    chunks: DataFrame, rules: RuleSet, context_lines: int = 3
) -> DataFrame:
    """Return up to `context_lines` lines on each side of an error, with their signed `distance`."""
    labelled_lines = label_lines(
        chunks, rules, ["line", "rule.lvl"], all_lines=False, margin=context_lines
    )
    lines = materialize(labelled_lines)
    starts_error = (col("line_no") == col("head_line")) & (col("lvl") == ERROR)
    errors = (
        lines.where(isnotnull("head_line"))
        .groupBy(MESSAGE_KEY)
        .agg(
            F.max("line_no").alias("last_line"), bool_or(starts_error).alias("is_error")
        )
        .where("is_error")
    )
    distance = col("distance")
    boundary_line = when(distance < 0, col("head_line")).otherwise(col("last_line"))
    distances = array_remove(sequence(lit(-context_lines), lit(context_lines)), 0)
    exploded = errors.withColumn("distance", explode(distances))
    context_keys = exploded.withColumn("line_no", boundary_line + distance)
    context = context_keys.join(
        lines.select("log_id", "line_no", "line"), ["log_id", "line_no"]
    )
    return context.select(*MESSAGE_KEY, "line_no", "distance", "line")


def failed_log_tails(
    chunks: DataFrame,
    manifest: DataFrame,
    tasks: DataFrame,
    rules: RuleSet,
    num_lines: int = 10,
) -> DataFrame:
    """Return the last lines of each failed task's logs, whether or not they match a rule."""
    failures = tasks.where(failed()).select("task_id", "status")
    logs = manifest.select("log_id", "task_id").join(failures, "task_id")
    failed_task_chunks = arrange_chunks(chunks.drop("task_id")).join(logs)
    with_lines = failed_task_chunks.with_columns(
        lines=lines_of(clean_text("text", rules))
    )
    with_counts = with_lines.with_columns(count=size("lines"))
    with_offsets = add_running_aggregates_to_blocks(
        with_counts, before=sum_before("count"), after=sum_after("count")
    ).rows
    lines = with_offsets.where(col("after") < num_lines).select(
        "*", posexplode("lines")
    )
    tails = lines.select(
        "log_id",
        (col("before") + col("pos") + 1).alias("line_no"),
        (col("after") + col("count") - col("pos")).cast("int").alias("from_end"),
        col("col").alias("line"),
        "task_id",
        "status",
    )
    return tails.where(col("from_end") <= num_lines)


def split_shared_logs(chunks: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the lines of shared logs with their task and per-task line number, `task_line`."""
    cleaned = chunks.withColumn("lines", lines_of(clean_text("text", rules)))
    # Non-shared chunks still count towards the line numbers, but their text need not be shuffled.
    projected = cleaned.select(
        *CHUNK_KEY,
        owning_task_id().alias("task_id"),
        size("lines").alias("count"),
        when(is_shared_log("log_file"), col("lines")).alias("lines"),
    )
    with_log_offsets = add_running_aggregates_to_blocks(
        arrange_chunks(projected), in_log=sum_before("count")
    )
    shared_chunks = materialize(with_log_offsets.release().where(isnotnull("lines")))
    with_task_offsets = with_running_aggregates(
        shared_chunks, ["log_id", "task_id"], ["chunk_seq"], in_task=sum_before("count")
    )
    return with_task_offsets.select("*", posexplode("lines")).select(
        "log_id",
        (col("in_log") + col("pos") + 1).alias("line_no"),
        "task_id",
        (col("in_task") + col("pos") + 1).alias("task_line"),
        col("col").alias("line"),
    )


def log_silences(
    chunks: DataFrame, gap_threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each log's ingestion gaps longer than `gap_threshold`, with the preceding chunk.

    Such a gap cannot fit inside a time bucket of that width, so only the buckets need sorting.
    """
    bucket = time_slot(col("ingest_time"), gap_threshold).alias("slot")
    buckets = chunks.groupBy("log_id", bucket).agg(
        F.min("ingest_time").alias("first"),
        F.max(struct("ingest_time", "chunk_seq", "text")).alias("last"),
    )
    gaps = buckets.select(
        "log_id",
        col("last.ingest_time").alias("silent_from"),
        lead("first")
        .over(Window.partitionBy("log_id").orderBy("slot"))
        .alias("silent_until"),
        col("last.chunk_seq").alias("last_chunk_seq"),
        col("last.text").alias("last_text"),
    )
    return gaps.where(col("silent_until") - col("silent_from") > lit(gap_threshold))


def host_clock_skew(
    chunks: DataFrame,
    tasks: DataFrame,
    rules: RuleSet,
    tolerance: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Compute each host's exact median offset between logged timestamps and ingest times."""
    timestamped = with_chunk_time(chunks.withColumn("text", clean_text("text", rules)))
    offset = when(
        col("from_text"), micros_between(col("ingest_time"), col("chunk_time"))
    )
    offsets = timestamped.withColumn("offset", explode(array_compact(array(offset))))
    hosts = tasks.where(isnotnull("exec_host")).select("task_id", "exec_host")
    per_task = (
        deduplicate_chunks(offsets, "task_id", "offset")
        .groupBy("task_id", "offset")
        .count()
    )
    with_hosts = join_salted(materialize(per_task), hosts, ["task_id"])
    histogram = with_hosts.groupBy("exec_host", "offset").agg(
        F.sum("count").alias("count")
    )
    return lower_medians(histogram, ["exec_host"], "offset").select(
        "exec_host",
        col("total").alias("stamped_chunks"),
        col("offset").alias("median_offset_us"),
        (F.abs("offset") > tolerance // timedelta(microseconds=1)).alias("skewed"),
    )


def log_anomaly_scores(chunks: DataFrame, rules: RuleSet) -> DataFrame:
    """Score each log by how rare its lines are among all lines from the same executables.

    The score is the mean negative logarithm of each line signature's relative frequency.
    """
    signature_keys = ["execname", "signature"]
    per_log = materialize(
        number_lines(chunks, rules)
        .withColumn("signature", signature("line"))
        .groupBy("log_id", *signature_keys)
        .agg(count("*").alias("lines"), F.min(struct("line_no", "line")).alias("first"))
    )
    per_signature = per_log.groupBy(signature_keys).agg(F.sum("lines").alias("alike"))
    per_execname = per_log.groupBy("execname").agg(F.sum("lines").alias("peers"))
    frequencies = join_null_safe(
        per_signature, prepare_for_skew_join(per_execname), ["execname"], "inner"
    ).select(*signature_keys, (col("alike") / col("peers")).alias("share"))
    with_frequencies = join_null_safe(
        per_log, prepare_for_skew_join(frequencies), signature_keys, "inner"
    )
    scores = with_frequencies.groupBy("log_id").agg(
        F.sum("lines").alias("lines"),
        (F.sum(col("lines") * F.abs(log("share"))) / F.sum("lines")).alias("score"),
        F.min(struct("share", "first")).alias("rarest"),
    )
    return scores.select(
        "log_id",
        "lines",
        "score",
        col("rarest.first.line_no").alias("rarest_line_no"),
        col("rarest.first.line").alias("rarest_line"),
    )
