"""Queries that clean, split, number and timestamp log text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsieve.functions.matching import clean_text
from logsieve.functions.text import trim_end
from logsieve.operators import lines
from logsieve.operators.lines import CHUNK_KEY
from logsieve.rules import RuleSet
from logsieve.sources.site import Site


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Strip trailing whitespace from each chunk, preserving it on interior lines."""
    return lines.clean_chunks(Site(spark, folder).chunks, RuleSet()).select(
        *CHUNK_KEY, "text"
    )


def replace_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the before and after text of chunks changed by the catalog's filter rules."""
    site = Site(spark, folder)
    comparison = site.chunks.select(
        *CHUNK_KEY,
        trim_end("text").alias("text_before"),
        clean_text("text", site.load_filters()).alias("text_after"),
    )
    return comparison.where(col("text_before") != col("text_after")).distinct()


def clean_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Trim each chunk and then apply the filter rules, as done before archiving and scanning."""
    site = Site(spark, folder)
    return lines.clean_chunks(site.chunks, site.load_filters()).select(
        *CHUNK_KEY, "text"
    )


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split each cleaned chunk into lines with their 0-based position in the chunk."""
    return lines.split_lines(clean_chunks(spark, folder))


def number_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned line with its line number in the log and its display line number."""
    site = Site(spark, folder)
    numbered_lines = lines.with_log_line(
        lines.number_lines(site.chunks, site.load_filters())
    )
    return numbered_lines.select("log_id", "line_no", "chunk_seq", "line", "log_line")


def find_time(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each chunk's timestamp from its text, falling back to the ingestion time."""
    site = Site(spark, folder)
    cleaned_chunks = lines.clean_chunks(site.chunks, site.load_filters(), "ingest_time")
    return lines.with_chunk_time(cleaned_chunks).select(
        *CHUNK_KEY, "chunk_time", "from_text"
    )
