"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, whatever their names. Every stage processes
texts in full, without truncation, and accepts an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED --conf spark.logsieve.pseudonymSecret=SECRET \\
        corpus_pipeline.py FOLDER OUTPUT [--work FOLDER]
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from logsieve import build_session
from logsieve.llm.decontamination import drop_contaminated
from logsieve.llm.language_id import drop_unidentified, train_language_identifier
from logsieve.llm.near_duplicates import drop_near_duplicates
from logsieve.llm.packing import pack_pieces
from logsieve.llm.pseudonyms import pseudonymized_text
from logsieve.llm.queries import PSEUDONYM_SECRET_KEY, get_pseudonym_secret, read_table
from logsieve.llm.tokenizing import tokenize_into_pieces
from logsieve.plans.scratch import create_scratch_folder
from logsieve.sources.filesystem import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on `lang` and drop the documents it cannot identify.

    Null texts and texts without letters are dropped. Duplicate rows each count in training and are
    kept or dropped together. A document tied between two languages may be kept.
    """
    return drop_unidentified(docs, train_language_identifier(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts linked by 80% five-word shingle similarity.

    Rows with the same id are deduplicated. Rows with a null id or no words are never clustered
    with other rows.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or a shorter item in full.

    Null texts have no words and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so `n_chars` remains valid.

    No rows are dropped, and null texts stay null. If two values overlap, the first is replaced.
    """
    return docs.withColumn(
        "text", pseudonymized_text("text", get_pseudonym_secret(spark))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, `sequence_id` and `offset`.

    Null texts are treated as empty, and duplicate rows are each packed. Ties go to the sequence
    opened first.
    """
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each output under its stage name.

    Outputs go to the shared scratch folder by default. If a `work` folder is given, existing
    outputs there are reused, so the run resumes after the last completed stage.
    """
    work_dir = Folder(spark, work or create_scratch_folder(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not work_dir.has(name):
            staging_dir = work_dir.below(f"_{name}-{uuid.uuid4().hex}")
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.move_to(work_dir.below(name).path)
        docs = spark.read.parquet(work_dir.below(name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turns documents into packed training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work", help="keeps each stage's result, so that a rerun can go on"
    )
    arguments = parser.parse_args()
    session = build_session()
    if not session.conf.get(PSEUDONYM_SECRET_KEY, None):
        parser.error(
            f"set {PSEUDONYM_SECRET_KEY}, or anyone could reverse the pseudonyms"
        )
    run(session, arguments.folder, arguments.work).write.parquet(arguments.output)
