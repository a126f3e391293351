"""Queries that run each corpus operator on the full tables in a data directory.

The directory contains `documents`, `labels`, `benchmark` and `embeddings`, each at `<name>.parquet`.
Queries that train a model exclude one fold of the documents from training and flag it as
`held_out`, so their results also show how well the models generalize.
"""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    try_sum,
    when,
)

from logsieve.llm.alignment import align_tokenizers
from logsieve.llm.decontamination import find_contamination
from logsieve.llm.inner_products import top_inner_products
from logsieve.llm.language_id import train_language_identifier
from logsieve.llm.language_model import train_language_model
from logsieve.llm.mixing import MixConfig, cyclic_weights, mix_sources
from logsieve.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from logsieve.llm.packing import pack_pieces
from logsieve.llm.pseudonyms import pseudonymize
from logsieve.llm.quality import score_quality
from logsieve.llm.sharding import shard_documents
from logsieve.llm.tables import clean_binary_labels
from logsieve.llm.tokenizing import tokenize_into_pieces
from logsieve.llm.toxicity import train_toxicity_model
from logsieve.llm.vector_codes import compress_vectors
from logsieve.llm.vectors import quantize
from logsieve.plans.joins import join_salted

PSEUDONYM_SECRET_KEY = "spark.logsieve.pseudonymSecret"

_INSECURE_DEFAULT_SECRET = "for trial runs only"
_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the Spark config, or log a warning and return an insecure default."""
    secret = spark.conf.get(PSEUDONYM_SECRET_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_SECRET_KEY,
        )
    return secret or _INSECURE_DEFAULT_SECRET


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a hidden Markov model and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a confidence score."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = train_language_identifier(documents.where(~held_out)).identify(
        documents
    )
    language = col("language").alias("lang_pred")
    return predictions.select("doc_id", held_out.alias("held_out"), language, "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 size-balanced shards, and checksum its text."""
    return shard_documents(read_table(spark, data_dir, "documents"), shards=40).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag scores of 0.3 or higher.

    Non-toxic labels are used only to estimate the class prior.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = clean_binary_labels(
        read_table(spark, data_dir, "labels").where(~held_out), "toxic"
    )
    prior = labels.agg(avg("label")).first()[0] or 0.0
    positives = labels.where(col("label") == 1)
    model = train_toxicity_model(documents.where(~held_out), positives, prior)
    scores = documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= 0.3).cast("int"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, replacement count and PII spans."""
    documents = pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )
    num_replaced = size("pii_spans").cast("long").alias("n_replaced")
    return documents.select("doc_id", "text", num_replaced, "pii_spans")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute combined and per-view quality scores, and flag the documents to keep."""
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "content_score",
        "metadata_score",
        (col("score") >= 0.5).alias("kept"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences, with a checksum of each piece's token ids."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by at least 80% word bigram similarity."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=2, percent=80)
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text's alignment of two tokenizers and how common its links are in the corpus."""
    summaries = align_tokenizers(read_table(spark, data_dir, "documents")).summaries()
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return summaries.withColumn("groups_sha256", digest).drop("groups")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each embedding to a 16-byte code, with per-vector and per-label quantization error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    # Wrap the label in a struct to make the join key null-safe.
    label = struct("label").alias("label")
    vectors = embeddings.select("vec_id", label, quantize("embedding").alias("vector"))
    codebooks, encoded_df = compress_vectors(vectors, parts=16, entries=64, rounds=2)
    label_errors = encoded_df.groupBy("label").agg(
        try_sum("error").alias("label_error")
    )
    codebooks_csv = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return join_salted(encoded_df, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage in a mix of 150% of the corpus, with at most two repeats."""
    documents = read_table(spark, data_dir, "documents")
    weights = cyclic_weights(documents, (5, 2, 1))
    return mix_sources(documents, weights, MixConfig(volume=1.5, max_repeats=2)).usage()


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
