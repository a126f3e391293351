"""Predict a message's level from its text alone, using naive Bayes on unigrams and bigrams."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit

from logsieve.functions.outcomes import has_level
from logsieve.learning.words import word_bigrams, words
from logsieve.schemas import ERROR, LEVELS

_FEATURES = 2**16
_SMOOTHING = 0.01


def train_level_model(messages: DataFrame, path: str) -> None:
    """Train on messages with a valid level and save the model to `path`."""
    labeled = messages.where(has_level(*LEVELS) & isnotnull("message"))
    examples = labeled.select("message", (col("message_lvl") - ERROR).alias("label"))
    # Add one empty example per level so the model includes classes missing from the data.
    prior = messages.sparkSession.range(len(LEVELS), numPartitions=1).select(
        lit(""), "id"
    )
    NaiveBayes(smoothing=_SMOOTHING).fit(_with_features(examples.union(prior))).save(
        path
    )


def predict_levels(messages: DataFrame, path: str) -> DataFrame:
    """Add a `predicted_lvl` column using the model saved at `path`."""
    scored = NaiveBayesModel.load(path).transform(_with_features(messages))
    level = (col("prediction").cast("int") + ERROR).alias("predicted_lvl")
    return scored.select(*messages.columns, level)


def _with_features(messages: DataFrame) -> DataFrame:
    tokenized = messages.withColumn("words", words(coalesce("message", lit(""))))
    terms = tokenized.withColumn("terms", concat("words", word_bigrams(col("words"))))
    hashing_tf = HashingTF(
        numFeatures=_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(terms)
