"""Learns which warnings and notices go with failure, by logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    isnotnull,
    lit,
    lower,
    pmod,
    split,
    transform,
)

from logsieve.functions.outcomes import failed, has_level
from logsieve.learning.words import words
from logsieve.schemas import NOTICE, WARNING

_FEATURES = 2**15

# Precision of the Gaussian prior on the weights. Its pull fades as the data grows.
_PRIOR_PRECISION = 8.0

# The order in which tasks finish moves a fitted weight in its last bits. Rounding hides that.
_RISK_DECIMALS = 6


def task_evidence(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each task that has a warning or notice, whether it `failed`, and its `features`.

    These are its executables, its host, and the rules and words of those messages. Errors are left
    out on purpose: they come too late to be a forecast.
    """
    rule = concat_ws("/", "ops_message_pattern_id", "message_lvl")
    terms = array_append(words(lower(coalesce("message", lit("")))), rule)
    # Hashing before collecting bounds a task's set, however much the task has to say.
    said = (
        messages.where(has_level(WARNING, NOTICE))
        .select("task_id", explode(terms).alias("term"))
        .groupBy("task_id")
        .agg(collect_set(_feature_index("said", col("term"))).alias("said"))
    )
    executables = coalesce(split("execname", ","), array())
    slots = concat(
        "said",
        transform(executables, lambda name: _feature_index("executable", name)),
        transform(
            array_compact(array("exec_host")), lambda name: _feature_index("host", name)
        ),
    )
    described = tasks.join(said, "task_id").select(
        "task_id", failed().alias("failed"), slots.alias("slots")
    )
    hashing = HashingTF(
        numFeatures=_FEATURES, binary=True, inputCol="slots", outputCol="features"
    )
    return hashing.transform(described).drop("slots")


def train_risk_model(evidence: DataFrame, path: str) -> None:
    """Learns from the tasks of `task_evidence` that have ended, and saves the model at `path`."""
    ended = evidence.where(isnotnull("failed"))
    examples = ended.select(col("failed").cast("long").alias("label"), "features")
    # One blank example of each outcome keeps the fit finite when the data has only one.
    blanks = evidence.sparkSession.range(2, numPartitions=1).withColumn(
        "slots", array()
    )
    hashing = HashingTF(numFeatures=_FEATURES, inputCol="slots", outputCol="features")
    examples = examples.union(hashing.transform(blanks).drop("slots"))
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / examples.count(),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    regression.fit(examples).save(path)


def score_risk(evidence: DataFrame, path: str) -> DataFrame:
    """Replaces `features` by `risk`, the chance of failure by the model saved at `path`."""
    scored = LogisticRegressionModel.load(path).transform(evidence)
    risk = F.round(vector_to_array(col("probability"))[1], _RISK_DECIMALS)
    return scored.select(*evidence.columns, risk.alias("risk")).drop("features")


def _feature_index(kind: str, value: Column) -> Column:
    return pmod(F.hash(lit(kind), value), _FEATURES)
