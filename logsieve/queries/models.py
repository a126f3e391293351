"""Queries that train and apply models on a site's logs and messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from logsieve.analysis.rules import log_outcomes
from logsieve.learning import failure_modes, levels, risk, suggestions, templates
from logsieve.operators.lines import number_lines
from logsieve.plans.scratch import materialize, create_scratch_folder
from logsieve.sources.site import Site
from logsieve.sources.table import Table

# One in N tasks is scored but held out from training, for an unbiased measure of accuracy.
HOLDOUT_MODULUS = 5


def predict_task_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each task's failure risk from its warnings and notices, excluding errors."""
    site = Site(spark, folder)
    model_path = _create_model_path(spark)
    features = materialize(risk.task_evidence(site.messages, site.tasks))
    risk.train_risk_model(features.where(~_is_holdout()), model_path)
    return risk.score_risk(features.withColumn("held_out", _is_holdout()), model_path)


def learn_message_level(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the severity level of each task's distinct messages from their text."""
    stored_messages = Site(spark, folder).messages
    model_path = _create_model_path(spark)
    examples = (
        stored_messages.select("task_id", "message", "message_lvl")
        .dropna(subset="message")
        .distinct()
    )
    levels.train_level_model(examples.where(~_is_holdout()), model_path)
    return levels.predict_levels(
        examples.withColumn("held_out", _is_holdout()), model_path
    )


def learn_line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Learn line templates, write them to a table and return each line with its template."""
    site = Site(spark, folder)
    numbered_lines = number_lines(site.chunks, site.load_filters())
    shape = templates.line_shape("line").alias("shape")
    lines = materialize(numbered_lines.select("log_id", "line_no", shape))
    model = templates.learn_templates(lines)
    Table(spark, _create_model_path(spark), templates.TEMPLATES_SCHEMA).append(
        model.templates
    )
    return model.apply(lines)


def cluster_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each failed task with its failure mode cluster, and write the clusters to a table."""
    site = Site(spark, folder)
    clustering = failure_modes.cluster_failures(site.messages, site.tasks)
    Table(spark, _create_model_path(spark), failure_modes.CLUSTERS_SCHEMA).append(
        clustering.clusters
    )
    return clustering.tasks


def suggest_catalog_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest new match and ignore rules learned from the logs of failed and successful tasks."""
    site = Site(spark, folder)
    outcomes = log_outcomes(site.chunks, site.manifest, site.tasks)
    return suggestions.suggest_rules(site.chunks, site.load_rules(), outcomes)


def _is_holdout() -> Column:
    return col("task_id") % HOLDOUT_MODULUS == 0


def _create_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'learning')}/model"
