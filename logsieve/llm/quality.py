"""Semi-supervised document quality scoring using co-training.

Following Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998), one
classifier uses content features and another uses metadata features. In each round, both score all
unlabelled documents, and each one's high-confidence predictions become pseudo-labels for the other.
Held-out labels are then used to calibrate both classifiers and fit a model that combines them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from logsieve.llm.arrays import rows_as_lists
from logsieve.llm.batches import map_batches
from logsieve.llm.logistic import LinearModel, fit_logistic
from logsieve.llm.quality_views import (
    NUM_CONTENT_FEATURES,
    NUM_METADATA_FEATURES,
    extract_content_features,
    extract_metadata_features,
)
from logsieve.llm.tables import clean_binary_labels, bounded_sample
from logsieve.plans.joins import broadcast_if_small
from logsieve.plans.scratch import stored

_VIEW_DIMENSIONS = {"content": NUM_CONTENT_FEATURES, "metadata": NUM_METADATA_FEATURES}
_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_VIEW_RIDGE = 3.0
_CALIBRATION_RIDGE = 0.1
_CALIBRATION_SPLIT_DIVISOR = 4
_MIN_CALIBRATION_EXAMPLES = 3
_SAMPLING_HASH_RANGE = 2**53


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    At most `max_labelled` labelled documents are used. Training runs for up to `exchanges` rounds.
    In each round, each view contributes about `pseudo_labels` predictions whose probability is at
    least `confidence`.
    """

    max_labelled: int = 40_000
    exchanges: int = 3
    pseudo_labels: int = 2_000
    confidence: float = 0.95


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, probability of good quality (`score`) and per-view scores.

    `labels` has `doc_id` and a `quality` of 0 or 1. Other values and conflicting labels are
    ignored. Null text and null `metadata` are treated as empty. Rows with a null id are scored but
    excluded from training. Duplicate rows are all scored but deduplicated for training. Other
    columns are ignored. With no labels, every score is 0.5. Empty input returns no rows.
    """
    features = stored(_extract_features(documents, metadata), "quality-features")
    valid_labels = stored(clean_binary_labels(labels, "quality"), "quality-labels")
    sampled_labels = broadcast(
        bounded_sample(valid_labels, ["doc_id"], training.max_labelled)
    )
    examples = (
        _deduplicate_by_id(features.join(sampled_labels, "doc_id"))
        .toArrow()
        .sort_by("doc_id")
    )
    train_set, calibration_set = _split_train_calibration(examples)

    labelled_ids = broadcast_if_small(valid_labels.select("doc_id"))
    unlabelled = features.where(isnotnull("doc_id")).join(
        labelled_ids, "doc_id", "left_anti"
    )
    models = _co_train(train_set, unlabelled, training)

    y_true = calibration_set["label"].to_numpy()
    models = {
        view: _calibrate(models[view], _feature_matrix(calibration_set, view), y_true)
        for view in models
    }
    view_logits = [
        model.logits(_feature_matrix(calibration_set, view))
        for view, model in models.items()
    ]
    stacking_model = fit_logistic(
        np.column_stack(view_logits), y_true, _CALIBRATION_RIDGE
    )
    logits_df = features.withColumns(
        {view: models[view].logit_column(view) for view in models}
    )
    return logits_df.select(
        "doc_id",
        _sigmoid(stacking_model.logit_column(array(*models))).alias("score"),
        *(_sigmoid(col(view)).alias(f"{view}_score") for view in models),
    )


def _extract_features(documents: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "content": rows_as_lists(extract_content_features(batch["text"])),
            "metadata": rows_as_lists(
                extract_metadata_features(batch["text"], batch.columns[2:])
            ),
        }

    metadata_cols = (
        col(name).cast("string").alias(f"field_{i}") for i, name in enumerate(metadata)
    )
    input_df = documents.select(col("doc_id").cast("long"), "text", *metadata_cols)
    return map_batches(
        input_df,
        featurize_batch,
        "doc_id long, content array<float>, metadata array<float>",
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    deduplicated_df = df.groupBy("doc_id").agg(F.min(struct("*")).alias("example"))
    return deduplicated_df.select("example.*")


def _split_train_calibration(examples: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return a stratified train/calibration split, or all examples for both if a class is too small."""
    sorted_examples = examples.sort_by("label")
    is_calibration = (
        np.arange(sorted_examples.num_rows) % _CALIBRATION_SPLIT_DIVISOR == 0
    )
    class_counts = np.bincount(
        sorted_examples["label"].to_numpy()[is_calibration], minlength=2
    )
    if class_counts.min() < _MIN_CALIBRATION_EXAMPLES:
        return examples, examples
    return sorted_examples.filter(~is_calibration), sorted_examples.filter(
        is_calibration
    )


def _co_train(
    examples: pa.Table, unlabelled: DataFrame, training: CoTrainingConfig
) -> dict[str, LinearModel]:
    train_sets = {view: examples.select([view, "label"]) for view in _VIEW_DIMENSIONS}
    models = {
        view: _fit_view_model(train_sets[view], view) for view in _VIEW_DIMENSIONS
    }
    good_share = pc.mean(examples["label"]).as_py()
    for _ in range(training.exchanges if examples.num_rows else 0):
        pseudo_labelled = _confident_verdicts(unlabelled, models, good_share, training)
        if not pseudo_labelled.num_rows:
            break
        for source_view, target_view in _OTHER_VIEW.items():
            new_examples = pseudo_labelled.select(
                [target_view, f"by_{source_view}"]
            ).drop_null()
            new_examples = new_examples.rename_columns([target_view, "label"]).cast(
                train_sets[target_view].schema
            )
            train_sets[target_view] = pa.concat_tables(
                [train_sets[target_view], new_examples]
            )
            models[target_view] = _fit_view_model(train_sets[target_view], target_view)
        used_ids = unlabelled.sparkSession.createDataFrame(
            pseudo_labelled.select(["doc_id"])
        )
        unlabelled = unlabelled.join(broadcast(used_ids), "doc_id", "left_anti")
    return models


def _confident_verdicts(
    unlabelled: DataFrame,
    models: dict[str, LinearModel],
    good_share: float,
    training: CoTrainingConfig,
) -> pa.Table:
    """Return documents with `by_content` and `by_metadata` pseudo-labels, null where a view has none.

    Each view's confident predictions are counted across all documents, then uniformly downsampled
    to a per-class quota to preserve the class balance.
    """
    logit_threshold = math.log(training.confidence / (1 - training.confidence))
    label_cols = [f"by_{view}" for view in models]
    logits = {f"by_{view}": model.logit_column(view) for view, model in models.items()}
    confident_labels = {
        name: when(F.abs(name) >= logit_threshold, (col(name) > 0).cast("int"))
        for name in label_cols
    }
    predictions = (
        unlabelled.withColumns(logits)
        .withColumns(confident_labels)
        .select("doc_id", *label_cols)
    )
    predictions = stored(predictions, "pseudo-labels")
    label_counts = predictions.groupBy(*label_cols).count().collect()

    def downsample(name: str) -> Column:
        rates = []
        for label, prior in enumerate([1 - good_share, good_share]):
            available = sum(row["count"] for row in label_counts if row[name] == label)
            # Cap the sampling rate at 50% to leave documents for the better models of later rounds.
            rates.append(min(0.5, prior * training.pseudo_labels / max(available, 1)))
        hash_fraction = (
            pmod(xxhash64("doc_id", lit(rates), lit(name)), lit(_SAMPLING_HASH_RANGE))
            / _SAMPLING_HASH_RANGE
        )
        return when(
            hash_fraction < when(col(name) == 1, rates[1]).otherwise(rates[0]),
            col(name),
        )

    sampled_df = predictions.withColumns(
        {name: downsample(name) for name in label_cols}
    )
    selected_df = sampled_df.dropna("all", subset=label_cols)
    limited_df = (
        _deduplicate_by_id(selected_df)
        .orderBy("doc_id")
        .limit(2 * len(label_cols) * training.pseudo_labels)
    )
    return (
        _deduplicate_by_id(unlabelled.join(broadcast(limited_df), "doc_id"))
        .toArrow()
        .sort_by("doc_id")
    )


def _feature_matrix(examples: pa.Table, view: str) -> np.ndarray:
    return (
        examples[view]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _VIEW_DIMENSIONS[view])
    )


def _fit_view_model(examples: pa.Table, view: str) -> LinearModel:
    return fit_logistic(
        _feature_matrix(examples, view), examples["label"].to_numpy(), _VIEW_RIDGE
    )


def _calibrate(
    model: LinearModel, features: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Calibrate the model's logits on held-out labels using Platt scaling."""
    calibrator = fit_logistic(
        model.logits(features)[:, None], labels, _CALIBRATION_RIDGE
    )
    slope = float(calibrator.weights[0])
    return LinearModel(slope * model.weights, slope * model.bias + calibrator.bias)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))
