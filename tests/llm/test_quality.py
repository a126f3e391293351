"""Tests for co-trained quality scoring with sparse, invalid or missing labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from logsieve.llm import quality, queries
from logsieve.llm.arrays import sigmoid
from logsieve.llm.logistic import fit_logistic
from logsieve.llm.quality import CoTrainingConfig, score_quality
from logsieve.llm.quality_views import (
    extract_content_features,
    extract_metadata_features,
)
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 2, (20_000, 2))
    labels = (rng.random(20_000) < sigmoid(features @ [1.0, -0.5] - 1)).astype(int)
    model = fit_logistic(features, labels, ridge=0.1)
    assert [*model.weights, model.bias] == pytest.approx([1, -0.5, -1], abs=0.1)


def test_co_training_generalizes_to_unlabeled_spam(spark):
    """Only one kind of synthetic spam is labeled; a second kind shares its source."""
    rng = random.Random(1)

    def make_spam(first_id: int, count: int, words: list[str]) -> list[dict]:
        texts = [
            " ".join(rng.choices(words, k=20)) + " " + generate_text(rng, 40)
            for _ in range(count)
        ]
        return [{**row, "source": "spam"} for row in make_documents(texts, first_id)]

    good_docs = make_documents([generate_text(rng, 60) for _ in range(600)])
    labeled_spam = make_spam(1000, 150, [f"win{rng.random()}x" for _ in range(500)])
    unlabeled_spam = make_spam(2000, 300, [f"buy{rng.random()}q" for _ in range(500)])
    labels = [{**row, "quality": 1} for row in good_docs[:100]]
    labels += [{**row, "quality": 0} for row in labeled_spam[:100]]
    inputs = documents(spark, good_docs + labeled_spam + unlabeled_spam), frame(
        spark, labels, LABELS_SCHEMA
    )

    def score_unlabeled_spam(exchanges: int) -> float:
        scores_df = score_quality(
            *inputs, training=CoTrainingConfig(exchanges=exchanges, confidence=0.9)
        )
        return scores_df.where("doc_id >= 2000").toPandas().content_score.mean()

    baseline_score = score_unlabeled_spam(0)
    co_trained_score = score_unlabeled_spam(2)
    assert co_trained_score < 0.05 and co_trained_score < baseline_score / 3


def brute_force_scores(
    rows: list[dict], true_labels: dict[int, int], exchanges: list[pa.Table]
) -> np.ndarray:
    """Compute each row's three scores, reusing only the selection of pseudo-labeled documents."""
    batch = pa.RecordBatch.from_pylist(rows)
    views = {
        "content": extract_content_features(batch["text"]),
        "metadata": extract_metadata_features(
            batch["text"], [batch["source"], batch["lang"]]
        ),
    }

    def fit_predict(
        features: np.ndarray, labels: dict[int, int], ridge: float
    ) -> np.ndarray:
        model = fit_logistic(
            features[list(labels)], np.array(list(labels.values())), ridge
        )
        return model.logits(features)

    holdout = {
        doc_id: true_labels[doc_id]
        for doc_id in sorted(true_labels, key=true_labels.get)[::4]
    }
    train_labels = {
        view: {
            doc_id: true_labels[doc_id]
            for doc_id in true_labels
            if doc_id not in holdout
        }
        for view in views
    }
    for pseudo_labels in exchanges:
        labeled_ids = {
            *true_labels,
            *train_labels["content"],
            *train_labels["metadata"],
        }
        logits = {
            view: fit_predict(views[view], train_labels[view], 3.0) for view in views
        }
        for teacher, student in zip(views, reversed(views)):
            for doc_id in pseudo_labels.filter(
                pseudo_labels[f"by_{teacher}"].is_valid()
            )["doc_id"].to_pylist():
                assert (
                    doc_id not in labeled_ids
                    and sigmoid(abs(logits[teacher][doc_id])) >= 0.9
                )
                train_labels[student][doc_id] = int(logits[teacher][doc_id] > 0)
    calibrated = [
        fit_predict(
            fit_predict(views[view], train_labels[view], 3.0)[:, None], holdout, 0.1
        )
        for view in views
    ]
    return sigmoid(
        np.column_stack(
            [fit_predict(np.column_stack(calibrated), holdout, 0.1), *calibrated]
        )
    )


def test_scores_match_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    exchanges = []
    original_fn = quality._confident_verdicts
    rows = make_documents(
        [
            generate_text(rng, 30) + " WIN $$$" * (n % 3 == 0) * (n % 7)
            for n in range(400)
        ]
    )
    true_labels = {n: int(n % 3 > 0) for n in range(120)}
    labels_df = frame(
        spark,
        [{"doc_id": n, "quality": label} for n, label in true_labels.items()],
        LABELS_SCHEMA,
    )

    def record_exchange(*args):
        exchanges.append(original_fn(*args))
        return exchanges[-1]

    monkeypatch.setattr(quality, "_confident_verdicts", record_exchange)
    config = CoTrainingConfig(exchanges=2, confidence=0.9)
    actual = np.array(
        collect_sorted_rows(
            score_quality(documents(spark, rows), labels_df, training=config)
        )
    )
    assert [pseudo_labels.num_rows > 0 for pseudo_labels in exchanges] == [True, True]
    assert actual[:, 1:] == pytest.approx(
        brute_force_scores(rows, true_labels, exchanges), abs=1e-4
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows()
    labels = [{**row, "quality": n % 2} for n, row in enumerate(rows)] + [
        {"doc_id": 9000}
    ]
    scores_df = score_quality(
        documents(spark, rows), frame(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(scores_df, "doc_id") == collect_sorted_rows(
        documents(spark, rows), "doc_id"
    )
    assert all(
        0 <= score <= 1 for row in collect_sorted_rows(scores_df) for score in row[1:]
    )


def test_handles_empty_tables(spark):
    empty_labels_df = frame(spark, [], LABELS_SCHEMA)
    assert score_quality(documents(spark, []), empty_labels_df).count() == 0
    assert collect_sorted_rows(
        score_quality(documents(spark, make_documents(["a"])), empty_labels_df)
    ) == [(0, 0.5, 0.5, 0.5)]


def test_held_out_accuracy(spark, corpus_folder, corpus_sql):
    scores_pdf = queries.quality_scores(spark, corpus_folder).toPandas()
    joined_pdf = scores_pdf.merge(corpus_sql.table("labels").df(), on="doc_id").query(
        "held_out"
    )
    assert joined_pdf[joined_pdf.quality == 1].kept.mean() > 0.97
    assert joined_pdf[joined_pdf.quality == 0].kept.mean() < 0.2
