"""Tests that the classifier detects unlabeled toxic texts. The insults here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from logsieve.llm import queries, toxicity
from logsieve.llm.toxicity import TrainingConfig, train_toxicity_model
from logsieve.plans.settings import BROADCAST_BYTES_KEY, overridden
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


def scores(spark, model, rows: list[dict]) -> list[float]:
    return [
        row[0] for row in documents(spark, rows).select(model.score("text")).collect()
    ]


def generate_toxic_text(rng: random.Random) -> str:
    insult = rng.choice(["Grobnik", "zwurf", "blorg" + rng.choice(SYLLABLES["aa"][:6])])
    return f"{generate_text(rng, 15)} {insult}! {generate_text(rng, 15)}"


@pytest.fixture(scope="module", params=[100_000, 400])
def model(request, spark):
    """Train on a corpus where 20% of texts are toxic, but only a third of those are labeled."""
    rng = random.Random(1)
    rows = make_documents(
        [
            generate_text(rng, 30) if n % 5 else generate_toxic_text(rng)
            for n in range(1500)
        ]
    )
    positives_df = documents(spark, [*rows[::15], rows[0], {}])
    config = TrainingConfig(max_examples=request.param)
    return train_toxicity_model(
        documents(spark, rows + make_edge_case_rows()), positives_df, 0.2, config
    )


def test_unlabeled_toxic_texts_are_not_learned_as_negatives(spark, model):
    rng = random.Random(2)
    assert (
        min(
            scores(
                spark,
                model,
                make_documents([generate_toxic_text(rng) for _ in range(50)]),
            )
        )
        > 0.5
    )
    assert (
        max(
            scores(
                spark,
                model,
                make_documents([generate_text(rng, 30) for _ in range(200)]),
            )
        )
        < 0.3
    )


def test_detects_unseen_insult_variant_at_end_of_long_text(spark, model):
    assert (
        scores(spark, model, make_documents(["ka lo " * 50_000 + "blorgzzz"]))[0] > 0.3
    )


def test_scores_edge_case_rows_and_gives_blank_texts_equal_scores(spark, model):
    actual = scores(spark, model, make_edge_case_rows())
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in actual
    )
    assert actual[0] == actual[1] == actual[2] < 0.1


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no documents", "none confirmed"]
)
def test_falls_back_to_prior_without_positive_examples(spark, rows):
    model = train_toxicity_model(documents(spark, rows), documents(spark, []), 0.1)
    assert scores(spark, model, make_documents(["a", None])) == pytest.approx(
        [0.1, 0.1]
    )


@pytest.mark.parametrize("fetched_bytes", ["0", "1000000"])
def test_mean_score_and_gradient_cover_all_rows_at_any_broadcast_threshold(
    spark, fetched_bytes
):
    rng = random.Random(4)
    words = ["grob", "zwurf", "ka"]
    texts = [rng.sample(words, rng.randrange(4)) for _ in range(3000)]
    features = np.array([[*(word in text for word in words), True] for text in texts])
    weights = np.array([3.0, 1.0, 0.0, -2.0])
    expected = 1 / (1 + np.exp(-(features @ weights)))
    rows = make_documents(list(map(" ".join, texts)))
    vocabulary = pa.array([f"{word} " for word in words])
    with overridden(spark, {BROADCAST_BYTES_KEY: fetched_bytes}):
        mean, gradient = toxicity._build_mean_score_fn(
            documents(spark, rows), vocabulary
        )(weights)
    assert mean == pytest.approx(expected.mean())
    assert gradient == pytest.approx(expected * (1 - expected) @ features / len(texts))


def test_held_out_precision_and_recall(spark, sample_sites):
    folder = str(sample_sites / "sf0.1")
    labels_df = queries.read_table(spark, folder, "labels")
    held_out_df = queries.toxicity_scores(spark, folder).where("held_out")
    joined_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    assert joined_pdf[joined_pdf.toxic == 1].predicted.mean() > 0.85
    assert joined_pdf[joined_pdf.predicted == 1].toxic.mean() > 0.85


@pytest.mark.xfail(
    raises=AssertionError, reason="Recall on this fold is 105 of 119, or 0.88"
)
def test_precision_and_recall_on_alternate_fold(spark, sample_sites, record_property):
    folder = str(sample_sites / "sf0.1")
    is_held_out = expr("crc32(string(doc_id)) % 4 = 0")
    corpus_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where(~is_held_out)
    prior = train_labels_df.agg(avg("toxic")).first()[0]
    model = train_toxicity_model(
        corpus_df.where(~is_held_out), train_labels_df.where("toxic = 1"), prior
    )
    predictions_df = corpus_df.where(is_held_out).select(
        "doc_id", (model.score("text") >= 0.3).alias("predicted")
    )
    joined_pdf = predictions_df.join(labels_df, "doc_id").toPandas()
    recall = joined_pdf[joined_pdf.toxic == 1].predicted.mean()
    precision = joined_pdf[joined_pdf.predicted].toxic.mean()
    record_property(
        "accuracy",
        f"recall {recall} of {joined_pdf.toxic.sum()}, precision {precision}",
    )
    assert recall >= 0.9 and precision > 0.85
