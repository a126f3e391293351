"""Language ID matches words first, backs off to n-grams, and labels letterless texts "und"."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from logsieve.llm import queries
from logsieve.llm.language_id import drop_unidentified, train_language_identifier
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        row
        for lang in SYLLABLES
        for row in make_documents([generate_text(rng, 20_000, lang)], lang=lang)
    ]
    # A loanword: spelled like the first language, but used only in the second.
    rows += make_documents(["kalominuta " * 20], lang="bb")
    return train_language_identifier(documents(spark, rows + make_edge_case_rows()))


def identify(spark, model, *texts: str | None) -> list[tuple]:
    predictions_df = model.identify(documents(spark, make_documents(list(texts))))
    return [
        row[1:]
        for row in collect_sorted_rows(predictions_df, "doc_id", "language", "score")
    ]


def brute_force_language_id(
    training_texts: dict[str, str], texts: list[str]
) -> list[tuple]:
    def extract_features(word: str, length: int) -> list[str]:
        ngrams = [f" {word} "[i : i + length] for i in range(len(word) + 3 - length)]
        return ngrams if length else [word]

    counts = {
        length: {
            lang: Counter(
                feature
                for word in re.findall(r"\w+", text)
                for feature in extract_features(word, length)
            )
            for lang, text in sorted(training_texts.items())
        }
        for length in (0, 4, 3, 2, 1)
    }

    def compute_gains(word: str) -> np.ndarray:
        for length, tables in counts.items():
            penalty = 0.1 / max(table.total() for table in tables.values())
            feature_gains = [
                [
                    math.log(table[feature] / table.total() / penalty or 1)
                    for table in tables.values()
                ]
                for feature in extract_features(word, length)
                if feature != " " and any(feature in table for table in tables.values())
            ]
            if feature_gains:
                return np.mean(feature_gains, axis=0)
        return np.zeros(len(training_texts))

    mean_gains = [
        np.mean(list(map(compute_gains, re.findall(r"\w+", text))), axis=0)
        for text in texts
    ]
    return [
        (sorted(training_texts)[m.argmax()], 1 / np.exp(m - m.max()).sum())
        for m in mean_gains
    ]


def test_predictions_match_brute_force_for_any_lexicon_size(spark):
    rng = random.Random(3)
    training_texts = {
        lang: generate_text(rng, 150 * n, lang)
        for n, lang in enumerate(SYLLABLES, start=1)
    }
    training_texts["cc"] += " " + "ka" * 40
    mixed_phrases = (
        [generate_text(rng, rng.randint(1, 2), lang) for lang in SYLLABLES]
        for _ in range(40)
    )
    texts = [*map(" ".join, mixed_phrases), "ka" * 40, "xöx", "xkax", "qqq ei"]
    rows = [
        row
        for lang, text in training_texts.items()
        for row in make_documents([text], lang=lang)
    ]
    via_join, via_lexicon = (
        identify(
            spark,
            train_language_identifier(documents(spark, rows), 4, lexicon_size),
            *texts,
        )
        for lexicon_size in (7, 500_000)
    )
    expected = brute_force_language_id(training_texts, texts)
    assert (
        via_join
        == via_lexicon
        == [(lang, pytest.approx(score, abs=1e-4)) for lang, score in expected]
    )


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark, model):
    predictions = identify(
        spark, model, "KALOMINUTA!", "kalominutari", "ДОРОЖИВАСТЕН", "ßßß"
    )
    assert [language for language, _ in predictions] == ["bb", "aa", "cc", "bb"]


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 10_000, 'aa')} {generate_text(rng, 20_000, 'cc')}"
    assert identify(spark, model, text)[0][0] == "cc"


def test_texts_without_letters_or_in_an_unknown_script(spark, model):
    predictions = identify(spark, model, None, "", "12 + 3 ́", "漢字")
    assert predictions == [*[("und", 0.0)] * 3, ("aa", pytest.approx(1 / 3))]


def test_drop_unidentified_filters_rows_and_preserves_columns(spark, model):
    input_df = documents(spark, make_documents(["kalo mi", None, "?", "漢字"]) * 2)
    identified_df = drop_unidentified(input_df, model)
    assert collect_sorted_rows(identified_df) == collect_sorted_rows(
        input_df.where("doc_id = 0")
    )


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_identifier(documents(spark, []))
    assert identify(spark, model, "word") == [("und", 0.0)]
    assert (
        drop_unidentified(
            documents(spark, make_documents(["word", "1", None])), model
        ).count()
        == 1
    )


def test_held_out_accuracy(spark, corpus_folder, corpus_sql):
    predictions = queries.document_languages(spark, corpus_folder).toPandas()
    held_out = predictions.merge(corpus_sql.table("documents").df(), on="doc_id").query(
        "held_out"
    )
    assert (held_out.lang == held_out.lang_pred).mean() > 0.99
    assert predictions.score.between(0, 1).all()
