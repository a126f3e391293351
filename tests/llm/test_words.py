"""Tests that batch tokenization matches a pure Python reference."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import ceil, col, signum

from logsieve.llm import batches
from logsieve.llm.tables import clean_binary_labels, bounded_sample, top_k_by_weight
from logsieve.llm.words import Words, lookup_indices
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpus import LABELS_SCHEMA, split_words

TEXTS = st.lists(
    st.none() | st.text("aB é\t\n\x0b\x1c\xa0Ж7,́", max_size=20), min_size=1
)


def listed(words: Words) -> list[list[str]]:
    tokens = np.array(words.vocabulary.to_pylist(), object)[words.ids]
    return [
        list(doc_tokens)
        for doc_tokens in np.split(tokens, np.cumsum(words.lengths)[:-1])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert listed(Words.between_spaces(sliced)) == [split_words(text) for text in texts]


@settings(deadline=None)
@given(TEXTS)
def test_letter_tokenization_preserves_accents(texts):
    expected = [
        regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower()) for text in texts
    ]
    assert listed(Words.of_letters(pa.array(texts, pa.string()))) == expected


def test_looks_up_vocabulary_indices():
    assert lookup_indices(
        pa.array(["b", "x", "b", "a"]), pa.array(["a", "b"])
    ).tolist() == [1, -1, 1, 0]


def test_splits_batches_by_byte_size_without_dropping_rows():
    texts = [
        "x" * size for size in (10, batches.BATCH_BYTES * 2, 0, batches.BATCH_BYTES, 5)
    ]
    output_batches = list(
        batches.bounded([pa.record_batch({"text": [*texts, None]})], ["text"])
    )
    assert len(output_batches) == 3
    assert [text for batch in output_batches for text in batch["text"].to_pylist()] == [
        *texts,
        None,
    ]


def test_top_k_and_sampling_respect_row_limits(spark):
    df = spark.range(1, 1001)
    top_k_df = top_k_by_weight(df, ceil(col("id") / 100), 250, "id")
    assert collect_sorted_rows(top_k_df) == [
        (n,) for n in [*range(701, 751), *range(801, 1001)]
    ]
    assert collect_sorted_rows(
        top_k_by_weight(df, signum("id"), 215, "id")
    ) == collect_sorted_rows(spark.range(1, 216))
    assert 70 <= bounded_sample(df, ["id"], 100).count() <= 100
    assert bounded_sample(df, ["id"], 1000).count() == 1000
    assert top_k_by_weight(df, "id", 1000, "id").count() == 1000


def test_drops_invalid_and_conflicting_labels(spark):
    raw_labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (5, 0)]
    labels_df = frame(
        spark,
        [{"doc_id": doc_id, "toxic": label} for doc_id, label in raw_labels],
        LABELS_SCHEMA,
    )
    assert collect_sorted_rows(clean_binary_labels(labels_df, "toxic")) == [
        (1, 1),
        (5, 0),
    ]
