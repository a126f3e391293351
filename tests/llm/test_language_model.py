"""Check the hidden Markov model against path enumeration, and its scores against word counts."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from logsieve.llm import markov, queries
from logsieve.llm.language_model import train_language_model
from logsieve.llm.markov import HiddenMarkov
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SEQUENCES = [[0, 1], [2, 2, 3, 0, 1], [3], [1, 0, 2]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(seq) for seq in SEQUENCES])


def make_random_model() -> HiddenMarkov:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkov(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def compute_path_probabilities(
    model: HiddenMarkov, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(model.emission[symbols, path])
        for path in product(range(3), repeat=len(symbols))
    }


@pytest.fixture(params=[(1, 100), (2, 100), (3, 100), (1000, 100)], ids=str)
def any_pieces(request, monkeypatch):
    """Run a test with all sequences, only the longest, or none split into pieces."""
    for name, value in zip(("_PIECE_STEPS", "_STEP_COST"), request.param):
        monkeypatch.setattr(markov, name, value)


def test_forward_algorithm_matches_sum_over_all_paths(any_pieces):
    model = make_random_model()
    expected = [
        math.log10(sum(compute_path_probabilities(model, seq).values()))
        for seq in SEQUENCES
    ]
    assert model.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(
        expected, rel=1e-12
    )


def test_long_sequence_does_not_underflow():
    uniform_model = HiddenMarkov(
        np.full(2, 0.5), np.full((2, 2), 0.5), np.full((10, 2), 0.1)
    )
    assert uniform_model.log10_likelihoods(
        np.zeros(5000, int), np.array([5000])
    ) == pytest.approx([-5000])


def test_splitting_long_sequences_reduces_steps_without_changing_results(monkeypatch):
    rng = np.random.default_rng(2)
    lengths = np.array([3, 20_000, *range(1, 100), 257, 512])
    model = HiddenMarkov.around(rng.dirichlet(np.full(500, 0.5)), 12, seed=1)
    symbols = rng.integers(500, size=lengths.sum())
    assert len(model._cut(symbols, lengths, step_cost=10).steps.widths) == 257
    scores = model.log10_likelihoods(symbols, lengths)
    counts = model.expected_counts(symbols, lengths)
    monkeypatch.setattr(markov, "_PIECE_STEPS", 20_000)
    assert scores == pytest.approx(model.log10_likelihoods(symbols, lengths), rel=1e-12)
    assert counts == pytest.approx(model.expected_counts(symbols, lengths), rel=1e-4)


def test_expected_counts_match_weighted_sum_over_all_paths(any_pieces):
    model = make_random_model()
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        weights = compute_path_probabilities(model, symbols)
        for path, weight in weights.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (rows, [*path, *path]), weight / sum(weights.values()))
    assert model.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(
        expected.ravel(), rel=1e-4
    )


@pytest.mark.parametrize("lexicon_size", [20, 500_000])
def test_counts_are_exact_with_lexicon_lookup_or_join(spark, lexicon_size):
    rng = random.Random(1)
    training_rows = (
        make_documents([generate_text(rng, 40) for _ in range(30)])
        + make_edge_case_rows()[:6]
    )
    eval_rows = make_edge_case_rows() + make_documents(
        [generate_text(rng, 40, lang) for lang in ("aa", "bb")]
    )
    counts = Counter(
        word for row in training_rows for word in [*split_words(row["text"]), None]
    )
    denominator = counts.total() + len(counts) + 1

    def compute_expected_row(row: dict) -> dict:
        token_counts = [counts[word] for word in [*split_words(row.get("text")), None]]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        return {
            "id": row.get("doc_id"),
            "n": len(token_counts),
            "known": sum(map(bool, token_counts)),
            "base": base_score,
        }

    model = train_language_model(
        documents(spark, training_rows), 3, 1, lexicon_size, own_symbols=10
    )
    actual = collect_sorted_rows(model.score(documents(spark, eval_rows)))
    expected = collect_sorted_rows([compute_expected_row(row) for row in eval_rows])
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_training_and_scoring_treat_long_text_as_one_sequence(spark):
    text = generate_text(random.Random(3), 2000)
    model = train_language_model(
        documents(spark, make_documents([text])), states=3, iterations=1
    )
    tokens = [*split_words(text), "\n"]
    symbols, _ = model.lexicon.look_up(pa.array(tokens))
    symbol_probs = model.masses / model.masses.sum()
    initial_hmm = HiddenMarkov.around(symbol_probs, 3, seed=0)
    trained_hmm = initial_hmm.reestimated(
        initial_hmm.expected_counts(symbols, np.array([2001])), symbol_probs
    )
    assert model.states.start == pytest.approx(trained_hmm.start)
    assert model.states.transition == pytest.approx(trained_hmm.transition)

    counts = Counter(tokens)
    state_probs = trained_hmm.start
    expected = 0
    for token, symbol in zip(tokens, symbols):
        joint = (
            state_probs
            * trained_hmm.emission[symbol]
            * (counts[token] + 1)
            / model.masses[symbol]
        )
        expected += math.log10(joint.sum())
        state_probs = joint / joint.sum() @ trained_hmm.transition
    assert model.score(
        documents(spark, make_documents([text]))
    ).first().score == pytest.approx(expected)


def test_single_word_text_probabilities_sum_to_less_than_one(spark):
    model = train_language_model(
        documents(spark, make_documents(["a", "b", "a", "c"] * 5000 + ["d"])), 2, 2
    )
    scores_df = model.score(documents(spark, make_documents(["", "a", "b", "c", "d"])))
    assert (
        0.1 < sum(10**score for (score,) in collect_sorted_rows(scores_df, "score")) < 1
    )


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []), iterations=1)
    assert model.score(documents(spark, [])).count() == 0
    assert collect_sorted_rows(model.score(documents(spark, make_documents(["a b"]))))[
        0
    ][:4] == (0, 3, 0, 0.0)


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(spark, corpus_folder):
    scores = queries.text_likelihoods(spark, corpus_folder).toPandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2
