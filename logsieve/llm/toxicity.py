"""Scores texts for toxicity using positive-unlabelled (PU) learning.

A text's features ("cues") are its words and their prefixes, which act as stems. Features that are
much more frequent in the confirmed toxic examples than in the whole corpus feed a linear
classifier. Training minimizes the non-negative risk of Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator" (2017): the loss on non-toxic text is estimated as the
loss on unlabelled text minus the toxic contribution, and is clamped at zero.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from logsieve.llm.arrays import (
    as_lists,
    distinct_pairs,
    list_lengths,
    parent_indices,
    concat_ranges,
    sigmoid,
    start_offsets,
)
from logsieve.llm.batches import map_batches, map_texts, sum_batches
from logsieve.llm.tables import bounded_sample, top_k_by_weight
from logsieve.llm.words import Words, lookup_indices
from logsieve.plans.scratch import stored
from logsieve.plans.settings import get_broadcast_bytes

_STEM_LENGTHS = range(3, 9)
_WORD_END = " "
# Longer words are represented only by their stems, which bounds the model size in bytes.
_MAX_FEATURE_BYTES = 64
_MIN_EXAMPLES_PER_FEATURE = 2
# A word yields several features, so each starts at a fraction of its standalone weight.
_INITIAL_WEIGHT_SCALE = 0.5
_MAX_PURITY = 0.95
_BYTES_PER_NUMBER = 16

# Maps weights to the mean score over a set of texts and its gradient.
_MeanScoreFn = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    `max_examples` caps the sample of confirmed documents. Up to `max_cues` features are selected
    from the `max_candidates` with the highest document frequency in that sample.
    `ridge` is the L2 penalty that pulls each feature weight toward its initial estimate.
    """

    max_examples: int = 100_000
    max_cues: int = 2048
    max_candidates: int = 200_000
    steps: int = 400
    learning_rate: float = 0.1
    ridge: float = 0.02


@dataclass(frozen=True)
class _Presence:
    """A sparse binary (COO) matrix of `count` texts, where text `rows[i]` has feature `cues[i]`."""

    count: int
    rows: np.ndarray
    cues: np.ndarray

    @classmethod
    def of(
        cls, words: Words, word_ids: np.ndarray, features: np.ndarray
    ) -> "_Presence":
        """Build the matrix from (word id, feature index) pairs, ignoring feature index -1."""
        word_ids, features = distinct_pairs(
            word_ids[features >= 0], features[features >= 0]
        )
        sizes = np.bincount(word_ids, minlength=len(words.vocabulary))
        has_features = (sizes > 0)[words.ids]
        rows, ids = distinct_pairs(words.rows()[has_features], words.ids[has_features])
        matched = features[concat_ranges(start_offsets(sizes)[ids], sizes[ids])]
        return cls(
            len(words.lengths), *distinct_pairs(np.repeat(rows, sizes[ids]), matched)
        )

    @classmethod
    def of_known(cls, texts: pa.Array, known_features: pa.Array) -> "_Presence":
        words = Words.of_letters(texts)
        features, word_ids = _extract_features(words.vocabulary)
        return cls.of(words, word_ids, lookup_indices(features, known_features))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "_Presence":
        return cls(
            len(lists), parent_indices(list_lengths(lists)), lists.flatten().to_numpy()
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of each text's feature weights plus the bias (the last weight)."""
        return np.bincount(self.rows, weights[self.cues], self.count) + weights[-1]

    def score_sums(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the text count, score sum and its gradient, weighting each text by `counts`."""
        scores = sigmoid(self.logits(weights))
        grads = counts * scores * (1 - scores)
        by_feature = np.bincount(self.cues, grads[self.rows], len(weights) - 1)
        return np.concatenate(
            [[counts.sum(), (counts * scores).sum()], by_feature, [grads.sum()]]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per feature in `cues`, followed by the bias.

    A feature with a trailing space matches a whole word.
    """

    cues: pa.Array
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts have no features."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(_Presence.of_known(texts, self.cues).logits(self.weights))
            )

        return map_texts(text, score_batch, "double")


def train_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the `doc_id`s in `confirmed` as positives and all `documents` as unlabelled text.

    `prior` is the fraction of documents that are toxic, confirmed or not. The confirmed documents
    should be a representative sample of those. Feature counts and risk cover all documents.
    Duplicate rows each count as unlabelled, but are deduplicated as positives. Only `doc_id` and
    `text` are used. With no positives or no informative features, every text scores the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1")
    prior = float(np.clip(prior, 1e-9, 1 - 1e-9))
    texts = documents.select("doc_id", "text")
    ids = bounded_sample(
        confirmed.select("doc_id").distinct(), ["doc_id"], config.max_examples
    )
    toxic = stored(
        texts.join(broadcast(ids), "doc_id", "left_semi").distinct(), "confirmed"
    )

    # Lift is 1 for an uninformative feature, and 1 / prior for one found only in toxic texts.
    features, lifts = _select_features(toxic, texts, config, min_lift=prior**-0.5)
    standalone_weights = _logit(np.minimum(prior * lifts, _MAX_PURITY)) - _logit(prior)
    weights = np.append(
        _INITIAL_WEIGHT_SCALE * np.maximum(standalone_weights, 0), _logit(prior)
    )
    if len(features):
        positive_fn = _build_mean_score_fn(toxic, features)
        unlabelled_fn = _build_mean_score_fn(texts, features)
        ridge = config.ridge * prior / toxic.count()
        weights = _minimize_risk(
            positive_fn, unlabelled_fn, prior, weights, ridge, config
        )
    return ToxicityModel(features, weights)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _extract_features(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the whole-word and prefix features, and the id of the word each came from."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    features = [pc.binary_join_element_wise(vocabulary, _WORD_END, "")]
    word_ids = [np.arange(len(vocabulary))]
    for length in _STEM_LENGTHS:
        word_ids.append(np.flatnonzero(lengths > length))
        features.append(
            pc.utf8_slice_codeunits(vocabulary.take(word_ids[-1]), 0, length)
        )
    return pa.concat_arrays(features), np.concatenate(word_ids)


def _select_features(
    toxic: DataFrame, texts: DataFrame, config: TrainingConfig, min_lift: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the features significantly overrepresented in `toxic`, and their lifts."""

    def count_features(batch: pa.RecordBatch) -> dict:
        words = Words.of_letters(batch["text"])
        features, word_ids = _extract_features(words.vocabulary)
        encoded = features.dictionary_encode()
        presence = _Presence.of(words, word_ids, encoded.indices.to_numpy())
        return {"cue": encoded.dictionary, "count": np.bincount(presence.cues)}

    counts = (
        map_batches(toxic.select("text"), count_features, "cue string, count long")
        .where(octet_length("cue") <= _MAX_FEATURE_BYTES)
        .groupBy("cue")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= _MIN_EXAMPLES_PER_FEATURE)
    )
    frequent = top_k_by_weight(
        stored(counts, "cue-counts"), "count", config.max_candidates, "cue"
    )
    table = frequent.toArrow().sort_by("cue")
    candidates = table["cue"].combine_chunks()
    if not len(candidates):
        return candidates, np.empty(0)

    def count_candidates(batch: pa.RecordBatch) -> np.ndarray:
        matched = _Presence.of_known(batch["text"], candidates).cues
        return np.append(
            np.bincount(matched, minlength=len(candidates)), batch.num_rows
        )

    sums = sum_batches(texts.select("text"), count_candidates, len(candidates) + 1)
    toxic_freq = table["count"].to_numpy()
    n_toxic = toxic.count()
    corpus_freq = sums[:-1]
    n_docs = sums[-1]
    lifts = toxic_freq / n_toxic / (corpus_freq / n_docs)
    # In a large corpus even a tiny lift is significant, which would admit the most common words.
    llr = _log_likelihood_ratio(toxic_freq, n_toxic, corpus_freq, n_docs) * (
        lifts >= min_lift
    )
    top_indices = np.argsort(-llr, kind="stable")[: config.max_cues]
    # Correct for multiple testing: the best of n candidates reaches about log(n) by chance.
    selected = top_indices[llr[top_indices] > np.log(len(candidates))]
    return candidates.take(selected), lifts[selected]


def _log_likelihood_ratio(
    toxic_freq: np.ndarray, n_toxic: int, corpus_freq: np.ndarray, n_docs: float
) -> np.ndarray:
    """Return each feature's log-likelihood ratio, or 0 if not overrepresented in toxic texts."""
    observed = np.array(
        [
            [toxic_freq, n_toxic - toxic_freq],
            [corpus_freq - toxic_freq, n_docs - n_toxic - corpus_freq + toxic_freq],
        ]
    )
    expected = observed.sum(0, keepdims=True) * observed.sum(1, keepdims=True) / n_docs
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    return np.where(ratios[0, 0] > 1, (observed * np.log(ratios)).sum(axis=(0, 1)), 0)


def _build_mean_score_fn(texts: DataFrame, features: pa.Array) -> _MeanScoreFn:
    """Build a function that computes the mean score over all `texts` and its gradient.

    Texts with identical feature sets are aggregated into one row. A small result is collected to
    the driver once. Otherwise, each call aggregates it on the executors.
    """

    def featurize_batch(batch: pa.Array) -> pa.Array:
        presence = _Presence.of_known(batch, features)
        sizes = np.bincount(presence.rows, minlength=len(batch))
        return as_lists(presence.cues.astype(np.int32), sizes)

    grouped = texts.groupBy(
        map_texts("text", featurize_batch, "array<int>").alias("cues")
    ).count()
    feature_sets = stored(grouped, "cue-sets")
    n_values = feature_sets.agg(F.sum(F.size("cues") + 1)).first()[0]
    is_small = n_values * _BYTES_PER_NUMBER <= get_broadcast_bytes(texts.sparkSession)
    collected = (
        feature_sets.toArrow().combine_chunks().to_batches() if is_small else None
    )

    def compute_mean_score(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def sum_scores(batch: pa.RecordBatch) -> np.ndarray:
            return _Presence.of_lists(batch["cues"]).score_sums(
                weights, batch["count"].to_numpy()
            )

        size = len(weights) + 2
        sums = (
            sum(map(sum_scores, collected))
            if collected
            else sum_batches(feature_sets, sum_scores, size, [])
        )
        return sums[1] / sums[0], sums[2:] / sums[0]

    return compute_mean_score


def _minimize_risk(
    positive_fn: _MeanScoreFn,
    unlabelled_fn: _MeanScoreFn,
    prior: float,
    initial_weights: np.ndarray,
    ridge: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimize the non-negative risk under the sigmoid loss, using Adam.

    Feature weights stay non-negative, so padding a toxic text with other words cannot lower its
    score.
    """
    weights, (moment1, moment2) = initial_weights, np.zeros((2, len(initial_weights)))
    for step in range(1, config.steps + 1):
        (positive_score, positive_grad), (unlabelled_score, unlabelled_grad) = (
            positive_fn(weights),
            unlabelled_fn(weights),
        )
        scaled_positive_grad = prior * positive_grad
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - scaled_positive_grad
        # A risk estimate below zero indicates overfitting, so do gradient ascent on it instead.
        gradient = (
            negative_grad - scaled_positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        gradient[:-1] += ridge * (weights - initial_weights)[:-1]
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        weights = weights - config.learning_rate * (1 - step / config.steps) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
