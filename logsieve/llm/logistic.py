"""Logistic regression fitted on a bounded training set and applied as a Spark expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, zip_with

from logsieve.llm.arrays import sigmoid

_MAX_NEWTON_STEPS = 50
# Prevents standardization from amplifying a near-constant feature to the scale of the others.
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class LinearModel:
    """A model of the log odds of label 1 as a linear function of the features."""

    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def logit_column(self, features: Column | str) -> Column:
        terms = zip_with(
            features, lit(self.weights), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(self.bias), lambda acc, term: acc + term)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> LinearModel:
    """Fit a model using Newton's method on standardized features, with an L2 penalty of `ridge`.

    Labels are smoothed as in Platt scaling, so the weights stay finite even if the classes are
    separable or one is missing. With no training examples, the model always predicts 0.5.
    """
    if not len(labels):
        return LinearModel(np.zeros(features.shape[1]), 0.0)
    num_pos = labels.sum()
    targets = np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    mean = features.mean(axis=0, dtype=np.float64)
    scale = np.maximum(features.std(axis=0), _MIN_SCALE)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-9)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - targets) + penalty * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if step @ gradient < 1e-6:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    coefficients = weights[:-1] / scale
    return LinearModel(coefficients, float(weights[-1] - mean @ coefficients))
