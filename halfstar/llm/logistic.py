"""Logistic regression on a few dense features of a bounded sample, mostly for calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, tanh

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log-odds, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def sigmoid_column(log_odds: Column) -> Column:
    """``sigmoid`` as an expression."""
    return 0.5 + 0.5 * tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LogisticModel:
    """Log-odds as a linear function of some features."""

    weights: np.ndarray
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``features``."""
        return sigmoid((features * self.weights).sum(axis=1) + self.intercept)

    def log_odds(self, *features: Column) -> Column:
        """The log-odds of label 1, as an expression."""
        terms = zip(features, self.weights.tolist(), strict=True)
        return sum((feature * weight for feature, weight in terms), lit(self.intercept))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.01
) -> LogisticModel:
    """Fit by Newton's method, with a ``ridge`` penalty on the standardised weights.

    As in Platt scaling (1999), the targets are drawn in from 0 and 1 by the rule of succession,
    so that classes that do not overlap still give finite weights. No rows give even odds.
    """
    n_rows, n_features = features.shape
    if n_rows == 0:
        return LogisticModel(np.zeros(n_features), 0.0)
    n_ones = int(labels.sum())
    targets = np.where(
        labels == 1, (n_ones + 1) / (n_ones + 2), 1 / (n_rows - n_ones + 2)
    )
    centre = features.mean(axis=0)
    spread = features.std(axis=0)
    spread = np.where(spread > _TOLERANCE, spread, np.inf)
    design = np.column_stack([(features - centre) / spread, np.ones(n_rows)])
    penalty = np.append(np.full(n_features, ridge), 0.0)

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(n_features + 1)
    for _ in range(_MAX_ITERATIONS):
        fitted = sigmoid(design @ weights)
        curvature = (design.T * (fitted * (1 - fitted))) @ design + np.diag(
            penalty + _TOLERANCE
        )
        step = np.linalg.solve(
            curvature, design.T @ (fitted - targets) + penalty * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    slopes = weights[:-1] / spread
    return LogisticModel(slopes, float(weights[-1] - slopes @ centre))


def calibrate(log_odds: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Platt scaling of a model's log-odds on unseen rows; no change unless both labels occur."""
    if len(np.unique(labels)) < 2:
        return LogisticModel(np.ones(1), 0.0)
    return fit_logistic(log_odds[:, None], labels)
