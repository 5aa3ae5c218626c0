"""Gradient-boosted trees that are fitted on grouped counts and applied as a SQL expression.

The trees are oblivious: all nodes at a level share the same split, so the split outcomes form the
bits of the leaf index (Prokhorenkova et al. 2018).
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit

from halfstar.llm.logistic import sigmoid

_TREES_SCHEMA = "array<struct<splits: array<array<int>>, leaves: array<double>>>"
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees, each with ``splits`` as (feature, threshold) pairs and ``leaves``."""

    trees: list[dict[str, list]]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        n_positive: np.ndarray,
        n_rows: np.ndarray,
        n_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Minimise logistic loss by Newton steps on distinct rows of small non-negative ints."""
        trees, log_odds = [], np.zeros(len(features))
        for _ in range(n_trees if len(features) else 0):
            probs = sigmoid(log_odds)
            derivatives = (n_positive - n_rows * probs, n_rows * probs * (1 - probs))
            splits, leaf_ids = [], np.zeros(len(features), np.int64)
            for _ in range(depth):
                candidates = [
                    _find_best_split(values, leaf_ids, derivatives)
                    for values in features.T
                ]
                feature = max(range(len(candidates)), key=lambda i: candidates[i][0])
                splits.append((feature, candidates[feature][1]))
                leaf_ids = _leaf_indices(features, splits)
            gradient, hessian = (
                np.bincount(leaf_ids, deriv, 1 << depth) for deriv in derivatives
            )
            leaves = learning_rate * gradient / (hessian + _L2_PENALTY)
            trees.append({"splits": splits, "leaves": leaves.tolist()})
            log_odds += leaves[leaf_ids]
        return cls(trees)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of ``features``."""
        leaves = (
            np.take(tree["leaves"], _leaf_indices(features, tree["splits"]))
            for tree in self.trees
        )
        return sum(leaves, np.zeros(len(features)))

    def log_odds(self, features: Column) -> Column:
        """Build the ``predict`` expression for an array column. Spark constant-folds the trees."""

        def apply_split(leaf_id: Column, split: Column) -> Column:
            return 2 * leaf_id + (features[split[0]] > split[1]).cast("int")

        def add_tree(total: Column, tree: Column) -> Column:
            return (
                total + tree["leaves"][aggregate(tree["splits"], lit(0), apply_split)]
            )

        return aggregate(
            from_json(lit(json.dumps(self.trees)), _TREES_SCHEMA), lit(0.0), add_tree
        )


def _leaf_indices(features: np.ndarray, splits: list[tuple[int, int]]) -> np.ndarray:
    leaf_ids = np.zeros(len(features), np.int64)
    for feature, threshold in splits:
        leaf_ids = 2 * leaf_ids + (features[:, feature] > threshold)
    return leaf_ids


def _find_best_split(
    values: np.ndarray, leaf_ids: np.ndarray, derivatives: tuple
) -> tuple[float, int]:
    """Return the best gain and its threshold for splitting all leaves on one feature."""
    shape = (leaf_ids.max() + 1, values.max() + 1)
    gradient, hessian = (
        np.bincount(leaf_ids * shape[1] + values, deriv, shape[0] * shape[1])
        .reshape(shape)
        .cumsum(1)
        for deriv in derivatives
    )
    left = gradient**2 / (hessian + _L2_PENALTY)
    right = (gradient[:, -1:] - gradient) ** 2 / (
        hessian[:, -1:] - hessian + _L2_PENALTY
    )
    gains = (left + right).sum(axis=0)
    return float(gains.max()), int(gains.argmax())
