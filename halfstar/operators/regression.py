"""Ordinary least squares regression from second moments.

A single aggregation computes the means and cross-products of the label and features. Models on
any subset of those columns, their standard errors and all correlations can then be derived without
rescanning the data. Moments from separate groups or batches can be merged by addition.
"""

import logging
import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, lit

from halfstar.functions.columns import sql_array
from halfstar.functions.student import two_sided_p_value

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
# A feature is collinear if earlier ones leave at most this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-9
# Relative differences within this tolerance are treated as floating-point error.
CONSTANT_TOLERANCE = 1e-14


class CollinearFeaturesError(ValueError):
    """Raised when a feature is constant or a linear combination of earlier features."""

    def __init__(self, feature: str):
        super().__init__(
            f"feature {feature!r} is collinear with the intercept or earlier features"
        )
        self.feature = feature


class Term(NamedTuple):
    """A coefficient estimate and its t-test statistics. Undefined values are None."""

    term: str
    estimate: float | None
    std_error: float | None
    t_value: float | None
    p_value: float | None


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. The intercept is None for an empty training set."""

    intercept: float | None
    weights: Mapping[str, float]

    def predict(self) -> Column:
        """Return the prediction column; null if a feature is null or the training set was empty."""
        intercept = lit(self.intercept).cast("double")
        return sum(
            (col(name) * weight for name, weight in self.weights.items()), intercept
        )

    def estimates(self) -> dict[str, float | None]:
        """Return all coefficients keyed by term, starting with the intercept."""
        return {INTERCEPT: self.intercept, **self.weights}


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix (centred cross-products) for a set of columns."""

    columns: tuple[str, ...]
    n_rows: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, offsets: Mapping[str, float]) -> Self:
        """Compute the moments, ignoring rows with a null in any selected column.

        ``offsets`` maps each column to a typical value, which is subtracted before summing
        products. This preserves precision for columns far from 0, such as the release year.
        """
        return cls._from_sums(
            _shift_columns(df, offsets).agg(*_moment_agg_exprs(offsets)).first(),
            offsets,
        )

    @classmethod
    def by_group(
        cls, df: DataFrame, group_col: str, offsets: Mapping[str, float]
    ) -> dict[Hashable, Self]:
        """Compute per-group moments in one pass, for a small number of groups such as folds."""
        group_sums = (
            _shift_columns(df, offsets, group_col)
            .groupBy(group_col)
            .agg(*_moment_agg_exprs(offsets))
            .collect()
        )
        return {sums[group_col]: cls._from_sums(sums, offsets) for sums in group_sums}

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Self:
        """Return the moments of an empty dataset."""
        return cls(
            tuple(columns), 0, np.zeros(len(columns)), np.zeros((len(columns),) * 2)
        )

    @classmethod
    def _from_sums(cls, sums: Row, offsets: Mapping[str, float]) -> Self:
        if not sums.n_rows:
            return cls.empty(list(offsets))
        offset_vector = np.array(list(offsets.values()))
        means = np.array(sums.totals) / sums.n_rows
        products = np.zeros((len(offsets),) * 2)
        products[np.triu_indices(len(offsets))] = sums.products
        scatter = (
            products + np.triu(products, 1).T - sums.n_rows * np.outer(means, means)
        )
        has_variance = np.array(sums.ranges) > CONSTANT_TOLERANCE * np.abs(
            means + offset_vector
        )
        return cls(
            tuple(offsets),
            sums.n_rows,
            means + offset_vector,
            scatter * np.outer(has_variance, has_variance),
        )

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two datasets."""
        if not self.n_rows:
            return other
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        delta[np.abs(delta) <= 1e-12 * np.abs(self.means)] = 0
        between_scatter = np.outer(delta, delta) * (self.n_rows * other.n_rows / n_rows)
        means = self.means + delta * (other.n_rows / n_rows)
        return type(self)(
            self.columns, n_rows, means, self.scatter + other.scatter + between_scatter
        )

    def mean(self, column: str) -> float | None:
        """Return the column mean, or None if there are no rows."""
        return float(self.means[self.columns.index(column)]) if self.n_rows else None

    def correlation(self, a: str, b: str) -> float | None:
        """Return the Pearson correlation, or None if either column is constant."""
        (aa, ab), (_, bb) = self._block([a, b], [a, b])
        return (
            float(np.clip(ab / math.sqrt(aa * bb), -1, 1))
            if aa > 0 and bb > 0
            else None
        )

    def fit(
        self, features: Sequence[str], label: str = "rating", strict: bool = True
    ) -> LinearModel:
        """Fit an ordinary least squares model with an intercept.

        A collinear feature raises ``CollinearFeaturesError``. If ``strict`` is False, it gets
        weight 0 instead, which does not affect the fitted values.
        """
        weights = dict.fromkeys(features, 0.0)
        if not self.n_rows:
            return LinearModel(None, weights)
        selected = []
        for feature in features:
            variance = self._residual_scatter(feature, [])
            if (
                self._residual_scatter(feature, selected)
                > COLLINEARITY_TOLERANCE * variance
            ):
                selected.append(feature)
            elif strict:
                raise CollinearFeaturesError(feature)
            else:
                log.warning("leaving out the redundant feature %r", feature)
        weights |= zip(selected, self._slopes(label, selected).tolist(), strict=True)
        intercept = self.mean(label) - sum(
            weights[name] * self.mean(name) for name in selected
        )
        return LinearModel(intercept, weights)

    def covariance_of_fit(
        self, features: Sequence[str], label: str
    ) -> np.ndarray | None:
        """Return the covariance of the intercept and weights; None with no degrees of freedom."""
        dof = self.n_rows - len(features) - 1
        if dof < 1:
            return None
        inverse = np.linalg.inv(self._block(features, features))
        transform = np.vstack(
            [[-self.mean(name) for name in features], np.eye(len(features))]
        )
        covariance = transform @ inverse @ transform.T
        covariance[0, 0] += 1 / self.n_rows
        return covariance * self._residual_scatter(label, features) / dof

    def terms(self, features: Sequence[str], label: str = "rating") -> list[Term]:
        """Return each coefficient with its standard error, t-statistic and two-sided p-value."""
        estimates = self.fit(features, label).estimates()
        covariance = self.covariance_of_fit(features, label)
        terms = []
        for index, (name, estimate) in enumerate(estimates.items()):
            std_error = (
                None if covariance is None else math.sqrt(covariance[index, index])
            )
            t = estimate / std_error if std_error else None
            p = (
                two_sided_p_value(t, self.n_rows - len(estimates))
                if std_error
                else None
            )
            terms.append(Term(name, estimate if self.n_rows else None, std_error, t, p))
        return terms

    def _block(self, rows: Sequence[str], columns: Sequence[str]) -> np.ndarray:
        index_of = self.columns.index
        return self.scatter[
            np.ix_(
                [index_of(name) for name in rows], [index_of(name) for name in columns]
            )
        ]

    def _slopes(self, target: str, features: Sequence[str]) -> np.ndarray:
        xtx = self._block(features, features)
        xty = self._block(features, [target])[:, 0]
        return np.linalg.solve(xtx, xty)

    def _residual_scatter(self, target: str, features: Sequence[str]) -> float:
        explained = self._block([target], features)[0] @ self._slopes(target, features)
        return max(float(self._block([target], [target])[0, 0] - explained), 0.0)


def _shift_columns(
    df: DataFrame, offsets: Mapping[str, float], *passthrough_cols: str
) -> DataFrame:
    shifted = [
        (col(name) - float(offset)).alias(name) for name, offset in offsets.items()
    ]
    return df.dropna(subset=list(offsets)).select(*passthrough_cols, *shifted)


def _moment_agg_exprs(columns: Mapping[str, float]) -> list[Column]:
    names = [f"`{name}`" for name in columns]
    exprs_by_stat = {
        "totals": [f"sum({name})" for name in names],
        "ranges": [f"max({name}) - min({name})" for name in names],
        "products": [
            f"sum({a} * {b})" for a, b in combinations_with_replacement(names, 2)
        ],
    }
    aggregates = [sql_array(exprs).alias(name) for name, exprs in exprs_by_stat.items()]
    return [count("*").alias("n_rows"), *aggregates]
