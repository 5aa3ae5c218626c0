"""Scalable curve smoothing with 95% confidence bands.

Spark aggregates the points into a few power sums per interval or grid point. The resulting small
linear systems are solved with NumPy.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lit,
    posexplode,
    sqrt,
    stddev,
    try_divide,
)

from halfstar.functions.columns import literal_array, sql_array
from halfstar.functions.splines import (
    PENALTIES,
    POLYNOMIALS,
    PenalisedFit,
    SplineBasis,
    fit_penalised,
)
from halfstar.functions.student import critical_t
from halfstar.operators.ordering import with_row_number
from halfstar.operators.regression import Moments
from halfstar.sources.workspace import materialize

# Number of evenly spaced points at which a curve is evaluated.
GRID_SIZE = 80
# Recovers the sum of squared y values from one row of ``aggregate_points``.
_SUM_OF_SQUARES_EXPR = (
    "n_points * mean_y * mean_y + (n_points - 1) * coalesce(sd_y * sd_y, 0)"
)


class CurvePoint(NamedTuple):
    """The fitted value and confidence bounds at one grid point, numbered from 1."""

    point: int
    x: float
    fit: float | None
    lo: float | None
    hi: float | None


def aggregate_points(points: DataFrame, x: Column, y: Column) -> DataFrame:
    """Materialize a spline's sufficient statistics, ``x, n_points, mean_y, sd_y``, per ``x``."""
    agg_exprs = (
        F.count("*").alias("n_points"),
        avg(y).alias("mean_y"),
        stddev(y).alias("sd_y"),
    )
    return materialize(points.groupBy(x.alias("x")).agg(*agg_exprs))


@dataclass(frozen=True)
class SmoothingSpline:
    """A penalised cubic spline."""

    basis: SplineBasis
    fitted: PenalisedFit

    @classmethod
    def fit(
        cls, aggregated_df: DataFrame, penalties: Sequence[float] = PENALTIES
    ) -> Self | None:
        """Fit ``aggregate_points`` output; return None with fewer than three distinct ``x``."""
        n_distinct, lo, hi = aggregated_df.agg(
            F.count("*"), F.min("x"), F.max("x")
        ).first()
        if n_distinct < 3:
            return None
        basis = SplineBasis(lo, hi)
        interval, t = basis.locate(col("x"))
        by_interval = aggregated_df.withColumn("t", t).groupBy(
            interval.alias("interval")
        )
        interval_sums = by_interval.agg(
            _power_sums("n_points", 7).alias("powers"),
            _power_sums("n_points * mean_y", 4).alias("moments"),
            expr(f"sum({_SUM_OF_SQUARES_EXPR})").alias("squares"),
        ).collect()

        gram = np.zeros((basis.size + 1,) * 2)
        for sums in interval_sums:
            basis_slice = slice(sums.interval, sums.interval + 4)
            gram[basis_slice, basis_slice] += (
                POLYNOMIALS.T @ _hankel_matrix(sums.powers) @ POLYNOMIALS
            )
            gram[basis_slice, -1] += POLYNOMIALS.T @ sums.moments
            gram[-1, -1] += sums.squares
        n_points = int(sum(sums.powers[0] for sums in interval_sums))
        return cls(basis, fit_penalised(gram, n_points, basis.roughness(), penalties))

    def at(self, x: Column) -> Column:
        """Evaluate the spline at ``x``."""
        return self.basis.curve(x, self.fitted.coefficients)

    def on_grid(self, size: int = GRID_SIZE) -> list[CurvePoint]:
        """Evaluate the spline and its Bayesian confidence band on a uniform grid over its range."""
        grid = _build_grid(self.basis.lo, self.basis.hi, size)
        design = self.basis.values(np.array(grid))
        std_errors = np.sqrt((design @ self.fitted.covariance * design).sum(axis=1))
        margins = std_errors * critical_t(max(int(self.fitted.dof), 1))
        fits = design @ self.fitted.coefficients
        curve_rows = np.column_stack(
            [grid, fits, fits - margins, fits + margins]
        ).tolist()
        return [
            CurvePoint(point, *row) for point, row in enumerate(curve_rows, start=1)
        ]


def loess(
    points: DataFrame, x: str, y: str, span: float = 0.75, size: int = GRID_SIZE
) -> list[CurvePoint]:
    """Fit a local quadratic regression with tricube weights (Cleveland, 1979) on a uniform grid.

    The bandwidth is the distance to the ``floor(span * n)``-th nearest point. The fit is None
    where fewer than three distinct ``x`` have nonzero weight. The confidence band uses the local
    residual variance.
    """
    points = materialize(points.select(col(x).alias("x"), col(y).alias("y")))
    n_points, lo, hi = points.agg(F.count("*"), F.min("x"), F.max("x")).first()
    if not n_points:
        return []
    grid = _build_grid(lo, hi, size)
    n_nearest = min(max(math.floor(span * n_points), 1), n_points)
    bandwidth = literal_array(_compute_bandwidths(points, grid, n_nearest))[
        col("point")
    ]

    # The rows exploded per grid point are aggregated map-side, before the shuffle.
    aggregated_df = aggregate_points(points, col("x"), col("y"))
    exploded_df = aggregated_df.select(
        "*", posexplode(literal_array(grid)).alias("point", "centre")
    )
    offset = col("x") - col("centre")
    neighbours_df = exploded_df.filter(F.abs(offset) < bandwidth).withColumn(
        "t", try_divide(offset, bandwidth)
    )
    weighted_df = neighbours_df.withColumn("w", (1 - F.abs("t") ** 3) ** 3)
    local_sums_df = weighted_df.groupBy("point").agg(
        F.count("*").alias("n_distinct"),
        _power_sums("w * n_points", 5).alias("powers"),
        _power_sums("w * w * n_points", 5).alias("squared_weights"),
        _power_sums("w * n_points * mean_y", 3).alias("moments"),
        expr(f"sum(w * ({_SUM_OF_SQUARES_EXPR}))").alias("squares"),
    )
    critical_value = critical_t(max(n_nearest - 3, 1))
    full_rank_sums = local_sums_df.filter(col("n_distinct") >= 3).collect()
    fits = {
        sums.point: _fit_local_quadratic(sums, critical_value)
        for sums in full_rank_sums
    }
    return [
        CurvePoint(i + 1, grid_x, *fits.get(i, (None, None, None)))
        for i, grid_x in enumerate(grid)
    ]


def with_trend_line(points: DataFrame, x: str, y: str) -> DataFrame:
    """Add the unweighted least-squares line as ``fit`` and its confidence band as ``lo, hi``.

    All three are null where ``x`` is null, and in every row if there are fewer than three points.
    """
    points = materialize(points)
    moments = Moments.of(points, {x: 0.0, y: 0.0})
    covariance = moments.covariance_of_fit([x], y)
    if covariance is None:
        return points.withColumns(
            dict.fromkeys(("fit", "lo", "hi"), lit(None).cast("double"))
        )
    centre = np.array([1.0, moments.mean(x)])
    centre_var = max(float(centre @ covariance @ centre), 0.0)
    slope_var = float(covariance[1, 1])
    std_error = sqrt((col(x) - moments.mean(x)) ** 2 * slope_var + centre_var)
    fit = moments.fit([x], y).predict()
    margin = std_error * critical_t(moments.n_rows - 2)
    return points.withColumns({"fit": fit, "lo": fit - margin, "hi": fit + margin})


def _build_grid(lo: float, hi: float, size: int) -> list[float]:
    return [lo + (hi - lo) * index / (size - 1) for index in range(size)]


def _compute_bandwidths(
    points: DataFrame, grid: Sequence[float], n_nearest: int
) -> list[float]:
    """Return the distance from each grid point to its ``n_nearest``-th nearest neighbour.

    Sorted by ``x``, the nearest neighbours form a contiguous window: the one that minimises the
    distance to its farther endpoint.
    """
    starts_df = with_row_number(points.select("x"), ["x"])
    ends_df = starts_df.select(col("x"), col("position") - n_nearest + 1).toDF(
        "last_x", "position"
    )
    windows_df = starts_df.join(ends_df.filter("position > 0"), "position")
    distance_exprs = (
        f"greatest(abs(x - ({grid_x}D)), abs(last_x - ({grid_x}D)))" for grid_x in grid
    )
    return windows_df.agg(
        sql_array(f"min({distance})" for distance in distance_exprs)
    ).first()[0]


def _power_sums(factor: str, count: int) -> Column:
    """Build an aggregate that sums ``factor * t ** k`` for each k from 0 to ``count - 1``."""
    return sql_array(f"sum({factor} * power(t, {k}))" for k in range(count))


def _hankel_matrix(power_sums: Sequence[float]) -> np.ndarray:
    """Build the Gram matrix of 1, t, t ** 2, ... from the power sums of t."""
    degrees = np.arange((len(power_sums) + 1) // 2)
    return np.array(power_sums)[np.add.outer(degrees, degrees)]


def _fit_local_quadratic(
    sums: Row, critical_value: float
) -> tuple[float, float, float]:
    inverse = np.linalg.pinv(_hankel_matrix(sums.powers), hermitian=True)
    coefficients = inverse @ sums.moments
    leverage = inverse @ _hankel_matrix(sums.squared_weights)
    rss = max(sums.squares - coefficients @ sums.moments, 0.0)
    variance = rss / max(sums.powers[0] - np.trace(leverage), 1e-3)
    margin = critical_value * math.sqrt(variance * abs((leverage @ inverse)[0, 0]))
    fit = float(coefficients[0])
    return fit, fit - margin, fit + margin
