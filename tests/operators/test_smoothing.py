import numpy as np
import pytest
from pyspark.sql.functions import col

from halfstar.operators.smoothing import SmoothingSpline, loess, aggregate_points
from halfstar.sources.workspace import create_local_dataframe
from tests import brute_force
from tests.support import assert_rows_equal


def make_points_df(spark, x, y):
    return create_local_dataframe(
        spark, np.column_stack([x, y]).tolist(), "x DOUBLE, y DOUBLE"
    )


@pytest.mark.parametrize(
    "x", [[1], [2, 2, 2], [1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 7, 7, 7, 7, 7, 10]]
)
def test_loess_is_undefined_with_too_few_distinct_weighted_points(spark, x):
    x = np.array(x, float)
    curve = loess(make_points_df(spark, x, np.sin(x)), "x", "y")
    expected = [
        (pt.point, brute_force.fit_loess_at(pt.x, x, np.sin(x))) for pt in curve
    ]
    assert len(curve) == 80
    assert_rows_equal([(pt.point, pt.fit) for pt in curve], expected)


def test_spline_requires_three_distinct_x_values(spark):
    aggregated = aggregate_points(
        make_points_df(spark, [1.0, 1.0, 2.0], [1.0, 2.0, 3.0]), col("x"), col("y")
    )
    assert SmoothingSpline.fit(aggregated) is None


def test_confidence_bands_cover_true_curve_and_are_narrow(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-1, 1, 1500)
    noisy_df = make_points_df(spark, x, rng.normal(x**2, 0.3))
    spline = SmoothingSpline.fit(aggregate_points(noisy_df, col("x"), col("y")))
    for curve in (spline.on_grid(), loess(noisy_df, "x", "y")):
        assert np.mean([pt.lo < pt.x**2 < pt.hi for pt in curve]) >= 0.8
        assert np.median([pt.hi - pt.lo for pt in curve]) < 0.1
