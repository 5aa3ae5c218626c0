import numpy as np
import pytest

from halfstar.plans import trends
from halfstar.plans.common_sql import RATING_FACTS
from halfstar.plans.genres_sql import GENRE_COMBO_STATS
from halfstar.plans.popularity_sql import TITLE_STATS, USER_ACTIVITY_CURVE
from tests import brute_force
from tests.support import assert_rows_equal, frame, write_tables


def test_release_year_trend_is_unweighted_ols_with_95_percent_confidence_band(
    spark, data_dir
):
    result = trends.release_year_trend(spark, data_dir)
    yearly_sql = (
        f"SELECT release_year, count(*), avg(rating) FROM {RATING_FACTS} GROUP BY 1"
    )
    assert_rows_equal(
        result.select("release_year", "n_ratings", "mean_rating"),
        frame(data_dir, yearly_sql),
    )
    assert result.where(
        "release_year IS NULL AND coalesce(fit, lo, hi) IS NOT NULL"
    ).isEmpty()

    trend = result.dropna().toPandas()
    design = brute_force.build_design_matrix(
        trend.assign(year=trend.release_year - 2000), ["year"]
    )
    hat_matrix = design @ np.linalg.pinv(design)
    dof = len(trend) - 2
    fit = hat_matrix @ trend.mean_rating
    std_errors = np.sqrt(
        np.diag(hat_matrix) * np.sum((trend.mean_rating - fit) ** 2) / dof
    )
    np.testing.assert_allclose(trend.fit, fit)
    np.testing.assert_allclose(trend.hi - fit, fit - trend.lo)
    for t in (trend.hi - fit) / std_errors:
        assert brute_force.two_sided_t_pvalue(t, dof) == pytest.approx(0.05)


def test_trend_is_null_with_only_two_release_years(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        movies=[(1, "A (1990)", None), (2, "B (2000)", None)],
        ratings=[(1, 1, 2.0, 0), (1, 2, 4.0, 0), (1, 3, 5.0, 0)],
    )
    yearly_stats = [(1990, 1, 2.0), (2000, 1, 4.0), (None, 1, 5.0)]
    expected = [(*row, None, None, None) for row in yearly_stats]
    assert_rows_equal(trends.release_year_trend(spark, data_dir), expected)


def test_genre_rank_loess(spark, data_dir):
    curve = trends.genre_rank_loess(spark, data_dir).toPandas()
    points = frame(data_dir, GENRE_COMBO_STATS)
    x = points.mean_rank.to_numpy()
    y = points.mean_rating.to_numpy()
    assert_grid_with_confidence_band(curve, x)
    np.testing.assert_allclose(
        curve.fit, [brute_force.fit_loess_at(x0, x, y) for x0 in curve.x]
    )


def test_popularity_spline(spark, data_dir):
    curve = trends.popularity_spline(spark, data_dir).toPandas()
    titles = frame(data_dir, TITLE_STATS)
    x = np.log10(titles.n_ratings.to_numpy())
    y = titles.mean_rating.to_numpy()
    assert_grid_with_confidence_band(curve, x)
    np.testing.assert_allclose(
        curve.fit, brute_force.fit_smoothing_spline(x, y, 0.0001)[0]
    )


def test_activity_spline_selects_best_penalty(spark, data_dir):
    curve = trends.activity_spline(spark, data_dir).toPandas()
    users = frame(data_dir, USER_ACTIVITY_CURVE)
    x = users.avg_rank.to_numpy()
    y = users.mean_rating.to_numpy()
    fits = {
        10.0**power: brute_force.fit_smoothing_spline(x, y, 10.0**power)
        for power in range(-4, 3)
    }
    best_penalty = min(fits, key=lambda penalty: fits[penalty][1])
    assert_grid_with_confidence_band(curve, x)
    np.testing.assert_allclose(curve.penalty, best_penalty)
    np.testing.assert_allclose(curve.fit, fits[best_penalty][0])


def assert_grid_with_confidence_band(curve, x):
    assert list(curve.point) == list(range(1, 81))
    np.testing.assert_allclose(curve.x, np.linspace(x.min(), x.max(), 80))
    assert ((curve.lo < curve.fit) & (curve.fit < curve.hi)).all()
