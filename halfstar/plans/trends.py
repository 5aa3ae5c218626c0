"""Trend lines and smoothed curves fitted to mean ratings, returned as tables for plotting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log10

from halfstar.functions.splines import PENALTIES
from halfstar.operators.smoothing import (
    SmoothingSpline,
    loess,
    aggregate_points,
    with_trend_line,
)
from halfstar.operators.tallies import (
    aggregate_by_item,
    roll_up,
    compute_title_means,
    with_mean,
)
from halfstar.plans.genres import genre_combo_stats
from halfstar.plans.popularity import user_activity_curve
from halfstar.sources.dataset import Dataset
from halfstar.sources.workspace import create_local_dataframe

_CURVE_SCHEMA = "point INT, x DOUBLE, fit DOUBLE, lo DOUBLE, hi DOUBLE"


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per release year, with an unweighted linear trend.

    Shows whether older movies are rated higher. ``fit`` is the trend and ``lo, hi`` its 95%
    confidence band. Movies without a year form one null group, which is excluded from the fit.
    """
    data = Dataset(spark, data_dir)
    year_stats = with_mean(
        roll_up(aggregate_by_item(data.history, data.films), "release_year")
    )
    return with_trend_line(year_stats, "release_year", "mean_rating")


def genre_rank_loess(
    spark: SparkSession, data_dir: str, *, span: float = 0.75
) -> DataFrame:
    """Fit a quadratic LOESS curve to the mean rating per genre string against its rank.

    The curve shows that most genre strings have similar means, with a few outliers at either end.
    Returns ``fit`` and a 95% confidence band ``lo, hi`` at 80 evenly spaced ranks ``x``.
    """
    curve = loess(genre_combo_stats(spark, data_dir), "mean_rank", "mean_rating", span)
    return create_local_dataframe(spark, curve, _CURVE_SCHEMA)


def popularity_spline(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.0001
) -> DataFrame:
    """Fit a smoothing spline to the mean rating per title against log10 of its rating count.

    Shows how ratings vary with popularity, weighting all titles equally. Returns ``fit`` and a 95%
    confidence band ``lo, hi`` at 80 evenly spaced ``x`` values. The result is empty if there are
    fewer than three distinct counts.
    """
    data = Dataset(spark, data_dir)
    title_means = compute_title_means(data.history, data.movies)
    points = aggregate_points(title_means, log10("n_ratings"), col("mean_rating"))
    return _build_spline_table(points, [penalty]).drop("penalty")


def activity_spline(
    spark: SparkSession, data_dir: str, *, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Fit a smoothing spline to the mean rating per user against activity rank.

    Shows whether more active users rate lower. The output has the same columns as
    ``popularity_spline``, plus the ``penalty`` selected by generalised cross-validation.
    """
    users = user_activity_curve(spark, data_dir)
    return _build_spline_table(
        aggregate_points(users, col("avg_rank"), col("mean_rating")), penalties
    )


def _build_spline_table(points: DataFrame, penalties: Sequence[float]) -> DataFrame:
    spline = SmoothingSpline.fit(points, penalties)
    rows = (
        [(*point, spline.fitted.penalty) for point in spline.on_grid()]
        if spline
        else []
    )
    return create_local_dataframe(
        points.sparkSession, rows, f"{_CURVE_SCHEMA}, penalty DOUBLE"
    )
