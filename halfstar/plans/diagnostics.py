"""Error diagnostics for the regression model.

Unless stated otherwise, jobs evaluate probe ratings of movies with a release year. The model is
fitted on the history, with features computed over both the history and the probe set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    percentile_approx,
    when,
)

from halfstar.functions.columns import rmse, squared_error, unpivot_values
from halfstar.operators.evaluation import (
    QUARTILES,
    compute_box_plot_stats,
    find_outliers,
    compute_top_shares,
)
from halfstar.operators.joins import lookup_join
from halfstar.operators.predictor import RatingPredictor
from halfstar.operators.ranking import CountRanks, with_average_rank
from halfstar.operators.smoothing import SmoothingSpline, aggregate_points
from halfstar.plans.regression import fit_pooled_predictor
from halfstar.session import run_concurrently
from halfstar.sources.dataset import RATING_COLUMNS, Dataset
from halfstar.sources.workspace import materialize

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def prediction_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the unclamped predictions for each actual rating.

    Overlap between boxes shows how well the model separates ratings. Whiskers extend to the most
    extreme predictions within 1.5 * IQR of the box; predictions beyond them are outliers.
    """
    box_stats = compute_box_plot_stats(
        _score_probe(spark, data_dir), "rating", "prediction"
    )
    return box_stats.withColumnRenamed("n_rows", "n_scored")


def prediction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings whose predictions are box plot outliers.

    Each row has the rating, its unclamped ``prediction`` and the Tukey ``fence`` it falls outside.
    Useful for investigating high outlier counts.
    """
    scored = _score_probe(spark, data_dir).select(*RATING_COLUMNS, "prediction")
    return find_outliers(scored, "rating", "prediction")


def approx_prediction_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the fitted values for each actual rating over the full history.

    Cheaper than ``prediction_boxplot`` because it uses mergeable sketches instead of a sort. Both
    the features and the model are fitted on the history itself.
    """
    data = Dataset(spark, data_dir)
    quartiles = percentile_approx(
        "prediction", list(QUARTILES.values()), _QUANTILE_ACCURACY
    )
    quartile_cols = [
        quartiles[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    with RatingPredictor.fitting(data.history, data.films, strict=False) as (_, fitted):
        by_rating = fitted.filter(col("prediction").isNotNull()).groupBy("rating")
        return materialize(by_rating.agg(count("*").alias("n_scored"), *quartile_cols))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unclamped predictions by actual rating and fit a smoothing spline to them.

    A perfect model would have ``mean_prediction`` equal to ``rating``. This one regresses towards
    the mean, overestimating low ratings and underestimating high ones.
    """
    points = aggregate_points(
        _score_probe(spark, data_dir), col("rating"), col("prediction")
    )
    spline = SmoothingSpline.fit(points)
    # With only one or two distinct ratings, the best fit passes through their mean predictions.
    fit = spline.at(col("x")) if spline else col("mean_y")
    curve = points.withColumn("fit", fit)
    return curve.toDF("rating", "n_scored", "mean_prediction", "sd_prediction", "fit")


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE of clamped predictions by movie mean, user mean, activity rank and genre rank.

    ``truncated_mse`` floors each squared error before averaging, so only errors of at least one
    star contribute.
    """
    data = Dataset(spark, data_dir)
    predictor = fit_pooled_predictor(data)
    renames = {"user_ratings": "n_ratings"}
    means = predictor.means
    user_ranks, genre_ranks = run_concurrently(
        spark,
        lambda: CountRanks.of(means.users.withColumnsRenamed(renames)),
        lambda: materialize(
            with_average_rank(means.genres, "genre_mean", "genre_rank")
        ),
    )
    scored = user_ranks.attach(
        _score_ratings(predictor, data.probe).withColumnsRenamed(renames)
    )
    scored = lookup_join(
        scored, genre_ranks.select("genre_key", "genre_rank"), "genre_key"
    )
    segments = {name: col(name) for name in ("item_mean", "user_mean", "genre_rank")}
    errors = scored.select(
        unpivot_values(
            segments | {"user_rank": col("avg_rank")}, "segment", "segment_value"
        ),
        squared_error(col("clamped")).alias("error"),
    )
    return errors.groupBy("segment", "segment_value").agg(
        count("*").alias("n_scored"),
        avg("error").alias("mse"),
        avg(floor("error")).alias("truncated_mse"),
    )


def error_concentration(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Compute the share of total squared error contributed by the worst clamped predictions.

    If a few rows account for most of the error, model improvements should target them first.
    Returns one row per ``pct``, with the row count, ``error_share`` and minimum squared error of
    the worst ``pct`` percent of rows.
    """
    shares = compute_top_shares(
        _score_probe(spark, data_dir), squared_error(col("clamped")), percents
    )
    return shares.withColumnRenamed("share", "error_share")


def error_by_user_history(
    spark: SparkSession, data_dir: str, *, levels: Sequence[int] = (1, 10, 100, 1000)
) -> DataFrame:
    """Compute the RMSE of clamped predictions on held-out ratings by user history size.

    Features are computed from the history only. ``history`` is the highest threshold in ``levels``
    that the user's rating count reaches, or 0 if there is none.
    """
    data = Dataset(spark, data_dir)
    scored = _score_ratings(
        RatingPredictor.fit(data.history, data.films, strict=False), data.probe
    )
    levels_reached = [when(col("user_ratings") >= level, level) for level in levels]
    grouped = scored.groupBy(
        greatest(lit(0), *levels_reached).alias("history"),
        (col("item_ratings") > 0).alias("known_item"),
    )
    return grouped.agg(count("*").alias("n_scored"), rmse(col("clamped")).alias("rmse"))


def _score_ratings(predictor: RatingPredictor, ratings: DataFrame) -> DataFrame:
    return predictor.score(ratings).filter(col("prediction").isNotNull())


def _score_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return _score_ratings(fit_pooled_predictor(data), data.probe)
