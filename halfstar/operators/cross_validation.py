"""Cross-validation of the clamped regression, with features refitted for every fold.

Each mean table holds an array with one mean per held-out fold, so all folds share the same four
aggregations, the same joins and one pass each for fitting and scoring. Ratings are shuffled once
by film and once by user, then cached for computing the user means and for both passes.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    conv,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.functions.columns import rmse
from halfstar.functions.scale import clamp
from halfstar.operators.features import (
    FEATURES,
    MAX_SEARCHED_GENRES,
    MIN_GROUP_SIZE,
    user_genre_fallback,
)
from halfstar.operators.joins import KeyProfile, cached, lookup_join, join_catalogue
from halfstar.operators.predictor import CENTRING_OFFSETS
from halfstar.operators.regression import Moments
from halfstar.operators.splitting import sampling_hash
from halfstar.session import run_concurrently
from halfstar.sources.sizes import size_of
from halfstar.sources.workspace import materialize


class FoldScore(NamedTuple):
    """Validation error on one fold, for a model fitted on ``n_train`` rows from the other folds."""

    fold: int
    n_train: int
    n_scored: int
    rmse: float | None


def cross_validate(
    ratings: DataFrame, films: DataFrame, n_folds: int = 5, seed: int = 1
) -> list[FoldScore]:
    """Score each fold. All ratings for a (user, film) pair are assigned to the same fold."""
    folds = list(range(n_folds))
    fold = conv(sampling_hash(seed).substr(1, 8), 16, 10).cast("long") % n_folds
    ratings_with_fold = ratings.select(
        "user_id", "item_id", "rating", fold.cast("int").alias("fold")
    )
    film_stats = ratings_with_fold.groupBy("item_id").agg(*_tallies(folds))
    items = materialize(join_catalogue(film_stats, films))
    item_features = items.select(*films.columns, _means(folds).alias("item_means"))
    df = lookup_join(
        ratings_with_fold,
        materialize(item_features),
        "item_id",
        profile=KeyProfile(ratings, "item_id"),
    )
    user_key_profile = KeyProfile(ratings, "user_id")
    with cached(user_key_profile.deal(df.drop("item_id"))) as df:
        return _score_folds(
            _with_means_per_fold(df, items, user_key_profile, folds), folds
        )


def _score_folds(df: DataFrame, folds: list[int]) -> list[FoldScore]:
    train_df = df.withColumn("left_out", explode(lit(folds))).filter("left_out != fold")
    moments_by_fold = Moments.by_group(
        _with_features(train_df), "left_out", CENTRING_OFFSETS
    )
    moments = [
        moments_by_fold.get(fold, Moments.empty(list(CENTRING_OFFSETS)))
        for fold in folds
    ]
    models = [fold_moments.fit(FEATURES, strict=False) for fold_moments in moments]

    validation_df = _with_features(df.withColumn("left_out", col("fold")))
    predictions = validation_df.withColumn(
        "prediction", array(*[m.predict() for m in models])[col("fold")]
    )
    scores = predictions.groupBy("fold").agg(
        count("prediction"), rmse(clamp(col("prediction")))
    )
    scores_by_fold = {fold: score for fold, *score in scores.collect()}
    return [
        FoldScore(k, moments[k].n_rows, *scores_by_fold.get(k, (0, None)))
        for k in folds
    ]


def _tallies(folds: list[int]) -> list[Column]:
    """Return aggregate expressions for the count and sum of ratings in each fold."""
    fold_ratings = {fold: when(col("fold") == fold, col("rating")) for fold in folds}
    counts = [count(rating).alias(f"n_{fold}") for fold, rating in fold_ratings.items()]
    return counts + [
        zeroifnull(F.sum(r)).alias(f"sum_{fold}") for fold, r in fold_ratings.items()
    ]


def _means(folds: list[int], min_count: int = 1) -> Column:
    """Compute out-of-fold means from per-fold counts and sums; null below ``min_count`` ratings."""

    def sum_other_folds(fold: int, prefix: str) -> Column:
        return sum(
            (col(f"{prefix}_{other}") for other in folds if other != fold), lit(0)
        )

    totals = [
        (sum_other_folds(fold, "n"), sum_other_folds(fold, "sum")) for fold in folds
    ]
    return array(*[when(n >= min_count, try_divide(total, n)) for n, total in totals])


def _with_means_per_fold(
    df: DataFrame, items: DataFrame, user_key_profile: KeyProfile, folds: list[int]
) -> DataFrame:
    """Add arrays of out-of-fold means, then keep only rows with a release year."""
    totals = [
        F.sum(f"{name}_{k}").alias(f"{name}_{k}")
        for name in ("n", "sum")
        for k in folds
    ]
    means = _means(folds)
    user_genre_means = _means(folds, MIN_GROUP_SIZE).alias("user_genre_means")
    genre_means = (
        items.groupBy("genres")
        .agg(*totals)
        .select("genres", means.alias("genre_means"))
    )
    genres = materialize(
        genre_means.withColumn("genre_number", monotonically_increasing_id())
    )
    df = lookup_join(df, genres, "genres")
    join_keys = ["user_id", "genre_number"]
    mean_tables = (
        df.groupBy("user_id")
        .agg(*_tallies(folds))
        .select("user_id", means.alias("user_means")),
        df.groupBy(*join_keys)
        .agg(*_tallies(folds))
        .select(*join_keys, user_genre_means)
        .filter(array_max("user_genre_means").isNotNull()),
    )
    users, user_genres, (global_means,) = run_concurrently(
        df.sparkSession,
        *[partial(materialize, table) for table in mean_tables],
        items.agg(*totals).select(means).first,
    )

    with_year = df.filter(col("release_year").isNotNull())
    joined = lookup_join(with_year, users, "user_id", profile=user_key_profile)
    secondary_key = (
        "genre_number" if size_of(genres).n_rows <= MAX_SEARCHED_GENRES else None
    )
    joined = lookup_join(
        joined, user_genres, join_keys, profile=user_key_profile, within=secondary_key
    )
    return joined.withColumn("overall_means", lit(global_means).cast("array<double>"))


def _with_features(df: DataFrame) -> DataFrame:
    """Add the four mean features, computed with the fold in ``left_out`` held out."""

    def get_mean(name: str) -> Column:
        return col(f"{name}_means")[col("left_out")]

    mean_cols = {
        f"{name}_mean": coalesce(get_mean(name), get_mean("overall"))
        for name in ("item", "user", "genre")
    }
    user_genre_mean = coalesce(get_mean("user_genre"), user_genre_fallback())
    return df.withColumns(mean_cols).withColumn("user_genre_mean", user_genre_mean)
