"""Jobs that build feature tables. See ``halfstar.operators.features`` for the definitions."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, min_by, when

from halfstar.functions.films import release_year
from halfstar.operators.features import (
    FEATURES,
    MIN_GROUP_SIZE,
    FeatureMeans,
    user_genre_fallback,
    with_in_sample_features,
)
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.operators.predictor import compute_feature_moments
from halfstar.operators.tallies import aggregate_by_item, mean_rating, tally
from halfstar.session import run_concurrently
from halfstar.sources.dataset import RATING_COLUMNS, Dataset
from halfstar.sources.workspace import materialize, create_local_dataframe


def release_year_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release year: the first parenthesized four-digit number in the movie title.

    Returns one row per movie. The year is null if the title has none, and is not range-checked.
    """
    movies = Dataset(spark, data_dir).movies
    return movies.select("item_id", "title", release_year().alias("release_year"))


def rating_features(
    spark: SparkSession, data_dir: str, *, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Build the training table by adding title, genres and the five features to every rating.

    Means are in-sample, so they include the row's own rating. ``release_year`` is the only nullable
    feature.
    """
    data = Dataset(spark, data_dir)
    means = FeatureMeans.learn(data.history, data.films, min_group_size)
    enriched = means.apply_with_catalogue(data.history, data.movies)
    return enriched.select(*RATING_COLUMNS, "title", "genres", *FEATURES)


def train_only_features(
    spark: SparkSession, data_dir: str, *, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Add features fitted only on the history to the probe ratings, avoiding target leakage.

    This matches how a deployed model scores new ratings. Users, movies and genre strings missing
    from the history fall back to its global mean.
    """
    data = Dataset(spark, data_dir)
    means = FeatureMeans.learn(data.history, data.films, min_group_size)
    return means.apply(data.probe).select(*RATING_COLUMNS, *FEATURES)


def user_genre_feature_first(
    spark: SparkSession, data_dir: str, *, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute the user-genre feature with one value per group.

    In groups smaller than ``min_group_size``, every row uses the fallback value of the movie with
    the lowest ``item_id`` instead of its own.
    """
    data = Dataset(spark, data_dir)
    by_item = aggregate_by_item(data.history, data.movies).withColumn(
        "item_mean", mean_rating()
    )
    by_user = tally(data.history, "user_id").withColumn("user_mean", mean_rating())
    movies, users = run_concurrently(
        spark,
        lambda: materialize(by_item.select("item_id", "genres", "item_mean")),
        lambda: materialize(by_user.select("user_id", "n_ratings", "user_mean")),
    )
    group_cols = ["user_id", "genres"]
    key_profile = KeyProfile(users, "user_id", count="n_ratings")
    agg_exprs = {
        "group_size": count("*"),
        "group_mean": avg("rating"),
        "item_mean": min_by("item_mean", "item_id"),
    }

    def add_stats_by_window(df: DataFrame) -> DataFrame:
        """Use a window for non-skewed users; one shuffle by user also co-locates each group."""
        window = Window.partitionBy(*group_cols)
        df = lookup_join(df, users, "user_id", profile=key_profile)
        return df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    def add_stats_by_join(df: DataFrame) -> DataFrame:
        """Aggregate and join back for skewed users, whose groups may be too large for one task."""
        stats = df.groupBy(*group_cols).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        df = lookup_join(
            df.drop("item_mean"), materialize(stats), group_cols, profile=key_profile
        )
        return lookup_join(df, users, "user_id", profile=key_profile)

    non_skewed, *skewed = (
        lookup_join(part, movies, "item_id") for part in key_profile.split(data.history)
    )
    enriched = reduce(
        DataFrame.unionByName,
        map(add_stats_by_join, skewed),
        add_stats_by_window(non_skewed),
    )
    group_mean = when(col("group_size") >= min_group_size, col("group_mean"))
    feature = group_mean.otherwise(user_genre_fallback()).alias("user_genre_mean")
    return enriched.select(*RATING_COLUMNS, "group_size", feature)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the rating and the five features.

    Only rows with a release year are used. Collinear features explain coefficients of unexpected
    magnitude or sign. Returns one row per pair, with names in alphabetical order; ``correlation``
    is null if either column is constant.
    """
    data = Dataset(spark, data_dir)
    moments = compute_feature_moments(with_in_sample_features(data.history, data.films))
    pairs = combinations(sorted(moments.columns), 2)
    rows = [(a, b, moments.n_rows, moments.correlation(a, b)) for a, b in pairs]
    schema = "name_a STRING, name_b STRING, n_rows BIGINT, correlation DOUBLE"
    return create_local_dataframe(spark, rows, schema)
