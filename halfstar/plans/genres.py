"""Rating statistics by genre, overall and per user.

A genre string such as ``Crime|Drama`` is treated as a single value and matched exactly. Movies
without one, including those missing from the catalogue, form one group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from halfstar.functions.films import MAIN_GENRES, genre_tags
from halfstar.functions.times import is_plausible_ts, rating_day
from halfstar.operators.features import MIN_GROUP_SIZE
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.operators.ranking import with_average_rank
from halfstar.operators.segments import count_user_genres, with_segment
from halfstar.operators.tallies import (
    AGGREGATE_COLUMNS,
    aggregate_by_item,
    genre_means,
    tally,
    aggregate_by_user_genre,
    with_mean,
    with_mean_and_sd,
)
from halfstar.sources.dataset import Dataset


def genre_combo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean, standard deviation and rank by mean per genre string.

    This shows how much ratings vary by genre string alone. ``mean_rank`` ascends from 1, and ties
    get their average rank.
    """
    data = Dataset(spark, data_dir)
    return with_average_rank(
        genre_means(data.history, data.movies), "mean_rating", "mean_rank"
    )


def genre_tag_stats(
    spark: SparkSession, data_dir: str, *, tags: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Compute the rating count, mean and standard deviation for each genre in ``tags``.

    A rating counts towards every tag that is a case-sensitive substring of its genre string, so
    'Dark Comedy' counts as 'Comedy'. Every tag gets a row, even if it has no ratings.
    """
    data = Dataset(spark, data_dir)

    def aggregate_tag(tag: str) -> Column:
        has_tag = col("genres").contains(tag)
        sums = [
            zeroifnull(F.sum(when(has_tag, col(c)))).alias(c) for c in AGGREGATE_COLUMNS
        ]
        return struct(lit(tag).alias("tag"), *sums)

    by_item = aggregate_by_item(data.history, data.movies)
    return with_mean_and_sd(by_item.agg(inline(array(*map(aggregate_tag, tags)))))


def genre_tag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct user count and mean per genre tag and UTC rating year.

    The genre string is split into tags, and a rating counts once per distinct tag. ``year_share``
    is the tag's fraction of all ratings that year, so a year's shares can sum to more than 1.
    Ratings with a null or out-of-range timestamp are excluded.
    """
    data = Dataset(spark, data_dir)
    ratings = data.history.filter(is_plausible_ts()).withColumn(
        "rating_year", year(rating_day())
    )
    movie_tags = data.movies.select("item_id", genre_tags().alias("tags"))
    tagged = lookup_join(ratings, movie_tags, "item_id", "inner").drop("item_id", "ts")
    # Partition for the distinct user count with bounded task sizes, before explode multiplies rows.
    tagged = (
        KeyProfile(ratings, "user_id").deal(tagged).withColumn("tag", explode("tags"))
    )
    by_tag = (
        tally(tagged, "tag", "rating_year", "user_id")
        .groupBy("tag", "rating_year")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            count("*").alias("n_users"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )
    # Safe to broadcast: valid timestamps span only 130 years.
    year_counts = broadcast(ratings.groupBy("rating_year").count())
    share = (col("n_ratings") / col("count")).alias("year_share")
    return by_tag.join(year_counts, "rating_year").select(*by_tag.columns, share)


def ratings_matching_genre(
    spark: SparkSession, data_dir: str, *, pattern: str = "Drama"
) -> DataFrame:
    """Return the ratings whose genre string matches a regular expression, with title and genres."""
    data = Dataset(spark, data_dir)
    matching_movies = data.movies.filter(col("genres").rlike(pattern))
    return lookup_join(data.history, matching_movies, "item_id", "inner")


def user_profile(
    spark: SparkSession, data_dir: str, *, user_id: int = 11129, genres: str = "Horror"
) -> DataFrame:
    """Return a user's ratings for one genre string, with their overall rating count and mean.

    Useful for spot-checking whether a user rates a genre differently from their average. The user
    filter is pushed down to the scan.
    """
    data = Dataset(spark, data_dir)
    user_ratings = data.history.filter(col("user_id") == user_id)
    movies = data.movies.filter(col("genres") == genres).select("item_id", "title")
    agg_exprs = {"user_ratings": count("*"), "user_mean": avg("rating")}
    return lookup_join(user_ratings, movies, "item_id", "inner").withColumns(
        {name: user_ratings.agg(expr).scalar() for name, expr in agg_exprs.items()}
    )


def user_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean for each user and genre string they rated.

    No minimum count is applied; these are the raw aggregates for the user-genre feature.
    """
    data = Dataset(spark, data_dir)
    return with_mean(aggregate_by_user_genre(data.history, data.movies))


def user_genre_extremes(
    spark: SparkSession, data_dir: str, *, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Find each user's lowest- and highest-rated genre strings.

    A genre string qualifies if the user has at least ``min_group_size`` ratings for it. Returns one
    row per user with two or more qualifying strings, including the user's overall mean. Ties are
    broken by the genre string.
    """
    data = Dataset(spark, data_dir)
    stats = user_genre_stats(spark, data_dir)
    qualifying = stats.filter(
        col("genres").isNotNull() & (col("n_ratings") >= min_group_size)
    )
    sort_key = struct("mean_rating", "genres")
    extremes = qualifying.groupBy("user_id").agg(
        count("*").alias("n_genres"),
        F.min(sort_key).alias("worst"),
        F.max(sort_key).alias("best"),
    )
    user_means = data.history.groupBy("user_id").agg(avg("rating").alias("user_mean"))
    return user_means.join(extremes.filter(col("n_genres") > 1), "user_id").select(
        "user_id",
        "user_mean",
        "n_genres",
        col("worst.genres").alias("worst_genres"),
        col("worst.mean_rating").alias("worst_mean"),
        col("best.genres").alias("best_genres"),
        col("best.mean_rating").alias("best_mean"),
    )


def user_genre_segments(
    spark: SparkSession, data_dir: str, *, n_segments: int = 8
) -> DataFrame:
    """Cluster users by activity per main genre, to model light and heavy users separately.

    Returns one row of ``user_id, n_ratings, segment`` per user. Segments are k-means clusters of
    log-transformed rating counts for ``MAIN_GENRES``; segment IDs are arbitrary.
    """
    data = Dataset(spark, data_dir)
    return with_segment(count_user_genres(data.history, data.movies), n_segments).drop(
        "counts"
    )
