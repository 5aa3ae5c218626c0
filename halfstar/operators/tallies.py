"""Rating counts and sums per group.

The rating aggregates are ``n_ratings``, ``rating_sum`` and ``rating_squares``. Sums of half-star
ratings are exact in floating point, so aggregates can be rolled up or merged in any order and still
give identical means. Statistics that depend only on the item are therefore rolled up from the
per-item aggregates, which avoids joining the raw ratings to the catalogue.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    grouping,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.operators.id_sets import (
    bitmap_bit_mask,
    bitmap_cardinality,
    bitmap_word_index,
)
from halfstar.operators.joins import lookup_join, join_catalogue
from halfstar.sources.workspace import materialize

AGGREGATE_COLUMNS = ("n_ratings", "rating_sum", "rating_squares")

_BITMAP_WORD_TYPE = "STRUCT<is_film: BOOLEAN, word: BIGINT, bits: BIGINT>"


def tally(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the count, sum and sum of squares of the ratings in each group."""
    return ratings.groupBy(*keys).agg(*rating_agg_exprs())


def aggregate_with_cardinalities(ratings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each group in one scan, adding exact ``n_users``, ``n_items`` and ``n_pairs``.

    Both ids must be non-null. The ratings are shuffled once, as per-user item bitmaps, which are
    then merged into each group's item and user bitmaps. Each step works on individual bitmap words
    to avoid skew, so no task has to process an entire user, item or group.
    """
    user_items_df = ratings.groupBy(
        *keys, "user_id", bitmap_word_index("item_id").alias("item_word")
    )
    user_items_df = user_items_df.agg(
        bit_or(bitmap_bit_mask("item_id")).alias("item_bits"), *rating_agg_exprs()
    )
    bitmap_words = array(
        struct(lit(True), col("item_word"), col("item_bits")).cast(_BITMAP_WORD_TYPE),
        struct(
            lit(False), bitmap_word_index("user_id"), bitmap_bit_mask("user_id")
        ).cast(_BITMAP_WORD_TYPE),
    )
    is_item = col("is_film")
    sum_columns = (*AGGREGATE_COLUMNS, "n_pairs")
    exploded_df = user_items_df.select(
        "*", bit_count("item_bits").alias("n_pairs"), inline(bitmap_words)
    )
    merged_df = exploded_df.groupBy(*keys, is_item, "word").agg(
        bit_or("bits").alias("bits"),
        *[F.sum(when(is_item, col(name))).alias(name) for name in sum_columns],
    )
    return merged_df.groupBy(*keys).agg(
        zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
        bitmap_cardinality(when(~is_item, col("bits"))).alias("n_users"),
        bitmap_cardinality(when(is_item, col("bits"))).alias("n_items"),
        zeroifnull(F.sum("n_pairs")).alias("n_pairs"),
        *rollup_agg_exprs()[1:],
    )


@dataclass(frozen=True)
class MarginalCounts:
    """Marginal counts of a ratings table. Nulls form their own group.

    Attributes:
        films: row counts per item, as ``item_id, n_rows``.
        values: row counts per rating value, as ``rating, n_rows``.
        users: a bitmap of user ids, as ``word, bits``.
    """

    films: DataFrame
    values: DataFrame
    users: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> Self:
        """Compute all marginals in one scan using grouping sets.

        Each is materialized in its own partition so that it can be read independently.
        """
        keys = ("item_id", "rating", "word")
        encoded_df = ratings.withColumns(
            {"word": bitmap_word_index("user_id"), "bit": bitmap_bit_mask("user_id")}
        )
        marginal_id = when(grouping("item_id") == 0, 0).when(grouping("rating") == 0, 1)
        grouped_df = encoded_df.groupingSets([[key] for key in keys], *keys).agg(
            count("*").alias("n_rows"),
            bit_or("bit").alias("bits"),
            marginal_id.otherwise(2).alias("margin"),
        )
        marginals_df = materialize(grouped_df, partition_by="margin")
        items_df, values_df, users_df = (
            marginals_df.filter(col("margin") == index) for index in range(3)
        )
        return cls(
            items_df.select("item_id", "n_rows"),
            values_df.select("rating", "n_rows"),
            users_df.select("word", "bits"),
        )


def rollup_agg_exprs() -> list[Column]:
    """Return expressions that sum the rating aggregate columns."""
    return [F.sum(name).alias(name) for name in AGGREGATE_COLUMNS]


def roll_up(tallies: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up rating aggregates into coarser groups."""
    return tallies.groupBy(*keys).agg(*rollup_agg_exprs())


def mean_rating() -> Column:
    """Compute the mean from the rating aggregates; null if there are no ratings."""
    return try_divide("rating_sum", "n_ratings")


def sd_rating() -> Column:
    """Compute the sample standard deviation from aggregates; null with fewer than two ratings."""
    sum_squared_deviations = col("rating_squares") - mean_rating() * col("rating_sum")
    return when(
        col("n_ratings") > 1, sqrt(sum_squared_deviations / (col("n_ratings") - 1))
    )


def with_mean(tallies: DataFrame) -> DataFrame:
    """Replace the sum columns with ``mean_rating``."""
    return tallies.withColumn("mean_rating", mean_rating()).drop(
        "rating_sum", "rating_squares"
    )


def with_mean_and_sd(tallies: DataFrame) -> DataFrame:
    """Replace the sum columns with ``mean_rating`` and ``sd_rating``."""
    stats_df = tallies.withColumns(
        {"mean_rating": mean_rating(), "sd_rating": sd_rating()}
    )
    return stats_df.drop("rating_sum", "rating_squares")


def aggregate_by_item(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by item and join the catalogue columns (null for unmatched items)."""
    return join_catalogue(tally(ratings, "item_id"), movies)


def compute_title_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``title, n_ratings, n_items, mean_rating``, merging items that share a title."""
    by_title = aggregate_by_item(ratings, movies).groupBy("title")
    return with_mean(by_title.agg(*rollup_agg_exprs(), count("*").alias("n_items")))


def user_means(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, n_ratings, mean_rating`` for each user."""
    return with_mean(tally(ratings, "user_id"))


def genre_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``genres, n_ratings, mean_rating, sd_rating`` for each full genre string."""
    return with_mean_and_sd(roll_up(aggregate_by_item(ratings, movies), "genres"))


def with_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``genres`` to each rating; null if the item is not in the catalogue."""
    return lookup_join(ratings, movies.select("item_id", "genres"), "item_id")


def aggregate_by_user_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by user and full genre string."""
    return tally(with_genres(ratings, movies), "user_id", "genres")


def distinct_count(rows: DataFrame, *columns: str) -> Column:
    """Return a scalar subquery counting distinct combinations of ``columns``, including nulls.

    Each subquery scans only its own columns, whereas multiple distinct counts in one aggregation
    would each duplicate every row before the shuffle.
    """
    return rows.select(*columns).distinct().agg(count("*")).scalar()


def rating_agg_exprs() -> list[Column]:
    """Return aggregate expressions for the rating count, sum and sum of squares."""
    rating = col("rating")
    return [
        count("*").alias("n_ratings"),
        F.sum(rating).alias("rating_sum"),
        F.sum(rating * rating).alias("rating_squares"),
    ]
