"""The five features used to predict ratings.

* ``item_mean``, ``user_mean``, ``genre_mean``: the mean rating per movie, per user and per full
  genre string. Unseen keys fall back to the overall mean.
* ``user_genre_mean``: the user's mean for that genre string if the group has enough ratings,
  otherwise the average of ``user_mean`` and ``item_mean``.
* ``release_year``: parsed from the title; null if the title has no year.

Means are fitted on one table and can be applied to any other. Applying them to the training rows
causes target leakage: each row's rating contributes to its own features, so scores are optimistic.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    min_by,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.functions.columns import quoted
from halfstar.operators.joins import KeyProfile, cached, lookup_join, join_catalogue
from halfstar.operators.tallies import mean_rating, tally
from halfstar.session import get_broadcast_threshold, run_concurrently
from halfstar.sources.sizes import (
    measure_table_sizes,
    measure_size_bytes,
    inherit_size_bound,
    size_of,
)
from halfstar.sources.workspace import materialize

FEATURES = ("item_mean", "user_mean", "genre_mean", "user_genre_mean", "release_year")
# Minimum number of ratings in a user-genre group for its mean to be used.
MIN_GROUP_SIZE = 4
# Up to this many genre strings, scanning a user's genre means is cheaper than an extra shuffle.
MAX_SEARCHED_GENRES = 2048

_USER_COLUMNS = ("user_ratings", "user_mean", "user_genre_ratings", "user_genre_mean")


def features_without(excluded: str) -> list[str]:
    """Return all feature names except ``excluded``."""
    return [name for name in FEATURES if name != excluded]


def user_genre_fallback() -> Column:
    """Return the fallback ``user_genre_mean`` for user-genre groups with too few ratings."""
    return (col("user_mean") + col("item_mean")) / 2


def genre_key(genres: Column | str = "genres") -> Column:
    """Hash a nullable genre string to a non-null surrogate key.

    Grouping and joining ratings on the key is about 25% faster than on the string.
    ``FeatureMeans`` checks for hash collisions.
    """
    return xxhash64(genres)


@dataclass(frozen=True)
class FeatureMeans:
    """Lookup tables of mean ratings used to build the features.

    Attributes:
        overall: the mean of all ratings, or None if there are none.
        min_group_size: the minimum number of ratings required for a user-genre mean.
        items: ``item_id, genres, genre_key, release_year, item_ratings, item_mean`` for every movie
            that is in the catalogue or has ratings.
        genres: ``genre_key, genre_mean``.
        users: ``user_id, user_ratings, user_mean``.
        user_genres: ``user_id, genre_key, user_genre_ratings, user_genre_mean`` for the groups
            that meet ``min_group_size``, which are a small fraction of all groups.
    """

    overall: float | None
    min_group_size: int
    items: DataFrame
    genres: DataFrame
    users: DataFrame
    user_genres: DataFrame

    @classmethod
    def learn(
        cls, ratings: DataFrame, movies: DataFrame, min_group_size: int = MIN_GROUP_SIZE
    ) -> Self:
        """Fit the means on valid ``ratings``; ``movies`` has ``item_id, genres, release_year``."""
        genre_keys = inherit_size_bound(
            movies, movies.select("item_id", genre_key().alias("genre_key"))
        )
        with_genre_key = _join_movies(ratings, genre_keys)
        by_item = tally(ratings, "item_id")
        by_user = tally(ratings, "user_id")
        by_user_genre = tally(with_genre_key, "user_id", "genre_key")
        return cls.from_tallies(by_item, by_user, by_user_genre, movies, min_group_size)

    @classmethod
    def from_tallies(
        cls,
        by_item: DataFrame,
        by_user: DataFrame,
        by_user_genre: DataFrame,
        movies: DataFrame,
        min_group_size: int = MIN_GROUP_SIZE,
    ) -> Self:
        """Compute means from rating counts and sums; genre means are rolled up from ``by_item``."""
        (overall_mean, items, genres), user_means = run_concurrently(
            movies.sparkSession,
            lambda: _compute_item_means(by_item, movies),
            lambda: _compute_user_means(by_user, by_user_genre, min_group_size),
        )
        return cls(overall_mean, min_group_size, items, genres, *user_means)

    @classmethod
    @contextmanager
    def learn_and_apply(
        cls,
        ratings: DataFrame,
        movies: DataFrame,
        keep: Sequence[str] = (),
        n_passes: int = 1,
    ) -> Iterator[tuple[Self, DataFrame]]:
        """Fit on valid ``ratings`` and yield the means and the ratings with in-sample features.

        The output retains the input columns ``user_id``, ``rating`` and those in ``keep``. If the
        movies table is too large to broadcast, the ratings are shuffled once by item and once by
        user, then cached for the user aggregations and all jobs in the ``with`` block. They are
        also cached if ``n_passes`` is greater than 1.
        """
        base_columns = ["user_id", "rating", *keep, "genre_key"]
        output_columns = [*base_columns, "user_genre_ratings", *FEATURES]
        item_lookup = inherit_size_bound(
            movies, movies.select("item_id", genre_key(), "release_year")
        )
        if n_passes == 1 and measure_size_bytes(item_lookup) <= get_broadcast_threshold(
            movies.sparkSession
        ):
            means = cls.learn(ratings, movies)
            yield means, means.apply(ratings, learned=True).select(output_columns)
            return
        overall_mean, items, genres = _compute_item_means(
            tally(ratings, "item_id"), movies
        )
        item_profile = KeyProfile(items, "item_id", count="item_ratings")
        user_profile = KeyProfile(ratings, "user_id")
        df = _join_movies(ratings, _select_numeric_columns(items), item_profile)
        with cached(
            user_profile.deal(df.select(*base_columns, "release_year", "item_mean"))
        ) as df:
            aggregates = tally(df, "user_id"), tally(df, "user_id", "genre_key")
            user_means = _compute_user_means(*aggregates, MIN_GROUP_SIZE)
            means = cls(overall_mean, MIN_GROUP_SIZE, items, genres, *user_means)
            features = means._completed(means._with_user(df, user_profile), df)
            yield means, features.select(output_columns)

    def apply(self, pairs: DataFrame, learned: bool = False) -> DataFrame:
        """Add the features to rows with ``user_id`` and ``item_id``; their ratings are not used.

        Also adds ``genre_key``, ``item_ratings`` and ``user_ratings`` (0 if unseen), and
        ``user_genre_ratings`` (null where the fallback is used). No string columns are joined in.
        Set ``learned`` if the means were fitted on these same rows: hot users and items are then
        identified from the stored counts, so the joins can skip sampling.
        """
        if learned:
            item_profile, user_profile = self._learned_keys
        else:
            item_profile = KeyProfile(pairs, "item_id")
            user_profile = KeyProfile(pairs, "user_id")
        measure_table_sizes(
            self._film_numbers, self.genres, self.users, self.user_genres
        )
        with_genre_key = _join_movies(pairs, self._film_numbers, item_profile)
        df = self._completed(
            self._with_user(with_genre_key, user_profile), with_genre_key
        )
        counts = {name: zeroifnull(name) for name in ("item_ratings", "user_ratings")}
        output_columns = (*with_genre_key.columns, "genre_mean", *_USER_COLUMNS)
        return df.withColumns(counts).select(*map(quoted, output_columns))

    def apply_with_catalogue(self, ratings: DataFrame, movies: DataFrame) -> DataFrame:
        """Add the features and catalogue columns to the ratings that the means were fitted on.

        Only ``genre_key`` is joined before the user shuffles. The other movie columns, including
        the strings, are joined afterwards.
        """
        (item_profile, user_profile), item_lookup = (
            self._learned_keys,
            self._film_numbers,
        )
        genre_keys = inherit_size_bound(
            item_lookup, item_lookup.select("item_id", "genre_key")
        )
        with_genre_key = _join_movies(ratings, genre_keys, item_profile)
        df = self._with_user(with_genre_key, user_profile).drop("genre_key")
        item_details = materialize(join_catalogue(item_lookup, movies))
        return self._completed(
            _join_movies(df, item_details, item_profile), with_genre_key
        )

    def _with_user(
        self, with_genre_key: DataFrame, user_profile: KeyProfile
    ) -> DataFrame:
        df = lookup_join(with_genre_key, self.users, "user_id", profile=user_profile)
        join_keys = ["user_id", "genre_key"]
        within = (
            "genre_key" if size_of(self.genres).n_rows <= MAX_SEARCHED_GENRES else None
        )
        return lookup_join(
            df, self.user_genres, join_keys, profile=user_profile, within=within
        )

    def _completed(self, df: DataFrame, with_genre_key: DataFrame) -> DataFrame:
        """Join ``genre_mean`` and fill missing means. ``with_genre_key`` is profiled for skew."""
        df = lookup_join(
            df,
            self.genres,
            "genre_key",
            profile=KeyProfile(with_genre_key, "genre_key"),
        )
        mean_columns = ("item_mean", "user_mean", "genre_mean")
        df = df.withColumns(
            {name: coalesce(name, lit(self.overall)) for name in mean_columns}
        )
        user_genre_mean = coalesce("user_genre_mean", user_genre_fallback())
        return df.withColumn("user_genre_mean", user_genre_mean)

    @cached_property
    def _film_numbers(self) -> DataFrame:
        return _select_numeric_columns(self.items)

    @cached_property
    def _learned_keys(self) -> tuple[KeyProfile, KeyProfile]:
        item_profile = KeyProfile(self.items, "item_id", count="item_ratings")
        return item_profile, KeyProfile(self.users, "user_id", count="user_ratings")


def with_in_sample_features(
    ratings: DataFrame, movies: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Add the features to valid ratings, using means fitted on those same ratings."""
    return FeatureMeans.learn(ratings, movies, min_group_size).apply(
        ratings, learned=True
    )


def with_first_row_fallback(
    features: DataFrame, output_col: str = "user_genre_mean"
) -> DataFrame:
    """Add a user-genre feature that is constant per group to ``with_in_sample_features`` output.

    All rows of a group below the minimum size use the fallback of its lowest ``item_id``.
    """
    # Large groups already have a single value, so salt them by input partition to avoid skew.
    salt = when(col("user_genre_ratings").isNotNull(), spark_partition_id())
    window = Window.partitionBy("user_id", "genre_key", "_part")
    first_value = min_by("user_genre_mean", "item_id").over(window)
    return (
        features.withColumn("_part", salt)
        .withColumn(output_col, first_value)
        .drop("_part")
    )


def _join_movies(
    df: DataFrame, movies: DataFrame, profile: KeyProfile | None = None
) -> DataFrame:
    """Left join the movie columns; unmatched rows get the key of a null genre string."""
    key = coalesce("genre_key", genre_key(lit(None)))
    return lookup_join(df, movies, "item_id", profile=profile).withColumn(
        "genre_key", key
    )


def _select_numeric_columns(items: DataFrame) -> DataFrame:
    columns = ("item_id", "genre_key", "release_year", "item_ratings", "item_mean")
    return inherit_size_bound(items, items.select(*columns))


def _compute_user_means(
    by_user: DataFrame, by_user_genre: DataFrame, min_group_size: int
) -> list[DataFrame]:
    """Compute means per user and per user-genre group with at least ``min_group_size`` ratings."""
    eligible_groups = by_user_genre.filter(col("n_ratings") >= min_group_size)
    return run_concurrently(
        by_user.sparkSession,
        lambda: materialize(_means(by_user, ["user_id"], "user")),
        lambda: materialize(
            _means(eligible_groups, ["user_id", "genre_key"], "user_genre")
        ),
    )


def _means(aggregates: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    count = col("n_ratings").alias(f"{prefix}_ratings")
    return aggregates.select(*keys, count, mean_rating().alias(f"{prefix}_mean"))


def _compute_item_means(
    by_item: DataFrame, movies: DataFrame
) -> tuple[float | None, DataFrame, DataFrame]:
    """Compute the overall mean, the item means and the genre means."""
    joined = movies.join(
        by_item.select("item_id", "n_ratings", "rating_sum"), "item_id", "full"
    )
    items = materialize(joined.withColumn("genre_key", genre_key()))
    sums = [F.sum(name).alias(name) for name in ("n_ratings", "rating_sum")]
    genres = materialize(items.groupBy("genres", "genre_key").agg(*sums))

    collisions = (F.count("*") - count_distinct("genre_key")).alias("shared_keys")
    overall_mean, n_collisions = (
        genres.agg(*sums, collisions).select(mean_rating(), "shared_keys").first()
    )
    if n_collisions:
        raise ValueError("two different genre strings have the same 64-bit key")
    rated_genres = genres.filter(col("n_ratings") > 0)
    genre_means = rated_genres.select("genre_key", mean_rating().alias("genre_mean"))
    item_means = _means(items, [*movies.columns, "genre_key"], "item")
    return (
        overall_mean,
        inherit_size_bound(items, item_means),
        inherit_size_bound(genres, genre_means),
    )
