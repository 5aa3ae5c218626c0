"""Exact top-k recommendations of unrated films, without scoring every user-film pair.

A prediction is the sum of a user component and a film component, so films can be ranked once for
all users. Candidates come from two sources.

* Genre lists: if a user has a user-genre mean for a genre string, the user component is constant
  across its films. That genre's ranked list is scanned, excluding films the user has rated.
* Global list: the user component is the same for all other genre strings, so one list covers
  them. The user has rated fewer than ``min_group_size`` films in each, so only the top
  ``k + min_group_size - 1`` per genre string are needed. This list is scanned, excluding films
  the user has rated and genre strings for which they have a user-genre mean.

Each scan stops after k candidates, so the cost scales with the number of users and ratings rather
than with users times films.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    when,
)

from halfstar.operators.features import FeatureMeans
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.operators.ordering import (
    repeat_rows,
    with_row_number,
    with_group_row_number,
)
from halfstar.operators.predictor import RatingPredictor
from halfstar.session import run_concurrently
from halfstar.sources.sizes import inherit_size_bound
from halfstar.sources.workspace import materialize

# Maximum scan depth (``reach``) for which a user's excluded positions are stored in one array.
MAX_LISTED_REACH = 10_000


def recommend(
    predictor: RatingPredictor,
    history: DataFrame,
    k: int = 10,
    min_item_ratings: int = 4,
) -> DataFrame:
    """Return each user's top ``k`` films as ``user_id, place, item_id, score``.

    A film is eligible if it has a release year and at least ``min_item_ratings`` ratings, and the
    user has not rated it. Ties are broken by ascending id. The predictor's means must have been
    computed from ``history``.
    """
    films = materialize(_compute_item_scores(predictor, min_item_ratings))
    rated_pairs = history.select("user_id", "item_id")
    genre_lists, global_list = run_concurrently(
        history.sparkSession,
        lambda: _build_genre_candidates(predictor, films, rated_pairs, k),
        lambda: _build_global_candidates(predictor, films, rated_pairs, k),
    )
    # Most users have no user-genre mean, so their global candidates need no re-ranking.
    is_global_only = col("n_tastes") == 0
    global_top_k = global_list.read_down(k, is_global_only)
    candidates = global_list.read_down(k, ~is_global_only).union(
        genre_lists.read_down(k, lit(True))
    )
    merged_top_k = _top_k_per_group(candidates, "user_id", "score", k)
    return global_top_k.union(merged_top_k).select(
        "user_id", "place", "item_id", "score"
    )


def recommend_popular(
    means: FeatureMeans, history: DataFrame, k: int = 10, min_item_ratings: int = 4
) -> DataFrame:
    """Like ``recommend``, but score each film by its rating count."""
    popularity = col("item_ratings").alias("film_part")
    films = means.items.filter(_is_eligible_item(min_item_ratings)).select(
        "item_id", popularity
    )
    entries = with_row_number(films, [desc("film_part"), "item_id"])
    scan_depth = (col("user_ratings") + k).alias("reach")
    users = means.users.select("user_id", lit(0.0).alias("user_part"), scan_depth)
    entries = materialize(
        entries.filter(col("position") <= users.agg(F.max("reach")).scalar())
    )
    exclusions = lookup_join(
        history.select("user_id", "item_id"), entries, "item_id", "inner"
    )
    top_k = _CandidateLists.of(
        [], entries, users, exclusions, _user_key_profile(means)
    ).read_down(k, lit(True))
    return top_k.select("user_id", "place", "item_id", "score")


@dataclass(frozen=True)
class _CandidateLists:
    """Ranked film lists, identified by ``keys``, with their users and per-user exclusions.

    Attributes:
        entries: ranked films, as ``*keys, position, item_id, film_part``.
        readers: users of each list, as ``user_id, *keys, user_part, reach, n_skipped``. If
            ``reach`` is at most ``MAX_LISTED_REACH``, ``listed`` holds the excluded positions.
        skipped: excluded positions for users above that limit, as ``user_id, *keys, position``.
            None if there are no such users.
    """

    keys: list[str]
    entries: DataFrame
    readers: DataFrame
    skipped: DataFrame | None

    @classmethod
    def of(
        cls,
        keys: list[str],
        entries: DataFrame,
        users: DataFrame,
        exclusions: DataFrame,
        key_profile: KeyProfile,
    ) -> Self:
        """Build the lists, keeping only ``exclusions`` within each user's scan depth (``reach``).

        Each exclusion row has a ``position`` and optionally a ``positions`` array, in which case
        ``position`` is the array's minimum. Arrays are exploded only after the join to ``users``.
        """
        join_keys = ["user_id", *keys]
        users = materialize(users)
        max_depth = users.agg(F.max("reach")).first()[0] or 0
        in_range = exclusions.filter(col("position") <= max_depth)
        matched = lookup_join(in_range, users, join_keys, "inner", profile=key_profile)
        if "positions" in matched.columns:
            exploded = explode(coalesce("positions", array("position")))
            matched = matched.select(*join_keys, exploded.alias("position"), "reach")
        matched = matched.filter("position <= reach")
        skipped = None
        if max_depth > MAX_LISTED_REACH:
            matched = materialize(
                matched.select(*join_keys, "position", "reach").distinct()
            )
            skipped = inherit_size_bound(
                matched, matched.filter(~_is_within_max_reach()).drop("reach")
            )
        excluded_positions = collect_set(
            when(_is_within_max_reach(), col("position"))
        ).alias("listed")
        n_skipped = size(excluded_positions) + count_if(~_is_within_max_reach())
        counts = matched.groupBy(*join_keys).agg(
            excluded_positions, n_skipped.alias("n_skipped")
        )
        users_with_counts = users.join(counts.hint("merge"), join_keys, "left").fillna(
            0, "n_skipped"
        )
        return cls(keys, entries, materialize(users_with_counts), skipped)

    def read_down(self, k: int, user_filter: Column) -> DataFrame:
        """Return the top ``k`` non-excluded entries per list and matching user, with ``place``."""
        users = self.readers.filter(user_filter)
        user_cols = ["user_id", *self.keys, "user_part"]
        depth = col("n_skipped") + k
        available = array_except(sequence(lit(1), depth), coalesce("listed", array()))
        top_positions = posexplode(F.slice(available, 1, k)).alias("place", "position")
        positions = users.filter(_is_within_max_reach()).select(
            *user_cols, top_positions
        )
        positions = positions.withColumn("place", col("place") + 1)
        if self.skipped is not None:
            overflow = repeat_rows(
                users.filter(~_is_within_max_reach()).select(*user_cols, "n_skipped"),
                depth,
            )
            overflow = lookup_join(
                overflow, self.skipped, self.skipped.columns, "left_anti"
            )
            window = Window.partitionBy("user_id", *self.keys).orderBy("position")
            overflow = overflow.withColumn("place", row_number().over(window)).filter(
                col("place") <= k
            )
            positions = positions.union(overflow.select(*positions.columns))
        candidates = lookup_join(
            positions, self.entries, [*self.keys, "position"], "inner"
        )
        score = (col("user_part") + col("film_part")).alias("score")
        return candidates.select("user_id", "place", "item_id", score)


def _is_within_max_reach() -> Column:
    return col("reach") <= MAX_LISTED_REACH


def _user_key_profile(means: FeatureMeans) -> KeyProfile:
    return KeyProfile(means.users, "user_id", count="user_ratings")


def _is_eligible_item(min_item_ratings: int) -> Column:
    return col("release_year").isNotNull() & (col("item_ratings") >= min_item_ratings)


def _compute_item_scores(
    predictor: RatingPredictor, min_item_ratings: int
) -> DataFrame:
    """Compute each eligible film's score component, assuming a user-genre mean is available."""
    means = predictor.means
    weights = predictor.model.weights
    films = lookup_join(
        means.items.filter(_is_eligible_item(min_item_ratings)),
        means.genres,
        "genre_key",
    )
    item_score = sum(
        col(name) * weights[name]
        for name in ("item_mean", "genre_mean", "release_year")
    )
    return films.select(
        "item_id", "genre_key", "item_mean", item_score.alias("film_part")
    )


def _build_genre_candidates(
    predictor: RatingPredictor, films: DataFrame, rated_pairs: DataFrame, k: int
) -> _CandidateLists:
    means, model = predictor.means, predictor.model
    ranked = with_group_row_number(films, "genre_key", [desc("film_part"), "item_id"])
    depths = means.user_genres.groupBy("genre_key").agg(
        F.max("user_genre_ratings").alias("depth")
    )
    candidates = lookup_join(ranked, depths, "genre_key", "inner")
    candidates = candidates.filter(col("position") <= col("depth") + k)
    entries = materialize(
        candidates.select("genre_key", "position", "item_id", "film_part")
    )
    user_score = sum(
        col(name) * model.weights[name] for name in ("user_mean", "user_genre_mean")
    )
    users = lookup_join(means.user_genres, means.users, "user_id").select(
        "user_id",
        "genre_key",
        (user_score + model.intercept).alias("user_part"),
        (col("user_genre_ratings") + k).alias("reach"),
    )
    exclusions = lookup_join(rated_pairs, entries, "item_id", "inner")
    return _CandidateLists.of(
        ["genre_key"], entries, users, exclusions, _user_key_profile(means)
    )


def _build_global_candidates(
    predictor: RatingPredictor, films: DataFrame, rated_pairs: DataFrame, k: int
) -> _CandidateLists:
    means, model = predictor.means, predictor.model
    max_per_genre = k + means.min_group_size - 1
    # A missing user-genre mean falls back to the average of the film mean and the user mean.
    half_weight = model.weights["user_genre_mean"] / 2
    films = films.withColumn(
        "film_part", col("film_part") + col("item_mean") * half_weight
    )
    top_per_genre = _top_k_per_group(films, "genre_key", "film_part", max_per_genre)
    entries = with_row_number(top_per_genre, [desc("film_part"), "item_id"])

    user_genres = means.user_genres.select("user_id", "genre_key")
    genre_counts = user_genres.groupBy("user_id").agg(count("*").alias("n_tastes"))
    user_stats = means.users.join(genre_counts, "user_id", "left").fillna(0, "n_tastes")
    user_score = col("user_mean") * (model.weights["user_mean"] + half_weight)
    users = user_stats.select(
        "user_id",
        "n_tastes",
        (user_score + model.intercept).alias("user_part"),
        (col("user_ratings") + col("n_tastes") * max_per_genre + k).alias("reach"),
    )

    genre_positions = entries.groupBy("genre_key").agg(
        F.min("position").alias("position"), collect_list("position").alias("positions")
    )
    entries = inherit_size_bound(
        entries, entries.select("position", "item_id", "film_part")
    )
    genre_exclusions = lookup_join(
        user_genres, materialize(genre_positions), "genre_key", "inner"
    ).drop("genre_key")
    rated_exclusions = lookup_join(
        rated_pairs,
        inherit_size_bound(entries, entries.drop("film_part")),
        "item_id",
        "inner",
    )
    exclusions = genre_exclusions.unionByName(
        rated_exclusions.drop("item_id"), allowMissingColumns=True
    )
    return _CandidateLists.of([], entries, users, exclusions, _user_key_profile(means))


def _top_k_per_group(rows: DataFrame, group: str, score: str, k: int) -> DataFrame:
    """Return the top k rows per group. Spark applies the limit in each task before the shuffle."""
    window = Window.partitionBy(group).orderBy(desc(score), "item_id")
    return rows.withColumn("place", row_number().over(window)).filter(col("place") <= k)
