"""Long-tail analysis of title popularity and user activity.

Titles are matched by exact string. Films with the same title are merged, and films with a null
title, including those missing from the catalogue, form one group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    log10,
    stddev,
    struct,
    when,
)

from halfstar.functions.columns import unpivot_values
from halfstar.operators.ordering import with_row_number
from halfstar.operators.ranking import CountRanks
from halfstar.operators.tallies import (
    aggregate_by_item,
    tally,
    compute_title_means,
    user_means,
    with_mean_and_sd,
)
from halfstar.session import run_concurrently
from halfstar.sources.dataset import Dataset
from halfstar.sources.workspace import materialize, create_local_dataframe

# Sizes of the top-K title and user cohorts that are compared with the long tail.
TITLE_HEAD_SIZES = (100, 1000)
USER_HEADS = (1000,)


def title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's rating count, mean and row number (``place``) by descending count.

    ``n_items`` is the number of rated films that share the title. Ties are broken by title.
    """
    sort_cols = [desc("n_ratings"), asc_nulls_last("title")]
    return with_row_number(_load_title_means(spark, data_dir), sort_cols, "place")


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, mean and row number (``place``) by descending count."""
    return with_row_number(
        _load_user_means(spark, data_dir), [desc("n_ratings"), "user_id"], "place"
    )


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and standard deviation of each rated film.

    Grouping by id keeps films with the same title separate.
    """
    dataset = Dataset(spark, data_dir)
    return with_mean_and_sd(aggregate_by_item(dataset.history, dataset.movies)).select(
        "item_id", "title", "genres", "n_ratings", "mean_rating", "sd_rating"
    )


def top_titles_with_ties(
    spark: SparkSession, data_dir: str, *, k: int = 100
) -> DataFrame:
    """Return the top and bottom ``k`` titles by rating count, including ties.

    One row per ``side`` ('top' or 'bottom') and title. ``min_rank`` is one plus the number of
    titles ranked strictly ahead on that side.
    """
    titles, ranks = _rank_by_count(_load_title_means(spark, data_dir))
    ranked = ranks.attach(titles.filter(ranks.in_top(k) | ranks.in_bottom(k)))
    side_ranks = unpivot_values(
        {"top": col("top_rank"), "bottom": col("bottom_rank")}, "side", "min_rank"
    )
    top_and_bottom = ranked.select("*", side_ranks).filter(col("min_rank") <= k)
    return top_and_bottom.select(
        "side", "title", "min_rank", "n_ratings", "mean_rating"
    )


def title_head_tail(
    spark: SparkSession, data_dir: str, *, heads: Sequence[int] = TITLE_HEAD_SIZES
) -> DataFrame:
    """Compare the mean ratings of the most rated titles with those of the long tail.

    This shows whether popular titles are also rated higher. One row per ``cohort``: 'all', 'top_K'
    for each size in ``heads``, and 'rest' for titles beyond the largest head. Title means are
    weighted equally. Ties are included, so cohorts can overlap.
    """
    return _summarize_head_and_tail(
        _load_title_means(spark, data_dir), heads, "n_titles"
    )


def user_head_tail(
    spark: SparkSession, data_dir: str, *, heads: Sequence[int] = USER_HEADS
) -> DataFrame:
    """Compare the mean ratings of the most active users with those of the remaining users.

    This shows whether very active users give lower ratings. Cohorts are defined as in
    ``title_head_tail``.
    """
    return _summarize_head_and_tail(_load_user_means(spark, data_dir), heads, "n_users")


def title_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-tail curve: each title's rating count and rank offset from the top.

    ``avg_rank`` increases with the count and averages ties. For an untied top title, ``from_top``
    is 0 and its base-10 logarithm, ``log_from_top``, is null.
    """
    curve = _build_rank_curve(
        _load_title_means(spark, data_dir).select("title", "n_ratings")
    )
    return curve.withColumn(
        "log_from_top", when(col("from_top") > 0, log10("from_top"))
    )


def user_activity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, mean rating and activity rank.

    ``avg_rank`` and ``from_top`` are defined as in ``title_popularity_curve``.
    """
    return _build_rank_curve(_load_user_means(spark, data_dir))


def rating_concentration(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 80, 90, 99)
) -> DataFrame:
    """Compute the minimum number of films and of users that cover given percentages of ratings.

    One row per ``entity`` ('item' or 'user') and ``pct``: the top ``n_needed`` of ``n_entities`` by
    rating count reach that percentage. This also indicates the skew of each join key.
    """
    history = Dataset(spark, data_dir).history
    item_ranks, user_ranks = run_concurrently(
        spark,
        lambda: CountRanks.of(tally(history, "item_id")),
        lambda: CountRanks.of(tally(history, "user_id")),
    )
    rows = [
        (entity, pct, ranks.n_holding(pct), ranks.n_entities)
        for entity, ranks in (("item", item_ranks), ("user", user_ranks))
        for pct in percents
        if ranks.n_entities
    ]
    concentration = create_local_dataframe(
        spark, rows, "entity STRING, pct INT, n_needed BIGINT, n_entities BIGINT"
    )
    return concentration.withColumn("entity_share", col("n_needed") / col("n_entities"))


def approx_heavy_titles(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: titles with at least ``min_share`` of the ratings of titled films.

    Callers may treat the counts as estimates, but they are exact: pre-aggregating by film is
    cheaper than joining every rating to its title to build a sketch.
    """
    title_counts = materialize(
        _load_title_means(spark, data_dir).select("title", "n_ratings").dropna()
    )
    with_total = title_counts.withColumn(
        "n_total", title_counts.agg(F.sum("n_ratings")).scalar()
    )
    return with_total.filter(col("n_ratings") / col("n_total") >= min_share)


def _load_title_means(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return compute_title_means(dataset.history, dataset.movies)


def _load_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_means(Dataset(spark, data_dir).history)


def _rank_by_count(entities: DataFrame) -> tuple[DataFrame, CountRanks]:
    materialized = materialize(entities)
    return materialized, CountRanks.of(materialized)


def _build_rank_curve(entities: DataFrame) -> DataFrame:
    materialized, ranks = _rank_by_count(entities)
    from_top = (ranks.n_entities - col("avg_rank")).alias("from_top")
    return ranks.attach(materialized).select(
        *materialized.columns, "avg_rank", from_top
    )


def _summarize_head_and_tail(
    entities: DataFrame, heads: Sequence[int], count_alias: str
) -> DataFrame:
    """Compute unweighted statistics of the mean ratings for all entities, each head and the tail.

    The tail starts after the largest head. Cohorts include ties, so a head can overlap the tail.
    """
    materialized, ranks = _rank_by_count(entities.select("n_ratings", "mean_rating"))
    cohort_filters = ranks.cohorts(heads)

    def build_cohort_stats(cohort: str) -> Column:
        entity_mean = when(cohort_filters[cohort], col("mean_rating"))
        return struct(
            lit(cohort).alias("cohort"),
            count(entity_mean).alias(count_alias),
            avg(entity_mean).alias("mean_of_means"),
            stddev(entity_mean).alias("sd_of_means"),
        )

    return materialized.agg(inline(array(*map(build_cohort_stats, cohort_filters))))
