"""Data quality checks to run on the ratings before splitting or modelling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.functions.scale import RATING_SCALE
from halfstar.functions.times import is_plausible_ts
from halfstar.operators.joins import lookup_join
from halfstar.operators.matching import (
    filter_known_ids,
    rows_absent_from,
    with_known_flags,
)
from halfstar.operators.tallies import (
    distinct_count,
    mean_rating,
    rollup_agg_exprs,
    tally,
)
from halfstar.sources.dataset import RATING_COLUMNS, Dataset
from halfstar.sources.workspace import materialize


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the unfiltered history that fail each of nine data quality checks.

    Other jobs silently drop or tolerate these rows. Returns one ``problem, n_rows, share`` row per
    check: a null in each column, an off-scale rating, a timestamp outside 1970 to 2099, a film
    missing from the catalogue, and duplicate rows or user-film pairs beyond the first occurrence.
    """
    dataset = Dataset(spark, data_dir)
    ratings = dataset.table("ratings")
    has_both_ids = col("user_id").isNotNull() & col("item_id").isNotNull()
    row_checks = {
        "null_user": col("user_id").isNull(),
        "null_item": col("item_id").isNull(),
        "null_rating": col("rating").isNull(),
        "null_ts": col("ts").isNull(),
        "off_scale": ~col("rating").isin(*RATING_SCALE),
        "odd_ts": ~is_plausible_ts(),
    }
    counts = ratings.agg(
        count("*").alias("n_all"),
        count_if(has_both_ids).alias("n_with_pair"),
        *[count_if(condition).alias(name) for name, condition in row_checks.items()],
    )
    item_counts = ratings.filter(col("item_id").isNotNull()).groupBy("item_id").count()
    unmatched_items = item_counts.join(dataset.movies, "item_id", "left_anti")
    violation_counts = {name: col(name) for name in row_checks} | {
        "unlisted_item": unmatched_items.agg(zeroifnull(F.sum("count"))).scalar(),
        "repeated_row": col("n_all") - distinct_count(ratings, *RATING_COLUMNS),
        "repeated_pair": col("n_with_pair")
        - distinct_count(ratings.filter(has_both_ids), "user_id", "item_id"),
    }
    unpivoted = counts.withColumns(violation_counts).unpivot(
        "n_all", list(violation_counts), "problem", "n_rows"
    )
    return unpivoted.select(
        "problem", "n_rows", try_divide("n_rows", "n_all").alias("share")
    )


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films that share a title, with the rating count and mean per film and per title.

    For these films, aggregating by title and by id gives different results. Unrated films are
    included with a count of 0.
    """
    dataset = Dataset(spark, data_dir)
    item_titles = dataset.movies.filter(col("title").isNotNull()).select(
        "item_id", "title"
    )
    by_item = materialize(
        item_titles.join(tally(dataset.history, "item_id"), "item_id", "left")
    )

    def build_stat_columns(prefix: str) -> list[Column]:
        return [
            zeroifnull("n_ratings").alias(f"{prefix}_ratings"),
            mean_rating().alias(f"{prefix}_mean"),
        ]

    by_title = by_item.groupBy("title").agg(
        count("*").alias("n_items"), *rollup_agg_exprs()
    )
    duplicate_titles = by_title.filter(col("n_items") > 1).select(
        "title", "n_items", *build_stat_columns("title")
    )
    return lookup_join(by_item, duplicate_titles, "title", "inner").select(
        "item_id",
        "title",
        "n_items",
        *build_stat_columns("item"),
        "title_ratings",
        "title_mean",
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the probe and history rating distributions and count probe rows with unseen ids.

    Probe error is not representative if the distributions differ. One row per rating value, with
    both tables' counts and shares, and the number of probe rows with an unseen user, an unseen
    film, or a user-film pair that is already in the history.
    """
    dataset = Dataset(spark, data_dir)
    join_keys = ["user_id", "item_id"]
    history_pairs = (
        dataset.history.select(*join_keys).distinct().withColumn("seen_pair", lit(True))
    )
    flagged_probe = with_known_flags(dataset.probe, dataset.history)
    probe_pairs = flagged_probe.groupBy(
        *join_keys, "rating", "known_user", "known_item"
    ).count()

    def count_rows_where(condition: Column, alias: str) -> Column:
        return F.sum(when(condition, col("count"))).alias(alias)

    probe_counts = (
        probe_pairs.join(history_pairs, join_keys, "left")
        .groupBy("rating")
        .agg(
            F.sum("count").alias("n_probe"),
            count_rows_where(~col("known_user"), "n_new_user"),
            count_rows_where(~col("known_item"), "n_new_item"),
            count_rows_where(col("seen_pair"), "n_seen_pair"),
        )
    )
    history_counts = dataset.history.groupBy("rating").agg(
        count("*").alias("n_history")
    )
    return (
        history_counts.join(probe_counts, "rating", "full")
        .fillna(0)
        .select(
            "rating",
            "n_history",
            "n_probe",
            try_divide("n_history", dataset.history.agg(count("*")).scalar()).alias(
                "history_share"
            ),
            try_divide("n_probe", dataset.probe.agg(count("*")).scalar()).alias(
                "probe_share"
            ),
            "n_new_user",
            "n_new_item",
            "n_seen_pair",
        )
    )


def semi_join_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe ratings whose user and film both appear in the history.

    A model can score these rows without falling back to the global mean.
    """
    dataset = Dataset(spark, data_dir)
    return filter_known_ids(dataset.probe, dataset.history)


def anti_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows, valid or not, that do not appear in the history.

    Overlapping rows would leak training data into the evaluation. Rows are matched on all four
    columns using null-safe equality.
    """
    dataset = Dataset(spark, data_dir)
    return rows_absent_from(dataset.table("probe_ratings"), dataset.table("ratings"))
