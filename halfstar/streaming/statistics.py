"""Streaming jobs that incrementally maintain rating counts, means and latest ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from halfstar.functions.times import is_plausible_ts, rating_day, received_day
from halfstar.operators.features import MIN_GROUP_SIZE
from halfstar.operators.joins import lookup_join
from halfstar.operators.tallies import mean_rating, tally, aggregate_by_user_genre
from halfstar.sources.batches import KeyedTable, TotalsTable, UpsertTable
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Store
from halfstar.sources.workspace import materialize
from halfstar.streaming.runner import (
    process_available_batches,
    with_materialized_batch,
    read_valid_events,
)

_ITEM_MEANS_SCHEMA = "item_id BIGINT, n_events BIGINT, n_ratings BIGINT, item_mean DOUBLE, old_mean DOUBLE"
_USER_GENRES_SCHEMA = (
    "user_id BIGINT, genres STRING, n_ratings BIGINT, rating_sum DOUBLE"
)
_LATEST_RATINGS_SCHEMA = "user_id BIGINT, item_id BIGINT, event_id BIGINT, rating DOUBLE, ts BIGINT, n_events BIGINT"


def stream_item_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the rating count and mean of each movie with events, seeded from its history.

    ``n_ratings`` and ``item_mean`` cover both history and events. ``old_mean`` covers only the
    history, as a baseline for detecting rating drift. The history is read on the first run only.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    history_df = store.table("item_history").read_or_start(
        lambda: tally(dataset.history, "item_id")
    )
    means_table = UpsertTable(
        spark, store.path("item_means"), _ITEM_MEANS_SCHEMA, ["item_id"]
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        n_ratings = col("n_events") + zeroifnull("n_ratings")
        item_mean = (col("event_sum") + zeroifnull("rating_sum")) / n_ratings
        metric_cols = {
            "n_ratings": n_ratings,
            "item_mean": item_mean,
            "old_mean": mean_rating(),
        }
        means_table.write(
            batch_id,
            batch_df.join(history_df, "item_id", "left").withColumns(metric_cols),
        )

    events_by_item = read_valid_events(dataset, files_per_batch).groupBy("item_id")
    totals_df = events_by_item.agg(
        count("*").alias("n_events"), F.sum("rating").alias("event_sum")
    )
    process_available_batches(
        totals_df,
        store,
        "item_means",
        with_materialized_batch(spark, upsert_batch),
        "update",
    )
    return means_table.read()


def stream_user_genre_feature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Maintain the event count and mean rating per user and genre string.

    ``user_genre_mean`` is null until the group has ``min_group_size`` events. The user's overall
    mean is computed at read time, so an event updates one stored row instead of all the user's rows.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    totals_table = TotalsTable(
        spark, store.path("user_genres"), _USER_GENRES_SCHEMA, ["user_id", "genres"]
    )

    def write_batch_totals(batch_id: int, batch_df: DataFrame) -> None:
        totals_table.write(batch_id, aggregate_by_user_genre(batch_df, dataset.movies))

    process_available_batches(
        read_valid_events(dataset, files_per_batch),
        store,
        "user_genres",
        with_materialized_batch(spark, write_batch_totals),
    )
    user_mean = (F.sum("rating_sum") / F.sum("n_ratings")).alias("user_mean")
    user_means_df = materialize(
        totals_table.changes().groupBy("user_id").agg(user_mean)
    )
    return lookup_join(totals_table.read(), user_means_df, "user_id").select(
        "user_id",
        "genres",
        col("n_ratings").alias("n_events"),
        when(col("n_ratings") >= min_group_size, mean_rating()).alias(
            "user_genre_mean"
        ),
        "user_mean",
    )


def stream_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the event count and mean rating per UTC rating day.

    Late events update their rating day with no cutoff. ``n_late`` counts the events received after
    their rating day. Events with a missing or implausible timestamp are filtered out.
    """
    store = Store(spark, output_dir)
    events_df = read_valid_events(Dataset(spark, data_dir), files_per_batch).filter(
        is_plausible_ts()
    )
    totals_df = events_df.groupBy(rating_day().alias("rating_day")).agg(
        count("*").alias("n_events"),
        avg("rating").alias("mean_rating"),
        count_if(received_day() > rating_day()).alias("n_late"),
    )
    daily_table = UpsertTable(
        spark, store.path("daily_ratings"), totals_df.schema, ["rating_day"]
    )
    process_available_batches(
        totals_df, store, "daily_ratings", daily_table.write, "update"
    )
    return daily_table.read()


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest rating per user and movie by timestamp, breaking ties by event id.

    A late-arriving older event never overwrites a newer one. Returns one row per user-movie pair
    with its distinct event count. Pairs are stored only in the output table, not in streaming state.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    path = store.path("latest_ratings")
    latest_table = _LatestRatings(
        spark, path, _LATEST_RATINGS_SCHEMA, ["user_id", "item_id"]
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        latest_table.write(
            batch_id, latest_table.merge(batch_df.withColumn("n_events", lit(1)))
        )

    process_available_batches(
        read_valid_events(dataset, files_per_batch),
        store,
        "latest_ratings",
        upsert_batch,
    )
    return latest_table.read()


class _LatestRatings(KeyedTable):
    """Keyed table with the latest event and total event count per user and movie across batches."""

    def merge(self, changes_df: DataFrame) -> DataFrame:
        latest_event = F.max(struct("ts", "event_id", "rating")).alias("latest")
        merged_df = changes_df.groupBy(*self.keys).agg(
            latest_event, F.sum("n_events").alias("n_events")
        )
        return merged_df.select(*self.keys, "latest.*", "n_events")
