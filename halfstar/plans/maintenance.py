"""Incremental updates to the stored catalogue, rating history and feature statistics.

Each job initializes its target from the input table on the first run. Later runs with the same
``output_dir`` merge into the existing target. An interrupted run never leaves a partial table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.functions.scale import is_valid_rating
from halfstar.operators.incremental import (
    IdempotentAggregateStore,
    split_by_arrival_time,
)
from halfstar.operators.merging import (
    deduplicate_catalogue,
    merge_catalogue,
    merge_bucketed_ratings,
    merge_ratings,
)
from halfstar.operators.tallies import with_mean
from halfstar.sources.buckets import BucketLayout
from halfstar.sources.dataset import Dataset
from halfstar.sources.lines import parse_items
from halfstar.sources.sizes import size_of
from halfstar.sources.tables import Store


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming lines into the stored catalogue, using the last line for each movie.

    Returns one row per movie, with ``outcome`` 'inserted', 'updated' or 'kept'. Rows are never
    deleted, and lines without a valid ID are quarantined.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    items = parse_items(data.table("movie_lines"))
    store.quarantine(
        "movie_lines", items.filter("item_id IS NULL").select("line_id", "raw_line")
    )
    target = store.table("catalogue")
    existing = target.read_or_start(lambda: data.movies)
    return target.write(
        merge_catalogue(existing, deduplicate_catalogue(items, ["line_id"]))
    )


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rating events into the stored history, keeping the latest rating per user and movie.

    Returns one row per pair, with the retained ``event_id`` (null for a rating from the history)
    and ``outcome`` 'inserted', 'updated' or 'kept'. Ratings are ordered by ``ts``, so a
    late-arriving older event has no effect. Invalid events are quarantined.

    The table is bucketed by ``(user_id, item_id)``. Later merges shuffle it only when it needs more
    buckets.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    events = data.table("rating_events")
    store.quarantine("rating_events", events.filter(~is_valid_rating()))
    target = store.table("current_ratings")
    valid_events = events.filter(is_valid_rating())
    null_event_id = lit(None).cast("long")
    existing = target.read_or_start(
        lambda: data.history.withColumn("event_id", null_event_id)
    )
    required_layout = BucketLayout.for_unique_keys(
        spark, ["user_id", "item_id"], size_of(existing).n_rows
    )
    current_layout = target.buckets()
    if current_layout and current_layout.n_buckets >= required_layout.n_buckets:
        merged = merge_bucketed_ratings(
            existing, valid_events, current_layout.n_buckets
        )
        return target.write(merged, buckets=current_layout, is_arranged=True)
    # Before the first merge, the stored history may contain duplicate (user_id, item_id) keys.
    return target.write(merge_ratings(existing, valid_events), buckets=required_layout)


def refresh_feature_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_deliveries: int = 2
) -> DataFrame:
    """Apply rating events to the stored counts and means for movies, users and genre strings.

    Events are split into ``n_deliveries`` batches by arrival time. The history is read only on the
    first run. Updates are idempotent: an event is never counted twice.
    """
    data = Dataset(spark, data_dir)
    aggregate_store = IdempotentAggregateStore(Store(spark, output_dir), data.movies)
    if not aggregate_store.is_started():
        aggregate_store.start(data.history)
    events = data.table("rating_events").filter(is_valid_rating())
    for batch in split_by_arrival_time(events, n_deliveries):
        aggregate_store.deliver(batch)
    return with_mean(aggregate_store.read())
