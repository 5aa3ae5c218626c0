"""Upserts of incoming batches into the catalogue and the rating history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when


def deduplicate_catalogue(items: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record for each movie by ``order_by``, dropping records with a null id."""
    latest = F.max(struct(*order_by, "title", "genres")).alias("last")
    deduplicated = (
        items.filter(col("item_id").isNotNull()).groupBy("item_id").agg(latest)
    )
    return deduplicated.select("item_id", "last.title", "last.genres")


def merge_catalogue(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the catalogue, adding ``outcome``: 'inserted', 'updated' or 'kept'."""
    old = stored.select("item_id", struct("title", "genres").alias("old"))
    new = updates.select("item_id", struct("title", "genres").alias("new"))
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("current") != col("old"), "updated")
        .otherwise("kept")
    )
    merged = old.join(new, "item_id", "full").withColumn(
        "current", coalesce("new", "old")
    )
    return merged.select(
        "item_id", "current.title", "current.genres", outcome.alias("outcome")
    )


def merge_ratings(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert the latest rating per user and item, adding ``outcome``: 'inserted', 'updated' or 'kept'.

    Both inputs have the rating columns and ``event_id``, which is null for stored ratings that did
    not come from an event. The latest rating has the highest ``ts``, with ties broken by highest
    ``event_id``, then highest rating; nulls sort lowest. Replaying a stored event is a no-op.
    """

    def to_versioned(df: DataFrame, is_stored: bool) -> DataFrame:
        version = struct("ts", "event_id", "rating", lit(is_stored).alias("is_stored"))
        return df.select("user_id", "item_id", version.alias("version"))

    grouped = (
        to_versioned(stored, True)
        .union(to_versioned(events, False))
        .groupBy("user_id", "item_id")
    )
    merged = grouped.agg(
        F.max("version").alias("won"), F.max("version.is_stored").alias("existed")
    )
    outcome = (
        when(~col("existed"), "inserted")
        .when(col("won.is_stored"), "kept")
        .otherwise("updated")
    )
    return merged.select(
        "user_id",
        "item_id",
        "won.rating",
        "won.ts",
        "won.event_id",
        outcome.alias("outcome"),
    )


def merge_bucketed_ratings(
    stored: DataFrame, events: DataFrame, n_buckets: int
) -> DataFrame:
    """Upsert like ``merge_ratings`` into a table unique on and bucketed by ``user_id, item_id``.

    Only the events are shuffled, whatever their size, and the result keeps the table's bucket layout.
    """
    keys = ["user_id", "item_id"]
    version = struct("ts", "event_id", "rating")
    old, new = col("old"), col("new")
    # Match the bucket count, or the planner might shuffle the table to align it with the events.
    updates = (
        events.groupBy(keys)
        .agg(F.max(version).alias("new"))
        .repartition(n_buckets, *keys)
    )
    joined = stored.select(*keys, version.alias("old")).join(updates, keys, "full")
    outcome = (
        when(old.isNull(), "inserted").when(new > old, "updated").otherwise("kept")
    )
    merged = joined.withColumns({"won": greatest(old, new), "outcome": outcome})
    return merged.select(*keys, "won.rating", "won.ts", "won.event_id", "outcome")
