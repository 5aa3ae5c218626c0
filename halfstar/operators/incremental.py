"""Incrementally maintained rating aggregates for the four mean features."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds, unix_seconds

from halfstar.operators.features import MIN_GROUP_SIZE, user_genre_fallback
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.operators.tallies import (
    aggregate_by_item,
    mean_rating,
    roll_up,
    tally,
    aggregate_by_user_genre,
)
from halfstar.session import run_concurrently
from halfstar.sources.batches import AppendTable, TotalsTable
from halfstar.sources.tables import Store
from halfstar.sources.workspace import materialize

# Sentinel period that sorts before all others.
HISTORY_BATCH_NUMBER = -(1 << 62)

# Mean name -> (grouping keys, stored grain to aggregate from, minimum rating count).
_MEAN_SPECS = {
    "overall_mean": ((), "genres", 1),
    "genre_mean": (("genres",), "genres", 1),
    "item_mean": (("item_id",), "item", 1),
    "user_mean": (("user_id",), "user", 1),
    "user_genre_mean": (("user_id", "genres"), "user_genres", MIN_GROUP_SIZE),
}
_KEYS = ("grain", "user_id", "item_id", "genres")
_AGGREGATE_SCHEMA = """
    grain STRING, user_id BIGINT, item_id BIGINT, genres STRING, n_ratings BIGINT, rating_sum DOUBLE
"""
_EVENT_SCHEMA = "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE"


class AggregateStore:
    """Rating counts and sums at four grains: 'item', 'user', 'genres' and 'user_genres'."""

    def __init__(self, store: Store):
        self.table = TotalsTable(
            store.spark, store.path("feature_tallies"), _AGGREGATE_SCHEMA, _KEYS
        )

    def add(
        self,
        batch_number: int,
        ratings: DataFrame,
        movies: DataFrame,
        by_user_genre: DataFrame | None = None,
    ) -> None:
        """Aggregate valid ``ratings`` and write them as a batch, without reading stored batches.

        Pass ``by_user_genre`` to reuse a precomputed ``aggregate_by_user_genre`` result.
        """
        if by_user_genre is None:
            by_user_genre = aggregate_by_user_genre(ratings, movies)
        by_grain = {
            "item": tally(ratings, "item_id"),
            "user": tally(ratings, "user_id"),
            "genres": roll_up(aggregate_by_item(ratings, movies), "genres"),
            "user_genres": by_user_genre,
        }
        labelled = (
            df.withColumn("grain", lit(grain)) for grain, df in by_grain.items()
        )
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled
        )
        self.table.write(batch_number, combined)

    def features_as_of(
        self, events: DataFrame, recent_events: DataFrame, before: int
    ) -> DataFrame:
        """Add the four point-in-time mean features, as of the start of each event's ``period``.

        ``events`` must have ``genres`` and not be included in batches numbered below ``before``.
        ``recent_events`` holds the already aggregated events from the earliest period in ``events``
        onwards. All periods are computed in one pass, and only keys in ``events`` are merged.
        """
        stored = self.table.changes(before).withColumn(
            "period", lit(HISTORY_BATCH_NUMBER)
        )

        def compute_means(name: str) -> DataFrame:
            keys, grain, min_ratings = _MEAN_SPECS[name]
            history = stored.filter(col("grain") == grain)
            if keys:
                history = lookup_join(
                    history, events.select(*keys).distinct(), keys, "left_semi"
                )
            deltas = [
                history.select(*keys, "period", "n_ratings", "rating_sum"),
                recent_events.select(
                    *keys, lit(HISTORY_BATCH_NUMBER), lit(-1), -col("rating")
                ),
                *(
                    df.select(*keys, "period", lit(1), "rating")
                    for df in (recent_events, events)
                ),
            ]
            sums = {column: F.sum(column) for column in ("n_ratings", "rating_sum")}
            by_period = reduce(DataFrame.union, deltas).groupBy(*keys, "period")
            prior_periods = Window.partitionBy(*keys).orderBy("period")
            prior_periods = prior_periods.rowsBetween(Window.unboundedPreceding, -1)
            return materialize(
                by_period.agg(*[total.alias(column) for column, total in sums.items()])
                .withColumns(
                    {
                        column: total.over(prior_periods)
                        for column, total in sums.items()
                    }
                )
                .filter(col("n_ratings") >= min_ratings)
                .select(*keys, "period", mean_rating().alias(name))
            )

        df = events
        for means in run_concurrently(
            events.sparkSession, *[partial(compute_means, name) for name in _MEAN_SPECS]
        ):
            join_keys = means.columns[:-1]
            df = lookup_join(
                df, means, join_keys, profile=KeyProfile(events, *join_keys)
            )
        mean_columns = ("item_mean", "user_mean", "genre_mean")
        df = df.withColumns(
            {name: coalesce(name, "overall_mean") for name in mean_columns}
        )
        user_genre_mean = coalesce("user_genre_mean", user_genre_fallback())
        return df.withColumn("user_genre_mean", user_genre_mean).drop("overall_mean")


class IdempotentAggregateStore:
    """Aggregate store that counts each event exactly once, even if it is redelivered.

    New events are logged before they are aggregated. If a run stops between the two steps,
    the next call to ``deliver`` aggregates them.
    """

    def __init__(self, store: Store, movies: DataFrame):
        self._tallies = AggregateStore(store)
        self._events = AppendTable(
            store.spark, store.path("counted_events"), _EVENT_SCHEMA
        )
        self._movies = movies

    def is_started(self) -> bool:
        """Return whether the rating history has been aggregated."""
        return self._tallies.table.has(0)

    def start(self, history: DataFrame) -> None:
        """Bootstrap the store by aggregating the rating history as batch 0."""
        self._tallies.add(0, history, self._movies)

    def deliver(self, events: DataFrame) -> None:
        """Deduplicate valid ``events`` against earlier batches and aggregate the new ones."""
        # Ids mostly increase over time, so this range filter prunes nearly all older batches.
        min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
        seen_events = self._events.read().filter(
            col("event_id").between(min_id, max_id)
        )
        deduplicated = events.select(*self._events.schema.names).distinct()
        new_events = deduplicated.join(seen_events, "event_id", "left_anti")
        self._events.write(max(self._events.numbers(), default=0) + 1, new_events)
        for batch_number in sorted(
            {*self._events.numbers()} - {*self._tallies.table.numbers()}
        ):
            self._tallies.add(
                batch_number, self._events.batch(batch_number), self._movies
            )

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self._tallies.table.read()


def split_by_arrival_time(events: DataFrame, n_windows: int) -> list[DataFrame]:
    """Split events into consecutive, equal-length windows of ``received_at``."""
    arrival_ts = unix_seconds("received_at")
    min_ts, max_ts = (
        ts or 0 for ts in events.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * index // n_windows
        for index in range(n_windows + 1)
    ]
    at_or_after = [
        col("received_at") >= timestamp_seconds(lit(bound)) for bound in bounds
    ]
    return [
        events.filter(at_or_after[index] & ~at_or_after[index + 1])
        for index in range(n_windows)
    ]
