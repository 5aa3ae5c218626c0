"""Streaming rating prediction with either a static model or online learning."""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    sqrt,
    unix_seconds,
)

from halfstar.functions.columns import squared_error
from halfstar.functions.scale import clamp
from halfstar.functions.times import received_day
from halfstar.operators.features import FEATURES, FeatureMeans
from halfstar.operators.incremental import HISTORY_BATCH_NUMBER, AggregateStore
from halfstar.operators.joins import lookup_join
from halfstar.operators.predictor import CENTRING_OFFSETS, compute_feature_moments
from halfstar.operators.regression import Moments
from halfstar.operators.tallies import tally
from halfstar.plans.serving import load_or_fit_predictor
from halfstar.session import run_concurrently
from halfstar.sources.batches import AppendTable, TotalsTable
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Store
from halfstar.sources.workspace import materialize, create_local_dataframe
from halfstar.streaming.runner import (
    process_available_batches,
    with_materialized_batch,
    read_valid_events,
)

_DAILY_ERROR_SCHEMA = (
    "received_day DATE, n_scored BIGINT, prediction_sum DOUBLE, error_sum DOUBLE"
)
_MOMENTS_SCHEMA = (
    "period BIGINT, n_rows BIGINT, means ARRAY<DOUBLE>, scatter ARRAY<ARRAY<DOUBLE>>"
)
_PREDICTIONS_SCHEMA = """
    event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, received_at TIMESTAMP,
    genres STRING, item_mean DOUBLE, user_mean DOUBLE, genre_mean DOUBLE, user_genre_mean DOUBLE,
    release_year INT, model_version BIGINT, prediction DOUBLE
"""


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming ratings with the saved predictor and track its error per UTC arrival day.

    The first run fits the predictor on historical ratings and saves it; later runs reuse it.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    predictor = load_or_fit_predictor(dataset, store)
    daily_error_table = TotalsTable(
        spark, store.path("daily_error"), _DAILY_ERROR_SCHEMA, ["received_day"]
    )

    def update_daily_error(batch_id: int, batch_df: DataFrame) -> None:
        scored_df = predictor.score(batch_df).filter(col("prediction").isNotNull())
        daily_totals_df = scored_df.groupBy(received_day().alias("received_day")).agg(
            count("*").alias("n_scored"),
            F.sum("clamped").alias("prediction_sum"),
            F.sum(squared_error(col("clamped"))).alias("error_sum"),
        )
        daily_error_table.write(batch_id, daily_totals_df)

    process_available_batches(
        read_valid_events(dataset, files_per_batch),
        store,
        "model_error",
        with_materialized_batch(spark, update_daily_error),
    )
    return daily_error_table.read().select(
        "received_day",
        "n_scored",
        (col("prediction_sum") / col("n_scored")).alias("mean_prediction"),
        sqrt(col("error_sum") / col("n_scored")).alias("rmse"),
    )


def stream_online_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    period_seconds: int = 86_400,
) -> DataFrame:
    """Score each incoming rating, then use it to update the feature means and the regression.

    The model is refitted once per arrival-time period, by default each UTC day. An event is scored
    using only historical ratings and events from earlier periods, which prevents target leakage.
    Results are independent of batch boundaries as long as files are processed in arrival order.

    Returns one row per valid event, with the features used to score it and the
    ``model_version``, which is the start of its period in Unix seconds.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    predictor = OnlinePredictor(store, dataset.films)
    if not predictor.is_started():
        predictor.start(dataset.history)

    arrival_seconds = unix_seconds("received_at")
    events_df = read_valid_events(dataset, files_per_batch)
    events_df = events_df.withColumn(
        "period", arrival_seconds - pmod(arrival_seconds, lit(period_seconds))
    )
    process_available_batches(
        events_df,
        store,
        "online_scoring",
        with_materialized_batch(spark, predictor.advance),
    )
    return predictor.predictions.read()


class OnlinePredictor:
    """An online predictor that saves its state after every batch, so any batch can be replayed.

    The regression is refitted from per-period moments, computed from each rating's point-in-time
    features at arrival. Closed periods therefore never need to be rescanned.
    """

    def __init__(self, store: Store, films: DataFrame):
        self.predictions = AppendTable(
            store.spark, store.path("online/predictions"), _PREDICTIONS_SCHEMA
        )
        self._moments = AppendTable(
            store.spark, store.path("online/moments"), _MOMENTS_SCHEMA
        )
        self._tallies = AggregateStore(Store(store.spark, store.path("online")))
        self._spark, self._films = store.spark, films

    def is_started(self) -> bool:
        """Return whether the state has been initialized from historical ratings."""
        return self._moments.has(0)

    def start(self, history_df: DataFrame) -> None:
        """Initialize the aggregates and regression moments from historical ratings."""
        with FeatureMeans.learn_and_apply(history_df, self._films) as (
            means,
            features_df,
        ):
            genre_lookup_df = materialize(
                means.items.select("genre_key", "genres").distinct()
            )
            totals_by_key_df = tally(features_df, "user_id", "genre_key")
            user_genre_totals_df = lookup_join(
                totals_by_key_df, genre_lookup_df, "genre_key"
            ).drop("genre_key")
            moments, _ = run_concurrently(
                self._spark,
                lambda: compute_feature_moments(features_df),
                lambda: self._tallies.add(
                    0, history_df, self._films, user_genre_totals_df
                ),
            )
        self._save(0, {HISTORY_BATCH_NUMBER: moments})

    def advance(self, batch_id: int, batch_df: DataFrame) -> None:
        """Score a batch of valid events with a ``period`` column, then update the model state."""
        periods = batch_df.agg(collect_set("period")).first()[0]
        recent_df = self.predictions.read(before=batch_id).withColumnRenamed(
            "model_version", "period"
        )
        recent_df = recent_df.filter(col("period") >= min(periods, default=None))
        enriched_df = materialize(lookup_join(batch_df, self._films, "item_id"))
        features_df = materialize(
            self._tallies.features_as_of(enriched_df, recent_df, before=batch_id + 1)
        )

        empty_moments = Moments.empty(list(CENTRING_OFFSETS))
        moments = dict.fromkeys(periods, empty_moments) | self._load(batch_id)
        for period, batch_moments in Moments.by_group(
            features_df, "period", CENTRING_OFFSETS
        ).items():
            moments[period] += batch_moments
        sorted_periods = sorted(moments)
        prior_moments = dict(
            zip(
                sorted_periods,
                accumulate(map(moments.get, sorted_periods), initial=empty_moments),
            )
        )
        predictions_df = self._predict(
            features_df, {period: prior_moments[period] for period in periods}
        )
        run_concurrently(
            self._spark,
            lambda: self.predictions.write(batch_id, predictions_df),
            lambda: self._save(batch_id + 1, moments),
            lambda: self._tallies.add(batch_id + 1, batch_df, self._films),
        )

    def _predict(
        self, features_df: DataFrame, prior_moments: dict[int, Moments]
    ) -> DataFrame:
        """Score each row with a regression fitted on the data preceding its period."""
        models = [
            (period, list(moments.fit(FEATURES, strict=False).estimates().values()))
            for period, moments in prior_moments.items()
        ]
        models = create_local_dataframe(
            self._spark, models, "period BIGINT, estimates ARRAY<DOUBLE>"
        )
        coefficients = col("estimates")
        raw_prediction = sum(
            (coefficients[i] * col(feature) for i, feature in enumerate(FEATURES, 1)),
            coefficients[0],
        )
        # The regression needs a release year; if it is missing, fall back to the strongest feature.
        prediction = coalesce(clamp(raw_prediction), "user_genre_mean")
        output_cols = {"model_version": col("period"), "prediction": prediction}
        return lookup_join(features_df, models, "period").withColumns(output_cols)

    def _load(self, state_version: int) -> dict[int, Moments]:
        return {
            period: Moments(
                tuple(CENTRING_OFFSETS), n_rows, np.array(means), np.array(scatter)
            )
            for period, n_rows, means, scatter in self._moments.batch(
                state_version
            ).collect()
        }

    def _save(self, state_version: int, moments: dict[int, Moments]) -> None:
        rows = [
            (period, m.n_rows, m.means.tolist(), m.scatter.tolist())
            for period, m in moments.items()
        ]
        self._moments.write(
            state_version,
            create_local_dataframe(self._spark, rows, _MOMENTS_SCHEMA).coalesce(1),
        )
