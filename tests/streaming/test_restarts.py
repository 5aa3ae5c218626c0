"""Check that streaming results are unaffected by out-of-order input, batching and crash recovery."""

import random
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.plans.common_sql import EVENTS, FEATURES, HISTORY, with_features
from halfstar.sources.batches import AppendTable
from halfstar.sources.dataset import SCHEMAS
from halfstar.sources.tables import Store
from halfstar.streaming import (
    intake,
    intake_sql,
    scoring,
    scoring_sql,
    statistics,
    statistics_sql,
)
from halfstar.streaming.runner import STATE_STORE_DEFAULTS
from tests import brute_force
from tests.odd_data import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    job_name,
    write_tables,
)


def deliver(folder, part: int) -> str:
    """Append one third of each shuffled feed. Part 0 also writes all the static tables."""
    tables = make_edge_case_tables()
    feeds = {name: tables.pop(name) for name in ("rating_events", "rating_lines")}
    for rows in feeds.values():
        random.Random(0).shuffle(rows)
    feed_batches = {name: rows[part::3] for name, rows in feeds.items()}
    return write_tables(folder, **feed_batches, **(tables if part == 0 else {}))


@contextmanager
def crash_after_writing(monkeypatch, batch: int) -> Iterator[None]:
    """Fail the stream after the given batch writes its first output, but before it commits."""
    original_write = AppendTable.write

    def write_and_crash(self, batch_id, df):
        written = original_write(self, batch_id, df)
        if batch_id == batch:
            raise InterruptedError("crash made up for the test")
        return written

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(AppendTable, "write", write_and_crash)
        yield


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (intake.stream_ingest_lines, intake_sql.STREAM_INGEST_LINES),
        (intake.stream_enrich_ratings, intake_sql.STREAM_ENRICH_RATINGS),
        (statistics.stream_item_means, statistics_sql.STREAM_ITEM_MEANS),
        (
            statistics.stream_user_genre_feature,
            statistics_sql.STREAM_USER_GENRE_FEATURE,
        ),
        (statistics.stream_daily_ratings, statistics_sql.STREAM_DAILY_RATINGS),
        (statistics.stream_latest_ratings, statistics_sql.STREAM_LATEST_RATINGS),
        (scoring.stream_model_error, scoring_sql.STREAM_MODEL_ERROR),
    ],
    ids=job_name,
)
def test_output_is_exactly_once_across_restarts(spark, tmp_path, monkeypatch, job, sql):
    output_dir = tmp_path / "output"
    deliver(tmp_path, 0)
    data_dir = deliver(tmp_path, 1)
    with crash_after_writing(monkeypatch, batch=1):
        job(spark, data_dir, output_dir, files_per_batch=1)
    deliver(tmp_path, 2)
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1), data_dir, sql
    )


def test_invalid_events_are_quarantined_once_and_rerun_is_idempotent(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        facts = intake.stream_enrich_ratings(spark, odd_dir, tmp_path)
    path = Store(spark, tmp_path).path("quarantine/events")
    invalid = AppendTable(spark, path, SCHEMAS["rating_events"]).read()
    all_ids = frame(odd_dir, "SELECT DISTINCT event_id FROM rating_events")
    assert_rows_equal(
        facts.select("event_id").union(invalid.select("event_id")), all_ids
    )
    assert not STATE_STORE_DEFAULTS.keys() & spark.conf.getAll.keys()


def scored_events_sql(predictions: pd.DataFrame) -> str:
    return f"(FROM {EVENTS} WHERE list_contains({predictions.event_id.tolist()}, event_id))"


def test_online_predictions_are_point_in_time_correct(spark, odd_dir, no_broadcast):
    result = scoring.stream_online_scoring(spark, odd_dir).toArrow().to_pandas()
    event_days_sql = (
        f"SELECT event_id, epoch(received_at)::BIGINT // 86400 * 86400 FROM {EVENTS}"
    )
    assert_rows_equal(
        result[["event_id", "model_version"]], frame(odd_dir, event_days_sql)
    )
    assert result.model_version.nunique() > 2

    train = brute_force.compute_history_features(odd_dir).dropna(subset="release_year")
    design = brute_force.build_design_matrix(train)
    labels = train.rating.to_numpy()
    for version, rows in result.groupby("model_version"):
        prior_events_sql = scored_events_sql(result[result.model_version < version])
        history_sql = f"(FROM {HISTORY} UNION ALL BY NAME {prior_events_sql})"
        expected = frame(
            odd_dir, f"FROM {with_features(scored_events_sql(rows), history_sql)}"
        )
        assert_rows_equal(
            rows[["event_id", *FEATURES[:4]]], expected[["event_id", *FEATURES[:4]]]
        )

        with_year = rows[rows.release_year.notna()]
        missing_year = rows[rows.release_year.isna()]
        coefficients = np.linalg.lstsq(design, labels, rcond=None)[0]
        predictions = (brute_force.build_design_matrix(with_year) @ coefficients).clip(
            0.5, 5
        )
        np.testing.assert_allclose(with_year.prediction, predictions)
        np.testing.assert_allclose(
            missing_year.prediction, missing_year.user_genre_mean
        )
        design = np.vstack([design, brute_force.build_design_matrix(with_year)])
        labels = np.r_[labels, with_year.rating]


def test_online_predictions_are_unaffected_by_batching_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "output"
    events = sorted(tables.pop("rating_events"), key=lambda event: event[-1])
    split_index = len(events) // 3
    write_tables(tmp_path, rating_events=events[:split_index], **tables)
    data_dir = write_tables(
        tmp_path, rating_events=events[split_index : split_index + 3]
    )
    with crash_after_writing(monkeypatch, batch=2):
        scoring.stream_online_scoring(spark, data_dir, output_dir, files_per_batch=1)
    write_tables(tmp_path, rating_events=events[split_index + 3 :])
    batched_predictions = scoring.stream_online_scoring(
        spark, data_dir, output_dir, files_per_batch=1
    )
    assert_rows_equal(
        batched_predictions, scoring.stream_online_scoring(spark, odd_dir)
    )
