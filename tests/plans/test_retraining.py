import random
from datetime import UTC, datetime

import pytest

from halfstar.operators.predictor import RatingPredictor
from halfstar.plans.serving import (
    SERVING_MODEL_NAME,
    retrain_and_promote,
    score_requested_pairs,
)
from halfstar.sources.tables import Store
from tests.support import assert_rows_equal, write_tables

MOVIES = [
    (item, f"Film ({1950 + item * 7 % 60})", "ABC"[item % 3]) for item in range(30)
]
NEW_USER_IDS = range(100, 120)


def make_ratings(users: range, items: range, bias: float = 0.0) -> list[tuple]:
    rng = random.Random(f"{users} {items}")
    pairs = [(user, item) for user in users for item in items if rng.random() < 0.8]
    return [
        (*pair, 2 + pair[1] % 2 + bias + rng.randint(0, 1) / 2, 0) for pair in pairs
    ]


def write_retraining_dataset(folder, event_bias: float) -> str:
    """Write a dataset where new users have a negative rating bias in the probe set.

    ``event_bias`` sets their bias in the rating events, which may match or contradict the probe set.
    """
    now = datetime(2025, 1, 1, tzinfo=UTC)
    events = make_ratings(NEW_USER_IDS, range(20), event_bias)
    return write_tables(
        folder,
        movies=MOVIES,
        ratings=make_ratings(range(20), range(30), 1.0)
        + make_ratings(range(20, 40), range(30), -1.0),
        rating_events=[
            (event_id, *event, now) for event_id, event in enumerate(events)
        ],
        probe_ratings=make_ratings(NEW_USER_IDS, range(15, 30), -1.5),
        score_requests=[(1, NEW_USER_IDS[0], 25)],
    )


def get_served_model(result) -> str:
    (winner,) = result.filter("in_service").collect()
    return winner.model


@pytest.mark.parametrize(("mood", "winner"), [(-1.5, "candidate"), (1.5, "current")])
def test_scoring_jobs_load_winning_model(spark, tmp_path, mood, winner):
    data_dir = write_retraining_dataset(tmp_path, mood)
    output_dir = f"{tmp_path}/out"
    assert get_served_model(retrain_and_promote(spark, data_dir, output_dir)) == winner
    predictions = score_requested_pairs(spark, data_dir, output_dir)
    assert_rows_equal(predictions.select("known_user"), [(winner == "candidate",)])


def test_failed_promotion_keeps_serving_previous_model(spark, tmp_path, monkeypatch):
    data_dir = write_retraining_dataset(tmp_path, -1.5)
    output_dir = f"{tmp_path}/out"
    baseline = score_requested_pairs(spark, data_dir, output_dir)
    original_save = RatingPredictor.save
    serving_location = Store(spark, output_dir).table_set(SERVING_MODEL_NAME).location()

    def fail_on_serving_save(predictor, tables):
        should_fail = tables.location() == serving_location
        original_save(
            predictor,
            tables,
            extra=spark.range(1).filter(f"assert_true(id = {should_fail:d}) IS NULL"),
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr(RatingPredictor, "save", fail_on_serving_save)
        retrain_and_promote(spark, data_dir, output_dir)
    assert_rows_equal(score_requested_pairs(spark, data_dir, output_dir), baseline)
    assert (
        get_served_model(retrain_and_promote(spark, data_dir, output_dir))
        == "candidate"
    )
    # An identical candidate does not improve on the serving model, so it is not promoted.
    assert (
        get_served_model(retrain_and_promote(spark, data_dir, output_dir)) == "current"
    )


def test_retraining_error_names_collinear_feature(spark, tmp_path):
    tables = {
        "ratings": make_ratings(range(20), range(30)),
        "rating_events": [],
        "probe_ratings": [],
    }
    movies = [(item, "Film (1999)", genres) for item, _, genres in MOVIES]
    with pytest.raises(ValueError, match="release_year"):
        retrain_and_promote(spark, write_tables(tmp_path, movies=movies, **tables))
