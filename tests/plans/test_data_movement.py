"""Check that jobs on large tables shuffle the ratings a small, fixed number of times."""

import re
from threading import Lock

import pytest

from halfstar.operators import joins, recommend
from halfstar.operators.features import FeatureMeans
from halfstar.plans import (
    diagnostics,
    features,
    genres,
    regression,
    serving,
    splits,
    study,
)
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Store
from halfstar.streaming.scoring import OnlinePredictor
from tests.plans.test_serving import top_k_unrated_items
from tests.support import assert_rows_equal, get_physical_plan, setting, write_tables


@pytest.fixture
def written(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each table written during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_observe = dataframe_cls.observe
    explain_lock = Lock()

    def spy_observe(df, *metrics):
        with explain_lock:
            plans.append(get_physical_plan(df))
        return original_observe(df, *metrics)

    monkeypatch.setattr(dataframe_cls, "observe", spy_observe)
    return plans


def count_summed_vectors(plans: list[str]) -> int:
    return sum(bool(re.search(r"partial_sum\(.*vector#", plan)) for plan in plans)


def test_user_lookups_share_one_shuffle_with_default_spark_config(
    spark, sample_dir, no_broadcast
):
    data = Dataset(spark, sample_dir)
    pairs = spark.range(100_000).selectExpr("id AS user_id", "id AS item_id")
    with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "true"):
        plan = get_physical_plan(
            FeatureMeans.learn(data.history, data.films).apply(pairs)
        )
    assert len(re.findall(r"Exchange hashpartitioning\(user_id", plan)) == 1


def assert_genres_aggregated_from_cache(plans: list[str]) -> None:
    genre_agg_pattern = re.compile(
        r"keys=\[user_id#\w+, genre\w+#\w+\], functions=\[partial_count"
    )
    agg_plans = list(filter(genre_agg_pattern.search, plans))
    assert agg_plans and all("InMemoryTableScan" in plan for plan in agg_plans)


def test_retraining_aggregates_cached_training_data(
    spark, sample_dir, no_broadcast, written
):
    serving.retrain_and_promote(spark, sample_dir)
    assert_genres_aggregated_from_cache(written)


def test_top_k_is_correct_for_shallow_and_deep_candidate_scans(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(recommend, "MAX_LISTED_REACH", 20)
    assert_rows_equal(
        serving.top_recommendations(spark, odd_dir), top_k_unrated_items(odd_dir, 10)
    )


def test_cross_validation_folds_reuse_cached_data(spark, sample_dir, written):
    regression.cross_validated_rmse(spark, sample_dir)
    assert_genres_aggregated_from_cache(written)


def test_dev_user_stats_does_not_group_by_item(spark, sample_dir):
    assert not re.search(
        r"keys=\[[^\]]*item_id",
        get_physical_plan(splits.dev_user_stats(spark, sample_dir)),
    )


def test_online_startup_aggregates_cached_training_data(
    spark, sample_dir, no_broadcast, written
):
    data = Dataset(spark, sample_dir)
    OnlinePredictor(Store(spark), data.films).start(data.history)
    assert_genres_aggregated_from_cache(written)


def test_pooled_fit_aggregates_cached_training_data(
    spark, sample_dir, no_broadcast, written
):
    regression.fit_pooled_predictor(Dataset(spark, sample_dir))
    assert_genres_aggregated_from_cache(written)


def test_user_genre_feature_uses_window_for_non_skewed_users(spark, sample_dir):
    assert "Window" in get_physical_plan(
        features.user_genre_feature_first(spark, sample_dir)
    )


def test_item_mean_and_title_are_read_in_one_scan(spark, sample_dir):
    plan = get_physical_plan(features.rating_features(spark, sample_dir))
    scans = re.findall(r"FileScan parquet \S+", plan)
    assert ["title" in scan for scan in scans if "item_mean" in scan] == [True]


def test_short_candidate_lists_avoid_anti_join(spark, sample_dir):
    assert "LeftAnti" not in get_physical_plan(
        serving.top_recommendations(spark, sample_dir)
    )


def test_fallback_study_aggregates_cached_training_data(
    spark, sample_dir, no_broadcast, written
):
    study.literal_feature_study(spark, sample_dir)
    assert_genres_aggregated_from_cache(written)


def test_prediction_quartiles_use_cached_training_data(
    spark, sample_dir, no_broadcast, written
):
    diagnostics.approx_prediction_quartiles(spark, sample_dir)
    assert "percentile_approx" in written[-1] and "InMemoryTableScan" in written[-1]


def test_distinct_user_counts_limit_rows_per_task(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    plan = get_physical_plan(genres.genre_tag_by_year(spark, sample_dir))
    n_tasks = int(
        re.search(r"hashpartitioning\(user_id.*, ([0-9]+)\), REPARTITION", plan)[1]
    )
    assert n_tasks > Dataset(spark, sample_dir).history.count() / 200


def test_hot_key_detection_does_not_compute_split(
    spark, odd_dir, no_broadcast, monkeypatch
):
    data = Dataset(spark, odd_dir)
    sampled_plans = []
    dataframe_cls = type(spark.range(0))
    original_sample = dataframe_cls.sample

    def spy_sample(df, *args, **kwargs):
        sampled_plans.append(get_physical_plan(df))
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", spy_sample)
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        splits._build_holdout_tables(data.history, data.movies)
    assert ["md5" in plan for plan in sampled_plans if "/ratings.parquet" in plan] == [
        False
    ]


def test_shortlist_exclusions_use_one_row_per_user_genre(spark, tmp_path, monkeypatch):
    pairs = [(user, (user + offset) % 20) for user in range(40) for offset in range(4)]
    ratings = [(user, film, 1.0 + (user * film) % 5, 0) for user, film in pairs]
    movies = [(film, f"Film ({1950 + film})", "Drama") for film in range(20)]
    calls_by_keys = {}
    original_of = recommend._CandidateLists.of

    def spy_of(keys, candidates, users, exclusions, user_keys):
        calls_by_keys[tuple(keys)] = exclusions, users
        return original_of(keys, candidates, users, exclusions, user_keys)

    monkeypatch.setattr(recommend._CandidateLists, "of", spy_of)
    serving.top_recommendations(
        spark, write_tables(tmp_path, ratings=ratings, movies=movies)
    )
    (shortlist_exclusions, _), (_, user_genres) = (
        calls_by_keys[()],
        calls_by_keys[("genre_key",)],
    )
    assert shortlist_exclusions.count() <= user_genres.count() + len(ratings)
