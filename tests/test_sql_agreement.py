"""Check every job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from halfstar.plans import (
    diagnostics,
    diagnostics_sql,
    features,
    features_sql,
    genres,
    genres_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    popularity,
    popularity_sql,
    profile,
    profile_sql,
    quality,
    quality_sql,
    regression,
    regression_sql,
    serving,
    serving_sql,
    splits,
    splits_sql,
    study,
    study_sql,
    taste,
    taste_sql,
)
from halfstar.streaming import (
    intake,
    intake_sql,
    scoring,
    scoring_sql,
    statistics,
    statistics_sql,
)
from tests.support import assert_matches_sql, job_name, run_jobs_concurrently

# Disable auto-broadcast on the skewed edge-case ("odd") dataset to exercise large-table join plans.
SETTINGS = {"sample": {}, "odd": {"spark.sql.autoBroadcastJoinThreshold": "-1"}}

JOB_SQL_PAIRS = [
    (ingest.read_ratings, ingest_sql.READ_RATINGS),
    (ingest.rejected_rating_lines, ingest_sql.REJECTED_RATING_LINES),
    (ingest.read_items, ingest_sql.READ_ITEMS),
    (ingest.join_items, ingest_sql.JOIN_ITEMS),
    (maintenance.upsert_catalogue, maintenance_sql.UPSERT_CATALOGUE),
    (maintenance.upsert_ratings, maintenance_sql.UPSERT_RATINGS),
    (maintenance.refresh_feature_stats, maintenance_sql.REFRESH_FEATURE_STATS),
    (quality.rating_quality_audit, quality_sql.RATING_QUALITY_AUDIT),
    (quality.shared_titles, quality_sql.SHARED_TITLES),
    (quality.split_balance, quality_sql.SPLIT_BALANCE),
    (quality.semi_join_known, quality_sql.SEMI_JOIN_KNOWN),
    (quality.anti_join_rows, quality_sql.ANTI_JOIN_ROWS),
    (profile.quick_facts, profile_sql.QUICK_FACTS),
    (profile.exploration_report, profile_sql.EXPLORATION_REPORT),
    (profile.preview_rows, profile_sql.PREVIEW_ROWS),
    (profile.table_shape, profile_sql.TABLE_SHAPE),
    (profile.rating_summary, profile_sql.RATING_SUMMARY),
    (profile.rating_frequencies, profile_sql.RATING_FREQUENCIES),
    (profile.rating_histogram, profile_sql.RATING_HISTOGRAM),
    (profile.calendar_means, profile_sql.CALENDAR_MEANS),
    (profile.genre_cardinalities, profile_sql.GENRE_CARDINALITIES),
    (genres.genre_combo_stats, genres_sql.GENRE_COMBO_STATS),
    (genres.genre_tag_stats, genres_sql.GENRE_TAG_STATS),
    (genres.genre_tag_by_year, genres_sql.GENRE_TAG_BY_YEAR),
    (genres.ratings_matching_genre, genres_sql.RATINGS_MATCHING_GENRE),
    (genres.user_profile, genres_sql.USER_PROFILE),
    (genres.user_genre_stats, genres_sql.USER_GENRE_STATS),
    (genres.user_genre_extremes, genres_sql.USER_GENRE_EXTREMES),
    (popularity.title_stats, popularity_sql.TITLE_STATS),
    (popularity.user_stats, popularity_sql.USER_STATS),
    (popularity.item_stats, popularity_sql.ITEM_STATS),
    (popularity.top_titles_with_ties, popularity_sql.TOP_TITLES_WITH_TIES),
    (popularity.title_head_tail, popularity_sql.TITLE_HEAD_TAIL),
    (popularity.user_head_tail, popularity_sql.USER_HEAD_TAIL),
    (popularity.title_popularity_curve, popularity_sql.TITLE_POPULARITY_CURVE),
    (popularity.user_activity_curve, popularity_sql.USER_ACTIVITY_CURVE),
    (popularity.rating_concentration, popularity_sql.RATING_CONCENTRATION),
    (popularity.approx_heavy_titles, popularity_sql.APPROX_HEAVY_TITLES),
    (splits.stratified_split, splits_sql.STRATIFIED_SPLIT),
    (splits.holdout_with_repair, splits_sql.HOLDOUT_WITH_REPAIR),
    (splits.three_way_split, splits_sql.THREE_WAY_SPLIT),
    (splits.dev_quick_facts, splits_sql.DEV_QUICK_FACTS),
    (splits.dev_user_stats, splits_sql.DEV_USER_STATS),
    (splits.dev_user_ratings, splits_sql.DEV_USER_RATINGS),
    (features.release_year_feature, features_sql.RELEASE_YEAR_FEATURE),
    (features.rating_features, features_sql.RATING_FEATURES),
    (features.train_only_features, features_sql.TRAIN_ONLY_FEATURES),
    (features.user_genre_feature_first, features_sql.USER_GENRE_FEATURE_FIRST),
    (features.feature_correlations, features_sql.FEATURE_CORRELATIONS),
    (regression.ols_predictions, regression_sql.OLS_PREDICTIONS),
    (regression.ols_contributions, regression_sql.OLS_CONTRIBUTIONS),
    (regression.ols_ablation_sweep, regression_sql.OLS_ABLATION_SWEEP),
    (regression.ols_by_genre_experience, regression_sql.OLS_BY_GENRE_EXPERIENCE),
    (regression.ols_by_film_standing, regression_sql.OLS_BY_FILM_STANDING),
    (regression.cross_validated_rmse, regression_sql.CROSS_VALIDATED_RMSE),
    (regression.leakage_comparison, regression_sql.LEAKAGE_COMPARISON),
    (diagnostics.prediction_boxplot, diagnostics_sql.PREDICTION_BOXPLOT),
    (diagnostics.prediction_outliers, diagnostics_sql.PREDICTION_OUTLIERS),
    (diagnostics.error_by_segment, diagnostics_sql.ERROR_BY_SEGMENT),
    (diagnostics.error_concentration, diagnostics_sql.ERROR_CONCENTRATION),
    (diagnostics.error_by_user_history, diagnostics_sql.ERROR_BY_USER_HISTORY),
    (study.model_leaderboard, study_sql.MODEL_LEADERBOARD),
    (study.final_validation, study_sql.FINAL_VALIDATION),
    (study.train_only_leaderboard, study_sql.TRAIN_ONLY_LEADERBOARD),
    (serving.score_requested_pairs, serving_sql.SCORE_REQUESTED_PAIRS),
    (serving.similar_films, serving_sql.SIMILAR_FILMS),
    (serving.retrain_and_promote, serving_sql.RETRAIN_AND_PROMOTE),
    (taste.critical_user_cohort, taste_sql.CRITICAL_USER_COHORT),
    (taste.user_genre_matrix, taste_sql.USER_GENRE_MATRIX),
    (taste.user_item_matrix, taste_sql.USER_ITEM_MATRIX),
    (intake.stream_ingest_lines, intake_sql.STREAM_INGEST_LINES),
    (intake.stream_enrich_ratings, intake_sql.STREAM_ENRICH_RATINGS),
    (statistics.stream_item_means, statistics_sql.STREAM_ITEM_MEANS),
    (statistics.stream_user_genre_feature, statistics_sql.STREAM_USER_GENRE_FEATURE),
    (statistics.stream_daily_ratings, statistics_sql.STREAM_DAILY_RATINGS),
    (statistics.stream_latest_ratings, statistics_sql.STREAM_LATEST_RATINGS),
    (scoring.stream_model_error, scoring_sql.STREAM_MODEL_ERROR),
]


@pytest.fixture(scope="module", params=SETTINGS)
def finished(request, spark) -> tuple[str, dict]:
    """Run all jobs on a dataset and return its directory and the completed futures keyed by job."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    return data_dir, run_jobs_concurrently(
        spark, dict(JOB_SQL_PAIRS), data_dir, SETTINGS[request.param]
    )


@pytest.mark.parametrize(("job", "sql"), JOB_SQL_PAIRS, ids=job_name)
def test_job_matches_reference_sql(finished, job, sql):
    data_dir, futures = finished
    assert_matches_sql(futures[job].result(), data_dir, sql)
