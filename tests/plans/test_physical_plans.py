"""Check that physical plans avoid unnecessary reads and shuffles."""

import re
from itertools import dropwhile, takewhile

import pytest

from halfstar.operators import tallies
from halfstar.operators.features import FeatureMeans
from halfstar.plans import features, genres, ingest, popularity, profile, splits
from halfstar.sources.dataset import Dataset
from halfstar.sources.workspace import materialize
from tests.support import job_name, get_physical_plan, setting


@pytest.fixture(autouse=True)
def untruncated_plans(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield


def find_rating_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/ratings.parquet" in line
    ]


@pytest.mark.parametrize(
    "job",
    [splits.approx_stratified_split, ingest.read_items, features.release_year_feature],
    ids=job_name,
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(job(spark, sample_dir))
    )


def test_user_filter_is_pushed_down_to_every_rating_scan(spark, sample_dir):
    scans = find_rating_scans(get_physical_plan(genres.user_profile(spark, sample_dir)))
    assert scans and all("EqualTo(user_id,11129)" in scan for scan in scans)


@pytest.mark.parametrize(
    "job", [profile.rating_summary, genres.user_genre_stats], ids=job_name
)
def test_unused_timestamp_column_is_pruned(spark, sample_dir, job):
    scans = find_rating_scans(get_physical_plan(job(spark, sample_dir)))
    assert scans and not any("ts:bigint" in scan for scan in scans)


@pytest.mark.parametrize(
    "job", [popularity.item_stats, genres.genre_tag_stats], ids=job_name
)
def test_ratings_are_aggregated_before_catalogue_join(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert (
        plan.index("Join")
        < plan.index("partial_count")
        < plan.index("/ratings.parquet")
    )


def test_user_lookups_share_one_shuffle(spark, sample_dir, no_broadcast):
    data = Dataset(spark, sample_dir)
    pairs = spark.range(100_000).selectExpr("id AS user_id", "id AS item_id")
    plan = get_physical_plan(FeatureMeans.learn(data.history, data.films).apply(pairs))
    assert len(re.findall(r"Exchange hashpartitioning\(user_id", plan)) == 1


def test_titles_are_joined_after_shuffle_by_user(spark, sample_dir, no_broadcast):
    plan = get_physical_plan(features.rating_features(spark, sample_dir))
    shuffle, *rest = dropwhile(
        lambda line: "partitioning(user_id" not in line, plan.splitlines()
    )
    subtree = takewhile(lambda line: line.index("-") > shuffle.index("-"), rest)
    assert "title" in plan and not re.search("title|genres", "".join(subtree))


def test_table_shape_partially_aggregates_before_shuffle(
    spark, sample_dir, no_broadcast
):
    plan_above_scan = get_physical_plan(profile.table_shape(spark, sample_dir)).split(
        "/ratings.parquet"
    )[0]
    assert plan_above_scan.rindex("Exchange") < plan_above_scan.rindex("partial_count")


def test_preview_is_materialized_before_catalogue_join(spark, sample_dir, no_broadcast):
    plan = get_physical_plan(profile.preview_rows(spark, sample_dir))
    assert not find_rating_scans(plan) and "In(item_id" in plan


@pytest.mark.parametrize(
    "job",
    [profile.quick_facts, profile.rating_summary, profile.genre_cardinalities],
    ids=job_name,
)
def test_profile_jobs_scan_ratings_once(spark, sample_dir, monkeypatch, job):
    plans = []

    def spy_materialize(df, **kwargs):
        plans.append(get_physical_plan(df))
        return materialize(df, **kwargs)

    monkeypatch.setattr(tallies, "materialize", spy_materialize)
    plans.append(get_physical_plan(job(spark, sample_dir)))
    assert len(find_rating_scans("\n".join(plans))) == 1


def test_bucketed_dev_table_avoids_shuffle_by_user(spark, sample_dir, tmp_path):
    assert "Exchange" not in get_physical_plan(
        splits.dev_user_stats(spark, sample_dir, str(tmp_path))
    )
    # Bucket pruning applies either way, but the plan only reports it for a bucketed scan.
    with setting(
        spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
    ):
        user_df = splits.dev_user_ratings(spark, sample_dir, str(tmp_path), user_id=7)
        assert "SelectedBucketsCount: 1 out of" in get_physical_plan(user_df)
    dev_df = splits.prepare_holdout_tables(spark, sample_dir).filter("split = 'dev'")
    assert "Exchange" not in get_physical_plan(tallies.tally(dev_df, "user_id"))
