import pytest

from halfstar.plans import profile
from halfstar.plans.common_sql import RATING_FACTS
from halfstar.plans.profile_sql import PREVIEW_ROWS, RATING_HISTOGRAM
from halfstar.sources.tables import Store
from tests.support import assert_matches_sql, assert_rows_equal, write_tables


def test_report_is_partitioned_by_section(spark, sample_dir, tmp_path):
    report = profile.exploration_report(spark, sample_dir, tmp_path)
    store = Store(spark, tmp_path)
    section = spark.read.parquet(
        f"{store.table('exploration_report').location()}/section=rating"
    )
    assert_rows_equal(section, report.filter("section = 'rating'").drop("section"))
    assert_matches_sql(store.table("preview").read(), sample_dir, PREVIEW_ROWS)


@pytest.mark.parametrize(
    "values", [(3.0,), (0.5, 1.0, 1.5), (1.0, 2.0, 3.0, 5.0), (4.5, 5.0)]
)
def test_histogram_with_ratings_on_bin_edges(spark, tmp_path, values):
    data_dir = write_tables(tmp_path, ratings=[(1, 1, value, 0) for value in values])
    assert_matches_sql(
        profile.rating_histogram(spark, data_dir), data_dir, RATING_HISTOGRAM
    )


def test_small_cardinalities_are_exact(spark, data_dir):
    sql = f"""
        SELECT grouping(genres) = 1 AS is_total, genres, count(*) AS n_ratings,
               count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
        FROM {RATING_FACTS} GROUP BY ROLLUP (genres)
    """
    assert_matches_sql(profile.approx_cardinalities(spark, data_dir), data_dir, sql)


def test_large_cardinalities_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    rows = [(n, n % 20_000, 3.0, 0) for n in range(120_000)]
    data_dir = write_tables(tmp_path, movies=[], ratings=rows)
    baseline = profile.approx_cardinalities(spark, data_dir).drop("n_ratings").collect()
    for row in baseline:
        assert (row.n_users, row.n_items) == pytest.approx((120_000, 20_000), rel=0.05)

    write_tables(tmp_path, ratings=rows[::-3])
    assert_rows_equal(
        profile.approx_cardinalities(spark, data_dir).drop("n_ratings"), baseline
    )
