import pytest

from halfstar.operators.incremental import AggregateStore
from halfstar.plans import ingest, maintenance, maintenance_sql, splits
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Store
from tests.odd_data import make_edge_case_tables
from tests.support import assert_matches_sql, assert_rows_equal, job_name, write_tables


@pytest.mark.parametrize(
    "job", [maintenance.upsert_catalogue, maintenance.upsert_ratings], ids=job_name
)
def test_upsert_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run = job(spark, odd_dir, tmp_path)
    second_run = job(spark, odd_dir, tmp_path)
    assert_rows_equal(second_run.drop("outcome"), first_run.drop("outcome"))
    assert_rows_equal(second_run.select("outcome").distinct(), [("kept",)])


def write_overlapping_batches(base_dir) -> tuple[str, str]:
    """Write the edge-case events as two overlapping batches; only the first has the history."""
    tables = make_edge_case_tables()
    events = tables["rating_events"]
    movies = tables["movies"]
    first_dir = write_tables(
        base_dir / "first", **(tables | {"rating_events": events[300:]})
    )
    return first_dir, write_tables(
        base_dir / "second", rating_events=events[:500], movies=movies
    )


def test_ratings_upsert_is_independent_of_batching(spark, odd_dir, tmp_path):
    for data_dir in write_overlapping_batches(tmp_path):
        merged_df = maintenance.upsert_ratings(spark, data_dir, tmp_path / "output")
    sql = f"SELECT * EXCLUDE outcome FROM ({maintenance_sql.UPSERT_RATINGS})"
    assert_matches_sql(merged_df.drop("outcome"), odd_dir, sql)


def test_feature_stats_count_events_exactly_once_across_batches_and_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    first_dir, second_dir = write_overlapping_batches(tmp_path)
    original_add = AggregateStore.add

    def fail_on_last_batch(self, batch_id, *tables):
        if batch_id == 2:
            raise InterruptedError
        original_add(self, batch_id, *tables)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AggregateStore, "add", fail_on_last_batch)
        maintenance.refresh_feature_stats(spark, first_dir, tmp_path / "output")
    stored_df = maintenance.refresh_feature_stats(
        spark, second_dir, tmp_path / "output", n_deliveries=1
    )
    assert_matches_sql(stored_df, odd_dir, maintenance_sql.REFRESH_FEATURE_STATS)


@pytest.mark.parametrize(
    ("job", "table"),
    [(ingest.read_ratings, "rating_lines"), (ingest.join_items, "ratings")],
)
def test_stored_and_quarantined_counts_reconcile_with_input(
    spark, odd_dir, tmp_path, job, table
):
    stored_df = job(spark, odd_dir, tmp_path)
    quarantined_df = Store(spark, tmp_path).table(f"quarantine/{table}").read()
    assert (
        stored_df.count() + quarantined_df.count()
        == Dataset(spark, odd_dir).table(table).count()
    )


def test_three_way_split_output_is_partitioned_by_split(spark, sample_dir, tmp_path):
    result = splits.three_way_split(spark, sample_dir, tmp_path)
    test_df = spark.read.parquet(
        f"{Store(spark, tmp_path).table('splits').location()}/split=test"
    )
    assert_rows_equal(test_df, result.filter("split = 'test'").drop("split"))


def test_holdout_tables_are_reused_from_session_then_storage(
    spark, sample_dir, tmp_path
):
    built_df = splits.obtain_holdout_tables(spark, sample_dir, tmp_path)
    missing_dir = str(tmp_path / "nothing_here")
    session_df = splits.obtain_holdout_tables(spark, missing_dir, tmp_path)
    saved_df = splits.obtain_holdout_tables(spark.newSession(), missing_dir, tmp_path)
    for origin, summary_df in {
        "built": built_df,
        "session": session_df,
        "saved": saved_df,
    }.items():
        assert_rows_equal(summary_df.select("origin"), [(origin,)] * 2)
        assert_rows_equal(summary_df.drop("origin"), built_df.drop("origin"))
