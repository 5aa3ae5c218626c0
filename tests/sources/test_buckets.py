import pytest

from halfstar.operators.merging import merge_bucketed_ratings, merge_ratings
from halfstar.operators.tallies import tally
from halfstar.plans.maintenance import upsert_ratings
from halfstar.sources import buckets
from halfstar.sources.buckets import BucketLayout, transform_per_key
from halfstar.sources.sizes import size_of
from halfstar.sources.tables import Store
from tests.support import assert_rows_equal, get_physical_plan, write_tables

USER_ITEM_KEYS = ["user_id", "item_id"]


def ratings(spark, user_id_expr: str = "IF(id = 0, NULL, id % 500 - 250)"):
    columns = (
        f"{user_id_expr} user_id",
        "id % 77 item_id",
        "(id % 10 + 1) / 2 rating",
        "id ts",
    )
    return spark.range(0, 6000, numPartitions=6).selectExpr(*columns)


def test_new_session_groups_and_joins_bucketed_tables_without_shuffle(spark, tmp_path):
    df = ratings(spark)
    folder = f"{tmp_path}/it's 100% mine"
    layout = BucketLayout.for_rows(df, ["user_id"], ["item_id"])
    Store(spark, folder).table_set("both").write(
        {"a": df, "b": df.filter("ts < 9")}, layout
    )
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    a, b = Store(new_session, folder).table_set("both").read().values()
    assert_rows_equal(a, df)
    assert_rows_equal(tally(a, "user_id"), tally(df, "user_id"))
    assert "Exchange" not in get_physical_plan(tally(a, "user_id")) + get_physical_plan(
        a.join(b, "user_id")
    )
    assert_rows_equal(a.filter("user_id = -3"), df.filter("user_id = -3"))
    assert (
        a.filter("user_id = -3").rdd.getNumPartitions() == 1 < a.rdd.getNumPartitions()
    )
    assert (
        len(a.inputFiles()) == layout.n_buckets and not new_session.catalog.listTables()
    )


def test_hot_key_is_stored_separately_from_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 500)
    df = ratings(spark, "IF(id % 3 = 0, 7, id)")
    table = Store(spark, tmp_path).table("t")
    stored = table.write(df, buckets=BucketLayout.for_rows(df, ["user_id"]))
    bucketed_df, hot_key_df = table.parts()
    assert_rows_equal(hot_key_df.select("user_id").distinct(), [(7,)])
    assert size_of(stored).n_rows == 6000 and len(hot_key_df.inputFiles()) > 1
    rows_per_file = (
        bucketed_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(n_rows for _, n_rows in rows_per_file.collect()) < 500
    aggregates = transform_per_key(table.parts(), lambda part: tally(part, "user_id"))
    assert_rows_equal(aggregates, tally(df, "user_id"))
    assert get_physical_plan(aggregates.select("*")).count("Exchange") == 1


def test_failed_write_preserves_buckets_and_leaves_no_catalog_entry(spark, tmp_path):
    df = ratings(spark)
    table = Store(spark, tmp_path).table("t")
    layout = BucketLayout.for_rows(df, ["user_id"])
    assert table.write(df.limit(0), buckets=layout).isEmpty()
    table.write(df, buckets=layout)
    with pytest.raises(Exception, match="stopped"):
        table.write(
            df.filter("assert_true(ts < 99, 'stopped') IS NULL"), buckets=layout
        )
    assert table.read().count() == 6000 and not spark.catalog.listTables(
        pattern="halfstar_*"
    )


def test_merge_shuffles_only_events_and_preserves_bucket_layout(
    spark, tmp_path, no_broadcast
):
    table = Store(spark, tmp_path).table("t")
    layout = BucketLayout(USER_ITEM_KEYS, [], 4)
    latest = ratings(spark, "id").selectExpr(
        "*", "IF(ts % 2 = 0, ts, NULL) AS event_id"
    )
    events = ratings(spark, "id + 77 * (id % 3)").selectExpr("*", "ts AS event_id")
    merged = merge_bucketed_ratings(
        table.write(latest, buckets=layout), events.union(events), 4
    )
    assert "Exchange" not in get_physical_plan(merged).partition("FileScan")[0]
    stored = table.write(merged, buckets=layout, is_arranged=True)
    assert_rows_equal(stored, merge_ratings(latest, events))
    assert len(stored.inputFiles()) == 4


def test_upsert_rebuckets_table_with_oversized_buckets(spark, tmp_path, monkeypatch):
    history = [(user, 1, 3.0, 5) for user in range(100)]
    data_dir = write_tables(tmp_path, ratings=history, rating_events=[])
    output_dir = f"{tmp_path}/out"
    baseline = upsert_ratings(spark, data_dir, output_dir)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 5)
    assert_rows_equal(upsert_ratings(spark, data_dir, output_dir), baseline)
    assert Store(spark, output_dir).table("current_ratings").buckets().n_buckets == 32
