import math
import re
from itertools import islice

import pytest

from halfstar.operators.joins import (
    KeyProfile,
    RepeatedLookupJoin,
    lookup_join,
    join_user_and_item,
)
from halfstar.operators.matching import rows_absent_from
from halfstar.operators.tallies import compute_title_means
from halfstar.plans.ingest import join_items
from halfstar.sources.dataset import Dataset
from halfstar.sources.sizes import measure_size_bytes
from halfstar.sources.workspace import materialize, create_local_dataframe
from tests.support import (
    assert_rows_equal,
    largest_partition_share,
    get_physical_plan,
    setting,
    write_tables,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a third have a null key."""
    key = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END"
    return spark.range(0, 90_000, numPartitions=32).selectExpr(f"{key} AS key")


@pytest.fixture
def table(spark):
    return materialize(
        spark.range(500).selectExpr("CAST(id AS INT) AS key", "-id AS value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, table, no_broadcast, how):
    salted = lookup_join(skewed, table, "key", how)
    unsalted = skewed.join(table, "key", how)
    assert_rows_equal(
        salted.groupBy(*salted.columns).count(),
        unsalted.groupBy(*unsalted.columns).count(),
    )


def test_hot_keys_are_spread_across_partitions(spark, skewed, table, no_broadcast):
    with setting(spark, "spark.sql.shuffle.partitions", "32"):
        assert largest_partition_share(skewed.join(table, "key", "left")) > 0.33
        assert largest_partition_share(lookup_join(skewed, table, "key")) < 0.1


def test_hot_key_pair_is_spread_from_single_input_partition(spark, table, no_broadcast):
    df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "IF(id % 10 < 7, 7, id % 500) AS key",
        "IF(id % 10 < 7, 1, id) AS user_id",
        "id AS ts",
    )
    assert largest_partition_share(df.repartition("key")) > 0.7
    assert largest_partition_share(lookup_join(df, table, "key")) < 0.3


def test_key_profile_detects_hot_keys_from_precomputed_counts(
    skewed, table, no_broadcast
):
    profile = KeyProfile(
        materialize(skewed.groupBy("key").count()), "key", count="count"
    )
    assert (
        largest_partition_share(lookup_join(skewed, table, "key", profile=profile))
        < 0.3
    )


def test_measured_size_includes_string_and_collection_contents(spark):
    rows = [(1, "éé", [1.0, 2.0], {"k": "v"}), (None, None, None, None)]
    df = create_local_dataframe(
        spark, rows, "a INT, b STRING, c ARRAY<DOUBLE>, d MAP<STRING, STRING>"
    )
    assert measure_size_bytes(df.select("a")) == 2 * 16
    assert measure_size_bytes(df.drop("d")) == 2 * 32 + 4 + 16
    assert measure_size_bytes(df) > measure_size_bytes(df.drop("d")) + 2 * 8


def test_catalog_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path):
    movies = [(item, "la " * 10_000, "Drama") for item in range(100)]
    ratings = [(user, user % 101, 3.0, 0) for user in range(202)]
    data = Dataset(spark, write_tables(tmp_path, movies=movies, ratings=ratings))
    assert (tmp_path / "movies.parquet" / "part-0.parquet").stat().st_size < 100_000
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1m"):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(data.history, data.films, "item_id")
        )
        ratings_with_titles = lookup_join(data.history, data.movies, "item_id")
        for df in (ratings_with_titles, compute_title_means(data.history, data.movies)):
            assert not re.search(
                r"BroadcastHashJoin \[item_id.*LeftOuter", get_physical_plan(df)
            )
        facts = join_items(spark, data.folder)
    movie_attributes = {item: rest for item, *rest in movies}
    assert_rows_equal(
        facts, [(*row, *movie_attributes.get(row[1], (None, None))) for row in ratings]
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed, table):
    def get_join_strategy(lookup_df, threshold: int) -> str:
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", str(threshold)):
            return re.search(
                r"\w+Join", get_physical_plan(lookup_join(skewed, lookup_df, "key"))
            )[0]

    size = measure_size_bytes(table)
    assert get_join_strategy(table, size) == "BroadcastHashJoin"
    assert get_join_strategy(table, size - 1) == "ShuffledHashJoin"
    assert get_join_strategy(table, size // 100) == "SortMergeJoin"
    assert get_join_strategy(table.join(skewed, "key"), size) == "SortMergeJoin"


def test_small_input_prefilters_large_lookup_table_with_semi_join(spark, table):
    df = create_local_dataframe(spark, [(7,), (7,), (900,), (None,)], "key BIGINT")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "200"):
        joined = lookup_join(df, table, "key")
        assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(joined))
        assert_rows_equal(joined, [(7, -7), (7, -7), (900, None), (None, None)])


def test_repeated_lookup_join_is_balanced_and_valid_after_close(
    skewed, table, no_broadcast
):
    repeated_join = RepeatedLookupJoin(skewed, "key")
    salted = repeated_join.join(table, table_bytes=1)
    unsalted = skewed.join(table, "key")
    assert "InMemoryTableScan" in get_physical_plan(salted)
    assert (
        largest_partition_share(salted) < 0.3 < 0.6 < largest_partition_share(unsalted)
    )
    repeated_join.close()
    assert_rows_equal(
        salted.groupBy("key", "value").count(), unsalted.groupBy("key", "value").count()
    )


def test_salted_joins_recover_from_shuffle_file_loss(spark, table, no_broadcast):
    pairs = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, 7, id % 400) AS user_id",
        "IF(id % 2 = 0, 9, id % 300) AS item_id",
    )
    joined = join_user_and_item(
        pairs, table.toDF("user_id", "a"), table.toDF("item_id", "b")
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        row_iterator = joined.toLocalIterator()
        rows_before_failure = list(islice(row_iterator, 10_000))
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_rows_equal(
            [*rows_before_failure, *row_iterator],
            pairs.selectExpr("*", "-user_id", "-item_id"),
        )


def test_lookup_join_is_null_safe_for_strings_but_not_ids(spark):
    df = create_local_dataframe(
        spark, [(1, None), (1, ""), (None, "a")], "id BIGINT, text STRING"
    )
    lookup_df = create_local_dataframe(
        spark, [(1, None, 1), (None, "a", 2)], "id BIGINT, text STRING, n INT"
    )
    expected = [(1, None, 1), (1, "", None), (None, "a", None)]
    assert_rows_equal(lookup_join(df, lookup_df, ["id", "text"]), expected)


def test_anti_join_drops_all_matches_and_keeps_unmatched_duplicates(spark):
    matched = [(None, math.nan), (1, None)]
    unmatched = [(1, 2.0), (None, None)]
    left_df = create_local_dataframe(
        spark, (matched + unmatched) * 3, "id BIGINT, x DOUBLE"
    )
    right_df = create_local_dataframe(
        spark, [*matched, (5, 5.0)], "id BIGINT, x DOUBLE"
    )
    assert_rows_equal(rows_absent_from(left_df, right_df), unmatched * 3)
