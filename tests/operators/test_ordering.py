import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    input_file_name,
    lit,
    tan,
)

from halfstar.operators.evaluation import compute_box_plot_stats, compute_top_shares
from halfstar.operators.ordering import (
    repeat_rows,
    with_row_number,
    with_group_row_number,
)
from halfstar.operators.ranking import CountRanks, with_average_rank
from halfstar.sources.workspace import create_local_dataframe
from tests.support import assert_rows_equal, largest_partition_share, setting


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half the rows share one value and most have a null group key."""
    return spark.range(0, 4000, numPartitions=16).selectExpr(
        "id",
        "IF(id % 2 = 0, 0.5D, sin(id)) AS x",
        "IF(id % 5 = 0, STRING(id % 3), NULL) AS g",
    )


def test_row_numbers_follow_sort_order_across_partitions(rows):
    numbered = with_row_number(rows, [desc("x")]).orderBy("position").toPandas()
    assert list(numbered.position) == list(range(1, 4001))
    assert numbered.x.is_monotonic_decreasing


def test_skewed_sort_key_is_split_across_tasks(rows):
    files = (
        with_row_number(rows, ["x"])
        .select(input_file_name().alias("file"))
        .toPandas()
        .file
    )
    assert files.value_counts(normalize=True).max() < 0.25


def test_row_numbers_restart_in_each_group(rows):
    expected = rows.toPandas()
    groups = expected.groupby("g", dropna=False).id
    expected = expected.assign(
        position=groups.cumcount() + 1, group_size=groups.transform("size")
    )
    assert_rows_equal(with_group_row_number(rows, "g", ["id"]), expected)


def test_ties_get_average_rank(rows):
    expected = rows.toPandas()
    assert_rows_equal(
        with_average_rank(rows, "x", "rank"), expected.assign(rank=expected.x.rank())
    )


def test_repeated_rows_are_numbered_and_distributed_across_partitions(spark):
    repeated_df = repeat_rows(spark.range(3), lit([0, 2, 400_001])[col("id")])
    stats_df = repeated_df.groupBy("id").agg(
        count("*"), count_distinct("position"), F.max("position")
    )
    assert_rows_equal(stats_df, [(1, 2, 2, 2), (2, 400_001, 400_001, 400_001)])
    assert largest_partition_share(repeated_df) < 0.3


def test_count_ranks_include_ties_in_top_and_bottom(spark):
    users = create_local_dataframe(
        spark, [(1, 5), (2, 3), (3, 3), (4, 1)], "user_id INT, n_ratings BIGINT"
    )
    ranks = CountRanks.of(users)
    expected = [
        (1, 5, 4.0, 1, 4),
        (2, 3, 2.5, 2, 2),
        (3, 3, 2.5, 2, 2),
        (4, 1, 1.0, 4, 1),
    ]
    assert_rows_equal(ranks.attach(users), expected)
    assert_rows_equal(
        users.where(ranks.in_top(2)).select("user_id"), [(1,), (2,), (3,)]
    )
    assert_rows_equal(
        users.where(ranks.in_bottom(2)).select("user_id"), [(2,), (3,), (4,)]
    )
    assert users.where(ranks.in_bottom(-3)).isEmpty()


def test_rank_share_threshold_is_exclusive(spark):
    users = spark.range(1, 101).toDF("n_ratings")
    assert users.where(CountRanks.of(users).above_share_of_largest(0.29)).count() == 71


@given(counts=st.lists(st.integers(1, 12), min_size=1), pct=st.integers(1, 100))
def test_min_entities_to_reach_cumulative_share(counts, pct):
    cumulative_counts = np.cumsum(sorted(counts, reverse=True))
    expected = 1 + np.argmax(100 * cumulative_counts >= pct * sum(counts))
    assert CountRanks(*np.unique(counts, return_counts=True)).n_holding(pct) == expected


def test_box_plot_stats_are_exact(spark, rows):
    df = rows.select("g", tan(col("x") * 1.5).alias("x"))
    df = df.union(create_local_dataframe(spark, [("alone", 2.0)], "g STRING, x DOUBLE"))
    expected = []
    for group, x in df.toPandas().groupby("g", dropna=False).x:
        q1, median, q3 = x.quantile([0.25, 0.5, 0.75])
        inliers = x[x.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        stats = (
            len(x),
            q1,
            median,
            q3,
            inliers.min(),
            inliers.max(),
            len(x) - len(inliers),
        )
        expected.append((None if pd.isna(group) else group, *stats))
    assert_rows_equal(compute_box_plot_stats(df, "g", "x"), expected)


def test_top_shares_are_null_when_total_is_zero(spark):
    assert_rows_equal(
        compute_top_shares(spark.range(7), lit(0.0), [50]), [(50, 4, None, 0.0)]
    )
