from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if, expr

from halfstar.functions.scale import RATING_SCALE
from halfstar.operators import selection, splitting
from halfstar.plans.splits import three_way_split
from halfstar.plans.splits_sql import STRATIFIED_SPLIT, THREE_WAY_SPLIT
from halfstar.sources import tables, workspace
from halfstar.sources.dataset import RATING_SCHEMA, Dataset
from halfstar.sources.sizes import write_measured
from halfstar.sources.workspace import create_local_dataframe
from tests.support import assert_matches_sql, assert_rows_equal, write_tables


@given(st.lists(st.sampled_from(RATING_SCALE), min_size=1))
def test_strata_match_interpolated_quartiles(ratings):
    boundaries = np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))
    expected = {rating: max(np.sum(boundaries < rating), 1) for rating in ratings}
    assert splitting.compute_quartile_strata(Counter(ratings)) == expected


def test_split_is_independent_of_row_order_and_partitioning(spark, odd_dir):
    shuffled_df = (
        Dataset(spark, odd_dir)
        .history.repartition(5, "ts")
        .sortWithinPartitions("rating")
    )
    assert_matches_sql(
        splitting.materialize_three_way_split(shuffled_df), odd_dir, THREE_WAY_SPLIT
    )


def test_sample_is_unchanged_when_last_bucket_exceeds_collect_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_COLLECTED_KEYS", 0)
    split_df = splitting.stratified_sample(Dataset(spark, odd_dir).history)
    assert_matches_sql(split_df, odd_dir, STRATIFIED_SPLIT)


@pytest.mark.parametrize("n_copies", [30, 200_010])
def test_duplicate_rows_are_split_to_meet_holdout_quota(spark, n_copies):
    duplicates_df = spark.range(n_copies).selectExpr(
        "1L user_id", "2L item_id", "3D rating", "4L ts"
    )
    counts = (
        splitting.stratified_sample(duplicates_df).groupBy("stratum", "held").count()
    )
    assert_rows_equal(
        counts, [(1, True, n_copies // 10), (1, False, 9 * n_copies // 10)]
    )


@pytest.mark.parametrize("share", [0, 1])
def test_holdout_fraction_can_be_zero_or_one(spark, sample_dir, share):
    split_df = splitting.stratified_sample(Dataset(spark, sample_dir).history, share)
    assert_rows_equal(split_df.select("held").distinct(), [(bool(share),)])


def test_single_rating_users_are_reassigned_to_dev(spark):
    ratings = create_local_dataframe(
        spark, [(user, 1, 3.0, None) for user in range(20)], RATING_SCHEMA
    )
    counts = (
        splitting.assign_holdout_split(ratings).groupBy("split", "returned").count()
    )
    assert_rows_equal(counts, [("dev", True, 2), ("dev", False, 18)])


def test_unknown_validation_ids_raise_error(spark):
    rows = [(1, 1, "dev"), (1, 1, "validation"), (2, 1, "validation")]
    split_df = create_local_dataframe(
        spark, rows, "user_id BIGINT, item_id BIGINT, split STRING"
    )
    with pytest.raises(splitting.UnknownIdsError, match="1 users and 0 films"):
        splitting.require_known_ids(split_df)


def test_hash_holdout_samples_ten_percent_uniformly(spark):
    pairs = spark.range(200_000).selectExpr(
        "id DIV 400 AS user_id", "id % 400 AS item_id"
    )
    split_df = pairs.withColumn("held", splitting.is_holdout_by_hash())
    for group_expr in ("user_id", "item_id", "(user_id + item_id) % 10"):
        counts = (
            split_df.groupBy(expr(group_expr))
            .agg(count("*"), count_if("held"))
            .collect()
        )
        assert all(
            abs(n_holdout - n / 10) <= 1.5 * n**0.5 + 1 for _, n, n_holdout in counts
        )
    n_overlap = split_df.filter(
        col("held") & splitting.is_holdout_by_hash(seed=2)
    ).count()
    assert n_overlap == pytest.approx(2000, rel=0.1)


@pytest.mark.parametrize("max_collected", [0, 4096])
def test_selection_returns_key_at_each_rank(spark, monkeypatch, max_collected):
    monkeypatch.setattr(selection, "MAX_COLLECTED_KEYS", max_collected)
    keys = sorted([f"{n * n % 70_001:08x}" for n in range(300)] + ["0000abcd"] * 50)
    ranks = dict(enumerate([0, 1, 57, keys.index("0000abcd") + 20, len(keys)]))
    df = create_local_dataframe(
        spark, [(g, key) for g in ranks for key in keys], "g INT, key STRING"
    )
    actual = selection.select_keys_at_ranks(
        df, "g", "key", {g: (n, len(keys)) for g, n in ranks.items()}
    )
    assert actual == {
        group: (keys[n - 1], keys[:n].count(keys[n - 1]), keys.count(keys[n - 1]))
        for group, n in ranks.items()
        if n
    }
    with pytest.raises(ValueError, match="did the input change"):
        selection.select_keys_at_ranks(df, "g", "key", {0: (400, 400)})


def test_skewed_user_item_pair_is_split_by_timestamp(spark, tmp_path):
    timestamps = [None, -(2**63), 2**63 - 1, *range(-900, 9_000)]
    rows = [(1, 2, 3.0, ts) for ts in timestamps] + [
        (1, 2, 3.5, 100),
        (1, 2, 3.0, None),
    ] * 700
    data_dir = write_tables(tmp_path, ratings=rows)
    assert_matches_sql(three_way_split(spark, data_dir), data_dir, THREE_WAY_SPLIT)


def test_three_way_split_writes_ratings_once(spark, sample_dir, monkeypatch):
    write_sizes = []

    def spy_write(*args):
        write_sizes.append(write_measured(*args))
        return write_sizes[-1]

    for module in (tables, workspace):
        monkeypatch.setattr(module, "write_measured", spy_write)
    n_rows = three_way_split(spark, sample_dir).count()
    assert write_sizes[-1].n_rows == n_rows
    assert sum(size.n_rows for size in write_sizes[:-1]) < 0.25 * n_rows
