import random

import pytest

from halfstar.operators.id_sets import bitmap_cardinality
from halfstar.operators.tallies import MarginalCounts, aggregate_with_cardinalities
from halfstar.plans import profile, profile_sql
from halfstar.sources.dataset import RATING_SCHEMA
from halfstar.sources.workspace import create_local_dataframe
from tests.support import assert_matches_sql, assert_rows_equal, write_tables

# IDs at the int64 limits, on both sides of a bitmap word boundary, and with equal low 32 bits.
EDGE_IDS = [
    -(2**63),
    1 - 2**63,
    -65,
    -64,
    -1,
    0,
    1,
    31,
    32,
    63,
    64,
    2**32,
    2**32 + 63,
    2**63 - 1,
]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    ids = (
        EDGE_IDS
        + [rng.randrange(-(2**63), 2**63) for _ in range(20)]
        + list(range(100, 230))
    )
    pairs = [(a, b) for a in EDGE_IDS for b in EDGE_IDS[::2]]
    pairs += [(rng.choice(ids), rng.choice(ids[5:])) for _ in range(4000)]
    return [(*pair, rng.randint(1, 10) / 2, rng.choice([None, 1, 2])) for pair in pairs]


def test_grouped_cardinalities_are_exact_for_edge_case_ids(spark, rows):
    def count_distinct_keys(group: list[tuple]) -> list[int]:
        return [
            len({row[key_index] for row in group}) for key_index in (0, 1, slice(2))
        ]

    actual = aggregate_with_cardinalities(
        create_local_dataframe(spark, rows, RATING_SCHEMA).repartition(5), "ts"
    )
    groups = {ts: [row for row in rows if row[3] == ts] for ts in (None, 1, 2)}
    expected = [
        (ts, len(group), *count_distinct_keys(group), sum(row[2] for row in group))
        for ts, group in groups.items()
    ]
    assert_rows_equal(actual.drop("rating_squares"), expected)


def test_consecutive_user_ids_share_bitmap_word(spark):
    ratings = spark.range(-640, 640).selectExpr("id user_id", "1L item_id", "3D rating")
    users = MarginalCounts.of(ratings).users
    assert (users.count(), users.agg(bitmap_cardinality("bits")).first()[0]) == (
        20,
        1280,
    )


def test_profiles_match_sql_for_edge_case_ids(spark, rows, tmp_path):
    dirty_rows = rows + [
        (None, 0, 0.0, 1),
        (5, None, float("nan"), 1),
        (None, None, None, None),
    ]
    movies = [
        (-1, "Same", "Drama"),
        (2**63 - 1, "Same", "Comedy|Drama"),
        (0, None, "Romance"),
    ]
    data_dir = write_tables(tmp_path, ratings=dirty_rows, movies=movies)
    assert_matches_sql(
        profile.quick_facts(spark, data_dir), data_dir, profile_sql.QUICK_FACTS
    )
    summary = profile.rating_summary(spark, data_dir)
    assert_matches_sql(summary, data_dir, profile_sql.RATING_SUMMARY)
