import pytest

from halfstar.operators.features import FEATURES, FeatureMeans
from halfstar.sources.dataset import SCHEMAS, select_movie_attributes
from halfstar.sources.workspace import create_local_dataframe
from tests.support import assert_rows_equal

MOVIES = [
    (1, "Alpha (1995)", "Drama"),
    (2, "Beta: Part 2 (1999)", "Drama"),
    (3, "2001 Nights (1968)", "Drama"),
    (4, "Delta (1984) (2004)", "Drama"),
    (5, "Echo (2005)", "Horror"),
    (6, "Echo (2005)", "Comedy|Horror"),
    (7, "Unrated (2010)", "Horror"),
]
# user_id, item_id and rating, followed by the five hand-computed feature values.
EXPECTED_FEATURES = [
    (1, 1, 5.0, 4.0, 3.5, 3.5, 4.00, 1995),
    (1, 2, 4.0, 3.0, 3.5, 3.5, 4.00, 1999),
    (1, 3, 4.0, 3.5, 3.5, 3.5, 4.00, 1968),
    (1, 4, 3.0, 3.0, 3.5, 3.5, 4.00, 1984),
    (1, 5, 1.5, 1.0, 3.5, 1.0, 2.25, 2005),
    (2, 1, 4.0, 4.0, 3.0, 3.5, 3.50, 1995),
    (2, 2, 2.0, 3.0, 3.0, 3.5, 3.00, 1999),
    (2, 3, 3.0, 3.5, 3.0, 3.5, 3.25, 1968),
    (3, 1, 3.0, 4.0, 2.0, 3.5, 3.00, 1995),
    (3, 5, 0.5, 1.0, 2.0, 1.0, 1.50, 2005),
    (3, 6, 2.5, 3.0, 2.0, 3.0, 2.50, 2005),
    (4, 6, 3.5, 3.0, 3.5, 3.0, 3.25, 2005),
]


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [row[:3] for row in EXPECTED_FEATURES]
    return create_local_dataframe(
        spark, rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE"
    )


@pytest.fixture(scope="module")
def films(spark):
    return select_movie_attributes(
        create_local_dataframe(spark, MOVIES, SCHEMAS["movies"])
    )


def test_user_genre_mean_requires_at_least_four_ratings(ratings, films):
    features_df = FeatureMeans.learn(ratings, films).apply(ratings)
    assert_rows_equal(
        features_df.select(*ratings.columns, *FEATURES), EXPECTED_FEATURES
    )


def test_min_group_size_can_be_lowered(ratings, films):
    features_df = FeatureMeans.learn(ratings, films, min_group_size=3).apply(ratings)
    assert_rows_equal(
        features_df.filter("user_id = 2").select("user_genre_mean"), [(3.0,)] * 3
    )


def test_unseen_users_and_items_fall_back_to_global_mean(spark, ratings, films):
    pairs = create_local_dataframe(
        spark, [(9, 1), (3, 7), (None, 99)], "user_id BIGINT, item_id BIGINT"
    )
    features_df = FeatureMeans.learn(ratings, films).apply(pairs)
    expected = [
        (4.0, 3.0, 3.5, 3.5, 1995, 3, 0),
        (3.0, 2.0, 1.0, 2.5, 2010, 0, 3),
        (3.0, 3.0, 3.0, 3.0, None, 0, 0),
    ]
    assert_rows_equal(
        features_df.select(*FEATURES, "item_ratings", "user_ratings"), expected
    )
