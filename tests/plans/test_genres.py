import numpy as np
import pytest

from halfstar.functions.films import MAIN_GENRES
from halfstar.plans import genres
from halfstar.plans.common_sql import RATING_FACTS, RATING_COLUMNS
from tests.brute_force import min_kmeans_inertia
from tests.support import assert_matches_sql, assert_rows_equal, frame, write_tables


def test_segments_cluster_similar_profiles(spark, data_dir, sample_dir):
    count_exprs = ", ".join(
        f"count(*) FILTER (contains(genres, '{genre}'))" for genre in MAIN_GENRES
    )
    sql = f"SELECT user_id, count(*), {count_exprs} FROM {RATING_FACTS} GROUP BY 1 ORDER BY 1"
    users = frame(data_dir, sql)
    result = genres.user_genre_segments(spark, data_dir).orderBy("user_id").toPandas()
    assert_rows_equal(result[["user_id", "n_ratings"]], users.iloc[:, :2])
    assert set(result.segment) == set(range(8))

    profiles = np.log1p(users.iloc[:, 2:])
    assert result.segment.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == result.segment) >= 0.95
    inertia = distances[np.arange(len(result)), result.segment].sum()
    assert inertia <= 1.25 * min_kmeans_inertia(profiles.to_numpy(), 8)
    if data_dir == sample_dir:
        assert inertia <= 0.2 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize("n_profiles", [1, 3])
def test_one_segment_per_profile_with_fewer_than_k_profiles(
    spark, tmp_path, n_profiles
):
    rows = [
        (user, 1, 3.0, 0) for user in range(6) for _ in range(1 + user % n_profiles)
    ]
    data_dir = write_tables(tmp_path, movies=[(1, "A", "Drama")], ratings=rows)
    result = genres.user_genre_segments(spark, data_dir).toPandas()
    assert (
        result.segment.nunique()
        == len(result.groupby(["n_ratings", "segment"]))
        == n_profiles
    )


def test_genre_pattern_supports_regex(spark, odd_dir):
    result = genres.ratings_matching_genre(spark, odd_dir, pattern="^Comedy|Noir")
    sql = f"""
        SELECT {RATING_COLUMNS}, title, genres FROM {RATING_FACTS}
        WHERE genres IN ('Comedy|Romance', 'Crime|Film-Noir|Mystery')
    """
    assert_matches_sql(result, odd_dir, sql)
