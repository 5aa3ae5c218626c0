"""Check jobs against hand-computed results for ties and boundary values."""

import hashlib
from datetime import UTC, datetime
from itertools import count

from halfstar.plans import maintenance, popularity, profile, regression
from tests.support import assert_rows_equal, write_tables


def test_quick_facts(spark, tmp_path):
    movies = [
        (1, "Beta", "Drama"),
        (2, "Alpha", "Dark Comedy|drama"),
        (3, "Alpha", None),
    ]
    item_ratings = {
        1: [3.0, 3.0, 0.0],
        2: [5.0, 4.0],
        3: [2.0],
        9: [1.0, None, None, None],
    }
    ratings = [
        (n or None, item, x, 0)
        for item, xs in item_ratings.items()
        for n, x in enumerate(xs)
    ]
    summary = profile.quick_facts(
        spark, write_tables(tmp_path, movies=movies, ratings=ratings)
    )
    # Ties break in ascending order: 'Alpha' beats 'Beta', and of the ratings seen once, 5 is dropped.
    assert_rows_equal(
        summary,
        [(10, 6, 1, 2, 4, 3, 3, 2, 0, 0, "Alpha", 3, [3.0, 0.0, 1.0, 2.0, 4.0])],
    )


def test_calendar_means(spark, tmp_path):
    new_year_ts = 1_672_531_200
    # The first second of 1970 (Thursday), the last of 2022 (Saturday) and the first of 2023.
    ratings_with_ts = [
        (1.0, 0),
        (2.0, new_year_ts - 1),
        (3.0, new_year_ts),
        (5.0, -1),
        (5.0, 4_102_444_800),
    ]
    data_dir = write_tables(tmp_path, ratings=[(1, 1, *row) for row in ratings_with_ts])
    expected = [("year", 1970, 1, 1.0, 0.5), ("year", 2022, 1, 2.0, 1.0)]
    expected += [
        ("year", 2023, 1, 3.0, 1.5),
        ("month", 1, 2, 2.0, 1.0),
        ("month", 12, 1, 2.0, 1.0),
    ]
    expected += [
        ("weekday", day, 1, x, x / 2) for day, x in ((5, 1.0), (7, 2.0), (1, 3.0))
    ]
    assert_rows_equal(profile.calendar_means(spark, data_dir), expected)


def test_rating_on_bin_edge_falls_into_lower_bin(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ratings=[(1, 1, x, 0) for x in (1.0, 1.5, 1.5, 3.5, 4.0)]
    )
    expected = [(1, 0.5, 1.5, 3), (2, 1.5, 2.5, 0), (3, 2.5, 3.5, 1), (4, 3.5, 4.5, 1)]
    assert_rows_equal(profile.rating_histogram(spark, data_dir, n_bins=4), expected)


def test_tied_titles_are_in_both_head_and_tail(spark, tmp_path):
    item_stats = {1: (3, 5.0), 2: (2, 4.0), 3: (2, 3.0), 4: (1, 2.0)}
    ratings = [
        (user, item, x, 0) for item, (n, x) in item_stats.items() for user in range(n)
    ]
    data_dir = write_tables(
        tmp_path, ratings=ratings, movies=[(i, str(i), "") for i in item_stats]
    )
    expected = [
        ("all", 4, 3.5, (5 / 3) ** 0.5),
        ("top_2", 3, 4.0, 1.0),
        ("rest", 3, 3.0, 1.0),
    ]
    assert_rows_equal(popularity.title_head_tail(spark, data_dir, heads=[2]), expected)


def test_upsert_catalogue(spark, tmp_path):
    movies = [
        (1, "One", "Drama"),
        (2, "Two", None),
        (3, "Three", "War"),
        (4, "Four", "War"),
    ]
    lines = [
        (9, "1::One::Drama"),
        (8, "1::Old::Drama"),
        (1, "2::Two"),
        (2, " 03::Three ::War"),
    ]
    lines += [(3, "5::Five::a::b"), (4, "x::Bad::War")]
    data_dir = write_tables(tmp_path, movies=movies, movie_lines=lines)
    expected = [
        (1, "One", "Drama", "kept"),
        (2, "Two", "", "updated"),
        (4, "Four", "War", "kept"),
    ]
    expected += [(3, "Three ", "War", "updated"), (5, "Five", "a::b", "inserted")]
    assert_rows_equal(maintenance.upsert_catalogue(spark, data_dir), expected)


def test_upsert_ratings(spark, tmp_path):
    ratings = [(1, 1, 2.0, 10), (1, 1, 3.0, 10), (2, 1, 5.0, 10), (3, 1, 5.0, None)]
    events = [
        (1, 1, 1, 5.0, 9),
        (2, 2, 1, 1.0, 10),
        (3, 3, 1, 1.0, -1),
        (4, 1, 1, 9.0, 99),
    ]
    events += [(6, 4, 1, 1.0, 7), (5, 4, 1, 4.0, 7), (7, 4, 1, 4.5, None)]
    received_events = [(*event, datetime(2025, 1, 1, tzinfo=UTC)) for event in events]
    data_dir = write_tables(tmp_path, ratings=ratings, rating_events=received_events)
    expected = [(1, 1, 3.0, 10, None, "kept"), (2, 1, 1.0, 10, 2, "updated")]
    expected += [(3, 1, 1.0, -1, 3, "updated"), (4, 1, 1.0, 7, 6, "inserted")]
    assert_rows_equal(maintenance.upsert_ratings(spark, data_dir), expected)


def test_cross_validation_excludes_held_out_fold_from_training(spark, tmp_path):
    def find_pair_in_fold(fold: int) -> tuple[int, int]:
        hashes = (
            (key, hashlib.md5(f"1:{key}:{key}".encode()).hexdigest()) for key in count()
        )
        return next(
            (key, key) for key, digest in hashes if int(digest[:8], 16) % 5 == fold
        )

    ratings = [(*find_pair_in_fold(fold), fold + 1.0, 0) for fold in range(5)]
    movies = [(item, "Film (2000)", "Drama") for _, item, _, _ in ratings]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=movies)
    # Each held-out user and item is unseen in training, so the prediction is the training mean.
    expected = [
        (fold, 4, 1, rmse) for fold, rmse in enumerate([2.5, 1.25, 0.0, 1.25, 2.5])
    ]
    assert_rows_equal(regression.cross_validated_rmse(spark, data_dir), expected)
