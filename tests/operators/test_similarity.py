import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.functions import products
from halfstar.functions.products import Entries, iter_sparse_products, row_dot_products
from halfstar.operators import similarity
from halfstar.plans.serving import similar_films
from halfstar.plans.serving_sql import SIMILAR_FILMS
from halfstar.sources.dataset import RATING_SCHEMA
from halfstar.sources.workspace import create_local_dataframe
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    write_tables,
)


@settings(deadline=None, max_examples=50)
@given(st.integers(0, 60), st.integers(0, 60), st.integers(0, 10**6))
def test_row_dot_products_match_dense_matmul(n_left, n_right, seed):
    rng = np.random.default_rng(seed)
    densities = rng.random(80) ** 4
    column_ids = rng.integers(-(2**63), 2**63, 80)
    a, b = (
        rng.normal(size=(n, 80)) * (rng.random((n, 80)) < densities)
        for n in (n_left, n_right)
    )
    operands = [
        Entries(np.nonzero(m)[0], column_ids[np.nonzero(m)[1]], m[m != 0])
        for m in (a, b)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(products, "_COLUMNS_AT_ONCE", 7)
        patch.setattr(products, "_PRODUCTS_AT_ONCE", 20)
        np.testing.assert_allclose(
            row_dot_products(*operands, (n_left, n_right)), a @ b.T, atol=1e-12
        )


def test_similar_items_break_ties_by_lowest_id(spark):
    # Each user's mean is 3. Films 1, 2 and 9 have identical ratings, films 3 to 5 deviate from the
    # mean in the opposite direction, and film 6 is always rated at the mean.
    signs = {9: 1, 2: 1, 1: 1, 3: -1, 4: -1, 5: -1, 6: 0}
    rows = [
        (user, film, 3 + sign * deviation, None)
        for user, deviation in enumerate([1.0, -1.0, 2.0, 0.0])
        for film, sign in signs.items()
    ]
    ratings = create_local_dataframe(spark, rows, RATING_SCHEMA)
    nearest_neighbours = {1: 2, 2: 1, 9: 1, 3: 4, 4: 3, 5: 3}
    expected = [
        (film, 1, neighbour, 4, 1.0) for film, neighbour in nearest_neighbours.items()
    ]
    assert_rows_equal(similarity.find_similar_items(ratings, k=1), expected)
    assert similarity.find_similar_items(ratings, min_common=5).isEmpty()


def test_small_tiles_and_slices_match_sql(spark, tmp_path, monkeypatch, no_broadcast):
    monkeypatch.setattr(similarity, "BLOCK_FILMS", 16)
    monkeypatch.setattr(similarity, "SLICE_RATINGS", 700)
    rng = random.Random(0)
    films = [-(2**63), 2**63 - 1, *range(-20, 50)]
    pairs = [
        (user, film) for user in range(150) for film in rng.sample(films, 1 + user % 17)
    ]
    pairs += [(user, 7) for user in range(900)] + [(0, film) for film in films * 9]
    rows = [(*pair, rng.randint(1, 10) / 2, 0) for pair in pairs]
    data_dir = write_tables(
        tmp_path, ratings=rows, movies=[(7, "Same", ""), (8, "Same", "")]
    )
    assert_matches_sql(similar_films(spark, data_dir), data_dir, SIMILAR_FILMS)


def test_skewed_films_and_users_are_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SLICE_RATINGS", 500)
    hot_film = spark.range(1, 5000).selectExpr("id user_id", "1L position")
    cells = hot_film.union(spark.range(1, 2000).selectExpr("0L", "id"))
    tiles = similarity._assign_to_tiles(
        cells.selectExpr("*", "position item_id", "1D value"), 100
    )
    task_sizes = (
        tiles.selectExpr("*", "size(cells) AS n")
        .groupBy("left", "right", "slice")
        .sum("n")
    )
    assert max(row[-1] for row in task_sizes.collect()) < 800


def test_tiles_read_blocks_without_shuffle_or_broadcast(spark):
    cells = spark.range(600).selectExpr(
        "id DIV 30 user_id", "id % 30 item_id", "1D value"
    )
    tiles = similarity._assign_to_tiles(cells, 10)
    assert "Exchange" not in get_physical_plan(tiles)
    assert tiles.count() == 6


@pytest.mark.parametrize("spacing", [1, 2**26])
def test_iter_sparse_products_matches_dense_matmul(monkeypatch, spacing):
    monkeypatch.setattr(products, "_SORTED_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    a, b = (rng.normal(size=(40, n)) * (rng.random((40, n)) < 0.3) for n in (25, 17))
    operands = [
        Entries(np.nonzero(m)[1] * spacing, np.nonzero(m)[0], m[m != 0]) for m in (a, b)
    ]
    sums, counts = np.zeros((2, 25, 17))
    for cells, n_terms in iter_sparse_products(*operands, min_terms=3):
        indices = cells.rows // spacing, cells.columns // spacing
        sums[indices], counts[indices] = cells.values, n_terms
    n_common = (a != 0).T.astype(int) @ (b != 0)
    np.testing.assert_array_equal(counts, n_common * (n_common >= 3))
    np.testing.assert_allclose(sums, a.T @ b * (n_common >= 3), atol=1e-12)
