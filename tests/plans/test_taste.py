from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from halfstar.plans import taste
from halfstar.plans.taste_sql import USER_GENRE_MATRIX, USER_ITEM_MATRIX
from halfstar.sources.tables import Store
from tests.brute_force import double_centre, build_cohort_matrix, compute_pca
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    get_physical_plan,
    write_tables,
)

COMPONENT_JOBS = [
    taste.ols_with_factors,
    taste.pca_user_factors,
    taste.pca_item_scores,
    taste.pca_item_loadings,
    taste.pca_genre_loadings,
    taste.pca_extreme_loadings,
    taste.pca_item_variance,
    taste.pca_genre_variance,
]


class Run(NamedTuple):
    data_dir: str
    rows_of: Callable[[Callable], DataFrame]


def build_variance_rows(variances: np.ndarray) -> list[tuple]:
    variance_ratios = variances / variances.sum()
    stats = np.column_stack(
        [np.sqrt(variances), variance_ratios, variance_ratios.cumsum()]
    ).tolist()
    return [(component, *row) for component, row in enumerate(stats, start=1)]


def compute_user_scores(data_dir: str, k: int, column: str = "genres") -> pd.DataFrame:
    matrix = build_cohort_matrix(data_dir, column)
    scores = (double_centre(matrix) @ compute_pca(matrix)[1]).reindex(
        columns=range(k), fill_value=0.0
    )
    return scores.rename(columns=lambda index: f"pc{index + 1}").reset_index()


def test_user_factors_are_saved(spark, odd_dir, tmp_path):
    taste.pca_user_factors(spark, odd_dir, tmp_path)
    assert_rows_equal(
        Store(spark, tmp_path).table("user_factors").read(),
        compute_user_scores(odd_dir, 13),
    )


def test_saved_factors_are_reused_and_all_zero_factors_excluded(
    spark, sample_dir, tmp_path
):
    store = Store(spark, tmp_path)
    zero_factors = {f"pc{component}": lit(0.0) for component in range(1, 14)}
    store.table("user_factors").write(
        spark.range(50).toDF("user_id").withColumns(zero_factors)
    )
    taste.ols_with_factors(spark, sample_dir, tmp_path)
    baseline_rmse, factor_rmse = (
        row.rmse for row in store.table("factor_results").read().collect()
    )
    assert factor_rmse == pytest.approx(baseline_rmse, rel=1e-12)


def test_factors_are_recomputed_when_too_few_are_saved(spark, sample_dir, tmp_path):
    taste.pca_user_factors(spark, sample_dir, tmp_path, k=2)
    assert taste.ols_with_factors(spark, sample_dir, tmp_path).count() == 2
    assert_rows_equal(
        Store(spark, tmp_path).table("user_factors").read(),
        compute_user_scores(sample_dir, 13),
    )


def test_cohort_matrices_match_sql_when_ratings_are_skewed_to_one_user(
    spark, tmp_path, no_broadcast
):
    rating_counts = (
        {0: 600} | dict.fromkeys(range(1, 7), 200) | dict.fromkeys(range(10, 110), 1)
    )
    ratings = [
        (user, (user * 50 + i) % 600, 0.5 + i % 3, 0)
        for user, n in rating_counts.items()
        for i in range(n)
    ]
    movies = [(item, f"Film {item}", f"Genre {item}") for item in range(590)]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=movies)

    dense = taste.user_genre_matrix(spark, data_dir)
    assert_matches_sql(dense, data_dir, USER_GENRE_MATRIX)
    assert get_physical_plan(dense).index("Generate inline") < get_physical_plan(
        dense
    ).index("Exchange")

    cells = taste.user_item_cells(spark, data_dir).drop("item_id")
    columns = "user_id, unnest(positions), unnest(titles), unnest(cells), row_mean"
    assert_rows_equal(
        cells, frame(data_dir, f"SELECT {columns} FROM ({USER_ITEM_MATRIX})")
    )
    assert cells.count() == 1_800
