import numpy as np
import pandas as pd
import pytest

from halfstar.plans import serving
from halfstar.plans.common_sql import HISTORY, PROBE, with_features
from halfstar.sources.tables import Store
from tests import brute_force
from tests.odd_data import make_edge_case_tables
from tests.support import assert_rows_equal, frame, write_tables


def top_k_unrated_items(data_dir: str, k: int, order_by: str = "score") -> pd.DataFrame:
    """Score every unrated pair of user and eligible item, and return the top ``k`` per user."""
    pairs = f"""(
        FROM (SELECT DISTINCT user_id FROM {HISTORY}),
             (SELECT item_id FROM {HISTORY} GROUP BY item_id HAVING count(*) >= 4)
        EXCEPT SELECT user_id, item_id FROM {HISTORY}
    )"""
    rows = frame(
        data_dir, f"FROM {with_features(pairs, HISTORY)} WHERE release_year NOT NULL"
    )
    coefficients = brute_force.fit_least_squares(
        brute_force.compute_history_features(data_dir)
    )
    rows["score"] = (brute_force.build_design_matrix(rows) * coefficients).sum(axis=1)
    rows = rows.sort_values([order_by, "item_id"], ascending=[False, True])
    rows["place"] = rows.groupby("user_id").cumcount() + 1
    return rows[rows.place <= k][["user_id", "place", "item_id", "score"]]


@pytest.mark.parametrize("k", [1, 10])
def test_recommendations_match_brute_force_top_k(spark, data_dir, k):
    assert_rows_equal(
        serving.top_recommendations(spark, data_dir, k=k),
        top_k_unrated_items(data_dir, k),
    )


def test_recommends_all_candidates_when_fewer_than_k(spark, odd_dir):
    assert_rows_equal(
        serving.top_recommendations(spark, odd_dir, k=500),
        top_k_unrated_items(odd_dir, 500),
    )


def test_recommendations_are_evaluated_against_popularity_baseline(spark, data_dir):
    sql = f"""
        SELECT user_id, item_id FROM {PROBE} SEMI JOIN {HISTORY} USING (user_id) WHERE rating >= 4
        EXCEPT SELECT user_id, item_id FROM {HISTORY}
    """
    relevant_by_user = frame(data_dir, sql).groupby("user_id").item_id.agg(set)

    def compute_ranking_metrics(recommendations: pd.DataFrame) -> tuple:
        ranked_by_user = recommendations.groupby("user_id").item_id.agg(list)
        metrics = []
        discounts = 1 / np.log2(np.arange(2, 12))
        for user, relevant in relevant_by_user.items():
            hits = [
                rank
                for rank, item in enumerate(ranked_by_user.get(user, []))
                if item in relevant
            ]
            ndcg = discounts[hits].sum() / discounts[: len(relevant)].sum()
            metrics.append((len(hits), len(hits) / 10, len(hits) / len(relevant), ndcg))
        n_hits = sum(row[0] for row in metrics)
        means = np.mean(metrics, axis=0)[1:].tolist()
        return len(relevant_by_user), n_hits, *means, recommendations.item_id.nunique()

    sort_columns = {"regression": "score", "popular": "item_ratings"}
    expected = [
        (method, *compute_ranking_metrics(top_k_unrated_items(data_dir, 10, column)))
        for method, column in sort_columns.items()
    ]
    assert_rows_equal(serving.evaluate_recommendations(spark, data_dir), expected)


def test_saved_predictor_is_reused_until_refit(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "output"
    baseline = serving.score_requested_pairs(spark, odd_dir, output_dir).collect()
    tables = make_edge_case_tables() | {
        "ratings": make_edge_case_tables(seed=8)["ratings"]
    }
    other_data_dir = write_tables(tmp_path / "other", **tables)

    assert_rows_equal(
        serving.score_requested_pairs(spark, other_data_dir, output_dir),
        baseline,
        tolerance=0,
    )
    assert_rows_equal(
        Store(spark, output_dir).table("predictions").read(), baseline, tolerance=0
    )
    refitted = serving.score_requested_pairs(
        spark, other_data_dir, output_dir, refit=True
    )
    assert set(refitted.collect()) != set(baseline)
