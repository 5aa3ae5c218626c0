import numpy as np
import pytest

from halfstar.operators.regression import CollinearFeaturesError
from halfstar.plans import regression, study
from halfstar.plans.common_sql import FEATURES
from tests import brute_force
from tests.odd_data import make_edge_case_tables
from tests.support import assert_rows_equal, job_name, write_tables


@pytest.fixture(scope="module")
def one_genre_dir(tmp_path_factory) -> str:
    """Write a dataset where all movies share one genre value, making ``genre_mean`` constant."""
    tables = make_edge_case_tables()
    tables["movies"] = [(item, title, None) for item, title, _ in tables["movies"]]
    return write_tables(tmp_path_factory.mktemp("one_genre"), **tables)


def test_coefficients_have_classical_standard_errors_and_p_values(spark, data_dir):
    rows = brute_force.compute_history_features(data_dir).dropna(subset="release_year")
    design = brute_force.build_design_matrix(rows)
    estimates = brute_force.fit_least_squares(rows)
    dof = len(rows) - 6
    variance = np.sum((rows.rating - design @ estimates) ** 2) / dof
    std_errors = np.sqrt(variance * np.sum(np.linalg.pinv(design) ** 2, axis=1))
    expected = [
        (
            term,
            estimate,
            se,
            estimate / se,
            brute_force.two_sided_t_pvalue(estimate / se, dof),
        )
        for term, estimate, se in zip(
            ("intercept", *FEATURES), estimates, std_errors, strict=True
        )
    ]
    result = regression.ols_coefficients(spark, data_dir).collect()
    assert_rows_equal(result, [(*row, len(rows)) for row in expected])
    assert all(row.p_value == 0 or row.p_value >= 1e-12 for row in result)


@pytest.mark.parametrize(
    "job",
    [
        regression.ols_coefficients,
        regression.ols_predictions,
        regression.ols_contributions,
        study.model_leaderboard,
        study.final_validation,
        study.train_only_leaderboard,
    ],
    ids=job_name,
)
def test_model_publishing_jobs_raise_on_collinear_feature(spark, one_genre_dir, job):
    with pytest.raises(CollinearFeaturesError, match="'genre_mean'"):
        job(spark, one_genre_dir)


def test_ablating_collinear_feature_leaves_rmse_unchanged(spark, one_genre_dir):
    sweep = regression.ols_ablation_sweep(spark, one_genre_dir)
    assert sweep.filter("dropped = 'genre_mean'").first().rmse_ratio == pytest.approx(1)
