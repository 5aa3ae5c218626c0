import math

import numpy as np

from halfstar.plans import diagnostics
from tests import brute_force
from tests.support import assert_rows_equal


def test_calibration_spline_is_no_worse_than_linear_fit(spark, data_dir):
    history, probe = brute_force.compute_pooled_features(data_dir)
    probe["prediction"] = brute_force.build_design_matrix(
        probe
    ) @ brute_force.fit_least_squares(history)
    curve = diagnostics.calibration_curve(spark, data_dir).toPandas()
    expected = (
        probe.groupby("rating").prediction.agg(["size", "mean", "std"]).reset_index()
    )
    assert_rows_equal(curve.drop(columns="fit"), expected)

    spline_fit = probe.rating.map(curve.set_index("rating").fit)
    linear_fit = np.polyval(np.polyfit(probe.rating, probe.prediction, 1), probe.rating)
    assert np.sum((probe.prediction - spline_fit) ** 2) <= np.sum(
        (probe.prediction - linear_fit) ** 2
    )


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    rows = brute_force.compute_history_features(data_dir).dropna(subset="release_year")
    predictions = brute_force.build_design_matrix(rows) @ brute_force.fit_least_squares(
        rows
    )
    result = diagnostics.approx_prediction_quartiles(spark, data_dir).collect()
    assert {row.rating for row in result} == set(rows.rating)
    for rating, n_scored, *quartiles in result:
        sorted_preds = np.sort(predictions[rows.rating == rating])
        assert n_scored == len(sorted_preds)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            lower_bound = sorted_preds[
                max(math.floor((quantile - 0.01) * n_scored) - 1, 0)
            ]
            upper_bound = sorted_preds[
                min(math.ceil((quantile + 0.01) * n_scored), n_scored - 1)
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
