import numpy as np
import pytest

from halfstar.operators.regression import CollinearFeaturesError, Moments
from tests import brute_force

ORIGINS = {"rating": 0.0, "a": 0.0, "far": 1e6, "twin": 0.0, "constant": 0.0}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(5000).selectExpr(
        "id % 3 AS part",
        "IF(id = 7, NULL, sin(id)) AS a",
        "1e6 + cos(3 * id) AS far",
        "2 * a + far - 1e6 AS twin",
        "1D / 3 AS constant",
        "4 * sin(id) - (far - 1e6) + sin(id * id) AS rating",
    )


@pytest.fixture(scope="module")
def moments(rows):
    return Moments.of(rows, ORIGINS)


def test_fit_drops_rows_with_nulls_and_is_stable_with_large_offset(rows, moments):
    complete = rows.toPandas().dropna()
    design = brute_force.build_design_matrix(
        complete.assign(far=complete.far - 1e6), ["a", "far"]
    )
    _, *slopes = np.linalg.lstsq(design, complete.rating, rcond=None)[0]
    assert moments.n_rows == 4999
    np.testing.assert_allclose(
        list(moments.fit(["a", "far"]).weights.values()), slopes, rtol=1e-11
    )


@pytest.mark.parametrize("redundant", ["twin", "constant"])
def test_collinear_feature_raises_if_strict_else_gets_zero_weight(moments, redundant):
    with pytest.raises(CollinearFeaturesError) as exc_info:
        moments.fit(["a", "far", redundant])
    assert exc_info.value.feature == redundant
    lenient_fit = moments.fit(["a", "far", redundant], strict=False)
    assert lenient_fit.estimates() == moments.fit(["a", "far"]).estimates() | {
        redundant: 0
    }


def test_merged_group_moments_match_global_moments(rows, moments):
    total = sum(
        Moments.by_group(rows, "part", ORIGINS).values(), Moments.empty(list(ORIGINS))
    )
    assert total.n_rows == moments.n_rows
    np.testing.assert_allclose(total.means, moments.means, atol=1e-9)
    np.testing.assert_allclose(total.scatter, moments.scatter, atol=1e-6)
    assert total.correlation("a", "constant") is None
