from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from halfstar.functions.student import critical_t, two_sided_p_value
from tests import brute_force


@settings(deadline=None)
@given(t=st.floats(-60, 60), dof=st.integers(1, 3000))
def test_p_values_match_finite_series(t, dof):
    assert two_sided_p_value(t, dof) == pytest.approx(
        brute_force.two_sided_t_pvalue(t, dof), abs=1e-12
    )


@pytest.mark.parametrize("t", [0.0, 0.3, 2.0, 5.0])
def test_p_values_converge_to_normal_for_large_dof(t):
    assert two_sided_p_value(t, 3 * 10**12) == pytest.approx(
        2 * NormalDist().cdf(-t), rel=1e-8
    )


@pytest.mark.parametrize(
    ("dof", "tabulated"), [(1, 12.7062), (10, 2.2281), (10**12, 1.96)]
)
def test_critical_values(dof, tabulated):
    assert critical_t(dof) == pytest.approx(tabulated, abs=1e-4)
