"""Student's t-distribution, for p-values and confidence bands."""

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)


def two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of the statistic ``t`` with ``dof`` degrees of freedom."""
    return _upper_tail_mass(math.atan(abs(t) / math.sqrt(dof)), dof) / _upper_tail_mass(
        0.0, dof
    )


def critical_t(dof: int, confidence: float = 0.95) -> float:
    """Return the half-width of a two-sided confidence interval, in standard errors."""
    target_mass = (1 - confidence) * _upper_tail_mass(0.0, dof)
    lo, hi = 0.0, math.pi / 2
    for _ in range(70):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if _upper_tail_mass(mid, dof) > target_mass else (lo, mid)
    return math.sqrt(dof) * math.tan(lo)


def _upper_tail_mass(angle: float, dof: int) -> float:
    """Compute the unnormalised upper tail mass at ``t = sqrt(dof) * tan(angle)``.

    As a function of the angle, the density is ``cos ** (dof - 1)``. It is smooth and negligible
    beyond ``12 / sqrt(dof)``, so a single quadrature rule works for ``dof`` from one to trillions.
    """
    half_width = min(math.pi / 2 - angle, 12 / math.sqrt(dof)) / 2
    angles = angle + half_width * (_NODES + 1)
    density = np.exp(-(dof - 1) / 2 * np.log1p(np.tan(angles) ** 2))
    return float(half_width * _WEIGHTS @ density)
