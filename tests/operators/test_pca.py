import numpy as np
import pandas as pd
import pytest

from halfstar.functions.bands import (
    eigenvalues_by_rank,
    empty_band_matrix,
    tridiagonalise,
)


def random_matrix(n_rows: int, n_columns: int) -> np.ndarray:
    """Return a sparse random matrix with a dense first row and first column."""
    rng = np.random.default_rng(1)
    mask = rng.random((n_rows, n_columns)) < 0.1
    mask[0] = mask[:, 0] = True
    return rng.normal(-0.5, 1, mask.shape) * mask


@pytest.mark.parametrize(
    ("size", "width"), [(1, 1), (2, 3), (9, 1), (40, 7), (41, 8), (30, 64)]
)
def test_band_matrix_eigenvalues_match_dense_solver(size, width):
    rng = np.random.default_rng(size)
    lower = np.triu(np.tril(rng.normal(size=(size, size))), -width) * (
        rng.random(size) < 0.8
    )
    band = empty_band_matrix(size, width)
    nonzero_indices = np.nonzero(lower)
    band[nonzero_indices] = lower[nonzero_indices]
    actual = eigenvalues_by_rank(*tridiagonalise(band, width), np.arange(size))
    np.testing.assert_allclose(actual, np.linalg.eigvalsh(lower), atol=1e-12)
