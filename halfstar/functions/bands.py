"""Eigenvalue routines for symmetric band matrices small enough for a single process."""

import numpy as np
from numpy.lib.stride_tricks import as_strided


def empty_band_matrix(size: int, width: int) -> np.ndarray:
    """Allocate a square matrix storing only ``2 * width`` lower and ``width`` upper diagonals.

    The result supports normal slicing, but entries outside that band must not be accessed.
    """
    buffer = np.zeros(size * (3 * width + 1))
    itemsize = buffer.itemsize
    return as_strided(
        buffer[2 * width :], (size, size), (3 * width * itemsize, itemsize)
    )


def tridiagonalise(band: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the diagonal and subdiagonal of a tridiagonal matrix with the same eigenvalues.

    Overwrites ``band``. Each column is eliminated with one Householder reflection, followed by
    bulge chasing, so the bandwidth never exceeds ``2 * width`` (Lang 1993).
    """
    size = len(band)
    for offset in range(1, min(width + 1, size)):
        indices = np.arange(size - offset)
        band[indices, indices + offset] = band[indices + offset, indices]
    for column in range(size - 2):
        left = column
        for top in range(column + 1, size - 1, width):
            span = slice(top, top + width)
            below = slice(top + width, top + 2 * width)
            left_blk = band[span, left:top]
            diag_blk = band[span, span]
            lower_blk = band[below, span]
            reflector = _householder_vector(left_blk[:, 0])
            left = top
            left_blk -= np.outer(reflector, reflector @ left_blk)
            lower_blk -= np.outer(lower_blk @ reflector, reflector)
            # Restore symmetry: the previous sweep updated the last row but not the last column.
            diag_blk[:, -1] = diag_blk[-1]
            matvec = diag_blk @ reflector
            factors = np.array(
                [reflector, matvec - (matvec @ reflector / 2) * reflector]
            )
            diag_blk -= factors.T @ factors[::-1].copy()
    return band.diagonal().copy(), band.diagonal(-1).copy()


def eigenvalues_by_rank(
    diagonal: np.ndarray, subdiagonal: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Find the eigenvalues of a tridiagonal matrix at the given zero-based ranks by bisection.

    The number of negative pivots of a shifted matrix equals the number of eigenvalues below the
    shift (Sturm count).
    """
    radius = np.abs(diagonal).max() + 2 * np.abs(subdiagonal).max(initial=0)
    subdiag_squares = np.maximum(subdiagonal**2, np.finfo(float).tiny)
    low = np.full(len(ranks), -radius)
    high = np.full(len(ranks), radius)
    for _ in range(np.finfo(float).nmant + 4):
        shifts = (low + high) / 2
        pivots = diagonal[0] - shifts
        n_below = np.signbit(pivots).astype(np.int64)
        # A zero pivot is safe: the next pivot is infinite, and the recurrence then recovers.
        with np.errstate(divide="ignore", over="ignore"):
            for diag_entry, subdiag_square in zip(
                diagonal[1:], subdiag_squares, strict=True
            ):
                pivots = diag_entry - shifts - subdiag_square / pivots
                n_below += np.signbit(pivots)
        is_above = n_below > ranks
        low = np.where(is_above, low, shifts)
        high = np.where(is_above, shifts, high)
    return (low + high) / 2


def _householder_vector(column: np.ndarray) -> np.ndarray:
    """Return ``v`` such that the reflection ``I - v v'`` zeroes all but the first entry."""
    if not (scale := np.abs(column).max()):
        return np.zeros(len(column))
    reflector = column / scale
    reflector[0] += np.copysign(np.sqrt(reflector @ reflector), reflector[0])
    return reflector * np.sqrt(2 / (reflector @ reflector))
