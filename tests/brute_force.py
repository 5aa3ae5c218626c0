"""Dense, single-machine reference implementations of the numeric jobs, based on their definitions."""

import io
import math
import re
import zipfile
from collections.abc import Sequence

import numpy as np
import pandas as pd

from halfstar.plans.common_sql import (
    FEATURES,
    HISTORY,
    POOLED_CTES,
    with_features,
    with_movie_columns,
)
from halfstar.plans.taste_sql import CRITICAL_USER_COHORT
from tests.support import connect_duckdb, frame

NO_GENRES = "<null>"


def compute_history_features(data_dir: str) -> pd.DataFrame:
    """Return the rating history with features computed from the history itself."""
    return frame(data_dir, f"FROM {with_features(HISTORY, HISTORY)}")


def compute_pooled_features(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the history and probe rows that have a release year, with features from both tables."""
    return tuple(
        frame(data_dir, f"WITH {POOLED_CTES} FROM {table} WHERE release_year NOT NULL")
        for table in ("fitted", "probed")
    )


def build_design_matrix(
    df: pd.DataFrame, features: Sequence[str] = FEATURES
) -> np.ndarray:
    """Build the design matrix with the intercept as the first column."""
    return np.column_stack([np.ones(len(df)), df[list(features)].to_numpy(float)])


def fit_least_squares(
    df: pd.DataFrame, features: Sequence[str] = FEATURES
) -> np.ndarray:
    """Return the OLS coefficients for ``rating``, fitted on rows that have a release year."""
    train_df = df[df.release_year.notna()]
    return np.linalg.lstsq(
        build_design_matrix(train_df, features), train_df.rating, rcond=None
    )[0]


def rmse(df: pd.DataFrame, predictions) -> float:
    """Return the root mean squared error of the predictions against ``rating``."""
    return math.sqrt(np.mean((df.rating - predictions) ** 2))


def two_sided_t_pvalue(t: float, dof: int) -> float:
    """Return the two-sided Student's t p-value from the finite series for integer ``dof``."""
    angle = math.atan(abs(t) / math.sqrt(dof))
    term, series = math.cos(angle) ** (dof % 2), 0.0
    for power in range(dof % 2, dof - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    scaled_series = math.sin(angle) * series
    return 1 - (2 / math.pi * (angle + scaled_series) if dof % 2 else scaled_series)


def build_b_spline_basis(x: np.ndarray, lo: float, hi: float) -> np.ndarray:
    """Evaluate ten uniform cubic B-splines as fourth differences of the truncated power basis."""
    knot_spacing = (hi - lo) / 7
    truncated_powers = (
        np.maximum(
            np.subtract.outer((np.asarray(x) - lo) / knot_spacing, np.arange(-3, 11)), 0
        )
        ** 3
    )
    return np.diff(truncated_powers, 4, axis=1) / 6


def fit_smoothing_spline(
    x: np.ndarray, y: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a penalised spline and return its values on an 80-point grid and its GCV score."""
    basis = build_b_spline_basis(x, x.min(), x.max())
    difference_matrix = np.diff(np.eye(10), 2, axis=0)
    normal_matrix = (
        basis.T @ basis + len(x) * penalty * difference_matrix.T @ difference_matrix
    )
    solution_matrix = np.linalg.solve(normal_matrix, basis.T)
    coefficients = solution_matrix @ y
    gcv_score = (
        np.sum((y - basis @ coefficients) ** 2)
        / (len(x) - np.trace(solution_matrix @ basis)) ** 2
    )
    return (
        build_b_spline_basis(np.linspace(x.min(), x.max(), 80), x.min(), x.max())
        @ coefficients,
        gcv_score,
    )


def fit_loess_at(x0: float, x: np.ndarray, y: np.ndarray) -> float | None:
    """Return the quadratic LOESS fit at ``x0``, or None with fewer than three distinct neighbours."""
    distances = np.abs(x - x0)
    bandwidth = np.sort(distances)[max(int(0.75 * len(x)), 1) - 1]
    in_window = distances < bandwidth
    if len(set(x[in_window])) < 3:
        return None
    weights = (1 - (distances[in_window] / bandwidth) ** 3) ** 3
    return float(np.polyfit(x[in_window] - x0, y[in_window], 2, w=np.sqrt(weights))[-1])


def build_cohort_matrix(data_dir: str, pivot_col: str) -> pd.DataFrame:
    """Pivot the critical cohort's ratings by genre string or movie, mean-imputed but not centred."""
    cohort_df = frame(
        data_dir, f"FROM {with_movie_columns(f'({CRITICAL_USER_COHORT})')}"
    )
    global_mean = frame(data_dir, f"FROM {HISTORY}").rating.mean()
    cohort_df = cohort_df.fillna({"genres": NO_GENRES})
    return cohort_df.pivot_table("rating", "user_id", pivot_col, "mean").fillna(
        global_mean
    )


def double_centre(matrix: pd.DataFrame) -> pd.DataFrame:
    """Subtract the row means from the matrix, then the column means."""
    row_centred = matrix.sub(matrix.mean(axis=1), axis=0)
    return row_centred - row_centred.mean(axis=0)


def compute_pca(matrix: pd.DataFrame) -> tuple[np.ndarray, pd.DataFrame]:
    """Return the PCA variances and loadings of the double-centred matrix, up to its rank."""
    _, singular_values, loadings = np.linalg.svd(
        double_centre(matrix), full_matrices=False
    )
    loadings = loadings[singular_values > 1e-8].T
    dominant_loadings = loadings[
        np.abs(loadings).argmax(axis=0), range(loadings.shape[1])
    ]
    variances = singular_values[singular_values > 1e-8] ** 2 / (len(matrix) - 1)
    return variances, pd.DataFrame(
        loadings * np.sign(dominant_loadings), matrix.columns
    )


def solve_exact_effects(df: pd.DataFrame, penalty: float = 5.0) -> list[tuple]:
    """Solve the full normal equations for the ridge-regularised user and item effects.

    Returns ``(entity, entity_id, n_ratings, raw_mean, adjusted_mean)`` tuples.
    """
    global_mean = df.rating.mean()
    ids = df[["user_id", "item_id"]].astype("category")
    indicators = pd.get_dummies(ids).to_numpy(float)
    normal_matrix = indicators.T @ indicators + penalty * np.eye(indicators.shape[1])
    effects = iter(
        np.linalg.solve(normal_matrix, indicators.T @ (df.rating - global_mean))
    )
    return [
        (
            entity,
            int(entity_id),
            len(ratings),
            float(ratings.mean()),
            float(global_mean + next(effects)),
        )
        for entity in ("user", "item")
        for entity_id, ratings in df.groupby(f"{entity}_id").rating
    ]


def min_kmeans_inertia(points: np.ndarray, k: int, restarts: int = 30) -> float:
    """Return the lowest k-means inertia across random restarts of Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    inertias = []
    for _ in range(restarts):
        centroids = rng.choice(unique_points, k, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)


def read_archive_lines(data_dir: str) -> list[tuple]:
    """Return ``(archive_id, member, line_no, raw_line)`` tuples, reading each member into memory."""
    lines = []
    for archive_id, _, content in (
        connect_duckdb(data_dir).sql("FROM rating_archives").fetchall()
    ):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content or b""))
        except zipfile.BadZipFile:
            continue
        for member in archive.namelist():
            if re.fullmatch(r"(.*/)?(ratings|movies)\.dat", member):
                decoded_lines = (
                    raw.decode(errors="replace")
                    for raw in archive.read(member).splitlines()
                )
                lines += [
                    (archive_id, member, *line)
                    for line in enumerate(decoded_lines, start=1)
                ]
    return sorted(lines)
