"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries favour simplicity over scalability, using global windows, and share no logic with the
jobs. The query builders take table names or subqueries and return a subquery.
"""

from collections.abc import Sequence

SCALE = "(0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
PLAUSIBLE_TS = "ts BETWEEN 0 AND 4102444799"
RATED_AT = f"make_timestamp(CASE WHEN {PLAUSIBLE_TS} THEN ts END * 1000000)"
RELEASE_YEAR = r"try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER)"
FEATURES = ("item_mean", "user_mean", "genre_mean", "user_genre_mean", "release_year")
RATING_COLUMNS = "user_id, item_id, rating, ts"


def filter_valid(table: str) -> str:
    """Select rows with non-null user and item ids and a rating on the scale."""
    return f"(FROM {table} WHERE user_id NOT NULL AND item_id NOT NULL AND rating IN {SCALE})"


def with_movie_columns(rows: str) -> str:
    """Add ``title``, ``genres`` and ``release_year``."""
    return f"""(
        SELECT *, {RELEASE_YEAR} AS release_year FROM {rows} LEFT JOIN movies USING (item_id)
    )"""


def average_rank(value: str) -> str:
    """Return an expression for the ascending rank, with ties averaged."""
    return f"rank() OVER (ORDER BY {value}) + (count(*) OVER (PARTITION BY {value}) - 1) / 2"


def stratified_sample(rows: str, seed: int, holdout_divisor: int = 10) -> str:
    """Add ``stratum`` and the holdout flag ``held`` using stratified sampling."""
    return f"""(
        WITH cuts AS (
            SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS cuts FROM {rows}
        ), stratified AS (
            SELECT r.*, greatest(len([cut FOR cut IN cuts IF cut < rating]), 1)::INTEGER AS stratum
            FROM {rows} r, cuts
        )
        SELECT *, row_number() OVER (
            PARTITION BY stratum
            ORDER BY md5(concat_ws(':', {seed}, user_id, item_id)), ts NULLS FIRST, rating
        ) <= ceil(count(*) OVER (PARTITION BY stratum) / {holdout_divisor}) AS held
        FROM stratified
    )"""


def held_out(rows: str) -> str:
    """Add ``split``, 'dev' or 'validation', and ``returned`` for sampled rows moved back to dev."""
    return f"""(
        WITH draw AS MATERIALIZED {stratified_sample(rows, seed=1)}, checked AS (
            SELECT *, user_id IN (SELECT user_id FROM draw WHERE NOT held)
                  AND item_id IN (SELECT item_id FROM draw WHERE NOT held) AS known
            FROM draw
        )
        SELECT {RATING_COLUMNS}, if(held AND known, 'validation', 'dev') AS split,
               held AND NOT known AS returned
        FROM checked
    )"""


def assign_three_way_split(rows: str) -> str:
    """Add ``split``: 'train', 'test' or 'validation'."""
    return f"""(
        WITH first_draw AS MATERIALIZED {held_out(rows)},
             development AS (SELECT {RATING_COLUMNS} FROM first_draw WHERE split = 'dev')
        SELECT {RATING_COLUMNS}, if(held, 'test', 'train') AS split FROM {stratified_sample("development", seed=2)}
        UNION ALL
        SELECT {RATING_COLUMNS}, split FROM first_draw WHERE split = 'validation'
    )"""


def with_features(rows: str, reference_rows: str) -> str:
    """Add the five features and their rating counts, computing means over ``reference_rows``."""
    return f"""(
        WITH known AS {with_movie_columns(reference_rows)}
        SELECT r.*,
               coalesce(i.n, 0) AS item_ratings,
               coalesce(u.n, 0) AS user_ratings,
               coalesce(ug.n, 0) AS group_size,
               coalesce(i.mean, overall) AS item_mean,
               coalesce(u.mean, overall) AS user_mean,
               coalesce(g.mean, overall) AS genre_mean,
               if(ug.n >= 4, ug.mean, (item_mean + user_mean) / 2) AS user_genre_mean
        FROM (SELECT *, (SELECT avg(rating) FROM known) AS overall FROM {with_movie_columns(rows)}) r
        LEFT JOIN (SELECT item_id, count(*) n, avg(rating) mean FROM known GROUP BY ALL) i
            ON r.item_id = i.item_id
        LEFT JOIN (SELECT user_id, count(*) n, avg(rating) mean FROM known GROUP BY ALL) u
            ON r.user_id = u.user_id
        LEFT JOIN (SELECT genres, avg(rating) mean FROM known GROUP BY ALL) g
            ON r.genres IS NOT DISTINCT FROM g.genres
        LEFT JOIN (SELECT user_id, genres, count(*) n, avg(rating) mean FROM known GROUP BY ALL) ug
            ON r.user_id = ug.user_id AND r.genres IS NOT DISTINCT FROM ug.genres
    )"""


def least_squares(rows: str, features: Sequence[str] = FEATURES) -> str:
    """Fit a linear regression by Gauss-Jordan elimination on the covariance matrix.

    The subquery returns one row of ``b_intercept`` and ``b_FEATURE`` coefficients.
    """
    columns = [*features, "rating"]
    column_pairs = [(a, b) for a in features for b in columns]
    means = ", ".join(f"avg({name}) AS mean_{name}" for name in columns)
    covariances = ", ".join(f"covar_pop({a}, {b}) AS {a}__{b}" for a, b in column_pairs)
    system = f"(SELECT {means}, {covariances} FROM {rows} WHERE release_year NOT NULL)"
    for pivot in features:
        elimination_exprs = ", ".join(
            (
                f"s.{a}__{b} / s.{pivot}__{pivot} AS {a}__{b}"
                if a == pivot
                else f"s.{a}__{b} - s.{a}__{pivot} * s.{pivot}__{b} / s.{pivot}__{pivot} AS {a}__{b}"
            )
            for a, b in column_pairs
        )
        system = f"(SELECT * REPLACE ({elimination_exprs}) FROM {system} s)"
    coefficients = ", ".join(f"{name}__rating AS b_{name}" for name in features)
    mean_terms = " + ".join(f"{name}__rating * mean_{name}" for name in features)
    return f"(SELECT mean_rating - ({mean_terms}) AS b_intercept, {coefficients} FROM {system})"


def predicted(rows: str, train_rows: str, features: Sequence[str] = FEATURES) -> str:
    """Add ``prediction`` and ``clamped`` to feature rows, using a model fit on ``train_rows``."""
    terms = " + ".join(f"b_{name} * {name}" for name in features)
    return f"""(
        SELECT r.*, b_intercept + {terms} AS prediction,
               if(prediction NOT NULL, least(greatest(prediction, 0.5), 5), NULL) AS clamped
        FROM {rows} r, {least_squares(train_rows, features)}
    )"""


def features_without(excluded: str) -> list[str]:
    """Return all feature names except ``excluded``."""
    return [name for name in FEATURES if name != excluded]


def score(prediction: str) -> str:
    """Return the aggregate expressions for ``n_scored`` and ``rmse``."""
    return f"count({prediction}) AS n_scored, sqrt(avg((rating - ({prediction})) ** 2)) AS rmse"


def union(queries: Sequence[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


HISTORY = filter_valid("ratings")
PROBE = filter_valid("probe_ratings")
EVENTS = f"(SELECT DISTINCT * FROM {filter_valid('rating_events')})"
RATING_FACTS = with_movie_columns(HISTORY)

POOLED_CTES = f"""
    pooled AS (FROM {HISTORY} UNION ALL FROM {PROBE}),
    fitted AS MATERIALIZED {with_features(HISTORY, "pooled")},
    probed AS MATERIALIZED {with_features(PROBE, "pooled")}
"""
