"""DuckDB reference queries for the feature tables."""

from itertools import combinations

from halfstar.plans.common_sql import (
    FEATURES,
    HISTORY,
    PROBE,
    RATING_COLUMNS,
    RELEASE_YEAR,
    with_features,
    union,
)

RELEASE_YEAR_FEATURE = (
    f"SELECT item_id, title, {RELEASE_YEAR} AS release_year FROM movies"
)

RATING_FEATURES = f"""
    SELECT {RATING_COLUMNS}, title, genres, {", ".join(FEATURES)} FROM {with_features(HISTORY, HISTORY)}
"""

TRAIN_ONLY_FEATURES = f"SELECT {RATING_COLUMNS}, {', '.join(FEATURES)} FROM {with_features(PROBE, HISTORY)}"

USER_GENRE_FEATURE_FIRST = f"""
    SELECT {RATING_COLUMNS}, group_size,
           first_value(user_genre_mean) OVER (PARTITION BY user_id, genres ORDER BY item_id)
               AS user_genre_mean
    FROM {with_features(HISTORY, HISTORY)}
"""

_CORRELATIONS = [f"""
    SELECT '{a}' AS name_a, '{b}' AS name_b, count(*) AS n_rows,
           nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation
    FROM dated
    """ for a, b in combinations(sorted(["rating", *FEATURES]), 2)]

FEATURE_CORRELATIONS = f"""
    WITH dated AS MATERIALIZED (FROM {with_features(HISTORY, HISTORY)} WHERE release_year NOT NULL)
    {union(_CORRELATIONS)}
"""
