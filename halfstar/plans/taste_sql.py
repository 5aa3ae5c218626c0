"""DuckDB SQL queries for the critical cohort and its user-genre and user-item matrices."""

from halfstar.plans.common_sql import (
    HISTORY,
    RATING_COLUMNS,
    average_rank,
    with_movie_columns,
)

_OVERALL_MEAN = f"(SELECT avg(rating) FROM {HISTORY})"

CRITICAL_USER_COHORT = f"""
    WITH users AS (
        SELECT user_id, avg(rating) AS user_mean, {average_rank("count(*)")} AS activity_rank
        FROM {HISTORY} GROUP BY user_id
    )
    SELECT {RATING_COLUMNS}, user_mean, activity_rank FROM {HISTORY} JOIN users USING (user_id)
    WHERE user_mean < 3 AND 10 * activity_rank > 9 * (SELECT max(activity_rank) FROM users)
"""

USER_GENRE_MATRIX = f"""
    WITH cohort AS ({CRITICAL_USER_COHORT}), rated AS (
        SELECT user_id, genres, avg(rating) AS mean FROM {with_movie_columns("cohort")} GROUP BY ALL
    ), grid AS (
        FROM (SELECT DISTINCT user_id FROM rated), (SELECT DISTINCT genres FROM rated)
    ), filled AS (
        SELECT g.*, mean NOT NULL AS observed, coalesce(mean, {_OVERALL_MEAN}) AS cell
        FROM grid g
        LEFT JOIN rated r ON g.user_id = r.user_id AND g.genres IS NOT DISTINCT FROM r.genres
    )
    SELECT *, cell - avg(cell) OVER (PARTITION BY user_id) AS centered FROM filled
"""

USER_ITEM_MATRIX = f"""
    WITH cohort AS ({CRITICAL_USER_COHORT}), rated AS (
        SELECT user_id, item_id, title, avg(rating) AS cell,
               dense_rank() OVER (ORDER BY item_id) - 1 AS place,
               count(DISTINCT item_id) OVER () AS n_columns
        FROM {with_movie_columns("cohort")} GROUP BY user_id, item_id, title
    )
    SELECT user_id, n_columns, list(place ORDER BY place) AS positions,
           list(cell ORDER BY place) AS cells, list(title ORDER BY place) AS titles,
           (sum(cell) + (n_columns - count(*)) * {_OVERALL_MEAN}) / n_columns AS row_mean
    FROM rated GROUP BY user_id, n_columns
"""
