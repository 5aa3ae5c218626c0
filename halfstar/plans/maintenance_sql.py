"""DuckDB reference queries for the first run of each maintenance job."""

from halfstar.plans.common_sql import (
    EVENTS,
    HISTORY,
    RATING_COLUMNS,
    with_movie_columns,
)
from halfstar.plans.ingest_sql import READ_ITEMS

UPSERT_CATALOGUE = f"""
    WITH delivered AS (
        FROM ({READ_ITEMS}) WHERE item_id NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id)
    )
    SELECT item_id, coalesce(d.title, m.title) AS title, coalesce(d.genres, m.genres) AS genres,
           CASE WHEN m.item_id IS NULL THEN 'inserted'
                WHEN d.item_id IS NULL OR (d.title = m.title AND d.genres = m.genres) THEN 'kept'
                ELSE 'updated' END AS outcome
    FROM movies m FULL JOIN delivered d USING (item_id)
"""

UPSERT_RATINGS = f"""
    SELECT {RATING_COLUMNS}, event_id,
           CASE WHEN event_id IS NULL THEN 'kept'
                WHEN bool_or(event_id IS NULL) OVER pair THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM (FROM {HISTORY} UNION ALL BY NAME FROM {EVENTS})
    WINDOW pair AS (PARTITION BY user_id, item_id)
    QUALIFY row_number() OVER (
        pair ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
    ) = 1
"""

REFRESH_FEATURE_STATS = f"""
    WITH everything AS (FROM {HISTORY} UNION ALL BY NAME FROM {EVENTS})
    SELECT CASE grouping(user_id, item_id, genres)
               WHEN 5 THEN 'item' WHEN 3 THEN 'user' WHEN 6 THEN 'genres' ELSE 'user_genres'
           END AS grain,
           user_id, item_id, genres, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {with_movie_columns("everything")}
    GROUP BY GROUPING SETS (item_id, user_id, genres, (user_id, genres))
"""
