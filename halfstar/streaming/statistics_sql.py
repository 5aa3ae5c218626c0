"""DuckDB reference queries for the statistics streams' output after all events are processed."""

from halfstar.plans.common_sql import (
    EVENTS,
    HISTORY,
    PLAUSIBLE_TS,
    RATED_AT,
    with_movie_columns,
)

STREAM_ITEM_MEANS = f"""
    SELECT item_id, count(event_id) AS n_events, count(*) AS n_ratings, avg(rating) AS item_mean,
           avg(rating) FILTER (event_id IS NULL) AS old_mean
    FROM (FROM {HISTORY} UNION ALL BY NAME FROM {EVENTS})
    GROUP BY item_id HAVING n_events > 0
"""

STREAM_USER_GENRE_FEATURE = f"""
    SELECT user_id, genres, count(*) AS n_events,
           if(count(*) >= 4, avg(rating), NULL) AS user_genre_mean, user_mean
    FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean FROM {with_movie_columns(EVENTS)})
    GROUP BY ALL
"""

STREAM_DAILY_RATINGS = f"""
    SELECT rating_day, count(*) AS n_events, avg(rating) AS mean_rating,
           count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE > rating_day) AS n_late
    FROM (SELECT *, {RATED_AT}::DATE AS rating_day FROM {EVENTS} WHERE {PLAUSIBLE_TS})
    GROUP BY rating_day
"""

STREAM_LATEST_RATINGS = f"""
    SELECT user_id, item_id, event_id, rating, ts, count(*) OVER pair AS n_events
    FROM {EVENTS}
    WINDOW pair AS (PARTITION BY user_id, item_id)
    QUALIFY row_number() OVER (pair ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
"""
