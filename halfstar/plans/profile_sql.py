"""DuckDB SQL reference queries for the profiling jobs."""

from halfstar.plans.common_sql import (
    RATING_FACTS,
    HISTORY,
    PLAUSIBLE_TS,
    RATED_AT,
    RATING_COLUMNS,
    union,
)

_PERIODS = {
    "year": f"year({RATED_AT})",
    "month": f"month({RATED_AT})",
    "weekday": f"dayofweek({RATED_AT}) + 1",
}
_FACT_TYPES = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}
_SECTIONS = {
    "overall": "'all'",
    "rating": "printf('%.1f', rating)",
    "title": "title",
    "user": "user_id",
    "genres": "genres",
    "release_year": "release_year",
} | {f"rating_{unit}": period for unit, period in _PERIODS.items()}


def build_quick_facts_query(ratings_table: str) -> str:
    """Build the ``quick_facts`` query for the given ratings table."""
    return f"""
        WITH facts AS (FROM {ratings_table} LEFT JOIN movies USING (item_id)), leader AS (
            SELECT title, count(*) AS n FROM facts WHERE title NOT NULL
            GROUP BY title ORDER BY n DESC, title LIMIT 1
        ), commonest AS (
            SELECT rating, count(*) AS n FROM {ratings_table} WHERE NOT isnan(rating)
            GROUP BY rating ORDER BY n DESC, rating LIMIT 5
        )
        SELECT count(*) AS n_rows, 6 AS n_columns,
               count(*) FILTER (rating = 0) AS n_zeros,
               count(*) FILTER (rating = 3) AS n_threes,
               count(DISTINCT item_id) AS n_items,
               count(DISTINCT user_id) AS n_users,
               count(*) FILTER (genres LIKE '%Drama%') AS n_drama,
               count(*) FILTER (genres LIKE '%Comedy%') AS n_comedy,
               count(*) FILTER (genres LIKE '%Thriller%') AS n_thriller,
               count(*) FILTER (genres LIKE '%Romance%') AS n_romance,
               (SELECT title FROM leader) AS top_title,
               (SELECT n FROM leader) AS top_title_rows,
               (SELECT coalesce(list(rating ORDER BY n DESC, rating), []) FROM commonest)
                       AS top_ratings
        FROM facts
    """


QUICK_FACTS = build_quick_facts_query("ratings")

EXPLORATION_REPORT = union([f"""
        SELECT section, label, count(*) AS n_ratings, avg(rating) AS mean_rating,
               stddev_samp(rating) AS sd_rating
        FROM (SELECT '{section}' AS section, ({label})::VARCHAR AS label, rating FROM {RATING_FACTS})
        GROUP BY section, label
        """ for section, label in _SECTIONS.items()])

PREVIEW_ROWS = f"""
    SELECT {RATING_COLUMNS}, title, genres FROM {RATING_FACTS}
    ORDER BY user_id, item_id, rating, ts NULLS FIRST LIMIT 6
"""

TABLE_SHAPE = union([f"""
        SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
               count(*) - count({name}) AS n_missing
        FROM ratings LEFT JOIN movies USING (item_id)
        """ for name, data_type in _FACT_TYPES.items()])

RATING_SUMMARY = f"""
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_items, count(DISTINCT (user_id, item_id)) AS n_pairs,
           avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
           n_pairs / nullif(n_users * n_items, 0) AS density
    FROM {HISTORY}
"""

RATING_FREQUENCIES = f"""
    SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share
    FROM {HISTORY} GROUP BY rating ORDER BY n_ratings DESC, rating
"""

RATING_HISTOGRAM = f"""
    WITH extent AS (
        SELECT min(rating) AS lowest, max(rating) AS highest, highest - lowest AS span
        FROM {HISTORY}
    ), bins AS (
        SELECT (2 * k - 1) * span AS lo_58, (2 * k + 1) * span AS hi_58
        FROM extent, range(300) multiples(k)
        WHERE span > 0 AND hi_58 >= 58 * lowest AND lo_58 < 58 * highest
    )
    SELECT row_number() OVER (ORDER BY lo_58)::INTEGER AS bin, lo_58 / 58 AS lo, hi_58 / 58 AS hi,
           count(rating) AS n_ratings
    FROM bins LEFT JOIN {HISTORY} ON 58 * rating > lo_58 AND 58 * rating <= hi_58
    GROUP BY lo_58, hi_58
"""

CALENDAR_MEANS = union([f"""
        SELECT '{unit}' AS unit, ({period})::INTEGER AS period, count(*) AS n_ratings,
               avg(rating) AS mean_rating,
               avg(rating) / (SELECT avg(rating) FROM {HISTORY} WHERE {PLAUSIBLE_TS}) AS lift
        FROM {HISTORY} WHERE {PLAUSIBLE_TS} GROUP BY 2
        """ for unit, period in _PERIODS.items()])

GENRE_CARDINALITIES = f"""
    SELECT genres, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_items, count(DISTINCT (user_id, item_id)) AS n_pairs,
           avg(rating) AS mean_rating
    FROM {RATING_FACTS}
    GROUP BY genres
"""
