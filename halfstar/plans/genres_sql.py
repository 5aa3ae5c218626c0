"""DuckDB reference queries for the genre jobs."""

from halfstar.plans.common_sql import (
    RATING_FACTS,
    HISTORY,
    PLAUSIBLE_TS,
    RATED_AT,
    RATING_COLUMNS,
    average_rank,
)

GENRE_COMBO_STATS = f"""
    SELECT genres, count(*) AS n_ratings, avg(rating) AS mean_rating,
           stddev_samp(rating) AS sd_rating, {average_rank("avg(rating)")} AS mean_rank
    FROM {RATING_FACTS} GROUP BY genres
"""

GENRE_TAG_STATS = f"""
    SELECT tag, count(rating) AS n_ratings, avg(rating) AS mean_rating,
           stddev_samp(rating) AS sd_rating
    FROM unnest([
        'Drama', 'Film-Noir', 'Mystery', 'Horror', 'Comedy', 'Children', 'Thriller', 'Romance'
    ]) tags(tag)
    LEFT JOIN {RATING_FACTS} ON contains(genres, tag)
    GROUP BY tag
"""

GENRE_TAG_BY_YEAR = f"""
    WITH dated AS (
        SELECT *, year({RATED_AT})::INTEGER AS rating_year,
               count(*) OVER (PARTITION BY rating_year) AS year_rows,
               list_distinct([trim(piece, ' ') FOR piece IN string_split(genres, '|')]) AS tags
        FROM {RATING_FACTS} WHERE {PLAUSIBLE_TS}
    )
    SELECT tag, rating_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating, count(*) / max(year_rows) AS year_share
    FROM (SELECT *, unnest(tags) AS tag FROM dated) WHERE tag <> '' GROUP BY tag, rating_year
"""

RATINGS_MATCHING_GENRE = f"SELECT {RATING_COLUMNS}, title, genres FROM {RATING_FACTS} WHERE genres LIKE '%Drama%'"

USER_PROFILE = f"""
    SELECT {RATING_COLUMNS}, title, count(*) OVER () AS user_ratings, avg(rating) OVER () AS user_mean
    FROM {RATING_FACTS} WHERE user_id = 11129 QUALIFY genres = 'Horror'
"""

USER_GENRE_STATS = f"""
    SELECT user_id, genres, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {RATING_FACTS} GROUP BY user_id, genres
"""

USER_GENRE_EXTREMES = f"""
    SELECT user_id, user_mean, count(*) AS n_genres,
           first(genres ORDER BY mean_rating, genres) AS worst_genres,
           min(mean_rating) AS worst_mean,
           last(genres ORDER BY mean_rating, genres) AS best_genres,
           max(mean_rating) AS best_mean
    FROM ({USER_GENRE_STATS})
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM {HISTORY} GROUP BY user_id) USING (user_id)
    WHERE genres NOT NULL AND n_ratings >= 4
    GROUP BY user_id, user_mean HAVING count(*) >= 2
"""
