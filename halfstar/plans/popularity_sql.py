"""DuckDB SQL reference queries for the popularity jobs."""

from halfstar.plans.common_sql import RATING_FACTS, HISTORY, average_rank, union

_TITLE_MEANS = f"""(
    SELECT title, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
           avg(rating) AS mean_rating
    FROM {RATING_FACTS} GROUP BY title
)"""
_USER_MEANS = f"""(
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {HISTORY} GROUP BY user_id
)"""
_COHORT_FILTERS = {
    "all": "TRUE",
    "top_100": "from_most <= 100",
    "top_1000": "from_most <= 1000",
    "rest": "from_fewest <= n_all - 1000",
}


def _cohort(subquery: str, cohort: str, count_alias: str) -> str:
    return f"""
        SELECT '{cohort}' AS cohort, count(*) AS {count_alias}, avg(mean_rating) AS mean_of_means,
               stddev_samp(mean_rating) AS sd_of_means
        FROM (
            SELECT *, rank() OVER (ORDER BY n_ratings DESC) AS from_most,
                   rank() OVER (ORDER BY n_ratings) AS from_fewest, count(*) OVER () AS n_all
            FROM {subquery}
        ) WHERE {_COHORT_FILTERS[cohort]}
    """


TITLE_STATS = f"""
    SELECT *, row_number() OVER (ORDER BY n_ratings DESC, title NULLS LAST) AS place FROM {_TITLE_MEANS}
"""

USER_STATS = f"""
    SELECT *, row_number() OVER (ORDER BY n_ratings DESC, user_id) AS place FROM {_USER_MEANS}
"""

ITEM_STATS = f"""
    SELECT item_id, title, genres, count(*) AS n_ratings, avg(rating) AS mean_rating,
           stddev_samp(rating) AS sd_rating
    FROM {RATING_FACTS} GROUP BY ALL
"""

TOP_TITLES_WITH_TIES = union([f"""
        SELECT '{side}' AS side, title, rank() OVER (ORDER BY n_ratings {direction}) AS min_rank,
               n_ratings, mean_rating
        FROM {_TITLE_MEANS} QUALIFY min_rank <= 100
        """ for side, direction in (("top", "DESC"), ("bottom", "ASC"))])

TITLE_HEAD_TAIL = union(
    [_cohort(_TITLE_MEANS, cohort, "n_titles") for cohort in _COHORT_FILTERS]
)

USER_HEAD_TAIL = union(
    [_cohort(_USER_MEANS, cohort, "n_users") for cohort in ("all", "top_1000", "rest")]
)

TITLE_POPULARITY_CURVE = f"""
    SELECT *, log10(nullif(from_top, 0)) AS log_from_top FROM (
        SELECT title, n_ratings, {average_rank("n_ratings")} AS avg_rank,
               count(*) OVER () - avg_rank AS from_top
        FROM {_TITLE_MEANS}
    )
"""

USER_ACTIVITY_CURVE = f"""
    SELECT *, {average_rank("n_ratings")} AS avg_rank, count(*) OVER () - avg_rank AS from_top
    FROM {_USER_MEANS}
"""

RATING_CONCENTRATION = union([f"""
        SELECT '{entity}' AS entity, pct,
               min(place) FILTER (100 * held >= pct * n_all) AS n_needed,
               count(*) AS n_entities, n_needed / n_entities AS entity_share
        FROM unnest([50, 80, 90, 99]) percents(pct), (
            SELECT row_number() OVER most_first AS place, sum(count(*)) OVER most_first AS held,
                   sum(count(*)) OVER () AS n_all
            FROM {HISTORY} GROUP BY {entity}_id
            WINDOW most_first AS (ORDER BY count(*) DESC, {entity}_id)
        ) GROUP BY pct
        """ for entity in ("item", "user")])

APPROX_HEAVY_TITLES = f"""
    SELECT title, n_ratings, sum(n_ratings) OVER ()::BIGINT AS n_total
    FROM {_TITLE_MEANS} WHERE title NOT NULL QUALIFY 500 * n_ratings >= n_total
"""
