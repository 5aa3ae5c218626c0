"""DuckDB SQL equivalents of the exact split jobs and the jobs that read the saved dev table."""

from halfstar.plans.common_sql import (
    HISTORY,
    RATING_COLUMNS,
    stratified_sample,
    held_out,
    assign_three_way_split,
    with_movie_columns,
)
from halfstar.plans.profile_sql import build_quick_facts_query

STRATIFIED_SPLIT = f"FROM {stratified_sample(HISTORY, seed=1)}"

HOLDOUT_WITH_REPAIR = f"FROM {held_out(HISTORY)}"

THREE_WAY_SPLIT = f"FROM {assign_three_way_split(HISTORY)}"

_DEV = f"(SELECT {RATING_COLUMNS}, title, genres FROM {with_movie_columns(held_out(HISTORY))} WHERE split = 'dev')"

DEV_QUICK_FACTS = f"""
    WITH dev AS MATERIALIZED (SELECT {RATING_COLUMNS} FROM {_DEV})
    FROM ({build_quick_facts_query("dev")})
"""

DEV_USER_STATS = f"""
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
           count(DISTINCT [genres]) AS n_genres, avg(rating) AS mean_rating,
           stddev_samp(rating) AS sd_rating
    FROM {_DEV}
    GROUP BY user_id
"""

DEV_USER_RATINGS = f"""
    WITH dev AS MATERIALIZED {_DEV}
    FROM dev
    WHERE user_id = (
        SELECT user_id FROM dev GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
    )
"""
