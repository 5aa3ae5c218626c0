"""DuckDB SQL reference queries for the data quality checks."""

from halfstar.plans.common_sql import RATING_FACTS, HISTORY, PLAUSIBLE_TS, PROBE, SCALE

RATING_QUALITY_AUDIT = f"""
    WITH counted AS (
        SELECT count(*) - count(user_id) AS null_user,
               count(*) - count(item_id) AS null_item,
               count(*) - count(rating) AS null_rating,
               count(*) - count(ts) AS null_ts,
               count(*) FILTER (rating NOT IN {SCALE}) AS off_scale,
               count(*) FILTER (NOT {PLAUSIBLE_TS}) AS odd_ts,
               count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM movies)) AS unlisted_item,
               count(*) - count(DISTINCT (user_id, item_id, rating, ts)) AS repeated_row,
               count(pair) - count(DISTINCT pair) AS repeated_pair
        FROM (SELECT *, user_id || ':' || item_id AS pair FROM ratings)
    )
    SELECT *, n_rows / nullif((SELECT count(*) FROM ratings), 0) AS share
    FROM counted UNPIVOT (n_rows FOR problem IN (*))
"""

SHARED_TITLES = f"""
    WITH by_item AS (SELECT item_id, count(*) n, avg(rating) mean FROM {RATING_FACTS} GROUP BY ALL),
         by_title AS (SELECT title, count(*) n, avg(rating) mean FROM {RATING_FACTS} GROUP BY ALL)
    SELECT item_id, title, count(*) OVER (PARTITION BY title) AS n_items,
           coalesce(i.n, 0) AS item_ratings, i.mean AS item_mean,
           coalesce(t.n, 0) AS title_ratings, t.mean AS title_mean
    FROM movies LEFT JOIN by_item i USING (item_id) LEFT JOIN by_title t USING (title)
    WHERE title NOT NULL
    QUALIFY n_items > 1
"""

SPLIT_BALANCE = f"""
    WITH history AS {HISTORY}, probe AS {PROBE}, flagged AS (
        SELECT rating, TRUE AS probed,
               user_id NOT IN (SELECT user_id FROM history) AS new_user,
               item_id NOT IN (SELECT item_id FROM history) AS new_item,
               EXISTS (FROM history h WHERE h.user_id = p.user_id AND h.item_id = p.item_id) AS seen
        FROM probe p
        UNION ALL BY NAME SELECT rating FROM history
    )
    SELECT rating, count(*) - count(probed) AS n_history, count(probed) AS n_probe,
           (count(*) - count(probed)) / nullif((SELECT count(*) FROM history), 0) AS history_share,
           count(probed) / nullif((SELECT count(*) FROM probe), 0) AS probe_share,
           count(*) FILTER (new_user) AS n_new_user,
           count(*) FILTER (new_item) AS n_new_item,
           count(*) FILTER (seen) AS n_seen_pair
    FROM flagged GROUP BY rating
"""

SEMI_JOIN_KNOWN = f"""
    FROM {PROBE}
    WHERE user_id IN (SELECT user_id FROM {HISTORY}) AND item_id IN (SELECT item_id FROM {HISTORY})
"""

ANTI_JOIN_ROWS = """
    FROM probe_ratings p ANTI JOIN ratings r
        ON p.user_id IS NOT DISTINCT FROM r.user_id AND p.item_id IS NOT DISTINCT FROM r.item_id
        AND p.rating IS NOT DISTINCT FROM r.rating AND p.ts IS NOT DISTINCT FROM r.ts
"""
