"""DuckDB reference queries for the error diagnostics jobs."""

from halfstar.plans.common_sql import (
    HISTORY,
    POOLED_CTES,
    PROBE,
    average_rank,
    with_features,
    predicted,
    score,
    with_movie_columns,
)

_SCORED_CTES = f"""
    {POOLED_CTES},
    scored AS MATERIALIZED (
        SELECT *, (rating - clamped) ** 2 AS miss
        FROM {predicted("probed", "fitted")} WHERE prediction NOT NULL
    )
"""

_OUTLIER_BOUNDS_CTES = f"""
    {_SCORED_CTES}, boxes AS (
        SELECT rating, quantile_cont(prediction, 0.25) AS q1,
               quantile_cont(prediction, 0.5) AS median, quantile_cont(prediction, 0.75) AS q3
        FROM scored GROUP BY rating
    ), fenced AS (
        SELECT *, prediction BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM scored JOIN boxes USING (rating)
    )
"""

PREDICTION_OUTLIERS = f"""
    WITH {_OUTLIER_BOUNDS_CTES}
    SELECT user_id, item_id, rating, ts, prediction,
           if(prediction < q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) AS fence
    FROM fenced WHERE NOT inside
"""

PREDICTION_BOXPLOT = f"""
    WITH {_OUTLIER_BOUNDS_CTES}
    SELECT rating, count(*) AS n_scored, q1, median, q3,
           min(prediction) FILTER (inside) AS whisker_lo,
           max(prediction) FILTER (inside) AS whisker_hi,
           count(*) FILTER (NOT inside) AS n_outliers
    FROM fenced GROUP BY ALL
"""

ERROR_BY_SEGMENT = f"""
    WITH {_SCORED_CTES}, user_ranks AS (
        SELECT user_id, {average_rank("count(*)")} AS user_rank FROM pooled GROUP BY user_id
    ), genre_ranks AS (
        SELECT genres, {average_rank("avg(rating)")} AS genre_rank
        FROM {with_movie_columns("pooled")} GROUP BY genres
    ), ranked AS (
        SELECT miss, item_mean, user_mean, user_rank, genre_rank
        FROM scored s JOIN user_ranks USING (user_id)
        JOIN genre_ranks g ON s.genres IS NOT DISTINCT FROM g.genres
    )
    SELECT segment, segment_value, count(*) AS n_scored, avg(miss) AS mse,
           avg(floor(miss)) AS truncated_mse
    FROM ranked UNPIVOT (segment_value FOR segment IN (item_mean, user_mean, user_rank, genre_rank))
    GROUP BY ALL
"""

ERROR_CONCENTRATION = f"""
    WITH {_SCORED_CTES}, ordered AS (
        SELECT miss, row_number() OVER (ORDER BY miss DESC) AS place FROM scored
    ), wanted AS (
        SELECT pct, ((SELECT count(*) FROM scored) * pct + 99) // 100 AS n_rows
        FROM unnest([1, 5, 10, 20, 50]) percents(pct)
    )
    SELECT pct, n_rows, sum(miss) / nullif((SELECT sum(miss) FROM scored), 0) AS error_share,
           min(miss) AS cutoff
    FROM wanted LEFT JOIN ordered ON place <= n_rows GROUP BY pct, n_rows
"""

ERROR_BY_USER_HISTORY = f"""
    SELECT list_max([n FOR n IN [0, 1, 10, 100, 1000] IF n <= user_ratings]) AS history,
           item_ratings > 0 AS known_item, {score("clamped")}
    FROM {predicted(with_features(PROBE, HISTORY), with_features(HISTORY, HISTORY))}
    WHERE prediction NOT NULL GROUP BY 1, 2
"""
