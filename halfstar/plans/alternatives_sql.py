"""DuckDB reference query for the blend weight sweep."""

from halfstar.plans.common_sql import POOLED_CTES, score

BLEND_SWEEP = f"""
    WITH {POOLED_CTES}
    SELECT *, row_number() OVER (ORDER BY rmse, beta_pct) = 1 AS is_best FROM (
        SELECT pct::INTEGER AS beta_pct, pct / 100 AS beta,
               {score("pct / 100 * item_mean + (1 - pct / 100) * user_mean")}
        FROM probed, range(10, 101, 5) weights(pct) GROUP BY pct
    )
"""
