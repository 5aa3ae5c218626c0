"""DuckDB SQL equivalents of the regression jobs."""

from collections.abc import Sequence

from halfstar.plans.common_sql import (
    FEATURES,
    HISTORY,
    POOLED_CTES,
    PROBE,
    RATING_COLUMNS,
    with_features,
    least_squares,
    predicted,
    score,
    union,
    features_without,
)


def _contribution_query(term: str, mean_expr: str) -> str:
    return f"""
        SELECT *, estimate * feature_mean AS contribution FROM (
            SELECT '{term}' AS term, (SELECT b_{term} FROM model) AS estimate,
                   {mean_expr} AS feature_mean
            FROM probed WHERE release_year NOT NULL GROUP BY ()
        )
    """


def _ablation_query(dropped_feature: str) -> str:
    return f"""
        SELECT '{dropped_feature}' AS dropped, {score("prediction")}
        FROM {predicted("probed", "fitted", features_without(dropped_feature))} WHERE release_year NOT NULL
    """


def _segment_query(
    name: str, condition: str, features: Sequence[str] = FEATURES
) -> str:
    segment_probe = f"(FROM probed WHERE {condition})"
    segment_train = f"(FROM fitted WHERE {condition})"
    return f"""
        SELECT '{name}' AS segment, a.n_scored, a.rmse AS shared_rmse, b.rmse AS own_rmse
        FROM (SELECT {score("clamped")} FROM {predicted(segment_probe, "fitted")}) a,
             (SELECT {score("clamped")} FROM {predicted(segment_probe, segment_train, features)}) b
    """


def _fold_query(fold: int) -> str:
    return f"""
        WITH rest AS (FROM folded WHERE fold <> {fold}),
             own AS (FROM folded WHERE fold = {fold}),
             fitted AS MATERIALIZED {with_features("rest", "rest")}
        SELECT {fold} AS fold, (SELECT count(release_year) FROM fitted) AS n_train,
               {score("clamped")}
        FROM {predicted(with_features("own", "rest"), "fitted")}
    """


def _protocol_query(name: str, eval_relation: str, train_relation: str) -> str:
    return f"SELECT '{name}' AS protocol, {score('clamped')} FROM {predicted(eval_relation, train_relation)}"


OLS_PREDICTIONS = f"""
    WITH {POOLED_CTES}
    SELECT {RATING_COLUMNS}, prediction, rating - prediction AS residual, clamped
    FROM {predicted("probed", "fitted")}
"""

OLS_CONTRIBUTIONS = f"""
    WITH {POOLED_CTES}, model AS MATERIALIZED {least_squares("fitted")}
    {_contribution_query("intercept", "1::DOUBLE")}
    UNION ALL {union([_contribution_query(name, f"avg({name})") for name in FEATURES])}
"""

OLS_ABLATION_SWEEP = f"""
    WITH {POOLED_CTES}
    SELECT *, rmse / max(rmse) FILTER (dropped = 'none') OVER () AS rmse_ratio
    FROM ({union([_ablation_query(dropped) for dropped in ("none", *FEATURES)])})
"""

OLS_BY_GENRE_EXPERIENCE = f"""
    WITH {POOLED_CTES}
    {_segment_query("rich", "group_size >= 4")}
    UNION ALL {_segment_query("thin", "group_size < 4", features_without("user_genre_mean"))}
"""

OLS_BY_FILM_STANDING = f"""
    WITH {POOLED_CTES}
    {_segment_query("low", "item_mean < 3")} UNION ALL {_segment_query("other", "item_mean >= 3")}
"""

CROSS_VALIDATED_RMSE = f"""
    WITH folded AS MATERIALIZED (
        SELECT *, ('0x' || md5(concat_ws(':', 1, user_id, item_id))[:8])::BIGINT % 5 AS fold
        FROM {HISTORY}
    )
    {union([_fold_query(fold) for fold in range(5)])}
"""

LEAKAGE_COMPARISON = f"""
    WITH {POOLED_CTES}, alone AS MATERIALIZED {with_features(HISTORY, HISTORY)}
    {_protocol_query("pooled", "probed", "fitted")}
    UNION ALL {_protocol_query("separate", with_features(PROBE, PROBE), "alone")}
    UNION ALL {_protocol_query("train_only", with_features(PROBE, HISTORY), "alone")}
"""
