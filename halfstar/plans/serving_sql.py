"""DuckDB SQL equivalents of the batch scoring, item similarity and retraining jobs."""

from halfstar.plans.common_sql import (
    HISTORY,
    PROBE,
    RATING_COLUMNS,
    with_features,
    predicted,
    score,
)
from halfstar.plans.maintenance_sql import UPSERT_RATINGS

SCORE_REQUESTED_PAIRS = f"""
    SELECT request_id, user_id, item_id, clamped AS prediction,
           user_ratings > 0 AS known_user, item_ratings > 0 AS known_item
    FROM {predicted(with_features("score_requests", HISTORY), with_features(HISTORY, HISTORY))}
"""

SIMILAR_FILMS = f"""
    WITH cells AS (
        SELECT user_id, item_id,
               avg(rating) - sum(sum(rating)) OVER own / sum(count(*)) OVER own AS value
        FROM {HISTORY}
        GROUP BY user_id, item_id
        WINDOW own AS (PARTITION BY user_id)
    ), vectors AS (
        SELECT *, sqrt(sum(value * value) OVER (PARTITION BY item_id)) AS norm FROM cells
    ), pairs AS (
        SELECT a.item_id, b.item_id AS similar_id, count(*) AS n_common,
               sum(a.value * b.value) / any_value(a.norm * b.norm) AS similarity
        FROM vectors a JOIN vectors b USING (user_id)
        WHERE a.item_id != b.item_id AND a.norm > 0 AND b.norm > 0
        GROUP BY ALL
        HAVING n_common >= 4 AND similarity > 1e-9
    )
    SELECT pairs.item_id,
           (row_number() OVER (
               PARTITION BY pairs.item_id ORDER BY round(similarity, 11) DESC, similar_id
           ))::INTEGER AS place,
           similar_id, title AS similar_title, n_common, similarity
    FROM pairs LEFT JOIN movies ON movies.item_id = similar_id
    QUALIFY place <= 10
"""


def _evaluation_query(model_name: str, train_relation: str) -> str:
    return f"""
        SELECT '{model_name}' AS model,
               (SELECT count(release_year) FROM {with_features(train_relation, train_relation)}) AS n_train,
               {score("clamped")}
        FROM {predicted(with_features("unseen", train_relation), with_features(train_relation, train_relation))}
    """


RETRAIN_AND_PROMOTE = f"""
    WITH merged AS MATERIALIZED (SELECT {RATING_COLUMNS} FROM ({UPSERT_RATINGS})),
         unseen AS MATERIALIZED (FROM {PROBE} ANTI JOIN merged USING (user_id, item_id)),
         trials AS ({_evaluation_query("current", HISTORY)} UNION ALL {_evaluation_query("candidate", "merged")})
    SELECT *, (model = 'candidate')
              = coalesce(sum(if(model = 'current', rmse, -rmse)) OVER () > 1e-9, false)
              AS in_service
    FROM trials
"""
