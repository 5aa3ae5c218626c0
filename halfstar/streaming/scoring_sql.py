"""DuckDB reference query for the saved predictor's daily error on the event stream."""

from halfstar.plans.common_sql import EVENTS, HISTORY, with_features, predicted

STREAM_MODEL_ERROR = f"""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, count(*) AS n_scored,
           avg(clamped) AS mean_prediction, sqrt(avg((rating - clamped) ** 2)) AS rmse
    FROM {predicted(with_features(EVENTS, HISTORY), with_features(HISTORY, HISTORY))}
    WHERE prediction NOT NULL GROUP BY 1
"""
