"""DuckDB SQL equivalents of the leaderboard and final validation jobs."""

from halfstar.plans.common_sql import (
    HISTORY,
    with_features,
    predicted,
    score,
    assign_three_way_split,
    union,
    features_without,
)

_SPLIT_CTES = f"""
    splits AS MATERIALIZED {assign_three_way_split(HISTORY)},
    train AS (FROM splits WHERE split = 'train'),
    test AS (FROM splits WHERE split = 'test'),
    dev AS (FROM splits WHERE split <> 'validation'),
    validation AS (FROM splits WHERE split = 'validation')
"""
_BLEND = "beta * item_mean + (1 - beta) * user_mean"
_PREDICTIONS = {
    "global_mean": "train_mean",
    "user_mean": "user_mean",
    "item_mean": "item_mean",
    "blend": _BLEND,
    "regression": "prediction",
    "clamped": "clamped",
}
_LEADERBOARD_PREDICTIONS = {
    "Just the average": "train_mean",
    "User mean rating": "user_mean",
    "Movie mean rating": "item_mean",
    "Movie & user mean rating": _BLEND,
    "Linear regression": "prediction",
    "Linear regression limited": "clamped",
    "GAM": "prediction",
}


def _scored_ctes(feature_source: str) -> str:
    """Build the CTEs defining ``scored``, which holds all splits with every method's inputs."""
    return f"""
        {_SPLIT_CTES},
        everything AS MATERIALIZED {with_features("splits", feature_source)},
        best AS (
            SELECT beta FROM everything, (SELECT range / 100 AS beta FROM range(10, 101, 5))
            WHERE split = 'test' GROUP BY beta
            ORDER BY avg((rating - ({_BLEND})) ** 2), beta LIMIT 1
        ),
        scored AS MATERIALIZED (
            SELECT *, (FROM best) AS beta, (SELECT avg(rating) FROM train) AS train_mean
            FROM {predicted("everything", "(FROM everything WHERE split = 'train')")}
        )
    """


MODEL_LEADERBOARD = f"WITH {_scored_ctes('dev')}" + union(
    [
        f"SELECT '{label}' AS method, {score(prediction)} FROM scored WHERE split = 'test'"
        for label, prediction in _LEADERBOARD_PREDICTIONS.items()
    ]
)

TRAIN_ONLY_LEADERBOARD = f"WITH {_scored_ctes('train')}" + union(
    [
        f"""
        SELECT '{split}' AS scored_on, '{method}' AS method, {score(prediction)}
        FROM scored WHERE split = '{split}'
        """
        for split in ("test", "validation")
        for method, prediction in _PREDICTIONS.items()
    ]
)

FINAL_VALIDATION = f"""
    WITH {_SPLIT_CTES},
         fitted AS MATERIALIZED {with_features("train", "dev")},
         final AS MATERIALIZED {with_features("validation", "validation")}
    SELECT method, (SELECT count(release_year) FROM fitted) AS n_train, n_scored, rmse FROM (
        SELECT 'Linear regression limited' AS method, {score("clamped")}
        FROM {predicted("final", "fitted")}
        UNION ALL
        SELECT 'Without user genre mean', {score("prediction")}
        FROM {predicted("final", "fitted", features_without("user_genre_mean"))}
    )
"""
