"""Coefficients, predictions and variants of the five-feature linear regression.

Unless noted otherwise, the model is fitted on the history and evaluated on the probe ratings using
pooled features, whose means are computed over both tables. Ratings of films without a release year
contribute to the means but are excluded from fitting and scoring.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide, when

from halfstar.functions.scale import clamp
from halfstar.operators.cross_validation import cross_validate
from halfstar.operators.evaluation import evaluate
from halfstar.operators.features import (
    FEATURES,
    FeatureMeans,
    features_without,
    with_in_sample_features,
)
from halfstar.operators.predictor import (
    CENTRING_OFFSETS,
    RatingPredictor,
    compute_feature_moments,
)
from halfstar.operators.regression import INTERCEPT, Moments
from halfstar.session import run_concurrently
from halfstar.sources.dataset import RATING_COLUMNS, Dataset
from halfstar.sources.workspace import create_local_dataframe

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-12


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression on the history only and test each coefficient for significance.

    One row per ``term``, with its estimate on the unscaled feature, classical standard error,
    t-statistic and two-sided p-value. Fails if a feature is collinear.
    """
    dataset = Dataset(spark, data_dir)
    return build_coefficient_table(
        spark,
        compute_feature_moments(
            with_in_sample_features(dataset.history, dataset.films)
        ),
    )


def ols_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction, residual and clamped prediction for each probe rating.

    The residual uses the unclamped prediction. All three are null for films without a release year.
    Fails if a feature is collinear.
    """
    dataset = Dataset(spark, data_dir)
    predictions = fit_pooled_predictor(dataset, strict=True).score(dataset.probe)
    residual = (col("rating") - col("prediction")).alias("residual")
    return predictions.select(*RATING_COLUMNS, "prediction", residual, "clamped")


def ols_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the mean prediction on the probe ratings into per-term contributions.

    Coefficients alone are misleading when features, such as the year, differ in scale. A term's
    ``contribution`` is its estimate times its feature's mean. Fails if a feature is collinear.
    """
    history, probe = build_pooled_features(Dataset(spark, data_dir))
    history_moments, probe_moments = run_concurrently(
        spark,
        lambda: compute_feature_moments(history),
        lambda: compute_feature_moments(probe),
    )
    rows = [
        (term, estimate, 1.0 if term == INTERCEPT else probe_moments.mean(term))
        for term, estimate in history_moments.fit(FEATURES).estimates().items()
    ]
    terms = create_local_dataframe(
        spark, rows, "term STRING, estimate DOUBLE, feature_mean DOUBLE"
    )
    return terms.withColumn("contribution", col("estimate") * col("feature_mean"))


def ols_ablation_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit without each feature in turn and compare RMSE on the same rows.

    One row per ``dropped`` feature, plus 'none' for the full model. The further ``rmse_ratio`` is
    above 1, the more important the feature. Predictions are not clamped.
    """
    history, probe = build_pooled_features(Dataset(spark, data_dir))
    moments = compute_feature_moments(history)
    predictions = {
        dropped: moments.fit(features_without(dropped), strict=False).predict()
        for dropped in ("none", *FEATURES)
    }
    scores = evaluate(probe.dropna(subset="release_year"), predictions)
    rows = [(dropped, *score) for dropped, score in scores.items()]
    results = create_local_dataframe(
        spark, rows, "dropped STRING, n_scored BIGINT, rmse DOUBLE"
    )
    return results.withColumn(
        "rmse_ratio", try_divide("rmse", lit(scores["none"].rmse))
    )


def ols_by_genre_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the global model with separate models for 'rich' and 'thin' user-genre groups.

    A group is 'rich' if it has enough ratings to estimate its own mean. In 'thin' groups that
    feature is the average of two other features, so their model omits it.
    """
    segment = when(col("user_genre_ratings").isNull(), "thin").otherwise("rich")
    history, probe = (
        df.withColumn("segment", segment)
        for df in build_pooled_features(Dataset(spark, data_dir))
    )
    features_by_segment = {
        "rich": FEATURES,
        "thin": features_without("user_genre_mean"),
    }
    return _compare_global_and_segment_models(history, probe, features_by_segment)


def ols_by_film_standing(
    spark: SparkSession, data_dir: str, *, low_below: float = 3.0
) -> DataFrame:
    """Compare the global model with separate models for the 'low' and 'other' film segments.

    The regression tends to overestimate low-rated films, and this shows whether a dedicated model
    would help. A film is in the 'low' segment if its mean rating is below ``low_below``.
    """
    segment = when(col("item_mean") < low_below, "low").otherwise("other")
    history, probe = (
        df.withColumn("segment", segment)
        for df in build_pooled_features(Dataset(spark, data_dir))
    )
    return _compare_global_and_segment_models(
        history, probe, {"low": FEATURES, "other": FEATURES}
    )


def cross_validated_rmse(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5
) -> DataFrame:
    """Cross-validate on the history and return the RMSE of the clamped predictions per fold.

    Both the features and the model are fitted without the held-out fold. The variation across folds
    indicates how much of a difference between models can be attributed to noise.
    """
    dataset = Dataset(spark, data_dir)
    scores = cross_validate(dataset.history, dataset.films, n_folds)
    return create_local_dataframe(
        spark, scores, "fold INT, n_train BIGINT, n_scored BIGINT, rmse DOUBLE"
    )


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much target leakage in the features lowers the RMSE of clamped predictions.

    'pooled' computes the means over both tables, 'separate' computes them per table, and
    'train_only' computes them from the history alone. Only 'train_only' is free of leakage.
    """
    dataset = Dataset(spark, data_dir)

    def evaluate_protocol(protocol: str, predictor: RatingPredictor) -> tuple:
        scores = evaluate(predictor.score(dataset.probe), {protocol: col("clamped")})
        return protocol, *scores[protocol]

    pooled_predictor, train_only_predictor, probe_means = run_concurrently(
        spark,
        lambda: fit_pooled_predictor(dataset),
        lambda: RatingPredictor.fit(dataset.history, dataset.films, strict=False),
        lambda: FeatureMeans.learn(dataset.probe, dataset.films),
    )
    rows = run_concurrently(
        spark,
        lambda: evaluate_protocol("pooled", pooled_predictor),
        lambda: evaluate_protocol(
            "separate", RatingPredictor(probe_means, train_only_predictor.model)
        ),
        lambda: evaluate_protocol("train_only", train_only_predictor),
    )
    return create_local_dataframe(
        spark, rows, "protocol STRING, n_scored BIGINT, rmse DOUBLE"
    )


def build_pooled_features(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Return the history and probe ratings with features from means pooled over both."""
    means = FeatureMeans.learn(dataset.history.union(dataset.probe), dataset.films)
    return means.apply(dataset.history, learned=True), means.apply(dataset.probe)


def fit_pooled_predictor(dataset: Dataset, strict: bool = False) -> RatingPredictor:
    """Fit a predictor on the history using feature means pooled over history and probe."""
    fit_context = RatingPredictor.fitting(
        dataset.history, dataset.films, pooled_with=dataset.probe, strict=strict
    )
    with fit_context as (predictor, _):
        return predictor


def build_coefficient_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Fit the five-feature regression from ``moments`` and return one row per term."""
    schema = (
        "term STRING, estimate DOUBLE, std_error DOUBLE, t_value DOUBLE, p_value DOUBLE"
    )
    p_value = when(col("p_value") < MIN_P_VALUE, 0.0).otherwise(col("p_value"))
    terms = create_local_dataframe(spark, moments.terms(FEATURES), schema)
    return terms.withColumns(
        {"p_value": p_value, "n_rows": lit(moments.n_rows).cast("long")}
    )


def _compare_global_and_segment_models(
    history: DataFrame, probe: DataFrame, features_by_segment: dict
) -> DataFrame:
    """Return, per ``segment``, the RMSE of the global and segment models' clamped predictions."""
    empty_moments = Moments.empty(list(CENTRING_OFFSETS))
    moments_by_segment = Moments.by_group(history, "segment", CENTRING_OFFSETS)
    global_model = sum(moments_by_segment.values(), empty_moments).fit(
        FEATURES, strict=False
    )
    predictions = {}
    for segment, features in features_by_segment.items():
        segment_model = moments_by_segment.get(segment, empty_moments).fit(
            features, strict=False
        )
        for model_name, model in (("shared", global_model), ("own", segment_model)):
            predictions[segment, model_name] = when(
                col("segment") == segment, clamp(model.predict())
            )
    scores = evaluate(probe, predictions)
    rows = [
        (name, *scores[name, "shared"], scores[name, "own"].rmse)
        for name in features_by_segment
    ]
    schema = "segment STRING, n_scored BIGINT, shared_rmse DOUBLE, own_rmse DOUBLE"
    return create_local_dataframe(history.sparkSession, rows, schema)
