"""Model comparison on the test set and final evaluation on the validation set.

The classic protocol computes train and test features from both splits combined, and validation
features from the validation ratings. Each scored rating contributes to its own features (target
leakage), so these errors are optimistic. ``train_only_leaderboard`` reports leakage-free errors.
"""

from collections.abc import Hashable
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from halfstar.functions.scale import clamp
from halfstar.operators.evaluation import (
    Score,
    select_best_blend,
    evaluate,
    evaluate_with_blends,
)
from halfstar.operators.features import (
    FEATURES,
    FeatureMeans,
    features_without,
    with_first_row_fallback,
    with_in_sample_features,
)
from halfstar.operators.predictor import (
    CENTRING_OFFSETS,
    RatingPredictor,
    compute_feature_moments,
)
from halfstar.operators.regression import LinearModel, Moments
from halfstar.operators.splitting import (
    require_known_ids,
    split_train_test,
    materialize_three_way_split,
)
from halfstar.plans.regression import build_coefficient_table
from halfstar.plans.splits import load_or_prepare_holdout
from halfstar.session import run_concurrently
from halfstar.sources.dataset import RATING_COLUMNS, Dataset, select_movie_attributes
from halfstar.sources.tables import Store, TableSet
from halfstar.sources.workspace import materialize, create_local_dataframe

METHODS = ("global_mean", "user_mean", "item_mean", "blend", "regression", "clamped")
# Maps leaderboard labels to methods. A Gaussian additive model with only linear terms is
# equivalent to linear regression; additive_smooth_model fits one with smooth terms.
LEADERBOARD = {
    "Just the average": "global_mean",
    "User mean rating": "user_mean",
    "Movie mean rating": "item_mean",
    "Movie & user mean rating": "blend",
    "Linear regression": "regression",
    "Linear regression limited": "clamped",
    "GAM": "regression",
}
# Maps each fallback strategy for small user-genre groups to its feature column.
FALLBACKS = {"own": "user_genre_mean", "first": "first_user_genre_mean"}

_RESULTS_SCHEMA = "scored_on STRING, method STRING, n_scored BIGINT, rmse DOUBLE"
_FALLBACK_RESULTS_SCHEMA = """
    fallback STRING, scored_on STRING, n_train BIGINT, n_scored BIGINT,
    user_genre_estimate DOUBLE, rmse DOUBLE, clamped_rmse DOUBLE
"""


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the history, fit seven predictors on the training set and write their test RMSE.

    Returns one ``method, n_scored, rmse`` row per ``LEADERBOARD`` entry. The blend weight is tuned
    on the test set. Fails if a feature is collinear.
    """
    dataset = Dataset(spark, data_dir)
    dev = _filter_splits(materialize_three_way_split(dataset.history), "train", "test")
    rows = [
        (label, *score)
        for label, score in Study.fit(dev, dataset.films).on_test().items()
    ]
    results = create_local_dataframe(
        spark, rows, "method STRING, n_scored BIGINT, rmse DOUBLE"
    )
    return Store(spark, output_dir).table("leaderboard").write_figures(results)


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the clamped regression and a refit without the user-genre feature on validation.

    Both are fitted on the training set. The refit is an unclamped ablation that shows how much the
    score depends on the feature with the most leakage. Fails if a feature is collinear, or if the
    validation set contains a user or movie missing from the other splits.
    """
    dataset = Dataset(spark, data_dir)
    splits = materialize_three_way_split(dataset.history)
    _, study, validation = run_concurrently(
        spark,
        lambda: require_known_ids(splits),
        lambda: Study.fit(_filter_splits(splits, "train", "test"), dataset.films),
        lambda: with_in_sample_features(
            _filter_splits(splits, "validation"), dataset.films
        ),
    )
    scores = study.on_validation(validation)
    rows = [(label, study.moments.n_rows, *score) for label, score in scores.items()]
    return create_local_dataframe(
        spark, rows, "method STRING, n_train BIGINT, n_scored BIGINT, rmse DOUBLE"
    )


def train_and_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study from zip archives, writing coefficients and test and validation RMSE.

    If ``output_dir`` already has complete dev and validation tables, the archives are not read.
    The fitted predictor and the test rows are saved for ``diagnose_study_model``.
    """
    store = Store(spark, output_dir)
    holdout = load_or_prepare_holdout(Dataset(spark, data_dir), store)
    split_dfs = holdout.read()
    dev, movies = _split_with_movies(split_dfs["dev"])
    study, validation = run_concurrently(
        spark,
        lambda: Study.fit(dev, movies),
        lambda: with_in_sample_features(
            split_dfs["validation"].select(*RATING_COLUMNS), movies
        ),
    )
    test_scores, validation_scores, *_ = run_concurrently(
        spark,
        study.on_test,
        lambda: study.on_validation(validation),
        lambda: store.table("coefficients").write_figures(
            build_coefficient_table(spark, study.moments)
        ),
        lambda: study.save(_get_study_tables(store, holdout)),
    )
    rows = [("test", label, *score) for label, score in test_scores.items()]
    rows += [
        ("validation", label, *score) for label, score in validation_scores.items()
    ]
    return store.table("results").write_figures(
        create_local_dataframe(spark, rows, _RESULTS_SCHEMA)
    )


def load_or_fit_study(dataset: Dataset, store: Store) -> TableSet:
    """Return the table set holding the predictor fitted on dev, its ``terms`` and ``test`` rows.

    Missing tables are built first, from the archives if necessary.
    """
    holdout = load_or_prepare_holdout(dataset, store)
    tables = _get_study_tables(store, holdout)
    if not tables.exists():
        Study.fit(*_split_with_movies(holdout.read("dev")["dev"])).save(tables)
    return tables


def literal_feature_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the effect of sharing the first movie's fallback across a small user-genre group.

    Fits one regression per ``FALLBACKS`` strategy and evaluates it on test and validation, with and
    without clamping. Writes both sets of coefficients. Fails if a feature is collinear.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    splits = materialize_three_way_split(dataset.history)

    def build_features(*split_names: str) -> DataFrame:
        ratings = _filter_splits(splits, *split_names)
        fallback_col = FALLBACKS["first"]
        with FeatureMeans.learn_and_apply(
            ratings, dataset.films, ["item_id", "split"]
        ) as (_, df):
            df = with_first_row_fallback(df, fallback_col).select(
                *CENTRING_OFFSETS, fallback_col, "split"
            )
            return materialize(df, partition_by="split")

    tasks = [
        partial(build_features, "train", "test"),
        partial(build_features, "validation"),
    ]
    features_df = reduce(DataFrame.union, run_concurrently(spark, *tasks))
    coefficients, results = [], []
    for fallback, column in FALLBACKS.items():
        df = features_df.withColumn("user_genre_mean", col(column))
        moments = compute_feature_moments(_filter_splits(df, "train"))
        model = moments.fit(FEATURES)
        terms = build_coefficient_table(spark, moments)
        coefficients.append(terms.select(lit(fallback).alias("fallback"), "*"))
        weight = model.weights["user_genre_mean"] if moments.n_rows else None
        predictions = {"plain": model.predict(), "clamped": clamp(model.predict())}
        for split in ("test", "validation"):
            (n_scored, rmse), clamped = evaluate(
                _filter_splits(df, split), predictions
            ).values()
            results.append(
                (fallback, split, moments.n_rows, n_scored, weight, rmse, clamped.rmse)
            )
    store.table("fallback_coefficients").write_figures(
        reduce(DataFrame.union, coefficients)
    )
    results_df = create_local_dataframe(spark, results, _FALLBACK_RESULTS_SCHEMA)
    return store.table("fallback_results").write_figures(results_df)


def train_only_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare predictors on test and validation using features learned only from the training set.

    Returns one row per split and method in ``METHODS``. The blend weight is tuned on the test set
    and reused for validation. Fails if a feature is collinear.
    """
    dataset = Dataset(spark, data_dir)
    splits = materialize_three_way_split(dataset.history)
    predictor = RatingPredictor.fit(_filter_splits(splits, "train"), dataset.films)

    def evaluate_split(split: str) -> dict[Hashable, Score]:
        features_df = predictor.means.apply(_filter_splits(splits, split))
        return _score_methods(features_df, predictor.means.overall, predictor.model)

    test_scores, validation_scores = run_concurrently(
        spark, lambda: evaluate_split("test"), lambda: evaluate_split("validation")
    )
    rows = [
        (
            split,
            method,
            *scores[select_best_blend(test_scores) if method == "blend" else method],
        )
        for split, scores in (("test", test_scores), ("validation", validation_scores))
        for method in METHODS
    ]
    results = create_local_dataframe(spark, rows, _RESULTS_SCHEMA)
    return (
        Store(spark, output_dir).table("train_only_leaderboard").write_figures(results)
    )


@dataclass(frozen=True)
class Study:
    """Training statistics, fitted predictor and test set for the classic protocol."""

    train_mean: float | None
    moments: Moments
    predictor: RatingPredictor
    test: DataFrame

    @classmethod
    def fit(cls, dev: DataFrame, movies: DataFrame) -> Self:
        """Compute feature means from all of ``dev`` and fit the model on its 'train' split."""
        means = FeatureMeans.learn(dev, movies)
        # Rows without a year are excluded from the fit but feed the train mean in the same pass.
        train = means.apply(_filter_splits(dev, "train"), learned=True)
        train = train.withColumn("dated", isnotnull("release_year")).fillna(
            0, "release_year"
        )
        group_moments = Moments.by_group(train, "dated", CENTRING_OFFSETS)
        empty_moments = Moments.empty(list(CENTRING_OFFSETS))
        moments = group_moments.get(True, empty_moments)
        train_mean = (moments + group_moments.get(False, empty_moments)).mean("rating")
        predictor = RatingPredictor(means, moments.fit(FEATURES), moments.n_rows)
        return cls(
            train_mean, moments, predictor, _filter_splits(dev, "test").drop("split")
        )

    def save(self, tables: TableSet) -> None:
        """Save the predictor, its coefficient statistics (``terms``) and ``test`` rows together."""
        terms = build_coefficient_table(tables.spark, self.moments)
        self.predictor.save(tables, terms=terms, test=self.test)

    def on_test(self) -> dict[str, Score]:
        """Return test set scores keyed by leaderboard label."""
        features_df = self.predictor.means.apply(self.test, learned=True)
        scores = _score_methods(features_df, self.train_mean, self.predictor.model)
        scores["blend"] = scores[select_best_blend(scores)]
        return {label: scores[method] for label, method in LEADERBOARD.items()}

    def on_validation(self, features_df: DataFrame) -> dict[str, Score]:
        """Evaluate the selected model and a refit that drops the feature with the most leakage."""
        reduced_model = self.moments.fit(features_without("user_genre_mean"))
        predictions = {
            "Linear regression limited": clamp(self.predictor.model.predict()),
            "Without user genre mean": reduced_model.predict(),
        }
        return evaluate(features_df, predictions)


def _get_study_tables(store: Store, holdout: TableSet) -> TableSet:
    """Return the study tables, keyed by holdout version so they always match their splits."""
    return store.table_set(f"study/{holdout.location().rpartition('/')[2]}")


def _split_with_movies(dev: DataFrame) -> list[DataFrame]:
    """Return a saved dev table's train/test split and its movies, which also cover validation."""
    movies = dev.select("item_id", "title", "genres").distinct()
    return run_concurrently(
        dev.sparkSession,
        lambda: split_train_test(dev.select(*RATING_COLUMNS)),
        lambda: materialize(select_movie_attributes(movies)),
    )


def _filter_splits(splits: DataFrame, *split_names: str) -> DataFrame:
    return splits.filter(col("split").isin(*split_names))


def _score_methods(
    features_df: DataFrame, train_mean: float | None, model: LinearModel
) -> dict[Hashable, Score]:
    """Evaluate all methods and blends in one pass, keying blend scores by weight percentage."""
    predictions = {
        "global_mean": lit(train_mean).cast("double"),
        "regression": model.predict(),
        "clamped": clamp(model.predict()),
    }
    return evaluate_with_blends(features_df, predictions)
