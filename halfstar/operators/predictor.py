"""Rating predictor built from mean lookup tables and a linear regression on five features."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from halfstar.functions.scale import clamp
from halfstar.operators.features import FEATURES, FeatureMeans
from halfstar.operators.regression import INTERCEPT, LinearModel, Moments
from halfstar.sources.tables import TableSet
from halfstar.sources.workspace import create_local_dataframe

# Typical rating and feature values, subtracted before computing moments.
CENTRING_OFFSETS = dict.fromkeys(("rating", *FEATURES), 3.5) | {"release_year": 2000.0}

_MEAN_TABLES = ("items", "genres", "users", "user_genres")
_COEFFICIENTS_SCHEMA = "term STRING, estimate DOUBLE"
_SETTINGS_SCHEMA = (
    "overall_mean DOUBLE, min_group_size INT, features ARRAY<STRING>, n_train BIGINT"
)


def compute_feature_moments(features_df: DataFrame) -> Moments:
    """Compute the moments of the rating and the five features over rows with a release year."""
    return Moments.of(features_df, CENTRING_OFFSETS)


@dataclass(frozen=True)
class RatingPredictor:
    """Predicts the rating for any user-film pair. ``n_train`` is the training row count."""

    means: FeatureMeans
    model: LinearModel
    n_train: int | None = None

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        films: DataFrame,
        *,
        means_from: DataFrame | None = None,
        strict: bool = True,
    ) -> Self:
        """Compute the means and fit the regression on valid ``ratings`` with a release year.

        Args:
            films: film metadata with columns ``item_id, genres, release_year``.
            means_from: ratings used to compute the means. Defaults to ``ratings``.
            strict: if True, raise on collinear features; otherwise drop them with a warning.
        """
        if means_from is None:
            with cls.fitting(ratings, films, strict=strict) as (predictor, _):
                return predictor
        means = FeatureMeans.learn(means_from, films)
        return cls._fitted_on(means.apply(ratings), means, strict)

    @classmethod
    @contextmanager
    def fitting(
        cls,
        ratings: DataFrame,
        films: DataFrame,
        *,
        pooled_with: DataFrame | None = None,
        strict: bool = True,
    ) -> Iterator[tuple[Self, DataFrame]]:
        """Fit a predictor and yield it with the scored training rows.

        The rows contain ``rating``, the features and ``prediction``, and should be used inside the
        ``with`` block. Ratings in ``pooled_with`` contribute to the means but not the regression.
        """
        columns = ("user_id", "item_id", "rating")
        input_df = ratings.select(*columns, lit(True).alias("is_fitted"))
        if pooled_with is not None:
            input_df = input_df.union(pooled_with.select(*columns, lit(False)))
        with FeatureMeans.learn_and_apply(input_df, films, keep=["is_fitted"]) as (
            means,
            features_df,
        ):
            train_df = features_df.filter("is_fitted").select(*CENTRING_OFFSETS)
            predictor = cls._fitted_on(train_df, means, strict)
            yield predictor, train_df.withColumn(
                "prediction", predictor.model.predict()
            )

    @classmethod
    def _fitted_on(
        cls, features_df: DataFrame, means: FeatureMeans, strict: bool
    ) -> Self:
        moments = compute_feature_moments(features_df)
        return cls(means, moments.fit(FEATURES, strict=strict), moments.n_rows)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the features, ``prediction`` and ``clamped`` (clipped to the rating scale).

        ``prediction`` and ``clamped`` are null for films without a release year.
        """
        scored = self.means.apply(pairs).withColumn("prediction", self.model.predict())
        return scored.withColumn("clamped", clamp(col("prediction")))

    def save(self, tables: TableSet, **extra_tables: DataFrame) -> None:
        """Write the mean tables, coefficients, settings and any ``extra_tables`` together."""
        estimates = self.model.estimates().items()
        features = list(self.model.weights)
        settings = [
            (self.means.overall, self.means.min_group_size, features, self.n_train)
        ]
        tables.write(
            {name: getattr(self.means, name) for name in _MEAN_TABLES}
            | {
                "coefficients": create_local_dataframe(
                    tables.spark, estimates, _COEFFICIENTS_SCHEMA
                ),
                "settings": create_local_dataframe(
                    tables.spark, settings, _SETTINGS_SCHEMA
                ),
            }
            | extra_tables
        )

    @classmethod
    def load(cls, tables: TableSet) -> Self:
        """Load the most recently saved predictor from ``tables``."""
        saved = tables.read(*_MEAN_TABLES, "coefficients", "settings")
        estimates = dict(saved.pop("coefficients").collect())
        overall_mean, min_group_size, features, *n_train = saved.pop("settings").first()
        model = LinearModel(
            estimates[INTERCEPT], {name: estimates[name] for name in features}
        )
        return cls(FeatureMeans(overall_mean, min_group_size, **saved), model, *n_train)
