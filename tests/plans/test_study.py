from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from halfstar.plans import splits, study
from halfstar.plans.common_sql import HISTORY, with_features, assign_three_way_split
from halfstar.sources.tables import SCHEMA_FILE, Store
from tests import brute_force
from tests.support import assert_rows_equal, frame


def split(*names: str) -> str:
    return f"(FROM {assign_three_way_split(HISTORY)} WHERE split IN {list(names)})"


def test_both_fallbacks_are_fitted_and_scored(spark, data_dir):
    def build_features(source_sql: str, fallback: str) -> pd.DataFrame:
        features = frame(
            data_dir, f"FROM {with_features(source_sql, source_sql)} ORDER BY item_id"
        )
        if fallback == "first":
            groups = features.groupby(["user_id", "genres"], dropna=False)
            features["user_genre_mean"] = groups.user_genre_mean.transform("first")
        return features.dropna(subset="release_year")

    expected = []
    for fallback in ("own", "first"):
        queries = [split("train", "test"), split("validation")]
        by_split = dict(
            list(
                pd.concat(build_features(query, fallback) for query in queries).groupby(
                    "split"
                )
            )
        )
        train = by_split.pop("train")
        estimates = brute_force.fit_least_squares(train)
        for name, holdout in by_split.items():
            predictions = brute_force.build_design_matrix(holdout) @ estimates
            rmses = [
                brute_force.rmse(holdout, x)
                for x in (predictions, predictions.clip(0.5, 5))
            ]
            expected.append(
                (fallback, name, len(train), len(holdout), estimates[4], *rmses)
            )
    assert_rows_equal(study.literal_feature_study(spark, data_dir), expected)


def test_incomplete_split_is_rebuilt_and_complete_split_is_reused(
    spark, odd_dir, tmp_path
):
    store = Store(spark, tmp_path)
    built = (
        splits.obtain_holdout_tables(spark, odd_dir, tmp_path).drop("origin").collect()
    )
    for name in splits.HOLDOUT_SPLITS:
        spark.catalog.dropTempView(splits.session_view_name(store, name))
    Path(urlparse(store.table("validation").location()).path, SCHEMA_FILE).unlink()

    resumed = splits.obtain_holdout_tables(spark, odd_dir, tmp_path)
    assert_rows_equal(
        resumed.select("split", "origin"), [("dev", "saved"), ("validation", "built")]
    )
    assert_rows_equal(resumed.drop("origin"), built)
