"""Check jobs that read zip archives against reference SQL run on the extracted tables."""

import pandas as pd
import pytest

from halfstar.functions.films import MAIN_GENRES
from halfstar.plans import development, ingest, splits, study
from halfstar.plans.common_sql import (
    FEATURES,
    RATING_COLUMNS,
    with_features,
    held_out,
    assign_three_way_split,
    with_movie_columns,
)
from halfstar.plans.ingest_sql import READ_ITEMS, READ_RATINGS
from halfstar.plans.study_sql import FINAL_VALIDATION, MODEL_LEADERBOARD
from halfstar.sources.tables import Store
from tests import brute_force
from tests.brute_force import read_archive_lines
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    frame,
    write_tables,
    make_zip_archive,
)


@pytest.fixture
def unpacked_dir(data_dir, tmp_path) -> str:
    """Extract the archived ratings and movies into input tables without using Spark."""
    lines = list(enumerate(read_archive_lines(data_dir)))
    lines_dir = write_tables(
        tmp_path / "lines",
        rating_lines=[
            (n, path, raw) for n, (_, path, _, raw) in lines if "ratings" in path
        ],
        movie_lines=[(n, raw) for n, (_, path, _, raw) in lines if "movies" in path],
    )
    movie_records = connect_duckdb(lines_dir).sql(
        f"FROM ({READ_ITEMS}) WHERE item_id NOT NULL ORDER BY line_id"
    )
    return write_tables(
        tmp_path / "unpacked",
        ratings=connect_duckdb(lines_dir).sql(READ_RATINGS).fetchall(),
        movies=list({row[1]: row[1:] for row in movie_records.fetchall()}.values()),
    )


def test_read_zip_lines_matches_reference(spark, data_dir):
    assert_rows_equal(
        ingest.read_zip_lines(spark, data_dir), read_archive_lines(data_dir)
    )


def test_holdout_tables_match_sql(spark, data_dir, unpacked_dir):
    sql = f"SELECT {RATING_COLUMNS}, title, genres, split FROM {with_movie_columns(held_out('ratings'))}"
    assert_matches_sql(
        splits.prepare_holdout_tables(spark, data_dir), unpacked_dir, sql
    )


def test_train_and_validate_matches_sql(spark, data_dir, unpacked_dir):
    sql = f"""
        SELECT 'test' AS scored_on, * FROM ({MODEL_LEADERBOARD})
        UNION ALL SELECT 'validation', method, n_scored, rmse FROM ({FINAL_VALIDATION})
    """
    assert_matches_sql(study.train_and_validate(spark, data_dir), unpacked_dir, sql)


def test_every_rating_line_is_either_stored_or_quarantined(spark, odd_dir, tmp_path):
    stored_df = splits.prepare_holdout_tables(spark, odd_dir, tmp_path)
    store = Store(spark, tmp_path)
    quarantined_df = store.table("quarantine/archive_rating_lines").read()
    n_lines = sum(
        "ratings" in member for _, member, _, _ in read_archive_lines(odd_dir)
    )
    assert stored_df.count() + quarantined_df.count() == n_lines
    assert_rows_equal(
        store.table("quarantine/archives").read().select("archive_id"),
        [(4,), (5,), (6,)],
    )


def test_rerun_overwrites_holdout_tables(spark, odd_dir, tmp_path):
    splits.prepare_holdout_tables(spark, odd_dir, tmp_path / "output")
    archive = (1, "one.zip", make_zip_archive([("ratings.dat", "1::2::3::4")]))
    data_dir = write_tables(tmp_path / "next", rating_archives=[archive])
    rerun_df = splits.prepare_holdout_tables(spark, data_dir, tmp_path / "output")
    assert_rows_equal(rerun_df, [(1, 2, 3.0, 4, None, None, "dev")])


def test_resumed_study_does_not_require_archives(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "output"
    first_run = study.train_and_validate(spark, odd_dir, output_dir).collect()
    assert_rows_equal(
        study.train_and_validate(spark, str(tmp_path / "nothing_here"), output_dir),
        first_run,
    )
    assert Store(spark, output_dir).table("coefficients").read().count() == 6


def test_explore_dev_split_matches_pandas(spark, data_dir, unpacked_dir, monkeypatch):
    monkeypatch.setattr(development, "USER_HEADS", (5,))
    dev = frame(
        unpacked_dir,
        f"FROM {with_movie_columns(held_out('ratings'))} WHERE split = 'dev'",
    )
    rated_at = pd.to_datetime(dev.ts.where(dev.ts.between(0, 4102444799)), unit="s").dt
    numeric_dims = {
        "user": dev.user_id,
        "release_year": dev.release_year,
        "rating_year": rated_at.year,
    }
    numeric_dims |= {
        "rating_month": rated_at.month,
        "rating_weekday": (rated_at.dayofweek + 1) % 7 + 1,
    }
    dimensions = {
        section: values.astype("Int64") for section, values in numeric_dims.items()
    }
    dimensions |= {section: dev[section] for section in ("rating", "title", "genres")}

    groups = [("overall", "all", dev, dev.rating)]
    for section, values in dimensions.items():
        for label, rows in dev.groupby(values.astype("string"), dropna=False):
            groups.append(
                (section, None if label is pd.NA else label, rows, rows.rating)
            )
    for tag in MAIN_GENRES:
        rows = dev[dev.genres.str.contains(tag, na=False)]
        groups.append(("tag", tag, rows, rows.rating))
    for entity, column, top_ks in (
        ("title", "title", (100, 1000)),
        ("user", "user_id", (5,)),
    ):
        key = dev[column].fillna("<null>")
        sizes, means = dev.groupby(key).size(), dev.groupby(key).rating.mean()
        cohorts = {
            f"top_{k}": sizes.rank(method="min", ascending=False) <= k for k in top_ks
        }
        cohorts |= {
            "all": sizes > 0,
            "rest": sizes.rank(method="min") <= len(sizes) - top_ks[-1],
        }
        groups += [
            (f"{entity}_cohort", c, dev[key.map(m)], means[m])
            for c, m in cohorts.items()
        ]
    expected = pd.DataFrame(
        (
            section,
            label,
            len(rows),
            *rows[["user_id", "item_id"]].nunique(),
            x.mean(),
            x.std(),
        )
        for section, label, rows, x in groups
        if len(rows)
    )
    assert_rows_equal(development.explore_dev_split(spark, data_dir), expected)


def test_diagnostics_use_saved_model_without_refitting(
    spark, data_dir, unpacked_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    study.train_and_validate(spark, data_dir, output_dir)
    monkeypatch.delattr(study.Study, "fit")
    result = development.diagnose_study_model(
        spark, str(tmp_path / "nothing_here"), output_dir
    )
    actual = {row[:3]: row.value for row in result.collect()}

    dev_sql = f"(FROM {assign_three_way_split('ratings')} WHERE split <> 'validation')"
    rows = frame(unpacked_dir, f"FROM {with_features(dev_sql, dev_sql)}")
    test = rows[rows.split == "test"]
    with_year = rows.dropna(subset="release_year")
    estimates = brute_force.fit_least_squares(with_year[with_year.split == "train"])
    scored = with_year[with_year.split == "test"].assign(
        fit=lambda x: brute_force.build_design_matrix(x) @ estimates
    )
    blend = 0.35 * test.item_mean + 0.65 * test.user_mean
    expected = {("blend", "35", "rmse"): brute_force.rmse(test, blend)}
    contributions = estimates * brute_force.build_design_matrix(scored).mean(axis=0)
    for term, estimate, contribution in zip(
        ["intercept", *FEATURES], estimates, contributions
    ):
        expected |= {
            ("term", term, "estimate"): estimate,
            ("term", term, "contribution"): contribution,
        }
    for rating, predictions in scored.groupby("rating").fit:
        metrics = {"n_scored": len(predictions), "q3": predictions.quantile(0.75)}
        metrics |= {"mean_residual": rating - predictions.mean()}
        expected |= {
            ("rating", str(rating), name): value for name, value in metrics.items()
        }

    assert {key: actual[key] for key in expected} == pytest.approx(expected)
    assert len(actual) == 19 + 6 * 5 + 9 * scored.rating.nunique()
    assert Store(spark, output_dir).table("test_predictions").read().count() == len(
        scored
    )
