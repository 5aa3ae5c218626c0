import time

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col

from halfstar.operators.features import FeatureMeans
from halfstar.operators.joins import lookup_join
from halfstar.operators.predictor import RatingPredictor
from halfstar.session import held_setting
from halfstar.sources import sizes
from halfstar.sources.dataset import Dataset
from halfstar.sources.sizes import measure_size_bytes, inherit_size_bound, size_of
from halfstar.sources.tables import Store
from halfstar.sources.workspace import materialize, materialize_with_cleanup
from tests.support import count_jobs, get_physical_plan


@pytest.fixture
def rows(spark):
    return spark.range(0, 1000, numPartitions=3).selectExpr(
        "id AS key",
        "IF(id % 3 = 0, NULL, repeat('é', CAST(id % 7 AS INT))) AS `a.text`",
        "array(named_struct('x', id, 'y', 'abc')) AS nested",
        "map(id, array(1D, 2D)) AS mapped",
        "id % 2 AS side",
    )


@pytest.mark.parametrize("condition", ["true", "key < 0", "false"])
def test_written_table_size_is_known_without_spark_job(
    spark, rows, tmp_path, condition
):
    filtered_df = rows.filter(condition)
    store = Store(spark, tmp_path)
    store.table("one").write(filtered_df, partition_by="side")
    store.table_set("set").write({"a": filtered_df})
    tables = [
        materialize(filtered_df.repartition(2, "key")),
        materialize_with_cleanup(spark, lambda: filtered_df),
        store.table("one").read(),
        store.table_set("set").read()["a"],
    ]
    assert (
        count_jobs(spark, lambda: [lookup_join(rows, table, "key") for table in tables])
        == 0
    )
    assert count_jobs(spark, lambda: size_of(filtered_df)) > 0
    assert [size_of(table) for table in tables] == [size_of(filtered_df)] * len(tables)


def test_size_is_measured_after_write_when_observation_times_out(rows, monkeypatch):
    monkeypatch.setattr(sizes, "_WAIT_SECONDS", 0.01)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(5)))
    assert size_of(materialize(rows)).n_rows == 1000


def test_inherited_size_bound_counts_only_projected_columns(spark, rows):
    source_df = materialize(rows)
    projected_df = source_df.select("key", "nested", (col("side") / 2).alias("half"))
    assert measure_size_bytes(
        inherit_size_bound(source_df, projected_df.filter("key < 9"))
    ) == measure_size_bytes(projected_df)
    with pytest.raises(KeyError):
        inherit_size_bound(
            source_df, source_df.selectExpr("repeat('x', 100) AS new_text")
        )


def test_broadcast_decision_uses_uncompressed_size(spark):
    table = materialize(
        spark.range(300).selectExpr("id AS key", "repeat('x', 50000) AS text")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(10**7).toDF("key"), table, "key")
    )


def test_joining_fitted_or_loaded_means_triggers_no_spark_job(
    spark, sample_dir, tmp_path
):
    data = Dataset(spark, sample_dir)
    tables = Store(spark, tmp_path).table_set("predictor")
    RatingPredictor.fit(data.history, data.films).save(tables)
    for means in (
        FeatureMeans.learn(data.history, data.films),
        RatingPredictor.load(tables).means,
    ):
        assert count_jobs(spark, lambda means=means: means.apply(data.probe)) == 0


def test_config_is_restored_when_last_overlapping_override_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first = held_setting(spark, key, "7")
    second = held_setting(spark, key, "7")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None
