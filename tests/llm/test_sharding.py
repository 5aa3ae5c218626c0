import math
import random
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    length,
    lit,
    spark_partition_id,
)

from halfstar.llm.sharding import (
    assign_shards,
    build_file_manifest,
    hilbert_index,
    write_shards,
)
from halfstar.sources.workspace import (
    new_scratch_path,
    scratch_scope,
    create_local_dataframe,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import assert_rows_equal, largest_partition_share, setting


@pytest.fixture
def many_ranges(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def assert_contiguous_slots(sharded):
    for _, slots in sharded.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    points = list(product(range(1 << bits), repeat=n_axes))
    cells = create_local_dataframe(
        spark, [(point,) for point in points], "point ARRAY<INT>"
    )
    index = hilbert_index([col("point")[axis] for axis in range(n_axes)], bits)
    indexes, path = zip(*sorted(cells.select(index, "point").collect()), strict=True)
    assert indexes == tuple(range(len(points)))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("range_bytes", [128 << 20, 2_000])
def test_curve_indexes_and_shards_match_brute_force(spark, many_ranges, range_bytes):
    rng = random.Random(0)
    texts = [None, "a", "b", "b", "b", "c", "d", "é", "z" * 300_000]
    rows = [
        (i, rng.choice([None, *range(-9, 30)]), rng.choice(texts)) for i in range(203)
    ]
    df = create_local_dataframe(spark, rows, "id INT, x INT, text STRING")
    sharded = assign_shards(df, ["x", "text"], 7, None, ["id"], 3, range_bytes)
    assert_rows_equal(sharded, brute_force.shards(rows, 7, 3))


def test_files_can_be_pruned_by_either_dimension(spark, tmp_path, many_ranges):
    grid = spark.range(64 * 64).selectExpr(
        "exp(id % 64) AS x", "lpad(id DIV 64, 2, '0') AS y"
    )
    stored = write_shards(assign_shards(grid, ["x", "y"], 16), str(tmp_path / "shards"))
    assert_rows_equal(stored.select("x", "y"), grid)
    manifest = build_file_manifest(stored, ["x", "y"])
    for predicate in ("min.x <= 2", "max.y >= '60'"):
        scan_stats = manifest.where(predicate).agg(
            count_distinct("shard"), F.sum("n_rows")
        )
        n_shards, n_rows = scan_stats.first()
        assert n_shards == 4 and n_rows <= 64 * 64 // 4


def test_edge_case_and_duplicate_rows_are_distributed_evenly(spark, many_ranges):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "the same")] * 45]
    special_floats = array(*map(lit, [math.nan, -math.inf, -0.0, 0.0]))[
        col("doc_id") % 4
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("x", special_floats)
    sharded = assign_shards(docs, ["text", "x"], 8, tie_break=["doc_id"])
    assert_rows_equal(
        sharded.drop("shard", "slot", "curve_index"), docs.drop("shard", "slot")
    )
    result = sharded.select("shard", "slot", "curve_index").toArrow().to_pandas()
    assert sorted(result.shard.value_counts()) == [6] * 3 + [7] * 5
    assert result.sort_values(["shard", "slot"]).curve_index.is_monotonic_increasing
    assert_contiguous_slots(result)


def test_shard_weights_are_balanced_within_one_row(spark, many_ranges):
    df = spark.range(2_000).selectExpr("id", "1 + id * id % 997 + id AS bytes")
    result = assign_shards(df, ["id"], 7, weight=col("bytes")).toArrow().to_pandas()
    totals = result.groupby("shard").bytes.sum()
    assert (
        len(totals) == 7 and (totals - totals.mean()).abs().max() <= result.bytes.max()
    )
    assert_contiguous_slots(result)


def test_texts_are_not_materialized_and_partition_bytes_are_bounded(spark):
    # The long texts compress poorly and are all at one end of the Hilbert curve.
    hashes = (
        "transform(sequence(0, if(id < 200, 150, 1)), i -> sha2(id || ':' || i, 256))"
    )
    docs = spark.range(1_000).selectExpr("id", f"array_join({hashes}, '') AS text")
    with scratch_scope(spark):
        sharded = assign_shards(docs, ["id"], 4, tie_break=["id"], range_bytes=100_000)
        partition_stats = sharded.groupBy(spark_partition_id()).agg(
            F.sum(length("text")), F.max("slot")
        )
        partition_bytes = [n_bytes for _, n_bytes, _ in partition_stats.collect()]
        scratch_files = Path(urlparse(new_scratch_path(spark)).path).parent.rglob(
            "*.parquet"
        )
        assert (
            0
            < sum(file.stat().st_size for file in scratch_files)
            < sum(partition_bytes) / 20
        )
    assert max(partition_bytes) <= 100_000 + 151 * 64


def test_rows_with_identical_keys_span_partitions_and_shards(spark, many_ranges):
    x = "CASE id % 3 WHEN 0 THEN 100 WHEN 1 THEN 700 ELSE id END AS x"
    df = spark.range(900, numPartitions=8).selectExpr("id", x)
    sharded = assign_shards(df, ["x"], 7, weight=1 + col("x") % 3, range_bytes=1_000)
    result = sharded.toArrow().to_pandas().sort_values(["shard", "slot"])
    assert (
        sorted(result.id) == list(range(900))
        and result.curve_index.is_monotonic_increasing
    )
    weights = 1 + result.x % 3
    assert (
        result.shard == (2 * weights.cumsum() - weights) * 7 // (2 * weights.sum())
    ).all()
    assert_contiguous_slots(result)
    assert largest_partition_share(sharded) < 0.2


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded = assign_shards(documents(spark, []), ["doc_id"], 8)
    assert write_shards(sharded, str(tmp_path / "shards")).isEmpty()
