"""Split wide rows into equal-weight runs in key order, shuffling the rows only once.

Run boundaries and size-bounded range partitions are computed from the keys alone. The row count
and weight preceding each range are known up front, so each task can number its rows independently.
One entry per range and per run is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    when,
)

from halfstar.functions.columns import literal_array, ceil_div
from halfstar.operators.ordering import with_row_number
from halfstar.session import get_shuffle_partitions
from halfstar.sources.sizes import variable_length_bytes
from halfstar.sources.workspace import materialize, eager_shuffle_cleanup

# Minimum range size, to avoid splitting a small table into tiny tasks and files.
_MIN_RANGE_BYTES = 1 << 20


def assign_weighted_runs(keyed: DataFrame, n_runs: int, range_bytes: int) -> DataFrame:
    """Add zero-based ``run`` and ``slot`` columns to ``keyed (row, key)``, which is read twice.

    ``key`` is the sort key, a struct with a positive ``weight`` field. Each row is assigned to the
    run containing the midpoint of its weight. A task receives at most twice ``range_bytes``, or
    that much plus one row. Only the rows of a hot key that fills an entire range are materialized,
    since they can only be told apart by row number.
    """
    with eager_shuffle_cleanup(keyed.sparkSession):
        boundaries = _RunBoundaries.of(keyed, n_runs, range_bytes)
    run = weighted_bucket_index(
        col("before"), col("key.weight"), n_runs, boundaries.total_weight
    )
    slot = (col("position") - literal_array(boundaries.run_starts)[col("run")]).alias(
        "slot"
    )
    return (
        boundaries.numbered(keyed)
        .withColumn("run", run)
        .select("row", "key", "run", slot)
    )


def weighted_bucket_index(
    weight_before: Column, weight: Column, n_buckets: int, total_weight: int
) -> Column:
    """Return the index of the equal-weight bucket containing the midpoint of a row's weight."""
    doubled_midpoint = _widen_integer(2 * weight_before + weight)
    return call_function(
        "div", doubled_midpoint * n_buckets, lit(2 * max(total_weight, 1))
    ).cast("int")


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], value_columns: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Add each value column's exclusive prefix sum as ``NAME_before``, and also return the totals.

    Rows must be unique on ``order_by``. Sums are computed within each range partition, and only
    the partition totals are collected.
    """
    partitioned = df.repartitionByRange(*order_by)
    materialized = materialize(partitioned.withColumn("part", spark_partition_id()))
    totals = {
        part: sums
        for part, *sums in materialized.groupBy("part").sum(*value_columns).collect()
    }
    partition_sums = [
        totals.get(part, [0] * len(value_columns))
        for part in range(max(totals, default=0) + 1)
    ]
    column_offsets = [
        list(accumulate(sums, initial=0)) for sums in zip(*partition_sums, strict=True)
    ]
    sums = {}
    for name, offsets in zip(value_columns, column_offsets, strict=True):
        local_sum = _exclusive_prefix_sum(col(name), "part", *order_by)
        sums[f"{name}_before"] = literal_array(offsets)[col("part")] + local_sum
    result = materialized.repartitionById(len(partition_sums), "part").withColumns(sums)
    return result, [offsets[-1] for offsets in column_offsets]


@dataclass(frozen=True)
class _RunBoundaries:
    """Boundaries of the range partitions and runs.

    Attributes:
        floors: array of each range's minimum key.
        positions, weights: cumulative row count and weight before each range, then the totals.
        crowds: indices of the ranges that hold a single hot key with too many rows for one task.
        run_starts: row offset of each run.
    """

    floors: Column
    positions: list[int]
    weights: list[int]
    crowds: list[int]
    run_starts: list[int]

    @classmethod
    def of(cls, keyed: DataFrame, n_runs: int, range_bytes: int) -> Self:
        """Compute the boundaries from each distinct key's row count, weight and size in bytes."""
        weight = col("key.weight")
        n_rows = col("n_rows")
        weight_before = col("weight_before")
        key_stats = keyed.groupBy("key").agg(
            count("*").alias("n_rows"),
            F.sum(weight).alias("weight"),
            F.sum(
                variable_length_bytes(col("row"), keyed.schema["row"].dataType)
            ).alias("bytes"),
        )
        key_stats, totals = with_prefix_sums(
            materialize(key_stats), ["key"], ["n_rows", "weight", "bytes"]
        )
        total_rows, total_weight, total_bytes = totals
        bytes_per_partition = total_bytes // get_shuffle_partitions(keyed.sparkSession)
        target_bytes = min(range_bytes, max(bytes_per_partition, _MIN_RANGE_BYTES))

        # A key's rows may span several runs. Count how many of them precede each run.
        endpoints = (weight_before, weight_before + (n_rows - 1) * weight)
        runs = sequence(
            *[
                weighted_bucket_index(end, weight, n_runs, total_weight)
                for end in endpoints
            ]
        )
        gap = (
            _widen_integer(lit(2 * total_weight)) * col("run")
            - _widen_integer(2 * weight_before + weight) * n_runs
        )
        n_preceding = ceil_div(
            greatest(gap, lit(0)), _widen_integer(2 * weight) * n_runs
        )
        segments = key_stats.withColumn("run", explode(runs)).groupBy(
            expr(f"bytes_before DIV {target_bytes}").alias("stretch"),
            ((n_rows > 1) & (col("bytes") > target_bytes)).alias("is_crowd"),
            "run",
        )
        segments = materialize(
            segments.agg(
                F.min("key").alias("floor"),
                F.min("n_rows_before").alias("position"),
                F.min(weight_before).alias("before"),
                F.min(col("n_rows_before") + n_preceding).alias("run_start"),
            )
        )

        ranges, run_starts = {}, [total_rows] * n_runs
        for segment in sorted(segments.drop("floor").collect()):
            ranges.setdefault((segment.stretch, segment.is_crowd), segment)
            run_starts[segment.run] = min(run_starts[segment.run], segment.run_start)
        lower_bounds = segments.groupBy("stretch", "is_crowd").agg(
            F.min("floor").alias("floor")
        )
        return cls(
            lower_bounds.agg(sort_array(collect_list("floor"))).scalar(),
            [*(first.position for first in ranges.values()), total_rows],
            [*(first.before for first in ranges.values()), total_weight],
            [range_id for range_id, (_, is_hot_key) in enumerate(ranges) if is_hot_key],
            run_starts,
        )

    @property
    def total_weight(self) -> int:
        """The total weight of all rows."""
        return self.weights[-1]

    def numbered(self, keyed: DataFrame) -> DataFrame:
        """Add each row's zero-based ``position`` and the cumulative weight ``before`` it."""
        range_id = col("range")
        n_ranges = max(len(self.positions) - 1, 1)
        assigned = self._with_range(keyed, n_ranges)
        weight = col("key.weight")
        shuffled = assigned.filter(~range_id.isin(self.crowds)).repartitionById(
            n_ranges, range_id
        )
        shuffled = shuffled.withColumns(
            {
                "position": _exclusive_prefix_sum(lit(1), "range", "key"),
                "before": _exclusive_prefix_sum(weight, "range", "key"),
            }
        )
        if self.crowds:
            hot_ranges = set(self.crowds)
            spans = enumerate(pairwise(self.positions))
            sizes = [
                end - start if index in hot_ranges else 0
                for index, (start, end) in spans
            ]
            local_position = (
                col("position")
                - literal_array(list(accumulate(sizes, initial=1)))[range_id]
            )
            hot_rows = with_row_number(
                assigned.filter(range_id.isin(self.crowds)), ["range"]
            )
            shuffled = shuffled.union(
                hot_rows.withColumns(
                    {"position": local_position, "before": local_position * weight}
                )
            )
        return shuffled.withColumns(
            {
                "position": literal_array(self.positions)[range_id] + col("position"),
                "before": literal_array(self.weights)[range_id] + col("before"),
            }
        )

    def _with_range(self, keyed: DataFrame, n_ranges: int) -> DataFrame:
        """Add the last ``range`` whose lower bound is at most the key, using binary search."""
        df = keyed.withColumn("at", lit(0))
        index = col("at")
        for level in reversed(range((n_ranges - 1).bit_length())):
            next_index = index + (1 << level)
            should_advance = get(self.floors, next_index) <= col("key")
            df = df.withColumn("at", when(should_advance, next_index).otherwise(index))
        # The explode stops Spark from inlining the search into every filter on its result.
        return df.select("row", "key", explode(array(index)).alias("range"))


def _exclusive_prefix_sum(value: Column, partition_by: str, *order_by: str) -> Column:
    window = (
        Window.partitionBy(partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value


def _widen_integer(value: Column) -> Column:
    """Cast an integer to decimal so that multiplying it by a bucket count cannot overflow."""
    return value.cast("decimal(20, 0)")
