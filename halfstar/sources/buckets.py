"""Parquet tables bucketed and sorted by key.

Rows are shuffled once, on write. Later aggregations and joins on the key need no exchange for that
table, and a filter on a single key reads only one bucket.

Each bucket is read by a single task. To avoid skew, hot keys that exceed a bucket's capacity are
stored in separate, unbucketed files, where their rows can be distributed across tasks.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import StructType

from halfstar.functions.columns import quoted
from halfstar.session import get_shuffle_partitions
from halfstar.sources.sizes import TableSize, size_of, write_measured

ROWS_PER_BUCKET = 8_000_000

# Expected number of rows in the hot key detection sample for a key that fills one bucket.
_SAMPLES_PER_BUCKET = 400
_BUCKETED, _SPREAD = "buckets", "spread"


@dataclass(frozen=True)
class BucketLayout:
    """A bucketing spec: ``n_buckets`` hashed by ``keys`` and sorted by ``keys`` and ``then_by``.

    ``hot`` lists the 64-bit hashes of the hot keys, which are stored unbucketed.
    """

    keys: Sequence[str]
    then_by: Sequence[str]
    n_buckets: int
    hot: Sequence[int] = ()

    @classmethod
    def for_unique_keys(
        cls, spark: SparkSession, keys: Sequence[str], n_rows: int
    ) -> Self:
        """Size a layout for ``n_rows``, with a power-of-two bucket count, at least one per core."""
        n_cores = min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        target_buckets = max(math.ceil(n_rows / ROWS_PER_BUCKET), n_cores)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            list(keys), [], min(1 << (target_buckets - 1).bit_length(), max_buckets)
        )

    @classmethod
    def for_rows(
        cls, rows: DataFrame, keys: Sequence[str], then_by: Sequence[str] = ()
    ) -> Self:
        """Build a layout for all or most of ``rows``, with no more hot keys than buckets.

        Hot keys are detected by sampling, which only affects row placement and never drops rows.
        """
        n_rows = size_of(rows).n_rows
        n_buckets = cls.for_unique_keys(rows.sparkSession, keys, n_rows).n_buckets
        capacity, hot = max(ROWS_PER_BUCKET, n_rows / n_buckets), []
        if n_rows > capacity:
            fraction = min(_SAMPLES_PER_BUCKET / capacity, 1.0)
            by_key = (
                rows.select(xxhash64(*keys).alias("key"))
                .sample(fraction, 0)
                .groupBy("key")
            )
            hot = (
                by_key.count()
                .filter(col("count") > fraction * capacity)
                .select("key")
                .collect()
            )
        return cls(list(keys), list(then_by), n_buckets, sorted(row.key for row in hot))

    def write(self, rows: DataFrame, path: str, is_arranged: bool = False) -> TableSize:
        """Write to a new folder, skipping the shuffle if ``is_arranged`` (one bucket per task)."""

        def write_buckets(df: DataFrame) -> None:
            writer = df.write.bucketBy(self.n_buckets, *self.keys)
            with _temporary_table_name(rows.sparkSession) as name:
                sorted_writer = writer.sortBy(*self.keys, *self.then_by)
                sorted_writer.saveAsTable(name, "parquet", path=self._folder(path))

        bucketed_df = rows.filter(~self._is_hot) if self.hot else rows
        if not is_arranged:
            bucketed_df = bucketed_df.repartition(self.n_buckets, *self.keys)
        size = write_measured(bucketed_df, write_buckets)
        if self.hot:
            hot_key_df = rows.filter(self._is_hot)
            size += write_measured(
                hot_key_df, lambda rows: rows.write.parquet(f"{path}/{_SPREAD}")
            )
        return size

    def read(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> list[DataFrame]:
        """Return the bucketed DataFrame, followed by the hot key DataFrame if there is one."""
        columns = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        location = self._folder(path).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet "
                f"CLUSTERED BY ({quoted(*self.keys)}) "
                f"SORTED BY ({quoted(*self.keys, *self.then_by)}) "
                f"INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            parts = [spark.table(name).select("*")]
        if self.hot:
            parts.append(spark.read.schema(schema).parquet(f"{path}/{_SPREAD}"))
        return parts

    @property
    def _is_hot(self) -> Column:
        return expr(
            f"xxhash64({quoted(*self.keys)}) IN ({', '.join(f'{h}L' for h in self.hot)})"
        )

    def _folder(self, path: str) -> str:
        return f"{path}/{_BUCKETED}" if self.hot else path


def transform_per_key(
    parts: Sequence[DataFrame], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-key transform to each part before the union, to avoid reshuffling the buckets."""
    return reduce(DataFrame.union, map(func, parts))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for a temporary external table, which Spark needs for bucketing metadata.

    The table is dropped on exit. Its files remain, and existing DataFrames keep their bucketing.
    """
    name = f"halfstar_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
