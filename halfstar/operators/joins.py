"""Skew-aware joins for data where one movie, user or title accounts for a large share of rows."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from halfstar.session import get_broadcast_threshold, get_shuffle_partitions
from halfstar.sources.sizes import measure_table_sizes, measure_size_bytes
from halfstar.sources.workspace import create_local_dataframe

# Approximate maximum number of rows per task when repartitioning by key.
ROWS_PER_TASK = 1_000_000

_SALT = "_salt"
# Large enough to detect any key frequent enough to cause a straggler task.
_SAMPLE_FRACTION = 0.01
# Sample-based estimates are unreliable below this row count.
_SAMPLING_ERROR = 1_000
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8
# Column types used to derive salts. A floating-point sum could change when a task is retried.
_EXACT_TYPES = (IntegralType, BooleanType, DateType, TimestampType)


class KeyProfile:
    """Lazily computed join key statistics of ``rows``, used to handle skew in shuffle joins.

    A key is hot if it alone would fill half a shuffle partition, so there are at most twice as many
    hot keys as partitions. Frequencies are estimated from a sample, unless ``rows`` is already
    aggregated and ``count`` names its frequency column. The estimates only affect which task joins
    a row, not the join result.
    """

    def __init__(self, rows: DataFrame, *keys: str, count: str | None = None):
        self._rows = rows
        self._keys = keys
        self._count = count
        self._dealt_salt = f"_salt_{uuid.uuid4().hex}"

    @property
    def salt_keys(self) -> list[str]:
        """The extra join keys added by salting; empty if there are no hot keys."""
        return [] if self._hot_values is None else [_SALT]

    def relevant(self, lookup: DataFrame) -> DataFrame:
        """Filter ``lookup`` to the profiled keys if the input is small, such as a micro-batch."""
        if not self._are_few:
            return lookup
        distinct_keys = self._rows.select(*self._keys).distinct()
        return _join(lookup, broadcast(distinct_keys), self._keys, "left_semi")

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row with a hot key one of that key's salts."""
        if self._dealt_salt in rows.columns:
            return rows.withColumn(_SALT, col(self._dealt_salt))
        # Adding the input partition id spreads even exact duplicates across salts. Unlike a random
        # number or row number, the partition id and row values are stable across task retries.
        hash_columns = [
            f"`{f.name}`" for f in rows.schema if isinstance(f.dataType, _EXACT_TYPES)
        ]
        row_hash = F.hash(lit(0), *hash_columns).cast("long") + spark_partition_id()
        return self._salted(rows, lambda n: pmod(row_hash, n).cast("int"))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows by key into partitions of bounded size, salting hot keys.

        Later lookup joins with this profile do not reshuffle the rows. This may add a salt
        column, so select the required columns afterwards.
        """
        spark, (n_rows, _) = rows.sparkSession, self._inspection
        n_cores = min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        n_tasks = max(math.ceil(n_rows / ROWS_PER_TASK), n_cores)
        salted = self.scatter(rows).withColumnRenamed(_SALT, self._dealt_salt)
        return salted.repartition(
            n_tasks, *self._keys, *[self._dealt_salt] * len(self.salt_keys)
        )

    def split(self, rows: DataFrame) -> list[DataFrame]:
        """Split into ``[non-hot rows, hot rows]``, or return ``[rows]`` if no key is hot."""
        if not (hot_counts := self._inspection[1]):
            return [rows]
        is_hot = self._hash().isin(list(hot_counts))
        return [rows.filter(~is_hot), rows.filter(is_hot)]

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row with a hot key once per salt of that key."""
        return self._salted(lookup, lambda n: explode(sequence(lit(0), n - 1)))

    def _salted(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self._hot_values is None:
            return rows
        joined = rows.join(
            broadcast(self._hot_values), self._hash() == col("_hot"), "left"
        )
        return joined.select(
            *rows.columns, salt_fn(coalesce("_n_salts", lit(1))).alias(_SALT)
        )

    @cached_property
    def _are_few(self) -> bool:
        threshold, (n_rows, _) = (
            get_broadcast_threshold(self._rows.sparkSession),
            self._inspection,
        )
        if self._count or threshold < 0 or n_rows > max(threshold / 8, _SAMPLING_ERROR):
            return False
        return measure_size_bytes(self._rows.select(*self._keys)) <= threshold

    @cached_property
    def _hot_values(self) -> DataFrame | None:
        """The hash of each hot key, with a salt count proportional to its row count."""
        spark, (n_rows, hot_counts) = self._rows.sparkSession, self._inspection
        n_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
        salt_counts = [
            (key_hash, math.ceil(n_salts * n / n_rows))
            for key_hash, n in hot_counts.items()
        ]
        return (
            create_local_dataframe(spark, salt_counts, "_hot BIGINT, _n_salts INT")
            if salt_counts
            else None
        )

    @cached_property
    def _inspection(self) -> tuple[float, dict[int, float]]:
        """The total row count and a mapping from each hot key's hash to its row count."""
        if self._count:
            counts = self._rows.select(self._hash(), col(self._count).alias("n"))
        else:
            sample = self._rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(self._hash())
            counts = sample.agg((F.count("*") / _SAMPLE_FRACTION).alias("n"))
        total = counts.agg(F.sum("n"))
        n_partitions = get_shuffle_partitions(counts.sparkSession)
        hot_keys = counts.filter(2 * n_partitions * col("n") >= total.scalar())
        counts_by_hash = dict(hot_keys.union(total.select(lit(None), "*")).collect())
        return counts_by_hash.pop(None) or 0, counts_by_hash

    def _hash(self) -> Column:
        schema = self._rows.schema
        return xxhash64(*[col(key).cast(schema[key].dataType) for key in self._keys])


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    profile: KeyProfile | None = None,
    within: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with at most one row per key, preserving column order.

    The lookup table is measured first, so materialize it if it is expensive to compute. It is
    broadcast only if its uncompressed size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled and hot keys are salted. When chaining joins, pass the
    ``profile`` of the original input so that hot key detection does not execute the upstream
    joins. The profile must cover every key value in ``rows``.

    ``within`` names a low-cardinality numeric join key to exclude from the shuffle keys, so rows
    already partitioned by the other keys are not reshuffled.

    String keys use null-safe equality because a null title or genre string is a valid group.
    Null ids never match.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    table_bytes = measure_size_bytes(lookup)
    if table_bytes <= get_broadcast_threshold(rows.sparkSession):
        return _join(rows, broadcast(lookup), join_keys, how)
    profile = profile or KeyProfile(rows, *join_keys)
    replicated = _apply_join_hint(
        profile.replicate(profile.relevant(lookup)), table_bytes
    )
    return _join(
        profile.scatter(rows), replicated, join_keys + profile.salt_keys, how, within
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a ``with`` block so its jobs reuse the partitioning without a shuffle."""
    try:
        # The planner only knows a cache's partitioning once the cache is materialized.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def join_catalogue(
    by_item: DataFrame, movies: DataFrame, how: str = "left"
) -> DataFrame:
    """Sort-merge join a per-item table to the catalogue, so catalogue text is never broadcast."""
    return by_item.join(movies.hint("merge"), "item_id", how)


def join_user_and_item(
    pairs: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Left join ``pairs`` to ``users`` on ``user_id`` and to ``items`` on ``item_id``."""
    measure_table_sizes(users, items)
    with_user = lookup_join(pairs, users, "user_id")
    return lookup_join(
        with_user, items, "item_id", profile=KeyProfile(pairs, "item_id")
    )


class RepeatedLookupJoin:
    """Inner joins of the same rows to successive lookup tables, for iterative solvers.

    If the lookup tables are too large to broadcast, the rows are salted, shuffled and cached once,
    and each join then shuffles only the lookup side. ``close`` releases the cache.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key
        self._profile = KeyProfile(rows, key)
        self._partitioned: DataFrame | None = None

    def join(self, lookup: DataFrame, table_bytes: int) -> DataFrame:
        """Join to a lookup table of size ``table_bytes`` with at most one row per key."""
        spark = self._rows.sparkSession
        if table_bytes <= get_broadcast_threshold(spark):
            return _join(self._rows, broadcast(lookup), [self._key], "inner")
        join_keys = [self._key, *self._profile.salt_keys]
        if self._partitioned is None:
            salted = self._profile.scatter(self._rows)
            self._partitioned = salted.repartition(
                get_shuffle_partitions(spark), *join_keys
            ).persist()
        replicated = _apply_join_hint(self._profile.replicate(lookup), table_bytes)
        return _join(self._partitioned, replicated, join_keys, "inner")

    def close(self) -> None:
        """Unpersist any cached rows. Earlier joins stay valid, and later ones rebuild the cache."""
        if self._partitioned is not None:
            self._partitioned.unpersist()
            self._partitioned = None


def _apply_join_hint(lookup: DataFrame, table_bytes: int) -> DataFrame:
    """Hint a shuffle hash join to avoid a sort if lookup partitions fit the broadcast threshold.

    Otherwise hint a sort-merge join. Either hint also stops the planner from broadcasting the
    table based on its compressed size.
    """
    spark = lookup.sparkSession
    use_hash_join = table_bytes <= get_broadcast_threshold(
        spark
    ) * get_shuffle_partitions(spark)
    return lookup.hint("shuffle_hash" if use_hash_join else "merge")


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    within: str | None = None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        (
            col(key).eqNullSafe(col(alias))
            if isinstance(lookup.schema[key].dataType, StringType)
            else col(key) == col(alias)
        )
        for key, alias in aliases.items()
        if key != within
    ]
    if within:
        # Use a range predicate because the planner would shuffle by any equi-join key.
        conditions.append(
            col(within).between(col(aliases[within]), col(aliases[within]))
        )
    joined = rows.join(lookup.withColumnsRenamed(aliases), conditions, how)
    return joined.drop(_SALT, *aliases.values())
