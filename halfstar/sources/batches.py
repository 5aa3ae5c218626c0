"""Incremental tables written in numbered batches, for streaming and periodic loads.

Each batch is stored as a separate table. Writes are therefore idempotent: replaying a batch after
a restart overwrites it without creating duplicates. Write cost scales with the size of the batch
rather than the whole table.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from halfstar.sources.files import Folder
from halfstar.sources.tables import Table
from halfstar.sources.workspace import create_local_dataframe

BATCH_COLUMN = "batch_number"


class AppendTable:
    """A table that is read as the union of all its batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` and read it back."""
        return self._write("batches", batch_id, df)

    def numbers(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        return list(self._locations("batches"))

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self._part("batches", batch_id).exists()

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._part("batches", batch_id).read().drop(BATCH_COLUMN)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to batch IDs less than ``before``."""
        return self._scan(
            list(self._locations("batches", before=before).values())
        ).drop(BATCH_COLUMN)

    def _part(self, subdir: str, batch_id: int) -> Table:
        return Table(self.spark, f"{self.path}/{subdir}/{batch_id:012d}")

    def _write(self, subdir: str, batch_id: int, df: DataFrame) -> DataFrame:
        batch_df = df.select(
            *self.schema.names, lit(batch_id).cast("long").alias(BATCH_COLUMN)
        )
        return self._part(subdir, batch_id).write(batch_df).drop(BATCH_COLUMN)

    def _begun(
        self, subdir: str, after: int = -1, before: int | None = None
    ) -> list[int]:
        names = Folder(self.spark, f"{self.path}/{subdir}").names()
        batch_ids = (int(name) for name in names if name.isdecimal())
        return [n for n in batch_ids if n > after and (before is None or n < before)]

    def _locations(
        self, subdir: str, after: int = -1, before: int | None = None
    ) -> dict[int, str]:
        started_ids = self._begun(subdir, after, before)
        return {
            n: location
            for n in started_ids
            if (location := self._part(subdir, n).location())
        }

    def _scan(self, locations: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.schema.fields, StructField(BATCH_COLUMN, LongType())]
        )
        if not locations:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*locations)


class KeyedTable(AppendTable, ABC):
    """A merge-on-read table with one row per key, where each batch contains only changed keys.

    A merged snapshot is written every ``snapshot_every`` batches, so a read never has to merge
    more than that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in self.keys]
        self.snapshot_every = snapshot_every

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as batch ``batch_id``. Keys must be unique within the batch."""
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._write("snapshots", batch_id - 1, self.read(before=batch_id))
        return super().write(batch_id, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the merged table, optionally limited to batch IDs less than ``before``."""
        locations = self._live_locations(before)
        changes = self._scan(locations)
        merged = self.merge(changes) if len(locations) > 1 else changes
        return merged.select(*self.schema.names)

    def changes(self, before: int | None = None) -> DataFrame:
        """Return the unmerged input to ``read``, so callers can ``merge`` a subset of keys."""
        return self._scan(self._live_locations(before))

    @abstractmethod
    def merge(self, changes: DataFrame) -> DataFrame:
        """Merge rows from multiple batches into one row per key."""

    def _live_locations(self, before: int | None) -> list[str]:
        for batch_id in reversed(self._begun("snapshots", before=before)):
            if snapshot := self._part("snapshots", batch_id).location():
                return [
                    snapshot,
                    *self._locations("batches", batch_id, before).values(),
                ]
        return list(self._locations("batches", before=before).values())


class UpsertTable(KeyedTable):
    """A keyed table that keeps the latest row for each key, ordered by batch ID."""

    def merge(self, changes: DataFrame) -> DataFrame:
        latest = [max_by(name, BATCH_COLUMN).alias(name) for name in self.values]
        return changes.groupBy(*self.keys).agg(*latest)


class TotalsTable(KeyedTable):
    """A keyed table that sums each key's values across batches."""

    def merge(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.values]
        )
