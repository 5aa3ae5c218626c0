"""Versioned Parquet tables with atomic overwrites.

An in-place overwrite makes the table unavailable during the write, and a job cannot overwrite its
own input. Each write therefore goes to a new version subfolder and commits by writing a metadata
file with its schema, size and layout. Readers use the latest committed version. Old versions are
never deleted here; that is left to the storage retention policy. Concurrent writers to the same
table are not supported.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.functions.columns import quoted
from halfstar.session import run_concurrently
from halfstar.sources.buckets import BucketLayout
from halfstar.sources.files import Folder
from halfstar.sources.sizes import TableSize, with_known_size, write_measured
from halfstar.sources.workspace import get_shared_folder

log = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{8}")


class _VersionedFolder:
    """A folder of numbered versions, where the latest committed version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def location(self) -> str | None:
        """Return the current version's path for external readers, or None if there is none."""
        version = self._current()
        return version and f"{self._folder.path}/{version}"

    def exists(self) -> bool:
        """Return whether a committed version exists. Partial writes are ignored."""
        return self._current() is not None

    def _begun(self) -> list[str]:
        return [
            name for name in self._folder.names() if _VERSION_PATTERN.fullmatch(name)
        ]

    def _current(self) -> str | None:
        for version in reversed(self._begun()):
            if self._folder.contains(f"{version}/{SCHEMA_FILE}"):
                return version
        return None

    def _next(self) -> str:
        return f"v{max((int(version[1:]) for version in self._begun()), default=0) + 1:08d}"

    def _complete(self, version: str, metadata: dict) -> None:
        self._folder.write_text(f"{version}/{SCHEMA_FILE}", json.dumps(metadata))
        log.info("stored %s/%s", self._folder.path, version)

    def _open(self) -> tuple[str, dict]:
        version = self._current()
        if version is None:
            raise FileNotFoundError(
                f"nothing complete is stored at {self._folder.path}"
            )
        return version, json.loads(self._folder.read_text(f"{version}/{SCHEMA_FILE}"))

    def _store(
        self,
        subfolder: str,
        rows: DataFrame,
        partition_by: str | None = None,
        buckets: BucketLayout | None = None,
        is_arranged: bool = False,
    ) -> dict:
        """Write ``rows`` and return the metadata needed to read them back."""
        path = self._folder.qualified(subfolder)
        metadata = rows.schema.jsonValue()
        if buckets is None:
            size = write_measured(
                rows, lambda rows: rows.write.parquet(path, None, partition_by)
            )
            return metadata | {"size": asdict(size)}
        if partition_by is not None:
            raise ValueError("a table is either partitioned or bucketed")
        size = buckets.write(rows, path, is_arranged)
        return metadata | {"size": asdict(size), "buckets": asdict(buckets)}

    def _parts(self, subfolder: str, metadata: dict) -> list[DataFrame]:
        path = self._folder.qualified(subfolder)
        schema = StructType.fromJson(metadata)
        if "buckets" in metadata:
            return BucketLayout(**metadata["buckets"]).read(self.spark, path, schema)
        return [
            self.spark.read.schema(schema)
            .parquet(path)
            .select(*map(quoted, schema.names))
        ]

    def _scan(self, subfolder: str, metadata: dict) -> DataFrame:
        df = reduce(DataFrame.union, self._parts(subfolder, metadata))
        return (
            with_known_size(df, TableSize(**metadata["size"]))
            if "size" in metadata
            else df
        )


class Table(_VersionedFolder):
    """A versioned Parquet table."""

    def read(self) -> DataFrame:
        """Read the current version, preserving the written column names, order and types."""
        return self._scan(*self._open())

    def parts(self) -> list[DataFrame]:
        """Read the current version as parts with disjoint bucket keys, for ``transform_per_key``."""
        return self._parts(*self._open())

    def buckets(self) -> BucketLayout | None:
        """Return the current bucket layout, or None if the table is not bucketed."""
        layout = self._open()[1].get("buckets")
        return layout and BucketLayout(**layout)

    def write(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        buckets: BucketLayout | None = None,
        is_arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and read it back.

        Set ``is_arranged`` if ``rows`` is already partitioned by ``buckets``, one bucket per task.
        """
        version = self._next()
        metadata = self._store(version, rows, partition_by, buckets, is_arranged)
        self._complete(version, metadata)
        return self._scan(version, metadata)

    def write_figures(self, metrics_df: DataFrame) -> DataFrame:
        """Overwrite the table with a small result, such as metrics, preserving row order."""
        return self.write(metrics_df.coalesce(1))

    def read_or_start(self, build_initial_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, initializing it from ``build_initial_df`` only if it does not exist."""
        return self.read() if self.exists() else self.write(build_initial_df())


class TableSet(_VersionedFolder):
    """Tables that are committed together, such as both sides of a train/test split."""

    def read(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables (all by default) from the same, latest committed version."""
        version, metadata = self._open()
        return {
            name: self._scan(f"{version}/{name}", metadata[name])
            for name in names or metadata
        }

    def parts(self, name: str) -> list[DataFrame]:
        """Read one table as parts with disjoint bucket keys, for ``transform_per_key``."""
        version, metadata = self._open()
        return self._parts(f"{version}/{name}", metadata[name])

    def write(
        self, tables: Mapping[str, DataFrame], buckets: BucketLayout | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite all tables and read them back. Co-bucketed tables join without a shuffle."""
        version = self._next()
        writes = [
            partial(self._store, f"{version}/{name}", df, buckets=buckets)
            for name, df in tables.items()
        ]
        self._complete(
            version,
            dict(zip(tables, run_concurrently(self.spark, *writes), strict=True)),
        )
        return self.read()


class Store:
    """The root folder for a job's tables. Defaults to a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(
            folder or f"{get_shared_folder(spark)}/halfstar-output-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` in this store."""
        return f"{self.folder.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def table_set(self, name: str) -> TableSet:
        """Return a handle to the named table set, which may not exist yet."""
        return TableSet(self.spark, self.path(name))

    def quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Write invalid rows to a quarantine table for inspection and read them back."""
        return self.table(f"quarantine/{name}").write(rows)
