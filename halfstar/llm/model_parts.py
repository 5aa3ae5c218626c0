"""Pass large model parts between tasks through storage, bypassing the driver.

Collecting and broadcasting a part would copy it several times on the Spark driver, in both Python
and the JVM, and again for every job that uses it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from halfstar.llm.batches import release_memory
from halfstar.sources.files import Folder
from halfstar.sources.storage import StorageError, open_seekable

TableReader = Callable[[], pa.Table]


@dataclass(frozen=True)
class LazyModelPart[Value]:
    """A stored table that each task reads and decodes on first access."""

    read: TableReader
    decode: Callable[[pa.Table], Value]

    @cached_property
    def value(self) -> Value:
        """The decoded table."""
        return self.decode(self.read())

    def __reduce__(self) -> tuple:
        return type(self), (self.read, self.decode)


def store_for_tasks(rows: DataFrame, path: str) -> TableReader:
    """Write a table of bounded size to a new folder and return a reader that preserves row order.

    Falls back to a broadcast only if Spark can access the file system and PyArrow cannot.
    """
    rows.write.parquet(path)
    spark = rows.sparkSession
    folder = Folder(rows.sparkSession, path)
    files = [
        folder.qualified(name) for name in folder.names() if name.endswith(".parquet")
    ]
    try:
        open_seekable(files[0]).close()
    except StorageError:
        tables = [spark.read.parquet(file).toArrow() for file in files]
        broadcast_table = spark.sparkContext.broadcast(pa.concat_tables(tables))
        return lambda: broadcast_table.value
    return partial(_read_files, files)


def _read_files(locations: list[str]) -> pa.Table:
    tables = []
    for location in locations:
        with open_seekable(location) as file:
            tables.append(
                pq.ParquetFile(file, pre_buffer=False).read(use_threads=False)
            )
        release_memory()
    return pa.concat_tables(tables)
