"""In-memory table size measurement, used to decide whether a table can be broadcast.

The planner estimates Parquet tables by their compressed size, but repetitive text can be hundreds
of times larger in memory, so sizes are measured instead. Tables written by this library are
observed during the write, with no extra job. Any other table is scanned once, on first request.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from queue import Empty, SimpleQueue
from threading import Thread
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from halfstar.functions.columns import quoted
from halfstar.session import run_concurrently

# Fixed size per row and per value. Variable-length values also add the size of their content.
_SLOT_BYTES = 8
# Metrics arrive in a listener event that Spark may drop under load, so the wait needs a timeout.
_WAIT_SECONDS = 120
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class TableSize:
    """A table's row count and the content size in bytes of each variable-length column."""

    n_rows: int
    contents: Mapping[str, int]

    def __add__(self, other: "TableSize") -> "TableSize":
        column_bytes = {
            name: n_bytes + other.contents[name]
            for name, n_bytes in self.contents.items()
        }
        return TableSize(self.n_rows + other.n_rows, column_bytes)


_size_cache: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def size_of(table: DataFrame) -> TableSize:
    """Return the table's size, or an upper bound if it came from ``inherit_size_bound``."""
    if table not in _size_cache:
        _size_cache[table] = _size_from_metrics(
            table, table.agg(*_build_size_metrics(table)).first().asDict()
        )
    return _size_cache[table]


def measure_size_bytes(table: DataFrame) -> int:
    """Return the table's uncompressed size in bytes."""
    size = size_of(table)
    return size.n_rows * _SLOT_BYTES * (1 + len(table.columns)) + sum(
        size.contents.values()
    )


def measure_table_sizes(*tables: DataFrame) -> None:
    """Measure tables concurrently, so a chain of joins does not measure them sequentially."""
    if unmeasured_tables := [table for table in tables if table not in _size_cache]:
        run_concurrently(
            tables[0].sparkSession,
            *[partial(size_of, table) for table in unmeasured_tables],
        )


def write_measured(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> TableSize:
    """Write ``rows`` with ``write_fn`` and return the size observed during the write.

    Metrics are collected in the write tasks, so a retried task is counted only once.
    """
    observation = Observation()
    metrics_queue = SimpleQueue()
    write_fn(rows.observe(observation, *_build_size_metrics(rows)))
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return _size_from_metrics(rows, metrics_queue.get(timeout=_WAIT_SECONDS))
    except Empty:
        return size_of(rows)


def with_known_size(table: DataFrame, size: TableSize) -> DataFrame:
    """Return ``table`` with its size cached, so it is not measured again."""
    _size_cache[table] = size
    return table


def inherit_size_bound(source_df: DataFrame, part: DataFrame) -> DataFrame:
    """Return ``part``, using the size of the table it was derived from as an upper bound.

    ``part`` must have no more rows than ``source_df``. It may add fixed-length columns, but its
    variable-length columns must come from ``source_df``.
    """
    size = size_of(source_df)
    column_bytes = {
        name: size.contents[name] for name in _get_variable_length_columns(part)
    }
    return with_known_size(part, TableSize(size.n_rows, column_bytes))


def _get_variable_length_columns(table: DataFrame) -> dict[str, DataType]:
    return {
        f.name: f.dataType
        for f in table.schema
        if isinstance(f.dataType, _VARIABLE_LENGTH_TYPES)
    }


def _build_size_metrics(table: DataFrame) -> list[Column]:
    byte_sums = [
        F.sum(variable_length_bytes(col(quoted(name)), data_type)).alias(f"content_{i}")
        for i, (name, data_type) in enumerate(
            _get_variable_length_columns(table).items()
        )
    ]
    return [count(lit(1)).alias("n_rows"), *byte_sums]


def _size_from_metrics(
    table: DataFrame, metrics: Mapping[str, int | None]
) -> TableSize:
    indexed_cols = enumerate(_get_variable_length_columns(table))
    return TableSize(
        metrics["n_rows"],
        {name: metrics[f"content_{i}"] or 0 for i, name in indexed_cols},
    )


def variable_length_bytes(value: Column, kind: DataType) -> Column:
    """Return a value's size in bytes, excluding its own fixed-size slot."""
    zero = lit(0).cast("long")
    match kind:
        case StringType() | BinaryType():
            n_bytes = octet_length(value).cast("long")
        case ArrayType(elementType=element_type):
            n_bytes = array_size(value).cast("long") * _SLOT_BYTES
            if isinstance(element_type, _VARIABLE_LENGTH_TYPES):
                n_bytes += aggregate(
                    value,
                    zero,
                    lambda acc, x: acc + variable_length_bytes(x, element_type),
                )
        case MapType():
            key_bytes = variable_length_bytes(map_keys(value), ArrayType(kind.keyType))
            n_bytes = key_bytes + variable_length_bytes(
                map_values(value), ArrayType(kind.valueType)
            )
        case StructType():
            field_bytes = (
                variable_length_bytes(value[f.name], f.dataType) + _SLOT_BYTES
                for f in kind
            )
            n_bytes = sum(field_bytes, zero)
        case _:
            return zero
    return coalesce(n_bytes, zero)
