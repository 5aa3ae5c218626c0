"""Shard rows into contiguous ranges of a Hilbert curve over several metadata columns.

Rows with similar values in all the columns are clustered in the same files, so a filter on any one
column can skip files using min/max statistics.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    from_json,
    get,
    getbit,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType

from halfstar.functions.columns import literal_array
from halfstar.llm.runs import (
    assign_weighted_runs,
    weighted_bucket_index,
    with_prefix_sums,
)
from halfstar.llm.spans import let
from halfstar.sources.workspace import materialize

# The state table has d * 4^d entries, and each extra dimension weakens pruning on all the others.
MAX_DIMENSIONS = 6


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    tie_break: Sequence[Column | str] = (),
    bits: int = 8,
    range_bytes: int = 128 << 20,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (zero-based) and ``slot`` (zero-based row number per shard).

    Each dimension is quantised into ``2 ** bits`` cells of roughly equal frequency, using exact
    counts; nulls sort first. Shard row counts differ by at most one. Given a ``weight``, such as a
    size in bytes, each shard's total is instead within one row's weight of the mean; a weight that
    is null or below 1 counts as 1. Rows in the same cell are ordered by ``tie_break`` and may span
    tasks and shards, so skewed values cause no imbalance. All rows are preserved, including
    duplicates. With fewer rows than shards, some shards are empty. Input columns with the same
    names as the three added columns are replaced.

    Boundaries are computed from the keys alone. The rows are then shuffled once, into ranges of at
    most about ``range_bytes``. The input is read three times and must be deterministic.
    """
    if not (
        1 <= len(dimensions) <= MAX_DIMENSIONS and 1 <= bits <= 10 and n_shards >= 1
    ):
        raise ValueError(
            f"need 1 to {MAX_DIMENSIONS} dimensions, 1 to 10 bits and a shard"
        )
    sort_key = struct(
        hilbert_index(_quantise(df, dimensions, 1 << bits), bits).alias("curve_index"),
        struct(*tie_break, lit(0)).alias("tie"),
        greatest(lit(1), lit(1) if weight is None else weight)
        .cast("long")
        .alias("weight"),
    )
    assigned = assign_weighted_runs(
        df.select(struct("*").alias("row"), sort_key.alias("key")),
        n_shards,
        range_bytes,
    )
    added_names = ("curve_index", "shard", "slot")
    input_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_names
    ]
    return assigned.select(
        *input_columns, "key.curve_index", col("run").alias("shard"), "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet files partitioned by shard to a new path, and read them back.

    No shuffle is needed, and a large shard is written by multiple tasks.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def build_file_manifest(stored: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``shard, file, n_rows`` and each dimension's ``min`` and ``max`` for file pruning."""
    min_values, max_values = (
        struct(*[agg_fn(name).alias(name) for name in dimensions])
        for agg_fn in (F.min, F.max)
    )
    files = stored.groupBy(
        "shard", stored.metadataColumn("_metadata")["file_path"].alias("file")
    )
    return files.agg(
        count("*").alias("n_rows"), min_values.alias("min"), max_values.alias("max")
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose coordinates have ``bits`` bits each."""
    n_corners = 1 << len(coordinates)
    state_table = literal_array(_hilbert_state_table(len(coordinates)))

    def encode_point(point: Column) -> Column:
        def encode_level(state: Column, level: Column) -> Column:
            corner = sum(
                getbit(point[axis], level) * (1 << axis)
                for axis in range(len(coordinates))
            )
            entry = state_table[state["frame"] + corner]
            digit = entry % n_corners
            index = state["index"] * n_corners + digit
            return struct(
                index.alias("index"), (entry - digit).cast("int").alias("frame")
            )

        initial_state = struct(
            lit(0).cast("long").alias("index"), lit(0).alias("frame")
        )
        return aggregate(sequence(lit(bits - 1), lit(0)), initial_state, encode_level)[
            "index"
        ]

    return let(array(*coordinates), encode_point)


def _hilbert_state_table(n_axes: int) -> list[int]:
    """Build the transition table from (orientation, corner) to the next orientation and digit.

    An orientation is the axis along which the curve leaves a cube and the corner at which it
    enters (Hamilton 2006). The digit is the corner's position in traversal order. Each table value
    is the next orientation's offset in the table plus the digit.
    """
    n_corners = 1 << n_axes
    gray_codes = [digit ^ (digit >> 1) for digit in range(n_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= n_axes
        return (corner << shift | corner >> (n_axes - shift)) % n_corners

    table = []
    for axis, entry, corner in product(
        range(n_axes), range(n_corners), range(n_corners)
    ):
        digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        inner_entry = gray_codes[(digit - 1) & ~1] if digit else 0
        odd_digit = (digit - 1) | 1
        inner_axis = (odd_digit ^ (odd_digit + 1)).bit_length() - 1 if digit else 0
        next_axis = (axis + inner_axis + 1) % n_axes
        next_entry = entry ^ rotate_left(inner_entry, axis + 1)
        table.append((next_axis * n_corners + next_entry) * n_corners + digit)
    return table


def _quantise(df: DataFrame, dimensions: Sequence[str], n_cells: int) -> list[Column]:
    """Return a cell index column per dimension. Only each cell's lower bound is collected."""
    values = [_to_sort_key(df, name) for name in dimensions]
    axis_values = df.select(posexplode(array(*values)).alias("axis", "value"))
    counts = materialize(
        axis_values.groupBy("axis", "value").agg(count("*").alias("weight"))
    )
    cumulative_counts, (total,) = with_prefix_sums(
        counts, ["axis", "value"], ["weight"]
    )
    n_rows = total // len(dimensions)
    rows_before = col("weight_before") - col("axis").cast("long") * n_rows
    cell = weighted_bucket_index(rows_before, col("weight"), n_cells, n_rows)
    lower_bounds = cumulative_counts.groupBy("axis", cell.alias("cell")).agg(
        F.min("value").alias("floor")
    )
    boundaries = lower_bounds.groupBy("axis").agg(
        sort_array(collect_list(struct("cell", "floor")))
    )
    json_by_axis = dict(boundaries.select("axis", to_json(boundaries[1])).collect())
    data_type = boundaries.schema[1].dataType
    tables = [
        from_json(lit(json_by_axis.get(axis, "[]")), data_type)
        for axis in range(len(values))
    ]
    return [
        _find_cell(value, table, n_cells)
        for value, table in zip(values, tables, strict=True)
    ]


def _to_sort_key(df: DataFrame, name: str) -> Column:
    """Convert an atomic column to a common struct: numbers sort numerically, the rest as strings."""
    is_numeric = isinstance(df.schema[name].dataType, NumericType)
    number, label = (col(name), lit(None)) if is_numeric else (lit(None), col(name))
    return struct(
        number.cast("double").alias("number"), label.cast("string").alias("label")
    )


def _find_cell(value: Column, boundaries: Column, n_cells: int) -> Column:
    """Return the last cell whose lower bound is at most ``value``, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundaries, index + stride)["floor"] <= value, index + stride
        ).otherwise(index)

    strides = lit([n_cells >> level for level in range(1, n_cells.bit_length())])
    return get(boundaries, aggregate(strides, lit(0), advance))["cell"]
