"""All eigenvalues of ``A @ A.T``, for a centred sparse matrix that is large in both dimensions.

Iterative solvers find a few eigenvalues quickly, but must store an eigenvector for each. Band
reduction computes the full spectrum without eigenvectors (Bischof, Lang and Sun 2000):

1. Compute the scatter matrix on the cluster and materialize it as a table of rows.
2. Reduce it to band form one column panel at a time, using Householder reflections that each task
   applies to its own rows. This needs no shuffle, and the table shrinks by one panel per step.
3. Tridiagonalise the band matrix and find its eigenvalues by bisection, distributed across tasks.

Only one panel and the band are collected to the driver, and their width decreases as the matrix
grows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from halfstar.functions.bands import (
    eigenvalues_by_rank,
    empty_band_matrix,
    tridiagonalise,
)
from halfstar.functions.products import Entries, row_dot_products
from halfstar.operators.joins import lookup_join
from halfstar.operators.matrices import SparseMatrix
from halfstar.operators.ordering import with_row_number
from halfstar.sources.sizes import inherit_size_bound, size_of
from halfstar.sources.workspace import IterationCheckpointer, materialize

MAX_PANEL_WIDTH = 256
# The sparse matrix is hash-partitioned by column into slabs of about this many cells.
SLAB_CELLS = 16_000_000

# Maximum number of entries in a panel, or in the row block that one task accumulates (32 MB).
_PANEL_ENTRIES = 1 << 22
_ROW_GROUP_BYTES = 8 << 20
_ROW_SCHEMA = "place BIGINT, entries BINARY"


def compute_eigenvalues(matrix: SparseMatrix, threshold: float) -> np.ndarray:
    """Return the eigenvalues above ``threshold`` in descending order.

    The rows should be the matrix's smaller dimension.
    """
    spark = matrix.cells.sparkSession
    size = matrix.rows.size
    width = max(min(MAX_PANEL_WIDTH, _PANEL_ENTRIES // size), 1)
    diagonals = tridiagonalise(_reduce_to_band(_centred_scatter(matrix), width), width)

    @arrow_udf("double")
    def eigenvalue(ranks: pa.Array) -> pa.Array:
        return pa.array(eigenvalues_by_rank(*diagonals, ranks.to_numpy()))

    values = spark.range(size).select(eigenvalue("id")).toArrow().column(0).to_numpy()
    return np.sort(values[values > threshold])[::-1]


@dataclass(frozen=True)
class _Symmetric:
    """A dense symmetric matrix stored as ``place`` (row index) and ``entries`` (packed doubles)."""

    rows: DataFrame
    size: int
    steps: IterationCheckpointer

    @classmethod
    def stored(
        cls, df: DataFrame, size: int, checkpointer: IterationCheckpointer
    ) -> "_Symmetric":
        """Checkpoint the rows, replacing the previous iteration's checkpoint."""
        with checkpointer.next():
            return cls(
                materialize(df, **{"parquet.block.size": _ROW_GROUP_BYTES}),
                size,
                checkpointer,
            )

    def first_columns(self, n: int) -> np.ndarray:
        """Collect the first ``n`` columns, which by symmetry are the first rows transposed."""
        return _collect_matrix(self.rows.filter(col("place") < n)).T

    def times(self, panel: np.ndarray, skip: int = 0) -> np.ndarray:
        """Multiply the trailing submatrix ``[skip:, skip:]`` by ``panel``."""
        return _collect_matrix(
            _map_rows(self.rows, skip, lambda indices, rows: rows @ panel)
        )

    def minus(self, left: np.ndarray, right: np.ndarray, skip: int = 0) -> "_Symmetric":
        """Return the submatrix ``[skip:, skip:]`` minus ``left @ right.T + right @ left.T``."""

        def update(indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return rows - left[indices] @ right.T - right[indices] @ left.T

        return self.stored(
            _map_rows(self.rows, skip, update), self.size - skip, self.steps
        )


def _reduce_to_band(matrix: _Symmetric, width: int) -> np.ndarray:
    """Return the lower half of a band matrix with the same eigenvalues."""
    band = empty_band_matrix(matrix.size, width)
    for start in range(0, len(band), width):
        panel = matrix.first_columns(width)
        stop = start + width
        band[start:stop, start:stop] = panel[:width]
        if stop < len(band):
            reflectors, t_factor, band[stop : stop + width, start:stop] = (
                _block_householder_qr(panel[width:])
            )
            product = matrix.times(reflectors @ t_factor, skip=width)
            matrix = matrix.minus(
                reflectors,
                product - reflectors @ (t_factor.T @ (reflectors.T @ product)) / 2,
                width,
            )
    return band


def _block_householder_qr(
    panel: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the QR factors ``V, T, R`` in compact WY form, so that ``panel = (I - V T V') R``."""
    packed, tau = np.linalg.qr(panel, mode="raw")
    n = len(tau)
    reflectors = np.tril(packed.T[:, :n], -1) + np.eye(len(panel), n)
    gram = reflectors.T @ reflectors
    t_factor = np.diag(tau)
    for i in range(1, n):
        t_factor[:i, i] = -tau[i] * (t_factor[:i, :i] @ gram[:i, i])
    return reflectors, t_factor, np.triu(packed.T[:n])


def _centred_scatter(matrix: SparseMatrix) -> _Symmetric:
    """Compute the raw scatter matrix, then correct it for the row means and the column means."""
    size, key = matrix.rows.size, matrix.rows.key
    totals_df = materialize(
        matrix.cells.groupBy(key).agg(F.sum("value").alias("total"))
    )
    row_index_df = with_row_number(totals_df, [key]).withColumn(
        "place", col("position") - 1
    )
    indexed_df = lookup_join(
        matrix.cells,
        inherit_size_bound(totals_df, row_index_df.select(key, "place")),
        key,
    )
    raw_scatter = _Symmetric.stored(
        _compute_scatter_rows(matrix, indexed_df),
        size,
        IterationCheckpointer(indexed_df.sparkSession),
    )

    row_sums = (
        row_index_df.select("place", "total")
        .toArrow()
        .sort_by("place")["total"]
        .to_numpy()
    )
    row_means = row_sums / matrix.columns.size
    ones = np.ones(size)
    means = raw_scatter.times(ones[:, None] / size)[:, 0] - row_sums * row_means.mean()
    corrections = np.column_stack([row_means / 2, means - means.mean() / 2])
    return raw_scatter.minus(np.column_stack([row_sums, ones]), corrections)


def _compute_scatter_rows(matrix: SparseMatrix, indexed_df: DataFrame) -> DataFrame:
    """Compute the rows of the raw scatter matrix, with one task per row block and column slab.

    Each task sums over only those columns of its slab that have a cell in its block.
    """
    size = matrix.rows.size
    column_key = matrix.columns.key
    n_cores = indexed_df.sparkSession.sparkContext.defaultParallelism
    block_size = max(
        min(_PANEL_ENTRIES // size, max(size // n_cores + 1, MAX_PANEL_WIDTH)), 1
    )
    n_slabs = math.ceil(size_of(matrix.cells).n_rows / SLAB_CELLS)

    def sum_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, indices = 0.0, None
        for batch in batches:
            start = batch["block"][0].as_py() * block_size
            indices = np.arange(start, min(start + block_size, size))
            rows, values = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            cells = Entries(
                rows, batch["cells"].value_parent_indices().to_numpy(), values
            )
            block_cells = cells._replace(rows=rows - start).take(
                (rows >= start) & (rows <= indices[-1])
            )
            total += row_dot_products(block_cells, cells, (len(indices), size))
        if indices is not None:
            yield _pack_rows(indices, total)

    def sum_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += _unpack_rows(batch).sum(axis=0, keepdims=True)
        yield _pack_rows(batch["place"][:1], total)

    # A column has at most one cell per row, so its collected list is no longer than an output row.
    columns_df = indexed_df.groupBy(column_key).agg(
        collect_list(struct("place", "value")).alias("cells")
    )
    block_ids = array_distinct(
        transform("cells.place", lambda index: floor(index / block_size))
    )
    slab_id = pmod(xxhash64(column_key), lit(n_slabs)).alias("slab")
    blocks_df = columns_df.select("cells", slab_id, explode(block_ids).alias("block"))
    blocks_df = blocks_df.repartitionById(
        n_slabs * math.ceil(size / block_size),
        (col("block") * n_slabs + col("slab")).cast("int"),
    )
    partials_df = blocks_df.mapInArrow(sum_block, _ROW_SCHEMA)
    return (
        partials_df
        if n_slabs == 1
        else partials_df.groupBy("place").applyInArrow(sum_slabs, _ROW_SCHEMA)
    )


def _map_rows(
    df: DataFrame, skip: int, function: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["place"].to_numpy() - skip
            yield _pack_rows(indices, function(indices, _unpack_rows(batch)[:, skip:]))

    return df.filter(col("place") >= skip).mapInArrow(map_batches, _ROW_SCHEMA)


def _collect_matrix(df: DataFrame) -> np.ndarray:
    return np.vstack(
        [_unpack_rows(batch) for batch in df.toArrow().sort_by("place").to_batches()]
    )


def _pack_rows(indices: np.ndarray | pa.Array, rows: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"place": indices, "entries": [row.tobytes() for row in rows]}
    )


def _unpack_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["entries"].to_pylist())).reshape(len(batch), -1)
