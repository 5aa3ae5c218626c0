"""Sparse block multiplication, for tasks that each compute one tile of a large matrix product."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

# Approximate cost of one sparse multiplication, measured in dense multiplications.
_DENSE_SPEEDUP = 200
# Bound working memory by limiting the dense columns and sparse products in each batch.
_COLUMNS_AT_ONCE = 1024
_PRODUCTS_AT_ONCE = 1 << 20
# Number of products sorted per batch, sized to fit in the CPU cache.
_SORTED_AT_ONCE = 1 << 17


class Entries(NamedTuple):
    """A sparse matrix in COO format, with zero-based rows and arbitrary integer column ids."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Entries":
        """Select entries by index array, boolean mask or slice."""
        return Entries(*(field[indexer] for field in self))


def row_dot_products(
    left: Entries, right: Entries, shape: tuple[int, int]
) -> np.ndarray:
    """Compute ``left @ right.T`` as a dense matrix. Neither input may have duplicate coordinates.

    Columns with many entries on both sides use dense multiplication. The rest use sparse
    multiplication, whose cost is proportional to the number of entry pairs.
    """
    codes, col_ids = pd.factorize(np.concatenate([left.columns, right.columns]))
    left_codes, right_codes = np.split(codes, [len(left.columns)])
    left = left._replace(columns=left_codes).take(np.argsort(left_codes, kind="stable"))
    right = right._replace(columns=right_codes).take(
        np.argsort(right_codes, kind="stable")
    )
    n_left, n_right = (
        np.bincount(side.columns, minlength=len(col_ids)) for side in (left, right)
    )
    is_dense = n_left * n_right * _DENSE_SPEEDUP > shape[0] * shape[1] + _DENSE_SPEEDUP

    product = np.zeros(shape)
    dense_idx = np.cumsum(is_dense) - 1
    dense = [side.take(is_dense[side.columns]) for side in (left, right)]
    dense = [side._replace(columns=dense_idx[side.columns]) for side in dense]
    for first in range(0, is_dense.sum(), _COLUMNS_AT_ONCE):
        width = min(_COLUMNS_AT_ONCE, is_dense.sum() - first)
        a, b = (
            _to_dense_block(side, n, first, width)
            for side, n in zip(dense, shape, strict=True)
        )
        product += a @ b.T

    sparse_left = left.take(~is_dense[left.columns] & (n_right[left.columns] > 0))
    starts = np.cumsum(n_right) - n_right
    cum_pairs = np.cumsum(n_right[sparse_left.columns])
    split_points = np.flatnonzero(np.diff(cum_pairs // _PRODUCTS_AT_ONCE)) + 1
    for batch in map(
        sparse_left.take, np.split(np.arange(len(cum_pairs)), split_points)
    ):
        counts = n_right[batch.columns]
        right_idx = np.repeat(
            starts[batch.columns] - (np.cumsum(counts) - counts), counts
        )
        right_idx += np.arange(len(right_idx))
        cells = np.repeat(batch.rows * shape[1], counts) + right.rows[right_idx]
        terms = np.repeat(batch.values, counts) * right.values[right_idx]
        np.add.at(product.reshape(-1), cells, terms.astype(float, copy=False))
    return product


def iter_sparse_products(
    left: Entries, right: Entries, min_terms: int = 1
) -> Iterator[tuple[Entries, np.ndarray]]:
    """Yield entries of ``left @ right.T`` with at least ``min_terms`` terms, and their term counts.

    Both inputs must be sorted by column. Results are yielded in batches of complete rows, so
    memory use depends on the inputs rather than on the size of the product.
    """
    starts = np.searchsorted(right.columns, left.columns)
    counts = np.searchsorted(right.columns, left.columns, "right") - starts
    if not len(matched := np.flatnonzero(counts)):
        return
    rows, order = _sort_with_indices(left.rows[matched].astype(np.int64))
    starts, counts, values = (
        array[matched[order]] for array in (starts, counts, left.values)
    )
    width = int(right.rows.max()) + 1
    row_starts = _run_starts(rows)
    batch_ids = (np.cumsum(counts) - counts)[row_starts] // _SORTED_AT_ONCE
    for start, stop in pairwise([*row_starts[_run_starts(batch_ids)], len(rows)]):
        batch, n = slice(start, stop), counts[start:stop]
        right_idx = np.repeat(starts[batch] - (np.cumsum(n) - n), n)
        right_idx += np.arange(len(right_idx))
        cells, order = _sort_with_indices(
            np.repeat(rows[batch] * width, n) + right.rows[right_idx]
        )
        terms = (np.repeat(values[batch], n) * right.values[right_idx])[order]
        cell_starts = _run_starts(cells)
        n_terms = np.diff(cell_starts, append=len(cells))
        selected = np.flatnonzero(n_terms >= min_terms)
        sums = np.add.reduceat(terms, cell_starts)[selected]
        yield Entries(*np.divmod(cells[cell_starts[selected]], width), sums), n_terms[
            selected
        ]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative keys and return them with their original indices.

    This is much faster when each key and its index can be packed into one int64.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _to_dense_block(
    entries: Entries, n_rows: int, first: int, width: int
) -> np.ndarray:
    """Densify ``width`` columns starting at ``first``. Entries must be sorted by column."""
    in_range = entries.take(
        slice(*np.searchsorted(entries.columns, [first, first + width]))
    )
    block = np.zeros((n_rows, width), entries.values.dtype)
    block[in_range.rows, in_range.columns - first] = in_range.values
    return block
