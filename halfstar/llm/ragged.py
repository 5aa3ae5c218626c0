"""Ragged arrays stored as a flat NumPy array plus offsets, matching Arrow's list layout."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    is_nonempty = offsets[:-1] < offsets[1:]
    totals = np.zeros(len(is_nonempty), dtype)
    totals[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the windows of ``width`` beginning at ``starts``."""
    mask = np.zeros(size, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def find(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    positions = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[positions] == targets, positions, -1)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of Arrow lists, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR layout: row ``i``'s ``terms`` and ``values`` start at ``offsets[i]``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return parent_indices(np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        value_indices = ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.terms[value_indices],
            self.values[value_indices],
        )

    def between(self, start: int, stop: int) -> "SparseRows":
        """Return the rows in ``[start, stop)`` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        value_slice = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.terms[value_slice], self.values[value_slice]
        )


def stack(parts: list[SparseRows]) -> SparseRows:
    """Concatenate the rows of one or more ``SparseRows``, in order."""
    return SparseRows(
        lengths_to_offsets(np.concatenate([np.diff(part.offsets) for part in parts])),
        np.concatenate([part.terms for part in parts]),
        np.concatenate([part.values for part in parts]),
    )
