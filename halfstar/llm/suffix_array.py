"""Suffix arrays over integer sequences, sorted up to the maximum query pattern length."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SuffixArray:
    """The suffixes of ``symbols``, sorted by their first ``depth`` symbols.

    Symbols are positive, except for 0, which separates texts and pads the end. ``classes`` assigns
    an equivalence class ID to each run of ``order`` whose suffixes share a prefix of that length.
    """

    symbols: np.ndarray
    order: np.ndarray
    classes: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, depth: int) -> "SuffixArray":
        """Sort by prefix doubling (Manber and Myers 1993), packing as many ranks as fit per key."""
        size = len(symbols)
        ranks = symbols.astype(np.int64)
        sorted_depth = 1
        while True:
            rank_bits = max(int(ranks.max(initial=0)).bit_length(), 1)
            next_depth = min(sorted_depth * (63 // rank_bits), depth)
            keys = np.zeros(size, np.int64)
            for shift in [
                *range(0, next_depth - sorted_depth, sorted_depth),
                next_depth - sorted_depth,
            ]:
                keys <<= rank_bits
                keys[: max(size - shift, 0)] |= ranks[shift:]
            order = np.argsort(keys)
            classes = np.cumsum(np.diff(keys[order], prepend=0) != 0)
            if next_depth == depth:
                return cls(
                    np.append(symbols, np.zeros(depth, symbols.dtype)), order, classes
                )
            ranks[order], sorted_depth = classes, next_depth

    def find(
        self, patterns: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` matching each pattern, narrowing one symbol at a time."""
        lengths = np.diff(offsets)
        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > depth) & (low < high))
            targets = patterns[offsets[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``depth`` is >= target."""
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low
