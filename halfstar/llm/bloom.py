"""A Bloom filter of bounded size, built by an aggregation and probed with NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, shiftright, xxhash64

# The filter takes between 1 MB and 32 MB.
_MIN_WORDS, _MAX_WORDS = 1 << 17, 1 << 22
# A hash sets four bits of one 64-bit word. Its bits from here on choose the word.
_WORD_SHIFT = 24
_BIT_SHIFTS = range(0, _WORD_SHIFT, 6)


@dataclass(frozen=True)
class BloomFilter:
    """A superset of some 64-bit hashes. Too many hashes only make it less selective."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "BloomFilter":
        """The filter for the hashes in a column."""
        n_words = min(max(1 << rows.count().bit_length(), _MIN_WORDS), _MAX_WORDS)
        word = shiftright(column, _WORD_SHIFT).bitwiseAND(n_words - 1).alias("word")
        bits = [
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        ]
        filled = (
            rows.groupBy(word).agg(bit_or(expr("|".join(bits))).alias("bits")).toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[filled["word"].to_numpy()] = filled["bits"].to_numpy()
        return cls(words)

    def matches(self, hashes: np.ndarray) -> np.ndarray:
        """The positions of the signed hashes that may be in the set."""
        words = self.words[(hashes >> _WORD_SHIFT) & (len(self.words) - 1)]
        found = np.flatnonzero(words)
        for shift in _BIT_SHIFTS:
            found = found[(words[found] >> ((hashes[found] >> shift) & 63)) & 1 == 1]
        return found

    def may_contain(self, hashes: Column) -> Column:
        """The same test as ``matches``, for a column of hashes."""

        @arrow_udf("boolean")
        def passes(values: pa.Array) -> pa.Array:
            passed = np.zeros(len(values), bool)
            passed[self.matches(values.to_numpy())] = True
            return pa.array(passed)

        return passes(hashes)


def bloom_might_contain(value: Column, listed: DataFrame, column: str) -> Column:
    """A test that every value of a column passes, and few others do.

    Applied before a join on that value, it keeps most rows without a partner out of the shuffle.
    """
    bloom = BloomFilter.of(listed.select(xxhash64(column).alias("hash")), "hash")
    return bloom.may_contain(xxhash64(value))
