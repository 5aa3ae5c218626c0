"""Exact sets of 64-bit ids, stored as bitmaps that can be built and merged in any aggregation.

A set is a table with one row per non-empty ``word`` of 64 consecutive ids, where ``bits`` marks the
ids present. Sets are merged with ``bit_or``, which is order-independent and idempotent. Distinct
counts can therefore be rolled up from finer grains like sums, and several can share one pass.

Dense ids take one bit each, and sparse ids need no more rows than a plain ``distinct``. Spark's
built-in bitmaps take 4 KB per bucket, which would mean 4 KB per id for sparse ids.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    lit,
    shiftright,
    zeroifnull,
)

_WORD_BITS = 6


def bitmap_word_index(id_col: Column | str) -> Column:
    """Return the bitmap word index of a possibly negative id, or null if the id is null."""
    return shiftright(id_col, _WORD_BITS)


def bitmap_bit_mask(id_col: str) -> Column:
    """Return a mask with only this id's bit set, or null if the id is null."""
    bit_position = col(id_col).bitwiseAND((1 << _WORD_BITS) - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)


def bitmap_cardinality(bits: Column | str) -> Column:
    """Return an aggregate that counts the ids in a bitmap. Each word must appear at most once."""
    return zeroifnull(F.sum(bit_count(bits)))
