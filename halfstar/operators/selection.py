"""Radix selection of the k-th smallest key for a small number of groups, without a full sort."""

from collections.abc import Mapping
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, substring, when

# Full keys are collected once a group's search range has at most this many rows.
MAX_COLLECTED_KEYS = 4096
_DIGITS_PER_PASS = 3
_FULL_KEY_LENGTH = (1 << 31) - 1


class SelectedKey(NamedTuple):
    """The ``key`` at a rank. Of its ``n_rows`` rows, ``n_within`` fall at or before that rank."""

    key: str
    n_within: int
    n_rows: int


class _SearchRange(NamedTuple):
    """An inclusive key range of ``n_rows`` rows, with the target at 1-based ``rank`` within it."""

    low: str
    high: str
    rank: int
    n_rows: int

    def prefix(self, key: str) -> Column:
        """Return the key prefix to bucket by in the next pass; null for keys outside the range."""
        n_digits = len(commonprefix([self.low, self.high])) + _DIGITS_PER_PASS
        length = n_digits if self.n_rows > MAX_COLLECTED_KEYS else _FULL_KEY_LENGTH
        return when(col(key).between(self.low, self.high), substring(key, 1, length))


def select_keys_at_ranks(
    rows: DataFrame, group: str, key: str, ranks: Mapping[int, tuple[int, int]]
) -> dict[int, SelectedKey]:
    """Find the key at each group's target rank using radix selection.

    ``ranks`` maps each group to its 1-based target rank and row count. Keys are hex strings. Each
    pass buckets the remaining keys by their next few digits and keeps the bucket containing the
    rank, so it collects a bounded number of counts per group. A range's common prefix is skipped,
    and the search stops as soon as all its keys are equal. Groups with rank 0 are omitted.
    """
    ranges = {
        group_id: _SearchRange("", "g", *target)
        for group_id, target in ranks.items()
        if target[0]
    }
    while pending := {
        group_id: key_range
        for group_id, key_range in ranges.items()
        if key_range.low != key_range.high
    }:
        prefix_exprs = [
            when(col(group) == group_id, key_range.prefix(key))
            for group_id, key_range in pending.items()
        ]
        in_range = rows.select(
            group, key, coalesce(*prefix_exprs).alias("_prefix")
        ).dropna()
        buckets = in_range.groupBy(group, "_prefix").agg(
            F.min(key), F.max(key), count("*")
        )
        running_counts = dict.fromkeys(pending, 0)
        for group_id, _, low, high, n_rows in sorted(buckets.collect()):
            if (
                0
                < (rank := pending[group_id].rank - running_counts[group_id])
                <= n_rows
            ):
                ranges[group_id] = _SearchRange(low, high, rank, n_rows)
            running_counts[group_id] += n_rows
        if any(
            not key_range.rank <= key_range.n_rows == running_counts[group_id]
            for group_id, key_range in pending.items()
        ):
            raise ValueError(
                "the rows are not those that were counted; did the input change?"
            )
    return {
        group_id: SelectedKey(key_range.low, key_range.rank, key_range.n_rows)
        for group_id, key_range in ranges.items()
    }
