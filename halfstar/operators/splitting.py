"""Reproducible holdout splits of valid ratings.

Ratings are stratified by quartile, and the same fraction of each stratum is held out, ordered by
a seeded hash of the user and item ids. The result depends only on the rows, never on their order
or partitioning.

The input is neither sorted nor copied. Rows are counted in buckets by hash prefix, which decides
every bucket except the boundary bucket, where a stratum reaches its sample size. The last holdout
row is selected from that bucket as the cutoff. Rows are then assigned by comparison with the
cutoff row, except for its exact duplicates. The input is scanned several times, so materialize it
first if it is expensive to compute.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    lit,
    lpad,
    md5,
    posexplode,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

from halfstar.functions.columns import literal_array
from halfstar.functions.scale import RATING_SCALE
from halfstar.operators.joins import join_user_and_item
from halfstar.operators.ordering import with_group_row_number
from halfstar.operators.selection import SelectedKey, select_keys_at_ranks
from halfstar.sources.sizes import inherit_size_bound
from halfstar.sources.workspace import materialize

HOLDOUT_SHARE = 0.1
# The seeds must differ, or all rows moved back from validation to dev would land in the test set.
VALIDATION_SEED = 1
TEST_SEED = 2

_BUCKET_DIGITS = 3
_N_BUCKETS = 16**_BUCKET_DIGITS
_ID_COLUMNS = ("user_id", "item_id")


class UnknownIdsError(ValueError):
    """The validation set contains users or items that appear in no other split."""


@dataclass(frozen=True)
class _Cutoff:
    """A stratum's boundary ``bucket``, in which ``n_held`` of ``n_rows`` rows are held out."""

    bucket: int
    n_held: int
    n_rows: int


@dataclass(frozen=True)
class _SamplingPlan:
    """The rating-to-stratum mapping and per-stratum cutoffs for one seed."""

    seed: int
    strata: Mapping[float, int]
    cutoffs: Mapping[int, _Cutoff]

    @classmethod
    def plan(cls, counts: np.ndarray, fraction: float, seed: int) -> Self:
        """Build a plan from the row counts per rating value and hash bucket."""
        if not 0 <= fraction <= 1:
            raise ValueError(f"share must lie between 0 and 1, not {fraction}")
        by_rating = {
            rating: row
            for rating, row in zip(RATING_SCALE, counts, strict=True)
            if row.any()
        }
        strata = compute_quartile_strata(
            {rating: int(row.sum()) for rating, row in by_rating.items()}
        )
        cutoffs = {}
        for stratum in set(strata.values()):
            bucket_sizes = sum(
                row for rating, row in by_rating.items() if strata[rating] == stratum
            )
            sample_size = math.ceil(int(bucket_sizes.sum()) * Fraction(str(fraction)))
            boundary = int(np.searchsorted(bucket_sizes.cumsum(), sample_size))
            cutoffs[stratum] = _Cutoff(
                boundary,
                sample_size - int(bucket_sizes[:boundary].sum()),
                int(bucket_sizes[boundary]),
            )
        return cls(seed, strata, cutoffs)

    @property
    def stratum(self) -> Column:
        """A row's stratum."""
        return _lookup_by_rating(self.strata).cast("int")

    @property
    def side(self) -> Column:
        """-1 for rows before the boundary bucket (held out), 0 within it, and 1 after it."""
        boundary = _lookup_by_rating(
            {rating: self.cutoffs[s].bucket for rating, s in self.strata.items()}
        )
        return signum(_hash_bucket(self.seed) - boundary).cast("int")

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``stratum`` and ``held``, and materialize the holdout rows.

        ``df`` must contain the same rows that the plan was built from.
        """
        candidates_df = df.withColumn("_side", self.side).filter("_side <= 0")
        candidates_df = materialize(candidates_df, partition_by="_side")
        holdout_df = (
            candidates_df.filter("_side < 0")
            .drop("_side")
            .withColumn("held", lit(True))
        )
        unsampled_df = df.filter(self.side > 0).withColumn("held", lit(False))
        boundary_df = candidates_df.filter("_side = 0").drop("_side")
        flagged_df = unsampled_df.union(holdout_df).union(
            self._with_held(boundary_df, boundary_df)
        )
        return flagged_df.select(*df.columns, self.stratum.alias("stratum"), "held")

    def with_train_and_test(self, df: DataFrame) -> DataFrame:
        """Add ``split``, materializing only the boundary buckets.

        ``df`` must contain the same rows that the plan was built from.
        """
        flagged_df = self._with_held(df, materialize(df.filter(self.side == 0)))
        split = when(col("held"), "test").otherwise("train")
        return flagged_df.select(*df.columns, split.alias("split"))

    def _with_held(self, df: DataFrame, boundary_df: DataFrame) -> DataFrame:
        """Add ``held`` to ``df``, which must include the boundary bucket rows, ``boundary_df``."""
        sort_key = _sampling_sort_key(self.seed)
        keyed_df = boundary_df.withColumns({"_stratum": self.stratum, "_key": sort_key})
        ranks = {
            stratum: (cutoff.n_held, cutoff.n_rows)
            for stratum, cutoff in self.cutoffs.items()
        }
        cutoff_keys = select_keys_at_ranks(keyed_df, "_stratum", "_key", ranks)
        by_rating = [
            cutoff_keys.get(self.strata.get(rating), SelectedKey("", 0, 0))
            for rating in RATING_SCALE
        ]
        cutoff_key = array(*[lit(selected.key) for selected in by_rating])[
            _rating_index()
        ]
        flagged_df = df.withColumn("held", sort_key <= cutoff_key)
        tied_keys = [
            selected.key
            for selected in cutoff_keys.values()
            if selected.n_within < selected.n_rows
        ]
        if not tied_keys:
            return flagged_df
        # The cutoff falls within a group of exact duplicates, so break the tie by row number.
        duplicates_df = with_group_row_number(
            keyed_df.filter(col("_key").isin(tied_keys)), "_stratum", []
        )
        n_holdout = literal_array([selected.n_within for selected in by_rating])[
            _rating_index()
        ]
        duplicates_df = duplicates_df.select(
            *df.columns, (col("position") <= n_holdout).alias("held")
        )
        return flagged_df.filter(~sort_key.isin(tied_keys)).union(duplicates_df)


def stratified_sample(
    ratings: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = VALIDATION_SEED
) -> DataFrame:
    """Add ``stratum`` and ``held``, flagging exactly ``ceil(n * fraction)`` rows per stratum."""
    (counts,) = _count_buckets(ratings, seed)
    return _SamplingPlan.plan(counts, fraction, seed).apply(ratings)


def assign_holdout_split(
    ratings: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = VALIDATION_SEED
) -> DataFrame:
    """Add ``split``, 'dev' or 'validation', such that dev has every validation user and item.

    Sampled rows whose user or item has no unsampled row move back to dev, flagged as ``returned``.
    """
    return _repair_holdout(ratings, stratified_sample(ratings, fraction, seed))


def split_train_test(
    dev_df: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = TEST_SEED
) -> DataFrame:
    """Add ``split``, 'train' or 'test', and materialize the result partitioned by it.

    Test rows with cold-start users or items are not moved back to train.
    """
    (counts,) = _count_buckets(dev_df, seed)
    splits_df = _SamplingPlan.plan(counts, fraction, seed).with_train_and_test(dev_df)
    return materialize(splits_df, partition_by="split")


def assign_three_way_split(
    ratings: DataFrame,
    fraction: float = HOLDOUT_SHARE,
    validation_seed: int = VALIDATION_SEED,
    test_seed: int = TEST_SEED,
) -> DataFrame:
    """Add ``split``: 'validation' as in ``assign_holdout_split``, otherwise 'train' or 'test'.

    The train and test rows are not materialized, so they are copied only when the result is
    written.
    """
    if validation_seed == test_seed:
        raise ValueError("the two draws need different seeds")
    outer_counts, inner_counts = _count_buckets(ratings, validation_seed, test_seed)
    outer_split_df = _repair_holdout(
        ratings,
        _SamplingPlan.plan(outer_counts, fraction, validation_seed).apply(ratings),
    )
    validation_df = outer_split_df.filter("split = 'validation'").drop("returned")
    (validation_counts,) = _count_buckets(validation_df, test_seed)
    dev_df = outer_split_df.filter("split = 'dev'").select(*ratings.columns)
    inner_plan = _SamplingPlan.plan(
        inner_counts - validation_counts, fraction, test_seed
    )
    return inner_plan.with_train_and_test(dev_df).union(validation_df)


def materialize_three_way_split(
    ratings: DataFrame, *args: float, without: Sequence[str] = (), **kwargs: float
) -> DataFrame:
    """Materialize ``assign_three_way_split``, partitioned by ``split``, for repeated reads.

    Columns listed in ``without`` are available for sampling but dropped before writing.
    """
    splits_df = assign_three_way_split(ratings, *args, **kwargs)
    return materialize(splits_df.drop(*without), partition_by="split")


def is_holdout_by_hash(
    fraction: float = HOLDOUT_SHARE, seed: int = VALIDATION_SEED
) -> Column:
    """Flag each user-item pair as held out with probability ``fraction``, without counting rows."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), "user_id", "item_id"), 11) / (
        1 << 53
    )
    return uniform < fraction


def require_known_ids(splits_df: DataFrame) -> None:
    """Raise ``UnknownIdsError`` unless every validation user and item occurs in another split."""
    unknown_df = _find_unsupported_ids(
        splits_df, (col("split") != "validation").cast("int")
    )
    if counts := dict(unknown_df.groupBy("key").count().collect()):
        n_users, n_items = (counts.get(index, 0) for index in range(len(_ID_COLUMNS)))
        raise UnknownIdsError(
            f"{n_users} users and {n_items} films occur in validation only"
        )


def compute_quartile_strata(counts: Mapping[float, int]) -> dict[float, int]:
    """Map each rating to its 1-based stratum, given the count of each rating.

    Strata are the right-closed intervals between the distinct values among the minimum, the
    linearly interpolated quartiles and the maximum. The first includes the minimum.
    """
    if not counts:
        return {}
    values = sorted(counts)
    cumulative_counts = list(accumulate(counts[value] for value in values))

    def compute_quartile(q: int) -> float:
        index, remainder = divmod(q * (cumulative_counts[-1] - 1), 4)
        lower = values[bisect_right(cumulative_counts, index)]
        upper = (
            values[bisect_right(cumulative_counts, index + 1)] if remainder else lower
        )
        return lower + (upper - lower) * remainder / 4

    bin_edges = sorted({compute_quartile(q) for q in range(5)})
    return {value: max(bisect_left(bin_edges, value), 1) for value in values}


def sampling_hash(seed: int) -> Column:
    """Return the hex MD5 of ``seed:user_id:item_id``, which other engines can reproduce."""
    return md5(concat_ws(":", lit(seed), "user_id", "item_id"))


def _sampling_sort_key(seed: int) -> Column:
    """Build a hex key that sorts rows by hash, then timestamp (nulls first), then rating."""
    unsigned_ts = lpad(F.hex(col("ts").cast("long").bitwiseXOR(-(1 << 63))), 16, "0")
    ts_key = coalesce(concat(lit("1"), unsigned_ts), lit("0" * 17))
    return concat(sampling_hash(seed), ts_key, F.hex(_rating_index()))


def _hash_bucket(seed: int) -> Column:
    return conv(sampling_hash(seed).substr(1, _BUCKET_DIGITS), 16, 10).cast("int")


def _count_buckets(df: DataFrame, *seeds: int) -> np.ndarray:
    """Count rows by seed, rating and hash bucket in a single pass."""
    flat_indices = [
        (seed_index * len(RATING_SCALE) + _rating_index()) * _N_BUCKETS
        + _hash_bucket(seed)
        for seed_index, seed in enumerate(seeds)
    ]
    count_table = (
        df.select(explode(array(*flat_indices)).alias("cell"))
        .groupBy("cell")
        .count()
        .toArrow()
    )
    counts = np.zeros((len(seeds), len(RATING_SCALE), _N_BUCKETS), np.int64)
    counts.flat[count_table["cell"].to_numpy()] = count_table["count"].to_numpy()
    return counts


def _rating_index() -> Column:
    return (col("rating") * 2).cast("int") - 1


def _lookup_by_rating(values: Mapping[float, int]) -> Column:
    return literal_array([values.get(rating, 0) for rating in RATING_SCALE])[
        _rating_index()
    ]


def _find_unsupported_ids(df: DataFrame, support: Column) -> DataFrame:
    """Return the ``id`` of each user (``key`` 0) and item (1) whose ``support`` sums to 0."""
    exploded_ids = posexplode(array(*_ID_COLUMNS)).alias("key", "id")
    ids_df = df.select(exploded_ids, support.alias("n"))
    return (
        ids_df.groupBy("key", "id").agg(F.sum("n").alias("n")).filter("n = 0").drop("n")
    )


def _repair_holdout(ratings: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Convert ``held`` to ``split`` and ``returned``, moving cold-start rows back to dev.

    Only the holdout rows are joined.
    """
    holdout_df = flagged_df.filter(col("held")).drop("stratum", "held")
    unsampled_df = flagged_df.filter(~col("held")).drop("stratum", "held")
    # Count unsampled rows as total minus holdout to avoid recomputing their hashes in this pass.
    signed_df = ratings.select(*_ID_COLUMNS, lit(1).alias("sign"))
    signed_df = signed_df.union(holdout_df.select(*_ID_COLUMNS, lit(-1)))
    cold_start_df = materialize(_find_unsupported_ids(signed_df, col("sign")))
    users_df, items_df = (
        cold_start_df.filter(col("key") == index)
        .select("id", lit(True))
        .toDF(key, f"_orphan_{key}")
        for index, key in enumerate(_ID_COLUMNS)
    )
    joined_df = join_user_and_item(
        holdout_df,
        inherit_size_bound(cold_start_df, users_df),
        inherit_size_bound(cold_start_df, items_df),
    )
    is_cold_start = coalesce("_orphan_user_id", "_orphan_item_id", lit(False))
    split = when(is_cold_start, "dev").otherwise("validation")
    repaired_df = joined_df.select(
        *holdout_df.columns, split.alias("split"), is_cold_start.alias("returned")
    )
    dev_df = unsampled_df.withColumns({"split": lit("dev"), "returned": lit(False)})
    return dev_df.union(materialize(repaired_df))
