"""Near-duplicate detection with an LSH forest of MinHash prefix trees (Bawa et al. 2005).

Each tree labels a shingle set with a sequence of MinHashes and is stored as the sets sorted by
label. Two sets of similarity ``s`` share a prefix of length ``d`` with probability ``s ** d``.

1. Deduplicate identical sets and bucket them by their first ``min_depth`` MinHashes. A set that
   shares no bucket with another set, in any tree, needs no further work.
2. Treat each bucket as a region. Split oversized regions on longer prefixes until they are small
   enough, so the depth adapts to the density of the data.
3. Sort each region. A set's candidates are the neighbours with the longest common prefixes across
   all trees, plus the most central set in its largest bucket.
4. Verify candidate pairs on their full sets, and group the links into connected components.
5. A bucket that still spans several components may contain a link that the neighbour search missed.
   Compare those components exactly, so the number of neighbours affects only the cost.

There are no false positives, and a link is missed only if its sets share no bucket in any tree. The
number of trees is derived from ``miss_rate``, which bounds that probability at the threshold.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    length,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from halfstar.functions.arrays import matrix_to_lists
from halfstar.llm import ragged
from halfstar.llm.bloom import BloomFilter
from halfstar.llm.components import connected_components
from halfstar.llm.set_blocks import find_block_links, find_candidate_blocks
from halfstar.llm.shingles import (
    NearDuplicates,
    ShingleSets,
    as_ratio,
    similar_pairs,
    with_group,
)
from halfstar.llm.words import GOLDEN_RATIO_64, mix64
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.sources.sizes import size_of
from halfstar.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    eager_shuffle_cleanup,
)

# Number of MinHashes in a label after the bucket prefix, each truncated to one hex digit.
_PATH_DIGITS = 12
# Number of digits added to the prefix each time an oversized region is split.
_DESCENT = 4
# Tokens per batch when applying the hash functions, sized to fit in the CPU cache.
_TOKEN_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LshForest:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Sets are built from the full text, as described in ``shingles``. Null or blank texts are never
    linked, and the threshold is inclusive. Rows with the same ``doc_id`` are treated as separate
    documents, and a group whose ids are all null has a null ``component_id``. Extra input columns
    are ignored, and empty input produces no groups.

    Attributes:
        min_depth: minimum common prefix length for a candidate pair.
        miss_rate: maximum probability that a pair at the threshold shares no such prefix.
        region_size: regions with more sets than this are split.
        n_neighbours: number of neighbours each set is compared with in the first pass.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_depth: int = 5
    miss_rate: float = 1e-6
    region_size: int = 1024
    n_neighbours: int = 2

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("need 0 < threshold <= 1 and 0 < miss_rate < 1")
        if (
            min(self.shingle_words, self.min_depth, self.region_size, self.n_neighbours)
            < 1
        ):
            raise ValueError(
                "shingle_words, min_depth, region_size and n_neighbours start at 1"
            )

    @property
    def n_trees(self) -> int:
        """The minimum number of trees needed to satisfy ``miss_rate``."""
        tree_miss_rate = 1 - self.threshold**self.min_depth
        return (
            math.ceil(math.log(self.miss_rate, tree_miss_rate)) if tree_miss_rate else 1
        )

    def groups(self, docs: DataFrame) -> NearDuplicates:
        """Group ``docs (doc_id, text)`` into connected components. Scans the input twice."""
        spark = docs.sparkSession
        label_fn = partial(tree_labels, n_trees=self.n_trees, min_depth=self.min_depth)
        with eager_shuffle_cleanup(spark):
            sets = ShingleSets.of(docs, self.shingle_words, label_fn)
            entries = materialize_with_cleanup(
                spark, lambda: self._entries_in_company(sets)
            )
            records = sets.tokens(entries)
            candidates = materialize_with_cleanup(
                spark, lambda: self._candidates(entries)
            )
            links = materialize(similar_pairs(candidates, records, self.threshold))
            components = connected_components(links)
            missed_links = materialize_with_cleanup(
                spark, lambda: self._hidden_links(entries, records, components)
            )
            if size_of(missed_links).n_rows:
                components = connected_components(
                    missed_links.select("a", "b").union(components)
                )
            return sets.grouped(components, links.union(missed_links))

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group, with its columns unchanged."""
        return self.groups(docs).keep_firsts(docs)

    def regions(self, entries: DataFrame) -> DataFrame:
        """Add each entry's ``region``: its shortest prefix with at most ``region_size`` sets.

        ``entries`` has ``bucket``, ``n`` (an upper bound on the bucket's set count), ``path`` and
        ``key``. If more than ``region_size`` sets share a full label, they are salted into regions
        of about that size.
        """
        entries = entries.withColumn("region", col("bucket"))
        is_oversized = col("n") > self.region_size
        assigned = entries.filter(~is_oversized)
        oversized = materialize(entries.filter(is_oversized))
        for n_digits in range(_DESCENT, _PATH_DIGITS + 1, _DESCENT):
            if not size_of(oversized).n_rows:
                return assigned
            prefix = shiftright("path", 4 * (_PATH_DIGITS - n_digits))
            refined = oversized.withColumn("region", xxhash64("region", prefix)).drop(
                "n"
            )
            sizes = materialize(refined.groupBy("region").agg(count("*").alias("n")))
            refined = lookup_join(
                refined, sizes, "region", profile=KeyProfile(sizes, "region", count="n")
            )
            assigned = assigned.unionByName(refined.filter(~is_oversized))
            oversized = materialize(refined.filter(is_oversized))
        salt = pmod(xxhash64("key", "region"), ceil(col("n") / self.region_size))
        return assigned.unionByName(
            oversized.withColumn("region", xxhash64("region", salt))
        )

    def _entries_in_company(self, sets: ShingleSets) -> DataFrame:
        """Return ``key, size, bucket, path, n`` for each set and tree where its bucket is shared.

        ``n`` is the bucket's document count. Exact duplicates are dropped last, so a label is
        shuffled only if its bucket is likely to contain several distinct sets.
        """
        sketch_halves = (
            F.slice("sketch", start, self.n_trees) for start in (1, self.n_trees + 1)
        )
        labels = inline(arrays_zip(*sketch_halves)).alias("bucket", "path")
        entries = sets.rows.filter("size > 0").select("key", "size", "high", labels)
        bucket_stats = entries.groupBy("bucket").agg(
            count("*").alias("n"), (F.min("high") < F.max("high")).alias("is_shared")
        )
        shared_buckets = materialize(bucket_stats.filter("is_shared").drop("is_shared"))
        prefiltered = entries.filter(
            BloomFilter.of(shared_buckets, "bucket").may_contain(col("bucket"))
        )
        deduplicated = prefiltered.drop("high").join(
            sets.sets.select("key").distinct(), "key"
        )
        profile = KeyProfile(shared_buckets, "bucket", count="n")
        return lookup_join(
            deduplicated, shared_buckets, "bucket", "inner", profile=profile
        )

    def _candidates(self, entries: DataFrame) -> DataFrame:
        """Generate at most ``n_neighbours + 1`` candidate pairs ``a, b`` per set."""
        region_window = Window.partitionBy("region").orderBy("path", "key")
        entry = struct("key", "size", "path")
        adjacent = array(
            lag(entry).over(region_window), lead(entry).over(region_window)
        )
        adjacent_pairs = self.regions(entries).withColumn("adjacent", adjacent)
        adjacent_pairs = adjacent_pairs.withColumn("other", explode("adjacent")).filter(
            self._sizes_allow()
        )
        pair_stats = adjacent_pairs.groupBy("key", col("other.key").alias("other")).agg(
            F.max(common_prefix_length(col("path"), col("other.path"))).alias(
                "longest"
            ),
            count("*").alias("n_trees"),
        )
        rank_window = Window.partitionBy("key").orderBy(
            desc("longest"), desc("n_trees"), "other"
        )
        ranked = pair_stats.withColumn("place", row_number().over(rank_window))
        neighbours = ranked.filter(col("place") <= self.n_neighbours).select(
            "key", "other"
        )
        centres = (
            _pair_with_central_set(entries)
            .filter(self._sizes_allow())
            .select("key", "other.key")
        )
        pairs = neighbours.union(centres).filter("key != other")
        endpoints = least("key", "other").alias("a"), greatest("key", "other").alias(
            "b"
        )
        return pairs.select(*endpoints).distinct()

    def _sizes_allow(self) -> Column:
        (numerator, denominator), sizes = as_ratio(self.threshold), (
            "size",
            "other.size",
        )
        return col("other").isNotNull() & (
            least(*sizes) * denominator >= greatest(*sizes) * numerator
        )

    def _hidden_links(
        self, entries: DataFrame, records: DataFrame, components: DataFrame
    ) -> DataFrame:
        grouped = materialize(
            with_group(entries.select("bucket", "key", "size"), components)
        )
        blocks = find_candidate_blocks(grouped, records, self.threshold)
        return find_block_links(blocks, records, self.threshold)


def tree_labels(
    tokens: np.ndarray, sizes: np.ndarray, n_trees: int, min_depth: int
) -> pa.Array:
    """Return each set's bucket hash in every tree, followed by its path in every tree."""
    depth = min_depth + _PATH_DIGITS
    signatures = minhash_signatures(tokens, sizes, depth * n_trees).reshape(
        len(sizes), depth, n_trees
    )
    buckets = mix64(np.arange(n_trees))
    paths = np.zeros((len(sizes), n_trees), np.uint64)
    for level in range(min_depth):
        buckets = mix64(buckets * GOLDEN_RATIO_64 + signatures[:, level])
    for level in range(min_depth, depth):
        paths = paths << np.uint64(4) | mix64(signatures[:, level]) >> np.uint64(60)
    return matrix_to_lists(np.hstack([buckets, paths]).view(np.int64))


def minhash_signatures(
    tokens: np.ndarray, sizes: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute each set's MinHash signature using ``n_hashes`` permutations of 32-bit integers."""
    multipliers, increments = (
        (mix64(np.arange(2 * n_hashes)) >> np.uint64(32)).astype("u4").reshape(2, -1)
    )
    tokens32 = (tokens >> np.uint64(32)).astype(np.uint32)
    set_ids = ragged.parent_indices(sizes)
    signatures = np.full((len(sizes), n_hashes), np.iinfo(np.uint32).max, np.uint32)
    for offset in range(0, len(tokens), _TOKEN_BATCH_SIZE):
        batch = slice(offset, offset + _TOKEN_BATCH_SIZE)
        batch_sets, starts = np.unique(set_ids[batch], return_index=True)
        batch_mins = np.empty((n_hashes, len(batch_sets)), np.uint32)
        permuted = np.empty_like(tokens32[batch])
        for multiplier, increment, mins in zip(
            multipliers | 1, increments, batch_mins, strict=True
        ):
            np.multiply(tokens32[batch], multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=mins)
        signatures[batch_sets] = np.minimum(signatures[batch_sets], batch_mins.T)
    return signatures


def common_prefix_length(path: Column, other: Column) -> Column:
    """Return the length of the longest common prefix of two paths."""
    difference = path.bitwiseXOR(other)
    return _PATH_DIGITS - when(difference == 0, 0).otherwise(length(F.hex(difference)))


def _pair_with_central_set(entries: DataFrame) -> DataFrame:
    """Return one entry per set, with the most central set in its largest bucket as ``other``.

    Centrality is the sum of a set's bucket sizes over all trees, so the original of many
    near-duplicates scores highly.
    """
    key_window = Window.partitionBy("key")
    scored = materialize(
        entries.drop("path").withColumns(
            {
                "company": F.sum("n").over(key_window),
                "is_home": col("bucket")
                == F.max(struct("n", "bucket")).over(key_window)["bucket"],
            }
        )
    )
    centres = scored.groupBy("bucket").agg(
        F.max(struct("company", "key", "size")).alias("other"),
        count_if("is_home").alias("n_homes"),
    )
    centres = materialize(centres.filter("n_homes > 0"))
    profile = KeyProfile(centres, "bucket", count="n_homes")
    return lookup_join(scored.filter("is_home"), centres, "bucket", profile=profile)
