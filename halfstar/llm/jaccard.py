"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple token orderings.

If two sets meet the similarity threshold, their prefixes share a token under any global token
ordering. Candidates are generated from the rarest-first ordering, and must pass the same prefix
filter under additional independent orderings before their sets are compared (Rong et al. 2013).

The output is the connected components, so duplicate clusters are never expanded into all pairs:

1. Deduplicate documents with identical shingle sets.
2. Prune sets known to have too many tokens that appear in no other set.
3. Compare the sets that share a prefix token with a hub, the likeliest match among them.
4. For hot tokens still shared by many sets from different groups, prune the sets that have too few
   tokens in common with the other groups (see ``set_blocks``).
5. Verify all remaining candidate pairs that step 3 has not already connected.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from halfstar.llm import ragged
from halfstar.llm.components import connected_components
from halfstar.llm.set_blocks import CROWD, find_candidate_blocks
from halfstar.llm.shingles import (
    NearDuplicates,
    ShingleSets,
    as_ratio,
    profile_pair_keys,
    similar_pairs,
    join_pair_records,
    with_group,
)
from halfstar.sources.sizes import inherit_size_bound, size_of
from halfstar.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    eager_shuffle_cleanup,
    create_local_dataframe,
)

# Width of the hash range sampled in step 2, as a multiple of the prefix fraction.
_PROBE_MARGIN = 1.6
# Step 5 partitions each token's self-join into tiles with about this many sets per side.
_TILE_SIDE = 4096
_PARITY_WORDS = 8
_PAIRS_SCHEMA = "a BIGINT, b BIGINT"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words becomes a single shingle. Null or blank text has no shingles and is
    never linked. Rows that share a ``doc_id`` are treated as separate documents, and a group whose
    ids are all null has a null ``component_id``. The threshold is inclusive. Extra input columns
    are ignored, and empty input produces no groups.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.shingle_words >= 1 and self.n_orders >= 2
        ):
            raise ValueError(
                "need 0 < threshold <= 1, a word per shingle and two or more orders"
            )

    def groups(self, docs: DataFrame, all_links: bool = False) -> NearDuplicates:
        """Group ``docs (doc_id, text)`` into connected components of near duplicates.

        With ``all_links``, step 3 is skipped so that every link between distinct sets is returned.
        The groups are the same, but a near-duplicate cluster can produce a huge number of links.
        """
        spark = docs.sparkSession
        sketch_fn = partial(_prefix_tokens, _PROBE_MARGIN * (1 - self.threshold))
        with eager_shuffle_cleanup(spark):
            sets = ShingleSets.of(docs, self.shingle_words, sketch_fn)
            records = materialize_with_cleanup(spark, lambda: self._records(sets))
            entries = self._prefix_entries(records)
            hub_pairs = (
                create_local_dataframe(spark, [], _PAIRS_SCHEMA)
                if all_links
                else _hub_pairs(entries)
            )
            hub_links = self._verify(hub_pairs, records)
            components = connected_components(hub_links)
            remaining_links = self._verify(
                self._other_pairs(entries, records, components), records
            )
            if size_of(remaining_links).n_rows:
                components = connected_components(
                    remaining_links.select("a", "b").union(components)
                )
            return sets.grouped(components, hub_links.union(remaining_links))

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group, with its columns unchanged.

        Rows with identical id and text are also deduplicated, even if the text is blank.
        """
        return self.groups(docs).keep_firsts(docs)

    def _linkable(self, sets: ShingleSets) -> DataFrame:
        """Prune the sets whose prefix is known to contain only tokens unique to that set."""
        representatives = sets.rows.join(sets.sets, "key", "left_semi")
        probes = representatives.select("key", explode("sketch").alias("token"))
        token_counts = probes.groupBy("token").agg(
            F.min("key").alias("key"), count("*").alias("n")
        )
        singleton_counts = (
            token_counts.filter("n = 1").groupBy("key").agg(count("*").alias("n_alone"))
        )
        set_stats = sets.sets.filter("size > 0").join(singleton_counts, "key", "left")
        return set_stats.filter(
            coalesce("n_alone", lit(0)) < self._prefix_length(col("size"))
        )

    def _records(self, sets: ShingleSets) -> DataFrame:
        """Build a record per linkable set with its shared ``tokens`` and a prefix per ordering.

        Singleton tokens, which appear in only one set, sort first in every ordering. They occupy
        prefix positions but can never match, so only their count is stored.
        """
        linkable = sets.tokens(self._linkable(sets))
        postings = linkable.select("key", explode("tokens").alias("token"))
        shared_tokens = materialize(
            postings.groupBy("token").count().filter("count > 1")
        )
        rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
        records = (
            postings.join(shared_tokens, "token")
            .repartition("key")
            .groupBy("key")
            .agg(
                rarest_first.alias("tokens"),
                _parity_bitmap(col("token")).alias("parity"),
            )
            .join(linkable.drop("tokens"), "key")
            .withColumn("n_alone", col("size") - F.size("tokens"))
        )
        prefix_length = (self._prefix_length(col("size")) - col("n_alone")).cast("int")

        def build_prefix(order: int) -> Column:
            ranks = transform("tokens", lambda token: xxhash64(token, lit(order)))
            return F.slice(sort_array(ranks), 1, prefix_length)

        return records.filter(prefix_length > 0).withColumns(
            {
                "prefix": F.slice("tokens", 1, prefix_length),
                "other_prefixes": array(*map(build_prefix, range(1, self.n_orders))),
            }
        )

    def _prefix_entries(self, records: DataFrame) -> DataFrame:
        """Explode the rarest-first prefixes into ``token, key, size, reach`` index entries.

        ``reach`` is the positional filter bound: the maximum size of a set that could meet the
        threshold if this token were the first one the two sets have in common.
        """
        numerator, denominator = as_ratio(self.threshold)
        entries = records.select("*", posexplode("prefix").alias("place", "token"))
        max_overlap = col("size") - col("n_alone") - col("place")
        max_match_size = floor(
            max_overlap * (numerator + denominator) / numerator
        ) - col("size")
        return entries.select("token", "key", "size", max_match_size.alias("reach"))

    def _other_pairs(
        self, entries: DataFrame, records: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return all candidate pairs whose sets are not yet in the same group.

        The join never enumerates pairs within a token's largest group.
        """
        candidates = _filter_multi_group_tokens(
            materialize(with_group(entries, components))
        )
        is_hot_token = col("n_outsiders") > CROWD
        if not (
            hot_entries := candidates.filter(is_hot_token).select(
                *entries.columns, "group"
            )
        ).isEmpty():
            buckets = hot_entries.withColumnRenamed("token", "bucket")
            keys = find_candidate_blocks(buckets, records, self.threshold).select("key")
            pruned = _filter_multi_group_tokens(
                materialize(hot_entries.join(keys, "key", "left_semi"))
            )
            candidates = candidates.filter(~is_hot_token).unionByName(pruned)
        candidates = candidates.join(records.select("key", "n_alone", "parity"), "key")
        a = _replicate_to_tiles(
            candidates.filter("group != largest"), "row", "column"
        ).alias("a")
        b = _replicate_to_tiles(candidates, "column", "row").alias("b")
        numerator, denominator = as_ratio(self.threshold)
        hamming_sql = "+".join(
            f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(_PARITY_WORDS)
        )
        min_diff = expr(f"a.n_alone + b.n_alone + {hamming_sql}")
        total_size = col("a.size") + col("b.size")
        return _pairs(
            a.join(b, ["token", "row", "column"])
            .filter("b.group = b.largest OR a.group < b.group")
            .filter("a.size <= b.reach AND b.size <= a.reach")
            .filter(
                min_diff * (denominator + numerator)
                <= total_size * (denominator - numerator)
            )
        )

    def _verify(self, pairs: DataFrame, records: DataFrame) -> DataFrame:
        """Return ``a, b, similarity`` for pairs passing the other prefix filters and exact test."""
        overlaps = [
            arrays_overlap(
                col("a_other_prefixes")[order], col("b_other_prefixes")[order]
            )
            for order in range(self.n_orders - 1)
        ]
        if not size_of(pairs := materialize(pairs)).n_rows:
            return inherit_size_bound(pairs, pairs.withColumn("similarity", lit(1.0)))
        profile = profile_pair_keys(pairs)
        candidates = join_pair_records(pairs, records, profile, "other_prefixes")
        candidates = candidates.filter(reduce(and_, overlaps))
        return materialize(similar_pairs(candidates, records, self.threshold, profile))

    def _prefix_length(self, size: Column) -> Column:
        numerator, denominator = as_ratio(self.threshold)
        return size - ceil(size * numerator / denominator) + 1


def _prefix_tokens(share: float, tokens: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Return each set's tokens that fall in the lowest ``share`` fraction of the hash space."""
    is_sampled = tokens <= np.uint64(min(int(share * 2**64), 2**64 - 1))
    n_sampled = ragged.segment_sums(is_sampled, ragged.lengths_to_offsets(sizes))
    return ragged.to_lists(tokens[is_sampled].view(np.int64), n_sampled)


def _filter_multi_group_tokens(entries: DataFrame) -> DataFrame:
    """Keep entries whose token spans multiple groups; add its ``largest`` group and tile counts."""
    group_stats = entries.groupBy("token", "group").agg(
        count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    token_stats = group_stats.groupBy("token").agg(
        (F.sum("n") - F.max("n")).alias("n_outsiders"),
        max_by("group", "n").alias("largest"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
        ceil((F.sum("n") - F.max("n")) / _TILE_SIDE).alias("n_rows"),
        ceil(F.sum("n") / _TILE_SIDE).alias("n_columns"),
    )
    joined = entries.join(materialize(token_stats.filter("n_rows > 0")), "token")
    return materialize(joined.filter("reach >= min_size AND size <= max_reach"))


def _parity_bitmap(token: Column) -> Column:
    """Aggregate tokens into a bitmap in which each token flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    word = pmod(shiftright(token, 6), lit(_PARITY_WORDS))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), token.bitwiseAND(63).cast("int")
    )
    return array(
        *[bit_xor(when(word == i, bit).otherwise(0)) for i in range(_PARITY_WORDS)]
    )


def _hub_pairs(entries: DataFrame) -> DataFrame:
    """Pair the sets that share a token with its hub, the set with the highest ``reach / size``."""
    sort_key = struct(expr("reach / size").alias("room"), "key", "size", "reach")
    hubs = entries.groupBy("token").agg(
        F.max(sort_key).alias("hub"), count("*").alias("n")
    )
    hubs = materialize(hubs.filter("n > 1").select("token", "hub.*"))
    joined = entries.alias("a").join(hubs.alias("b"), "token")
    return _pairs(
        joined.filter("a.key != b.key AND a.size <= b.reach AND b.size <= a.reach")
    )


def _pairs(joined: DataFrame) -> DataFrame:
    key_cols = ("a.key", "b.key")
    return joined.select(
        least(*key_cols).alias("a"), greatest(*key_cols).alias("b")
    ).distinct()


def _replicate_to_tiles(entries: DataFrame, own: str, other: str) -> DataFrame:
    """Hash-partition entries along the ``own`` tile axis and replicate them along ``other``."""
    salted = entries.withColumn(own, pmod(xxhash64("key"), f"n_{own}s"))
    return salted.withColumn(other, explode(sequence(lit(0), col(f"n_{other}s") - 1)))
