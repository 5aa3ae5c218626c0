"""Determine exactly which groups that share a bucket are linked, without enumerating their pairs.

After the most likely candidates are verified, most buckets hold a single group. The remaining
buckets are merged into blocks by their largest group, the anchor, since one cluster of
near-duplicates spans many buckets. Only a block's non-anchor sets (``is_outsider``) still need to
be compared with the rest of the block.

Blocks with many non-anchor sets are first pruned by token count. Sets from different groups can
only overlap on tokens that occur in at least two groups of the block, so a set with too few such
tokens is dropped. This takes linear time and rules out texts that only share a passage, as well as
clusters just below the threshold. The remaining sets are compared exhaustively, using matrix
products over tiles of bounded size.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from halfstar.functions.products import Entries, row_dot_products
from halfstar.llm import ragged
from halfstar.llm.shared_tokens import with_shared_counts
from halfstar.llm.shingles import as_ratio
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.sources.sizes import inherit_size_bound, size_of
from halfstar.sources.workspace import materialize, materialize_with_cleanup

# A bucket is considered large above this many sets, and a block above this many non-anchor sets.
CROWD = 64
# An anchor's small buckets are hash-partitioned into blocks of about this many entries.
_BLOCK_ENTRIES = 8192
# Approximate number of tokens per tile side, and the overhead in tokens added for each set.
TILE_TOKENS, _TOKENS_PER_SET = 1 << 19, 512
# Pruning a set also removes its tokens, so another round can prune more sets.
_COUNTING_ROUNDS = 3


def find_candidate_blocks(
    entries: DataFrame, records: DataFrame, threshold: float
) -> DataFrame:
    """Return ``block, key, size, group, is_outsider`` for sets that may link to another group.

    Any two sets of different groups that share a bucket and meet the threshold share a block.

    Args:
        entries: ``bucket, key, size, group``. Read twice.
        records: ``key, tokens``, including at least every token that also occurs in another set.
    """
    blocks = materialize_with_cleanup(entries.sparkSession, lambda: _blocks(entries))
    for _ in range(_COUNTING_ROUNDS):
        block_stats = blocks.groupBy("block").agg(
            count_if("is_outsider").alias("n_outsiders"),
            F.min("size").alias("smallest"),
            F.sum("size").alias("n_tokens"),
        )
        large_blocks = materialize(
            block_stats.where(col("n_outsiders") > CROWD).drop("n_outsiders")
        )
        if not size_of(large_blocks).n_rows:
            break
        n_before = size_of(blocks).n_rows
        blocks = _prune_large_blocks(blocks, large_blocks, records, threshold)
        if size_of(blocks).n_rows == n_before:
            break
    return blocks


def find_block_links(
    blocks: DataFrame, records: DataFrame, threshold: float
) -> DataFrame:
    """Return enough ``a, b, similarity`` links to connect all groups with similar sets in a block."""
    weight = col("size") + _TOKENS_PER_SET
    non_anchor_weight = F.sum(when(col("is_outsider"), weight))
    # A few non-anchor sets are cheap to replicate, so such blocks can use more, narrower tiles.
    tile_width = least(
        greatest(non_anchor_weight, lit(TILE_TOKENS // 8)), lit(TILE_TOKENS)
    )
    grid_shapes = blocks.groupBy("block").agg(
        ceil(non_anchor_weight / TILE_TOKENS).alias("n_rows"),
        ceil(F.sum(weight) / tile_width).alias("n_columns"),
        (F.min("group") < F.max("group")).alias("is_mixed"),
    )
    row = col("row")
    column = col("column")
    n_columns = col("n_columns")
    assigned = lookup_join(
        blocks, materialize(grid_shapes.where("is_mixed")), "block", "inner"
    ).withColumns(
        {
            "row": when(col("is_outsider"), pmod(xxhash64("key"), "n_rows")).otherwise(
                -1
            ),
            "column": pmod(xxhash64("key"), n_columns),
        }
    )
    column_tiles = sequence(column, col("n_rows") * n_columns - 1, n_columns)
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile = explode(
        when(row < 0, column_tiles).otherwise(array_union(column_tiles, row_tiles))
    )
    side_flags = {
        "is_left": floor(col("tile") / n_columns) == row,
        "is_right": col("tile") % n_columns == column,
    }
    tiled = (
        _with_tokens(assigned, blocks, records)
        .withColumn("tile", tile)
        .withColumns(side_flags)
    )
    tiles = tiled.select("block", "tile", "key", "size", "group", "tokens", *side_flags)
    ratio = as_ratio(threshold)
    return tiles.groupBy("block", "tile").applyInArrow(
        lambda sets: _find_tile_links(sets, *ratio),
        "a BIGINT, b BIGINT, similarity DOUBLE",
    )


def _blocks(entries: DataFrame) -> DataFrame:
    group_counts = entries.groupBy("bucket", "group").count()
    buckets = group_counts.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("anchor"),
        F.sum("count").alias("n"),
        count("*").alias("n_groups"),
    )
    mixed_buckets = materialize(buckets.where("n_groups > 1"))
    is_large = col("n") > CROWD
    n_blocks = ceil(F.sum("n") / _BLOCK_ENTRIES).alias("n_blocks")
    anchors = materialize(
        mixed_buckets.where(~is_large).groupBy("anchor").agg(n_blocks)
    )
    block_index = when(is_large, -1).otherwise(pmod(xxhash64("bucket"), "n_blocks"))
    block = xxhash64("anchor", block_index).alias("block")
    bucket_to_block = materialize(
        lookup_join(mixed_buckets, anchors, "anchor").select("bucket", "anchor", block)
    )
    is_non_anchor = (col("group") != col("anchor")).alias("is_outsider")
    members = lookup_join(entries, bucket_to_block, "bucket", "inner")
    return members.select("block", "key", "size", "group", is_non_anchor).distinct()


def _prune_large_blocks(
    blocks: DataFrame, large_blocks: DataFrame, records: DataFrame, threshold: float
) -> DataFrame:
    """Drop the sets in large blocks that share too few tokens with other groups."""
    n_slices = -(-large_blocks.agg(F.sum("n_tokens")).first()[0] // TILE_TOKENS)
    joined = lookup_join(blocks, large_blocks, "block")
    large_block_sets, other_sets = (
        joined.where(f"smallest IS {null_check}") for null_check in ("NOT NULL", "NULL")
    )
    shared_counts = with_shared_counts(
        _with_tokens(large_block_sets, large_block_sets, records), n_slices
    )
    candidates = shared_counts.where(_can_reach_threshold(col("n_shared"), threshold))
    return materialize(
        candidates.select(*blocks.columns).union(other_sets.select(*blocks.columns))
    )


def _can_reach_threshold(n_shared: Column, threshold: float) -> Column:
    """Check whether ``n_shared`` tokens meet the threshold with the smallest set that could hold them."""
    numerator, denominator = as_ratio(threshold)
    return (
        n_shared * (numerator + denominator)
        >= (col("size") + greatest("smallest", n_shared)) * numerator
    )


def _with_tokens(members: DataFrame, keys: DataFrame, records: DataFrame) -> DataFrame:
    tokens = inherit_size_bound(records, records.select("key", "tokens"))
    return lookup_join(members, tokens, "key", "inner", profile=KeyProfile(keys, "key"))


def _find_tile_links(sets: pa.Table, numerator: int, denominator: int) -> pa.Table:
    """Compare every left set with every right set and return a spanning forest of the links."""
    left, right = (
        np.flatnonzero(sets[side].to_numpy()) for side in ("is_left", "is_right")
    )

    def to_sparse_entries(rows: np.ndarray) -> Entries:
        tokens, lengths = ragged.from_lists(sets["tokens"].take(rows))
        return Entries(
            ragged.parent_indices(lengths), tokens, np.ones(len(tokens), np.float32)
        )

    keys = sets["key"].to_numpy()
    sizes = sets["size"].to_numpy()
    overlap = row_dot_products(
        to_sparse_entries(left), to_sparse_entries(right), (len(left), len(right))
    )
    size_sum = sizes[left, None] + sizes[right]
    pending = overlap * (numerator + denominator) >= size_sum * numerator
    labels = pd.factorize(sets["group"].to_numpy())[0]
    links = []
    while (pending := pending & (labels[left, None] != labels[right])).any():
        rows = np.flatnonzero(pending.any(axis=1))
        for row, column in zip(rows, pending[rows].argmax(axis=1), strict=True):
            if labels[left[row]] != labels[right[column]]:
                labels[labels == labels[left[row]]] = labels[right[column]]
                links.append((row, column))
    rows, columns = np.array(links, np.int64).reshape(-1, 2).T
    similarity = overlap[rows, columns] / (
        size_sum[rows, columns] - overlap[rows, columns]
    )
    return pa.table(
        {"a": keys[left[rows]], "b": keys[right[columns]], "similarity": similarity}
    )
