"""Top-k item-item similarity using the exact adjusted cosine over all users (Sarwar et al. 2001).

A self-join of the ratings would produce a row for every pair of films a user rated, and skew all
of a very active user's rows onto one task. Instead, films are partitioned into blocks with a
bounded rating count, and the similarity matrix into tiles, one per pair of blocks. Each block is
materialized once, as a single row. A tile's task reads its two blocks directly, so ratings are not
replicated through a shuffle for each pairing. The task computes dot products over the users common
to both blocks and emits only the top k neighbours per film and tile.

A film with many ratings gets a dedicated block, split into slices by user. Its tiles are computed
as partial sums, one task per slice, and then merged.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    col,
    concat,
    count,
    desc,
    expr,
    floor,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from halfstar.functions.arrays import matrix_to_lists
from halfstar.functions.products import Entries, iter_sparse_products
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.operators.ordering import with_row_number
from halfstar.operators.tallies import mean_rating, tally
from halfstar.sources.sizes import inherit_size_bound
from halfstar.sources.workspace import materialize, eager_shuffle_cleanup

BLOCK_FILMS = 1 << 17
# Approximate maximum number of ratings per tile slice, half from each block.
SLICE_RATINGS = 4_000_000

# Similarities up to this threshold count as zero. Those equal to _DECIMALS places count as ties.
MIN_SIMILARITY = 1e-9
_DECIMALS = 11
# Arrays in a serialized block: sorted film ids, sorted user ids, the entry count per user, and the
# entry values.
_PACKED_DTYPES = {
    "films": np.int64,
    "users": np.int64,
    "lengths": np.int32,
    "values": np.float64,
}
_PAIR_SUMS_SCHEMA = "item_id BIGINT, similar_id BIGINT, n_common BIGINT, similarity DOUBLE, is_whole BOOLEAN"


class _Pairs(NamedTuple):
    """Film pairs with their common user counts and dot products."""

    item_id: np.ndarray
    similar_id: np.ndarray
    n_common: np.ndarray
    similarity: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Pairs":
        return _Pairs(*(field[indexer] for field in self))

    def mirrored(self) -> "_Pairs":
        return self._replace(item_id=self.similar_id, similar_id=self.item_id)

    def as_batch(self, is_whole: bool) -> pa.RecordBatch:
        return pa.record_batch(
            self._asdict() | {"is_whole": np.full(len(self.item_id), is_whole)}
        )


def find_similar_items(
    ratings: DataFrame, k: int = 10, min_common: int = 4
) -> DataFrame:
    """Return up to ``k`` neighbours per film: ``item_id, place, similar_id, n_common, similarity``.

    A film's vector holds, for each user who rated it, their mean rating of it minus their overall
    mean. Candidates need at least ``min_common`` common users and a positive cosine similarity.
    ``place`` is the 1-based rank by descending similarity, with ties broken by ascending id.
    ``ratings`` must contain only valid ratings.
    """
    if min(k, min_common) < 1:
        raise ValueError("k and min_common start at 1")

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield from _compute_tile_sums(tile, k, min_common)

    with eager_shuffle_cleanup(ratings.sparkSession):
        tiles = _assign_to_tiles(_centre_ratings(ratings), BLOCK_FILMS, min_common)
        sums = materialize(tiles.mapInArrow(multiply_tiles, _PAIR_SUMS_SCHEMA))
    complete_sums, partial_sums = (
        sums.where(col("is_whole") == flag).drop("is_whole") for flag in (True, False)
    )
    candidates = complete_sums.union(_merge_partial_sums(partial_sums, min_common))
    window = Window.partitionBy("item_id").orderBy(desc("similarity"), "similar_id")
    ranked = candidates.withColumn("place", row_number().over(window))
    return ranked.where(col("place") <= k).select(
        "item_id", "place", *candidates.columns[1:]
    )


def _centre_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, value``: each pair's mean rating minus the user's overall mean."""
    user_totals = materialize(tally(ratings, "user_id"))
    means = inherit_size_bound(
        user_totals, user_totals.select("user_id", mean_rating().alias("user_mean"))
    )
    profile = KeyProfile(user_totals, "user_id", count="n_ratings")
    joined = lookup_join(
        ratings.select("user_id", "item_id", "rating"),
        means,
        "user_id",
        profile=profile,
    )
    pair_totals = tally(joined, "user_id", "item_id", "user_mean")
    centred_rating = (mean_rating() - col("user_mean")).alias("value")
    return materialize(pair_totals.select("user_id", "item_id", centred_rating))


def _assign_to_tiles(cells: DataFrame, side: int, min_common: int = 1) -> DataFrame:
    """Return one row per tile slice, concatenating the left and right blocks' ``cells``."""
    blocks = _materialize_blocks(_normalize_vectors(cells, side, min_common))
    left, right = (struct(f"{alias}.block", f"{alias}.slice") for alias in "ab")
    # This hint makes each task read its own blocks, avoiding both a shuffle and a broadcast.
    tiles = blocks.alias("a").join(
        blocks.hint("shuffle_replicate_nl").alias("b"), left <= right
    )
    return tiles.select(
        col("a.block").alias("left"),
        col("b.block").alias("right"),
        F.array("a.slice", "b.slice").alias("slice"),
        (col("a.is_whole") & col("b.is_whole")).alias("is_whole"),
        concat("a.cells", "b.cells").alias("cells"),
        *[
            col(f"{alias}.{field}").alias(f"{alias}_{field}")
            for alias in "ab"
            for field in _PACKED_DTYPES
        ],
    )


def _normalize_vectors(cells: DataFrame, side: int, min_common: int) -> DataFrame:
    """L2-normalize the vectors of films that can have neighbours; add ``block`` and ``slice``."""
    norm = sqrt(F.sum(col("value") * col("value")))
    capacity = SLICE_RATINGS // 2
    films = cells.groupBy("item_id").agg(
        norm.alias("norm"), count("*").alias("n_users")
    )
    films = materialize(films.where((col("norm") > 0) & (col("n_users") >= min_common)))
    # Hash-partition each chunk of ``side`` films into enough blocks to hold its ratings.
    chunk_id = floor((col("position") - 1) / side)
    is_hot_item = col("n_users") > capacity / 4
    n_chunk_ratings = F.sum(when(~is_hot_item, col("n_users"))).over(
        Window.partitionBy(chunk_id)
    )
    shared_block_id = chunk_id * side + pmod(
        xxhash64("position"), ceil(n_chunk_ratings / capacity)
    )
    block_assignments = with_row_number(films, ["item_id"]).select(
        "item_id",
        "norm",
        when(is_hot_item, -col("position")).otherwise(shared_block_id).alias("block"),
        ceil(col("n_users") / capacity).alias("n_slices"),
    )
    profile = KeyProfile(films, "item_id", count="n_users")
    return lookup_join(
        cells,
        inherit_size_bound(films, block_assignments),
        "item_id",
        "inner",
        profile=profile,
    ).select(
        "block",
        pmod(xxhash64("user_id"), "n_slices").alias("slice"),
        (col("n_slices") == 1).alias("is_whole"),
        "user_id",
        "item_id",
        (col("value") / col("norm")).alias("value"),
    )


def _materialize_blocks(cells: DataFrame) -> DataFrame:
    """Materialize one row per block slice. Its ``cells`` index into ``films``, ordered by user."""
    keys = ["block", "slice", "is_whole"]

    def serialize_block(block: pa.Table) -> pa.Table:
        block = block.take(np.argsort(block["user_id"].to_numpy()))
        item_indices, item_ids = pd.factorize(block["item_id"].to_numpy(), sort=True)
        user_ids, lengths = np.unique(block["user_id"].to_numpy(), return_counts=True)
        arrays = zip(
            _PACKED_DTYPES,
            (item_ids, user_ids, lengths, block["value"].to_numpy()),
            strict=True,
        )
        return pa.table(
            {name: block[name][:1] for name in keys}
            | {"cells": matrix_to_lists(item_indices.astype(np.int32)[None])}
            | {
                name: [array.astype(_PACKED_DTYPES[name]).tobytes()]
                for name, array in arrays
            }
        )

    schema = "block BIGINT, slice BIGINT, is_whole BOOLEAN, cells ARRAY<INT>, "
    schema += ", ".join(f"{name} BINARY" for name in _PACKED_DTYPES)
    return materialize(
        cells.groupBy(*keys).applyInArrow(serialize_block, schema), maxRecordsPerFile=1
    )


def _compute_tile_sums(
    tile: pa.StructScalar, k: int, min_common: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates per film in both blocks, or all partial sums for a slice."""
    block_items = []
    matrices = []
    item_indices = tile["cells"].values.to_numpy()
    for alias in "ab":
        item_ids, user_ids, lengths, values = (
            np.frombuffer(tile[f"{alias}_{field}"].as_buffer(), dtype)
            for field, dtype in _PACKED_DTYPES.items()
        )
        block_indices, item_indices = np.split(item_indices, [len(values)])
        block_items.append(item_ids)
        matrices.append(Entries(block_indices, np.repeat(user_ids, lengths), values))

    is_whole = tile["is_whole"].as_py()
    is_diagonal = tile["left"] == tile["right"]
    candidates, limit = [], k * sum(map(len, block_items))
    for products, counts in iter_sparse_products(
        *matrices, min_common if is_whole else 1
    ):
        pairs = _Pairs(
            block_items[0][products.rows],
            block_items[1][products.columns],
            counts,
            products.values,
        )
        if is_diagonal:
            pairs = pairs.take(pairs.item_id < pairs.similar_id)
        if not is_whole:
            yield pairs.as_batch(is_whole)
            continue
        pairs = pairs.take(pairs.similarity > MIN_SIMILARITY)
        pairs = pairs._replace(similarity=pairs.similarity.round(_DECIMALS))
        candidates += [pairs, pairs.mirrored()]
        if sum(len(batch.item_id) for batch in candidates) > 2 * limit:
            candidates = [_top_k_per_item(candidates, k)]
    if candidates:
        yield _top_k_per_item(candidates, k).as_batch(is_whole)


def _top_k_per_item(batches: list[_Pairs], k: int) -> _Pairs:
    pairs = _Pairs(*map(np.concatenate, zip(*batches, strict=True)))
    pairs = pairs.take(np.lexsort((pairs.similar_id, -pairs.similarity, pairs.item_id)))
    group_starts = np.searchsorted(pairs.item_id, pairs.item_id)
    return pairs.take(np.arange(len(group_starts)) - group_starts < k)


def _merge_partial_sums(partial_sums: DataFrame, min_common: int) -> DataFrame:
    """Aggregate per-slice partial sums and return the qualifying pairs in both directions."""
    totals = [F.sum(name).alias(name) for name in ("n_common", "similarity")]
    pairs = partial_sums.groupBy("item_id", "similar_id").agg(*totals)
    pairs = pairs.where(
        (col("n_common") >= min_common) & (col("similarity") > MIN_SIMILARITY)
    )
    symmetric_ids = expr("stack(2, item_id, similar_id, similar_id, item_id)")
    return pairs.select(
        symmetric_ids, "n_common", bround("similarity", _DECIMALS)
    ).toDF(*partial_sums.columns)
