"""Exact counts of all frequent phrases, computed with a partitioned suffix tree.

The tree has one root per language and one edge per word, and is truncated at ``max_words``. It is
partitioned vertically (Mansour et al. 2011) and never materialized as a whole:

1. Count the suffixes under each first word. Recursively split any prefix whose subtree would exceed
   the memory budget on its next word. The split prefixes form the top of the tree.
2. The remaining prefixes are subtree roots. Pack them into groups that fit the budget.
3. Shuffle each suffix to its root's group. Each group builds its subtrees independently, and a
   phrase's count is the sum of the leaves below its node.

No task exceeds the budget, however frequent a word or passage is. A suffix is truncated before it
includes a prefix known to be infrequent, since no phrase is more frequent than its subphrases.

Hashes and Bloom filters are used only to route and prune suffixes. Phrases are compared as text,
so collisions and false positives do not affect the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, lit, pmod, shiftright

from halfstar.llm import ragged
from halfstar.llm.batches import Columns, map_texts
from halfstar.llm.bloom import BloomFilter
from halfstar.llm.words import GOLDEN_RATIO_64, Words, byte_class, mix64, text_hashes
from halfstar.session import get_shuffle_partitions
from halfstar.sources.sizes import size_of
from halfstar.sources.workspace import materialize, eager_shuffle_cleanup

MEMORY_BUDGET = 128 << 20

# Byte classes for segment delimiters, which phrases never span, and for word characters.
_IS_SEGMENT_DELIMITER = byte_class(rb"[.,;:!?\x0A-\x0D]")
_IS_WORD_BYTE = byte_class(rb"[^.,;:!?\x0A-\x0D\x20\x09]")
# Memory needed to build a subtree, per suffix and per byte of suffix text.
_BYTES_PER_SUFFIX, _BYTES_PER_BYTE = 128, 4
# Approximate limit on the group boundaries a task holds. More groups require additional passes.
_GROUPS_PER_PASS = 1 << 22
_CHUNK_BYTES = 2 << 20
_NODES_SCHEMA = "lang STRING, phrase STRING, n BIGINT"
_PACKED_SCHEMA = (
    "group BIGINT, lang STRING, lines STRING, counts ARRAY<INT>, depths ARRAY<TINYINT>"
)


@dataclass(frozen=True)
class PhraseCounts:
    """``phrases (lang, phrase, n)``, including single words, and word ``totals (lang, n)``."""

    phrases: DataFrame
    totals: DataFrame


@dataclass(frozen=True)
class _Suffixes:
    """The suffixes of a chunk of texts, each with its currently assigned prefix.

    Suffix ``i`` spans ``lengths[i]`` words starting at word ``firsts[i]``. Its prefix has
    ``depths[i]`` words, and ``prefixes[i]`` is the hash of those words and the language.
    """

    words: Words
    languages: pa.DictionaryArray
    firsts: np.ndarray
    lengths: np.ndarray
    depths: np.ndarray
    prefixes: np.ndarray

    def take(self, selection: np.ndarray) -> "_Suffixes":
        arrays = (self.firsts, self.lengths, self.depths, self.prefixes)
        return _Suffixes(
            self.words, self.languages, *(array[selection] for array in arrays)
        )

    @property
    def language(self) -> pa.DictionaryArray:
        return self.languages.take(self.words.owners[self.firsts])

    def under(self, roots: BloomFilter) -> "_Suffixes":
        """Keep suffixes whose root may be frequent, truncated before they complete a rare root."""
        matched = roots.matches(self.prefixes)
        ends = self.firsts + self.depths - 1
        ends[matched] = len(self.words.starts)
        max_lengths = np.minimum.accumulate(ends[::-1])[::-1] - self.firsts
        truncated = replace(self, lengths=np.minimum(self.lengths, max_lengths)).take(
            matched
        )
        return truncated.take(truncated.depths <= truncated.lengths)

    def spelled(self, n_words: np.ndarray) -> pa.Array:
        """Return the first ``n_words`` words of each suffix, joined by spaces."""
        indices = ragged.ranges(self.firsts, n_words)
        is_sparse = len(indices) < len(self.words.starts)
        words = (
            self.words.strings(indices)
            if is_sparse
            else self.words.strings().take(indices)
        )
        return pc.binary_join(ragged.to_lists(words, n_words), " ")


@dataclass(frozen=True)
class _SuffixRoutes:
    """Suffix routing for one pass. Groups are ranges of root hashes with lower bounds ``starts``.

    The high bits of a hash select its bucket (``pile``). Buckets are assigned to passes
    round-robin, and this is pass ``turn`` of ``n_turns``.
    """

    roots: BloomFilter
    starts: np.ndarray
    pile_shift: int
    turn: int
    n_turns: int

    def is_due(self, prefixes: np.ndarray) -> np.ndarray:
        return (prefixes >> self.pile_shift) % self.n_turns == self.turn


@dataclass(frozen=True)
class _TreeTopFilters:
    """Bloom filters sent to tasks: the frequent words, and the prefixes split at each depth.

    A false positive is split like any other prefix, which does not affect the counts.
    """

    max_words: int
    frequent: BloomFilter | None = None
    splits: tuple[BloomFilter, ...] = ()

    def tally(self, batch: pa.RecordBatch) -> Columns:
        """Count suffixes and estimate memory for each prefix one word below the top of the tree."""
        suffixes = self._file(batch)
        suffixes = suffixes.take(suffixes.depths > len(self.splits))
        words, starts = suffixes.words, suffixes.firsts
        n_bytes = words.ends[starts + suffixes.lengths - 1] - words.starts[starts]
        phrases = suffixes.spelled(suffixes.depths)
        codes, unique_indices = _factorize_texts(suffixes.language, phrases)
        memory = np.bincount(codes, _BYTES_PER_SUFFIX + _BYTES_PER_BYTE * n_bytes)
        return {
            "lang": suffixes.take(unique_indices).language,
            "phrase": phrases.take(unique_indices),
            "n": np.bincount(codes),
            "memory": memory.astype(np.int64),
        }

    def pack(self, routes: _SuffixRoutes, batch: pa.RecordBatch) -> Columns:
        """Pack distinct suffixes as lines, with their counts and depths, per group and language."""
        suffixes = self._file(batch).under(routes.roots)
        suffixes = suffixes.take(routes.is_due(suffixes.prefixes))
        texts = suffixes.spelled(suffixes.lengths)
        codes, unique_indices = _factorize_texts(suffixes.language, texts)
        suffixes = suffixes.take(unique_indices)
        languages = suffixes.language.indices.to_numpy()
        order = np.lexsort((suffixes.prefixes, languages))
        groups = np.searchsorted(routes.starts, suffixes.prefixes[order], "right")
        run_starts = np.flatnonzero(
            np.diff(groups, prepend=-1) | np.diff(languages[order], prepend=-1)
        )
        sizes = np.diff(run_starts, append=len(order))
        return {
            "group": groups[run_starts],
            "lang": suffixes.take(order[run_starts]).language,
            "lines": pc.binary_join(
                ragged.to_lists(texts.take(unique_indices[order]), sizes), "\n"
            ),
            "counts": ragged.to_lists(np.bincount(codes)[order], sizes),
            "depths": ragged.to_lists(suffixes.depths[order], sizes),
        }

    def _file(self, batch: pa.RecordBatch) -> _Suffixes:
        """Assign each suffix to its shortest unsplit prefix, dropping suffixes that have none."""
        words = Words.split(pc.ascii_lower(batch["text"]), _IS_WORD_BYTE)
        n_words = len(words.starts)
        prefixes = _extend_prefix_hashes(
            text_hashes(batch["lang"])[words.owners], words.hashes
        )
        starts = (
            np.arange(n_words)
            if self.frequent is None
            else self.frequent.matches(prefixes)
        )
        is_boundary = np.ones(n_words + 1, bool)
        is_boundary[starts] = False
        is_boundary[
            np.searchsorted(
                words.starts, np.flatnonzero(_IS_SEGMENT_DELIMITER(words.data))
            )
        ] = True
        stops = np.flatnonzero(is_boundary)[np.cumsum(is_boundary)[starts]]
        lengths = np.minimum(stops - starts, self.max_words)
        prefixes = prefixes[starts]

        depths = np.ones(len(starts), np.int64)
        active = np.arange(len(starts))
        for depth, split_filter in enumerate(self.splits, start=1):
            active = active[split_filter.matches(prefixes[active])]
            depths[active] += 1
            active = active[lengths[active] > depth]
            prefixes[active] = _extend_prefix_hashes(
                prefixes[active], words.hashes[starts[active] + depth]
            )
        languages = pc.dictionary_encode(batch["lang"])
        suffixes = _Suffixes(words, languages, starts, lengths, depths, prefixes)
        return suffixes.take(depths <= lengths)


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, memory_budget: int = MEMORY_BUDGET
) -> PhraseCounts:
    """Count the phrases in ``text`` that occur at least ``min_count`` times per ``lang``.

    ASCII letters are lower-cased. Texts are split into segments at line breaks and ``.,;:!?``, and
    segments into words at spaces and tabs. All occurrences within a segment count, including
    overlapping ones. ``lang`` must not be null. ``memory_budget`` limits the bytes used by one
    group of subtrees and does not affect the result. ``docs`` is scanned once more for each depth
    at which a prefix is split.
    """
    if min(max_words, min_count, memory_budget) < 1:
        raise ValueError("max_words, min_count and memory_budget must be positive")
    texts = docs.select("lang", "text")
    top = _TreeTopFilters(max_words)
    is_frequent = col("n") >= min_count
    phrase_dfs = []
    root_dfs = []

    def build_subtrees(group: pa.Table) -> pa.Table:
        return _build_subtree_nodes(group, min_count)

    with eager_shuffle_cleanup(docs.sparkSession):
        prefixes = _count_prefixes(texts, top)
        totals = materialize(prefixes.groupBy("lang").agg(F.sum("n").alias("n")))
        top = replace(
            top, frequent=BloomFilter.of(prefixes.where(is_frequent), "prefix")
        )
        while len(top.splits) < max_words:
            prefixes = _count_prefixes(texts, top) if top.splits else prefixes
            oversized = prefixes.where(
                is_frequent & (2 * col("memory") > memory_budget)
            )
            if oversized.isEmpty():
                root_dfs.append(prefixes)
                break
            top = replace(
                top, splits=(*top.splits, BloomFilter.of(oversized, "prefix"))
            )
            is_split = top.splits[-1].may_contain(col("prefix"))
            phrase_dfs.append(
                prefixes.where(is_frequent & is_split).select("lang", "phrase", "n")
            )
            root_dfs.append(prefixes.where(~is_split))

        for routes in _plan_routes(
            reduce(DataFrame.union, root_dfs), is_frequent, memory_budget
        ):
            groups = map_texts(
                texts, partial(top.pack, routes), _PACKED_SCHEMA, _CHUNK_BYTES
            )
            phrase_dfs.append(
                materialize(
                    groups.groupBy("group").applyInArrow(build_subtrees, _NODES_SCHEMA)
                )
            )
        return PhraseCounts(materialize(reduce(DataFrame.union, phrase_dfs)), totals)


def _count_prefixes(texts: DataFrame, top: _TreeTopFilters) -> DataFrame:
    """Return ``lang, phrase, n, memory`` and the ``prefix`` hash of prefixes just below ``top``."""

    @arrow_udf("long")
    def hash_prefixes(languages: pa.Array, phrases: pa.Array) -> pa.Array:
        word_hashes = Words.split(phrases, _IS_WORD_BYTE).hashes.reshape(-1, depth)
        return pa.array(
            reduce(_extend_prefix_hashes, word_hashes.T, text_hashes(languages))
        )

    depth = len(top.splits) + 1
    partial_counts = map_texts(
        texts, top.tally, f"{_NODES_SCHEMA}, memory BIGINT", _CHUNK_BYTES
    )
    sums = [F.sum(name).alias(name) for name in ("n", "memory")]
    prefixes = partial_counts.groupBy("lang", "phrase").agg(*sums)
    return materialize(prefixes.withColumn("prefix", hash_prefixes("lang", "phrase")))


def _plan_routes(
    roots: DataFrame, is_frequent: Column, memory_budget: int
) -> Iterator[_SuffixRoutes]:
    """Yield the routes for each pass. Bloom filter false positives count towards the budget."""
    frequent_filter = BloomFilter.of(roots.where(is_frequent), "prefix")
    pile_shift = 63 - get_shuffle_partitions(roots.sparkSession).bit_length()
    routed_roots = roots.where(frequent_filter.may_contain(col("prefix")))
    groups = materialize(_group_starts(routed_roots, pile_shift, memory_budget))
    n_passes = 1 + size_of(groups).n_rows // _GROUPS_PER_PASS
    for pass_index in range(n_passes):
        starts = (
            groups.where(pmod("pile", lit(n_passes)) == pass_index)
            .select("start")
            .toArrow()
        )
        yield _SuffixRoutes(
            frequent_filter,
            np.sort(starts["start"].to_numpy()),
            pile_shift,
            pass_index,
            n_passes,
        )


def _group_starts(roots: DataFrame, pile_shift: int, memory_budget: int) -> DataFrame:
    """Return ``pile, start`` for each group, packing each bucket independently in hash order.

    A root uses at most half the budget, and a group is closed once it is half full.
    """
    bucketed = roots.select(
        "prefix", "memory", shiftright("prefix", pile_shift).alias("pile")
    )
    preceding_memory = F.sum("memory").over(
        Window.partitionBy("pile").orderBy("prefix")
    ) - col("memory")
    numbered = bucketed.withColumn(
        "number", floor(2 * preceding_memory / memory_budget)
    )
    return (
        numbered.groupBy("pile", "number")
        .agg(F.min("prefix").alias("start"))
        .drop("number")
    )


def _build_subtree_nodes(group: pa.Table, min_count: int) -> pa.Table:
    """Build a group's subtrees level by level and return the nodes that reach ``min_count``."""
    group = group.combine_chunks()
    languages = pc.dictionary_encode(group["lang"].chunk(0))
    counts, n_lines = ragged.from_lists(group["counts"])
    paths = pc.split_pattern(
        pc.split_pattern(group["lines"].chunk(0), "\n").flatten(), " "
    )
    words = pc.dictionary_encode(paths.flatten())
    codes = words.indices.to_numpy()
    offsets = paths.offsets.to_numpy()
    lengths = np.diff(offsets)
    rows = ragged.parent_indices(n_lines)

    # For each node in a level, store its parent, a representative suffix and its leaf count.
    levels, active = [], np.arange(len(lengths))
    nodes = languages.indices.to_numpy().astype(np.int64)[rows]
    while len(active):
        edges = nodes * len(words.dictionary) + codes[offsets[active] + len(levels)]
        nodes, edges = pd.factorize(edges)
        suffix_ids = np.empty(len(edges), np.int64)
        suffix_ids[nodes] = active
        is_leaf = lengths[active] == len(levels) + 1
        leaf_counts = np.bincount(
            nodes[is_leaf], counts[active[is_leaf]], len(edges)
        ).astype(np.int64)
        levels.append((edges // len(words.dictionary), suffix_ids, leaf_counts))
        nodes, active = nodes[~is_leaf], active[~is_leaf]

    results, (root_depths, _) = [], ragged.from_lists(group["depths"])
    for depth in range(len(levels), 0, -1):
        parents, suffix_ids, totals = levels[depth - 1]
        if depth > 1:
            np.add.at(levels[depth - 2][2], parents, totals)
        # Skip nodes above the subtree root: the top of the tree also has leaves in other groups.
        keep = (totals >= min_count) & (root_depths[suffix_ids] <= depth)
        results.append([suffix_ids[keep], np.full(keep.sum(), depth), totals[keep]])
    suffix_ids, depths, totals = np.hstack(results)
    phrase_words = words.dictionary.take(
        codes[ragged.ranges(offsets[suffix_ids], depths)]
    )
    phrases = pc.binary_join(ragged.to_lists(phrase_words, depths), " ")
    return pa.table(
        {"lang": group["lang"].take(rows[suffix_ids]), "phrase": phrases, "n": totals}
    )


def _extend_prefix_hashes(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each prefix extended by one word."""
    return mix64(prefixes.view(np.uint64) * GOLDEN_RATIO_64 + words).view(np.int64)


def _factorize_texts(
    languages: pa.DictionaryArray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize (language, text) pairs, returning the codes and one row index per distinct pair."""
    lang_codes, text_codes = (
        array.indices.to_numpy() for array in (languages, pc.dictionary_encode(texts))
    )
    codes, pairs = pd.factorize(lang_codes.astype(np.int64) * len(texts) + text_codes)
    unique_indices = np.empty(len(pairs), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices
