"""Find long substrings shared by distinct pages of a host, using suffix arrays.

The words of a host's distinct blocks are concatenated and indexed in a suffix array, where each
run of equal suffixes represents one substring. A host too large for one task is partitioned into
groups, each with its own suffix array. Runs are merged across groups by a 64-bit fingerprint, so a
substring is found even if no two of its pages are in the same group.
"""

from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    octet_length,
    pmod,
    row_number,
)

from halfstar.llm import ragged
from halfstar.llm.batches import Columns, map_texts
from halfstar.llm.bloom import BloomFilter
from halfstar.llm.suffix_array import SuffixArray
from halfstar.llm.words import (
    NOT_SPACE,
    Words,
    from_utf8,
    mix64,
    window_hashes,
    window_starts,
)
from halfstar.operators.joins import lookup_join
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import materialize

# Per-block overhead excluding text, so that tiny blocks still count toward the group size.
_ROW_BYTES = 50
_GROUP_KEYS = ["host", "part"]
# Approximate maximum number of windows a task counts at once, at four bytes each.
_WINDOWS_PER_BUCKET = 1 << 22
# Buckets are counted in multiple passes so that only a subset is on disk at a time.
_N_PASSES = 2


def find_repeat_candidates(
    blocks: DataFrame, n_words: int, min_words: int, min_pages: int
) -> DataFrame:
    """Return candidate passages of ``blocks``. Every occurrence of a repeat lies within one.

    Sliding windows of ``min_words`` words are counted per ``host``. A passage is a maximal span
    covered by windows that occur at least ``min_pages`` times. Multiple occurrences on one page
    and hash collisions can only cause false positives. Each passage keeps its block's columns,
    with its own ``text`` and the index of its first word as ``start``. ``n_words`` is the
    approximate total word count and is used only to size tasks.
    """
    n_tasks = _N_PASSES * get_shuffle_partitions(blocks.sparkSession)
    n_buckets = max(n_tasks, -(-n_words // _WINDOWS_PER_BUCKET))

    def bucket_windows(pass_index: int, batch: pa.RecordBatch) -> Columns:
        keys = _SlidingWindows(batch, min_words, n_buckets).keys
        keys = np.sort(keys[(keys >> 32) % _N_PASSES == pass_index])
        keep_mask = np.ones(len(keys), bool)
        keep_mask[min_pages:] = keys[min_pages:] != keys[:-min_pages]
        keys = keys[keep_mask]
        buckets, lengths = np.unique(keys >> 32, return_counts=True)
        return {
            "bucket": buckets,
            "windows": ragged.to_lists(keys.astype(np.int32), lengths),
        }

    def find_frequent_windows(bucket_key: tuple, table: pa.Table) -> pa.Table:
        windows, counts = np.unique(
            ragged.from_lists(table["windows"])[0], return_counts=True
        )
        frequent = windows[counts >= min_pages].view(np.uint32).astype(np.int64)
        return pa.table(
            {"hash": mix64(bucket_key[0].as_py() << 32 | frequent).view(np.int64)}
        )

    def run_counting_pass(pass_index: int) -> DataFrame:
        schema = "bucket BIGINT, windows ARRAY<INT>"
        bucketed = map_texts(
            blocks.select("host", "text"), partial(bucket_windows, pass_index), schema
        )
        return materialize(
            bucketed.groupBy("bucket").applyInArrow(
                find_frequent_windows, "hash BIGINT"
            )
        )

    bloom = BloomFilter.of(
        reduce(DataFrame.union, map(run_counting_pass, range(_N_PASSES))), "hash"
    )

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        windows = _SlidingWindows(batch, min_words, n_buckets)
        block_indices, starts, texts = windows.passages(
            bloom.matches(mix64(windows.keys).view(np.int64))
        )
        block_columns = {
            name: batch[name].take(block_indices)
            for name in batch.column_names
            if name != "text"
        }
        return block_columns | {"text": texts, "start": starts}

    return map_texts(
        blocks, extract_passages, f"{blocks.schema.toNullable().toDDL()}, start INT"
    )


def count_covered_words(
    blocks: DataFrame, min_words: int, min_pages: int, group_bytes: int
) -> DataFrame:
    """Count the words of each distinct block that lie in a repeat, as ``block, n_covered``.

    ``blocks`` has ``text`` and the numeric ids ``host``, ``page`` and ``block``, where ``block``
    identifies a (host, text) pair. A repeat is ``min_words`` words, or an entire shorter block,
    that appears on at least ``min_pages`` pages of one host. ``group_bytes`` is the approximate
    limit on the text a task holds at once; it does not affect the result.
    """

    def list_runs(key: tuple, table: pa.Table) -> pa.Table:
        runs, pages = _GroupSuffixArray(table, min_words).sightings(min_pages)
        key_columns = [pa.repeat(value, len(runs)) for value in key]
        return pa.table([*key_columns, runs, pages], [*_GROUP_KEYS, "run", "page"])

    def compute_coverage(table: pa.Table, merged_runs: pa.Table) -> pa.Table:
        n_covered = _GroupSuffixArray(table, min_words).n_covered(
            min_pages, merged_runs["run"].to_numpy()
        )
        return pa.table({"block": table["block"], "n_covered": n_covered})

    partitioned = _assign_partitions(
        _deduplicate_blocks(blocks, min_pages), group_bytes
    )
    schema = "host BIGINT, part BIGINT, run BIGINT, page BIGINT"
    occurrences = materialize(
        partitioned.where("n_groups > 1")
        .groupBy(_GROUP_KEYS)
        .applyInArrow(list_runs, schema)
    )
    page_counts = occurrences.groupBy("host", "run").agg(
        count_distinct("page").alias("n_pages")
    )
    frequent_runs = page_counts.where(col("n_pages") >= min_pages).hint("merge")
    merged_runs = materialize(
        occurrences.drop("page").join(frequent_runs, ["host", "run"], "left_semi")
    )
    groups = partitioned.groupBy(_GROUP_KEYS).cogroup(merged_runs.groupBy(_GROUP_KEYS))
    return groups.applyInArrow(compute_coverage, "block BIGINT, n_covered BIGINT")


def _deduplicate_blocks(blocks: DataFrame, min_pages: int) -> DataFrame:
    """Return one row per block, with up to ``min_pages`` of its distinct ``pages``."""
    # Spark also applies the rank limit before the shuffle, which reduces skew from hot blocks.
    rank = row_number().over(Window.partitionBy("block").orderBy("page"))
    ranked = blocks.select("block", "page").distinct().withColumn("rank", rank)
    grouped_pages = ranked.where(col("rank") <= min_pages).groupBy("block")
    pages = grouped_pages.agg(collect_list("page").alias("pages")).hint("merge")
    return materialize(
        blocks.select("host", "block", "text").distinct().join(pages, "block")
    )


def _assign_partitions(blocks: DataFrame, group_bytes: int) -> DataFrame:
    """Add the host's ``n_groups`` (null if one is enough) and the block's group index ``part``."""
    n_groups = ceil(F.sum(octet_length("text") + _ROW_BYTES) / group_bytes).alias(
        "n_groups"
    )
    large_hosts = materialize(
        blocks.groupBy("host").agg(n_groups).where("n_groups > 1")
    )
    partition_id = pmod("block", coalesce("n_groups", lit(1)))
    return lookup_join(blocks, large_hosts, "host").withColumn("part", partition_id)


class _SlidingWindows:
    """Sliding word windows over a batch of blocks. A block shorter than ``width`` is one window.

    Each entry of ``keys`` is a bucket id followed by 32 more bits of the hash of host and words.
    """

    def __init__(self, blocks: pa.RecordBatch, width: int, n_buckets: int):
        words = Words.split(blocks["text"], NOT_SPACE)
        lengths = np.maximum(words.counts, width)
        self._words = words
        self._width = width
        self._offsets = ragged.lengths_to_offsets(lengths)
        self._starts = window_starts(self._offsets, width)
        self._owners = ragged.parent_indices(lengths - width + 1)
        padded = np.zeros(self._offsets[-1], np.uint64)
        padded[ragged.ranges(self._offsets[:-1], words.counts)] = words.hashes
        hashes = window_hashes(padded, width)[self._starts].view(np.int64)
        self.keys = (hashes ^ blocks["host"].to_numpy()[self._owners]) % (
            n_buckets << 32
        )

    def passages(
        self, window_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Merge the given windows into spans and return their block indices, starts and texts."""
        words = self._words
        window_indices = window_indices[words.counts[self._owners[window_indices]] > 0]
        block_indices = self._owners[window_indices]
        starts = self._starts[window_indices] - self._offsets[block_indices]
        is_span_start = (np.diff(block_indices, prepend=-1) > 0) | (
            np.diff(starts, prepend=0) > self._width
        )
        block_indices = block_indices[is_span_start]
        first_words = starts[is_span_start]
        last_words = (
            np.minimum(
                starts[np.roll(is_span_start, -1)] + self._width,
                words.counts[block_indices],
            )
            - 1
        )
        byte_starts = words.starts[words.offsets[block_indices] + first_words]
        byte_lengths = (
            words.ends[words.offsets[block_indices] + last_words] - byte_starts
        )
        data = words.data[ragged.ranges(byte_starts, byte_lengths)]
        return (
            block_indices,
            first_words,
            from_utf8(data, ragged.lengths_to_offsets(byte_lengths)),
        )


class _GroupSuffixArray:
    """Suffix array over a group of blocks, with the pages on which each run occurs."""

    def __init__(self, blocks: pa.Table, min_words: int):
        words = Words.split(blocks["text"].combine_chunks(), NOT_SPACE)
        # Pad short blocks with separators so that they can only match in full.
        lengths = np.maximum(words.counts, min_words)
        self._min_words = min_words
        self._offsets = ragged.lengths_to_offsets(lengths)
        codes, vocabulary = pd.factorize(words.hashes)
        self._stream = np.zeros(self._offsets[-1], np.int32)
        self._stream[ragged.ranges(self._offsets[:-1], words.counts)] = codes + 1
        suffix_array = SuffixArray.build(self._stream, min_words)

        within_block = np.zeros(len(self._stream), bool)
        within_block[window_starts(self._offsets, min_words)] = True
        is_valid = within_block[suffix_array.order]
        self._starts = suffix_array.order[is_valid]
        self._runs = pd.factorize(suffix_array.classes[is_valid])[0]
        hashes = window_hashes(np.insert(vocabulary, 0, 0)[self._stream], min_words)
        is_run_start = np.diff(self._runs, prepend=-1) > 0
        self._fingerprints = hashes[self._starts[is_run_start]].view(np.int64)

        pages, n_pages = ragged.from_lists(blocks["pages"])
        codes, pages = pd.factorize(pages)
        block_indices = ragged.parent_indices(lengths)[self._starts]
        codes = codes[
            ragged.ranges(
                ragged.lengths_to_offsets(n_pages)[block_indices],
                n_pages[block_indices],
            )
        ]
        pairs = pd.unique(
            np.repeat(self._runs, n_pages[block_indices]) * len(pages) + codes
        )
        self._seen_runs = pairs // len(pages)
        self._seen_pages = pages[pairs % len(pages)]

    def sightings(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of run fingerprints and pages, up to ``limit`` pages per run."""
        keep_mask = np.ones(len(self._seen_runs), bool)
        keep_mask[limit:] = self._seen_runs[limit:] != self._seen_runs[:-limit]
        return (
            self._fingerprints[self._seen_runs[keep_mask]],
            self._seen_pages[keep_mask],
        )

    def n_covered(self, min_pages: int, merged_runs: np.ndarray) -> np.ndarray:
        """Count each block's words in runs that reach ``min_pages`` locally or are in ``merged_runs``."""
        is_repeat = (np.bincount(self._seen_runs) >= min_pages) | np.isin(
            self._fingerprints, merged_runs
        )
        starts = self._starts[is_repeat[self._runs]]
        covered = ragged.covered(starts, self._min_words, len(self._stream))
        return ragged.segment_sums(covered & (self._stream > 0), self._offsets)
