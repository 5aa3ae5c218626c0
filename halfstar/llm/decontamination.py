"""Detect benchmark passages in documents with a prefix-filtered set similarity join.

Items are split into sliding windows. Each window is a set of short shingles, ordered by ascending
corpus frequency. A passage can match a window only if it contains a shingle from the window's
prefix in that order (Chaudhuri et al. 2006), so only those document shingles are shuffled, each
with a few words of context. After the join, length and position filters prune windows that cannot
fit, and the window-sized passage is verified word by word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    zip_with,
)

from halfstar.llm import ragged
from halfstar.llm.batches import (
    Columns,
    map_texts,
    unique_column_name,
    with_text_columns,
)
from halfstar.llm.bloom import BloomFilter, bloom_might_contain
from halfstar.llm.corpus import row_identity
from halfstar.llm.spans import merge_overlaps
from halfstar.llm.words import NOT_ASCII_PUNCTUATION, Words, window_hashes
from halfstar.sources.workspace import materialize

_PROBE_FIELDS = {
    "token": "BIGINT",
    "position": "INT",
    "n_before": "INT",
    "context": "STRING",
}


@dataclass(frozen=True)
class Decontaminator:
    """Matches every window of ``window_words`` words in an item; a shorter item is one window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Null
    text has no words, and an item without words matches nothing. A passage may differ from a window
    in up to ``max_changed_words`` positions, capped so that at least one shingle is always intact.
    """

    window_words: int = 10
    shingle_words: int = 3
    max_changed_words: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and self.max_changed_words >= 0
        ):
            raise ValueError("a shingle needs a word, and must fit into a window")

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Find passages of ``benchmark (item_id, text)`` in ``docs (doc_id, text)``.

        Returns, per row: ``doc_id``, its ``row_identity`` as ``identity``, ``n_words``,
        ``hit_spans`` (zero-based word positions, end exclusive), ``n_hit`` (their total word count)
        and the sorted ``item_ids``. Items with a null id contribute spans but are not listed, and
        duplicate item ids are listed once. An empty benchmark matches nothing. Duplicate rows are
        preserved, and extra columns are ignored.
        """
        windows = materialize(self._windows(benchmark))
        shingles = materialize(
            windows.dropDuplicates(["window"]).select(
                "window", "length", posexplode("tokens").alias("offset", "token")
            )
        )
        width = least("length", lit(self.shingle_words))
        widths = {self.shingle_words, *shingles.agg(collect_set(width)).first()[0]}
        prefixes = materialize(
            self._prefixes(shingles, self._frequencies(docs, shingles, widths))
        )
        probed = materialize(self._probe(docs, prefixes, widths))

        # Avoid a broadcast: window text can be far larger in memory than on disk.
        hits = self._occurrences(probed, prefixes).join(windows.hint("merge"), "window")
        doc_hits = hits.groupBy("identity").agg(
            sort_array(collect_set(struct("start", "end"))).alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        doc_hits = materialize(
            doc_hits.withColumn("hit_spans", merge_overlaps(col("hit_spans")))
        )
        spans = coalesce("hit_spans", array())
        n_hit = aggregate(
            spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return probed.join(doc_hits, "identity", "left").select(
            "identity.doc_id",
            "identity",
            "n_words",
            spans.alias("hit_spans"),
            n_hit.cast("long").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark window, with their columns unchanged."""
        key = unique_column_name(docs, "identity")
        hits = (
            self.find(docs, benchmark)
            .filter("n_hit > 0")
            .select(col("identity").alias(key))
        )
        hits = materialize(hits.distinct())
        might_match = bloom_might_contain(row_identity(), hits, key)
        clean = (
            docs.filter(might_match)
            .withColumn(key, row_identity())
            .join(hits, key, "left_anti")
        )
        return docs.filter(~might_match).union(clean.drop(key))

    def _windows(self, benchmark: DataFrame) -> DataFrame:
        window_words = self.window_words
        shingle_words = self.shingle_words

        def build_windows(batch: pa.RecordBatch) -> Columns:
            words = _words(batch["text"])
            lengths = np.minimum(words.counts, window_words)
            n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
            item_indices = ragged.parent_indices(n_windows)
            starts = ragged.ranges(words.offsets[:-1], n_windows)
            lengths = lengths[item_indices]
            widths = np.minimum(lengths, shingle_words)
            n_tokens = lengths - widths + 1
            hashes = np.array(
                [window_hashes(words.hashes, w + 1) for w in range(shingle_words)]
            )
            tokens = hashes[
                np.repeat(widths - 1, n_tokens), ragged.ranges(starts, n_tokens)
            ]
            return {
                "item_id": batch["item_id"].take(item_indices),
                "window": _build_phrases(words, starts, lengths),
                "length": lengths,
                "tokens": ragged.to_lists(tokens.view(np.int64), n_tokens),
            }

        items = benchmark.select("item_id", "text")
        schema = f"item_id {items.dtypes[0][1]}, window STRING, length INT, tokens ARRAY<BIGINT>"
        return map_texts(items, build_windows, schema)

    def _frequencies(
        self, docs: DataFrame, shingles: DataFrame, widths: set[int]
    ) -> DataFrame:
        """Count occurrences of the benchmark's shingles across all documents."""
        bloom_filter = BloomFilter.of(shingles, "token")

        def count_shingles(batch: pa.RecordBatch) -> Columns:
            tokens, _, _ = _find_matching_shingles(
                _words(batch["text"]), widths, bloom_filter
            )
            tokens, counts = np.unique(tokens, return_counts=True)
            return {"token": tokens, "n": counts}

        batch_counts = map_texts(
            docs.select("text"), count_shingles, "token BIGINT, n BIGINT"
        )
        return materialize(batch_counts.groupBy("token").agg(F.sum("n").alias("n")))

    def _prefixes(self, shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
        """Select each window's rarest shingles: one more than the allowed changes can affect."""
        ranked = sort_array(collect_list(struct("n", "token", "offset"))).alias(
            "ranked"
        )
        max_tolerance = floor((size("ranked") - 1) / self.shingle_words)
        tolerance = least(max_tolerance, lit(self.max_changed_words)).cast("int")
        prefix = F.slice("ranked", 1, tolerance * self.shingle_words + 1)
        return (
            shingles.join(frequencies, "token", "left")
            .groupBy("window", "length")
            .agg(ranked)
            .select("window", "length", tolerance.alias("tolerance"), inline(prefix))
        )

    def _probe(
        self, docs: DataFrame, prefixes: DataFrame, widths: set[int]
    ) -> DataFrame:
        """Return each document's word count and candidate prefix shingles with their context."""
        bloom_filter = BloomFilter.of(prefixes, "token")
        window_words = self.window_words
        shingle_words = self.shingle_words

        def build_probes(texts: pa.Array) -> Columns:
            words = _words(texts)
            tokens, positions, sizes = _find_matching_shingles(
                words, widths, bloom_filter
            )
            doc_indices = words.owners[positions]
            # A shorter shingle spans an entire item, so it needs no context.
            margins = np.where(sizes == shingle_words, window_words - sizes, 0)
            starts = np.maximum(positions - margins, words.offsets[doc_indices])
            stops = np.minimum(
                positions + sizes + margins, words.offsets[doc_indices + 1]
            )
            context = _build_phrases(words, starts, stops - starts)
            fields = [
                tokens,
                positions - words.offsets[doc_indices],
                positions - starts,
                context,
            ]
            probes = pa.StructArray.from_arrays(fields, list(_PROBE_FIELDS))
            n_probes = np.bincount(doc_indices, minlength=len(texts))
            return {
                "n_words": words.counts,
                "probes": ragged.to_lists(probes, n_probes),
            }

        fields = ", ".join(f"{name}: {dtype}" for name, dtype in _PROBE_FIELDS.items())
        texts = docs.select(row_identity().alias("identity"), "text")
        schema = f"n_words BIGINT, probes ARRAY<STRUCT<{fields}>>"
        return with_text_columns(texts, build_probes, schema).drop("text")

    def _occurrences(self, probed: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Return ``identity, window, start, end`` for every verified passage."""
        probes = probed.select("identity", "n_words", inline("probes"))
        start = col("position") - col("offset")
        end = start + col("length")
        in_bounds = (
            (col("length") <= col("n_words")) & (start >= 0) & (end <= col("n_words"))
        )
        slice_start = greatest(col("n_before") - col("offset") + 1, lit(1))
        passage = F.slice(split("context", " "), slice_start, col("length"))
        word_matches = zip_with(
            passage, split("window", " "), lambda a, b: a.eqNullSafe(b)
        )
        return (
            probes.join(prefixes.hint("merge"), "token")
            .filter(
                in_bounds & (size(array_remove(word_matches, True)) <= col("tolerance"))
            )
            .select("identity", "window", start.alias("start"), end.alias("end"))
        )


def _words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), NOT_ASCII_PUNCTUATION)


def _build_phrases(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    word_lists = ragged.to_lists(words.strings(ragged.ranges(starts, lengths)), lengths)
    return pc.binary_join(word_lists, " ")


def _find_matching_shingles(
    words: Words, widths: set[int], bloom_filter: BloomFilter
) -> np.ndarray:
    """Return the hash, start and width of each shingle passing the Bloom filter, in text order."""
    parts = []
    for width in widths:
        starts, hashes = words.shingles(width)
        tokens = hashes.view(np.int64)
        matches = bloom_filter.matches(tokens)
        parts.append([tokens[matches], starts[matches], np.full(len(matches), width)])
    shingles = np.hstack(parts)
    return shingles.take(np.argsort(shingles[1], kind="stable"), axis=1)
