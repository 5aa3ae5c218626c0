"""Word shingle sets and the pre- and post-processing shared by all near-duplicate searches.

Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
width yields one shingle of all its words, and a null or blank text yields none. Shingles are
compared by a 64-bit hash, called a token, and whole sets by a 128-bit hash.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from halfstar.llm import ragged
from halfstar.llm.batches import Columns, unique_column_name, with_text_columns
from halfstar.llm.bloom import bloom_might_contain
from halfstar.llm.corpus import row_identity
from halfstar.llm.words import NOT_SPACE, Words, mix64
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.sources.sizes import inherit_size_bound
from halfstar.sources.workspace import materialize

# Maps flattened tokens and set sizes to a sketch (a list of integers) for each set.
Sketcher = Callable[[np.ndarray, np.ndarray], pa.ListArray]

_FINGERPRINT_COLUMNS = ["high", "low", "size"]


@dataclass(frozen=True)
class NearDuplicates:
    """The near-duplicate groups in a table.

    ``members`` has a row for each input row: ``doc_id``, its ``row_identity`` as ``identity``,
    ``n_shingles``, ``representative_id`` (the smallest id with the same set), ``component_id`` (the
    group's smallest id), ``group_size`` and ``is_first`` (true for one identity in each group).
    ``links`` has ``doc_id_a, doc_id_b, similarity`` for verified pairs of representatives, with at
    least enough pairs to connect every group.
    """

    members: DataFrame
    links: DataFrame

    def keep_firsts(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the original ``docs``, keeping each group's smallest-id row unchanged.

        Rows with the same id and text, including blank text, are reduced to a single row.
        """
        key = unique_column_name(docs, "identity")
        by_identity = self.members.groupBy(col("identity").alias(key))
        identity_stats = by_identity.agg(
            bool_or("is_first").alias("is_first"), count("*").alias("n_rows")
        )
        duplicates = materialize(identity_stats.where("n_rows > 1 OR NOT is_first"))
        might_be_duplicate = bloom_might_contain(row_identity(), duplicates, key)
        candidates = (
            docs.where(might_be_duplicate)
            .withColumn(key, row_identity())
            .dropDuplicates([key])
        )
        deduplicated = candidates.join(
            duplicates.where("NOT is_first"), key, "left_anti"
        )
        return docs.where(~might_be_duplicate).union(deduplicated.drop(key))


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle sets of a table. Full token sets are materialized only on demand.

    Attributes:
        texts: ``identity, text`` of every row.
        rows: ``identity, key, sketch`` and the fingerprint of every row.
        sets: ``identity, key, size, n_rows`` and the fingerprint of the first row with each set.
    """

    width: int
    texts: DataFrame
    rows: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, width: int, sketcher: Sketcher) -> Self:
        """Read ``docs (doc_id, text)`` once and store a sketch of each set."""

        def fingerprint_and_sketch(texts: pa.Array) -> Columns:
            tokens, sizes = shingle_tokens(texts, width)
            offsets = ragged.lengths_to_offsets(sizes)
            high, low = (
                ragged.segment_sums(t.view(np.int64), offsets)
                for t in (tokens, mix64(tokens))
            )
            return {
                "size": sizes,
                "high": high,
                "low": low,
                "sketch": sketcher(tokens, sizes),
            }

        texts = docs.select(row_identity().alias("identity"), "text")
        schema = "size BIGINT, high BIGINT, low BIGINT, sketch ARRAY<BIGINT>"
        rows = with_text_columns(texts, fingerprint_and_sketch, schema).drop("text")
        # Give each empty set a unique fingerprint so that it never matches another set.
        low = when(col("size") == 0, col("key")).otherwise(col("low"))
        rows = rows.withColumn("key", monotonically_increasing_id()).withColumn(
            "low", low
        )
        rows = materialize(rows)
        sets = rows.groupBy(*_FINGERPRINT_COLUMNS).agg(
            _first(), count("*").alias("n_rows")
        )
        sets = materialize(
            sets.select(*_FINGERPRINT_COLUMNS, "n_rows", "first.identity", "first.key")
        )
        return cls(width, texts, rows, sets)

    def tokens(self, keys: DataFrame) -> DataFrame:
        """Return ``key, size, tokens`` for the sets in ``keys`` by re-reading the texts."""
        width = self.width

        def compute_shingles(texts: pa.Array) -> Columns:
            tokens, sizes = shingle_tokens(texts, width)
            return {
                "size": sizes,
                "tokens": ragged.to_lists(tokens.view(np.int64), sizes),
            }

        requested = self.sets.join(keys.select("key").distinct(), "key", "left_semi")
        requested = materialize(requested.select("identity", "key"))
        candidates = self.texts.where(
            bloom_might_contain(col("identity"), requested, "identity")
        )
        matched = (
            candidates.dropDuplicates(["identity"])
            .join(requested, "identity")
            .select("key", "text")
        )
        shingled = with_text_columns(
            matched, compute_shingles, "size BIGINT, tokens ARRAY<BIGINT>"
        )
        return materialize(shingled.drop("text"))

    def grouped(self, roots: DataFrame, links: DataFrame) -> NearDuplicates:
        """Map the sets' ``connected_components`` and ``links (a, b)`` back to the input rows."""
        sets = materialize(with_group(self.sets, roots))
        groups = sets.groupBy("group").agg(
            _first(), F.sum("n_rows").alias("group_size")
        )
        groups = groups.where("group_size > 1").withColumn(
            "first", col("first.identity")
        )
        representative = col("identity.doc_id").alias("representative_id")
        set_groups = sets.select(*_FINGERPRINT_COLUMNS, representative, "group")
        set_groups = materialize(
            lookup_join(set_groups, materialize(groups), "group", "inner").drop("group")
        )
        first_identity = coalesce("first", "identity")
        members = lookup_join(
            self.rows.drop("sketch"), set_groups, _FINGERPRINT_COLUMNS
        ).select(
            "identity.doc_id",
            "identity",
            col("size").alias("n_shingles"),
            coalesce("representative_id", "identity.doc_id").alias("representative_id"),
            first_identity["doc_id"].alias("component_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (col("identity") == first_identity).alias("is_first"),
        )
        for side in "ab":
            ids = sets.select("key", "identity.doc_id").toDF(side, f"doc_id_{side}")
            links = links.join(ids, side)
        return NearDuplicates(
            members, links.select("doc_id_a", "doc_id_b", "similarity")
        )


def shingle_tokens(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in one flat array, and the token count per text."""
    words = Words.split(pc.ascii_lower(texts), NOT_SPACE)
    shingle_starts, tokens = words.shingles(width)
    text_indices = words.owners[shingle_starts]
    keep_mask = ~pd.Index(tokens + text_indices.view(np.uint64)).duplicated()
    sizes = np.bincount(text_indices[keep_mask], minlength=len(texts))

    short_indices = np.flatnonzero((sizes == 0) & (words.counts > 0))
    lengths = words.counts[short_indices]
    word_hashes = words.hashes[ragged.ranges(words.offsets[short_indices], lengths)]
    word_hashes = mix64(word_hashes + mix64(ragged.ranges(0, lengths)))
    short_tokens = ragged.segment_sums(
        word_hashes, ragged.lengths_to_offsets(lengths), np.uint64
    )
    tokens = np.insert(
        tokens[keep_mask], ragged.lengths_to_offsets(sizes)[short_indices], short_tokens
    )
    sizes[short_indices] = 1
    return tokens, sizes


def as_ratio(threshold: float) -> tuple[int, int]:
    """Convert a similarity threshold to (numerator, denominator) for exact integer comparison."""
    return Fraction(threshold).limit_denominator(10_000).as_integer_ratio()


def with_group(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``group``: the component root of each row's ``key``, defaulting to the key itself."""
    joined = df.join(roots.withColumnRenamed("node", "key"), "key", "left")
    return joined.withColumn("group", coalesce("root", "key")).drop("root")


def profile_pair_keys(pairs: DataFrame) -> KeyProfile:
    """Profile the hot keys on both sides of ``pairs``. The result is reusable for any subset."""
    return KeyProfile(pairs.select(explode(array("a", "b")).alias("key")), "key")


def join_pair_records(
    pairs: DataFrame, records: DataFrame, profile: KeyProfile, *columns: str
) -> DataFrame:
    """Join ``columns`` from ``records`` to both sides of each pair, as ``a_NAME`` and ``b_NAME``.

    Near-duplicate tokens compress very well, so the decision to broadcast uses the records'
    in-memory size. If they are not broadcast, hot keys are spread across multiple tasks.
    """
    lookup = inherit_size_bound(records, records.select("key", *columns))
    for side in "ab":
        pairs = lookup_join(
            pairs.withColumnRenamed(side, "key"), lookup, "key", profile=profile
        )
        pairs = pairs.withColumnsRenamed(
            {"key": side} | {c: f"{side}_{c}" for c in columns}
        )
    return pairs


def similar_pairs(
    pairs: DataFrame,
    records: DataFrame,
    threshold: float,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return ``a, b, similarity`` for the pairs whose Jaccard similarity meets the threshold.

    Similarity is computed from the ``size`` and ``tokens`` columns of ``records``.
    """
    profile = profile or profile_pair_keys(pairs)
    joined = join_pair_records(
        pairs.select("a", "b"), records, profile, "size", "tokens"
    )
    overlap = size(array_intersect("a_tokens", "b_tokens")).cast("long")
    size_sum, (numerator, denominator) = col("a_size") + col("b_size"), as_ratio(
        threshold
    )
    matches = joined.where(overlap * (numerator + denominator) >= size_sum * numerator)
    return matches.select(
        "a", "b", (overlap / (size_sum - overlap)).alias("similarity")
    )


def _first() -> Column:
    return F.min(struct(isnull("identity.doc_id"), "identity", "key")).alias("first")
