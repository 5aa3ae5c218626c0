"""Audit how many rows each filter removes under every possible filter order.

Whether a document passes a set of filters depends only on which ones it fails, so the corpus is
read once and aggregated to one cell per group and failure bitmask. Iterating over filter subsets in
Gray-code order then toggles one filter at a time and updates only the cells that fail it. This
gives the survivor count of every subset; each step of an order is the difference of two counts.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from halfstar.functions.arrays import matrix_to_lists
from halfstar.llm.batches import unique_column_name, sanitize_utf8
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.sources.workspace import materialize

# Seven filters have 5,040 orders, which is 35,280 rows per group.
MAX_FILTERS = 7

_ALL_ROWS = "rows"


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    group_key: Column,
    tracked: Mapping[str, Column] | None = None,
    orders: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    Args:
        filters: maps each filter's letter to the condition under which a row fails it.
        group_key: grouping expression, output as the string column ``part``. Null becomes the
            empty string.
        tracked: row categories whose removals are also counted, each in a ``NAME_lost`` column.
        orders: strings of filter letters, applied left to right. Defaults to all permutations.

    The counts are ``kept`` (after this step), ``removed`` (by this step), ``redundant`` (failing
    this step's ``filter`` but removed earlier), ``unique_fails`` (failing no other filter) and
    ``shapley`` (the filter's removals summed over all permutations; divide by the number of
    permutations to get its Shapley value).

    Null conditions are treated as false. Duplicate rows are all counted, and empty input gives
    empty output.
    """
    letters, tracked = "".join(filters), dict(tracked or {})
    if not (
        1 <= len(filters) <= MAX_FILTERS and all(len(letter) == 1 for letter in filters)
    ):
        raise ValueError(f"need 1 to {MAX_FILTERS} filters, each named by one letter")
    if _ALL_ROWS in tracked:
        raise ValueError(f"'{_ALL_ROWS}' cannot name a tracked kind of row")
    orders = (
        ["".join(order) for order in permutations(letters)]
        if orders is None
        else orders
    )
    mask_counts = _count_by_failure_mask(
        df, filters, group_key, {_ALL_ROWS: lit(True), **tracked}
    )
    subset_stats = _compute_subset_stats(
        mask_counts, len(letters), [_ALL_ROWS, *tracked]
    )
    steps = subset_stats.select("*", inline(_build_steps_array(letters, orders)))

    def count_removed(
        category: str, before: Column | int, after: Column | int
    ) -> Column:
        return col(category)[before] - col(category)[after]

    bit = col("bit")
    before = col("before")
    full_mask = (1 << len(letters)) - 1
    removed = count_removed(_ALL_ROWS, before, before + bit)
    return steps.select(
        "part",
        "filter_order",
        "step",
        col(_ALL_ROWS)[before + bit].alias("kept"),
        removed.alias("removed"),
        (count_removed(_ALL_ROWS, 0, bit) - removed).alias("redundant"),
        count_removed(_ALL_ROWS, full_mask - bit, full_mask).alias("unique_fails"),
        *[
            count_removed(name, before, before + bit).alias(f"{name}_lost")
            for name in tracked
        ],
        col("shapley")[col("number")].alias("shapley"),
        "filter",
    )


def audit_standard_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``audit_filters`` per source with five common filters on ``docs (doc_id, text, source)``.

    A document fails A with under 200 words, B if under half of its words are distinct, C if over 2%
    of its characters are A to Z, D if it contains any of ``#$%&*|``, and E if a smaller ``doc_id``
    anywhere in the table has the same text. Words are case-sensitive and split on ASCII whitespace.
    Texts are read in full, and null text is treated as empty. A null id is neither smaller nor
    greater than any other, and rows that share the smallest id for their text all pass E.

    ``good_lost`` and ``toxic_lost`` count removed documents with any row in ``labels`` where
    ``quality`` or ``toxic``, respectively, is 1. Extra columns in either table are ignored.
    """
    text, words = col("text"), col("words")
    texts = docs.select(
        "doc_id", "source", coalesce(sanitize_utf8(), lit("")).alias("text")
    )
    tokenized = texts.withColumn(
        "words", regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    n_words, n_distinct = (
        size(arr).cast("long") for arr in (words, array_distinct(words))
    )
    n_uppercase = regexp_count(text, lit("[A-Z]")).cast("long")
    checks = {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * n_uppercase > 2 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }
    digest = unhex(sha2(text, 256)).alias("digest")
    flagged = materialize(
        tokenized.withColumns(checks).select("doc_id", "source", *checks, digest)
    )
    categories = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    doc_labels = labels.groupBy("doc_id").agg(
        *[bool_or(categories[name]).alias(name) for name in categories]
    )
    df = with_duplicate_flag(flagged, "digest", "E")
    df = lookup_join(
        df, materialize(doc_labels), "doc_id", profile=KeyProfile(flagged, "doc_id")
    )
    filters, tracked = (
        {name: col(name) for name in names} for names in ("ABCDE", categories)
    )
    return audit_filters(df, filters, col("source"), tracked)


def with_duplicate_flag(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true if another row with the same ``key`` has a smaller ``doc_id``.

    Only keys with multiple ids are joined back, and large duplicate groups are split to avoid skew.
    """
    min_id = unique_column_name(df, "first_id")
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias(min_id), F.max("doc_id").alias("doc_id")
    )
    duplicate_keys = materialize(
        id_ranges.filter(col(min_id) < col("doc_id")).drop("doc_id")
    )
    is_duplicate = coalesce(col(min_id) < col("doc_id"), lit(False))
    return (
        lookup_join(df, duplicate_keys, key)
        .withColumn(flag_col, is_duplicate)
        .drop(min_id)
    )


def count_subset_survivors(mask_counts: np.ndarray) -> np.ndarray:
    """Count the rows that pass each filter subset, given row counts per failure bitmask.

    Masks and subsets index the last axis. Each mask tracks how many active filters it fails. Its
    rows are subtracted when that count rises to 1, and added back when it falls to 0.
    """
    masks = np.arange(mask_counts.shape[-1])
    n_failed = np.zeros(len(masks), int)
    subset = 0
    survivors = mask_counts.sum(axis=-1)
    subset_counts = np.empty_like(mask_counts)
    subset_counts[..., subset] = survivors
    for step in range(1, len(masks)):
        bit = step & -step
        subset ^= bit
        failing = masks[masks & bit != 0]
        if subset & bit:
            n_failed[failing] += 1
            survivors -= mask_counts[..., failing[n_failed[failing] == 1]].sum(axis=-1)
        else:
            n_failed[failing] -= 1
            survivors += mask_counts[..., failing[n_failed[failing] == 0]].sum(axis=-1)
        subset_counts[..., subset] = survivors
    return subset_counts


def _count_by_failure_mask(
    df: DataFrame,
    filters: Mapping[str, Column],
    group_key: Column,
    categories: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each group's counts into a ``cells`` array with at most one entry per mask."""
    mask = sum(
        when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())
    )
    keys = coalesce(group_key.cast("string"), lit("")).alias("part"), mask.alias("mask")
    counts = array(*map(count_if, categories.values())).alias("counts")
    mask_counts = df.groupBy(*keys).agg(counts)
    return mask_counts.groupBy("part").agg(
        collect_list(struct("mask", "counts")).alias("cells")
    )


def _compute_subset_stats(
    mask_counts: DataFrame, n_filters: int, categories: Sequence[str]
) -> DataFrame:
    """Compute each group's survivor counts by category and subset, and ``shapley`` by filter."""
    weights = _shapley_weights(n_filters)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, counts = batch["cells"].flatten().flatten()
            groups = pc.list_parent_indices(batch["cells"]).to_numpy()
            dense = np.zeros((len(batch), len(categories), 1 << n_filters), np.int64)
            dense[groups, :, masks.to_numpy()] = (
                counts.flatten().to_numpy().reshape(-1, len(categories))
            )
            survivors = count_subset_survivors(dense)
            arrays = {
                name: matrix_to_lists(survivors[:, i])
                for i, name in enumerate(categories)
            }
            shapley = matrix_to_lists(survivors[:, 0] @ weights)
            yield pa.record_batch({"part": batch["part"], **arrays, "shapley": shapley})

    array_fields = ", ".join(
        f"`{name}` ARRAY<BIGINT>" for name in [*categories, "shapley"]
    )
    return mask_counts.mapInArrow(compute_stats, f"part STRING, {array_fields}")


def _shapley_weights(n_filters: int) -> np.ndarray:
    """Build the unnormalised Shapley weight matrix, indexed by subset and filter.

    Each weight is the number of orders that reach the subset just before the filter is applied,
    minus the number that reach it just after.
    """
    weights = np.zeros((1 << n_filters, n_filters), np.int64)
    for subset, filter_idx in np.ndindex(weights.shape):
        n_before = (subset & ~(1 << filter_idx)).bit_count()
        n_orders = factorial(n_before) * factorial(n_filters - 1 - n_before)
        weights[subset, filter_idx] = (
            -n_orders if subset >> filter_idx & 1 else n_orders
        )
    return weights


def _build_steps_array(letters: str, orders: Sequence[str]) -> Column:
    """Build a constant array of steps, with each filter's ``bit`` and the subset ``before`` it."""
    steps = []
    for order in orders:
        if len(set(order) & set(letters)) != len(order):
            raise ValueError(
                f"the order {order} must consist of distinct letters of {letters}"
            )
        before = 0
        for step, letter in enumerate(order, start=1):
            filter_idx = letters.index(letter)
            record = {"filter_order": order, "step": step, "filter": letter}
            steps.append(
                record
                | {"number": filter_idx, "bit": 1 << filter_idx, "before": before}
            )
            before |= 1 << filter_idx
    fields = (
        "filter_order STRING, step INT, filter STRING, number INT, bit INT, before INT"
    )
    return from_json(lit(json.dumps(steps)), f"ARRAY<STRUCT<{fields}>>")
