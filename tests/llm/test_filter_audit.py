import random
from itertools import permutations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from halfstar.llm.filter_audit import (
    audit_filters,
    audit_standard_filters,
    count_subset_survivors,
)
from halfstar.llm.filter_audit_sql import FILTER_INTERACTIONS
from halfstar.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, random_sentence, with_clashing_columns
from tests.support import assert_rows_equal

DOCS = "doc_id BIGINT, text STRING, source STRING"
LABELS = "doc_id BIGINT, quality INT, toxic INT"


def numbered(n_words: int, n_distinct: int) -> str:
    return " ".join(f"w{i % n_distinct}" for i in range(n_words))


# Texts on either side of each filter's threshold, plus a very long one that fails only on its last character.
BOUNDARY_TEXTS = [
    *(numbered(*counts) for counts in [(199, 199), (200, 200), (200, 100), (201, 100)]),
    "a A " * 2,
    "AB" + "😀" * 98,
    "AB" + "É" * 97,
    *(f"{numbered(250, 250)} {symbol}" for symbol in "#$%&*|<"),
    numbered(100_000, 100_000) + "#",
]


def make_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    texts = 2 * (EDGE_CASE_TEXTS + BOUNDARY_TEXTS) + [
        random_sentence(n % 20, 40 * (n % 20)) for n in range(50)
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    docs = [
        (*row, rng.choice([None, "", "a", "b"])) for row in zip(ids, texts, strict=True)
    ]
    return docs, [
        (doc_id, *rng.choices([0, 1, None], k=2)) for doc_id in [*ids[::2], 9999]
    ]


@pytest.mark.parametrize("n_filters", [1, 3, 5])
def test_counts_rows_passing_each_filter_subset(n_filters):
    mask_counts = np.random.default_rng(0).integers(0, 2**40, (4, 2, 1 << n_filters))
    masks = np.arange(1 << n_filters)
    np.testing.assert_array_equal(
        count_subset_survivors(mask_counts), mask_counts @ (masks[:, None] & masks == 0)
    )


def test_audit_matches_brute_force_for_every_filter_order(spark, no_broadcast):
    docs, labels = make_corpus()
    docs += [
        docs[9],
        (None, docs[9][1], "a"),
        (-99, "first", "a"),
        (-99, "first", "only"),
    ]
    labels += [labels[0], (docs[9][0], 1, 0), (docs[9][0], 0, 1), (None, 1, 1)]
    tables = create_local_dataframe(spark, docs, DOCS), create_local_dataframe(
        spark, labels, LABELS
    )
    clashing_columns = dict.fromkeys(
        ("part", "words", "digest", "A", "E", "good"), lit("x")
    )
    tables = [
        with_clashing_columns(table).withColumns(clashing_columns) for table in tables
    ]
    assert_rows_equal(
        audit_standard_filters(*tables), brute_force.filter_audit(docs, labels)
    )


def test_sql_matches_brute_force():
    docs, labels = make_corpus()
    connection = duckdb.connect()
    for name, schema, rows in (("documents", DOCS, docs), ("labels", LABELS, labels)):
        connection.execute(f"CREATE TABLE {name} ({schema})")
        connection.executemany(f"INSERT INTO {name} VALUES (?, ?, ?)", rows)
    actual = connection.sql(FILTER_INTERACTIONS).fetchall()
    assert_rows_equal(actual, brute_force.filter_audit(docs, labels))


def test_custom_filters_with_explicit_orders(spark):
    id_col = col("id")
    reject_conditions = {
        "x": id_col % 2 == 0,
        "y": when(id_col % 3 == 0, True),
        "z": lit(False),
    }
    actual = audit_filters(
        spark.range(12), reject_conditions, lit(None), {"low": id_col < 4}, ["xy", "y"]
    )
    expected = [
        ("", "xy", 1, 6, 6, 0, 4, 2, 30, "x"),
        ("", "xy", 2, 4, 2, 2, 2, 1, 18, "y"),
        ("", "y", 1, 8, 4, 0, 2, 2, 18, "y"),
    ]
    assert_rows_equal(actual, expected)
    assert 30 + 18 == len(list(permutations(reject_conditions))) * (12 - 4)
    with pytest.raises(ValueError, match="distinct letters"):
        audit_filters(spark.range(1), reject_conditions, lit(""), orders=["xx"])


def test_empty_input_returns_empty_audit(spark):
    empty_tables = create_local_dataframe(spark, [], DOCS), create_local_dataframe(
        spark, [], LABELS
    )
    assert audit_standard_filters(*empty_tables).isEmpty()
