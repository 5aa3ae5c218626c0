import random

import duckdb
import numpy as np
import pytest

from halfstar.llm import phrase_tree
from halfstar.llm.bloom import BloomFilter
from halfstar.llm.collocations import CollocationMiner
from halfstar.llm.collocations_sql import PHRASE_COLLOCATIONS
from halfstar.llm.phrase_tree import PhraseCounts, count_phrases
from halfstar.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_rows_equal

DOCS_SCHEMA = "lang STRING, text STRING"


def random_phrase_text(seed: int, n_parts: int) -> str:
    """Generate synthetic text from words, fixed phrases and every separator type."""
    rng = random.Random(seed)
    parts = ["a", "a", "a", "B", "c", "É", "é", "😀", "￿", "x y", "nul\x00", "New York"]
    parts += ["once upon a time there was", f"rare{seed}"]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r", " - "]
    return "".join(rng.choice(parts) + rng.choice(separators) for _ in range(n_parts))


def make_corpus() -> list[tuple]:
    languages = ["en", "en", "en", None, "und", "", "x y"]
    rows = [(languages[seed % 7], random_phrase_text(seed, 300)) for seed in range(70)]
    rows += [("en", text) for text in EDGE_CASE_TEXTS] + [
        ("silent", None),
        ("few", "one two"),
    ]
    return rows + 3 * rows[:2] + [("en", "la " * 150_000 + "the end " * 120)]


@pytest.mark.parametrize("memory_budget", [30_000, phrase_tree.MEMORY_BUDGET])
def test_counts_are_exact_for_any_memory_budget(spark, no_broadcast, memory_budget):
    rows = [row for row in make_corpus() if row[0] is not None]
    counts = count_phrases(
        create_local_dataframe(spark, rows, DOCS_SCHEMA).repartition(3),
        5,
        4,
        memory_budget,
    )
    expected, totals = brute_force.phrase_counts(rows)
    phrases = [
        (lang, " ".join(words), n) for (lang, words), n in expected.items() if n >= 4
    ]
    assert_rows_equal(counts.phrases, phrases)
    assert_rows_equal(counts.totals, [row for row in totals.items() if row[1]])


def test_counts_are_exact_with_multiple_passes_and_bloom_false_positives(
    spark, monkeypatch
):
    def build_saturated_filter(df, column, build_filter=BloomFilter.of):
        words = build_filter(df, column).words
        return BloomFilter(np.where(np.arange(len(words)) % 3 == 0, -1, words))

    monkeypatch.setattr(
        phrase_tree, "BloomFilter", type("Crowded", (), {"of": build_saturated_filter})
    )
    monkeypatch.setattr(phrase_tree, "_GROUPS_PER_PASS", 30)
    rows = [("en", random_phrase_text(seed, 200)) for seed in range(9)]
    expected = [
        (" ".join(w), n) for (_, w), n in brute_force.phrase_counts(rows, 3)[0].items()
    ]
    counts = count_phrases(
        create_local_dataframe(spark, rows, DOCS_SCHEMA), 3, 20, memory_budget=20_000
    )
    assert_rows_equal(
        counts.phrases.drop("lang"), [row for row in expected if row[1] >= 20]
    )


def test_no_group_exceeds_memory_budget(spark):
    roots = spark.range(1, 5000).selectExpr(
        "xxhash64(id) prefix", "1 + 499 DIV id memory"
    )
    starts = (
        phrase_tree._group_starts(roots, pile_shift=60, memory_budget=1000)
        .toPandas()
        .start
    )
    prefixes, memory = roots.toPandas().to_numpy().T
    memory_per_group = np.bincount(
        np.searchsorted(np.sort(starts), prefixes, "right"), memory
    )
    assert max(memory_per_group) <= 1000 and len(memory_per_group) < 60


@pytest.mark.parametrize(
    ("min_count", "top", "percent"), [(100, 2000, 100), (3, 40, 60)]
)
def test_ranking_matches_brute_force(spark, min_count, top, percent):
    docs = with_clashing_columns(
        create_local_dataframe(spark, make_corpus(), DOCS_SCHEMA)
    )
    actual = CollocationMiner(5, min_count, top, percent).mine(docs)
    assert_rows_equal(
        actual, brute_force.find_collocations(make_corpus(), min_count, top, percent)
    )
    assert {
        dtype for name, dtype in actual.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}


def test_sql_matches_brute_force():
    rows = make_corpus()[:-1]
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE documents ({DOCS_SCHEMA})")
    connection.executemany("INSERT INTO documents VALUES (?, ?)", rows)
    expected = brute_force.find_collocations(rows, 100, 2000, 100)
    assert len(expected) > 20
    assert_rows_equal(connection.sql(PHRASE_COLLOCATIONS).fetchall(), expected)


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    n_words = 10**16 + 1
    phrase_count = 10**14 + 3
    subphrase_count = 10**15 - 1
    counts = {
        "x y z": phrase_count,
        **dict.fromkeys(["x", "y", "z", "x y", "y z"], subphrase_count),
    }
    rows = [("en", *row) for row in counts.items()]
    phrases = create_local_dataframe(
        spark, rows, "lang STRING, phrase STRING, n BIGINT"
    )
    totals = create_local_dataframe(spark, [("en", n_words)], "lang STRING, n BIGINT")
    ranked = CollocationMiner().rank(PhraseCounts(phrases, totals))
    bigram_score = 1000 * n_words // subphrase_count
    expected = [
        (1, "x y", bigram_score, 1),
        (2, "y z", bigram_score, 1),
        (3, "x y z", 1000 * phrase_count * n_words // subphrase_count**2, 1),
    ]
    assert_rows_equal(ranked.select("rank", "phrase", "score", "cut"), expected)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        CollocationMiner()
        .mine(create_local_dataframe(spark, rows, DOCS_SCHEMA))
        .isEmpty()
    )
