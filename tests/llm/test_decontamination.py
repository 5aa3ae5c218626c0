import random

import numpy as np

from halfstar.llm.bloom import BloomFilter
from halfstar.llm.decontamination import Decontaminator
from halfstar.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_sentence,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

BENCHMARK_ITEM_WORDS = random_words(1, 25)


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id BIGINT, text STRING")


def test_hits_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice(" ,\n_") for _ in range(n_words)
        )

    items = [(n, random_text(n)) for n in (2, 4, 5, 9, 10, 11, 40, 300)]
    items += [
        (7, " ".join(BENCHMARK_ITEM_WORDS)),
        (70, " ".join(BENCHMARK_ITEM_WORDS[3:])),
        (7, "ONE"),
        (None, "zwölf"),
    ]
    items += [(8, None), (8, "..."), (5, "É")]
    rows = [(i, random_text(rng.randint(0, 400))) for i in range(60)]
    rows += [(100 + n, "-".join(BENCHMARK_ITEM_WORDS[:n]).upper()) for n in (9, 10, 25)]
    rows += [
        (200, random_sentence(2, 150_000) + " " + " ".join(BENCHMARK_ITEM_WORDS[-10:])),
        rows[0],
        (0, "other"),
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS]
    docs = with_clashing_columns(documents(spark, rows))
    actual = Decontaminator().find(docs, with_clashing_columns(benchmark(spark, items)))
    expected = brute_force.find_benchmark_hits(rows, items)
    assert_rows_equal(actual.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_fuzzy_match_allows_one_substitution_at_any_position(spark):
    def substitute_words(*positions: int) -> str:
        return " ".join(
            [
                "lead",
                *(
                    "x" if i in positions else w
                    for i, w in enumerate(BENCHMARK_ITEM_WORDS[:10])
                ),
            ]
        )

    rows = [(position, substitute_words(position)) for position in range(10)] + [
        (10, substitute_words(0, 9))
    ]
    decontaminator = Decontaminator(max_changed_words=1)
    actual = decontaminator.find(
        documents(spark, rows),
        benchmark(spark, [(1, " ".join(BENCHMARK_ITEM_WORDS[:10]))]),
    )
    expected = [(position, [(1, 11)]) for position in range(10)] + [(10, [])]
    assert_rows_equal(actual.select("doc_id", "hit_spans"), expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, None)]
    docs = with_clashing_columns(
        documents(spark, [*clean_rows, (1, "a leak"), (None, "Leak!")])
    )
    decontaminated = Decontaminator().drop_contaminated(
        docs, benchmark(spark, [(1, "leak")])
    )
    assert decontaminated.columns == docs.columns
    assert_rows_equal(
        decontaminated, with_clashing_columns(documents(spark, clean_rows))
    )


def test_empty_tables(spark):
    actual = Decontaminator().find(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_rows_equal(actual.drop("identity"), [(1, 2, [], 0, [])])
    assert (
        Decontaminator()
        .find(documents(spark, []), benchmark(spark, [(1, "a")]))
        .isEmpty()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 60_000)
    members = create_local_dataframe(
        spark, [(int(value),) for value in hashes[:20_000]], "token BIGINT"
    )
    matched_indices = BloomFilter.of(members, "token").matches(hashes)
    assert (matched_indices[:20_000] == np.arange(20_000)).all() and len(
        matched_indices
    ) < 20_040
