import random

import numpy as np
import pytest

from halfstar.llm import ragged, toxicity
from halfstar.llm.block_max import Block, BlockMaxIndex, build_inverted_index
from halfstar.llm.toxicity import DISCRIMINATIVE_WEIGHT, THRESHOLD, fit_toxicity
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_words,
    random_sentence,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ["zqv", "jqx", "wzy", "qqj", "xvw"]


def make_text(seed: int, toxic: bool, n_words: int = 120) -> str:
    toxic_words = random.Random(seed).choices(
        TOXIC_WORDS, k=toxic * max(3, n_words // 40)
    )
    return " ".join(random_words(seed, n_words) + toxic_words)


TRAINING_DOCS = [(i, make_text(i, i % 5 == 0)) for i in range(250)]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(i, int(i % 5 == 0)) for i, _ in TRAINING_DOCS] + [
        (None, 1),
        (3, None),
        (9999, 1),
        (0, 1),
    ]
    docs = with_clashing_columns(documents(spark, TRAINING_DOCS))
    return fit_toxicity(docs, labels(spark, "toxic", label_rows))


def to_sparse_rows(dense: np.ndarray) -> ragged.SparseRows:
    offsets = ragged.lengths_to_offsets((dense > 0).sum(axis=1))
    return ragged.SparseRows(offsets, np.nonzero(dense)[1], dense[dense > 0])


@pytest.mark.parametrize("n_rows", [0, 3, 700])
def test_block_max_search_matches_brute_force_with_ties(n_rows):
    rng = np.random.default_rng(n_rows)
    rows, queries = (
        rng.choice(4, (n, 30), p=[0.88, 0.04, 0.04, 0.04]) for n in (n_rows, 90)
    )
    chunks = [
        to_sparse_rows(rows[start : start + 64] / 1.0) for start in range(0, n_rows, 64)
    ]
    index = BlockMaxIndex(
        Block(len(chunk), *build_inverted_index(chunk)) for chunk in chunks
    )
    neighbor_ids, scores = index.search(to_sparse_rows(queries / 1.0), 5)
    dot_products = np.pad(queries @ rows.T, ((0, 0), (0, 5)))
    np.testing.assert_array_equal(scores, -np.sort(-dot_products)[:, :5])
    np.testing.assert_array_equal(
        np.take_along_axis(dot_products, neighbor_ids, 1), scores
    )
    assert all(len(set(row[row >= 0])) == (row >= 0).sum() for row in neighbor_ids)


def test_classifies_unseen_texts_of_varying_length(spark, model):
    cases = [(toxic, n) for toxic in (0, 1) for n in (60, 120, 400, 3_000, 200_000)]
    rows = [(toxic, make_text(1000 + n, toxic, n)) for toxic, n in cases]
    rows += [(0, make_text(1, False, 5_000) + " zqv")]
    scored = model.score(documents(spark, rows)).select("doc_id", "score").collect()
    assert [int(score >= THRESHOLD) for _, score in scored] == [
        toxic for toxic, _ in scored
    ]


def test_evidence_matches_exact_cosine_nearest_neighbors(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_SIZE", 16)
    queries = {
        1000 + i: make_text(5000 + i, i % 2, 5 + 20 * i) + " unseen" * i
        for i in range(12)
    }
    near_duplicates = [
        (300 + i, f"{TRAINING_DOCS[1][1]} copy{'x' * i}") for i in range(6)
    ]
    texts = dict(TRAINING_DOCS + near_duplicates) | queries
    labels_by_id = {i: int(i % 5 == 0 and i < 300) for i in texts if i not in queries}
    model = fit_toxicity(
        documents(spark, texts.items()), labels(spark, "toxic", labels_by_id.items())
    )
    cosine_scorer = brute_force.build_cosine_scorer(
        texts, labels_by_id, DISCRIMINATIVE_WEIGHT
    )
    for row in model.score(documents(spark, queries.items())).collect():
        expected = cosine_scorer(row.text)
        similarities = [
            neighbor.similarity
            for neighbor in row.evidence
            for _ in range(neighbor.n_votes)
        ]
        assert similarities == pytest.approx(
            sorted(expected.values(), reverse=True)[:5]
        )
        assert similarities == pytest.approx(
            [expected[neighbor.example_id] for neighbor in row.evidence]
        )


def test_training_example_is_its_own_nearest_neighbor(spark, model):
    scored = model.score(documents(spark, TRAINING_DOCS))
    top_matches = scored.selectExpr(
        "doc_id", "evidence[0].example_id", "evidence[0].similarity"
    )
    assert_rows_equal(
        top_matches,
        [(doc_id, doc_id, 1.0) for doc_id, _ in TRAINING_DOCS],
        tolerance=1e-6,
    )


def test_aggregates_duplicate_votes_and_keeps_texts_without_evidence(spark):
    docs = documents(spark, [(i, "zqv jqx") for i in range(3, 43)])
    model = fit_toxicity(
        docs, labels(spark, "toxic", [(i, int(i > 3)) for i in range(3, 43)])
    )
    assert_rows_equal(
        model.score(docs).first().evidence, [(3, 1.0, 5, 39 / 40)], tolerance=1e-6
    )
    blank_docs = documents(spark, [(1, None), (2, "")])
    assert_rows_equal(model.drop_toxic(docs.union(blank_docs)), blank_docs)


def test_uses_weakest_of_over_1000_discriminative_terms(spark):
    # Synthetic toxic words: 12 common sets of 100 words each, plus one rarer set.
    rng = random.Random(0)
    common_word_sets = [
        ["".join(rng.choices("jqvwxyz", k=5)) for _ in range(100)] for _ in range(12)
    ]
    rare_words = ["".join(rng.choices("jqvwxyz", k=4)) for _ in range(100)]
    toxic_texts = [
        " ".join(rng.sample(words, 100))
        for words in 14 * common_word_sets + 9 * [rare_words]
    ]
    texts = toxic_texts + [random_sentence(i, 100) for i in range(900)]
    label_rows = [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    model = fit_toxicity(
        documents(spark, enumerate(texts)), labels(spark, "toxic", label_rows)
    )
    docs = documents(
        spark,
        [
            (1, toxic_texts[0]),
            (2, toxic_texts[-1]),
            (3, random_sentence(5000, 100)),
            (4, ""),
        ],
    )
    assert_rows_equal(model.drop_toxic(docs).select("doc_id"), [(3,), (4,)])
    assert len(model.vocabulary.hashes) == len(
        set().union(*map(brute_force.stemmed, texts))
    )


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    non_toxic_rows = [(None, text) for text in 2 * EDGE_CASE_TEXTS]
    docs = with_clashing_columns(
        documents(spark, [*non_toxic_rows, (1, make_text(7000, True))])
    )
    filtered = model.drop_toxic(docs)
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered, docs.filter("doc_id IS NULL"))
    assert get_physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered)


def test_scores_are_neutral_without_training_examples(spark):
    empty_docs = documents(spark, [])
    model = fit_toxicity(empty_docs, labels(spark, "toxic", []))
    assert model.score(empty_docs).isEmpty()
    assert_rows_equal(
        model.score(documents(spark, [(1, "a b")])), [(1, "a b", 0.5, [])]
    )
