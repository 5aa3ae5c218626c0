import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from halfstar.llm.quality_rules import fit_quality_filter
from halfstar.llm.site_quality import pool_by_site, score_quality, url_levels
from halfstar.llm.text_statistics import STATISTICS, text_statistics
from halfstar.llm.words import NOT_SPACE, Words
from halfstar.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_words,
    random_sentence,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def text_of(seed: int, n_words: int = 80) -> str:
    """Generate random text, deliberately corrupting it for every fourth seed."""
    words = random_words(seed, n_words)
    corrupted_texts = {0: " | ".join(words), 4: "!! ".join(words).upper()}
    return corrupted_texts.get(seed % 8, " ".join(words))


CORPUS = [(i, text_of(i)) for i in range(260)]
LABELS = [(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (1, None), (2, 1)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab  \n\n\r#é", max_size=90), max_size=6))
def test_text_statistics_match_brute_force(texts):
    stats = text_statistics(Words.split(pa.array(texts, pa.string()), NOT_SPACE))
    rows = zip(*(stats[name] for name in STATISTICS), strict=True)
    assert list(rows) == list(map(brute_force.statistics, texts))


@pytest.fixture(scope="module")
def quality_filter(spark):
    docs = with_clashing_columns(documents(spark, [*CORPUS, *CORPUS[:3], (5, None)]))
    return fit_quality_filter(docs, labels(spark, "quality", LABELS))


def test_classifies_unseen_texts_correctly(spark, quality_filter):
    rows = [*CORPUS[200:], (800, text_of(800, 100_000)), (801, text_of(801, 100_000))]
    scored = quality_filter.judge(documents(spark, rows))
    assert_rows_equal(
        scored.select("doc_id", "kept"), [(i, i % 4 > 0) for i, _ in rows]
    )


def test_quality_score_matches_per_text_ngram_reference(spark, quality_filter):
    def compute_expected_score(text: str | None) -> float:
        words = Words.split(pa.array([text], pa.string()), NOT_SPACE)
        counts = Counter(
            int(ngram_hash) >> 46
            for order in (1, 2)
            for ngram_hash in words.shingles(order)[1]
        )
        padded = f"\n\n\n{text or ''}\n\n\n"
        for start in range(len(padded)):
            ngram_hash = 0
            for order, character in enumerate(
                padded[start : start + 4].ljust(4, "\n"), start=1
            ):
                ngram_hash = (
                    (ngram_hash ^ ngram_hash >> 15 ^ ord(character))
                    * 2654435761
                    % 2**32
                )
                counts[ngram_hash >> 14] += order > 1
        frequencies = {bucket: n / counts.total() for bucket, n in counts.items()}
        margin = sum(
            quality_filter.weights[bucket] * frequencies[bucket] ** 0.5
            for bucket in frequencies
        )
        slope = quality_filter.calibration.weights[0]
        offset = quality_filter.calibration.intercept
        return 1 / (1 + math.exp(-slope * (margin + quality_filter.intercept) - offset))

    rows = list(enumerate([*EDGE_CASE_TEXTS, *map(text_of, range(300, 310))]))
    scored = quality_filter.judge(documents(spark, rows).coalesce(1))
    assert_rows_equal(
        scored.select("doc_id", "quality"),
        [(i, compute_expected_score(text)) for i, text in rows],
    )


def test_base_rule_boundaries(spark, quality_filter):
    repeated_phrase = "a b c d e x a b c d e "
    texts = [
        random_sentence(1, 9),
        random_sentence(1, 10),
        repeated_phrase + random_sentence(1, 38),
        repeated_phrase + random_sentence(1, 39),
    ]
    scored = quality_filter.judge(documents(spark, enumerate(texts)))
    expected = [(9, 0, True), (10, 0, False), (49, 10, True), (50, 10, False)]
    assert_rows_equal(
        scored.select("n_words", "n_repeat_words", "base_failed"), expected
    )
    assert scored.filter("base_failed AND kept").isEmpty()


def test_score_is_independent_of_other_rows(spark, quality_filter):
    texts = 4 * [*EDGE_CASE_TEXTS, text_of(0), text_of(1)]
    random.Random(0).shuffle(texts)
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    scored = quality_filter.judge(docs).select("text", "quality", *STATISTICS).collect()
    assert len(scored) == len(texts) and len(set(scored)) == len(set(texts))
    assert all(row[2:] == brute_force.statistics(row.text) for row in scored)


def test_only_base_rules_reject_without_labels(spark):
    untrained_filter = fit_quality_filter(
        documents(spark, []), labels(spark, "quality", [])
    )
    scored = untrained_filter.judge(documents(spark, [CORPUS[0], (1, None)]))
    assert_rows_equal(
        scored.select("doc_id", "quality", "kept"), [(0, 0.5, True), (1, 0.5, False)]
    )


def test_pooled_scores_match_brute_force(spark):
    rng = random.Random(0)
    all_sites = [(host, path) for host in range(9) for path in range(4)]
    sites = rng.choices(
        all_sites, [1 / (1 + rank) for rank in range(len(all_sites))], k=150
    )
    rows = [
        ((str(h), str(p)), 0.05 + h / 20 + p % 2 / 5 + rng.random() / 4)
        for h, p in sites
    ]
    global_mean = sum(score for _, score in rows) / len(rows)

    def compute_posterior(score: float, prior: float) -> float:
        positive = score * prior / global_mean
        negative = (1 - score) * (1 - prior) / (1 - global_mean)
        return positive / (positive + negative)

    pooled = pool_by_site(
        create_local_dataframe(spark, rows, "site ARRAY<STRING>, text_score DOUBLE"), 2
    )
    priors = zip(rows, brute_force.compute_site_priors(rows), strict=True)
    expected = [
        (score, prior, compute_posterior(score, prior)) for (_, score), prior in priors
    ]
    assert_rows_equal(pooled.drop("site"), expected)


def test_keeps_very_long_text_at_score_threshold(spark):
    docs = documents(spark, [(1, text_of(1, 200_000))])
    empty_labels = labels(spark, "quality", [])
    scored = score_quality(docs, empty_labels, [lit("host")])
    assert_rows_equal(scored.select("score", "kept"), [(0.5, True)])


def test_sparse_site_priors_shrink_toward_parent(spark):
    sites = {
        ("good", "a"): (0.95, 200),
        ("spam", "a"): (0.05, 200),
        ("tiny", "a"): (0.05, 2),
    }
    sites |= {("mixed", "news"): (0.95, 100), ("mixed", None): (0.05, 100)}
    rows = [(list(site), score) for site, (score, n) in sites.items() for _ in range(n)]
    rows += [(list(site), 0.5) for site in [*sites, ("spam", "new"), (None, None)]]
    pooled = pool_by_site(
        create_local_dataframe(spark, rows, "site ARRAY<STRING>, text_score DOUBLE"), 2
    )
    neutral_rows = {
        tuple(row.site): row for row in pooled.filter("text_score = 0.5").collect()
    }
    priors = {site: row.site_prior for site, row in neutral_rows.items()}

    global_mean = sum(score for _, score in rows) / len(rows)
    assert priors[None, None] == pytest.approx(global_mean)
    assert neutral_rows[None, None].score == pytest.approx(0.5)
    assert (
        priors["spam", "a"]
        < priors["spam", "new"]
        < 0.1
        < priors["tiny", "a"]
        < global_mean
    )
    assert (
        neutral_rows["mixed", None].score
        < 0.2
        < 0.8
        < neutral_rows["mixed", "news"].score
    )


def test_site_quality_handles_unseen_and_edge_case_rows(spark):
    rows = [*CORPUS, *CORPUS[:3], *[(None, text) for text in EDGE_CASE_TEXTS]]
    url = expr(
        "IF(doc_id = 7, 'a b', printf('http://H%d.example/%d/x', doc_id % 3, doc_id % 5))"
    )
    docs = with_clashing_columns(documents(spark, rows))
    scored = score_quality(
        docs, labels(spark, "quality", LABELS), url_levels(url)
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.kept == (row.doc_id % 4 > 0) for row in scored if row.doc_id is not None
    )
    assert {row.doc_id: row.site for row in scored}[8] == ["h2.example", "3"]


def test_site_quality_handles_empty_input(spark):
    assert score_quality(
        documents(spark, []), labels(spark, "quality", []), ["doc_id"]
    ).isEmpty()
