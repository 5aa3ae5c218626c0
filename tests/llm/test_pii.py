"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from halfstar.llm.boosting import BoostedTrees
from halfstar.llm.pii import PiiDetector
from halfstar.llm.pii_examples import N_FOLDS, generate_synthetic_examples
from halfstar.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

REDACTION_CASES = {
    "😀 mail a.b@example.com, 10.0.0.255!": "😀 mail <EMAIL>, <IP>!",
    "4111 1111 1111 1111 or +1 (202) 555-0142.": "<CARD> or <PHONE>.",
    "write to jo [at] example [dot] org today": "write to <EMAIL> today",
    "from muñoz.7@example.com": "from <EMAIL>",
    "seen at 2001:db8::8a2e:370:7334 twice": "seen at <IP> twice",
    "a mistyped 4111111111111112 here": "a mistyped <CARD> here",
    "ring (202) 555-0142 now": "ring <PHONE> now",
    "+1 (202) 555-0142 4111111111111111 10.20.30.40": "<PHONE> <CARD> <IP>",
    "10.20.30.41 4111111111111111": "<IP> <CARD>",
    "for your order call 415-555-2671": "for your order call <PHONE>",
    "call 415 555 2671": "call <PHONE>",
    "Phone: 2025550142": "Phone: <PHONE>",
    "\ufeffa@b.cd\ufeff+4915112345678": "\ufeff<EMAIL>\ufeff<PHONE>",
    "4111111111111111@1.2.3.4 x": "<EMAIL> x",
}
NON_PII_TEXTS = [
    "order no. 4111111111111112 has shipped",
    "on 2024-03-17 at 12:30:45, version 1.2.3",
    "it cost 1 250 000 in 1999-2004",
    "999.1.1.1 is no address and pi is 3.1415926535897932",
    "widths 256 512 1024",
    "The scores were 120 135 1500",
    "Table 1000 2000 3000 4001",
    "call about order 415-555-2671",
    "std::vector and 2025550142 seconds",
]


@pytest.fixture(scope="module")
def detector(spark):
    texts = [
        f"{random_sentence(i, 40)} {i * 7_919_731}ab{i}" for i in range(200)
    ] + EDGE_CASE_TEXTS * 2
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    return PiiDetector.fit(generate_synthetic_examples(docs))


def select_base_spans(spans: list) -> list[tuple]:
    return sorted((span.kind, span.start, span.end) for span in spans if span.is_base)


def test_base_spans_match_brute_force(spark, detector):
    rng = random.Random(1)
    parts = [
        "a",
        "é",
        "😀",
        "@",
        "@b.c",
        ".",
        "-",
        "_",
        " ",
        "+",
        "(",
        "\n",
        "0",
        "7",
        "25",
        "256",
    ]
    parts += [
        "1.2.",
        "3.4",
        "0000255",
        "4111 1111",
        "1111-1111",
        "4111111111111111",
        "+49 151",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1_500)
    ] + EDGE_CASE_TEXTS
    actual = detector.find(documents(spark, enumerate(texts))).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert select_base_spans(row.spans) == sorted(
            brute_force.find_base_pii_spans(row.text)
        ), row.text
    assert {span.kind for row in actual for span in row.spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_redacts_additional_spans_based_on_format_and_context(spark, detector):
    expected = REDACTION_CASES | {
        text: text for text in NON_PII_TEXTS + EDGE_CASE_TEXTS
    }
    docs = with_clashing_columns(documents(spark, enumerate(expected)))
    redacted = detector.redact(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in sorted(redacted.collect())] == list(expected.values())


def test_synthetic_examples_reuse_corpus_words_and_codes_without_leaking_pii(spark):
    markers = [f"Q{letter}Q" for letter in "ABCDEFGHIJKL"]
    texts = [
        f" {marker} ".join(["call", "zz@private.test", "7k7x"] * 30)
        for marker in markers
    ]
    examples = generate_synthetic_examples(
        documents(spark, enumerate(texts * 2)), 1_500
    ).collect()
    folds_by_marker = {
        marker: {row.fold for row in examples if marker in row.text}
        for marker in markers
    }
    assert all(len(folds) == 1 for folds in folds_by_marker.values())
    assert set.union(*folds_by_marker.values()) == set(range(N_FOLDS))
    assert not any(re.search("priv|zz", row.text) for row in examples)
    examples_with_code = [row for row in examples if "7k7" in row.text]
    assert examples_with_code and not any(row.spans for row in examples_with_code)
    pii_values = [
        (s.kind, row.text[s.start : s.end]) for row in examples for s in row.spans
    ]
    assert all(
        re.fullmatch(r"\d[\d .-]+\d", value)
        for kind, value in pii_values
        if kind == "card"
    )


def test_meets_minimum_precision_and_recall_on_unseen_formats(detector):
    for kind, metrics in detector.unseen_accuracy.items():
        assert metrics.precision >= 0.7 and metrics.recall >= 0.5, (kind, metrics)


def test_redaction_preserves_duplicate_rows(spark, detector):
    docs = documents(spark, [(1, "at 10.0.0.1"), (None, None)] * 3)
    assert_rows_equal(detector.redact(docs), [(1, "at <IP>"), (None, None)] * 3)


def test_redaction_handles_long_repetitive_text_and_many_spans(spark, detector):
    n_spans = 20_000
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4 " * n_spans,
    ]
    redacted = detector.redact(documents(spark, enumerate(texts)))
    assert_rows_equal(redacted, enumerate([*texts[:2], "<EMAIL>", "é <IP> " * n_spans]))


def test_redaction_plan_has_no_shuffle_or_python_udf(spark, detector):
    docs = spark.range(0).select(col("id").cast("string").alias("text"))
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", get_physical_plan(detector.redact(docs))
    )
    assert detector.find(docs).isEmpty()


def test_boosted_trees_learn_feature_interaction_and_match_spark_expression(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    trees = BoostedTrees.fit(features, labels * 1.0, np.ones(400), n_trees=20)
    np.testing.assert_array_equal(trees.predict(features) > 0, labels)
    features_df = create_local_dataframe(
        spark, enumerate(features.tolist()), "n INT, x ARRAY<INT>"
    )
    expected = enumerate(trees.predict(features).tolist())
    assert_rows_equal(features_df.select("n", trees.log_odds(col("x"))), expected)
