"""End-to-end tests for the corpus pipeline. All injected toxic text and PII are synthetic."""

import corpus_pipeline
from halfstar.llm.corpus import SCHEMAS
from halfstar.sources.workspace import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, random_sentence, with_clashing_columns
from tests.support import assert_rows_equal


def write_corpus(spark, corpus_dir, texts, labels, benchmark) -> str:
    documents = [(i, text, None, "web", text and len(text) or 0) for i, text in texts]
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df = with_clashing_columns(create_local_dataframe(spark, rows, SCHEMAS[name]))
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_handles_target_rows_and_preserves_clean_rows(spark, tmp_path):
    clean_docs = [(i, random_sentence(i, 100)) for i in range(150)] + list(
        enumerate(EDGE_CASE_TEXTS, 150)
    )
    toxic_docs = [
        (i, random_sentence(i, 100) + " zqv jqx zqv") for i in range(200, 240)
    ]
    labels = [(i, 1, 0) for i in range(120)] + [(i, 1, 1) for i in range(200, 230)]
    duplicate_docs = [
        (300, clean_docs[0][1]),
        (301, clean_docs[1][1] + " and more"),
        clean_docs[2],
    ]
    contaminated_doc = (
        400,
        random_sentence(400, 50) + " " + random_sentence(9_999, 12),
    )
    pii_doc = (500, random_sentence(500, 50) + " a.b@example.com")
    # Very long documents with PII, toxic text or benchmark contamination at the very end.
    suffixes = {
        600: " a.b@example.com",
        601: " zqv jqx" * 500,
        602: f" {random_sentence(9_999, 12)}",
    }
    long_docs = [
        (i, random_sentence(i, 30_000) + suffix) for i, suffix in suffixes.items()
    ]
    texts = [
        *clean_docs,
        *toxic_docs,
        *duplicate_docs,
        contaminated_doc,
        pii_doc,
        *long_docs,
        (603, random_sentence(600, 30_000)),
        contaminated_doc,
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, texts, labels, [(1, random_sentence(9_999, 30))]
    )

    result = corpus_pipeline.run(spark, corpus_dir)
    expected = [*clean_docs, (500, random_sentence(500, 50) + " <EMAIL>")]
    expected.append((600, random_sentence(600, 30_000) + " <EMAIL>"))
    assert_rows_equal(
        result.select("doc_id", "text", "n_chars", "round_trip", "score"),
        [
            (i, text, None if text is None else len(text), True, "score")
            for i, text in expected
        ],
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result.isEmpty() and "token_ids" in result.columns
