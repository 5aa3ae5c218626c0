"""Test full-table queries on the sample corpus against brute-force results or held-out labels."""

import hashlib
import html
import re
import zlib

import duckdb
import pandas as pd
import pytest

from halfstar import cli
from halfstar.llm import queries
from halfstar.llm.collocations_sql import PHRASE_COLLOCATIONS
from halfstar.llm.filter_audit_sql import FILTER_INTERACTIONS
from halfstar.llm.pii_patterns import PII_KINDS
from halfstar.llm.text_statistics import STATISTICS
from halfstar.sources.tables import Store
from tests.llm import brute_force
from tests.support import assert_rows_equal, job_name, run_jobs_concurrently


@pytest.fixture(scope="module")
def docs(sample_dir) -> pd.DataFrame:
    documents = pd.read_parquet(f"{sample_dir}/documents.parquet")
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet").rename(
        columns={"quality": "good"}
    )
    return documents.merge(labels, how="left")


@pytest.fixture(scope="module")
def result(spark, sample_dir, docs):
    """Return a function that fetches a query's result, joined to the documents if it has a doc_id."""
    futures = run_jobs_concurrently(spark, queries.JOBS, sample_dir, {})

    def get_result(query) -> pd.DataFrame:
        result_df = futures[query].result().to_pandas()
        if "doc_id" not in result_df:
            return result_df
        assert sorted(result_df.doc_id) == sorted(docs.doc_id)
        return result_df.merge(docs, on="doc_id")

    return get_result


def held_out(df: pd.DataFrame, label_col: str) -> pd.DataFrame:
    holdout_mask = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in df.doc_id]
    assert list(df.get("held_out", holdout_mask)) == holdout_mask
    return df[holdout_mask].dropna(subset=label_col)


def digest(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_toxicity(result):
    rows = held_out(result(queries.toxicity_scores), "toxic")
    assert (rows.predicted == (rows.score >= 0.7)).all()
    assert (rows.predicted == rows.toxic).mean() >= 0.85
    assert not rows.predicted[rows.toxic == 0].any()


def test_token_ids(result):
    rows = result(queries.token_ids)
    assert rows.round_trip.all() and (rows.n_tokens == rows.token_ids.map(len)).all()


def test_personal_data(result):
    for row in result(queries.personal_data).to_dict("records"):
        base_spans = brute_force.find_base_pii_spans(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row["base_sha256"] == digest(serialized_spans) and set(
            serialized_spans
        ) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in base_spans].count(kind)
            for kind in PII_KINDS
        )
        assert not row["spans"] or re.search("[0-9@]", row["text"])


def test_site_quality(result):
    rows = held_out(result(queries.site_quality_scores), "good")
    assert (rows.kept == rows.good).mean() >= 0.9


def test_shards(result):
    rows = result(queries.hilbert_shards)
    assert_rows_equal(
        rows[["shard", "slot"]], [divmod(i, len(rows) // 8) for i in range(len(rows))]
    )
    encoded = rows.text.str.encode("utf-8")
    assert (rows["size"] == encoded.map(len) + 1).all()
    assert (rows.text_crc32 == encoded.map(zlib.crc32)).all()


def test_benchmark_overlap(result, sample_dir):
    rows = result(queries.benchmark_overlap)
    items = pd.read_parquet(f"{sample_dir}/benchmark.parquet")
    hits = brute_force.find_benchmark_hits(
        rows[["doc_id", "text"]].values, items.values
    )
    expected = [
        (doc_id, n_words, n_hit, len(ids), digest(sorted(map(str, ids))), n_hit > 0)
        for doc_id, n_words, n_hit, ids in hits
    ]
    assert_rows_equal(rows.iloc[:, :6], expected)
    assert rows.contaminated.any()


def test_near_duplicate_groups(result):
    rows = result(queries.near_duplicate_groups)
    expected = brute_force.find_jaccard_components(
        rows[["doc_id", "text"]].values, 4, 0.85
    )
    assert_rows_equal(rows[["doc_id", "n_shingles", "component_id"]], expected)


def test_minhash_duplicates(result):
    rows = result(queries.minhash_duplicates)
    expected = brute_force.find_jaccard_components(
        rows[["doc_id", "text"]].values, 5, 0.85
    )
    assert_rows_equal(rows[["doc_id", "n_shingles", "component_id"]], expected)
    assert (
        rows.kept == (rows.doc_id == rows.component_id)
    ).all() and not rows.kept.all()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.filter_interactions, FILTER_INTERACTIONS),
        (queries.phrase_collocations, PHRASE_COLLOCATIONS),
    ],
    ids=job_name,
)
def test_query_matches_reference_sql(result, sample_dir, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").to_view(name)
    assert_rows_equal(result(query), connection.sql(sql).fetchall())


def test_languages(result):
    rows = held_out(result(queries.languages), "lang")
    assert (rows.lang_pred == rows.lang).mean() >= 0.98


def test_quality_verdicts(result):
    rows = result(queries.quality_verdicts)
    assert_rows_equal(rows[list(STATISTICS)], map(brute_force.statistics, rows.text))
    holdout_rows = held_out(rows, "good").query("n_words >= 10")
    assert (holdout_rows.kept == holdout_rows.good).mean() >= 0.9


def test_main_texts(result, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>|<br>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks
        )
        return "\n".join(filter(None, lines))

    pages = pd.read_parquet(f"{sample_dir}/pages.parquet")
    expected = [
        (key, url, text := extract_article_text(page), len(text))
        for key, url, page in pages.values
    ]
    assert_rows_equal(result(queries.main_texts).iloc[:, :4], expected)


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    cli.main(["main_texts", sample_dir, str(tmp_path)], queries.JOBS)
    assert not Store(spark, tmp_path).table("main_texts").read().isEmpty()
