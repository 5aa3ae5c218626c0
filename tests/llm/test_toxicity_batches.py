import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.batches import BATCH_BYTES
from halfstar.llm.block_max import Block, BlockMaxIndex, build_inverted_index
from halfstar.llm.ragged import SparseRows
from halfstar.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, labels, random_sentence

TEXTS = [random_sentence(seed, 500) for seed in range(40)] + EDGE_CASE_TEXTS


def test_scores_entire_batch_in_one_call(spark):
    class BatchSizeStubModel(ToxicityModel):
        def _score(self, texts):
            return {
                "score": [float(len(texts))] * len(texts),
                "evidence": [[]] * len(texts),
            }

    docs = spark.range(0, 30, 1, 1).selectExpr("repeat('word ', 20000) AS text")
    scored = BatchSizeStubModel(None, None, None, None, 5).score(docs)
    assert {row.score for row in scored.select("score").collect()} == {30.0}


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, enumerate(TEXTS))
    return fit_toxicity(docs, labels(spark, "toxic", [(i, i % 2) for i in range(20)]))


@pytest.fixture(scope="module")
def full_batch():
    return pa.array(TEXTS * (BATCH_BYTES // len("".join(filter(None, TEXTS)))))


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_full_batch_term_counting_uses_bounded_memory(model, full_batch):
    baseline_counts = model.vocabulary.count(pa.array(TEXTS))
    counts, peak_bytes = measure_peak_memory(lambda: model.vocabulary.count(full_batch))
    expected = baseline_counts.take(np.arange(len(full_batch)) % len(TEXTS))
    vocab_size = len(model.vocabulary.hashes)
    np.testing.assert_array_equal(counts.offsets, expected.offsets)
    np.testing.assert_array_equal(counts.values, expected.values)
    np.testing.assert_array_equal(
        counts.terms.clip(max=vocab_size), expected.terms.clip(max=vocab_size)
    )
    assert peak_bytes < 8 * BATCH_BYTES


def test_full_batch_scoring_uses_bounded_memory(model, full_batch):
    baseline_scores = model._score(pa.array(TEXTS))["score"]
    scored, peak_bytes = measure_peak_memory(lambda: model._score(full_batch))
    np.testing.assert_allclose(
        scored["score"], np.resize(baseline_scores, len(full_batch)), rtol=1e-5
    )
    assert peak_bytes < 8 * BATCH_BYTES


def test_long_posting_list_search_uses_under_twice_dense_matrix_memory():
    matrix = np.random.default_rng(0).integers(1, 9, (2048, 1000)).astype(np.float32)
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1])
    terms = np.nonzero(matrix)[1]
    vectors = SparseRows(offsets, terms, matrix.ravel())
    index = BlockMaxIndex([Block(len(matrix), *build_inverted_index(vectors))])
    (_, scores), peak_bytes = measure_peak_memory(
        lambda: index.search(vectors.take(np.arange(3)), 5)
    )
    np.testing.assert_array_equal(scores, -np.sort(-matrix[:3] @ matrix.T)[:, :5])
    assert peak_bytes < 2 * matrix.nbytes


def test_stored_index_decoding_is_zero_copy(model):
    table = model.blocks.read()
    [block] = model.blocks.decode(table)
    [chunk] = filter(len, table["places"].chunks)
    stored_bytes = np.frombuffer(chunk.buffers()[-1], np.uint8)
    assert np.shares_memory(np.frombuffer(block["places"], np.uint8), stored_bytes)
