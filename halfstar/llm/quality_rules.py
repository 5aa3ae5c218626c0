"""A quality filter: two heuristic rules followed by logistic regression on hashed n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from halfstar.llm import ragged
from halfstar.llm.batches import Columns, with_text_columns
from halfstar.llm.corpus import sample_labelled_docs
from halfstar.llm.logistic import LogisticModel, calibrate
from halfstar.llm.text_statistics import STATISTICS, text_statistics
from halfstar.llm.words import NOT_SPACE, Words, code_points, surround
from halfstar.sources.workspace import materialize, new_scratch_path, scratch_scope

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
THRESHOLD = 0.5

_HASH_BITS = 18
_N_BUCKETS = 1 << _HASH_BITS
_WORD_ORDERS = (1, 2)
_LONGEST_CHARACTER_ORDER = 4
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Hold out one in this many labelled documents from training, for calibration.
_CALIBRATION_EVERY = 5
# Each training task returns a full gradient per iteration, so keep the partition count low.
_FIT_TASKS = 6


@dataclass(frozen=True)
class QualityFilter:
    """A calibrated linear classifier with one weight per hash bucket."""

    weights: np.ndarray
    intercept: float
    calibration: LogisticModel

    def judge(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add the ``text_statistics`` columns, ``base_failed``, ``quality`` and ``kept``.

        A text fails the base rules if it is null, has fewer than ten words, or has over 20% of
        its words in repeated windows. Any other text is marked ``kept`` if ``quality``, its
        probability of being high quality, is at least ``threshold``. All rows are preserved, and
        existing columns with these names are overwritten.
        """
        schema = ", ".join(
            [*(f"{name} BIGINT" for name in STATISTICS), "quality DOUBLE"]
        )
        n_words = col("n_words")
        n_repeated = col("n_repeat_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        return with_text_columns(docs, self._measure, schema).withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (col("quality") >= threshold),
            }
        )

    def _measure(self, texts: pa.Array) -> Columns:
        words = Words.split(texts, NOT_SPACE)
        margins = self.intercept + _linear_scores(texts, words, self.weights)
        return text_statistics(words) | {
            "quality": self.calibration.probability(margins[:, None])
        }


def fit_quality_filter(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    reg_param: float = 1e-4,
) -> QualityFilter:
    """Train on at most ``max_examples`` of ``docs (doc_id, text)``, labelled by ``labels.quality``.

    If either class is missing, every text gets a probability of 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            sample_labelled_docs(docs, labels, "quality", max_examples)
        )
        is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_EVERY)) == 0
        weights, intercept = _fit_regression(sample.filter(~is_holdout), reg_param)

        def compute_margins(texts: pa.Array) -> Columns:
            return {
                "margin": intercept
                + _linear_scores(texts, Words.split(texts, NOT_SPACE), weights)
            }

        holdout_df = with_text_columns(
            sample.filter(is_holdout), compute_margins, "margin DOUBLE"
        )
        margins, holdout_labels = holdout_df.select("margin", "label").toArrow().columns
    return QualityFilter(
        weights, intercept, calibrate(margins.to_numpy(), holdout_labels.to_numpy())
    )


def hashed_features(texts: pa.Array, words: Words) -> ragged.SparseRows:
    """Hash word and character n-grams into unit vectors of square-root relative frequencies."""
    # 32-bit keys sort twice as fast as 64-bit keys.
    key_dtype = np.uint32 if len(texts) < 1 << (32 - _HASH_BITS) else np.int64
    keys = np.concatenate(
        [
            (text_indices.astype(key_dtype) << _HASH_BITS) | buckets.astype(key_dtype)
            for text_indices, buckets in _ngram_buckets(texts, words)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=key_dtype) << _HASH_BITS
    )
    frequencies = counts / np.repeat(
        ragged.segment_sums(counts, offsets), np.diff(offsets)
    )
    return ragged.SparseRows(offsets, keys & (_N_BUCKETS - 1), np.sqrt(frequencies))


def _ngram_buckets(
    texts: pa.Array, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the text index and hash bucket of every occurrence."""
    for order in _WORD_ORDERS:
        starts, hashes = words.shingles(order)
        yield words.owners[starts], hashes >> (64 - _HASH_BITS)

    # Pad both ends of each text so that no n-gram spans two texts.
    padding = "\n" * (_LONGEST_CHARACTER_ORDER - 1)
    char_codes, offsets = code_points(surround(texts, padding, padding))
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    hashes = char_codes * _HASH_MULTIPLIER
    for shift in range(1, _LONGEST_CHARACTER_ORDER):
        hashes = (
            hashes ^ (hashes >> 15) ^ np.roll(char_codes, -shift)
        ) * _HASH_MULTIPLIER
        yield text_indices, hashes >> (32 - _HASH_BITS)


def _linear_scores(texts: pa.Array, words: Words, weights: np.ndarray) -> np.ndarray:
    features = hashed_features(texts, words)
    return ragged.segment_sums(
        features.values * weights[features.terms], features.offsets, float
    )


def _fit_regression(examples: DataFrame, reg_param: float) -> tuple[np.ndarray, float]:
    """Fit a logistic regression of ``label`` on ``text`` and return its weights and intercept."""
    if examples.select("label").distinct().count() < 2:
        return np.zeros(_N_BUCKETS), 0.0

    def vectorise(texts: pa.Array) -> Columns:
        features = hashed_features(texts, Words.split(texts, NOT_SPACE))
        lengths = np.diff(features.offsets)
        return {
            "indices": ragged.to_lists(features.terms, lengths),
            "values": ragged.to_lists(features.values, lengths),
        }

    # Write the arrays in VectorUDT's sparse storage layout so they can be read back as vectors.
    features_df = with_text_columns(
        examples, vectorise, "indices ARRAY<INT>, values ARRAY<DOUBLE>"
    )
    vector_expr = (
        f"struct(0Y AS type, {_N_BUCKETS} AS size, indices, values) AS features"
    )
    spark = examples.sparkSession
    schema = StructType().add("label", "integer")
    path = new_scratch_path(spark)
    features_df.selectExpr("label", vector_expr).write.parquet(path)
    vectors_df = spark.read.schema(schema.add("features", VectorUDT())).parquet(path)
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
    )
    model = regression.fit(vectors_df.coalesce(_FIT_TASKS))
    return model.coefficients.toArray(), model.intercept
