"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict patterns produce the base spans. Loose patterns generate additional, overlapping candidates,
which boosted trees classify by format and context. Inference over a corpus is a single projection
of built-in SQL functions, with no shuffle and no Python on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    create_map,
    decode,
    encode,
    explode,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from halfstar.llm.boosting import BoostedTrees
from halfstar.llm.logistic import LogisticModel, calibrate, sigmoid_column
from halfstar.llm.pii_examples import N_FOLDS
from halfstar.llm.pii_patterns import (
    PII_KINDS,
    find_candidate_spans,
    find_strict_spans,
    span_of,
)
from halfstar.llm.spans import let, merge_overlaps, with_covered

# Candidate decision thresholds, and a sentinel threshold that rejects every span.
_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)
_UNREACHABLE_THRESHOLD = 2.0
# Hold out one in this many examples from training, for threshold selection.
_HOLDOUT_EVERY = 4


class PrecisionRecall(NamedTuple):
    """Precision and recall of the candidate span classifier."""

    precision: float
    recall: float

    @classmethod
    def of(cls, predictions: np.ndarray, labels: np.ndarray) -> Self:
        """Compute both metrics from predictions and labels. A zero denominator gives 0."""
        n_true_pos = int(labels[predictions].sum())
        return cls(
            n_true_pos / max(int(predictions.sum()), 1),
            n_true_pos / max(int(labels.sum()), 1),
        )

    @property
    def f1(self) -> float:
        """The harmonic mean of precision and recall."""
        return 2 * self.precision * self.recall / (self.precision + self.recall or 1)


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated boosted-tree classifier with a probability threshold for each PII kind.

    ``unseen_accuracy`` holds the out-of-fold precision and recall at each kind's threshold.
    """

    trees: BoostedTrees
    calibration: LogisticModel
    thresholds: Mapping[str, float]
    unseen_accuracy: Mapping[str, PrecisionRecall]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_precision: float = 0.97,
        max_candidates: int = 100_000,
    ) -> Self:
        """Train on ``examples (text, spans)``, e.g. ``pii_examples.generate_synthetic_examples``.

        A candidate is positive if it equals an annotated span. Other candidates are dropped if
        contained in one, and negative otherwise. At most ``max_candidates`` are sampled by hash.

        Calibration is cross-fitted over the ``fold`` column, which defaults to a hash of the text.
        If folds share no format, the probabilities account for formats absent from training. A
        kind's threshold must reach ``min_precision`` on the holdout set, or the kind adds no spans.
        The qualifying threshold with the best combined holdout and out-of-fold F1 is selected.
        """
        if "fold" not in examples.columns:
            examples = examples.withColumn("fold", pmod(F.hash("text"), lit(N_FOLDS)))
        candidates = examples.withColumn(
            "match", explode(find_candidate_spans(col("text")))
        )
        is_exact_match = array_contains(
            transform("spans", span_of), span_of(col("match"))
        )
        is_contained = expr(
            "exists(spans, s -> s.start <= match.start AND match.end <= s.end) IS TRUE"
        )
        rows = (
            candidates.filter(is_exact_match | ~is_contained)
            .select(
                xxhash64("text").alias("draw"),
                "fold",
                "match.kind",
                "match.features",
                is_exact_match.eqNullSafe(True).cast("int").alias("label"),
            )
            .orderBy("draw", "fold", "kind", "features", "label")
            .take(max_candidates)
        )
        if not rows:
            raise ValueError("the examples hold no candidate to learn from")
        text_hashes, folds, kinds, features, labels = map(
            np.array, zip(*rows, strict=True)
        )

        def fit_trees_excluding(excluded: np.ndarray) -> BoostedTrees:
            unique_features, inverse = np.unique(
                features[~excluded], axis=0, return_inverse=True
            )
            n_positive = np.bincount(inverse, labels[~excluded])
            return BoostedTrees.fit(unique_features, n_positive, np.bincount(inverse))

        oof_log_odds = np.zeros(len(labels))
        for fold in np.unique(folds):
            oof_log_odds[folds == fold] = fit_trees_excluding(folds == fold).predict(
                features[folds == fold]
            )
        is_holdout = text_hashes % _HOLDOUT_EVERY == 0
        trees = fit_trees_excluding(is_holdout)
        calibration = calibrate(oof_log_odds, labels)
        probs, oof_probs = (
            calibration.probability(log_odds[:, None])
            for log_odds in (trees.predict(features), oof_log_odds)
        )

        def choose_threshold(kind_mask: np.ndarray) -> float:
            holdout_mask, scores = kind_mask & is_holdout, {}
            for threshold in _THRESHOLDS:
                holdout_metrics = PrecisionRecall.of(
                    probs[holdout_mask] >= threshold, labels[holdout_mask]
                )
                oof_metrics = PrecisionRecall.of(
                    oof_probs[kind_mask] >= threshold, labels[kind_mask]
                )
                if holdout_metrics.precision >= min_precision:
                    scores[threshold] = holdout_metrics.f1 + oof_metrics.f1
            return max(scores, key=scores.get, default=_UNREACHABLE_THRESHOLD)

        thresholds = {kind: choose_threshold(kinds == kind) for kind in PII_KINDS}
        metrics_by_kind = {
            kind: PrecisionRecall.of(
                oof_probs[kinds == kind] >= threshold, labels[kinds == kind]
            )
            for kind, threshold in thresholds.items()
        }
        return cls(trees, calibration, thresholds, metrics_by_kind)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``spans``, the PII found in the full ``text``. Null or empty text has no spans.

        Each has ``kind``, ``start``, ``end``, ``probability`` and ``is_base``, sorted by start.
        Base spans are always included. An accepted candidate is added unless another span contains
        it. All rows are preserved, and an existing ``spans`` column is overwritten.
        """
        return docs.withColumn("spans", self.spans(col("text")))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with a placeholder like ``<EMAIL>``, preserving nulls.

        Overlapping spans are merged and take the kind of the first.
        """
        text = col("text")
        return docs.withColumn(
            "text", let(self.spans(text), lambda spans: _replace(text, spans))
        )

    def spans(self, text: Column) -> Column:
        """Build the column expression for the spans that ``find`` adds."""

        def to_sortable_span(
            span: Column, is_base: bool, probability: Column
        ) -> Column:
            return struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                lit(not is_base).alias("is_added"),
                span["end"].alias("end"),
                span["kind"].alias("kind"),
                probability.alias("probability"),
            )

        def score_candidate(match: Column) -> Column:
            log_odds = self.calibration.log_odds(self.trees.log_odds(match["features"]))
            return to_sortable_span(match, False, sigmoid_column(log_odds))

        def to_output_span(span: Column) -> Column:
            scored = span_of(span).withField("probability", span["probability"])
            return scored.withField("is_base", ~span["is_added"])

        thresholds = create_map(
            *[lit(x) for entry in self.thresholds.items() for x in entry]
        )
        base_spans = transform(
            find_strict_spans(text), lambda span: to_sortable_span(span, True, lit(1.0))
        )
        candidates = transform(find_candidate_spans(text), score_candidate)
        candidates = F.filter(
            candidates, lambda span: span["probability"] >= thresholds[span["kind"]]
        )
        spans = with_covered(sort_array(concat(base_spans, candidates)))
        spans = F.filter(
            spans, lambda span: ~span["is_added"] | (span["end"] > span["covered"])
        )
        return transform(spans, to_output_span)


def _replace(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing in UTF-32 to avoid a linear scan to each offset."""

    def encode_utf32(value: Column) -> Column:
        return encode(value, "UTF-32")

    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        part = substring(encoded, 4 * start + 1, 4 * (end - start))
        # Decoding strips one leading byte order mark, so prepend one to keep the slice intact.
        return decode(concat(encode_utf32(lit("\N{BYTE ORDER MARK}")), part), "UTF-32")

    def redact_text(encoded: Column, merged: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            prefix = decode_slice(
                encoded, coalesce(get(merged, i - 1)["end"], lit(0)), span["start"]
            )
            return concat(prefix, lit("<"), upper(span["kind"]), lit(">"))

        tail = decode_slice(encoded, array_max(merged["end"]), length(text))
        return concat(array_join(transform(merged, redact_segment), ""), tail)

    encoded = encode_utf32(make_valid_utf8(text))
    redacted = let(
        encoded,
        lambda data: let(
            merge_overlaps(spans), lambda merged: redact_text(data, merged)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
