"""Document quality scoring from text and site signals, using hierarchical empirical Bayes.

A classifier on text shape features gives each document a likelihood ratio. The other documents
on its site provide the prior: each host shrinks toward the corpus, and each path toward its host.
The shrinkage strength for sparse sites is estimated from the between-site variance.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_parse_url,
)

from halfstar.llm import ragged
from halfstar.llm.batches import Columns, with_text_columns
from halfstar.llm.corpus import sample_labelled_docs
from halfstar.llm.logistic import fit_logistic, sigmoid_column
from halfstar.llm.text_statistics import text_statistics
from halfstar.llm.words import NOT_SPACE, Words, byte_class, mix64
from halfstar.operators.joins import lookup_join
from halfstar.sources.workspace import materialize

THRESHOLD = 0.5

# Uppercase letters, digits and punctuation.
_BYTE_CLASSES = [
    byte_class(pattern) for pattern in (rb"[A-Z]", rb"[0-9]", rb"[!-/:-@[-`{-~]")
]
_N_FEATURES = len(_BYTE_CLASSES) + 7
# Clip probabilities away from 0 and 1 so the text score and site prior can outweigh each other.
_PROBABILITY_EPSILON = 1e-3
_MIN_CORRELATION = 1e-9


def url_levels(url: Column) -> list[Column]:
    """Return a URL's lowercase host (null if missing) and first directory (empty if missing)."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return [lower(host), regexp_extract(path, "^/([^/]*)/", 1)]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    max_examples: int = 50_000,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, site, text_score, site_prior, score, kept`` for ``docs (doc_id, text)``.

    ``levels`` defines the site hierarchy from the top down, e.g. ``url_levels``; null is a valid
    grouping value. The text classifier trains on at most ``max_examples`` rows of
    ``labels.quality`` and predicts 0.5 if there are none. Site statistics cover all documents.
    Null text is treated as empty. Duplicate rows are counted and retained, and extra input columns
    are ignored. A document that scores exactly ``threshold`` is kept.
    """
    site = array(
        *[struct(level).cast("struct<name: string>")["name"] for level in levels]
    )
    site_docs = docs.select("doc_id", "text", site.alias("site"))
    featurized = materialize(
        with_text_columns(site_docs, _text_shape_features, "shape ARRAY<DOUBLE>").drop(
            "text"
        )
    )

    sample = sample_labelled_docs(featurized, labels, "quality", max_examples, "shape")
    sample = sample.toArrow().sort_by("doc_id")
    features = ragged.from_lists(sample["shape"])[0].reshape(-1, _N_FEATURES)
    classifier = fit_logistic(features, sample["label"].to_numpy(), ridge=1.0)

    log_odds = classifier.log_odds(*[col("shape")[i] for i in range(_N_FEATURES)])
    text_scores = featurized.select(
        "doc_id", "site", sigmoid_column(log_odds).alias("text_score")
    )
    return pool_by_site(text_scores, len(levels)).withColumn(
        "kept", col("score") >= threshold
    )


def pool_by_site(text_scores: DataFrame, n_levels: int) -> DataFrame:
    """Add ``site_prior`` and the combined ``score`` to any classifier's ``text_score``.

    ``site`` is an array of ``n_levels`` names. A site's quality has a beta prior centred on its
    parent's quality. The prior is leave-one-out to avoid counting a document's own text twice.
    """
    sums = [F.sum(name).alias(name) for name in ("n", "good")]
    doc_stats = text_scores.select(
        "site", lit(1).alias("n"), col("text_score").alias("good")
    )
    leaf_stats = materialize(doc_stats.groupBy("site").agg(*sums))
    global_mean = leaf_stats.agg(F.sum("good") / F.sum("n")).first()[0]
    global_mean = lit(THRESHOLD if global_mean is None else global_mean)

    def compute_prior(excluded_n: int, excluded_good: Column | int) -> Column:
        def shrink(parent_mean: Column, site: Column) -> Column:
            strength = site["strength"]
            return (site["good"] - excluded_good + strength * parent_mean) / (
                site["n"] - excluded_n + strength
            )

        return aggregate("ancestry", global_mean, shrink)

    sites = None
    for depth in range(1, n_levels + 1):
        level_stats = leaf_stats.groupBy(F.slice("site", 1, depth).alias("site")).agg(
            *sums
        )
        if sites is None:
            empty_ancestry = array().cast(
                "array<struct<n: bigint, good: double, strength: double>>"
            )
            level_stats = level_stats.withColumn("ancestry", empty_ancestry)
        else:
            level_stats = level_stats.withColumn(
                "parent", F.slice("site", 1, depth - 1)
            )
            level_stats = lookup_join(
                level_stats, sites.withColumnRenamed("site", "parent"), "parent"
            )
        site_stats = struct(
            "n",
            "good",
            lit(_prior_strength(level_stats, compute_prior(0, 0))).alias("strength"),
        )
        sites = materialize(
            level_stats.select(
                "site", array_append("ancestry", site_stats).alias("ancestry")
            )
        )

    pooled = lookup_join(text_scores, sites, "site").withColumn(
        "site_prior", compute_prior(1, col("text_score"))
    )
    log_odds = (
        _logit(col("text_score")) - _logit(global_mean) + _logit(col("site_prior"))
    )
    return pooled.withColumn("score", sigmoid_column(log_odds)).drop("ancestry")


def _prior_strength(level_stats: DataFrame, parent_mean: Column) -> float:
    """Estimate the parent prior's pseudo-count using the beta-binomial method of moments."""
    n = col("n").cast("double")
    variance = _clip_probability(parent_mean) * (1 - _clip_probability(parent_mean))
    excess_variance = (col("good") / n - parent_mean) ** 2 - variance / n
    correlation = (
        level_stats.where(n > 1)
        .agg(F.sum(excess_variance) / F.sum(variance * (1 - 1 / n)))
        .first()[0]
    )
    return 1 / min(max(correlation or 0.0, _MIN_CORRELATION), 0.5) - 1


def _clip_probability(probability: Column) -> Column:
    return least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )


def _logit(probability: Column) -> Column:
    return log(_clip_probability(probability) / (1 - _clip_probability(probability)))


def _text_shape_features(texts: pa.Array) -> Columns:
    """Compute language-independent features: character classes, repetition and length."""
    words = Words.split(texts, NOT_SPACE)
    counts = text_statistics(words)
    n_words = words.counts + 1
    n_bytes = np.diff(words.byte_offsets)
    keys = mix64(words.hashes) + mix64(words.owners)
    features = [
        *(
            ragged.segment_sums(predicate(words.data), words.byte_offsets) / n_bytes
            for predicate in _BYTE_CLASSES
        ),
        counts["n_symbols"] / n_words,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"]
        / ragged.segment_sums(words.data == ord("\n"), words.byte_offsets),
        ragged.segment_sums(pd.Index(keys).duplicated(), words.offsets) / n_words,
        ragged.segment_sums(np.append(False, keys[1:] == keys[:-1]), words.offsets)
        / n_words,
        np.log1p(counts["word_chars"] / n_words),
        np.log(n_words),
    ]
    lengths = np.full(len(texts), _N_FEATURES)
    return {"shape": ragged.to_lists(np.column_stack(features).ravel(), lengths)}
