"""Word-based language identification with character n-gram backoff (Jauhiainen et al. 2016).

A word seen in any language during training is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word gets the mean score of its longest n-grams found in the model.
"""

import math
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
)

from halfstar.llm import ragged
from halfstar.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_texts,
    unique_column_name,
    with_text_columns,
)
from halfstar.llm.words import (
    Words,
    code_points,
    letters,
    mix64,
    surround,
    text_hashes,
    window_hashes,
    window_starts,
)
from halfstar.operators.joins import lookup_join
from halfstar.sources.sizes import inherit_size_bound
from halfstar.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    eager_shuffle_cleanup,
)

UNDETERMINED_LANGUAGE = "und"
# Sanity limit: more distinct labels than there are languages means the wrong column was passed.
MAX_LANGUAGES = 8_000

_WORD_ORDER = 0
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE"
# Words missing from the broadcast model are joined in this many passes to reduce peak disk usage.
_N_PASSES = 3


@dataclass(frozen=True)
class Gains:
    """Per-language log frequencies of words (order 0) and n-grams (order 1 and above).

    Row ``i`` of ``rows`` corresponds to ``features[i]`` in the sorted feature hashes. For each
    language containing the feature, it stores the log frequency minus that of an unseen feature.
    """

    features: np.ndarray
    rows: ragged.SparseRows

    @classmethod
    def of(
        cls, hashes: np.ndarray, languages: np.ndarray, gains: np.ndarray
    ) -> "Gains":
        """Build a table from entries that may be unsorted and contain duplicates."""
        sort_indices = np.lexsort((languages, hashes))
        is_first = np.ones(len(sort_indices), bool)
        is_first[1:] = (np.diff(hashes[sort_indices]) != 0) | (
            np.diff(languages[sort_indices]) != 0
        )
        sort_indices = sort_indices[is_first]
        features, lengths = np.unique(hashes[sort_indices], return_counts=True)
        offsets = ragged.lengths_to_offsets(lengths)
        return cls(
            features,
            ragged.SparseRows(offsets, languages[sort_indices], gains[sort_indices]),
        )


@dataclass(frozen=True)
class LanguageScorer:
    """The part of a model that is broadcast to tasks. The ``tables`` have disjoint features."""

    languages: list[str]
    log_priors: np.ndarray
    tables: tuple[Gains, ...]
    max_order: int

    def predict(self, texts: pa.Array) -> Columns:
        """Predict each text's language, assuming the whole model is in memory."""
        words, codes, vocabulary = _distinct_words(texts)
        return self._verdicts(
            self._totals(vocabulary, codes, words.offsets), _has_letter(texts)
        )

    def begin(self, batch: pa.RecordBatch) -> Columns:
        """Score each text's broadcast words into ``totals`` and return the rest as ``text``."""
        words, codes, vocabulary = _distinct_words(batch["text"])
        is_broadcast = self._holds(_hash_features(vocabulary, _WORD_ORDER)[1])
        is_scored = is_broadcast[codes]
        n_scored = ragged.segment_sums(is_scored, words.offsets)
        scored_codes = (np.cumsum(is_broadcast) - 1)[codes[is_scored]]
        totals = self._totals(
            vocabulary.filter(is_broadcast),
            scored_codes,
            ragged.lengths_to_offsets(n_scored),
        )
        unscored = ragged.to_lists(
            vocabulary.take(codes[~is_scored]), words.counts - n_scored
        )
        return {
            "digest": batch["digest"],
            "has_letter": _has_letter(batch["text"]),
            "totals": ragged.to_lists(
                totals.ravel(), np.full(len(batch), len(self.languages))
            ),
            "text": pc.binary_join(unscored, " "),
        }

    def wanted(self, batch: pa.RecordBatch) -> Columns:
        """Return the non-broadcast n-grams that could affect the score of each OOV ``word``."""
        unscored, parts = np.arange(len(batch)), []
        for order in self._orders[1:]:
            word_ids, hashes = _hash_features(batch["text"].take(unscored), order)
            is_broadcast = self._holds(hashes)
            parts.append([unscored[word_ids[~is_broadcast]], hashes[~is_broadcast]])
            unscored = np.delete(unscored, word_ids[is_broadcast])
        word_ids, hashes = np.hstack(parts)
        return {"word": batch["word"].take(word_ids), "feature": hashes}

    def back_off(self, batch: pa.RecordBatch) -> Columns:
        """Compute the gains of OOV words using the n-gram ``entries`` looked up for them."""
        entries = pc.list_flatten(batch["entries"]).flatten()
        rare_gains = Gains.of(*(column.to_numpy() for column in entries))
        scores = replace(self, tables=(*self.tables, rare_gains))._scores(batch["text"])
        word_ids, languages = np.nonzero(scores.T)
        gains = scores[languages, word_ids]
        return {
            "feature": batch["word"].take(word_ids),
            "language": languages,
            "gain": gains,
        }

    def finish(self, batch: pa.RecordBatch) -> Columns:
        """Add the remaining words' ``gains`` to the ``totals`` from ``begin`` and predict."""
        totals = ragged.from_lists(batch["totals"])[0].reshape(len(batch), -1).copy()
        languages, gains = (
            column.to_numpy() for column in batch["gains"].flatten().flatten()
        )
        totals[pc.list_parent_indices(batch["gains"]).to_numpy(), languages] += gains
        return {
            "digest": batch["digest"],
            **self._verdicts(totals, batch["has_letter"]),
        }

    @property
    def _orders(self) -> tuple[int, ...]:
        return _WORD_ORDER, *range(self.max_order, 0, -1)

    def _holds(self, hashes: np.ndarray) -> np.ndarray:
        codes, unique_hashes = pd.factorize(hashes)
        found = [
            ragged.find(table.features, unique_hashes) >= 0 for table in self.tables
        ]
        return np.any(found, axis=0)[codes]

    def _verdicts(self, totals: np.ndarray, has_letter: pa.Array) -> Columns:
        log_odds = totals + self.log_priors
        posterior = 1 / np.exp(log_odds - log_odds.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        top_language = pa.array(self.languages).take(log_odds.argmax(axis=1))
        is_determined = pc.and_(has_letter, self.languages != [UNDETERMINED_LANGUAGE])
        return {
            "lang_pred": pc.if_else(is_determined, top_language, UNDETERMINED_LANGUAGE),
            "score": pc.if_else(is_determined, posterior, 0.0),
        }

    def _totals(
        self, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Sum word scores per text into a matrix of shape ``(n_texts, n_languages)``."""
        scores = self._scores(vocabulary)
        return np.column_stack(
            [ragged.segment_sums(row[codes], offsets, float) for row in scores]
        )

    def _scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return word scores as a matrix of shape ``(n_languages, n_words)``."""
        scores = np.zeros((len(self.languages), len(vocabulary)))
        unscored = np.arange(len(vocabulary))
        for order in self._orders:
            word_ids, hashes = _hash_features(vocabulary.take(unscored), order)
            n_matches = np.zeros(len(unscored), np.int64)
            for table in self.tables:
                rows = ragged.find(table.features, hashes)
                matched_ids = word_ids[rows >= 0]
                gains = table.rows.take(rows[rows >= 0])
                n_matches += np.bincount(matched_ids, minlength=len(unscored))
                np.add.at(
                    scores,
                    (gains.terms, unscored[matched_ids[gains.owners]]),
                    gains.values,
                )
            scores[:, unscored] /= np.maximum(n_matches, 1)
            unscored = unscored[n_matches == 0]
        return scores


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: broadcast frequent features and an optional table of ``rare`` features."""

    scorer: LanguageScorer
    rare: DataFrame | None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, using the full ``text``.

        Null text and text without letters get ``und`` with score 0, as does all text if the model
        had no training data. Text with no known n-gram gets the most common language. Ties go to
        the first language in sort order. All rows are preserved, and existing columns with these
        names are overwritten.

        If the model has rare features, ``docs`` is read twice, so its texts must be deterministic.
        """
        scorer = self.scorer
        spark = docs.sparkSession
        chunk_bytes = self._chunk_bytes
        if self.rare is None:
            return with_text_columns(
                docs, scorer.predict, _PREDICTION_SCHEMA, chunk_bytes
            )

        join_key = unique_column_name(docs, "digest")
        struct_col = unique_column_name(docs, "verdict")
        fields = {name: col(struct_col)[name] for name in ("lang_pred", "score")}

        def compute_predictions() -> DataFrame:
            texts = docs.select("text", _text_digest().alias("digest"))
            schema = (
                "digest BINARY, has_letter BOOLEAN, totals ARRAY<DOUBLE>, text STRING"
            )
            partial_scores = map_texts(
                texts, scorer.begin, schema, chunk_bytes
            ).dropDuplicates(["digest"])
            partial_scores = materialize(
                partial_scores.withColumn("row", monotonically_increasing_id())
            )
            with_gains = partial_scores.drop("text").join(
                self._gains_by_row(partial_scores).hint("merge"), "row", "left"
            )
            predictions = map_batches(
                with_gains, scorer.finish, f"digest BINARY, {_PREDICTION_SCHEMA}"
            )
            return predictions.select(
                col("digest").alias(join_key), struct(*fields).alias(struct_col)
            )

        with eager_shuffle_cleanup(spark):
            predictions = materialize_with_cleanup(spark, compute_predictions)
        joined = lookup_join(
            docs.withColumn(join_key, _text_digest()), predictions, join_key
        )
        return joined.withColumns(fields).drop(join_key, struct_col)

    def _gains_by_row(self, partial_scores: DataFrame) -> DataFrame:
        """Sum the per-language ``gains`` of the unscored words in ``text`` for each ``row``."""
        spark = partial_scores.sparkSession
        texts = partial_scores.select("row", "text")
        gains = self.rare.union(
            materialize_with_cleanup(spark, lambda: self._unseen_gains(texts))
        )

        def sum_pass_gains(turn: int) -> DataFrame:
            schema = "row BIGINT, feature BIGINT, n INT"
            word_counts = map_texts(texts, partial(_count_words_per_row, turn), schema)
            pass_gains = inherit_size_bound(
                gains, gains.where(pmod("feature", lit(_N_PASSES)) == turn)
            )
            grouped = lookup_join(word_counts, pass_gains, "feature", "inner").groupBy(
                "row", "language"
            )
            return materialize(grouped.agg(F.sum(col("n") * col("gain")).alias("gain")))

        sums = reduce(DataFrame.union, map(sum_pass_gains, range(_N_PASSES))).groupBy(
            "row", "language"
        )
        gains_list = collect_list(struct("language", "gain")).alias("gains")
        return sums.agg(F.sum("gain").alias("gain")).groupBy("row").agg(gains_list)

    def _unseen_gains(self, texts: DataFrame) -> DataFrame:
        """Compute backoff gains once per distinct OOV word, with the same columns as ``rare``."""
        scorer = self.scorer
        rare = self.rare.hint("merge")
        words = map_texts(
            texts.select("text"), _extract_vocabulary, "feature BIGINT, text STRING"
        )
        oov_words = words.dropDuplicates(["feature"]).join(rare, "feature", "left_anti")
        oov_words = materialize(oov_words.withColumnRenamed("feature", "word"))
        ngrams = map_texts(oov_words, scorer.wanted, "word BIGINT, feature BIGINT")
        entries = collect_set(struct("feature", "language", "gain")).alias("entries")
        matches = (
            lookup_join(ngrams, self.rare, "feature", "inner")
            .groupBy("word")
            .agg(entries)
        )
        with_entries = oov_words.join(matches.hint("merge"), "word", "left")
        schema = "feature BIGINT, language SHORT, gain DOUBLE"
        chunk_bytes = self._chunk_bytes // 8
        return map_texts(with_entries, scorer.back_off, schema, chunk_bytes)

    @property
    def _chunk_bytes(self) -> int:
        """Chunk size, reduced for many languages as a chunk needs a score per word and language."""
        return min(BATCH_BYTES, 16 * BATCH_BYTES // len(self.scorer.languages))


def fit_language_model(
    docs: DataFrame, max_order: int = 4, max_entries: int = 4_000_000
) -> LanguageModel:
    """Fit a model on all words in ``docs (text, lang)``, skipping rows with a null ``lang``.

    No words or n-grams are pruned. ``max_entries`` only limits the broadcast size and does not
    affect predictions. This budget is split evenly across languages and orders. A feature whose
    mean relative frequency, over the languages that contain it, is below the reciprocal of that
    quota stays in a DataFrame and is looked up with a join.
    """
    labelled = docs.where(col("lang").isNotNull()).select("text", "lang")
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    doc_counts = doc_counts or {UNDETERMINED_LANGUAGE: 1}
    threshold = len(doc_counts) * (max_order + 1) / max_entries

    def compute_gains() -> DataFrame:
        counts = materialize(_count_features(labelled, list(doc_counts), max_order))
        totals = counts.groupBy("language", "order").agg(F.sum("n").alias("total"))
        counts = counts.join(broadcast(totals), ["language", "order"])
        frequency = col("n") / col("total")
        # Smoothing: assume an unseen feature is half as frequent as the rarest one of its order.
        unseen_freqs = counts.groupBy("order").agg(
            (F.min(frequency) / 2).alias("unseen")
        )
        return counts.join(broadcast(unseen_freqs), "order").select(
            "feature",
            "language",
            log(frequency / col("unseen")).cast("float").alias("gain"),
            (avg(frequency).over(Window.partitionBy("feature")) >= threshold).alias(
                "frequent"
            ),
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        entries = materialize_with_cleanup(docs.sparkSession, compute_gains)
    frequent = entries.where("frequent").drop("frequent").toArrow()
    rare = inherit_size_bound(entries, entries.where("NOT frequent").drop("frequent"))
    gains = Gains.of(*(column.to_numpy() for column in frequent.columns))
    log_priors = np.log(list(doc_counts.values())) - math.log(sum(doc_counts.values()))
    scorer = LanguageScorer(list(doc_counts), log_priors, (gains,), max_order)
    return LanguageModel(scorer, None if rare.isEmpty() else rare)


def _text_digest() -> Column:
    """Return the SHA-256 digest of ``text`` for use as a join key, treating null as empty."""
    return unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256))


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _distinct_words(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Return the lowercased words, their dictionary codes and the vocabulary."""
    words = Words.split(pc.utf8_lower(texts), letters)
    encoded = pc.dictionary_encode(words.strings())
    return words, encoded.indices.to_numpy(), encoded.dictionary


def _extract_vocabulary(batch: pa.RecordBatch) -> Columns:
    vocabulary = _distinct_words(batch["text"])[2]
    return {"feature": _hash_features(vocabulary, _WORD_ORDER)[1], "text": vocabulary}


def _count_words_per_row(turn: int, batch: pa.RecordBatch) -> Columns:
    """Count occurrences per ``row`` of each word whose hash is assigned to pass ``turn``."""
    words, codes, vocabulary = _distinct_words(batch["text"])
    hashes = _hash_features(vocabulary, _WORD_ORDER)[1]
    pair_keys = (words.owners * len(hashes) + codes)[hashes[codes] % _N_PASSES == turn]
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    rows, codes = np.divmod(pair_keys, max(len(hashes), 1))
    return {"row": batch["row"].take(rows), "feature": hashes[codes], "n": counts}


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature of ``order``. Spaces mark word boundaries."""
    if order == _WORD_ORDER:
        return np.arange(len(words)), text_hashes(words).view(np.int64)
    chars, offsets = code_points(surround(words, " ", " ") if order > 1 else words)
    starts = window_starts(offsets, order)
    word_ids = ragged.parent_indices(np.diff(offsets))[starts]
    return word_ids, window_hashes(mix64(chars), order)[starts].view(np.int64)


def _count_features(
    labelled: DataFrame, languages: list[str], max_order: int
) -> DataFrame:
    """Return feature counts as ``language, order, feature, n``.

    N-grams are extracted once per distinct word and weighted by the word's count.
    """
    n_languages = len(languages)

    def count_by_language(
        codes: np.ndarray, language: np.ndarray, weights: np.ndarray | None = None
    ) -> tuple:
        group_ids, pair_keys = pd.factorize(
            codes.astype(np.int64) * n_languages + language
        )
        return *np.divmod(pair_keys, n_languages), np.bincount(
            group_ids, weights
        ).astype(np.int64)

    def count_words(batch: pa.RecordBatch) -> Columns:
        words, codes, vocabulary = _distinct_words(batch["text"])
        language = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        codes, language, counts = count_by_language(codes, language[words.owners])
        return {"text": vocabulary.take(codes), "language": language, "n": counts}

    def count_features(batch: pa.RecordBatch) -> Columns:
        language = batch["language"].to_numpy()
        weights = batch["n"].to_numpy()
        parts = []
        for order in range(max_order + 1):
            word_ids, hashes = _hash_features(batch["text"], order)
            codes, unique_hashes = pd.factorize(hashes)
            codes, *language_counts = count_by_language(
                codes, language[word_ids], weights[word_ids]
            )
            parts.append(
                [np.full(len(codes), order), unique_hashes[codes], *language_counts]
            )
        return dict(
            zip(("order", "feature", "language", "n"), np.hstack(parts), strict=True)
        )

    words = map_texts(
        labelled, count_words, "text STRING, language SHORT, n BIGINT", BATCH_BYTES
    )
    words = words.groupBy("text", "language").agg(F.sum("n").alias("n"))
    schema = "language SHORT, order BYTE, feature BIGINT, n BIGINT"
    features = map_texts(words, count_features, schema)
    return features.groupBy("language", "order", "feature").agg(F.sum("n").alias("n"))
