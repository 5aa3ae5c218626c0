"""Toxicity scoring by k-nearest neighbours, with the labelled neighbours returned as evidence.

Texts are TF-IDF vectors with one dimension per lowercase word and word stem, and the search is
exact. With plain TF-IDF, neighbours would match a text's topic rather than its tone, so terms
associated with toxic labels are upweighted by a factor of ``DISCRIMINATIVE_WEIGHT`` (Debole and
Sebastiani 2003). Term frequencies are square-root scaled, so the share of discriminative terms in
a vector depends on their density rather than on text length.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    broadcast,
    ceil,
    col,
    expr,
    lit,
    log,
    octet_length,
    struct,
    when,
    xxhash64,
)

from halfstar.functions.columns import sql_array
from halfstar.llm import ragged
from halfstar.llm.batches import (
    BATCH_BYTES,
    CHUNK_BYTES,
    Columns,
    chunks,
    map_texts,
    with_text_columns,
)
from halfstar.llm.block_max import (
    BLOCK_SIZE,
    Block,
    BlockMaxIndex,
    build_inverted_index,
)
from halfstar.llm.corpus import sample_labelled_docs
from halfstar.llm.logistic import LogisticModel, fit_logistic
from halfstar.llm.model_parts import LazyModelPart, store_for_tasks
from halfstar.llm.ragged import SparseRows
from halfstar.llm.words import Words, letters, mix64, span_hashes, to_utf8
from halfstar.operators.ordering import with_row_number
from halfstar.sources.workspace import (
    materialize,
    new_scratch_path,
    scratch_scope,
    eager_shuffle_cleanup,
)

THRESHOLD = 0.7
DISCRIMINATIVE_WEIGHT = 14
SCORE_SCHEMA = (
    "score DOUBLE, evidence ARRAY<STRUCT<"
    "example_id: BIGINT, similarity: DOUBLE, n_votes: INT, toxic_share: DOUBLE>>"
)

_STEM_BYTES = (5, 7)
_N_FOLDS = 5
_FOLD_LABEL_PAIRS = [(fold, label) for fold in range(_N_FOLDS) for label in (0, 1)]
# Votes are weighted by cosine similarity to this power, so 0.84 gets half the weight of 1.
_VOTE_POWER = 4
# Prior weight for the clean class, so distant neighbours alone cannot flag a text as toxic.
_CLEAN_PRIOR = 0.03
# Minimum ratio of a discriminative term's rate in toxic examples to its rate in clean ones.
_MIN_LIFT = 5
# Arrays stored per block: each entry's ID and example counts by fold and label, the posting lists,
# and the indices and values of the term counts other than 1.
_PACKED_DTYPES = {
    "ids": np.int64,
    "tallies": np.int32,
    "terms": np.int32,
    "offsets": np.int32,
    "places": np.int16,
    "repeated": np.int32,
    "counts": np.int32,
}

PackedBlocks = list[dict[str, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """All terms in the examples. A term's ID is the index of its hash in ascending order."""

    terms: LazyModelPart[np.ndarray]

    @property
    def hashes(self) -> np.ndarray:
        """Term hashes, indexed by term ID."""
        return self.terms.value

    def count(self, texts: pa.Array) -> SparseRows:
        """Return term frequencies. Out-of-vocabulary terms get extra IDs, valid within a text."""
        return ragged.stack(list(self.count_in_runs(texts)))

    def count_in_runs(self, texts: pa.Array) -> Iterator[SparseRows]:
        """Yield ``count`` per chunk of whole texts, as it needs about 20x their size in memory."""
        for rows in chunks(pc.binary_length(texts), CHUNK_BYTES):
            yield self._count(texts[rows])

    def _count(self, texts: pa.Array) -> SparseRows:
        text_indices, terms = _terms(texts)
        codes, unique_terms = pd.factorize(terms, sort=True)
        term_ids = ragged.find(self.hashes, unique_terms)
        n_dims = len(self.hashes) + len(unique_terms)
        term_ids = np.where(term_ids < 0, np.arange(len(self.hashes), n_dims), term_ids)
        flat_indices, counts = np.unique(
            text_indices * n_dims + term_ids[codes], return_counts=True
        )
        offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * n_dims)
        return SparseRows(
            offsets, (flat_indices % max(n_dims, 1)).astype(np.int32), counts
        )


def tf_idf(counts: SparseRows, weights: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors. Out-of-vocabulary terms use the last weight."""
    values = (
        np.sqrt(counts.values) * weights[np.minimum(counts.terms, len(weights) - 1)]
    )
    norms = np.sqrt(ragged.segment_sums(values**2, counts.offsets, float))
    return replace(counts, values=(values / norms[counts.owners]).astype(np.float32))


class ExampleIndex:
    """An index of labelled vectors for weighted k-nearest-neighbour voting.

    Examples with identical term counts are deduplicated into one entry with the smallest ID. The
    entry takes one of the ``k`` neighbour slots per example and splits its votes in proportion to
    their labels, so the result does not depend on an arbitrary subset of the duplicates.
    """

    def __init__(
        self, packed_blocks: PackedBlocks, left_out: int, weights: np.ndarray, k: int
    ):
        """Weight the counts from ``_build_packed_blocks``, excluding the ``left_out`` fold."""
        self._weights, self._k = weights, k
        blocks, ids, label_counts = [], [], []
        for arrays in packed_blocks:
            counts_by_fold = arrays["tallies"].reshape(-1, _N_FOLDS, 2)
            ids.append(arrays["ids"])
            label_counts.append(
                counts_by_fold[:, np.arange(_N_FOLDS) != left_out].sum(axis=1)
            )
            blocks.append(
                _build_normalised_block(arrays, weights, label_counts[-1].any(axis=1))
            )
        # Append a sentinel entry with no examples for neighbour slots the search leaves empty.
        n_clean, n_toxic = np.vstack([*label_counts, [0, 0]]).T
        self._index = BlockMaxIndex(blocks)
        self._ids = np.concatenate([*ids, [0]])
        self._sizes = n_clean + n_toxic
        self._shares = n_toxic / np.maximum(n_clean + n_toxic, 1)

    def vote(self, counts: Iterable[SparseRows]) -> tuple[np.ndarray, pa.Array]:
        """Return each text's toxic share of the weighted votes and the contributing neighbours."""
        vectors = ragged.stack([tf_idf(chunk, self._weights) for chunk in counts])
        entries, similarities = self._index.search(vectors, self._k)
        n_votes = np.diff(
            np.minimum(self._sizes[entries].cumsum(axis=1), self._k), prepend=0
        )
        weights = n_votes * similarities**_VOTE_POWER / self._k
        shares = self._shares[entries]
        toxic_share = (weights * shares).sum(axis=1) / (
            weights.sum(axis=1) + _CLEAN_PRIOR
        )
        has_votes = n_votes > 0
        neighbours = pa.StructArray.from_arrays(
            [
                self._ids[entries][has_votes],
                np.minimum(similarities[has_votes], 1),
                n_votes[has_votes],
                shares[has_votes],
            ],
            ["example_id", "similarity", "n_votes", "toxic_share"],
        )
        return toxic_share, ragged.to_lists(neighbours, has_votes.sum(axis=1))


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples and the calibration model that maps their votes to a probability.

    Attributes:
        idf, telling: IDF weights and discriminative-term bitmasks; see
            ``_inverse_document_frequencies`` and ``_build_vocabulary``.
        blocks: posting lists with raw term counts, which each task weights locally.
    """

    vocabulary: Vocabulary
    idf: LazyModelPart[np.ndarray]
    telling: LazyModelPart[np.ndarray]
    blocks: LazyModelPart[PackedBlocks]
    k: int
    calibration: LogisticModel | None = None
    _weighed: dict[int, ExampleIndex] = field(
        default_factory=dict, init=False, repr=False
    )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and ``evidence``, its neighbours.

        Scores whole texts in one pass without a shuffle. A text that shares no term with any
        example, such as a null or empty one, gets no evidence and the zero-vote baseline score.
        Identical texts get equal scores to single precision. All rows are retained, and existing
        ``score`` and ``evidence`` columns are overwritten.
        """
        # Each search densifies a block's frequent terms once, so amortize that over a full batch.
        return with_text_columns(docs, self._score, SCORE_SCHEMA, BATCH_BYTES)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows that score below ``threshold`` or have no evidence, with all input columns."""
        scored = self.score(docs.select(struct("*").alias("row"), "text"))
        is_toxic = (col("score") >= threshold) & (F.size("evidence") > 0)
        return scored.where(~is_toxic).select("row.*")

    def _score(self, texts: pa.Array) -> Columns:
        votes, evidence = self._vote(texts, left_out=_N_FOLDS)
        return {
            "score": self.calibration.probability(votes[:, None]),
            "evidence": evidence,
        }

    def _vote_on_fold(self, examples: pa.RecordBatch) -> Columns:
        votes, _ = self._vote(examples["text"], left_out=examples["fold"][0].as_py())
        return {"vote": votes, "label": examples["label"]}

    def _vote(self, texts: pa.Array, left_out: int) -> tuple[np.ndarray, pa.Array]:
        if left_out not in self._weighed:
            idf = self.idf.value
            is_discriminative = self.telling.value >> left_out & 1
            weights = np.where(is_discriminative, DISCRIMINATIVE_WEIGHT * idf, idf)
            self._weighed[left_out] = ExampleIndex(
                self.blocks.value, left_out, weights, self.k
            )
        return self._weighed[left_out].vote(self.vocabulary.count_in_runs(texts))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 5,
    max_examples: int = 20_000,
    max_bytes: int = 128 << 20,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    The model samples at most ``max_examples`` labelled documents and ``max_bytes`` of their text,
    which bounds per-task memory. The vocabulary contains every term in the sample, with document
    frequencies computed over all ``docs``. Out-of-vocabulary terms get a document frequency of 1.
    Calibration is cross-fitted: each example is scored against the other folds, using
    discriminative terms selected from those folds only. Without labels, every score is 0.5.

    The vocabulary and index are stored in the shared scratch directory and have the same lifetime
    as materialized tables.
    """
    scratch_dir = new_scratch_path(docs.sparkSession)
    with scratch_scope(docs.sparkSession), eager_shuffle_cleanup(docs.sparkSession):
        sample = materialize(sample_labelled_docs(docs, labels, "toxic", max_examples))
        sample = _with_folds(sample, max_bytes)
        vocabulary, discriminative_masks = _build_vocabulary(
            sample, f"{scratch_dir}/terms"
        )
        idf = _inverse_document_frequencies(
            docs, vocabulary, f"{scratch_dir}/frequencies"
        )
        blocks = _build_packed_blocks(sample, vocabulary, f"{scratch_dir}/blocks")
        model = ToxicityModel(vocabulary, idf, discriminative_masks, blocks, k)
        by_fold = sample.repartitionById(_N_FOLDS, col("fold").cast("int"))
        out_of_fold_votes = map_texts(
            by_fold, model._vote_on_fold, "vote DOUBLE, label INT"
        ).toArrow()
    votes, toxic = (column.to_numpy() for column in out_of_fold_votes.columns)
    return replace(model, calibration=fit_logistic(votes[:, None], toxic))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word, and of each stem shorter than its word."""
    words = Words.split(pc.utf8_lower(texts), letters)
    text_indices = [words.owners]
    hashes = [words.hashes]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        text_indices.append(words.owners[long_words])
        hashes.append(
            span_hashes(
                words.data, words.starts[long_words], words.starts[long_words] + length
            )
        )
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _with_folds(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Limit a bounded sample to ``max_bytes`` of text and add ``fold`` and ``weight`` columns.

    Examples with the same MinHash share a fold, and their weights sum to 1 per label. Otherwise
    every word of a heavily duplicated toxic text would appear discriminative.
    """

    def compute_minhash(texts: pa.Array) -> Columns:
        words = Words.split(pc.utf8_lower(texts), letters)
        shingle_starts, hashes = words.shingles(4)
        min_hashes = mix64(ragged.segment_sums(words.hashes, words.offsets, np.uint64))
        np.minimum.at(min_hashes, words.owners[shingle_starts], hashes)
        return {"family": min_hashes.view(np.int64)}

    with_sizes = sample.withColumns(
        {"draw": xxhash64("doc_id"), "n_bytes": octet_length("text")}
    )
    metadata = (
        with_text_columns(with_sizes, compute_minhash, "family BIGINT")
        .drop("text")
        .toArrow()
        .to_pandas()
    )
    metadata = metadata.sort_values("draw")
    metadata = metadata[metadata.n_bytes.fillna(0).cumsum() <= max_bytes]
    group_sizes = metadata.groupby(["family", "label"]).doc_id.transform("size")
    folds = {
        "doc_id": metadata.doc_id,
        "fold": metadata.family % _N_FOLDS,
        "weight": 1 / group_sizes,
    }
    return sample.join(
        broadcast(sample.sparkSession.createDataFrame(pa.table(folds))), "doc_id"
    )


def _build_vocabulary(
    sample: DataFrame, path: str
) -> tuple[Vocabulary, LazyModelPart[np.ndarray]]:
    """Build the vocabulary and a discriminative-term bitmask for each term ID.

    Bit ``i`` is set if the term is discriminative with fold ``i`` held out. Bit ``_N_FOLDS`` is set
    if it is discriminative on the full sample.
    """
    count_cols = [f"n_{fold}_{label}" for fold, label in _FOLD_LABEL_PAIRS]

    def count_examples(batch: pa.RecordBatch) -> Columns:
        text_indices, terms = _terms(batch["text"])
        codes, unique_terms = pd.factorize(terms)
        codes, text_indices = np.divmod(
            pd.unique(codes * len(batch) + text_indices), len(batch)
        )
        fold_label_ids = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        weights = batch["weight"].to_numpy()[text_indices]
        n_bins = len(_FOLD_LABEL_PAIRS) * len(unique_terms)
        counts = np.bincount(
            fold_label_ids[text_indices] * len(unique_terms) + codes, weights, n_bins
        )
        return {
            "term": unique_terms,
            **dict(
                zip(count_cols, np.split(counts, len(_FOLD_LABEL_PAIRS)), strict=True)
            ),
        }

    schema = ", ".join(["term BIGINT", *(f"{name} DOUBLE" for name in count_cols)])
    counts_by_term = map_texts(sample, count_examples, schema).groupBy("term")
    weight_sums = dict(sample.groupBy(struct("fold", "label")).sum("weight").collect())

    def is_discriminative(left_out: int) -> Column:
        train_folds = [fold for fold in range(_N_FOLDS) if fold != left_out]
        doc_freqs = [
            expr("+".join(f"n_{fold}_{label}" for fold in train_folds))
            for label in (0, 1)
        ]
        label_totals = [
            sum(weight_sums.get((fold, label), 0) for fold in train_folds)
            for label in (0, 1)
        ]
        return _is_discriminative(*doc_freqs, *label_totals)

    bitmask = sum(
        when(is_discriminative(fold), 1 << fold).otherwise(0)
        for fold in range(_N_FOLDS + 1)
    )
    totals = counts_by_term.agg(*[F.sum(name).alias(name) for name in count_cols])
    terms = materialize(totals.select("term", bitmask.cast("byte").alias("bits")))
    load_terms = store_for_tasks(terms.orderBy("term"), path)
    vocabulary = Vocabulary(
        LazyModelPart(load_terms, lambda table: table["term"].to_numpy())
    )
    discriminative_masks = LazyModelPart(
        load_terms, lambda table: np.append(table["bits"].to_numpy(), np.int8(0))
    )
    return vocabulary, discriminative_masks


def _is_discriminative(
    clean: Column, toxic: Column, n_clean: float, n_toxic: float
) -> Column:
    """Check whether a term's lift and label log-likelihood ratio both exceed their thresholds.

    The log-likelihood threshold grows with the sample size, since more terms could pass by chance.
    """
    if not (n_clean and n_toxic):
        return lit(False)
    n_examples = n_clean + n_toxic
    log_likelihood_ratio = sum(
        when(
            count > 0, count * log(count / (clean + toxic) * n_examples / size)
        ).otherwise(0.0)
        for count, size in ((clean, n_clean), (toxic, n_toxic))
    )
    return (toxic * n_clean > _MIN_LIFT * clean * n_toxic) & (
        log_likelihood_ratio > math.log(n_examples)
    )


def _build_packed_blocks(
    sample: DataFrame, vocabulary: Vocabulary, path: str
) -> LazyModelPart[PackedBlocks]:
    """Build the posting lists for each block, serialized as the arrays in ``_PACKED_DTYPES``.

    Entries are sorted by label and most frequent term, which clusters texts by language.
    """

    def pack_block(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("position")
        (term_ids, lengths), (counts, _) = map(
            ragged.from_lists, (entries["axes"], entries["counts"])
        )
        terms, postings = build_inverted_index(
            SparseRows(ragged.lengths_to_offsets(lengths), term_ids, counts)
        )
        repeated = np.flatnonzero(postings.values > 1)
        arrays = [
            entries["id"].to_numpy(),
            ragged.from_lists(entries["tallies"])[0],
            terms,
        ]
        arrays += [
            postings.offsets,
            postings.terms,
            repeated,
            postings.values[repeated],
        ]
        with_dtypes = zip(arrays, _PACKED_DTYPES.values(), strict=True)
        return pa.table(
            [[array.astype(dtype).tobytes()] for array, dtype in with_dtypes],
            list(_PACKED_DTYPES),
        )

    def count_terms(texts: pa.Array) -> Columns:
        counts = vocabulary.count(texts)
        lengths = np.diff(counts.offsets)
        return {
            "axes": ragged.to_lists(counts.terms, lengths),
            "counts": ragged.to_lists(counts.values, lengths),
        }

    term_counts = with_text_columns(
        sample, count_terms, "axes ARRAY<INT>, counts ARRAY<INT>"
    )
    fold_label_counts = sql_array(
        f"count_if(fold = {fold} AND label = {label})"
        for fold, label in _FOLD_LABEL_PAIRS
    )
    deduplicated = term_counts.groupBy("axes", "counts").agg(
        F.min("doc_id").alias("id"),
        F.max("label").alias("label"),
        fold_label_counts.alias("tallies"),
    )
    top_term = array_max(arrays_zip("counts", "axes"))["axes"]
    ordered = with_row_number(deduplicated, ["label", top_term, F.size("axes"), "id"])
    blocks = ordered.withColumn("block", ceil(col("position") / BLOCK_SIZE)).groupBy(
        "block"
    )
    packed_blocks = blocks.applyInArrow(
        pack_block, ", ".join(f"{name} BINARY" for name in _PACKED_DTYPES)
    )
    return LazyModelPart(store_for_tasks(packed_blocks, path), _unpack_blocks)


def _unpack_blocks(table: pa.Table) -> PackedBlocks:
    """Return the stored blocks in deterministic order, as zero-copy views of the table."""
    blocks = [
        {
            name: to_utf8(batch[name].slice(row, 1))[0].view(dtype)
            for name, dtype in _PACKED_DTYPES.items()
        }
        for batch in table.to_batches()
        for row in range(len(batch))
    ]
    return sorted(blocks, key=lambda arrays: arrays["ids"].tobytes())


def _build_normalised_block(
    arrays: dict[str, np.ndarray], weights: np.ndarray, is_present: np.ndarray
) -> Block:
    """Build a block of L2-normalised TF-IDF vectors, with zero vectors for absent entries."""
    terms = arrays["terms"]
    offsets = arrays["offsets"]
    entry_indices = arrays["places"]
    values = weights[terms].repeat(np.diff(offsets[:-1])).astype(float)
    values[arrays["repeated"]] *= np.sqrt(arrays["counts"])
    norms = np.sqrt(np.bincount(entry_indices, values**2, len(is_present)))
    values *= (is_present / np.maximum(norms, np.finfo(np.float32).tiny))[entry_indices]
    return Block(len(is_present), terms, SparseRows(offsets, entry_indices, values))


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: Vocabulary, path: str
) -> LazyModelPart[np.ndarray]:
    """Compute the IDF of each vocabulary term, plus a final value for out-of-vocabulary terms."""

    def count_documents(batch: pa.RecordBatch) -> Columns:
        vocab_size = len(vocabulary.hashes)
        term_ids = np.concatenate(
            [chunk.terms for chunk in vocabulary.count_in_runs(batch["text"])]
        )
        counts = np.bincount(term_ids, minlength=vocab_size + 1)[: vocab_size + 1]
        counts[vocab_size] = len(batch)
        return {"axis": np.flatnonzero(counts), "n": counts[counts > 0]}

    def compute_idf(totals: pa.Table) -> np.ndarray:
        frequencies = np.ones(len(vocabulary.hashes) + 1)
        frequencies[totals["axis"].to_numpy()] = totals["n"].to_numpy()
        n_documents, frequencies[-1] = frequencies[-1], 1
        return np.log1p(n_documents / frequencies).astype(np.float32)

    partial_counts = map_texts(
        docs.select("text"), count_documents, "axis INT, n BIGINT", BATCH_BYTES
    )
    totals = partial_counts.groupBy("axis").agg(F.sum("n").alias("n"))
    return LazyModelPart(store_for_tasks(totals, path), compute_idf)
