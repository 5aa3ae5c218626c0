"""Exact top-k search by dot product over a block-max inverted index (Ding and Suel 2011)."""

from collections.abc import Iterable
from dataclasses import replace
from itertools import pairwise

import numpy as np

from halfstar.llm import ragged
from halfstar.llm.ragged import SparseRows

BLOCK_SIZE = 2048
# Maximum number of queries per batch, which bounds the size of the score matrices.
_QUERY_BATCH_SIZE = 1024
# Approximate cost of scoring one posting, measured in dense multiplications.
_DENSE_SPEEDUP = 500
_MAX_DENSE_TERMS = 2048
# Posting lists densified per batch. Unbatched, the index arrays would be larger than the output.
_LIST_BATCH_SIZE = 64
# Postings scored per batch, sized to fit in the CPU cache.
_POSTING_BATCH_SIZE = 1 << 15


class BlockMaxIndex:
    """An inverted index of non-negative vectors, split into blocks with per-term maximum weights.

    Rows are numbered consecutively across blocks, and score bounds are tightest when similar rows
    share a block. Weights and dot products use single precision.
    """

    def __init__(self, blocks: Iterable["Block"]):
        self._blocks = list(blocks)
        self._firsts = ragged.lengths_to_offsets(
            [block.n_rows for block in self._blocks]
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their dot products for each query, highest score first.

        If fewer than ``k`` rows have a positive score, the result is padded with row -1.
        """
        batches = np.array_split(
            np.arange(len(queries)), 1 + len(queries) // _QUERY_BATCH_SIZE
        )
        spans = pairwise(ragged.lengths_to_offsets([len(batch) for batch in batches]))
        rows, scores = zip(
            *(self._search(queries.between(*s), k) for s in spans), strict=True
        )
        return np.concatenate(rows), np.concatenate(scores)

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Score each query's highest-bound block, then any block that could beat its k-th score."""
        terms, codes = _factorize_terms(queries.terms)
        encoded = SparseRows(
            queries.offsets, codes, queries.values.astype(np.float32, copy=False)
        )
        list_ids = [
            ragged.find(block.terms, terms).astype(np.int32) for block in self._blocks
        ]
        bounds = np.zeros((len(self._blocks) + 1, len(queries)))
        for i, block in enumerate(self._blocks):
            term_bounds = encoded.values * block.maxima[list_ids[i]][codes]
            bounds[i] = ragged.segment_sums(term_bounds, encoded.offsets, np.float32)

        top_rows = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k), np.float32)
        best_blocks = bounds.argmax(axis=0)
        for is_first_pass in (True, False):
            for i, block in enumerate(self._blocks):
                is_active = ((best_blocks == i) == is_first_pass) & (
                    bounds[i] > top_scores[:, -1]
                )
                if len(query_ids := np.flatnonzero(is_active)):
                    scores = block.products(encoded.take(query_ids), list_ids[i])
                    _update_top_k(
                        top_scores, top_rows, query_ids, scores, self._firsts[i]
                    )
                    del scores
        return top_rows, top_scores.astype(float)


class Block:
    """Posting lists for up to 32,767 rows. List ``i`` holds the rows containing ``terms[i]``.

    ``terms`` is sorted. A trailing empty list is the sentinel for terms not in the block.
    """

    def __init__(self, n_rows: int, terms: np.ndarray, postings: SparseRows):
        self.n_rows, self.terms = n_rows, terms
        self._postings = replace(
            postings, values=postings.values.astype(np.float32, copy=False)
        )
        maxima = np.maximum.reduceat(self._postings.values, postings.offsets[:-2])
        self.maxima = np.append(maxima, np.float32(0))

    def products(self, queries: SparseRows, list_ids: np.ndarray) -> np.ndarray:
        """Compute all query-row dot products. ``list_ids`` maps query terms to posting lists.

        Posting lists shared by many queries are densified and scored in one matrix multiplication.
        """
        lengths = np.diff(self._postings.offsets)[list_ids]
        costs = np.bincount(queries.terms, minlength=len(list_ids)) * lengths
        hot_ids = np.flatnonzero(costs * _DENSE_SPEEDUP > len(queries) * self.n_rows)
        hot_ids = hot_ids[np.argsort(-costs[hot_ids])[:_MAX_DENSE_TERMS]]
        scores = _dense_columns(queries, hot_ids, len(list_ids)) @ self._spread(
            list_ids[hot_ids]
        )

        lengths[hot_ids] = 0
        idx = np.flatnonzero((lengths > 0)[queries.terms])
        n_postings = lengths.astype(np.int16)[queries.terms[idx]]
        idx = idx[np.argsort(n_postings, kind="stable")]
        n_entries = np.bincount(n_postings)
        starts = self._postings.offsets[list_ids[queries.terms[idx]]]
        bounds = np.cumsum(n_entries)
        offsets = (queries.owners[idx] * self.n_rows)[:, None]
        values = queries.values[idx, None]
        # Process posting lists of equal length together, as the rows of a matrix.
        for length in np.flatnonzero(n_entries).tolist():
            row_ids = _runs(self._postings.terms, length)
            step = 1 + _POSTING_BATCH_SIZE // length
            weights = _runs(self._postings.values, length)
            for start in range(bounds[length - 1], bounds[length], step):
                batch = slice(start, min(start + step, bounds[length]))
                flat_idx = row_ids[starts[batch]].astype(np.int64)
                addends = weights[starts[batch]]
                flat_idx += offsets[batch]
                addends *= values[batch]
                np.add.at(scores.reshape(-1), flat_idx.reshape(-1), addends.reshape(-1))
        return scores

    def _spread(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the given posting lists as the rows of a dense matrix."""
        dense = np.zeros((len(list_ids), self.n_rows), np.float32)
        for start in range(0, len(list_ids), _LIST_BATCH_SIZE):
            batch = self._postings.take(list_ids[start : start + _LIST_BATCH_SIZE])
            dense[start:].reshape(-1)[
                batch.owners * self.n_rows + batch.terms
            ] = batch.values
        return dense


def build_inverted_index(rows: SparseRows) -> tuple[np.ndarray, SparseRows]:
    """Build the sorted terms and posting lists for a ``Block`` of these rows."""
    order = np.argsort(rows.terms, kind="stable")
    terms, lengths = np.unique(rows.terms, return_counts=True)
    offsets = ragged.lengths_to_offsets(np.append(lengths, 0)).astype(np.int32)
    row_ids = rows.owners[order].astype(np.int16)
    return terms.astype(np.int32), SparseRows(offsets, row_ids, rows.values[order])


def _factorize_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms in ascending order and the inverse indices, without sorting."""
    term_to_code = np.zeros(terms.max(initial=0) + 1, np.int64)
    term_to_code[terms] = 1
    distinct = np.flatnonzero(term_to_code)
    term_to_code[distinct] = np.arange(len(distinct))
    return distinct.astype(np.int32), term_to_code[terms]


def _dense_columns(queries: SparseRows, terms: np.ndarray, n_terms: int) -> np.ndarray:
    """Return the query weights for the given terms as a dense matrix."""
    # Map all other terms to one extra column, which is dropped from the result.
    term_to_col = np.full(n_terms, len(terms), np.int32)
    term_to_col[terms] = np.arange(len(terms))
    dense = np.zeros((len(queries), len(terms) + 1), np.float32)
    flat_idx = np.repeat(
        np.arange(len(queries)) * (len(terms) + 1), np.diff(queries.offsets)
    )
    flat_idx += term_to_col[queries.terms]
    dense.reshape(-1)[flat_idx] = queries.values
    return dense[:, :-1]


def _runs(values: np.ndarray, length: int) -> np.ndarray:
    """Return a sliding window view whose row ``i`` is ``values[i : i + length]``."""
    shape = (len(values) - length + 1, length)
    return np.ndarray(shape, values.dtype, values, strides=values.strides * 2)


def _update_top_k(
    top_scores: np.ndarray,
    top_rows: np.ndarray,
    query_ids: np.ndarray,
    scores: np.ndarray,
    offset: int,
) -> None:
    """Merge a block's scores into the top-k results in place, one row per query per iteration."""
    while len(query_ids):
        row_ids = scores.argmax(axis=1)
        max_scores = scores[np.arange(len(query_ids)), row_ids]
        is_better = max_scores > top_scores[query_ids, -1]
        query_ids = query_ids[is_better]
        row_ids = row_ids[is_better]
        scores = scores[is_better]
        scores[np.arange(len(query_ids)), row_ids] = 0
        top_scores[query_ids, -1], top_rows[query_ids, -1] = (
            max_scores[is_better],
            offset + row_ids,
        )
        order = np.argsort(-top_scores[query_ids], axis=1, kind="stable")
        for array in (top_scores, top_rows):
            array[query_ids] = np.take_along_axis(array[query_ids], order, 1)
