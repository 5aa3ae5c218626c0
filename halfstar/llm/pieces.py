"""SentencePiece encoding and decoding, using a lattice built with a suffix array.

Texts are split at boundaries that no piece can span, and each batch's distinct segments are
concatenated and indexed. A binary search per piece finds all of its occurrences at once. These form
the lattice edges, which are sorted by position and relaxed from left to right.

In a unigram model, an edge's cost is its piece's negated score. A BPE model has no total cost to
minimise, but its encoding is the only path on which every adjacent pair of pieces also encodes to
itself. A BPE edge therefore has zero cost if its piece forms such a pair with the previous one, and
is rejected otherwise. In both cases the ids match those from the ``sentencepiece`` library.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from halfstar.llm import ragged
from halfstar.llm.batches import BATCH_BYTES, Columns, chunks, with_text_columns
from halfstar.llm.piece_model import SPACE_MARKER, Merges, PieceModel
from halfstar.llm.suffix_array import SuffixArray
from halfstar.llm.words import code_points, from_utf8, mix64, surround, to_utf8

# Limit the working arrays, which take on the order of 100 bytes per character and 50 per id.
_LATTICE_BYTES = 1 << 17
_DECODE_BATCH_SIZE = 1 << 17
_CACHE_SLOTS = 1 << 18
_NO_PIECE = -1


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for the full ``text``, without a shuffle.

    An empty text has no ids; a null text has null ids and 0 tokens. With ``verify``, the ids are
    decoded again and ``round_trip`` records whether the result equals the text. It does unless the
    text contains U+2581, which SentencePiece treats as a space. Ties are broken as in
    SentencePiece. All rows are preserved, and existing columns with these names are overwritten.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = encode_texts(model, texts)
        columns = {"token_ids": ids, "n_tokens": pc.list_value_length(ids).fill_null(0)}
        if verify:
            columns["round_trip"] = pc.equal(decode_ids(model, ids), texts).fill_null(
                True
            )
        return columns

    schema = "token_ids ARRAY<INT>, n_tokens BIGINT" + (
        ", round_trip BOOLEAN" if verify else ""
    )
    # Process whole batches, because the lattice covers only their distinct segments.
    return with_text_columns(docs, encode_batch, schema, BATCH_BYTES)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``, or null if they are null or any id is out of vocabulary.

    Control ids decode to an empty string, and invalid UTF-8 to the replacement character.
    """

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return decode_ids(model, token_ids)

    return encoded.withColumn("text", decode_udf("token_ids"))


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    normalised = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
    if model.leading_space:
        normalised = pc.if_else(
            pc.equal(normalised, ""), "", surround(normalised, " ", "")
        )
    data, offsets = to_utf8(normalised)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = ~model.joinable.ravel()[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)

    segments = pc.dictionary_encode(from_utf8(data, boundaries))
    distinct = segments.dictionary
    pair_cache = model.merges and _PiecePairCache(model.merges)
    batches = chunks(pc.binary_length(distinct), _LATTICE_BYTES)
    encoded = pa.concat_arrays(
        [_encode_segments(model, distinct[batch], pair_cache) for batch in batches]
    )
    ids = encoded.take(segments.indices)
    id_offsets = ids.offsets.take(np.searchsorted(boundaries, offsets))
    return pa.ListArray.from_arrays(id_offsets, ids.values, mask=texts.is_null())


def decode_ids(model: PieceModel, token_ids: pa.Array) -> pa.Array:
    """Decode each list of token ids to text."""
    batches = chunks(pc.list_value_length(token_ids), _DECODE_BATCH_SIZE)
    return pa.concat_arrays(
        [_decode_batch(model, token_ids[batch]) for batch in batches]
    )


def _decode_batch(model: PieceModel, token_ids: pa.Array) -> pa.StringArray:
    lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
    offsets = ragged.lengths_to_offsets(lengths)
    out_of_vocab = (ids < 0) | (ids >= len(model.surfaces))
    valid_rows = token_ids.is_valid().to_numpy(zero_copy_only=False) & (
        ragged.segment_sums(out_of_vocab, offsets) == 0
    )
    data, byte_offsets = to_utf8(model.surfaces.take(np.where(out_of_vocab, 0, ids)))
    dummy_prefix = " " if model.leading_space else ""
    texts = [
        (
            str(data[start:stop], "utf-8", "replace").removeprefix(dummy_prefix)
            if is_valid
            else None
        )
        for (start, stop), is_valid in zip(
            pairwise(byte_offsets[offsets]), valid_rows, strict=True
        )
    ]
    return pa.array(texts, pa.string())


class _PiecePairCache:
    """A fixed-size, direct-mapped cache of ``Merges.stay_apart`` results."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._pairs = np.full(_CACHE_SLOTS, -1)
        self._apart = np.zeros(_CACHE_SLOTS, bool)

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each ``right`` piece may follow ``left``. Any may follow ``_NO_PIECE``."""
        pairs = (left.astype(np.int64) << 32) | right
        slots = mix64(pairs).view(np.int64) & (_CACHE_SLOTS - 1)
        allowed = self._apart[slots] | (left == _NO_PIECE)
        misses = np.flatnonzero((self._pairs[slots] != pairs) & (left != _NO_PIECE))
        if len(misses):
            distinct, codes = np.unique(pairs[misses], return_inverse=True)
            allowed[misses] = self._merges.stay_apart(
                distinct >> 32, distinct & 0xFFFFFFFF
            )[codes]
            self._pairs[slots[misses]], self._apart[slots[misses]] = (
                pairs[misses],
                allowed[misses],
            )
        return allowed


def _encode_segments(
    model: PieceModel, segments: pa.Array, pair_cache: _PiecePairCache | None
) -> pa.ListArray:
    """Encode each segment as token ids, using byte fallback for out-of-vocabulary characters."""
    codepoints, offsets = code_points(segments)
    patterns, pattern_offsets = code_points(model.pieces)
    lengths = np.diff(pattern_offsets)
    pieces, starts = _find_lattice_edges(codepoints, patterns, pattern_offsets)

    # There is one lattice node after each character; a segment's start node is implicit.
    positions = ragged.ranges(0, np.diff(offsets))
    end_nodes = starts + lengths[pieces] - 1
    is_valid = positions[end_nodes] >= lengths[pieces] - 1
    if model.merges:
        is_valid &= (np.diff(model.merges.offsets) > 0)[pieces]
    end_positions = positions[end_nodes[is_valid]]
    edges = np.flatnonzero(is_valid)[
        np.argsort(_downcast(end_positions), kind="stable")
    ]
    prev_nodes = np.where(positions[starts] > 0, starts - 1, len(codepoints))

    best = np.full(len(codepoints) + 1, _NO_PIECE)
    costs = np.zeros(len(codepoints) + 1)
    longest = np.zeros(len(codepoints), np.int64)
    for start, stop in pairwise(ragged.lengths_to_offsets(np.bincount(end_positions))):
        step_edges = edges[start:stop]
        piece = pieces[step_edges]
        prev_node = prev_nodes[step_edges]
        end_node = end_nodes[step_edges]
        if pair_cache:
            is_best = pair_cache.allowed(best[prev_node], piece)
        else:
            path_costs, costs[end_node] = costs[prev_node] + model.costs[piece], np.inf
            np.minimum.at(costs, end_node, path_costs)
            # Break cost ties in favour of the path with the longest final piece.
            spans = np.where(path_costs == costs[end_node], lengths[piece], 0)
            np.maximum.at(longest, end_node, spans)
            is_best = spans == longest[end_node]
        best[end_node[is_best]] = piece[is_best]
    return _backtrack_ids(model, segments, best[:-1], offsets)


def _find_lattice_edges(
    codepoints: np.ndarray, patterns: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return the pattern index and start position of every match in ``codepoints``."""
    present = np.bincount(codepoints, minlength=patterns.max() + 1) > 0
    symbols = np.where(present, np.cumsum(present), -1).astype(np.int32)
    index = SuffixArray.build(symbols[codepoints], int(np.diff(offsets).max()))
    low, high = index.find(symbols[patterns], offsets)
    return (
        ragged.parent_indices(high - low),
        index.order[ragged.ranges(low, high - low)],
    )


def _backtrack_ids(
    model: PieceModel, segments: pa.Array, best: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Backtrack from each segment's end, following the ``best`` piece ending at each character."""
    lengths = np.append(pc.utf8_length(model.pieces), 1)
    on_path = np.zeros(len(best), bool)
    cursors = offsets[1:] - 1
    starts = offsets[:-1]
    while len(cursors):
        on_path[cursors] = True
        cursors = cursors - lengths[best[cursors]]
        cursors, starts = cursors[cursors >= starts], starts[cursors >= starts]

    data, byte_offsets = to_utf8(segments)
    is_lead_byte = (data & 0xC0) != 0x80
    char_indices = np.cumsum(is_lead_byte) - 1
    is_unknown = best[char_indices] == _NO_PIECE
    ids = np.where(is_unknown, model.byte_ids[data], model.ids[best[char_indices]])
    emitted = is_unknown | (is_lead_byte & on_path[char_indices])
    return ragged.to_lists(ids[emitted], ragged.segment_sums(emitted, byte_offsets))


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest dtype that fits the values, which may let NumPy use radix sort."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))
