"""Load a SentencePiece model file into the arrays used for encoding and decoding."""

import math
import os
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from halfstar.llm import ragged

DEFAULT_MODEL = "piece_bpe_32k.model"
# The character that represents a space in pieces.
SPACE_MARKER = "▁"
INFINITE_COST = np.float32(math.inf)


@dataclass(frozen=True)
class Merges:
    """The BPE merge steps that build each piece from its characters, lowest cost first.

    A piece's steps start at ``offsets[piece]``. Each step records the current ``leftmost`` and
    ``rightmost`` parts and the cost of the next merge, which is ``INFINITE_COST`` at the last step.
    """

    offsets: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_costs: np.ndarray
    pairs: np.ndarray
    pair_costs: np.ndarray

    @classmethod
    def of(cls, costs: dict[str, float]) -> "Merges":
        """Replay the merges for each piece. A piece that merging cannot produce has no steps."""
        piece_to_index = {piece: index for index, piece in enumerate(costs)}
        histories = [_merge_history(piece, costs, piece_to_index) for piece in costs]
        leftmost, rightmost, next_costs = zip(*chain(*histories), strict=True)
        merge_rules = sorted(
            (
                piece_to_index[piece[:split]] * len(costs)
                + piece_to_index[piece[split:]],
                cost,
            )
            for piece, cost in costs.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_index and piece[split:] in piece_to_index
        )
        return cls(
            ragged.lengths_to_offsets(np.array([len(steps) for steps in histories])),
            np.array(leftmost),
            np.array(rightmost),
            np.array(next_costs, np.float32),
            np.array([pair for pair, _ in merge_rules], np.int64),
            np.array([*(cost for _, cost in merge_rules), INFINITE_COST], np.float32),
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of pieces, when concatenated, encodes to the same two pieces.

        Replays both merge histories together. A pair fails if a merge across the boundary would
        be applied first.
        """
        n_pieces = len(self.offsets) - 1
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = self.offsets[left]
        right = self.offsets[right]
        while len(active):
            boundary_pair = self.rightmost[left] * n_pieces + self.leftmost[right]
            boundary_cost = self.pair_costs[ragged.find(self.pairs, boundary_pair)]
            left_cost = self.next_costs[left]
            right_cost = self.next_costs[right]
            # Break cost ties in favour of the leftmost merge.
            merged = (boundary_cost < left_cost) & (boundary_cost <= right_cost)
            is_valid[active[merged]] = False
            pending = ~merged & (np.minimum(left_cost, right_cost) < INFINITE_COST)
            left_first = (left_cost <= right_cost)[pending]
            active = active[pending]
            left = left[pending] + left_first
            right = right[pending] + ~left_first
        return is_valid


@dataclass(frozen=True)
class PieceModel:
    """A model's normal ``pieces``, with literal spaces, and their ``ids`` and ``costs``.

    ``surfaces`` holds the bytes that each id decodes to. ``joinable`` is indexed by the last byte
    of a character and the first byte of the next, and is true if they are adjacent in any piece.
    ``merges`` is None for a unigram model.
    """

    pieces: pa.StringArray
    ids: np.ndarray
    costs: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.BinaryArray
    joinable: np.ndarray
    merges: Merges | None
    leading_space: bool


def read_model(path: str | None = None) -> PieceModel:
    """Load a local model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The model is serialised with the tasks, so executors do not need a copy of the file.
    """
    if not (path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"give a model's path, or set TOKENIZER_DIR to hold {DEFAULT_MODEL}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return parse_model(file.read_bytes())


def parse_model(content: bytes) -> PieceModel:
    """Parse a BPE or unigram model that uses byte fallback and no text normalisation."""
    proto = ModelProto.FromString(content)
    piece_types = ModelProto.SentencePiece
    _check_supported(proto)
    ids = []
    costs = {}
    byte_ids = np.zeros(256, np.int32)
    surfaces = []
    for token_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(SPACE_MARKER, " ")
            ids.append(token_id)
            costs[piece] = -entry.score
            surfaces.append(piece.encode())
        elif entry.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[3:5]))
            byte_ids[surfaces[-1][0]] = token_id
        else:
            is_unknown = entry.type == piece_types.UNKNOWN
            surfaces.append(
                proto.trainer_spec.unk_surface.encode() if is_unknown else b""
            )
    if not set("".join(costs)) <= costs.keys():
        raise ValueError("every character of a piece must be a piece too")

    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for first, second in {pair for piece in costs for pair in pairwise(piece)}:
        joinable[first.encode()[-1], second.encode()[0]] = True
    return PieceModel(
        pa.array(list(costs)),
        np.array(ids, np.int32),
        np.array(list(costs.values())),
        byte_ids,
        pa.array(surfaces),
        joinable,
        Merges.of(costs) if proto.trainer_spec.model_type == TrainerSpec.BPE else None,
        proto.normalizer_spec.add_dummy_prefix,
    )


def _merge_history(
    piece: str, costs: dict[str, float], piece_to_index: dict[str, int]
) -> list[tuple]:
    parts, steps = list(piece), []
    while True:
        merge_costs = [
            costs.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        cost = min(merge_costs, default=math.inf)
        steps.append((piece_to_index[parts[0]], piece_to_index[parts[-1]], cost))
        if cost == math.inf:
            return [] if merge_costs else steps
        pos = merge_costs.index(cost)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]


def _check_supported(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    piece_types = ModelProto.SentencePiece
    algorithms = (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
    checks = {
        "is neither BPE nor unigram": trainer.model_type not in algorithms,
        "does not fall back to bytes": not trainer.byte_fallback,
        "normalises text": normaliser.precompiled_charsmap
        or normaliser.remove_extra_whitespaces,
        "does not mark the space before a word": trainer.treat_whitespace_as_suffix
        or not normaliser.escape_whitespaces,
        "has user-defined or unused pieces": any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in proto.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the model {' and '.join(errors)}")
