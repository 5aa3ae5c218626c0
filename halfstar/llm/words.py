"""Vectorized tokenization, shingling and 64-bit hashing for Arrow arrays of texts."""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm import ragged

BytePredicate = Callable[[np.ndarray], np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_LANE_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def byte_class(pattern: bytes) -> BytePredicate:
    """Build a predicate for bytes that match a regex character class."""
    table = bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))
    return lambda data: np.frombuffer(bytearray(data).translate(table), bool)


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII bytes.
NOT_ASCII_PUNCTUATION = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_ASCII_LETTER = byte_class(rb"[A-Za-z]")


def letters(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that encode letters or combining marks in any script."""
    is_letter = _ASCII_LETTER(data)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    points = _decode_code_points(data[non_ascii_indices])
    lookup = np.bincount(points) > 0
    lookup[lookup] = [
        unicodedata.category(chr(p))[0] in "LM" for p in np.flatnonzero(lookup)
    ]
    is_letter[non_ascii_indices] = np.repeat(
        lookup[points], 2 + (points >= 0x800) + (points >= 0x10000)
    )
    return is_letter


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's offset. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets; the inverse of ``to_utf8``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each text's offset. Nulls are treated as empty."""
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return _decode_code_points(to_utf8(texts)[0]), ragged.lengths_to_offsets(lengths)


def surround(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a constant prefix and suffix to each text. Nulls are treated as empty."""
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()).fill_null(""), suffix, ""
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(_LANE_BYTES, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)])

    long_spans = np.flatnonzero(lengths > _LANE_BYTES)
    n_extra_lanes = (lengths[long_spans] - 1) // _LANE_BYTES
    lane_offsets = _LANE_BYTES * ragged.ranges(1, n_extra_lanes)
    lane_lengths = np.minimum(
        np.repeat(lengths[long_spans], n_extra_lanes) - lane_offsets, _LANE_BYTES
    )
    lane_hashes = mix64(
        lanes[np.repeat(starts[long_spans], n_extra_lanes) + lane_offsets]
        & _LANE_MASKS[lane_lengths]
    )
    lane_hashes = mix64(lane_hashes + lane_offsets.view(np.uint64))
    hashes[long_spans] += ragged.segment_sums(
        lane_hashes, ragged.lengths_to_offsets(n_extra_lanes), np.uint64
    )
    return hashes + lengths.astype(np.uint64)


def text_hashes(texts: pa.Array) -> np.ndarray:
    """Hash each text in full. Nulls are treated as empty."""
    data, offsets = to_utf8(texts)
    return span_hashes(data, offsets[:-1], offsets[1:])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position; ``values`` must be hashes."""
    hashes = values.copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += values[step:]
    return mix64(hashes)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` values that fits within one list."""
    return ragged.ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words stored as byte spans.

    ``data`` holds the texts, each followed by a newline. The bytes of text ``i`` start at
    ``byte_offsets[i]`` and its words start at ``offsets[i]``.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, is_word_byte: BytePredicate) -> "Words":
        """Tokenize into maximal runs of bytes matching ``is_word_byte``. Nulls have no words."""
        data, byte_offsets = to_utf8(surround(texts, "", "\n"))
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return ragged.parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every ``width``-word shingle within a text."""
        shingle_starts = window_starts(self.offsets, width)
        return shingle_starts, window_hashes(self.hashes, width)[shingle_starts]

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.StringArray:
        """Return the selected words (all by default) as strings."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        return from_utf8(
            self.data[ragged.ranges(starts, lengths)],
            ragged.lengths_to_offsets(lengths),
        )


def _decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
