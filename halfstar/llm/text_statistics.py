"""Exact word, symbol and repetition counts per text, used by the quality filters."""

import numpy as np
import pandas as pd

from halfstar.llm import ragged
from halfstar.llm.words import Words, byte_class, mix64, span_hashes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5

_SYMBOL = byte_class(rb"[#*$%&|<>]")
# Matches any byte except whitespace and UTF-8 continuation bytes.
_IS_WORD_CHAR_START = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")


def text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute ``STATISTICS`` for texts tokenized on ASCII whitespace; all are 0 for empty text.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by any occurrence of a 5-gram that appears at least twice in the text.
    """
    return {
        "n_words": words.counts,
        "word_chars": ragged.segment_sums(
            _IS_WORD_CHAR_START(words.data), words.byte_offsets
        ),
        "n_symbols": ragged.segment_sums(_SYMBOL(words.data), words.byte_offsets),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends + 1)[:-1]
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    text_indices = np.searchsorted(words.byte_offsets, starts, side="right") - 1
    is_duplicate = pd.Index(
        mix64(span_hashes(words.data, starts, ends)) + mix64(text_indices)
    ).duplicated()
    return np.bincount(text_indices[is_duplicate], minlength=len(words.counts))


def _count_repeated_words(words: Words) -> np.ndarray:
    shingle_starts, hashes = words.shingles(REPEAT_WINDOW)
    is_repeated = pd.Index(hashes + mix64(words.owners[shingle_starts])).duplicated(
        keep=False
    )
    is_covered = ragged.covered(
        shingle_starts[is_repeated], REPEAT_WINDOW, len(words.starts)
    )
    return ragged.segment_sums(is_covered, words.offsets)
