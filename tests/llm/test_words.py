import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, repeat, unhex

from halfstar.llm import ragged
from halfstar.llm.batches import BATCH_BYTES, chunks, with_text_columns
from halfstar.llm.suffix_array import SuffixArray
from halfstar.llm.words import NOT_SPACE, Words, letters, text_hashes
from tests.llm import brute_force

ALPHABET = "ab \n\t\x00é\u0301漢😀.7"
texts = st.lists(st.none() | st.text(ALPHABET, max_size=40), max_size=8)
no_deadline = settings(deadline=None)


def group_words_by_text(words: Words) -> list[list[str]]:
    return ragged.to_lists(words.strings(), words.counts).to_pylist()


@no_deadline
@given(texts)
def test_word_splitting_matches_reference_patterns(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert group_words_by_text(Words.split(array, NOT_SPACE)) == list(
        map(brute_force.spaced_words, texts)
    )
    expected = [regex.findall(r"[\p{L}\p{M}]+", text or "") for text in texts]
    assert group_words_by_text(Words.split(array, letters)) == expected


def test_hash_depends_on_every_byte_and_its_position():
    base = "abcdefgh" * 5
    variants = {base[:i] + "\x00" + base[i + 1 :] for i in range(41)}
    variants |= {base[:i] for i in range(41)}
    variants |= {
        "abcdefgh12345678ABCDEFGH",
        "abcdefghABCDEFGH12345678",
        "\x00",
        "\x00\x00",
    }
    hashes = text_hashes(pa.array(2 * sorted(variants)))
    assert len(set(hashes)) == len(variants)
    np.testing.assert_array_equal(*np.split(hashes, 2))


def test_chunks_cover_each_row_once_without_splitting_rows():
    assert chunks(pa.array([4, None, 5, 90, 3, 3]), 10) == [
        slice(0, 4),
        slice(4, 5),
        slice(5, 6),
    ]


@no_deadline
@given(
    st.lists(st.sampled_from([1, 2, 1 << 30]), max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_suffix_array_finds_all_occurrences(symbols, depth, data):
    pattern_strategy = st.lists(
        st.sampled_from([1, 2, 3, 1 << 30]), min_size=1, max_size=depth
    )
    patterns = data.draw(st.lists(pattern_strategy, min_size=1, max_size=5))
    index = SuffixArray.build(np.array(symbols, np.int32), depth)
    match_bounds = index.find(
        np.concatenate(patterns), ragged.lengths_to_offsets(list(map(len, patterns)))
    )
    for pattern, low, high in zip(patterns, *match_bounds, strict=True):
        expected = [
            i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.order[low:high]) == expected


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    result = with_text_columns(corrupt_df, lambda batch: {"seen": batch}, "seen STRING")
    assert result.select("seen").first().seen == "a\ufffdb"


def test_python_batches_of_long_texts_respect_byte_limit(spark):
    docs = spark.range(0, 40, numPartitions=1).select(
        repeat(lit("x"), 1 << 20).alias("text")
    )
    batch_sizes = with_text_columns(
        docs, lambda batch: {"n": [len(batch)] * len(batch)}, "n INT", 1 << 30
    )
    assert batch_sizes.agg(count("*"), F.max("n")).first() == (40, BATCH_BYTES >> 20)
