"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.sources.workspace import create_local_dataframe

# Edge cases that every operator must handle: null, blank, no letters, non-Latin scripts,
# control characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "!!! 123 ###",
    "one",
    "Zwölf Boxkämpfer 漢字かな 😀 İstanbul\u00a0x e\u0301",
    "nul\x00byte \x7f \ufeff end\n\n",
    "x" * 5_000,
]


def random_words(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    vocab_rng = random.Random(alphabet)
    rng = random.Random(seed)
    vocab = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 11)))
        for _ in range(800)
    ]
    return rng.choices(vocab, [1 / (5 + rank) for rank in range(len(vocab))], k=n_words)


def random_sentence(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(random_words(seed, n_words, alphabet))


def make_near_duplicates(seed: int, n_words: int, n_copies: int) -> list[str]:
    """Generate near-duplicate texts, each a lightly edited copy of an earlier one."""
    rng = random.Random(seed)
    variants = [random_words(seed, n_words)]
    for _ in range(n_copies):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 2)):
            position = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[position : position + rng.randint(0, 1)] = rng.choices(
                "uvw", k=rng.randint(0, 2)
            )
        variants.append(words)
    # Drop some variants to break similarity chains and remove texts similar to all the others.
    return [" ".join(words) for words in variants if rng.random() < 0.7]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id BIGINT, text STRING")


def labels(spark: SparkSession, label_col: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, f"doc_id BIGINT, {label_col} INT")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "_fields _identity identity row key size label fold score spans shard slot weight group "
        "n_words token_ids lang_pred kept site host copies"
    )
    return df.withColumns(
        {name: lit(name) for name in [*column_names.split(), "with.dot"]}
    )
