"""Collocations: phrases that occur far more often than their parts would by chance.

A phrase's score is the minimum over its split points. A fixed phrase followed by a common word
therefore scores low, even if its first word alone predicts the rest well.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
)

from halfstar.llm.batches import sanitize_utf8
from halfstar.llm.phrase_tree import MEMORY_BUDGET, PhraseCounts, count_phrases
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.operators.ordering import with_group_row_number
from halfstar.sources.workspace import materialize

UNDETERMINED_LANGUAGE = "und"

# The (text column, count column) pair for each side of a split.
_SIDES = (("head", "l"), ("tail", "r"))


@dataclass(frozen=True)
class CollocationMiner:
    """Ranks each language's phrases of 2 to ``max_words`` words that occur ``min_count`` times.

    Attributes:
        top: maximum number of phrases to return per language.
        subsumed_percent: a phrase is dropped if a longer candidate contains it and has at least
            this percentage of its occurrences, even if that candidate is also dropped.
        memory_budget: see ``count_phrases``, which also defines words and pieces.
    """

    max_words: int = 5
    min_count: int = 100
    top: int = 2000
    subsumed_percent: int = 100
    memory_budget: int = MEMORY_BUDGET

    def mine(self, docs: DataFrame) -> DataFrame:
        """Find the top collocations per language across all of ``docs (text, lang)``.

        Returns ``lang, rank, phrase, a, l, r, n, score, cut``. The language has ``n`` words, and
        the phrase occurs ``a`` times. Its first ``cut`` words occur ``l`` times and the rest ``r``
        times. ``score`` is the minimum of ``1000 * a * n // (l * r)`` over all split points, with
        ties going to the earliest split. Ranks start at 1, ordered by score descending, then ``a``
        descending, then the phrase's UTF-8 bytes.

        Null text is treated as empty and a null language as ``und``. Duplicate rows are all
        counted. Empty input and languages without candidates produce no rows. Extra columns are
        ignored.
        """
        language = coalesce(sanitize_utf8("lang"), lit(UNDETERMINED_LANGUAGE)).alias(
            "lang"
        )
        texts = docs.select(language, "text")
        return self.rank(
            count_phrases(texts, self.max_words, self.min_count, self.memory_budget)
        )

    def rank(self, counts: PhraseCounts) -> DataFrame:
        """Rank phrases as in ``mine``. ``counts`` must include both sides of every split."""
        splits = materialize(_score_phrase_splits(counts))
        # Any subsumed phrase is also subsumed by a one-word extension of itself.
        parts = [
            struct(col(part).alias("part"), col(n).alias("f")) for part, n in _SIDES
        ]
        subsumed = splits.select("lang", "a", inline(array(*parts)))
        subsumed = subsumed.filter(100 * col("a") >= self.subsumed_percent * col("f"))
        subsumed = subsumed.select("lang", col("part").alias("phrase")).distinct()
        min_split = F.min(struct("score", "cut", "l", "r")).alias("weakest")
        phrases = (
            splits.groupBy("lang", "phrase", "a", "n")
            .agg(min_split)
            .select("*", "weakest.*")
        )
        retained = phrases.join(subsumed.hint("merge"), ["lang", "phrase"], "left_anti")
        sort_order = [desc("score"), desc("a"), "phrase"]
        ranked = with_group_row_number(
            materialize(retained.drop("weakest")), "lang", sort_order
        )
        top_phrases = ranked.withColumnRenamed("position", "rank").filter(
            col("rank") <= self.top
        )
        return top_phrases.select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut"
        )


def _score_phrase_splits(counts: PhraseCounts) -> DataFrame:
    """Return ``lang, phrase, a, cut, head, l, tail, r, n, score`` for each split of each phrase."""
    n_words = size(split("phrase", " "))
    split_pos = col("cut")
    phrases = counts.phrases.filter(col("phrase").contains(" ")).withColumnRenamed(
        "n", "a"
    )
    splits = phrases.withColumn(
        "cut", explode(sequence(lit(1), n_words - 1))
    ).withColumns(
        {
            "head": call_function("substring_index", "phrase", lit(" "), split_pos),
            "tail": call_function(
                "substring_index", "phrase", lit(" "), split_pos - n_words
            ),
        }
    )
    df = splits.withColumnRenamed("phrase", "whole")
    for part_col, count_col in _SIDES:
        profile = KeyProfile(
            splits.select("lang", col(part_col).alias("phrase")), "lang", "phrase"
        )
        df = df.withColumnRenamed(part_col, "phrase")
        df = lookup_join(df, counts.phrases, ["lang", "phrase"], profile=profile)
        df = df.withColumnsRenamed({"phrase": part_col, "n": count_col})
    df = lookup_join(df, counts.totals, "lang", profile=KeyProfile(splits, "lang"))
    score = call_function(
        "div",
        _to_decimal("a") * _to_decimal("n") * 1000,
        _to_decimal("l") * _to_decimal("r"),
    )
    scored = df.withColumns({"score": score, "cut": split_pos.cast("long")})
    return scored.withColumnRenamed("whole", "phrase")


def _to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that products can hold up to 38 digits."""
    return col(count_col).cast("decimal(17, 0)")
