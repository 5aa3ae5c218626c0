"""Comparisons between ratings tables by id membership and full-row equality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, every, lit

from halfstar.operators.joins import join_user_and_item
from halfstar.operators.ordering import repeat_rows
from halfstar.session import run_concurrently
from halfstar.sources.workspace import materialize


def with_known_flags(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Add ``known_user`` and ``known_item`` flags for whether each id appears in ``reference``."""

    def build_id_lookup(key: str, flag_col: str) -> DataFrame:
        return materialize(reference.select(key).distinct()).withColumn(
            flag_col, lit(True)
        )

    users, items = run_concurrently(
        df.sparkSession,
        lambda: build_id_lookup("user_id", "known_user"),
        lambda: build_id_lookup("item_id", "known_item"),
    )
    return join_user_and_item(df, users, items).fillna(
        False, ["known_user", "known_item"]
    )


def filter_known_ids(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Keep rows whose user and item both appear in ``reference``, not necessarily as a pair."""
    flagged = with_known_flags(df, reference)
    return flagged.filter(col("known_user") & col("known_item")).select(*df.columns)


def rows_absent_from(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return rows not in ``other``, preserving duplicates; null equals null and NaN equals NaN.

    Duplicates are counted before the single shuffle and expanded after it, so heavily duplicated
    rows cost no more to compare than any others.
    """
    left = df.withColumn("_mine", lit(True))
    right = other.select(*df.columns, lit(False).alias("_mine"))
    grouped = left.union(right).groupBy(*df.columns)
    counts = grouped.agg(
        every("_mine").alias("_only_mine"), count("*").alias("_copies")
    )
    return repeat_rows(counts.filter("_only_mine"), col("_copies"), "_copy").select(
        *df.columns
    )
