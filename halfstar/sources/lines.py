"""Parsing of headerless ``::``-separated rating and catalogue lines.

Every function takes a batch or streaming DataFrame with a ``raw_line`` column. The CSV reader
cannot be used because quotes are literal characters in these files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, split, struct, when

SEPARATOR = "::"

# Whitespace allowed around a number. Casts ignore it.
_PADDING = r"[ \t\r]*+"
# Eighteen digits always fit in a BIGINT.
_INTEGER = "[0-9]{1,18}"
_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
# String forms of 0.5, 1, ..., 5. Matching before the cast rejects 3.5000000000000000001.
_HALF_STAR_RATING = r"0*(?:[1-5](?:\.0+)?|[0-4]\.50*)"


def is_rating_line() -> Column:
    """Check that ``raw_line`` is ``user::item::rating::ts`` with valid ids and a valid rating."""
    fields_pattern = "".join(
        _pad_pattern(pattern) + SEPARATOR
        for pattern in (_INTEGER, _INTEGER, _HALF_STAR_RATING)
    )
    line = col("raw_line")
    return line.isNotNull() & line.rlike(rf"(?s)\A{fields_pattern}(?!.*{SEPARATOR})")


def parse_valid_ratings(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse valid lines into ``passthrough_cols`` plus typed fields. Invalid timestamps are null."""
    split_df = lines_df.filter(is_rating_line()).withColumn("pieces", _split_raw_line())
    return split_df.select(*passthrough_cols, *_parse_rating_fields())


def classify_ratings(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse valid lines into typed fields and wrap invalid rows in a ``rejected`` struct.

    ``passthrough_cols`` come first in the output.
    """
    split_df = lines_df.withColumn("pieces", when(is_rating_line(), _split_raw_line()))
    rejected = when(col("pieces").isNull(), struct(*lines_df.columns))
    return split_df.select(
        *passthrough_cols, *_parse_rating_fields(), rejected.alias("rejected")
    )


def get_rejected_ratings(lines_df: DataFrame) -> DataFrame:
    """Return the lines ``parse_valid_ratings`` drops, with the first failed rule as ``reason``."""
    reason = (
        when(_matches(coalesce("raw_line", lit("")), ""), "blank")
        .when(size("fields") != 4, "field_count")
        .when(~_matches(get("fields", 0), _INTEGER), "bad_user")
        .when(~_matches(get("fields", 1), _INTEGER), "bad_item")
        .when(~_matches(get("fields", 2), _DECIMAL), "bad_rating")
        .otherwise("off_scale")
    )
    rejected_df = lines_df.filter(~is_rating_line()).withColumn(
        "fields", split("raw_line", SEPARATOR)
    )
    return rejected_df.select(*lines_df.columns, reason.alias("reason"))


def parse_items(lines_df: DataFrame) -> DataFrame:
    """Add ``item_id, title, genres`` to every catalogue line.

    Lines are split on the first two separators, so any others stay in ``genres``. Missing fields
    become empty strings, text is never trimmed, and an unparseable id becomes null.
    """
    return lines_df.withColumn("fields", split("raw_line", SEPARATOR, 3)).select(
        *lines_df.columns,
        _parse_integer(get("fields", 0)).alias("item_id"),
        coalesce(get("fields", 1), lit("")).alias("title"),
        coalesce(get("fields", 2), lit("")).alias("genres"),
    )


def _split_raw_line() -> Column:
    # The first three fields of a valid line contain no colon. Splitting on a single colon avoids
    # running a regex per line, but yields an empty token for each separator.
    return split("raw_line", ":", 7)


def _parse_rating_fields() -> list[Column]:
    user, item, rating, ts = (get("pieces", index) for index in (0, 2, 4, 6))
    return [
        user.try_cast("long").alias("user_id"),
        item.try_cast("long").alias("item_id"),
        rating.try_cast("double").alias("rating"),
        _parse_integer(ts).alias("ts"),
    ]


def _pad_pattern(pattern: str) -> str:
    return f"{_PADDING}{pattern}{_PADDING}"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{_pad_pattern(pattern)}\z")


def _parse_integer(text: Column) -> Column:
    return when(_matches(text, _INTEGER), text.try_cast("long"))
