"""Column expressions for parsing film titles and genre strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    regexp_extract,
    split,
    transform,
    trim,
)

# Genres compared in reports and used to build user profiles.
MAIN_GENRES = (
    "Drama",
    "Film-Noir",
    "Mystery",
    "Horror",
    "Comedy",
    "Children",
    "Thriller",
    "Romance",
)


def release_year(title: Column | str = "title") -> Column:
    """Extract the first four-digit number in parentheses from a title, or null if there is none."""
    return regexp_extract(title, r"\(([0-9]{4})\)", 1).try_cast("int")


def genre_tags(genres: Column | str = "genres") -> Column:
    """Split a ``|``-separated genre string into distinct, trimmed, non-empty tags."""
    tags = transform(split(genres, r"\|"), lambda tag: trim(tag))
    return array_distinct(array_remove(tags, ""))
