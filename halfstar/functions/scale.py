"""The half-star rating scale, with validation and clamping expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, when

# Allowed rating values.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
MIN_RATING = RATING_SCALE[0]
MAX_RATING = RATING_SCALE[-1]


def is_valid_rating() -> Column:
    """Check that both ids are non-null and the rating is on the scale. Never evaluates to null."""
    rating = col("rating")
    return (
        col("user_id").isNotNull()
        & col("item_id").isNotNull()
        & rating.isNotNull()
        & rating.isin(*RATING_SCALE)
    )


def clamp(value: Column, lo: float = MIN_RATING, hi: float = MAX_RATING) -> Column:
    """Clamp ``value`` to ``[lo, hi]``.

    Null and NaN are preserved. ``least`` and ``greatest`` would replace them with a bound, which
    would look like a real prediction.
    """
    return when(value < lo, lo).when((value > hi) & ~isnan(value), hi).otherwise(value)
