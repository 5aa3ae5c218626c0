"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofweek,
    floor,
    month,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
# The last second of 2099. Larger values are usually milliseconds sent by mistake.
LAST_PLAUSIBLE_TS = 4_102_444_799


def is_plausible_ts() -> Column:
    """Check that ``ts``, in Unix seconds, falls in 1970 to 2099. Null if ``ts`` is null."""
    return col("ts").between(0, LAST_PLAUSIBLE_TS)


def rating_day() -> Column:
    """Return the UTC date of ``ts``, or null if ``ts`` is null or out of range."""
    return when(is_plausible_ts(), _utc_date(col("ts")))


def received_day() -> Column:
    """Return the UTC date of an event's ``received_at``."""
    return _utc_date(unix_seconds("received_at"))


def calendar_periods(day: Column | str) -> dict[str, Column]:
    """Return a date's year, month (1 to 12) and weekday (Sunday 1 to Saturday 7), keyed by unit."""
    return {"year": year(day), "month": month(day), "weekday": dayofweek(day)}


def _utc_date(epoch_seconds: Column) -> Column:
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))
