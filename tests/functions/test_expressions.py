import math
from datetime import date

from pyspark.sql.functions import array, col

from halfstar.functions.columns import ceil_div
from halfstar.functions.films import genre_tags, release_year
from halfstar.functions.scale import clamp, is_valid_rating
from halfstar.functions.times import calendar_periods, rating_day
from halfstar.sources.workspace import create_local_dataframe
from tests.support import assert_rows_equal


def assert_expression_results(spark, schema: str, expression, cases: dict) -> None:
    df = create_local_dataframe(spark, [(value,) for value in cases], schema)
    assert_rows_equal(df.select("*", expression), cases.items())


def test_release_year(spark):
    cases = {
        "Delta (1984) (2004)": 1984,
        "2301 Kettles (1968)": 1968,
        "(0007) Early": 7,
        "Span (2004-2006)": None,
        "Padded ( 1999)": None,
        "Long (19999)": None,
        "Wide (１９９９)": None,
        None: None,
    }
    assert_expression_results(spark, "title STRING", release_year(), cases)


def test_genre_tags(spark):
    cases = {
        " Drama ||Drama|drama": ["Drama", "drama"],
        "A\t|B": ["A\t", "B"],
        "": [],
        None: None,
    }
    assert_expression_results(spark, "genres STRING", genre_tags(), cases)


def test_clamp_preserves_null_and_nan(spark):
    cases = {-1.0: 0.5, 3.2: 3.2, 7.0: 5.0, None: None, math.nan: math.nan}
    assert_expression_results(spark, "x DOUBLE", clamp(col("x")), cases)


def test_is_valid_rating_never_returns_null(spark):
    rows = [(0, -1, 0.5), (None, 1, 3.0), (1, None, 3.0)]
    rows += [(1, 1, rating) for rating in (None, math.nan, 3.3)]
    df = create_local_dataframe(
        spark, rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE"
    )
    assert_rows_equal(df.select(is_valid_rating()), [(True,)] + [(False,)] * 5)


def test_rating_day_is_in_utc(spark):
    cases = {
        86_399: date(1970, 1, 1),
        4_102_444_799: date(2099, 12, 31),
        -1: None,
        2**62: None,
    }
    assert_expression_results(spark, "ts BIGINT", rating_day(), cases)


def test_calendar_periods_at_unix_epoch(spark):
    assert_expression_results(
        spark,
        "ts BIGINT",
        array(*calendar_periods(rating_day()).values()),
        {0: [1970, 1, 5]},
    )


def test_ceil_div_is_exact_beyond_float_precision(spark):
    assert_expression_results(
        spark, "n BIGINT", ceil_div(col("n"), 10), {0: 0, 30: 3, 10**18 + 1: 10**17 + 1}
    )
