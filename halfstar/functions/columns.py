"""General-purpose column expressions shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    expr,
    inline,
    lit,
    sqrt,
    struct,
)


def literal_array(numbers: Sequence[int] | Sequence[float]) -> Column:
    """Build an array literal of finite numbers in a single JVM call, regardless of length."""
    literals = (
        f"{number}{'L' if isinstance(number, int) else 'D'}" for number in numbers
    )
    return sql_array(literals)


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions, such as one aggregate per vector element."""
    return expr(f"array({', '.join(expressions)})")


def quoted(*names: str) -> str:
    """Return comma-separated column names, backtick-quoted so dots and spaces are literal."""
    return ", ".join(f"`{name.replace('`', '``')}`" for name in names)


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide a non-negative integer by a positive one and round up, using integer arithmetic."""
    return call_function("div", numerator + denominator - 1, lit(denominator))


def unpivot_values(cols: Mapping[str, Column], name_col: str, value_col: str) -> Column:
    """Return a generator that emits one ``(name_col, value_col)`` row per entry of ``cols``."""
    entries = [
        struct(lit(k).alias(name_col), col.alias(value_col)) for k, col in cols.items()
    ]
    return inline(array(*entries))


def squared_error(prediction: Column) -> Column:
    """Return the squared difference between ``rating`` and a prediction."""
    return (F.col("rating") - prediction) ** 2


def rmse(prediction: Column) -> Column:
    """Return a root mean squared error aggregate over rows with a non-null prediction."""
    return sqrt(avg(squared_error(prediction)))
