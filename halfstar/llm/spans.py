"""Column expressions over a text's array of spans, all subquadratic in the number of spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers by recursive doubling."""

    def step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda total, i: combine(total, get_or_zero(acc, i - stride))
        )

    def scan(values: Column) -> Column:
        last_level = floor(log2(greatest(size(values), lit(1)))).cast("int")
        int_values = transform(values, lambda value: value.try_cast("int"))
        return aggregate(sequence(lit(0), last_level), int_values, step)

    return let(values, scan)


def get_or_zero(values: Column, index: Column) -> Column:
    """Return the value at a 0-based index, or 0 if the index is out of bounds."""
    return coalesce(get(values, index), lit(0))


def with_covered(spans: Column) -> Column:
    """Add ``covered``, the maximum ``end`` of all preceding spans, to spans sorted by ``start``."""

    def add_covered(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: transform(
                spans,
                lambda span, i: span.withField("covered", get_or_zero(max_ends, i - 1)),
            ),
        )

    return let(spans, add_covered)


def merge_overlaps(spans: Column) -> Column:
    """Merge overlapping spans sorted by ``start``, keeping the first span's fields per group."""

    def extend_spans(spans: Column, first_spans: Column) -> Column:
        def extend_to_group_end(span: Column, i: Column) -> Column:
            end = coalesce(get(first_spans, i + 1)["covered"], array_max(spans["end"]))
            return span.withField("end", end).dropFields("covered")

        return transform(first_spans, extend_to_group_end)

    def merge(spans: Column) -> Column:
        first_spans = F.filter(spans, lambda span: span["start"] >= span["covered"])
        return let(first_spans, lambda first_spans: extend_spans(spans, first_spans))

    return let(with_covered(spans), merge)
