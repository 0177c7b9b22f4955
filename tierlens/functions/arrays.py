"""Helpers for array columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(names: Iterable[str]) -> Column:
    """Build a string array literal without one JVM call per element. Names must not contain commas."""
    return F.split(F.lit(",".join(names)), ",")


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles. Booleans become 0 or 1, and NaN becomes null."""
    elements_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return F.expr(f"transform(array({elements_sql}), x -> nanvl(x, null))")


def array_count(values: Column) -> Column:
    """Count the non-null elements."""
    return F.size(F.array_compact(values))


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Return the sum of the non-null elements, or 0 if there are none."""
    return F.aggregate(
        F.array_compact(values), F.lit(0).cast(data_type), lambda acc, x: acc + x
    )


def array_mean(values: Column) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return F.try_divide(array_sum(values), array_count(values))


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that it is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse a
    document for every condition. The explode acts as a pushdown barrier.
    """
    return F.explode_outer(F.array(value))
