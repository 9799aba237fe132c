"""Numeric column expressions with explicit null and NaN handling."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it instead of returning NaN."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the column's type."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return zero_if_null(F.try_divide(numerator, denominator))


def dot_product(a: Column | str, b: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    terms = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles, avoiding the per-element JVM calls of ``F.lit``."""
    literals = ", ".join(f"{float(value)!r}D" for value in values)
    return F.expr(f"CAST(array({literals}) AS array<double>)")
