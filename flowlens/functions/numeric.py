"""Strict text-to-number conversion and finiteness tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Also accepted as numeric by profiling: infinities spelled inf or Infinity, any case.
INFINITY_PATTERN = r"^[+-]?(?i)(inf|infinity)$"


def decimal_or_null(col: Column) -> Column:
    """Trimmed text that is a plain decimal number, as double; anything else is null."""
    text = strip_ws(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor an infinity."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def finite_or_null(col: Column) -> Column:
    """The value when finite, else null."""
    return F.when(is_finite(col), col)


def finite_or_zero(col: Column) -> Column:
    """The value when finite, else 0.0."""
    return F.when(is_finite(col), col).otherwise(F.lit(0.0))
