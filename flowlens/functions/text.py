"""Text helpers built from Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def contains_literal_ci(haystack: Column, needle: str) -> Column:
    """Case-blind literal substring test; the needle is never treated as a pattern."""
    return F.instr(F.lower(haystack), needle.lower()) > 0
