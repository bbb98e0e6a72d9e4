"""Lenient numeric reading of text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a double: decimal or exponent form with an optional trailing
# d/f suffix, or NaN / Infinity, with surrounding blanks allowed.
NUMBER_TEXT = r"^\s*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)\s*$"


def lenient_double(text: Column) -> Column:
    """The number a text value spells, else NULL; never raises (ANSI on or off)."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def is_finite(x: Column) -> Column:
    """True for non-NULL values that are neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
