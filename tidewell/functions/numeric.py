"""Exact decimal rounding for two-decimal measurements.

Temperatures are stored as 32-bit floats with two decimals.  Averaging the floats and
rounding the double result can land on the wrong side of a .xx5 boundary, so means are
taken over integer hundredths and rounded with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(c: Column) -> Column:
    """A two-decimal value as a whole number of hundredths (null stays null)."""
    return F.round(c.cast("double") * 100).cast("long")


def half_away_cents_mean(cents_sum: Column, n: Column) -> Column:
    """sum / n hundredths, rounded half away from zero to 2 decimals; null when n = 0."""
    magnitude = F.floor((F.abs(cents_sum) * 2 + n) / (n * 2))
    return F.when(n > 0, F.signum(cents_sum) * magnitude / 100.0)


def round_half_away(c: Column, scale: int = 2) -> Column:
    """Spark's ``round``: half away from zero on the value's decimal form."""
    return F.round(c.cast("double"), scale)
