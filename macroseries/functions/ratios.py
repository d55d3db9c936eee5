"""Guarded ratios: a zero or missing base yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(current: Column, base: Column) -> Column:
    """Percent change from ``base`` to ``current``; null on a zero or null base."""
    return F.try_divide(current - base, base) * F.lit(100.0)
