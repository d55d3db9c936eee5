"""Row-counted windows over each series in date order.

Frames count observations, not calendar time: "30-day" means the last 30
rows.  SQL-style frames emit partial windows at the start of a series, while
notebook-style ("full") frames stay null until the window holds n values.
All frames of one call share a partition and order, so Spark evaluates them
in a single Window operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macroseries.functions.ratios import pct_change


def ordered(keys: Sequence[str], date: str) -> WindowSpec:
    """Each series in date order."""
    return Window.partitionBy(*keys).orderBy(date)


def trailing(keys: Sequence[str], date: str, n: int) -> WindowSpec:
    """The current row and up to ``n - 1`` preceding rows."""
    return ordered(keys, date).rowsBetween(-(n - 1), Window.currentRow)


def previous_value(value: str, keys: Sequence[str], date: str, n: int = 1) -> Column:
    """The value ``n`` rows earlier, null at the start of a series."""
    return F.lag(value, n).over(ordered(keys, date))


def days_since_previous(date: str, keys: Sequence[str]) -> Column:
    """Calendar days between an observation and the previous one."""
    return F.datediff(F.col(date), F.lag(date, 1).over(ordered(keys, date)))


def moving_mean(value: str, keys: Sequence[str], date: str, n: int, full_only: bool = False) -> Column:
    """Mean of the last up to ``n`` rows; with ``full_only`` null until ``n`` rows exist."""
    w = trailing(keys, date, n)
    mean = F.avg(value).over(w)
    return F.when(F.count(value).over(w) == n, mean) if full_only else mean


def moving_sum(value: str, keys: Sequence[str], date: str, n: int, full_only: bool = False) -> Column:
    """Sum of the non-null values in the last up to ``n`` rows."""
    w = trailing(keys, date, n)
    total = F.sum(value).over(w)
    return F.when(F.count(value).over(w) == n, total) if full_only else total


def moving_std(value: str, keys: Sequence[str], date: str, n: int) -> Column:
    """Sample standard deviation over the last up to ``n`` rows (null for one row)."""
    return F.stddev_samp(value).over(trailing(keys, date, n))


def moving_min(value: str, keys: Sequence[str], date: str, n: int) -> Column:
    return F.min(value).over(trailing(keys, date, n))


def moving_max(value: str, keys: Sequence[str], date: str, n: int) -> Column:
    return F.max(value).over(trailing(keys, date, n))


def change_pct(value: str, keys: Sequence[str], date: str, n: int = 1) -> Column:
    """Percent change against the value ``n`` rows earlier; null on a zero base."""
    return pct_change(F.col(value), previous_value(value, keys, date, n))
