"""Monthly alignment and consolidation of daily and monthly series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_start(date: str) -> F.Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(date), "month")


def monthly_mean_sum(df: DataFrame, keys: Sequence[str], date: str, value: str, mean_col: str, sum_col: str) -> DataFrame:
    """Daily values to the month's mean and simple (uncompounded) sum."""
    return df.groupBy(*keys, month_start(date).alias("month")).agg(
        F.avg(value).alias(mean_col), F.sum(value).alias(sum_col)
    )


def monthly_mean_count(df: DataFrame, keys: Sequence[str], date: str, value: str, mean_col: str, count_col: str) -> DataFrame:
    """Daily values to the month's mean and number of observations with a value."""
    return df.groupBy(*keys, month_start(date).alias("month")).agg(
        F.avg(value).alias(mean_col), F.count(value).alias(count_col)
    )


def align_to_month(df: DataFrame, keys: Sequence[str], date: str, value: str, out: str) -> DataFrame:
    """Move each observation to the first of its month without aggregating,
    so two observations in one month stay two rows."""
    return df.select(*keys, month_start(date).alias("month"), F.col(value).alias(out))


def full_align(frames: Sequence[DataFrame], keys: Sequence[str], on: str = "month") -> DataFrame:
    """Chain full outer joins on the keys and the month; a month present in
    any frame gets a row and missing sides stay null."""
    return reduce(lambda left, right: left.join(right, [*keys, on], "full"), frames)
