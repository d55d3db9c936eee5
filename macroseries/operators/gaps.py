"""Gaps between consecutive observations of a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.operators.windows import days_since_previous


def with_gaps(df: DataFrame, keys: Sequence[str], date: str = "obs_date", out: str = "gap_days") -> DataFrame:
    """Add the days since the previous observation (null on a series' first row)."""
    return df.withColumn(out, days_since_previous(date, keys).cast("int"))


def long_gaps(df: DataFrame, keys: Sequence[str], date: str = "obs_date", min_days: int = 3) -> DataFrame:
    """Observations that follow a gap of more than ``min_days`` days."""
    return with_gaps(df, keys, date).where(F.col("gap_days") > min_days)


def gap_summary(df: DataFrame, keys: Sequence[str], date: str = "obs_date", min_days: int = 3) -> DataFrame:
    """Per series: observation count, long-gap count, least and greatest gap."""
    gaps = with_gaps(df, keys, date)
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_if(F.col("gap_days") > min_days).alias("long_gaps"),
        F.min("gap_days").alias("min_gap_days"),
        F.max("gap_days").alias("max_gap_days"),
    )
