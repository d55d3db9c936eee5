"""Seasonal patterns of the indicators.

Each series is reduced to a monthly signal: inflation (already a monthly
rate) is used as published; level series (exchange rate, activity index,
policy rate) use the month-over-month percent change of their monthly mean,
so trend does not masquerade as season.  Daily series are also tested for a
day-of-week effect on their daily percent changes.

Per series and season (calendar month, or weekday) the job reports the
observation count, the mean signal and its deviation from the series mean
(the seasonal index).  The series-level strength is the share of the
signal's variance explained by the season (eta squared: between-season sum
of squares over total sum of squares); a series is flagged seasonal when the
strength reaches ``min_strength`` and every season has at least
``min_cycles`` observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.ratios import pct_change
from macroseries.operators import windows as W
from macroseries.plans.clean import SERIES, clean_series
from macroseries.session import cut_lineage
from macroseries.sources.tables import SeriesInputs

RATE_INDICATORS = ("ipca",)


def monthly_signal(clean: DataFrame) -> DataFrame:
    """(series_code, indicator, period_start, season, signal) per month."""
    monthly = clean.groupBy("series_code", "indicator", F.trunc("obs_date", "month").alias("period_start")).agg(
        F.avg("value").alias("level")
    )
    prev = W.previous_value("level", SERIES, "period_start")
    gap_ok = F.months_between("period_start", F.lag("period_start", 1).over(W.ordered(SERIES, "period_start"))) == 1
    change = F.when(gap_ok, pct_change(F.col("level"), prev))
    signal = F.when(F.col("indicator").isin(*RATE_INDICATORS), F.col("level")).otherwise(change)
    return monthly.select(
        "series_code", "indicator", "period_start",
        F.month("period_start").alias("season"), signal.alias("signal"),
    ).where(F.col("signal").isNotNull())


def weekday_signal(clean: DataFrame, daily_indicators: DataFrame) -> DataFrame:
    """Daily percent changes of daily series with their weekday (1 = Monday)."""
    daily = clean.join(daily_indicators, "indicator", "left_semi")
    change = W.change_pct("value", SERIES, "obs_date")
    return daily.select(
        "series_code", "indicator", F.col("obs_date").alias("period_start"),
        (F.weekday("obs_date") + 1).alias("season"), change.alias("signal"),
    ).where(F.col("signal").isNotNull())


def seasonal_profile(signal: DataFrame, period: str, min_strength: float, min_cycles: int) -> DataFrame:
    per_season = signal.groupBy("series_code", "indicator", "season").agg(
        F.count(F.lit(1)).alias("n"), F.avg("signal").alias("mean_signal"),
        F.sum("signal").alias("_sum"),
    )
    series = Window.partitionBy("series_code")
    overall = F.sum("_sum").over(series) / F.sum("n").over(series)
    total_ss = signal.groupBy("series_code").agg(
        (F.var_pop("signal") * F.count(F.lit(1))).alias("total_ss")
    )
    profiled = per_season.withColumn("overall_mean", overall).join(total_ss, "series_code")
    between = F.sum(F.col("n") * (F.col("mean_signal") - F.col("overall_mean")) ** 2).over(series)
    strength = F.try_divide(between, F.col("total_ss"))
    enough = F.min("n").over(series) >= min_cycles
    seasons = F.count(F.lit(1)).over(series)
    full = seasons == (12 if period == "month_of_year" else 5)
    return profiled.select(
        "series_code", "indicator", F.lit(period).alias("period"), F.col("season").cast("int").alias("season"),
        F.col("n").cast("bigint").alias("n"), "mean_signal",
        (F.col("mean_signal") - F.col("overall_mean")).alias("seasonal_index"),
        strength.alias("strength"),
        F.coalesce((strength >= min_strength) & enough & full, F.lit(False)).alias("seasonal"),
    )


def seasonality_frame(clean: DataFrame, indicators: DataFrame, min_strength: float = 0.3, min_cycles: int = 3) -> DataFrame:
    daily_kinds = indicators.where(F.col("cadence") == "daily").select("indicator")
    monthly = seasonal_profile(monthly_signal(clean), "month_of_year", min_strength, min_cycles)
    weekly = seasonal_profile(weekday_signal(clean, daily_kinds), "day_of_week", min_strength, min_cycles)
    return monthly.unionByName(weekly)


def seasonality_detection(spark: SparkSession, root: str, min_strength: float = 0.3, min_cycles: int = 3) -> DataFrame:
    """Per series, season and period kind: the seasonal profile and whether
    the season explains enough of the signal to call the series seasonal."""
    t = SeriesInputs.load(spark, root)
    # Both profiles read the clean rows: cut their lineage once.
    clean = cut_lineage(spark, clean_series(t.snapshot_files, t.series_catalog, t.indicators))
    return seasonality_frame(clean, t.indicators, min_strength, min_cycles)
