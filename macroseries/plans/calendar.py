"""Series filled onto a complete calendar.

Daily series get every weekday between their first and last observation,
monthly series every first of month.  A calendar slot without an observation
carries the last observed value forward (it is never filled backwards or
interpolated) and is marked ``filled``, with ``source_date`` naming the
observation it came from.  The calendar is generated per series with
``sequence`` inside the row, so no calendar table is broadcast or joined
across series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.plans.clean import clean_series
from macroseries.session import cut_lineage
from macroseries.sources.tables import SeriesInputs


def calendar_slots(clean: DataFrame, indicators: DataFrame) -> DataFrame:
    """(series_code, indicator, cadence, cal_date) for every slot of each series'
    span; daily series have slots on all days of the week."""
    bounds = clean.groupBy("series_code", "indicator").agg(
        F.min("obs_date").alias("first"), F.max("obs_date").alias("last")
    ).join(indicators.select("indicator", "cadence"), "indicator", "left")
    monthly = F.col("cadence") == "monthly"
    months = F.sequence(F.trunc("first", "month"), F.col("last"), F.expr("INTERVAL 1 MONTH"))
    days = F.sequence(F.col("first"), F.col("last"), F.expr("INTERVAL 1 DAY"))
    return bounds.select(
        "series_code", "indicator", "cadence",
        F.explode(F.when(monthly, months).otherwise(days)).alias("cal_date"),
    )


def fill_calendar(clean: DataFrame, indicators: DataFrame) -> DataFrame:
    slots = calendar_slots(clean, indicators)
    monthly = F.col("cadence") == "monthly"
    slot_of = F.when(monthly, F.trunc("obs_date", "month")).otherwise(F.col("obs_date"))
    # A monthly slot takes the month's first observation when a month has two.
    observed = clean.join(indicators.select("indicator", "cadence"), "indicator", "left").groupBy(
        "series_code", slot_of.alias("cal_date")
    ).agg(F.min_by("value", "obs_date").alias("obs_value"), F.min("obs_date").alias("obs_date"))
    joined = slots.join(observed, ["series_code", "cal_date"], "left")
    carry = Window.partitionBy("series_code").orderBy("cal_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Weekends are dropped last, so a weekend quote still reaches Monday.
    return joined.select(
        "series_code", "indicator", "cadence", "cal_date",
        F.last("obs_value", ignorenulls=True).over(carry).alias("value"),
        F.col("obs_date").isNull().alias("filled"),
        F.last("obs_date", ignorenulls=True).over(carry).alias("source_date"),
    ).where(monthly | (F.weekday("cal_date") < 5))


def calendar_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every series on its complete calendar with last values carried forward."""
    t = SeriesInputs.load(spark, root)
    # Slots and observations both read the clean rows: cut their lineage once.
    clean = cut_lineage(spark, clean_series(t.snapshot_files, t.series_catalog, t.indicators))
    return fill_calendar(clean, t.indicators)


def align_economy_daily(filled: DataFrame, series_catalog: DataFrame, economies: DataFrame) -> DataFrame:
    """Filled series of each economy side by side on its daily calendar: one
    column per indicator kind.  Daily values hold until the next one, also past
    a series' own end; monthly values hold for their whole month.  The calendar
    spans the daily series, or the months of an economy that has none."""
    owners = series_catalog.select("series_code", "economy_id").join(
        economies.select("economy_id", "economy_code"), "economy_id"
    )
    rows = filled.join(owners.select("series_code", "economy_code"), "series_code")
    daily = rows.where(F.col("cadence") == "daily")
    monthly = rows.where(F.col("cadence") == "monthly").select(
        "economy_code", "indicator", F.col("cal_date").alias("month"), "value"
    )
    is_daily = F.col("cadence") == "daily"
    edge = lambda pick, month: F.coalesce(pick(F.when(is_daily, F.col("cal_date"))), pick(month))
    days = rows.groupBy("economy_code").agg(edge(F.min, F.col("cal_date")).alias("first"), edge(F.max, F.last_day("cal_date")).alias("last"))
    days = days.select("economy_code", F.explode(F.sequence("first", "last")).alias("cal_date")).where(F.weekday("cal_date") < 5)
    carry = Window.partitionBy("economy_code").orderBy("cal_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wide_daily = daily.groupBy("economy_code", "cal_date").pivot("indicator", ["selic", "dolar"]).agg(F.first("value"))
    wide_monthly = monthly.groupBy("economy_code", "month").pivot("indicator", ["ipca", "ibcbr"]).agg(F.first("value"))
    held = {name: F.last(name, ignorenulls=True).over(carry) for name in ("selic", "dolar")}
    return days.join(wide_daily, ["economy_code", "cal_date"], "left").withColumns(held).withColumn(
        "month", F.trunc("cal_date", "month")
    ).join(wide_monthly, ["economy_code", "month"], "left").drop("month")


def economy_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each economy's four indicators side by side on its daily calendar,
    daily series carried forward and monthly values held for their month."""
    t = SeriesInputs.load(spark, root)
    clean = cut_lineage(spark, clean_series(t.snapshot_files, t.series_catalog, t.indicators))
    return align_economy_daily(fill_calendar(clean, t.indicators), t.series_catalog, t.economies)
