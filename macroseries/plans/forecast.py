"""One-step forecasts of monthly inflation, tested on the past as they go.

A forecast is the mean of three simple ones: the last value, the economy's mean
over its latest two years, and its mean in the same calendar month of earlier
years.  Their errors partly cancel out, and nothing has to be fitted.  All
windows end before the month that is forecast, so a forecast never sees it or
anything later, and the coming month is forecast exactly as the past ones were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.plans.monthly import ECONOMY, monthly_macro_fact

LEVEL_MONTHS = 24
MIN_HISTORY = 24
TESTED_MONTHS = 12


def forecast_frame(fact: DataFrame) -> DataFrame:
    """Forecasts of the latest ``TESTED_MONTHS`` published months and the coming
    one; months with fewer than ``MIN_HISTORY`` before them give no row."""
    published = fact.where("ipca_mensal IS NOT NULL").groupBy(*ECONOMY, "data_referencia").agg(F.max("ipca_mensal").alias("actual"))
    coming = published.groupBy(*ECONOMY).agg(F.add_months(F.max("data_referencia"), 1).alias("data_referencia"))
    months = published.unionByName(coming.withColumn("actual", F.lit(None).cast("double")))

    order = Window.partitionBy(*ECONOMY).orderBy("data_referencia")
    same_month = Window.partitionBy(*ECONOMY, F.month("data_referencia")).orderBy("data_referencia")
    earlier = (Window.unboundedPreceding, -1)
    rows = months.select(
        *ECONOMY, "data_referencia", "actual",
        F.lag("actual").over(order).alias("last_value"),
        F.avg("actual").over(order.rowsBetween(-LEVEL_MONTHS, -1)).alias("level"),
        F.avg("actual").over(same_month.rowsBetween(*earlier)).alias("season"),
        F.count("actual").over(order.rowsBetween(*earlier)).alias("n_before"),
        F.row_number().over(Window.partitionBy(*ECONOMY).orderBy(F.desc("data_referencia"))).alias("latest"),
    )
    rows = rows.where((F.col("latest") <= TESTED_MONTHS + 1) & (F.col("n_before") >= MIN_HISTORY))
    blend = (F.col("last_value") + F.col("level") + F.coalesce("season", "level")) / 3
    return rows.select(*ECONOMY, "data_referencia", "last_value", "actual", blend.alias("forecast"))


def inflation_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each economy's next monthly inflation, and what the same method would have
    said before each of the last twelve published months."""
    return forecast_frame(monthly_macro_fact(spark, root))
