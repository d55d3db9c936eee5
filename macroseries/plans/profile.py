"""Profiling and integrity audits of the series.

Audits run on the parsed records before anything is dropped; statistics run
on the clean series.  Everything is grouped by series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators.gaps import gap_summary
from macroseries.operators.stats import describe
from macroseries.plans.clean import CHOSEN_SQL_CTES, SERIES, _validated, chosen_snapshots, clean_series
from macroseries.sources import bronze
from macroseries.sources.tables import SeriesInputs

DEFAULT_AS_OF = dt.date(2026, 12, 30)

# Domain rules of the indicators table: the comparison a value must pass.
DOMAIN_RULES = {"> 0": lambda v: v > 0, ">= 0": lambda v: v >= 0}


def _clean(spark: SparkSession, root: str) -> DataFrame:
    t = SeriesInputs.load(spark, root)
    return clean_series(t.snapshot_files, t.series_catalog, t.indicators)


def domain_violation(value: F.Column, domain: F.Column) -> F.Column:
    """True when a value is missing or breaks its indicator's domain rule."""
    broken = F.lit(False)
    for rule, passes in DOMAIN_RULES.items():
        broken = F.when(domain == rule, ~passes(value)).otherwise(broken)
    return value.isNull() | F.isnan(value) | broken


def series_audit_frame(t: SeriesInputs) -> DataFrame:
    """The four audits of each chosen array snapshot, counted on its own row.

    Validation runs on the snapshot's record cells with higher-order
    functions, so no record rows are exploded or shuffled.
    """
    docs = chosen_snapshots(t.snapshot_files, t.series_catalog).where(F.col("doc_kind") == bronze.ARRAY)
    docs = docs.join(t.series_catalog.select("series_code", "indicator"), "series_code").join(
        t.indicators.select("indicator", "domain"), "indicator", "left"
    )
    validated = F.transform("cells", _validated)
    staged = docs.select("series_code", "domain", validated.alias("_v"))
    dates = F.transform(F.filter("_v", lambda r: r.getField("obs_date").isNotNull()), lambda r: r.getField("obs_date"))
    counts = staged.select(
        "series_code",
        (F.size(dates) - F.size(F.array_distinct(dates))).alias("unique_date"),
        F.size(F.filter("_v", lambda r: r.getField("obs_date").isNull())).alias("date_not_null"),
        F.size(F.filter("_v", lambda r: r.getField("value").isNull())).alias("value_not_null"),
        F.size(F.filter("_v", lambda r: domain_violation(r.getField("value"), F.col("domain")))).alias("domain"),
    )
    checks = ["unique_date", "date_not_null", "value_not_null", "domain"]
    long = counts.select("series_code", *[F.col(c).cast("bigint").alias(c) for c in checks]).unpivot(
        "series_code", checks, "check_name", "violations"
    )
    return long.withColumn("passed", F.col("violations") == 0)


def series_audit(spark: SparkSession, root: str) -> DataFrame:
    """Integrity audits of each series' parsed records: unique dates, no missing
    keys or values, value domain."""
    return series_audit_frame(SeriesInputs.load(spark, root))


def cadence_range(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest days between consecutive clean observations."""
    gaps = gap_summary(_clean(spark, root), SERIES, "obs_date")
    return gaps.where(F.col("n_obs") >= 2).select("series_code", "n_obs", "min_gap_days", "max_gap_days")


def describe_series(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each clean series."""
    return describe(_clean(spark, root), SERIES, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def describe_tails(spark: SparkSession, root: str) -> DataFrame:
    """Tail percentiles (1, 5, 50, 95, 99) of each clean series in one wide row."""
    return describe(
        _clean(spark, root), SERIES, "value",
        {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99},
    )


def series_freshness(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, daily_days: int = 7, monthly_days: int = 75
) -> DataFrame:
    """Active series whose newest clean observation is too old for their cadence."""
    t = SeriesInputs.load(spark, root)
    last = clean_series(t.snapshot_files, t.series_catalog, t.indicators).groupBy("series_code").agg(
        F.max("obs_date").alias("last_obs_date")
    )
    active = t.series_catalog.where(F.col("active")).select("series_code", "indicator").join(
        t.indicators.select("indicator", "cadence"), "indicator", "left"
    )
    lag = F.datediff(F.lit(as_of).cast("date"), F.col("last_obs_date"))
    limit = F.when(F.col("cadence") == "daily", F.lit(daily_days)).otherwise(F.lit(monthly_days))
    out = active.join(last, "series_code", "left")
    return out.select(
        "series_code", "cadence", "last_obs_date", lag.cast("int").alias("lag_days"),
        (F.col("last_obs_date").isNull() | (lag > limit)).alias("stale"),
    )


# Reference SQL (DuckDB dialect); see ``CHOSEN_SQL_CTES``.

DESCRIBE_SERIES_SQL = "WITH " + CHOSEN_SQL_CTES + """
SELECT series_code, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM clean GROUP BY series_code"""

DESCRIBE_TAILS_SQL = "WITH " + CHOSEN_SQL_CTES + """
SELECT series_code, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, max(value) AS max
FROM clean GROUP BY series_code"""

CADENCE_RANGE_SQL = "WITH " + CHOSEN_SQL_CTES + """,
gaps AS (
    SELECT series_code, CAST(obs_date - lag(obs_date) OVER (PARTITION BY series_code ORDER BY obs_date) AS INTEGER) AS gap
    FROM clean
)
SELECT series_code, count(*) AS n_obs, min(gap) AS min_gap_days, max(gap) AS max_gap_days
FROM gaps GROUP BY series_code HAVING count(*) >= 2"""

SERIES_FRESHNESS_SQL = "WITH " + CHOSEN_SQL_CTES + """,
last AS (SELECT series_code, max(obs_date) AS last_obs_date FROM clean GROUP BY series_code)
SELECT k.series_code, i.cadence, l.last_obs_date,
       CAST(DATE '2026-12-30' - l.last_obs_date AS INTEGER) AS lag_days,
       l.last_obs_date IS NULL
         OR (DATE '2026-12-30' - l.last_obs_date) > CASE WHEN i.cadence = 'daily' THEN 7 ELSE 75 END AS stale
FROM series_catalog k LEFT JOIN indicators i USING (indicator) LEFT JOIN last l USING (series_code)
WHERE k.active"""

SERIES_AUDIT_SQL = "WITH " + CHOSEN_SQL_CTES + """,
arrays AS (
    SELECT c.series_code, i.domain FROM chosen c
    JOIN series_catalog k USING (series_code) LEFT JOIN indicators i USING (indicator)
    WHERE c.is_array
),
counts AS (
    SELECT a.series_code,
           count(p.obs_date) - count(DISTINCT p.obs_date) AS unique_date,
           count(p.pos) FILTER (WHERE p.obs_date IS NULL) AS date_not_null,
           count(p.pos) FILTER (WHERE p.value IS NULL) AS value_not_null,
           count(p.pos) FILTER (WHERE p.value IS NULL OR isnan(p.value)
                                 OR (a.domain = '> 0' AND p.value <= 0)
                                 OR (a.domain = '>= 0' AND p.value < 0)) AS domain
    FROM arrays a LEFT JOIN parsed p USING (series_code) GROUP BY a.series_code
)
SELECT series_code, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR check_name IN (unique_date, date_not_null, value_not_null, domain))"""
