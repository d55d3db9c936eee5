"""Exchange-rate risk: responses to policy decisions and value at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.ratios import pct_change
from macroseries.operators import windows as W
from macroseries.plans.clean import CHOSEN_SQL_CTES, SERIES, clean_series, series_of
from macroseries.sources.tables import SeriesInputs


def decisions_frame(rates: DataFrame) -> DataFrame:
    """Rows of each rate series whose value differs from the row before."""
    old = W.previous_value("value", SERIES, "obs_date")
    changed = rates.withColumn("old_rate", old).where(F.col("old_rate") != F.col("value"))
    return changed.select(
        F.col("series_code").alias("rate_series"), "economy_id", F.col("obs_date").alias("decision_date"), "old_rate", F.col("value").alias("new_rate")
    )


def fx_response_frame(clean: DataFrame, series_catalog: DataFrame, quotes: int) -> DataFrame:
    """Each decision with the exchange rates of its economy before and after it.

    A rate's quotes are gathered into one array, whose length the look-back
    window of a snapshot bounds, so both values are looked up in place however
    the decisions' spans overlap.
    """
    rows = clean.join(series_catalog.select("series_code", "economy_id"), "series_code")
    quoted = series_of(rows, "dolar").groupBy(F.col("series_code").alias("fx_series"), "economy_id").agg(
        F.array_sort(F.collect_list(F.struct("obs_date", "value"))).alias("quotes")
    )
    pairs = decisions_frame(series_of(rows, "selic")).join(quoted, "economy_id")
    earlier = F.filter("quotes", lambda q: q["obs_date"] < F.col("decision_date"))
    pairs = pairs.withColumn("n_before", F.size(earlier))
    pairs = pairs.withColumn("fx_before", F.get("quotes", F.col("n_before") - 1)["value"]).withColumn(
        "fx_after", F.get("quotes", F.col("n_before") + (quotes - 1))["value"]
    )
    return pairs.select(
        "rate_series", "fx_series", "decision_date", "old_rate", "new_rate", "fx_before", "fx_after",
        pct_change(F.col("fx_after"), F.col("fx_before")).alias("fx_change_pct"),
    )


def policy_decision_fx_response(spark: SparkSession, root: str, quotes: int = 5) -> DataFrame:
    """How the exchange rate moved after each policy-rate decision: the last
    quote before it against the ``quotes``-th quote from it on."""
    t = SeriesInputs.load(spark, root)
    return fx_response_frame(clean_series(t.snapshot_files, t.series_catalog, t.indicators), t.series_catalog, quotes)


def value_at_risk_frame(fx: DataFrame, window: int, level: float) -> DataFrame:
    """Each daily change with the exact percentile of the ``window`` changes
    before it; rows without that many changes give no row."""
    changes = fx.select("series_code", "obs_date", W.change_pct("value", SERIES, "obs_date").alias("change_pct")).where("change_pct IS NOT NULL")
    before = Window.partitionBy(*SERIES).orderBy("obs_date").rowsBetween(-window, -1)
    past = F.array_sort(F.collect_list("change_pct").over(before))
    at = (window - 1) * level
    low, high = F.col("past")[int(at)], F.col("past")[min(int(at) + 1, window - 1)]
    rated = changes.withColumn("past", past).where(F.size("past") == window).withColumn("var_pct", low + (high - low) * (at - int(at)))
    return rated.select("series_code", "obs_date", "change_pct", "var_pct", (F.col("change_pct") > F.col("var_pct")).alias("breach"))


def fx_value_at_risk(spark: SparkSession, root: str, window: int = 250, level: float = 0.95) -> DataFrame:
    """Daily value at risk of each exchange rate from its own past, and the days
    on which the dollar rose by more."""
    t = SeriesInputs.load(spark, root)
    return value_at_risk_frame(series_of(clean_series(t.snapshot_files, t.series_catalog, t.indicators), "dolar"), window, level)


# Reference SQL (DuckDB dialect); see ``CHOSEN_SQL_CTES``.

POLICY_DECISION_FX_RESPONSE_SQL = f"""WITH {CHOSEN_SQL_CTES},
owned AS MATERIALIZED (SELECT c.*, k.economy_id FROM clean c JOIN series_catalog k USING (series_code)),
decisions AS (
    SELECT series_code AS rate_series, economy_id, obs_date AS decision_date, value AS new_rate,
           lag(value) OVER (PARTITION BY series_code ORDER BY obs_date) AS old_rate
    FROM owned WHERE indicator = 'selic' QUALIFY old_rate <> new_rate
),
quotes AS MATERIALIZED (
    SELECT series_code AS fx_series, economy_id, obs_date, value, row_number() OVER (PARTITION BY series_code ORDER BY obs_date) AS n
    FROM owned WHERE indicator = 'dolar'
),
pairs AS (
    SELECT d.rate_series, q.fx_series, d.decision_date, d.old_rate, d.new_rate, count(*) FILTER (WHERE q.obs_date < d.decision_date) AS n_before
    FROM decisions d JOIN quotes q USING (economy_id) GROUP BY ALL
)
SELECT rate_series, p.fx_series, decision_date, old_rate, new_rate, b.value AS fx_before, a.value AS fx_after,
       (a.value - b.value) / nullif(b.value, 0) * 100 AS fx_change_pct
FROM pairs p LEFT JOIN quotes b ON b.fx_series = p.fx_series AND b.n = n_before
LEFT JOIN quotes a ON a.fx_series = p.fx_series AND a.n = n_before + 5"""

FX_VALUE_AT_RISK_SQL = f"""WITH {CHOSEN_SQL_CTES},
changes AS (
    SELECT series_code, obs_date, (value - prev) / prev * 100 AS change_pct
    FROM (SELECT *, lag(value) OVER (PARTITION BY series_code ORDER BY obs_date) AS prev FROM clean WHERE indicator = 'dolar')
    WHERE prev IS NOT NULL AND prev <> 0
),
rated AS (
    SELECT *, quantile_cont(change_pct, 0.95) OVER w AS var_pct, count(*) OVER w AS n
    FROM changes WINDOW w AS (PARTITION BY series_code ORDER BY obs_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
)
SELECT series_code, obs_date, change_pct, var_pct, change_pct > var_pct AS breach FROM rated WHERE n = 250"""
