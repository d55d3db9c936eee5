"""The daily exchange-rate fact and the views built on it.

Per FX series and quote date: nominal and percent change against the previous
quote, 7- and 30-row moving averages, 30-row volatility of price levels and
its range, a market band and a two-sided stress flag.  Windows are partitioned
by series, so many series run in parallel and no window funnels into a
single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries import config
from macroseries.functions.rounding import round_half_away, round_half_even
from macroseries.operators import windows as W
from macroseries.operators.gaps import gap_summary, long_gaps
from macroseries.operators.ranking import tail_n, top_n
from macroseries.operators.resample import monthly_mean_count
from macroseries.plans.clean import CHOSEN_SQL_CTES, clean_series, series_of
from macroseries.sources.tables import SeriesInputs

KEYS = ("series_code",)

DAILY_FACT_COLUMNS = (
    "series_code", "data_cotacao", "ano", "mes", "cotacao_dolar",
    "variacao_nominal_diaria", "variacao_percentual_diaria",
    "media_movel_7d", "media_movel_30d", "volatilidade_movel_30d",
    "min_recente_30d", "max_recente_30d", "classificacao_mercado", "flag_estresse_cambial",
)


def market_band(pct: F.Column) -> F.Column:
    """Band of a rounded daily % change; a null change is normal."""
    return (
        F.when(pct >= config.SHOCK_PCT, F.lit(config.BAND_SHOCK_UP))
        .when(pct <= -config.SHOCK_PCT, F.lit(config.BAND_SHOCK_DOWN))
        .when(F.abs(pct) >= config.ELEVATED_PCT, F.lit(config.BAND_ELEVATED))
        .otherwise(F.lit(config.BAND_NORMAL))
    )


def stress_flag(pct: F.Column) -> F.Column:
    """1 when the absolute rounded change reaches the shock threshold, else 0."""
    return F.when(F.abs(pct) >= config.SHOCK_PCT, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def daily_fact_frame(fx: DataFrame, keys=KEYS, date: str = "obs_date", value: str = "value") -> DataFrame:
    """Daily fact over clean FX rows (keys, date, value)."""
    prev = W.previous_value(value, keys, date)
    pct = round_half_away(F.try_divide(F.col(value) - prev, prev) * F.lit(100.0), 2)
    staged = fx.select(
        *keys,
        F.col(date).alias("data_cotacao"),
        F.col(value).alias("cotacao_dolar"),
        round_half_away(F.col(value) - prev, 4).alias("variacao_nominal_diaria"),
        pct.alias("variacao_percentual_diaria"),
        round_half_away(W.moving_mean(value, keys, date, 7), 4).alias("media_movel_7d"),
        round_half_away(W.moving_mean(value, keys, date, 30), 4).alias("media_movel_30d"),
        round_half_away(W.moving_std(value, keys, date, 30), 4).alias("volatilidade_movel_30d"),
        W.moving_min(value, keys, date, 30).alias("min_recente_30d"),
        W.moving_max(value, keys, date, 30).alias("max_recente_30d"),
    )
    p = F.col("variacao_percentual_diaria")
    return staged.select(
        *keys,
        "data_cotacao",
        F.year("data_cotacao").cast("bigint").alias("ano"),
        F.month("data_cotacao").cast("bigint").alias("mes"),
        "cotacao_dolar", "variacao_nominal_diaria", "variacao_percentual_diaria",
        "media_movel_7d", "media_movel_30d", "volatilidade_movel_30d",
        "min_recente_30d", "max_recente_30d",
        market_band(p).alias("classificacao_mercado"),
        stress_flag(p).alias("flag_estresse_cambial"),
    )


def fx_series(t: SeriesInputs) -> DataFrame:
    """Clean rows of every FX series."""
    return series_of(clean_series(t.snapshot_files, t.series_catalog, t.indicators), "dolar")


def daily_fx_fact(spark: SparkSession, root: str) -> DataFrame:
    """The daily exchange-rate fact of every FX series."""
    return daily_fact_frame(fx_series(SeriesInputs.load(spark, root)))


def fx_stress_days(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    """Days on which a rate rose by strictly more than ``threshold`` percent
    (one-sided, on the rounded change; unlike the two-sided stress flag)."""
    fact = daily_fx_fact(spark, root)
    return fact.where(F.col("variacao_percentual_diaria") > threshold).select(
        "series_code", "data_cotacao", "cotacao_dolar", "variacao_percentual_diaria"
    )


def fx_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each quote with its short and long means and their spread."""
    fact = daily_fx_fact(spark, root)
    return fact.select(
        "series_code", "data_cotacao", "cotacao_dolar", "media_movel_7d", "media_movel_30d",
        round_half_away(F.col("media_movel_7d") - F.col("media_movel_30d"), 4).alias("spread"),
    )


def fx_stress_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per trading date, how many FX series were quoted and how many were in each band."""
    fact = daily_fx_fact(spark, root)
    band = F.col("classificacao_mercado")
    out = fact.groupBy("data_cotacao").agg(
        F.count(F.lit(1)).alias("quoted"),
        F.count_if(band == config.BAND_SHOCK_UP).alias("shocks_up"),
        F.count_if(band == config.BAND_SHOCK_DOWN).alias("shocks_down"),
        F.count_if(band == config.BAND_ELEVATED).alias("elevated"),
        F.count_if(F.col("flag_estresse_cambial") == 1).alias("stressed"),
    )
    return out.withColumn("stressed_share", F.col("stressed") / F.col("quoted"))


def fx_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per FX series and year, trading days in each market band."""
    fact = daily_fx_fact(spark, root)
    band = F.col("classificacao_mercado")
    return fact.groupBy("series_code", "ano").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(band == config.BAND_NORMAL).alias("normal_days"),
        F.count_if(band == config.BAND_ELEVATED).alias("elevated_days"),
        F.count_if(band == config.BAND_SHOCK_UP).alias("shock_up_days"),
        F.count_if(band == config.BAND_SHOCK_DOWN).alias("shock_down_days"),
    )


def fx_moving_averages_full(spark: SparkSession, root: str) -> DataFrame:
    """7- and 30-row means that stay null until the window is full (half-even, 4 dp)."""
    fx = fx_series(SeriesInputs.load(spark, root))
    return fx.select(
        "series_code", "obs_date", "value",
        round_half_even(W.moving_mean("value", KEYS, "obs_date", 7, full_only=True), 4).alias("ma7"),
        round_half_even(W.moving_mean("value", KEYS, "obs_date", 30, full_only=True), 4).alias("ma30"),
    )


def fx_long_gaps(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """FX observations after a gap of more than ``min_days`` calendar days."""
    fx = fx_series(SeriesInputs.load(spark, root))
    return long_gaps(fx, KEYS, "obs_date", min_days).select("series_code", "obs_date", "value", "gap_days")


def fx_gap_count(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """Per FX series, its observation count and number of long gaps."""
    fx = fx_series(SeriesInputs.load(spark, root))
    return gap_summary(fx, KEYS, "obs_date", min_days).select("series_code", "n_obs", "long_gaps")


def fx_top_gaps(spark: SparkSession, root: str, n: int = 5, min_days: int = 3) -> DataFrame:
    """The ``n`` longest gaps of each FX series, earlier dates first on ties."""
    gaps = fx_long_gaps(spark, root, min_days)
    ranked = top_n(gaps, KEYS, [F.col("gap_days").desc(), F.col("obs_date")], n, "gap_rank")
    return ranked.select("series_code", "gap_rank", "obs_date", "value", "gap_days")


def fx_monthly_summary_frame(fx: DataFrame) -> DataFrame:
    monthly = monthly_mean_count(fx, KEYS, "obs_date", "value", "dolar_medio", "dias_negociados")
    return monthly.select(
        "series_code", F.col("month").alias("data_referencia"), "dolar_medio",
        F.col("dias_negociados").cast("bigint").alias("dias_negociados"),
    )


def fx_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per FX series and month with quotes: mean quote and traded days."""
    return fx_monthly_summary_frame(fx_series(SeriesInputs.load(spark, root)))


def fx_monthly_tail(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The ``n`` most recent months of each FX series' monthly consolidation."""
    tail = tail_n(fx_monthly_summary(spark, root), KEYS, "data_referencia", n, "months_back")
    return tail.select("series_code", "months_back", "data_referencia", "dolar_medio", "dias_negociados")


def latest_fx_month_range(spark: SparkSession, root: str) -> DataFrame:
    """Latest quote of each FX series with its month's high, low and day count.

    One window over each series finds its last date; one aggregation over
    the same partitioning restricts to that month.
    """
    fx = fx_series(SeriesInputs.load(spark, root))
    last = F.max("obs_date").over(Window.partitionBy("series_code"))
    marked = fx.withColumn("last_date", last).withColumn("month_start", F.trunc("last_date", "month"))
    in_month = F.trunc("obs_date", "month") == F.col("month_start")
    out = marked.groupBy("series_code", "last_date", "month_start").agg(
        F.max_by("value", "obs_date").alias("last_value"),
        F.max(F.when(in_month, F.col("value"))).alias("month_max"),
        F.min(F.when(in_month, F.col("value"))).alias("month_min"),
        F.count_if(in_month).alias("month_days"),
    )
    return out.select("series_code", "last_date", "last_value", "month_start", "month_max", "month_min", "month_days")


def volatility_regimes_frame(fact: DataFrame) -> DataFrame:
    """Spells of consecutive quotes whose 30-row volatility is above the
    series' own median volatility.

    A keyed gaps-and-islands: rows above the median get the difference of
    two row numbers as a spell id, then each spell is aggregated.  Every
    window is partitioned by series, whose length is bounded by its snapshot.
    """
    series = Window.partitionBy("series_code")
    ordered = series.orderBy("data_cotacao")
    vol = F.col("volatilidade_movel_30d")
    marked = fact.select("series_code", "data_cotacao", vol.alias("vol")).withColumn(
        "median_volatility", F.percentile(F.col("vol"), 0.5).over(series)
    ).withColumn("high", F.coalesce(F.col("vol") > F.col("median_volatility"), F.lit(False)))
    spells = marked.withColumn(
        "spell", F.row_number().over(ordered) - F.row_number().over(Window.partitionBy("series_code", "high").orderBy("data_cotacao"))
    ).where("high")
    return spells.groupBy("series_code", "spell").agg(
        F.min("data_cotacao").alias("regime_start"),
        F.max("data_cotacao").alias("regime_end"),
        F.count(F.lit(1)).alias("days"),
        F.max("vol").alias("peak_volatility"),
        F.first("median_volatility").alias("median_volatility"),
    ).select("series_code", "regime_start", "regime_end", "days", "peak_volatility", "median_volatility")


def fx_volatility_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Per FX series, the spells of elevated volatility: start, end, length and peak."""
    return volatility_regimes_frame(daily_fx_fact(spark, root))


# Reference SQL (DuckDB dialect); see ``CHOSEN_SQL_CTES``.

def _r(expr: str, places: int) -> str:
    """Half-away rounding through a decimal, as the Spark plans round."""
    return f"CAST(round(CAST({expr} AS DECIMAL(28,10)), {places}) AS DOUBLE)"


def _re(expr: str, places: int) -> str:
    """Half-even rounding through a decimal."""
    return f"CAST(round_even(CAST({expr} AS DECIMAL(28,10)), {places}) AS DOUBLE)"


DAILY_FACT_SQL_PART = f""",
fx AS (SELECT series_code, obs_date, value FROM clean WHERE indicator = 'dolar'),
fx_windows AS (
    SELECT series_code, obs_date, value,
           lag(value) OVER s AS prev,
           avg(value) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
           avg(value) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30,
           stddev_samp(value) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sd30,
           min(value) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS lo30,
           max(value) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS hi30
    FROM fx WINDOW s AS (PARTITION BY series_code ORDER BY obs_date)
),
fx_pct AS (SELECT *, {_r("(value - prev) / nullif(prev, 0) * 100", 2)} AS p FROM fx_windows),
daily_fact AS (
    SELECT series_code, obs_date AS data_cotacao,
           CAST(year(obs_date) AS BIGINT) AS ano, CAST(month(obs_date) AS BIGINT) AS mes,
           value AS cotacao_dolar,
           {_r("value - prev", 4)} AS variacao_nominal_diaria,
           p AS variacao_percentual_diaria,
           {_r("ma7", 4)} AS media_movel_7d,
           {_r("ma30", 4)} AS media_movel_30d,
           {_r("sd30", 4)} AS volatilidade_movel_30d,
           lo30 AS min_recente_30d, hi30 AS max_recente_30d,
           CASE WHEN p >= 2.0 THEN '{config.BAND_SHOCK_UP}'
                WHEN p <= -2.0 THEN '{config.BAND_SHOCK_DOWN}'
                WHEN abs(p) >= 1.0 THEN '{config.BAND_ELEVATED}'
                ELSE '{config.BAND_NORMAL}' END AS classificacao_mercado,
           CAST(CASE WHEN abs(p) >= 2.0 THEN 1 ELSE 0 END AS BIGINT) AS flag_estresse_cambial
    FROM fx_pct
)"""

DAILY_FACT_SQL_CTES = CHOSEN_SQL_CTES + DAILY_FACT_SQL_PART

DAILY_FX_FACT_SQL = f"WITH {DAILY_FACT_SQL_CTES}\nSELECT * FROM daily_fact"

FX_STRESS_DAYS_SQL = f"""WITH {DAILY_FACT_SQL_CTES}
SELECT series_code, data_cotacao, cotacao_dolar, variacao_percentual_diaria
FROM daily_fact WHERE variacao_percentual_diaria > 2.0"""

FX_TREND_SQL = f"""WITH {DAILY_FACT_SQL_CTES}
SELECT series_code, data_cotacao, cotacao_dolar, media_movel_7d, media_movel_30d,
       {_r("media_movel_7d - media_movel_30d", 4)} AS spread
FROM daily_fact"""

FX_STRESS_BREADTH_SQL = f"""WITH {DAILY_FACT_SQL_CTES}
SELECT data_cotacao, count(*) AS quoted,
       count(*) FILTER (WHERE classificacao_mercado = '{config.BAND_SHOCK_UP}') AS shocks_up,
       count(*) FILTER (WHERE classificacao_mercado = '{config.BAND_SHOCK_DOWN}') AS shocks_down,
       count(*) FILTER (WHERE classificacao_mercado = '{config.BAND_ELEVATED}') AS elevated,
       count(*) FILTER (WHERE flag_estresse_cambial = 1) AS stressed,
       count(*) FILTER (WHERE flag_estresse_cambial = 1) / count(*) AS stressed_share
FROM daily_fact GROUP BY data_cotacao"""

FX_BAND_COUNTS_SQL = f"""WITH {DAILY_FACT_SQL_CTES}
SELECT series_code, ano, count(*) AS days,
       count(*) FILTER (WHERE classificacao_mercado = '{config.BAND_NORMAL}') AS normal_days,
       count(*) FILTER (WHERE classificacao_mercado = '{config.BAND_ELEVATED}') AS elevated_days,
       count(*) FILTER (WHERE classificacao_mercado = '{config.BAND_SHOCK_UP}') AS shock_up_days,
       count(*) FILTER (WHERE classificacao_mercado = '{config.BAND_SHOCK_DOWN}') AS shock_down_days
FROM daily_fact GROUP BY series_code, ano"""

FX_MOVING_AVERAGES_FULL_SQL = f"""WITH {CHOSEN_SQL_CTES}
SELECT series_code, obs_date, value,
       CASE WHEN count(value) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
            THEN {_re("avg(value) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)", 4)} END AS ma7,
       CASE WHEN count(value) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
            THEN {_re("avg(value) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)", 4)} END AS ma30
FROM clean WHERE indicator = 'dolar'
WINDOW s AS (PARTITION BY series_code ORDER BY obs_date)"""

FX_LONG_GAPS_SQL_CTES = CHOSEN_SQL_CTES + """,
fx_gaps AS (
    SELECT series_code, obs_date, value,
           CAST(obs_date - lag(obs_date) OVER (PARTITION BY series_code ORDER BY obs_date) AS INTEGER) AS gap_days
    FROM clean WHERE indicator = 'dolar'
)"""

FX_LONG_GAPS_SQL = f"WITH {FX_LONG_GAPS_SQL_CTES}\nSELECT * FROM fx_gaps WHERE gap_days > 3"

FX_GAP_COUNT_SQL = f"""WITH {FX_LONG_GAPS_SQL_CTES}
SELECT series_code, count(*) AS n_obs, count(*) FILTER (WHERE gap_days > 3) AS long_gaps
FROM fx_gaps GROUP BY series_code"""

FX_TOP_GAPS_SQL = f"""WITH {FX_LONG_GAPS_SQL_CTES}
SELECT series_code, CAST(gap_rank AS INTEGER) AS gap_rank, obs_date, value, gap_days FROM (
    SELECT *, row_number() OVER (PARTITION BY series_code ORDER BY gap_days DESC, obs_date) AS gap_rank
    FROM fx_gaps WHERE gap_days > 3
) WHERE gap_rank <= 5"""

FX_MONTHLY_SQL_CTES = CHOSEN_SQL_CTES + """,
fx_monthly AS (
    SELECT series_code, CAST(date_trunc('month', obs_date) AS DATE) AS data_referencia,
           avg(value) AS dolar_medio, count(value) AS dias_negociados
    FROM clean WHERE indicator = 'dolar' GROUP BY ALL
)"""

FX_MONTHLY_SUMMARY_SQL = f"WITH {FX_MONTHLY_SQL_CTES}\nSELECT * FROM fx_monthly"

FX_MONTHLY_TAIL_SQL = f"""WITH {FX_MONTHLY_SQL_CTES}
SELECT series_code, CAST(months_back AS INTEGER) AS months_back, data_referencia, dolar_medio, dias_negociados FROM (
    SELECT *, row_number() OVER (PARTITION BY series_code ORDER BY data_referencia DESC) - 1 AS months_back
    FROM fx_monthly
) WHERE months_back < 6"""

LATEST_FX_MONTH_RANGE_SQL = f"""WITH {CHOSEN_SQL_CTES},
fx AS (SELECT series_code, obs_date, value FROM clean WHERE indicator = 'dolar'),
last AS (SELECT series_code, max(obs_date) AS last_date, arg_max(value, obs_date) AS last_value FROM fx GROUP BY series_code)
SELECT l.series_code, l.last_date, l.last_value, CAST(date_trunc('month', l.last_date) AS DATE) AS month_start,
       max(f.value) AS month_max, min(f.value) AS month_min, count(*) AS month_days
FROM last l JOIN fx f ON f.series_code = l.series_code
     AND date_trunc('month', f.obs_date) = date_trunc('month', l.last_date)
GROUP BY ALL"""

FX_VOLATILITY_REGIMES_SQL = f"""WITH {DAILY_FACT_SQL_CTES},
marked AS (
    SELECT series_code, data_cotacao, volatilidade_movel_30d AS vol,
           quantile_cont(volatilidade_movel_30d, 0.5) OVER (PARTITION BY series_code) AS median_volatility
    FROM daily_fact
),
flagged AS (SELECT *, coalesce(vol > median_volatility, false) AS high FROM marked),
spells AS (
    SELECT *, row_number() OVER (PARTITION BY series_code ORDER BY data_cotacao)
              - row_number() OVER (PARTITION BY series_code, high ORDER BY data_cotacao) AS spell
    FROM flagged
)
SELECT series_code, min(data_cotacao) AS regime_start, max(data_cotacao) AS regime_end, count(*) AS days,
       max(vol) AS peak_volatility, any_value(median_volatility) AS median_volatility
FROM spells WHERE high GROUP BY series_code, spell"""
