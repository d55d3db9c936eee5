"""Audits of the request log written by landing runs.

A run is one series on one run date (a manual same-day rerun joins it).
Aggregations go per run first, then per series, so a series with a large
share of all requests is reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.paths import file_run_date, series_folder
from macroseries.sources.fetch import expected_window
from macroseries.sources.tables import SeriesInputs

RUN = ("series_code", "run_date")


def run_outcomes_frame(attempts: DataFrame) -> DataFrame:
    ok = F.col("outcome") == "ok"
    out = attempts.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~ok).alias("failures"),
        F.count_if(F.col("outcome") == "timeout").alias("timeouts"),
        F.bool_or(ok).alias("succeeded"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
    return out.select(
        *RUN, "attempts", "failures", "timeouts", "succeeded",
        (~F.col("succeeded") & (F.col("attempts") >= 3)).alias("exhausted"),
        "first_started", "last_started", "max_elapsed_ms",
    )


def fetch_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per series and landing run: attempts, failures, success and exhausted retries."""
    return run_outcomes_frame(SeriesInputs.load(spark, root).fetch_attempts)


def fetch_health_frame(attempts: DataFrame) -> DataFrame:
    ok = F.col("outcome") == "ok"
    runs = attempts.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "timeout").alias("timeouts"),
        F.count_if(F.col("outcome") == "http_error").alias("http_errors"),
        F.count_if(F.col("http_status").between(500, 599)).alias("server_errors"),
        F.bool_or(ok).alias("succeeded"),
    )
    per_series = runs.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~F.col("succeeded")).alias("failed_runs"),
        F.sum("attempts").alias("attempts"),
        F.sum("timeouts").alias("timeouts"),
        F.sum("http_errors").alias("http_errors"),
        F.sum("server_errors").alias("server_errors"),
    )
    # Exact interpolated percentile; its buffer holds one count per distinct
    # latency, so a series with many requests stays bounded in memory.
    latency = attempts.where(ok).groupBy("series_code").agg(
        F.percentile(F.col("elapsed_ms").cast("double"), 0.95).alias("p95_ok_elapsed_ms")
    )
    return per_series.join(latency, "series_code", "left").select(
        "series_code",
        *[F.col(c).cast("bigint").alias(c) for c in ("runs", "failed_runs", "attempts", "timeouts", "http_errors", "server_errors")],
        "p95_ok_elapsed_ms",
    )


def fetch_health_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Per series source reliability over all landing runs."""
    return fetch_health_frame(SeriesInputs.load(spark, root).fetch_attempts)


def window_audit_frame(attempts: DataFrame, series_catalog: DataFrame, indicators: DataFrame) -> DataFrame:
    years = series_catalog.join(indicators.select("indicator", F.col("lookback_years").alias("_default")), "indicator", "left").select(
        "series_code", F.coalesce(F.col("lookback_years"), F.col("_default")).alias("years"), F.lit(True).alias("_known")
    )
    rows = attempts.join(years, "series_code", "left")
    expected_from, expected_to = expected_window(F.col("run_date"), F.col("years"))
    known = F.col("_known").isNotNull()
    reason = (
        F.when(~known, F.lit("unknown_series"))
        .when(~F.col("date_to").eqNullSafe(expected_to), F.lit("bad_date_to"))
        .when(~F.col("date_from").eqNullSafe(expected_from), F.lit("bad_date_from"))
    )
    return rows.select(
        "attempt_id", "series_code", reason.alias("reason"), "date_from", "date_to",
        F.when(known, expected_from).alias("expected_from"),
        F.when(known, expected_to).alias("expected_to"),
    ).where(F.col("reason").isNotNull())


def fetch_window_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged requests whose window differs from the one the catalogue implies."""
    t = SeriesInputs.load(spark, root)
    return window_audit_frame(t.fetch_attempts, t.series_catalog, t.indicators)


def landing_trace_frame(snapshot_files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Stored versions and successful requests, matched by adjacency in time.

    Both logs are laid into one order for each series and run day.  A request
    directly followed by a version produced it; whatever has no such neighbour
    stands alone.  Versions whose path names no run day are never matched and
    never meet in one window.
    """
    versions = snapshot_files.select(
        series_folder(F.col("path")).alias("series_code"), file_run_date(F.col("path")).alias("run_date"),
        F.unix_micros("modified_at").alias("at"), F.lit(1).alias("kind"), F.col("version_id").alias("id"),
    )
    finished = F.unix_micros("started_at") + F.coalesce("elapsed_ms", F.lit(0)).cast("bigint") * 1000
    requests = attempts.where(F.col("outcome") == "ok").select(
        "series_code", "run_date", finished.alias("at"), F.lit(0).alias("kind"), F.col("attempt_id").alias("id")
    )
    dated = versions.where("series_code IS NOT NULL AND run_date IS NOT NULL").unionByName(requests)
    order = Window.partitionBy("series_code", "run_date").orderBy("at", "kind", "id")
    near = dated.withColumn("before", F.lag(F.struct("kind", "id", "at")).over(order)).withColumn("next_kind", F.lead("kind").over(order))
    version, matched = F.col("kind") == 1, F.col("before.kind") == 0
    traced = near.where(version | F.coalesce(F.col("next_kind") == 0, F.lit(True))).select(
        "series_code", "run_date",
        F.when(~version, F.lit("no_version")).when(matched, F.lit("matched")).otherwise(F.lit("no_request")).alias("status"),
        F.when(version, F.col("id")).alias("version_id"),
        F.when(~version, F.col("id")).when(matched, F.col("before.id")).alias("attempt_id"),
        F.when(version & matched, F.col("at") - F.col("before.at")).alias("write_delay_us"),
    )
    undated = versions.where("series_code IS NULL OR run_date IS NULL").select(
        "series_code", "run_date", F.lit("no_request").alias("status"), F.col("id").alias("version_id"),
        F.lit(None).cast("bigint").alias("attempt_id"), F.lit(None).cast("bigint").alias("write_delay_us"),
    )
    return traced.unionByName(undated)


def landing_trace(spark: SparkSession, root: str) -> DataFrame:
    """Each stored version with the successful request that produced it and its
    write delay, and the versions and successes without a partner."""
    t = SeriesInputs.load(spark, root)
    return landing_trace_frame(t.snapshot_files, t.fetch_attempts)


def run_status_frame(attempts: DataFrame) -> DataFrame:
    """Per run day, how many series were requested and landed, and which failed."""
    series = attempts.groupBy("run_date", "series_code").agg(F.max(F.coalesce(F.col("outcome") == "ok", F.lit(False))).alias("ok"))
    days = series.groupBy("run_date").agg(
        F.count("*").alias("requested"), F.count_if("ok").alias("landed"), F.count_if(~F.col("ok")).alias("failed"),
        F.array_sort(F.collect_list(F.when(~F.col("ok"), F.col("series_code")))).alias("failed_series"),
    )
    return days.withColumn("passed", F.col("failed") == 0)


def landing_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landing day succeeded: one series without a successful
    request fails the whole run."""
    return run_status_frame(SeriesInputs.load(spark, root).fetch_attempts)


def enforce_run(status: DataFrame, run_date: dt.date) -> None:
    """Fails a landing day on which any series failed, naming the series."""
    for row in status.where((F.col("run_date") == run_date) & ~F.col("passed")).collect():
        raise RuntimeError(f"{row.failed} of {row.requested} series failed on {run_date}: {', '.join(row.failed_series)}")


# Reference SQL (DuckDB dialect) over the request log.

FETCH_RUN_OUTCOMES_SQL = """
SELECT series_code, run_date, count(*) AS attempts,
       count(*) FILTER (WHERE outcome <> 'ok') AS failures,
       count(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
       bool_or(outcome = 'ok') AS succeeded,
       NOT bool_or(outcome = 'ok') AND count(*) >= 3 AS exhausted,
       min(started_at) AS first_started, max(started_at) AS last_started, max(elapsed_ms) AS max_elapsed_ms
FROM fetch_attempts GROUP BY series_code, run_date"""

FETCH_HEALTH_BY_SERIES_SQL = """
WITH runs AS (
    SELECT series_code, run_date, bool_or(outcome = 'ok') AS succeeded FROM fetch_attempts GROUP BY ALL
),
per_series AS (
    SELECT series_code, count(*) AS runs, count(*) FILTER (WHERE NOT succeeded) AS failed_runs FROM runs GROUP BY series_code
),
attempts AS (
    SELECT series_code, count(*) AS attempts,
           count(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
           count(*) FILTER (WHERE outcome = 'http_error') AS http_errors,
           count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
           quantile_cont(CAST(elapsed_ms AS DOUBLE), 0.95) FILTER (WHERE outcome = 'ok') AS p95_ok_elapsed_ms
    FROM fetch_attempts GROUP BY series_code
)
SELECT series_code, runs, failed_runs, attempts, timeouts, http_errors, server_errors, p95_ok_elapsed_ms
FROM per_series JOIN attempts USING (series_code)"""

FETCH_WINDOW_AUDIT_SQL = """
WITH years AS (
    SELECT k.series_code, coalesce(k.lookback_years, i.lookback_years) AS years
    FROM series_catalog k LEFT JOIN indicators i USING (indicator)
),
expected AS (
    SELECT a.attempt_id, a.series_code, a.date_from, a.date_to, y.series_code IS NOT NULL AS known,
           strftime(CAST(a.run_date - CAST(y.years * 365 AS INTEGER) AS DATE), '%d/%m/%Y') AS expected_from,
           strftime(a.run_date, '%d/%m/%Y') AS expected_to
    FROM fetch_attempts a LEFT JOIN years y USING (series_code)
)
SELECT attempt_id, series_code,
       CASE WHEN NOT known THEN 'unknown_series'
            WHEN date_to IS DISTINCT FROM expected_to THEN 'bad_date_to'
            WHEN date_from IS DISTINCT FROM expected_from THEN 'bad_date_from' END AS reason,
       date_from, date_to,
       CASE WHEN known THEN expected_from END AS expected_from,
       CASE WHEN known THEN expected_to END AS expected_to
FROM expected
WHERE NOT known OR date_to IS DISTINCT FROM expected_to OR date_from IS DISTINCT FROM expected_from"""


LANDING_TRACE_SQL = r"""
WITH parts AS (
    SELECT version_id, modified_at, CASE WHEN len(string_split(path, '/')) = 3 THEN string_split(path, '/')[2] END AS series_code,
           regexp_extract(path, '^bronze/([^/]+)/([^/]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', ['folder', 'stem', 'day']) AS p
    FROM snapshot_files
),
events AS (
    SELECT series_code, CASE WHEN p.folder = p.stem THEN TRY_CAST(p.day AS DATE) END AS run_date,
           epoch_us(modified_at) AS t, 1 AS kind, version_id AS id FROM parts
    UNION ALL
    SELECT series_code, run_date, epoch_us(started_at) + elapsed_ms * 1000, 0, attempt_id FROM fetch_attempts WHERE outcome = 'ok'
),
near AS (
    SELECT *, lag(kind) OVER w AS prev_kind, lag(id) OVER w AS prev_id, lag(t) OVER w AS prev_t, lead(kind) OVER w AS next_kind
    FROM events WINDOW w AS (PARTITION BY series_code, run_date ORDER BY t, kind, id)
)
SELECT series_code, run_date,
       CASE WHEN kind = 0 THEN 'no_version' WHEN prev_kind = 0 AND run_date IS NOT NULL THEN 'matched' ELSE 'no_request' END AS status,
       CASE WHEN kind = 1 THEN id END AS version_id,
       CASE WHEN kind = 0 THEN id WHEN prev_kind = 0 AND run_date IS NOT NULL THEN prev_id END AS attempt_id,
       CASE WHEN kind = 1 AND prev_kind = 0 AND run_date IS NOT NULL THEN t - prev_t END AS write_delay_us
FROM near WHERE kind = 1 OR next_kind IS DISTINCT FROM 1"""
