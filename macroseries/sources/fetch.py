"""Landing: plan each active series' request window, fetch it on executors
and store each response in bronze.

The window of a run on day ``d`` for a series with a look-back of ``y`` years
is ``d - 365 * y`` days to ``d`` (leap days are not counted), both as
zero-padded ``dd/MM/yyyy`` text.  Fetching runs inside ``mapInPandas`` over a
repartitioned plan, so many series are requested in parallel; the transport
is injectable so tests and replays need no network.

Landed objects are written with Spark's text writer, partitioned by series
and run date with dynamic overwrite: a same-day rerun replaces that day's
object and leaves other days alone.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.paths import snapshot_path
from macroseries.session import cut_lineage
from macroseries.sources.tables import SeriesInputs

DEFAULT_AS_OF = dt.date(2026, 12, 30)

# Request parameters of the series API: start and end of the window.
PARAM_FROM, PARAM_TO = "dataInicial", "dataFinal"

RESPONSE_SCHEMA = "series_code string, run_date date, url string, http_status int, outcome string, elapsed_ms int, error_message string, body string"

Transport = Callable[[str, dict[str, str], float], tuple[int, str]]


def expected_window(run_date: Column, years: Column) -> tuple[Column, Column]:
    """(date_from, date_to) text of the request window ending on ``run_date``."""
    start = F.date_sub(run_date, (years * F.lit(365)).cast("int"))
    return F.date_format(start, "dd/MM/yyyy"), F.date_format(run_date, "dd/MM/yyyy")


def plan_requests(series_catalog: DataFrame, indicators: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One request per active series: endpoint, look-back years, window and target path."""
    run_date = F.lit(as_of).cast("date")
    defaults = indicators.select("indicator", F.col("lookback_years").alias("_default"))
    active = series_catalog.where(F.col("active")).join(defaults, "indicator", "left")
    years = F.coalesce(F.col("lookback_years"), F.col("_default")).cast("int")
    date_from, date_to = expected_window(run_date, years)
    return active.select(
        "series_code", "endpoint",
        years.alias("years"),
        date_from.alias("date_from"),
        date_to.alias("date_to"),
        snapshot_path(F.col("series_code"), run_date).alias("snapshot_path"),
    )


def request_plan(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The requests a landing run on ``as_of`` makes."""
    t = SeriesInputs.load(spark, root)
    return plan_requests(t.series_catalog, t.indicators, as_of)


def http_transport(url: str, params: dict[str, str], timeout: float) -> tuple[int, str]:
    """GET ``url`` with query ``params`` asking for JSON; returns (status, body)."""
    query = urllib.parse.urlencode(params)
    request = urllib.request.Request(f"{url}{'&' if '?' in url else '?'}{query}", headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def fetch_batches(transport: Transport, run_date: dt.date, timeout: float = 15.0, attempts: int = 3):
    """A ``mapInPandas`` function that fetches each planned request with retries."""

    def response(*values) -> pd.DataFrame:
        return pd.DataFrame([values], columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")]).astype({"http_status": "Int32"})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                if not isinstance(row.endpoint, str):
                    yield response(row.series_code, run_date, None, None, "no_endpoint", 0, "the series has no endpoint", None)
                    continue
                params = {PARAM_FROM: row.date_from, PARAM_TO: row.date_to}
                status, body, error, outcome, elapsed = None, None, None, "timeout", 0
                for _ in range(attempts):
                    started = dt.datetime.now()
                    try:
                        status, body = transport(row.endpoint, params, timeout)
                        outcome = "ok" if 200 <= status < 300 else "http_error"
                        error = None if outcome == "ok" else body
                    except (TimeoutError, OSError) as err:
                        status, body, outcome, error = None, None, "timeout", str(err)
                    elapsed = int((dt.datetime.now() - started).total_seconds() * 1000)
                    if outcome == "ok":
                        break
                yield response(row.series_code, run_date, row.endpoint, status, outcome, elapsed, error, body if outcome == "ok" else None)

    return fetch


def fetch_responses(plan: DataFrame, transport: Transport, run_date: dt.date, parallelism: int | None = None) -> DataFrame:
    """Fetch every planned request on executors; one response row per series."""
    spread = plan.repartition(parallelism or plan.sparkSession.sparkContext.defaultParallelism, "series_code")
    return spread.mapInPandas(fetch_batches(transport, run_date), RESPONSE_SCHEMA)


def land_responses(responses: DataFrame, bronze_root: str) -> None:
    """Store each successful body under ``series_code=<s>/run_date=<d>/``,
    replacing only the (series, day) folders being written."""
    ok = responses.where(F.col("outcome") == "ok").select("series_code", "run_date", F.col("body").alias("value"))
    (
        ok.repartition("series_code", "run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("series_code", "run_date")
        .text(bronze_root)
    )


def read_landed(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The landed bronze folder as (series_code, run_date, path, body)."""
    text = spark.read.option("basePath", bronze_root).text(bronze_root, wholetext=True)
    return text.select(
        F.col("series_code").cast("string").alias("series_code"),
        F.col("run_date").cast("date").alias("run_date"),
        F.input_file_name().alias("path"),
        F.col("value").alias("body"),
    )


def landed_listing(spark: SparkSession, bronze_root: str) -> DataFrame:
    """One row per landed object: series, run date, path and size in bytes."""
    return read_landed(spark, bronze_root).select(
        "series_code", "run_date", "path", F.octet_length("body").cast("bigint").alias("size_bytes")
    )


def extract(plan: DataFrame, responses_for: Callable[[DataFrame], DataFrame], bronze_root: str) -> DataFrame:
    """Fetch the planned requests with ``responses_for`` and land the bodies.

    ``responses_for`` maps the plan to response rows (``RESPONSE_SCHEMA``);
    ``http_responses`` is the network fetch.  Requests are made once.  Returns
    every response with its outcome, so failed requests can be reported.
    """
    responses = cut_lineage(plan.sparkSession, responses_for(plan))
    land_responses(responses, bronze_root)
    return responses


def http_responses(run_date: dt.date, transport: Transport = http_transport) -> Callable[[DataFrame], DataFrame]:
    """Responses fetched over HTTP (or any injected transport) on executors."""
    return lambda plan: fetch_responses(plan, transport, run_date)


def extract_to_bronze(
    spark: SparkSession, root: str, bronze_root: str, as_of: dt.date = DEFAULT_AS_OF,
    transport: Transport = http_transport,
) -> DataFrame:
    """Plan every active series for ``as_of``, fetch it and land it under
    ``bronze_root``; returns the landed listing.  When a request failed, what
    succeeded is landed and the run then fails."""
    t = SeriesInputs.load(spark, root)
    responses = extract(plan_requests(t.series_catalog, t.indicators, as_of), http_responses(as_of, transport), bronze_root)
    failed = responses.where(F.col("outcome") != "ok").select("series_code", "outcome")
    if n := failed.count():
        some = ", ".join(f"{row.series_code} ({row.outcome})" for row in failed.orderBy("series_code").limit(20).collect())
        raise RuntimeError(f"{n} of the planned requests failed: {some}")
    return landed_listing(spark, bronze_root)


# Reference SQL (DuckDB dialect) for the plan of a run on the default day.

REQUEST_PLAN_SQL = """
SELECT k.series_code, k.endpoint, coalesce(k.lookback_years, i.lookback_years) AS years,
       strftime(CAST(DATE '2026-12-30' - CAST(coalesce(k.lookback_years, i.lookback_years) * 365 AS INTEGER) AS DATE), '%d/%m/%Y') AS date_from,
       strftime(DATE '2026-12-30', '%d/%m/%Y') AS date_to,
       'bronze/' || k.series_code || '/' || k.series_code || '_2026-12-30.json' AS snapshot_path
FROM series_catalog k LEFT JOIN indicators i USING (indicator)
WHERE k.active"""
