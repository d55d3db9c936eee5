"""Shared test helpers: hand-built input tables and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd

from macroseries.sources.tables import TABLE_NAMES

UTC = dt.timezone.utc

INDICATOR_ROWS = [
    ("selic", "taxa_selic_diaria", "daily", 3, ">= 0", "percent per day"),
    ("dolar", "cotacao_dolar", "daily", 3, "> 0", "local currency per US dollar"),
    ("ipca", "variacao_ipca_mensal", "monthly", 5, "any", "percent per month"),
    ("ibcbr", "indice_ibcbr", "monthly", 5, "> 0", "index points"),
]

SCHEMAS = {
    "indicators": "indicator string, value_column string, cadence string, lookback_years int, domain string, unit string",
    "economies": "economy_id bigint, economy_code string, economy_name string, currency_code string, added_at timestamp",
    "series_catalog": "series_id bigint, series_code string, economy_id bigint, indicator string, endpoint string, lookback_years int, active boolean, added_at timestamp",
    "snapshot_files": "version_id bigint, path string, modified_at timestamp, size_bytes bigint, content_type string, content string",
    "fetch_attempts": "attempt_id bigint, series_code string, run_date date, attempt int, started_at timestamp, elapsed_ms int, http_status int, outcome string, error_message string, date_from string, date_to string",
}


def ts(day: str, hour: int = 22) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


def payload(records) -> str:
    """A JSON array body from (data, valor) pairs; valor may be a number or text."""
    return json.dumps([{"data": d, "valor": v} for d, v in records])


class Store:
    """Builds a folder of input tables for a small made-up series service."""

    def __init__(self):
        self.economies = [(1, "HOM", "Home", "HMR", ts("2020-01-01"))]
        self.catalog = []
        self.snapshots = []
        self.attempts = []

    def series(self, code: str, indicator: str, economy_id: int = 1, active: bool = True, years=None):
        self.catalog.append((len(self.catalog) + 1, code, economy_id, indicator, f"https://example.invalid/{code}", years, active, ts("2020-01-02")))
        return self

    def snapshot(self, code: str, run_day: str, body: str, written: dt.datetime | None = None, path: str | None = None):
        path = path or f"bronze/{code}/{code}_{run_day}.json"
        self.snapshots.append((len(self.snapshots) + 1, path, written or ts(run_day), len(body.encode()), "application/json", body))
        return self

    def write(self, spark, root: str) -> str:
        rows = {
            "indicators": INDICATOR_ROWS,
            "economies": self.economies,
            "series_catalog": self.catalog,
            "snapshot_files": self.snapshots,
            "fetch_attempts": self.attempts,
        }
        for name in TABLE_NAMES:
            spark.createDataFrame(rows[name], SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
        return root


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(UTC).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(actual_df, con, sql: str, keys: list[str]):
    """The Spark result equals the SQL result: same columns, same rows (floats to 1e-9)."""
    expected = con.execute(sql).df()
    actual = actual_df.toPandas()
    assert list(actual.columns) == list(expected.columns)
    a_rows = sorted(rows_of(actual[keys + [c for c in actual.columns if c not in keys]]), key=_key)
    e_rows = sorted(rows_of(expected[keys + [c for c in expected.columns if c not in keys]]), key=_key)
    assert len(a_rows) == len(e_rows), (len(a_rows), len(e_rows))
    for a, e in zip(a_rows, e_rows):
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)
