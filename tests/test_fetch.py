"""Landing runs: request windows, executor-side fetch with an injected
transport, retries, and same-day replacement in bronze."""

import datetime as dt
import json
import os

import pytest

from macroseries.sources import fetch
from tests.helpers import Store


def fake_transport(url, params, timeout):
    """Made-up source: echoes the window as a one-record array; fails for 'bad'."""
    if "bad" in url:
        return 500, "<html>" + "server error " * 500
    return 200, json.dumps([{"data": params[fetch.PARAM_TO], "valor": "1.0"}])


def _catalog():
    store = Store().series("HOM.dolar", "dolar").series("HOM.ipca", "ipca", years=10).series("HOM.selic", "selic", active=False)
    store.series("HOM.bad", "ibcbr")
    store.catalog[-1] = store.catalog[-1][:4] + ("https://example.invalid/bad",) + store.catalog[-1][5:]
    return store


def test_request_plan_windows(spark, scratch):
    root = _catalog().write(spark, scratch)
    rows = {r.series_code: r for r in fetch.request_plan(spark, root, dt.date(2024, 3, 1)).collect()}
    assert set(rows) == {"HOM.dolar", "HOM.ipca", "HOM.bad"}
    assert (rows["HOM.dolar"].years, rows["HOM.dolar"].date_from, rows["HOM.dolar"].date_to) == (3, "02/03/2021", "01/03/2024")
    assert rows["HOM.ipca"].years == 10 and rows["HOM.ipca"].date_from == "04/03/2014"
    assert rows["HOM.dolar"].snapshot_path == "bronze/HOM.dolar/HOM.dolar_2024-03-01.json"


def test_fetch_lands_responses_and_rerun_replaces_the_day(spark, scratch):
    root = _catalog().write(spark, os.path.join(scratch, "in"))
    bronze_root = os.path.join(scratch, "bronze")
    day = dt.date(2024, 3, 1)
    for run_day in (day, dt.date(2024, 3, 4), day):
        with pytest.raises(RuntimeError, match="1 of the planned requests failed: HOM.bad"):
            fetch.extract_to_bronze(spark, root, bronze_root, run_day, transport=fake_transport)
    landed = fetch.read_landed(spark, bronze_root).collect()
    assert sorted((r.series_code, r.run_date) for r in landed) == [
        ("HOM.dolar", day), ("HOM.dolar", dt.date(2024, 3, 4)), ("HOM.ipca", day), ("HOM.ipca", dt.date(2024, 3, 4)),
    ]
    body = [r.body for r in landed if r.series_code == "HOM.dolar" and r.run_date == day][0]
    assert json.loads(body) == [{"data": "01/03/2024", "valor": "1.0"}]


def test_failed_requests_are_reported_after_retries(spark, scratch):
    root = _catalog().write(spark, os.path.join(scratch, "in"))
    t = fetch.SeriesInputs.load(spark, root)
    plan = fetch.plan_requests(t.series_catalog, t.indicators, dt.date(2024, 3, 1))
    responses = {r.series_code: r for r in fetch.fetch_responses(plan, fake_transport, dt.date(2024, 3, 1)).collect()}
    assert responses["HOM.bad"].outcome == "http_error" and responses["HOM.bad"].http_status == 500
    assert responses["HOM.bad"].body is None and len(responses["HOM.bad"].error_message) > 5000
    assert responses["HOM.dolar"].outcome == "ok"


def test_series_without_endpoint_is_a_failed_request(spark, scratch):
    store = Store().series("HOM.dolar", "dolar")
    store.catalog[0] = store.catalog[0][:4] + (None,) + store.catalog[0][5:]
    t = fetch.SeriesInputs.load(spark, store.write(spark, scratch))
    plan = fetch.plan_requests(t.series_catalog, t.indicators, dt.date(2024, 3, 1))
    assert [r.outcome for r in fetch.fetch_responses(plan, fake_transport, dt.date(2024, 3, 1)).collect()] == ["no_endpoint"]
