"""Cleaning one dirty snapshot: validation, first-valid-wins deduplication, and
failures on malformed chosen snapshots."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from macroseries.plans import clean
from tests.helpers import Store, payload, ts

# Made-up payload with the dirt real responses carry.
DIRTY = [
    ("04/01/2024", "4.93"),
    ("02/01/2024", "abc"),
    ("02/01/2024", "4.89"),
    ("02/01/2024", "4.99"),
    ("3/1/2024", "4.92"),
    ("05/01/2024", "4,91"),
    ("08/01/2024", "NaN"),
    ("09/01/2024", "1.5d"),
    ("", "4.90"),
    (None, "4.90"),
]


def _store(records, extra=()):
    store = Store().series("HOM.dolar", "dolar")
    store.snapshot("HOM.dolar", "2024-01-10", payload(list(records) + list(extra)))
    return store


def test_dirty_payload_keeps_first_valid_record_per_date(spark, scratch):
    root = _store(DIRTY).write(spark, scratch)
    rows = clean.clean_all_series(spark, root).orderBy("obs_date").collect()
    assert [(r.obs_date, r.value) for r in rows] == [
        (dt.date(2024, 1, 2), 4.89),
        (dt.date(2024, 1, 3), 4.92),
        (dt.date(2024, 1, 4), 4.93),
    ]
    assert {r.value_column for r in rows} == {"cotacao_dolar"}


def test_record_statuses(spark, scratch):
    root = _store(DIRTY).write(spark, scratch)
    rows = {r.pos: r for r in clean.record_validation(spark, root).collect()}
    assert rows[1].value_status == "invalid" and rows[1].date_status == "ok"
    assert rows[4].obs_date == dt.date(2024, 1, 3)
    assert [rows[i].value_status for i in (5, 6, 7)] == ["invalid"] * 3
    assert rows[8].date_status == "missing" and rows[9].date_status == "missing"


@pytest.mark.parametrize("bad_date", ["31/02/2024", "2024-01-02"])
def test_invalid_date_in_chosen_snapshot_fails_the_job(spark, scratch, bad_date):
    root = _store(DIRTY, [(bad_date, "5.0")]).write(spark, scratch)
    with pytest.raises((PySparkException, Py4JJavaError)):
        clean.clean_all_series(spark, root).collect()


@pytest.mark.parametrize("body", ['[{"data": "02/01/2024", "valor"', '{"error": "x"}', "<html>oops</html>"])
def test_malformed_chosen_snapshot_fails_the_job(spark, scratch, body):
    store = Store().series("HOM.dolar", "dolar")
    store.snapshot("HOM.dolar", "2024-01-09", payload([("02/01/2024", "5.0")]))
    store.snapshot("HOM.dolar", "2024-01-10", body)
    root = store.write(spark, scratch)
    with pytest.raises((PySparkException, Py4JJavaError)):
        clean.clean_all_series(spark, root).collect()


def test_malformed_older_version_is_never_read(spark, scratch):
    store = Store().series("HOM.dolar", "dolar")
    store.snapshot("HOM.dolar", "2024-01-09", '{"error": "x"}')
    store.snapshot("HOM.dolar", "2024-01-10", payload([("02/01/2024", "5.0")]))
    root = store.write(spark, scratch)
    assert clean.clean_all_series(spark, root).count() == 1


def test_numbers_and_text_values(spark, scratch):
    # Made-up records: numbers, padded text, zero and negative values.
    body = json.dumps([
        {"data": "02/01/2024", "valor": 0.0},
        {"data": "03/01/2024", "valor": -0.0005},
        {"data": "04/01/2024", "valor": "  5.1234 "},
        {"data": "05/01/2024", "valor": "-", "obs": "x"},
    ])
    store = Store().series("HOM.selic", "selic")
    store.snapshot("HOM.selic", "2024-01-10", body)
    root = store.write(spark, scratch)
    raw = {r.pos: r for r in clean.bronze_records(spark, root).collect()}
    assert [raw[i].valor_raw for i in range(4)] == ["0.0", "-0.0005", "  5.1234 ", "-"]
    assert raw[3].extra_fields == 1
    values = {r.obs_date.day: r.value for r in clean.clean_all_series(spark, root).collect()}
    assert values == {2: 0.0, 3: -0.0005, 4: 5.1234}


def test_latest_snapshot_is_chosen_by_write_time_not_name(spark, scratch):
    store = Store().series("HOM.dolar", "dolar")
    store.snapshot("HOM.dolar", "2024-01-10", payload([("02/01/2024", "5.0")]), written=ts("2024-01-10"))
    # A backfill: older file name, newest write time.
    store.snapshot("HOM.dolar", "2024-01-05", payload([("02/01/2024", "6.0"), ("03/01/2024", "6.1")]), written=ts("2024-01-11"))
    root = store.write(spark, scratch)
    chosen = clean.latest_snapshot(spark, root).collect()
    assert len(chosen) == 1
    assert chosen[0].path.endswith("_2024-01-05.json")
    assert chosen[0].run_date == dt.date(2024, 1, 5) and chosen[0].records == 2 and chosen[0].is_array


def test_empty_newest_snapshot_yields_no_rows(spark, scratch):
    store = Store().series("HOM.dolar", "dolar")
    store.snapshot("HOM.dolar", "2024-01-09", payload([("02/01/2024", "5.0")]))
    store.snapshot("HOM.dolar", "2024-01-10", "[]")
    root = store.write(spark, scratch)
    assert clean.clean_all_series(spark, root).count() == 0
    row = clean.latest_snapshot(spark, root).collect()[0]
    assert row.is_empty and row.records == 0
