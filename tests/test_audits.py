"""Bronze and series audits on hand-built stores."""

import datetime as dt

import pytest
from macroseries.plans import fetch_log, history, profile, revisions
from tests.helpers import Store, payload, ts


def test_series_audit_counts_domain_and_nulls(spark, scratch):
    # Made-up values 1, 0, -1 and a missing one, for a "> 0" and a ">= 0" series.
    records = [("02/01/2024", "1"), ("03/01/2024", "0"), ("04/01/2024", "-1"), ("05/01/2024", None)]
    store = Store().series("HOM.dolar", "dolar").series("HOM.selic", "selic")
    store.snapshot("HOM.dolar", "2024-01-10", payload(records))
    store.snapshot("HOM.selic", "2024-01-10", payload(records + [("05/01/2024", "2")]))
    root = store.write(spark, scratch)
    got = {(r.series_code, r.check_name): r.violations for r in profile.series_audit(spark, root).collect()}
    assert got[("HOM.dolar", "value_not_null")] == 1
    assert got[("HOM.dolar", "domain")] == 3
    assert got[("HOM.selic", "domain")] == 2
    assert got[("HOM.selic", "unique_date")] == 1
    assert got[("HOM.dolar", "unique_date")] == 0


def test_revisions_and_release_history(spark, scratch):
    store = Store().series("HOM.ibcbr", "ibcbr")
    store.snapshot("HOM.ibcbr", "2024-01-10", payload([("01/10/2023", "100"), ("01/11/2023", "101")]))
    store.snapshot("HOM.ibcbr", "2024-01-20", '{"error": "x"}')
    store.snapshot("HOM.ibcbr", "2024-02-10", payload([("01/11/2023", "101.5"), ("01/12/2023", "102")]))
    store.snapshot("HOM.ibcbr", "2024-03-10", payload([("01/11/2023", "101.5"), ("01/12/2023", "102.5"), ("01/01/2024", "103")]))
    root = store.write(spark, scratch)
    changes = {(r.obs_date, r.change, r.old_value, r.new_value) for r in revisions.snapshot_revisions(spark, root).collect()}
    assert changes == {(dt.date(2023, 12, 1), "revised", 102.0, 102.5), (dt.date(2024, 1, 1), "added", None, 103.0)}
    releases = {r.obs_date: (r.versions, r.first_value, r.latest_value, r.revisions) for r in history.release_history(spark, root).collect()}
    assert releases[dt.date(2023, 11, 1)] == (3, 101.0, 101.5, 1)
    assert releases[dt.date(2023, 10, 1)] == (1, 100.0, 100.0, 0)
    as_of = revisions.silver_as_of(spark, root, dt.datetime(2024, 1, 25, tzinfo=dt.timezone.utc)).collect()
    assert as_of == []


def test_landing_trace_matches_neighbours(spark, scratch):
    store = Store()
    day, at = dt.date(2024, 1, 5), ts("2024-01-05", 10)
    minute = dt.timedelta(minutes=1)
    store.attempts = [(i, "A.dolar", day, 1, at + n * minute, 60_000, 200, outcome, None, "", "") for i, n, outcome in ((1, 0, "ok"), (2, 1, "ok"), (3, 8, "timeout"), (4, 9, "ok"))]
    for written, path in ((at + 2 * minute, None), (at + 5 * minute, None), (at + 3 * minute, "elsewhere.json")):
        store.snapshot("A.dolar", "2024-01-05", "[]", written=written, path=path)
    store.series("A.dolar", "dolar")
    root = store.write(spark, scratch)
    found = {(r.version_id, r.attempt_id): (r.status, r.write_delay_us) for r in fetch_log.landing_trace(spark, root).collect()}
    assert found == {(None, 1): ("no_version", None), (1, 2): ("matched", 0), (2, None): ("no_request", None), (3, None): ("no_request", None), (None, 4): ("no_version", None)}


def test_one_failed_series_fails_the_landing_day(spark, scratch):
    store = Store().series("A.dolar", "dolar").snapshot("A.dolar", "2024-01-05", "[]")
    days = [dt.date(2024, 1, 5), dt.date(2024, 1, 8)]
    rows = [("B", 0, "timeout"), ("B", 0, "http_error"), ("A", 0, "timeout"), ("A", 0, "ok"), ("C", 0, "timeout"), ("A", 1, "ok")]
    store.attempts = [(i, code, days[d], 1, ts("2024-01-05"), 5, None, outcome, None, "", "") for i, (code, d, outcome) in enumerate(rows)]
    status = fetch_log.landing_run_status(spark, store.write(spark, scratch))
    assert {tuple(map(str, r)) for r in status.collect()} == {
        ("2024-01-05", "3", "1", "2", "['B', 'C']", "False"), ("2024-01-08", "1", "1", "0", "[]", "True")}
    fetch_log.enforce_run(status, days[1])
    with pytest.raises(RuntimeError, match="B, C"):
        fetch_log.enforce_run(status, days[0])
