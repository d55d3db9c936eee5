"""The history of all silver states, and what is derived from two moments."""

import datetime as dt
import random

from macroseries.plans import history, revisions
from macroseries.sources.tables import SeriesInputs
from tests.helpers import Store, payload, ts

DAY = dt.timedelta(days=1)


def _store():
    """Made-up versions of two series: revisions, vanished and returning dates,
    versions written at one moment, and bodies that change nothing."""
    rng = random.Random(5)
    store = Store().series("HOM.dolar", "dolar").series("HOM.ipca", "ipca")
    for i in range(90):
        written = ts("2024-01-01") + (i // 2 * 2 if i % 9 == 0 else i) * 5 * DAY
        records = [(f"{day:02}/03/2024", str(rng.choice([5, 5, 5, 6]))) for day in range(1, 12) if rng.random() < 0.9]
        body = {7: "[]", 13: "<html>", 21: payload([("2024-01-02", "1")]), 33: payload([("01/03/2024", "n/d")])}.get(i, payload(records))
        store.snapshot("HOM.dolar", f"2024-01-{i % 28 + 1:02}", body, written=written)
    store.snapshot("HOM.ipca", "2024-01-05", payload([("01/11/2023", "0.3")]))
    store.snapshot("other.dolar", "2024-01-05", payload([("01/11/2023", "0.3")]))
    return store


def test_any_past_state_can_be_read_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "VERSIONS_AT_ONCE", 4)
    root = _store().write(spark, scratch)
    t = SeriesInputs.load(spark, root)
    rows = history.silver_history(spark, root).collect()
    assert len({(r.series_code, r.obs_date, r.valid_from) for r in rows}) == len(rows)
    for days in (1, 62, 64, 66, 104, 166, 230, 444, 900):
        moment = ts("2024-01-01") + days * DAY
        naive = moment.replace(tzinfo=None)
        then = {(r.series_code, r.obs_date, r.value) for r in rows if r.valid_from <= naive and (r.valid_to is None or r.valid_to > naive)}
        usable = t.snapshot_files.where("content <> '[]' AND content NOT LIKE '<%' AND content NOT LIKE '%2024-01-02%'")
        assert then == {tuple(r) for r in revisions.silver_as_of_frame(usable, t.series_catalog, moment).collect()}


def test_a_large_catalogue_gives_the_same_history(spark, scratch, monkeypatch):
    t = SeriesInputs.load(spark, _store().write(spark, scratch))
    small = history.history_frame(t.snapshot_files, t.series_catalog).collect()
    monkeypatch.setattr("macroseries.sources.bronze.BROADCAST_CODES", 0)
    assert sorted(history.history_frame(t.snapshot_files, t.series_catalog).collect(), key=str) == sorted(small, key=str)


def test_fact_changes_name_the_measures_that_moved(spark, scratch):
    store = Store().series("HOM.dolar", "dolar").series("HOM.ipca", "ipca")
    store.snapshot("HOM.dolar", "2024-01-05", payload([("02/01/2024", "5"), ("03/01/2024", "6")]))
    store.snapshot("HOM.ipca", "2024-01-05", payload([("01/01/2024", "0.5")]))
    store.snapshot("HOM.ipca", "2024-02-05", payload([("01/01/2024", "0.7")]))
    root = store.write(spark, scratch)
    january = dt.date(2024, 1, 1)
    changed = {("HOM", january, "ipca_mensal", 0.5, 0.7), ("HOM", january, "ipca_acumulado_12m", 0.5, 0.7)}
    old, new = ts("2024-01-20"), ts("2024-02-20")
    assert {tuple(r) for r in history.monthly_fact_changes(spark, root, old, new).collect()} == changed
    assert {tuple(r) for r in history.monthly_fact_changes(spark, root, new, old).collect()} == {(*r[:3], r[4], r[3]) for r in changed}
    assert history.monthly_fact_changes(spark, root, new, new).collect() == []
    appeared = {r.measure: (r.old_value, r.new_value) for r in history.monthly_fact_changes(spark, root, ts("2023-01-01"), old).collect()}
    assert appeared == {"dolar_medio": (None, 5.5), "dias_uteis_cambio": (None, 2.0), "ipca_mensal": (None, 0.5), "ipca_acumulado_12m": (None, 0.5)}
