"""Calendar fill and the economy panel on a hand-built economy."""

import datetime as dt

from macroseries.plans import calendar
from tests.helpers import Store, payload

D = dt.date


def _store():
    # Made-up quotes with a missing Wednesday and a monthly series missing February.
    store = Store().series("HOM.dolar", "dolar").series("HOM.ipca", "ipca")
    store.snapshot("HOM.dolar", "2024-01-10", payload([("01/01/2024", "5.0"), ("02/01/2024", "5.1"), ("04/01/2024", "5.2"), ("08/01/2024", "5.3")]))
    store.snapshot("HOM.ipca", "2024-04-10", payload([("01/01/2024", "0.4"), ("01/03/2024", "0.6")]))
    return store


def test_calendar_fill_carries_last_value_forward(spark, scratch):
    root = _store().write(spark, scratch)
    rows = {(r.series_code, r.cal_date): r for r in calendar.calendar_fill(spark, root).collect()}
    dolar = sorted(d for (s, d) in rows if s == "HOM.dolar")
    assert dolar == [D(2024, 1, d) for d in (1, 2, 3, 4, 5, 8)]
    assert (rows[("HOM.dolar", D(2024, 1, 3))].value, rows[("HOM.dolar", D(2024, 1, 3))].filled) == (5.1, True)
    assert rows[("HOM.dolar", D(2024, 1, 5))].source_date == D(2024, 1, 4)
    feb = rows[("HOM.ipca", D(2024, 2, 1))]
    assert (feb.value, feb.filled, feb.source_date) == (0.4, True, D(2024, 1, 1))


def test_economy_panel_holds_monthly_values_for_their_month(spark, scratch):
    root = _store().write(spark, scratch)
    rows = {r.cal_date: r for r in calendar.economy_daily_panel(spark, root).collect()}
    assert len(rows) == 6
    assert (rows[D(2024, 1, 3)].dolar, rows[D(2024, 1, 3)].ipca) == (5.1, 0.4)
