"""Policy responses, value at risk and forecasts on hand-worked cases."""

import datetime as dt
import math
import random

from macroseries.plans import forecast, risk
from tests.helpers import Store, payload

CLEAN = "series_code string, indicator string, value_column string, obs_date date, value double"
START = dt.date(2024, 1, 1)


def _rows(code, kind, values):
    return [(code, kind, "v", START + dt.timedelta(days=i), float(v)) for i, v in values]


def test_response_counts_quotes_and_is_null_without_enough(spark):
    clean = spark.createDataFrame(
        _rows("H.selic", "selic", [(0, 10), (2, 11), (3, 11), (9, 12)])
        + _rows("H.dolar", "dolar", [(1, 4), (2, 5), (3, 5), (4, 5), (7, 5), (8, 6), (9, 7)]) + _rows("X.dolar", "dolar", [(5, 0), (20, 1)]), CLEAN)
    catalog = spark.createDataFrame([("H.selic", 1), ("H.dolar", 1), ("X.dolar", 1), ("Y.dolar", 2)], "series_code string, economy_id long")
    found = {(r.fx_series, r.decision_date.day): (r.old_rate, r.new_rate, r.fx_before, r.fx_after, r.fx_change_pct) for r in risk.fx_response_frame(clean, catalog, 5).collect()}
    assert found == {
        ("H.dolar", 3): (10.0, 11.0, 4.0, 6.0, 50.0), ("H.dolar", 10): (11.0, 12.0, 6.0, None, None),
        ("X.dolar", 3): (10.0, 11.0, None, None, None), ("X.dolar", 10): (11.0, 12.0, 0.0, None, None),
    }


def test_value_at_risk_equals_sorting_each_window(spark):
    rng = random.Random(1)
    values = [rng.choice([4, 5, 5, 6, 7]) for _ in range(40)]
    values[17] = 0
    fx = spark.createDataFrame([("A", START + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)], "series_code string, obs_date date, value double")
    changes = [(START + dt.timedelta(days=i), (b - a) / a * 100) for i, (a, b) in enumerate(zip(values, values[1:]), 1) if a]
    expected = {}
    for n in range(7, len(changes)):
        past, at = sorted(c for _, c in changes[n - 7 : n]), 6 * 0.9
        expected[changes[n][0]] = past[int(at)] + (past[int(at) + 1] - past[int(at)]) * (at - int(at))
    found = {r.obs_date: r for r in risk.value_at_risk_frame(fx, 7, 0.9).collect()}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[day].var_pct, value) and found[day].breach == (found[day].change_pct > found[day].var_pct) for day, value in expected.items())


def test_forecasts_never_look_ahead(spark):
    rng = random.Random(2)
    rows = [(code, dt.date(2020 + i // 12, i % 12 + 1, 1), round(rng.gauss(0.4, 0.2), 2)) for code, n in (("A", 40), ("B", 24), ("C", 23)) for i in range(n)]
    fact = lambda rows: spark.createDataFrame(rows, "economy_code string, data_referencia date, ipca_mensal double")
    found = {(r.economy_code, r.data_referencia): r for r in forecast.forecast_frame(fact([*rows, rows[3]])).collect()}
    assert {code: sum(key[0] == code for key in found) for code in "ABC"} == {"A": 13, "B": 1, "C": 0}
    coming = found["A", dt.date(2023, 5, 1)]
    assert coming.actual is None and coming.last_value == rows[39][2] and coming.forecast is not None
    cut = dt.date(2023, 1, 1)
    changed = {(r.economy_code, r.data_referencia): r.forecast for r in forecast.forecast_frame(fact([(c, m, v if m < cut else 9.0) for c, m, v in rows])).collect()}
    assert changed["A", cut] == found["A", cut].forecast
    tested = [r for r in found.values() if r.actual is not None]
    assert sum(abs(r.forecast - r.actual) for r in tested) < sum(abs(r.last_value - r.actual) for r in tested)
