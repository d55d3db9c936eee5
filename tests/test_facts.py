"""The daily and monthly facts on hand-sized series with known results."""

import datetime as dt

import pytest
from macroseries.plans import daily, profile
from tests.helpers import Store, payload

D = dt.date

# Made-up daily quotes with moves just below, at and above the bands.
QUOTES = [
    ("02/01/2024", "5.0000"), ("03/01/2024", "5.1000"), ("04/01/2024", "4.9980"), ("05/01/2024", "5.0480"),
    ("08/01/2024", "5.0490"), ("09/01/2024", "5.1498"), ("15/01/2024", "5.0900"), ("16/01/2024", "5.0950"),
]


@pytest.fixture(scope="module")
def daily_root(spark, tmp_path_factory):
    store = Store().series("HOM.dolar", "dolar")
    store.snapshot("HOM.dolar", "2024-01-17", payload(QUOTES))
    return store.write(spark, str(tmp_path_factory.mktemp("daily")))


def test_stress_days_are_one_sided_and_strict(spark, daily_root):
    # 2024-01-09 moves 1.996%, rounds to 2.00 and is flagged, but is not strictly above 2.0.
    assert daily.fx_stress_days(spark, daily_root).count() == 0


def test_long_gaps_let_weekends_pass(spark, daily_root):
    rows = daily.fx_long_gaps(spark, daily_root).collect()
    assert [(r.obs_date, r.gap_days) for r in rows] == [(D(2024, 1, 15), 6)]
    counts = daily.fx_gap_count(spark, daily_root).collect()[0]
    assert (counts.n_obs, counts.long_gaps) == (8, 1)


def test_describe_percentiles_interpolate(spark, daily_root):
    row = profile.describe_tails(spark, daily_root).collect()[0]
    assert row.n == 8
    assert row.mean == pytest.approx(5.066225)
    assert row.std == pytest.approx(0.052356, abs=1e-6)
    expected = {"p01": 4.99814, "p05": 4.9987, "p50": 5.0695, "p95": 5.13237, "p99": 5.146314}
    for name, value in expected.items():
        assert getattr(row, name) == pytest.approx(value, abs=1e-9)
    quartiles = profile.describe_series(spark, daily_root).collect()[0]
    assert (quartiles.p25, quartiles.p75) == (pytest.approx(5.036), pytest.approx(5.09625))


@pytest.fixture(scope="module")
def monthly_root(spark, tmp_path_factory):
    # Made-up ragged coverage: March is in no series.
    store = Store()
    for code, kind in [("HOM.selic", "selic"), ("HOM.dolar", "dolar"), ("HOM.ipca", "ipca"), ("HOM.ibcbr", "ibcbr")]:
        store.series(code, kind)
    store.snapshot("HOM.selic", "2024-04-02", payload([("02/01/2024", "0.04"), ("03/01/2024", "0.06"), ("01/02/2024", "0.04"), ("01/04/2024", "0.03")]))
    store.snapshot("HOM.dolar", "2024-04-02", payload([("01/02/2024", "5.00"), ("02/02/2024", "5.10"), ("01/04/2024", "5.252")]))
    store.snapshot("HOM.ipca", "2024-04-02", payload([("01/12/2023", "0.50"), ("01/01/2024", "0.40"), ("01/02/2024", "0.80")]))
    store.snapshot("HOM.ibcbr", "2024-04-02", payload([("01/11/2023", "140"), ("01/12/2023", "147"), ("01/01/2024", "0"), ("01/02/2024", "150")]))
    return store.write(spark, str(tmp_path_factory.mktemp("monthly")))


EXPECTED_MONTHLY = [
    # month, fx mean, fx days, rate mean, rate sum, ipca, ibcbr, ipca 12m, real monthly, real annual, mom, yoy, fx mom
    (D(2023, 11, 1), None, None, None, None, None, 140.0, None, None, None, None, None, None),
    (D(2023, 12, 1), None, None, None, None, 0.5, 147.0, 0.5, None, None, 5.0, None, None),
    (D(2024, 1, 1), None, None, 0.05, 0.1, 0.4, 0.0, 0.9, -0.3, -0.85, -100.0, None, None),
    (D(2024, 2, 1), 5.05, 2, 0.04, 0.04, 0.8, 150.0, 1.7, -0.76, -1.66, None, None, None),
    (D(2024, 4, 1), 5.252, 1, 0.03, 0.03, None, None, 1.7, None, -1.67, None, None, 4.0),
]


def test_volatility_regimes_are_spells_above_the_median(spark, daily_root):
    fact = daily.daily_fx_fact(spark, daily_root)
    vols = {r.data_cotacao: r.volatilidade_movel_30d for r in fact.collect()}
    spells = daily.fx_volatility_regimes(spark, daily_root).orderBy("regime_start").collect()
    median = spells[0].median_volatility
    assert median == pytest.approx(0.0551)
    # Volatilities after the first row: 0.0707, 0.0583, 0.0482, 0.0421, 0.0589, 0.0551, 0.0524.
    assert [(s.regime_start, s.regime_end, s.days) for s in spells] == [
        (D(2024, 1, 3), D(2024, 1, 4), 2), (D(2024, 1, 9), D(2024, 1, 9), 1),
    ]
    assert spells[0].peak_volatility == vols[D(2024, 1, 3)]
