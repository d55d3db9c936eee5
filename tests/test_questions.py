"""Questions asked of the monthly fact, on hand-made series with known answers."""

import datetime as dt

import pytest

from macroseries.functions.rounding import round_half_away
from macroseries.plans import calendar, clean
from macroseries.sources import bronze
from macroseries.sources.tables import SeriesInputs
from tests.helpers import Store, payload

D = dt.date


def _months(values, start=1):
    return [(f"01/{start + i:02d}/2024", str(value)) for i, value in enumerate(values)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # Made-up series; July's inflation was published twice, on different days.
    store = Store().series("HOM.selic", "selic").series("HOM.ipca", "ipca")
    store.economies.append((2, "ABC", "Abroad", "ABD", store.economies[0][4]))
    store.series("ABC.selic", "selic", economy_id=2).series("ABC.ipca", "ipca", economy_id=2)
    store.snapshot("HOM.selic", "2024-08-01", payload(_months([10, 20, 30, 40, 50, 60, 70])))
    store.snapshot("HOM.ipca", "2024-08-01", payload(_months([1, 5, 2, 4, 3, 0, 1]) + [("15/07/2024", "2")]))
    store.snapshot("ABC.selic", "2024-08-01", payload(_months([9, 8])))
    store.snapshot("ABC.ipca", "2024-08-01", payload(_months([1, 1])))
    return store.write(spark, str(tmp_path_factory.mktemp("questions")))


def test_large_values_are_rounded_to_themselves(spark):
    df = spark.createDataFrame([(2e18,), (2.675,), (None,)], "v double")
    assert [r[0] for r in df.select(round_half_away(df.v, 2)).collect()] == [2e18, 2.68, None]


@pytest.mark.parametrize("body,kind", [
    ('[{"data": "01/01/2024", "valor": "1"}]', "array"), ("[]", "array"), ('[{"data": "01/01/2024"}] trailing', "not_json"),
    ("[{'data': '01/01/2024'}]", "not_json"), ('{"error": 1}', "not_array"), (" ", "empty_text"),
])
def test_body_kinds_are_strict(spark, body, kind):
    df = spark.createDataFrame([(body,)], "content string")
    assert df.select(bronze.document_kind(df.content)).first()[0] == kind


def test_numbers_keep_their_digits(spark, tmp_path):
    store = Store().series("HOM.dolar", "dolar")
    store.snapshot("HOM.dolar", "2024-03-01", '[{"data": "01/02/2024", "valor": 5.10}, {"data": "02/02/2024", "valor": 1e2}]')
    rows = clean.bronze_records(spark, store.write(spark, str(tmp_path))).orderBy("pos").collect()
    assert [r.valor_raw for r in rows] == ["5.10", "1e2"]


def test_bodies_are_not_shuffled(spark, sf01):
    t = SeriesInputs.load(spark, sf01)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        chosen = bronze.latest_versions(bronze.catalogued_versions(t.snapshot_files, t.series_catalog))
        plan = bronze.attach_content(chosen, t.snapshot_files)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_weekend_quote_reaches_monday_and_values_hold_past_the_end(spark, tmp_path):
    store = Store().series("HOM.dolar", "dolar").series("HOM.selic", "selic")
    store.snapshot("HOM.dolar", "2024-03-10", payload([("01/03/2024", "5"), ("03/03/2024", "6"), ("05/03/2024", "7")]))
    store.snapshot("HOM.selic", "2024-03-10", payload([("01/03/2024", "1"), ("07/03/2024", "2")]))
    root = store.write(spark, str(tmp_path))
    filled = calendar.calendar_fill(spark, root).where("series_code = 'HOM.dolar'").orderBy("cal_date").collect()
    assert [(r.cal_date.day, r.value, r.source_date.day) for r in filled] == [(1, 5.0, 1), (4, 6.0, 3), (5, 7.0, 5)]
    panel = calendar.economy_daily_panel(spark, root).orderBy("cal_date").collect()
    assert [(r.cal_date.day, r.dolar, r.selic) for r in panel] == [(1, 5.0, 1.0), (4, 6.0, 1.0), (5, 7.0, 1.0), (6, 7.0, 1.0), (7, 7.0, 2.0)]
