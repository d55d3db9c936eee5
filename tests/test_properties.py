"""Properties: keyed runs equal separate single-series runs, and the physical
split of the input does not change any result."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from macroseries.plans import clean, daily
from macroseries.sources.tables import TABLE_NAMES
from tests.helpers import Store, payload


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_keyed_run_equals_separate_runs(spark, sf01, scratch):
    fact = daily.daily_fx_fact(spark, sf01)
    codes = [r.series_code for r in fact.select("series_code").distinct().collect()]
    catalog = spark.read.parquet(os.path.join(sf01, "series_catalog.parquet"))
    for code in codes[:2]:
        root = os.path.join(scratch, code)
        for name in TABLE_NAMES:
            table = spark.read.parquet(os.path.join(sf01, f"{name}.parquet"))
            if name == "series_catalog":
                table = catalog.where(catalog.series_code == code)
            table.write.parquet(os.path.join(root, f"{name}.parquet"))
        alone = daily.daily_fx_fact(spark, root)
        assert _rows(alone) == _rows(fact.where(fact.series_code == code))


def test_repartitioned_input_gives_the_same_silver(spark, sf01, scratch):
    for name in TABLE_NAMES:
        table = spark.read.parquet(os.path.join(sf01, f"{name}.parquet"))
        if name == "snapshot_files":
            table = table.repartition(7)
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert _rows(clean.clean_all_series(spark, scratch)) == _rows(clean.clean_all_series(spark, sf01))


quotes = st.lists(st.integers(min_value=1, max_value=200_000), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=quotes)
def test_rolling_range_brackets_the_quote(spark, tmp_path_factory, values):
    days = [f"{(i % 28) + 1:02d}/{(i // 28) % 12 + 1:02d}/{2020 + i // 336}" for i in range(len(values))]
    store = Store().series("HOM.dolar", "dolar")
    store.snapshot("HOM.dolar", "2030-01-01", payload([(d, f"{v / 10000:.4f}") for d, v in zip(days, values)]))
    root = store.write(spark, str(tmp_path_factory.mktemp("prop")))
    rows = daily.daily_fx_fact(spark, root).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert r.min_recente_30d <= r.cotacao_dolar <= r.max_recente_30d
        assert r.flag_estresse_cambial in (0, 1)
