"""Incremental refreshes and streams: split arrivals and restarts converge to
the batch result."""

import os

from macroseries.plans import clean, daily, incremental
from macroseries.sources.tables import SeriesInputs
from macroseries.streaming import latest
from tests.helpers import Store, payload, ts


def _versions():
    """Made-up versions of two economies' series, including a late backfill."""
    store = Store()
    store.economies.append((2, "E01", "Other", None, ts("2020-01-01")))
    for code, kind, eco in [("HOM.dolar", "dolar", 1), ("HOM.ipca", "ipca", 1), ("E01.dolar", "dolar", 2), ("E01.selic", "selic", 2)]:
        store.series(code, kind, economy_id=eco)
    store.snapshot("HOM.dolar", "2024-01-05", payload([("02/01/2024", "5.0"), ("03/01/2024", "5.1")]))
    store.snapshot("HOM.ipca", "2024-01-05", payload([("01/11/2023", "0.3"), ("01/12/2023", "0.4")]))
    store.snapshot("E01.dolar", "2024-01-05", payload([("02/01/2024", "2.0"), ("03/01/2024", "2.2")]))
    store.snapshot("E01.selic", "2024-01-05", payload([("02/01/2024", "0.04")]))
    # Second wave: new versions for HOM.dolar and E01.selic, and a backfill
    # of E01.dolar under an older name but with the newest write time.
    store.snapshot("HOM.dolar", "2024-01-08", payload([("03/01/2024", "5.2"), ("04/01/2024", "5.3"), ("05/01/2024", "5.25")]))
    store.snapshot("E01.selic", "2024-01-08", payload([("02/01/2024", "0.05"), ("03/01/2024", "0.05")]))
    store.snapshot("E01.dolar", "2024-01-04", payload([("02/01/2024", "2.1")]), written=ts("2024-01-09"))
    return store


def _subset(store, n):
    part = Store()
    part.economies, part.catalog, part.snapshots = store.economies, store.catalog, store.snapshots[:n]
    return part


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_silver_incremental_converges_to_batch(spark, scratch):
    store = _versions()
    first = _subset(store, 4).write(spark, os.path.join(scratch, "t1"))
    full = store.write(spark, os.path.join(scratch, "t2"))
    job = incremental.SilverIncremental(spark, os.path.join(scratch, "state"))
    job.run(SeriesInputs.load(spark, first))
    assert _rows(job.result()) == _rows(clean.clean_all_series(spark, first).select("series_code", "obs_date", "value"))
    job.run(SeriesInputs.load(spark, full))
    expected = _rows(clean.clean_all_series(spark, full).select("series_code", "obs_date", "value"))
    assert _rows(job.result()) == expected
    before = os.stat(os.path.join(scratch, "state", "silver", "series_code=HOM.ipca")).st_mtime_ns
    job.run(SeriesInputs.load(spark, full))
    assert _rows(job.result()) == expected
    assert os.stat(os.path.join(scratch, "state", "silver", "series_code=HOM.ipca")).st_mtime_ns == before


def test_silver_incremental_empties_and_refills_series(spark, scratch):
    store = Store()
    for code, kind in [("HOM.dolar", "dolar"), ("HOM.ipca", "ipca")]:
        store.series(code, kind)
        store.snapshot(code, "2024-01-05", payload([("02/01/2024", "5.0")]))
    job = incremental.SilverIncremental(spark, os.path.join(scratch, "state"))
    # Made-up next versions: no valid value for one series, an empty array for
    # both, then a value again.
    waves = [
        ([], ["HOM.dolar", "HOM.ipca"]),
        ([("HOM.dolar", payload([("03/01/2024", "n/d")])), ("HOM.ipca", "[]")], ["HOM.ipca"]),
        ([("HOM.dolar", "[]")], ["HOM.ipca"]),
        ([("HOM.dolar", payload([("04/01/2024", "5.2")]))], ["HOM.dolar", "HOM.ipca"]),
    ]
    for day, (bodies, filled) in enumerate(waves, 8):
        for code, body in bodies:
            store.snapshot(code, f"2024-01-{day:02}", body)
        job.run(SeriesInputs.load(spark, store.write(spark, os.path.join(scratch, f"t{day}"))))
        assert [row.series_code for row in job.result().orderBy("series_code").collect()] == filled


def _arrivals(spark, store, folder, order, start=0):
    """Write each version as its own Parquet file, in the given arrival order."""
    from tests.helpers import SCHEMAS
    for i, idx in enumerate(order, start):
        spark.createDataFrame([store.snapshots[idx]], SCHEMAS["snapshot_files"]).coalesce(1).write.parquet(os.path.join(folder, f"batch={i:03d}"))


def test_latest_stream_survives_restart_in_any_order(spark, scratch):
    store = _versions()
    root = store.write(spark, os.path.join(scratch, "tables"))
    source = os.path.join(scratch, "arrivals")
    state = os.path.join(scratch, "state")
    schema = spark.read.parquet(os.path.join(root, "snapshot_files.parquet")).schema
    catalog = spark.read.parquet(os.path.join(root, "series_catalog.parquet"))
    order = [6, 4, 0, 5, 1, 2, 3]
    _arrivals(spark, store, source, order[:3])
    job = latest.LatestSnapshotStream(spark, catalog, state)
    job.start(latest.version_stream(spark, source, schema, files_per_batch=1)).awaitTermination()
    _arrivals(spark, store, source, order[3:], start=3)
    restarted = latest.LatestSnapshotStream(spark, catalog, state)
    restarted.start(latest.version_stream(spark, source, schema, files_per_batch=2)).awaitTermination()
    expected = clean.latest_snapshot(spark, root).select(*latest.LATEST_COLUMNS)
    assert _rows(restarted.result()) == _rows(expected)


def test_daily_fact_stream_matches_batch(spark, scratch):
    store = _versions()
    root = store.write(spark, os.path.join(scratch, "tables"))
    source = os.path.join(scratch, "arrivals")
    schema = spark.read.parquet(os.path.join(root, "snapshot_files.parquet")).schema
    catalog = spark.read.parquet(os.path.join(root, "series_catalog.parquet"))
    _arrivals(spark, store, source, [6, 0, 4, 2, 1, 3, 5])
    job = latest.DailyFactStream(spark, catalog, os.path.join(scratch, "state"))
    job.start(latest.version_stream(spark, source, schema, files_per_batch=1)).awaitTermination()
    expected = daily.daily_fx_fact(spark, root).select(*latest.INCREMENTAL_FACT_COLUMNS)
    assert _rows(job.result()) == _rows(expected)


def test_daily_fact_stream_without_any_quote_is_empty(spark, scratch):
    root = Store().series("A.dolar", "dolar").snapshot("A.dolar", "2024-01-05", "[]").write(spark, os.path.join(scratch, "t"))
    assert latest.daily_fx_fact_incremental(spark, root, os.path.join(scratch, "state")).collect() == []


def test_daily_fact_stream_empties_a_series_without_valid_records(spark, scratch):
    """Made-up versions: the newest array has records, but none is valid."""
    store = Store().series("A.dolar", "dolar").snapshot("A.dolar", "2024-01-05", payload([("02/01/2024", "5")]))
    store.snapshot("A.dolar", "2024-01-06", payload([("02/01/2024", "n/d")]))
    root, source = store.write(spark, os.path.join(scratch, "tables")), os.path.join(scratch, "arrivals")
    files, catalog = (spark.read.parquet(os.path.join(root, f"{name}.parquet")) for name in ("snapshot_files", "series_catalog"))
    job = latest.DailyFactStream(spark, catalog, os.path.join(scratch, "state"))
    counts = []
    for batch in range(2):
        _arrivals(spark, store, source, [batch], start=batch)
        job.start(latest.version_stream(spark, source, files.schema)).awaitTermination()
        counts.append(job.result().count())
    assert counts == [1, 0]
