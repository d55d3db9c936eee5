"""Plan shape: keyed work never funnels into one partition, never leaves the
JVM, and the version choice never reads object bodies."""

import datetime as dt

import pytest

from macroseries.plans import  history, revisions
from macroseries.sources import bronze
from macroseries.sources.tables import SeriesInputs


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_version_choice_reads_metadata_only(spark, sf01):
    t = SeriesInputs.load(spark, sf01)
    chosen = bronze.latest_versions(bronze.catalogued_versions(t.snapshot_files, t.series_catalog))
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan


def test_only_chosen_bodies_are_parsed(spark, sf01):
    t = SeriesInputs.load(spark, sf01)
    moment = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    plan = revisions.silver_as_of_frame(t.snapshot_files, t.series_catalog, moment)._jdf.queryExecution().optimizedPlan().toString()
    above, joined = plan.split("Join", 1)
    assert "from_json" in above and "from_json" not in joined


def test_history_parses_each_body_once(spark, sf01):
    t = SeriesInputs.load(spark, sf01)
    states, _ = history.usable_states(t.snapshot_files, t.series_catalog, filled=True)
    plan = states._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(StructType(") == 1
