"""Incremental refreshes driven by the chosen bronze version of each series.

Each run records the chosen version per series (or per economy) in a
versioned state table.  Only series whose chosen version changed are
recleaned, and their silver partitions are replaced whole by dynamic
partition overwrite; unchanged series are never rewritten.  Silver is written
before the new state is committed, so a run stopped in between is simply
redone by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.plans.clean import CHOSEN_SQL_CTES, chosen_snapshots, clean_series
from macroseries.plans.monthly import MONTHLY_FACT_COLUMNS, MONTHLY_FACT_SCHEMA, monthly_fact_frame, with_economy
from macroseries.session import cut_lineage, fresh_root, path_exists
from macroseries.sources import bronze, sinks
from macroseries.sources.state import VersionedTable
from macroseries.sources.tables import SeriesInputs


def changed_versions(chosen: DataFrame, recorded: DataFrame | None, keys=("series_code",)) -> DataFrame:
    """Chosen rows whose version differs from the recorded one (or is new)."""
    if recorded is None:
        return chosen
    before = recorded.select(*keys, F.col("version_id").alias("_recorded"))
    return chosen.join(before, list(keys), "left").where(
        F.col("_recorded").isNull() | (F.col("_recorded") != F.col("version_id"))
    ).drop("_recorded")


class SilverIncremental:
    """Silver kept current by recleaning only series whose chosen version changed.

    An empty newest array leaves a series as it was.  One whose records are all
    invalid empties it: the series is recorded as emptied and left out of the
    result, since writing nothing cannot replace a partition.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.silver = f"{state_root.rstrip('/')}/silver"
        self.chosen = VersionedTable(spark, f"{state_root.rstrip('/')}/chosen")
        self.emptied = VersionedTable(spark, f"{state_root.rstrip('/')}/emptied_series")

    def run(self, t: SeriesInputs) -> None:
        chosen = bronze.latest_versions(bronze.catalogued_versions(t.snapshot_files, t.series_catalog))
        changed = changed_versions(chosen, self.chosen.read())
        catalog = t.series_catalog.join(changed.select("series_code"), "series_code", "left_semi")
        # The clean rows feed both silver and the emptied set: cut their lineage once.
        rows = cut_lineage(self.spark, clean_series(t.snapshot_files, catalog, t.indicators))
        sinks.write_silver(rows, self.silver)
        filled = rows.select("series_code").distinct()
        without_rows = chosen_snapshots(t.snapshot_files, catalog.join(filled, "series_code", "left_anti"))
        emptied = without_rows.where(bronze.record_count(F.col("content")) > 0).select("series_code")
        before = self.emptied.read()
        self.emptied.commit(emptied if before is None else before.join(filled, "series_code", "left_anti").union(emptied).distinct())
        self.chosen.commit(chosen)

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.silver):
            return self.spark.createDataFrame([], "series_code string, obs_date date, value double")
        silver = sinks.read_silver(self.spark, self.silver)
        emptied = self.emptied.read()
        if emptied is not None:
            silver = silver.join(emptied, "series_code", "left_anti")
        return silver.select("series_code", "obs_date", "value")


def silver_incremental_refresh(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Run one incremental silver refresh and return silver after it."""
    job = SilverIncremental(spark, state_root or fresh_root(spark, "silver-incremental"))
    job.run(SeriesInputs.load(spark, root))
    return job.result()


class MonthlyFactIncremental:
    """The monthly fact kept current by rebuilding only economies whose series changed.

    The stored fact is partitioned by economy, so rebuilding an economy
    replaces its partition whole, dropping months that no longer exist.  An
    economy whose rebuild yields no rows at all is recorded as retired and
    left out of the result, since writing nothing cannot replace a partition.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.fact = f"{state_root.rstrip('/')}/fact"
        self.seen = VersionedTable(spark, f"{state_root.rstrip('/')}/economy_versions")
        self.retired = VersionedTable(spark, f"{state_root.rstrip('/')}/retired_economies")

    def run(self, t: SeriesInputs) -> None:
        owners = t.series_catalog.select("series_code", "economy_id").join(
            t.economies.select("economy_id", "economy_code"), "economy_id"
        ).select("series_code", "economy_code")
        chosen = bronze.latest_versions(bronze.catalogued_versions(t.snapshot_files, t.series_catalog)).join(
            owners, "series_code"
        ).select("economy_code", "series_code", "version_id")
        recorded = self.seen.read()
        if recorded is None:
            changed = chosen.select("economy_code").distinct()
        else:
            both = chosen.alias("n").join(recorded.alias("o"), ["economy_code", "series_code"], "full")
            changed = both.where(~F.col("n.version_id").eqNullSafe(F.col("o.version_id"))).select("economy_code").distinct()
        catalog = t.series_catalog.join(owners, "series_code").join(changed, "economy_code", "left_semi").drop("economy_code")
        # The rebuilt rows feed both the fact and the retired set: cut their lineage once.
        rows = cut_lineage(self.spark, with_economy(clean_series(t.snapshot_files, catalog, t.indicators), catalog, t.economies))
        (
            monthly_fact_frame(rows)
            .repartition("economy_code")
            .sortWithinPartitions("economy_code", "data_referencia")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("economy_code")
            .parquet(self.fact)
        )
        emptied = changed.join(rows.select("economy_code").distinct(), "economy_code", "left_anti")
        before = self.retired.read()
        retired = emptied if before is None else before.join(changed, "economy_code", "left_anti").unionByName(emptied)
        self.retired.commit(retired)
        self.seen.commit(chosen)

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.fact):
            return self.spark.createDataFrame([], MONTHLY_FACT_SCHEMA)
        stored = self.spark.read.schema(MONTHLY_FACT_SCHEMA).parquet(self.fact)
        retired = self.retired.read()
        if retired is not None:
            stored = stored.join(retired, "economy_code", "left_anti")
        return stored.select(*MONTHLY_FACT_COLUMNS)


def monthly_fact_incremental(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Run one incremental merge of the monthly fact and return the stored fact."""
    job = MonthlyFactIncremental(spark, state_root or fresh_root(spark, "monthly-incremental"))
    job.run(SeriesInputs.load(spark, root))
    return job.result()


# Reference SQL (DuckDB dialect): after a run over all rows the stored
# results equal the batch products.

SILVER_INCREMENTAL_REFRESH_SQL = "WITH " + CHOSEN_SQL_CTES + "\nSELECT series_code, obs_date, value FROM clean"
