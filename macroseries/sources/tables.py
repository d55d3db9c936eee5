"""Input tables of the series service, read from a folder of Parquet tables.

``indicators`` (fixed, four rows), ``economies``, ``series_catalog``,
``snapshot_files`` (the bronze listing with object contents) and
``fetch_attempts`` (the request log of landing runs).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("indicators", "economies", "series_catalog", "snapshot_files", "fetch_attempts")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SeriesInputs:
    """The service's tables as lazily planned DataFrames."""

    indicators: DataFrame
    economies: DataFrame
    series_catalog: DataFrame
    snapshot_files: DataFrame
    fetch_attempts: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "SeriesInputs":
        return cls(**{name: read_table(spark, root, name) for name in TABLE_NAMES})
