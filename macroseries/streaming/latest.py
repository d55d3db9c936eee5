"""Keep derived tables current while bronze versions arrive as a stream.

Bronze versions are read with the Parquet file source in arrival order and
any batch split.  Progress is tracked by the stream checkpoint.  The choice of
versions is a streaming aggregation in Spark's own state store.  The daily fact
commits its state per micro-batch into versioned tables keyed by the batch id, so
a batch replayed after a failure rewrites the same version from the same
predecessor, and no version is lost or counted twice across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macroseries.plans.clean import CHOSEN_SQL_CTES, SERIES, usable_arrays
from macroseries.plans.daily import DAILY_FACT_SQL_CTES, daily_fact_frame
from macroseries.session import cut_lineage, fresh_root, path_exists
from macroseries.sources import bronze
from macroseries.sources.state import VersionedTable
from macroseries.sources.tables import read_table

LATEST_COLUMNS = ("series_code", "path", "version_id", "modified_at")
LATEST_SCHEMA = "series_code string, path string, version_id bigint, modified_at timestamp"
INCREMENTAL_FACT_SCHEMA = (
    "series_code string, data_cotacao date, cotacao_dolar double, variacao_percentual_diaria double, "
    "media_movel_30d double, classificacao_mercado string, flag_estresse_cambial bigint"
)
INCREMENTAL_FACT_COLUMNS = (
    "series_code", "data_cotacao", "cotacao_dolar", "variacao_percentual_diaria",
    "media_movel_30d", "classificacao_mercado", "flag_estresse_cambial",
)


def version_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Bronze versions arriving as Parquet files at ``source`` (a folder, a
    glob or a single file)."""
    reader = spark.readStream.schema(schema)
    if not _is_directory(spark, source):
        # A one-file glob: the file source then lists exactly that file.
        folder, name = source.rstrip("/").rsplit("/", 1)
        source = f"{folder}/[{name[0]}]{name[1:]}"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def merge_latest(previous: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Per series the newest of the recorded choice and the new candidates."""
    rows = candidates.select(*LATEST_COLUMNS)
    if previous is not None:
        rows = previous.select(*LATEST_COLUMNS).unionByName(rows)
    return bronze.latest_versions(rows)


class LatestSnapshotStream:
    """The per-series latest-snapshot choice, kept current from a stream.

    The choice is a streaming aggregation: Spark keeps one row for each series
    in its state store, which the checkpoint restores after a stop.  Every
    micro-batch replaces the published table with the whole choice, so a batch
    that is repeated after a failure publishes the same rows.
    """

    def __init__(self, spark: SparkSession, series_catalog: DataFrame, state_root: str):
        self.spark = spark
        self.codes = series_catalog.select("series_code").distinct()
        self.latest = f"{state_root.rstrip('/')}/latest"
        self.checkpoint = f"{state_root.rstrip('/')}/checkpoint"

    def _publish(self, choice: DataFrame, batch_id: int) -> None:
        choice.select(*LATEST_COLUMNS).write.mode("overwrite").parquet(self.latest)

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        versions = bronze.version_listing(stream).join(self.codes, "series_code", "left_semi")
        writer = bronze.latest_versions(versions).writeStream.outputMode("complete").foreachBatch(self._publish)
        writer = writer.option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.latest):
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        return self.spark.read.schema(LATEST_SCHEMA).parquet(self.latest)


def bronze_stream_latest(spark: SparkSession, root: str, state_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the bronze versions under ``root`` to completion and return the choice."""
    source = f"{root.rstrip('/')}/snapshot_files.parquet"
    schema = spark.read.parquet(source).schema
    job = LatestSnapshotStream(spark, read_table(spark, root, "series_catalog"), state_root or fresh_root(spark, "bronze-stream"))
    query = job.start(version_stream(spark, source, schema, files_per_batch))
    query.awaitTermination()
    return job.result()


class DailyFactStream:
    """The daily FX fact, recomputed per series when its chosen snapshot changes.

    A series' fact rows are replaced whole (dynamic partition overwrite by
    series) only when its new choice is a usable non-empty array; the choice
    itself is recorded either way, so an older version arriving later never
    replaces a newer one.  An array without any valid record empties the series:
    it is recorded and left out of the result, since writing nothing cannot
    replace a partition.
    """

    def __init__(self, spark: SparkSession, series_catalog: DataFrame, state_root: str):
        self.spark = spark
        root = state_root.rstrip("/")
        self.fx_codes = series_catalog.where(F.col("indicator") == "dolar").select("series_code").distinct()
        self.state = VersionedTable(spark, f"{root}/chosen")
        self.emptied = VersionedTable(spark, f"{root}/emptied_series")
        self.fact = f"{root}/fact"
        self.checkpoint = f"{root}/checkpoint"

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.state.read(before=batch_id)
        versions = bronze.version_listing(batch).join(self.fx_codes, "series_code", "left_semi")
        merged = merge_latest(previous, versions)
        changed = merged
        if previous is not None:
            changed = merged.join(previous.select("series_code", F.col("version_id").alias("_prev")), "series_code", "left").where(
                F.col("_prev").isNull() | (F.col("_prev") != F.col("version_id"))
            ).drop("_prev")
        docs = bronze.with_documents(bronze.attach_content(changed, batch))
        # The clean arrays feed both the fact and the emptied set: cut their lineage once.
        arrays = cut_lineage(self.spark, usable_arrays(docs, SERIES, filled=True))
        clean = arrays.select("series_code", F.inline("cleaned")).select("series_code", "obs_date", "value")
        (
            daily_fact_frame(clean)
            .repartition("series_code")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("series_code")
            .parquet(self.fact)
        )
        filled = arrays.where(F.size("cleaned") > 0).select("series_code")
        emptied = arrays.where(F.size("cleaned") == 0).select("series_code")
        before = self.emptied.read(before=batch_id)
        if before is not None:
            emptied = before.join(filled, "series_code", "left_anti").union(emptied).distinct()
        self.emptied.commit(emptied, version=batch_id)
        self.state.commit(merged, version=batch_id)

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self._batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.fact):
            return self.spark.createDataFrame([], INCREMENTAL_FACT_SCHEMA)
        stored = self.spark.read.schema(INCREMENTAL_FACT_SCHEMA).parquet(self.fact)
        emptied = self.emptied.read()
        if emptied is not None:
            stored = stored.join(emptied, "series_code", "left_anti")
        return stored.select(*INCREMENTAL_FACT_COLUMNS)


def daily_fx_fact_incremental(spark: SparkSession, root: str, state_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the bronze versions under ``root`` into the daily fact and return it."""
    source = f"{root.rstrip('/')}/snapshot_files.parquet"
    schema = spark.read.parquet(source).schema
    job = DailyFactStream(spark, read_table(spark, root, "series_catalog"), state_root or fresh_root(spark, "daily-stream"))
    query = job.start(version_stream(spark, source, schema, files_per_batch))
    query.awaitTermination()
    return job.result()


# Reference SQL (DuckDB dialect): once every version has arrived the stream
# results equal the batch products.

BRONZE_STREAM_LATEST_SQL = "WITH " + CHOSEN_SQL_CTES + "\nSELECT series_code, path, version_id, modified_at FROM chosen"

DAILY_FX_FACT_INCREMENTAL_SQL = "WITH " + DAILY_FACT_SQL_CTES + """
SELECT series_code, data_cotacao, cotacao_dolar, variacao_percentual_diaria, media_movel_30d,
       classificacao_mercado, flag_estresse_cambial
FROM daily_fact"""
