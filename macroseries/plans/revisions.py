"""What changed between bronze versions of a series, and what was known at a past moment.

A version is usable when its body is a JSON array with no present-but-invalid
date.  Each usable version is cleaned alone, exactly as the cleaning job
cleans one snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.plans.bronze_audit import count_bad_dates
from macroseries.plans.clean import SERIES, chosen_sql_ctes, clean_documents, usable_arrays
from macroseries.sources import bronze
from macroseries.sources.tables import SeriesInputs

VERSION = ("series_code", "version_id", "modified_at", "path")

DEFAULT_AS_OF = dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def is_usable() -> F.Column:
    return F.coalesce(count_bad_dates() == 0, F.lit(False))


def usable_versions(snapshot_files: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Catalogued versions whose body is an array with no invalid date."""
    docs, of_catalogue = bronze.catalogued_bodies(snapshot_files, series_catalog)
    return of_catalogue(bronze.with_documents(docs).where(is_usable()).select(*VERSION))


def newest_two(usable_meta: DataFrame) -> DataFrame:
    """Per series its two newest usable versions, ``rank`` 1 (newest) and 2.

    A ranked window with a row limit, which Spark applies per partition
    before the shuffle, so a series with a large share of all versions ships
    at most two rows per task.  Only metadata is ranked; bodies are attached
    afterwards for the chosen pair.
    """
    order = Window.partitionBy("series_code").orderBy(
        F.col("modified_at").desc(), F.col("path").desc(), F.col("version_id").desc()
    )
    return usable_meta.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2)


def snapshot_revisions_frame(snapshot_files: DataFrame, series_catalog: DataFrame) -> DataFrame:
    pair = newest_two(usable_versions(snapshot_files, series_catalog))
    pair = pair.withColumn("_n", F.max("rank").over(Window.partitionBy("series_code"))).where(F.col("_n") == 2)
    docs = bronze.with_documents(bronze.attach_content(pair.select("series_code", "version_id", "path", "rank"), snapshot_files))
    cleaned = clean_documents(docs, ("series_code", "rank"))
    compared = cleaned.groupBy("series_code", "obs_date").agg(
        F.max(F.when(F.col("rank") == 1, F.col("value"))).alias("new_value"),
        F.max(F.when(F.col("rank") == 2, F.col("value"))).alias("old_value"),
        F.count_if(F.col("rank") == 1).alias("_in_new"),
        F.count_if(F.col("rank") == 2).alias("_in_old"),
    )
    change = (
        F.when(F.col("_in_old") == 0, F.lit("added"))
        .when(F.col("_in_new") == 0, F.lit("removed"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("revised"))
    )
    return compared.select("series_code", "obs_date", change.alias("change"), "old_value", "new_value").where(
        F.col("change").isNotNull()
    )


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What each series' newest usable snapshot changed against the previous one."""
    t = SeriesInputs.load(spark, root)
    return snapshot_revisions_frame(t.snapshot_files, t.series_catalog)


def silver_as_of_frame(snapshot_files: DataFrame, series_catalog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clean history as it stood at ``as_of``: only versions written by then
    exist, and a series whose chosen version is malformed yields no rows."""
    written = snapshot_files.where(F.col("modified_at") <= F.lit(as_of))
    latest = bronze.latest_versions(bronze.catalogued_versions(written, series_catalog))
    docs = bronze.with_documents(bronze.attach_content(latest, written))
    return usable_arrays(docs, SERIES).select("series_code", F.inline("cleaned")).select("series_code", "obs_date", "value")


def silver_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each series' clean history as it stood at a past moment."""
    t = SeriesInputs.load(spark, root)
    return silver_as_of_frame(t.snapshot_files, t.series_catalog, as_of)


# Reference SQL (DuckDB dialect) for the history as of the default moment:
# series whose chosen version then was malformed give no rows.

SILVER_AS_OF_SQL = "WITH " + chosen_sql_ctes("WHERE modified_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'") + """
SELECT series_code, obs_date, value FROM clean
WHERE series_code NOT IN (SELECT series_code FROM chosen WHERE NOT is_array)
  AND series_code NOT IN (SELECT series_code FROM parsed WHERE date_status = 'invalid')"""

# Every usable version of a catalogued series cleaned alone.
VERSION_SQL_CTES = r"""
versions AS (
    SELECT version_id, path, modified_at, content,
           CASE WHEN len(string_split(path, '/')) = 3 THEN string_split(path, '/')[2] END AS series_code
    FROM snapshot_files
),
arrays AS (
    SELECT v.* FROM versions v JOIN (SELECT DISTINCT series_code FROM series_catalog) c USING (series_code)
    WHERE CASE WHEN json_valid(v.content) THEN json_type(v.content) = 'ARRAY' ELSE false END
),
cells AS (
    SELECT a.series_code, a.version_id, a.modified_at, a.path, CAST(e.key AS INTEGER) AS pos,
           json_extract_string(e.value, '$.data') AS data_raw, json_extract_string(e.value, '$.valor') AS valor_raw,
           coalesce(json_type(e.value, '$.valor') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) AS valor_is_number
    FROM arrays a,
         json_each(CASE WHEN CASE WHEN json_valid(a.content) THEN json_type(a.content) = 'ARRAY' ELSE false END THEN a.content ELSE '[]' END) e
),
statuses AS (
    SELECT *,
           CASE WHEN data_raw IS NULL OR data_raw = '' THEN 'missing'
                WHEN regexp_full_match(data_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     AND try_strptime(data_raw, '%d/%m/%Y') IS NOT NULL THEN 'ok'
                ELSE 'invalid' END AS date_status,
           CASE WHEN valor_raw IS NULL OR (valor_raw = '' AND NOT valor_is_number) THEN 'missing'
                WHEN valor_is_number
                     OR regexp_full_match(valor_raw, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN 'ok'
                ELSE 'invalid' END AS value_status
    FROM cells
),
usable AS (
    SELECT series_code, version_id, modified_at, path FROM arrays
    WHERE version_id NOT IN (SELECT version_id FROM statuses WHERE date_status = 'invalid')
),
version_clean AS (
    SELECT s.series_code, s.version_id, s.modified_at, s.path,
           CAST(try_strptime(s.data_raw, '%d/%m/%Y') AS DATE) AS obs_date,
           arg_min(TRY_CAST(trim(s.valor_raw) AS DOUBLE), s.pos) AS value
    FROM statuses s JOIN usable u USING (version_id)
    WHERE s.date_status = 'ok' AND s.value_status = 'ok'
    GROUP BY ALL
)"""

SNAPSHOT_REVISIONS_SQL = "WITH " + VERSION_SQL_CTES + """,
ranked AS (
    SELECT series_code, version_id,
           row_number() OVER (PARTITION BY series_code ORDER BY modified_at DESC, path DESC, version_id DESC) AS rank,
           count(*) OVER (PARTITION BY series_code) AS usable_versions
    FROM usable
),
pair AS (SELECT * FROM ranked WHERE rank <= 2 AND usable_versions >= 2),
newer AS (SELECT c.series_code, c.obs_date, c.value FROM version_clean c JOIN pair p USING (version_id) WHERE p.rank = 1),
older AS (SELECT c.series_code, c.obs_date, c.value FROM version_clean c JOIN pair p USING (version_id) WHERE p.rank = 2),
compared AS (
    SELECT coalesce(n.series_code, o.series_code) AS series_code, coalesce(n.obs_date, o.obs_date) AS obs_date,
           CASE WHEN o.obs_date IS NULL THEN 'added' WHEN n.obs_date IS NULL THEN 'removed'
                WHEN o.value <> n.value THEN 'revised' END AS change,
           o.value AS old_value, n.value AS new_value
    FROM newer n FULL JOIN older o ON n.series_code = o.series_code AND n.obs_date = o.obs_date
)
SELECT * FROM compared WHERE change IS NOT NULL"""
