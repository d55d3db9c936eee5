"""Bronze to silver: choose each series' snapshot, explode it, validate and
clean it into a typed, deduplicated, date-ordered series.

The newest version by write time is the only one read (older versions never
fill in), an empty array means "nothing new" rather than "fall back", and a
malformed chosen snapshot stops the job.  Records are first validated, then
the first valid record per date in array order is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.parsing import date_status, parse_day_first_date, parse_value, value_status
from macroseries.functions.paths import file_name_date
from macroseries.sources import bronze
from macroseries.sources.tables import SeriesInputs

SERIES = ("series_code",)


def chosen_snapshots(snapshot_files: DataFrame, series_catalog: DataFrame, raw: bool = False) -> DataFrame:
    """Per catalogued series with a version: the chosen version, its body and its kind."""
    latest = bronze.latest_versions(bronze.catalogued_versions(snapshot_files, series_catalog))
    return bronze.with_documents(bronze.attach_content(latest, snapshot_files), raw)


def latest_snapshot_frame(snapshot_files: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """The chosen version of each series with the shape of its body."""
    docs = chosen_snapshots(snapshot_files, series_catalog)
    records = bronze.record_count(F.col("content"))
    return docs.select(
        "series_code",
        "path",
        "version_id",
        "modified_at",
        file_name_date(F.col("path")).alias("run_date"),
        (F.col("doc_kind") == bronze.ARRAY).alias("is_array"),
        F.when(F.col("doc_kind") == bronze.ARRAY, records).alias("records"),
        F.coalesce(F.when(F.col("doc_kind") == bronze.ARRAY, records == 0), F.lit(False)).alias("is_empty"),
    )


def validate_records(cells: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Status and parsed result of each exploded record cell's date and value.

    Cells hold the JSON parser's text, so a JSON number reads as a decimal
    literal and needs no separate type test.
    """
    text = F.lit(False)
    return cells.select(
        *keys,
        "pos",
        date_status(F.col("data_raw")).alias("date_status"),
        value_status(F.col("valor_raw"), text).alias("value_status"),
        parse_day_first_date(F.col("data_raw")).alias("obs_date"),
        parse_value(F.col("valor_raw"), text).alias("value"),
    )


def _validated(c: Column) -> Column:
    text = F.lit(False)
    return F.struct(
        c.getField("pos").alias("pos"),
        date_status(c.getField("data_raw")).alias("date_status"),
        value_status(c.getField("valor_raw"), text).alias("value_status"),
        parse_day_first_date(c.getField("data_raw")).alias("obs_date"),
        parse_value(c.getField("valor_raw"), text).alias("value"),
    )


_CLEAN_ARRAY = "array<struct<obs_date:date,pos:int,value:double>>"


def clean_documents(docs: DataFrame, keys: tuple[str, ...], strict: bool = False) -> DataFrame:
    """Clean each document alone: (keys, obs_date, value).

    Records without a valid date and value are dropped, then per date the
    first remaining record in array order is kept.  All of it runs on the
    document's own array with higher-order functions, so a series' records
    never leave the task holding its document: no shuffle is needed to
    deduplicate.  With ``strict`` a chosen body that is not an array, or a
    record with a present but invalid date, raises; the checks sit inside the
    array expression the explode consumes, so they cannot be optimised away.
    """
    def checked(found: Column) -> Column:
        bad_date = F.concat(F.lit("invalid observation date in chosen snapshot: "), F.col("path"))
        return F.when(_any_invalid(found), F.raise_error(bad_date).cast(_CLEAN_ARRAY)).otherwise(_firsts(found))

    cleaned = computed_once(_parsed_records(), checked if strict else _firsts)
    if strict:
        not_array = F.concat(F.lit("chosen snapshot is not a JSON array: "), F.col("path"))
        cleaned = F.when(F.col("doc_kind") != bronze.ARRAY, F.raise_error(not_array).cast(_CLEAN_ARRAY)).otherwise(cleaned)
    # The expression itself is exploded: a filter on a column holding it would compute it twice.
    return docs.select(*keys, F.inline(cleaned)).select(*keys, "obs_date", "value")


def usable_arrays(docs: DataFrame, keys: tuple[str, ...], filled: bool = False) -> DataFrame:
    """One row for each usable document: (keys, cleaned), an array of (obs_date,
    pos, value) in date order, cleaned as ``clean_documents`` does.

    A document is usable when it is an array without an invalid date and, with
    ``filled``, has any record.  Others are left out by an explode of none or one
    array.  Unlike a filter, it stays behind the joins before it and shares the
    parsed records with the cleaning.
    """
    def kept(found: Column) -> Column:
        usable = ~_any_invalid(found) & (F.size(found) > 0) if filled else ~_any_invalid(found)
        return F.when(usable, F.array(_firsts(found)))

    return docs.select(*keys, F.explode(computed_once(_parsed_records(), kept)).alias("cleaned"))


def _parsed_records() -> Column:
    """The date and value of each cell, null unless valid, and whether it has date text."""
    return F.transform("cells", lambda c: F.struct(
        parse_day_first_date(c["data_raw"]).alias("obs_date"),
        c["pos"].alias("pos"),
        parse_value(c["valor_raw"], F.lit(False)).alias("value"),
        F.coalesce(c["data_raw"] != "", F.lit(False)).alias("dated"),
    ))


def _any_invalid(found: Column) -> Column:
    """Whether any record has date text that names no date."""
    return F.exists(found, lambda x: x["dated"] & x["obs_date"].isNull())


def _firsts(found: Column) -> Column:
    """The first valid record of each date, in date order."""
    valid = F.filter(found, lambda x: x["obs_date"].isNotNull() & x["value"].isNotNull())
    fields = F.transform(valid, lambda x: F.struct(*[x[name].alias(name) for name in ("obs_date", "pos", "value")]))
    return computed_once(
        F.sort_array(fields), lambda s: F.filter(s, lambda x, i: (i == 0) | (F.get(s, i - 1)["obs_date"] != x["obs_date"]))
    )


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, bound as a variable: a column that a lambda refers
    to may be computed anew for every element."""
    return F.transform(F.array(value), body)[0]


def clean_series(snapshot_files: DataFrame, series_catalog: DataFrame, indicators: DataFrame) -> DataFrame:
    """Silver rows: series_code, indicator, value_column, obs_date, value."""
    clean = clean_documents(chosen_snapshots(snapshot_files, series_catalog), SERIES, strict=True)
    kinds = series_catalog.select("series_code", "indicator").join(
        indicators.select("indicator", "value_column"), "indicator", "left"
    )
    return clean.join(kinds, "series_code", "inner").select(
        "series_code", "indicator", "value_column", "obs_date", "value"
    )


def series_of(clean: DataFrame, indicator: str) -> DataFrame:
    """Silver rows of one indicator kind."""
    return clean.where(F.col("indicator") == indicator)


# Jobs over a folder of input tables --------------------------------------------------


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogued series, the bronze version the cleaning job reads."""
    t = SeriesInputs.load(spark, root)
    return latest_snapshot_frame(t.snapshot_files, t.series_catalog)


def bronze_records(spark: SparkSession, root: str) -> DataFrame:
    """Each series' chosen snapshot exploded into raw records in document order."""
    t = SeriesInputs.load(spark, root)
    docs = chosen_snapshots(t.snapshot_files, t.series_catalog, raw=True)
    return bronze.explode_records(docs, SERIES)


def raw_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` records of each chosen snapshot, in document order."""
    return bronze_records(spark, root).where(F.col("pos") < n)


def record_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every raw record of the chosen snapshots classified by date and value."""
    t = SeriesInputs.load(spark, root)
    docs = chosen_snapshots(t.snapshot_files, t.series_catalog)
    return validate_records(bronze.explode_cells(docs, SERIES), SERIES)


def clean_all_series(spark: SparkSession, root: str) -> DataFrame:
    """The silver series of the whole catalogue."""
    t = SeriesInputs.load(spark, root)
    return clean_series(t.snapshot_files, t.series_catalog, t.indicators)


# Reference SQL (DuckDB dialect) over the input tables registered as views.
# It restates the selection and cleaning rules independently of the Spark
# plans above; the tests compare both engines on the same tables.

def chosen_sql_ctes(version_filter: str = "") -> str:
    """The selection and cleaning CTEs, optionally over a filtered version set."""
    return _CHOSEN_SQL_TEMPLATE.replace("{version_filter}", version_filter)


_CHOSEN_SQL_TEMPLATE = r"""
versions AS (
    SELECT version_id, path, modified_at, size_bytes, content,
           CASE WHEN len(string_split(path, '/')) = 3 THEN string_split(path, '/')[2] END AS series_code
    FROM snapshot_files {version_filter}
),
chosen AS (
    SELECT v.series_code, v.path, v.version_id, v.modified_at, v.content,
           CASE WHEN json_valid(v.content) THEN json_type(v.content) = 'ARRAY' ELSE false END AS is_array
    FROM versions v JOIN (SELECT DISTINCT series_code FROM series_catalog) c USING (series_code)
    QUALIFY row_number() OVER (PARTITION BY v.series_code ORDER BY v.modified_at DESC, v.path DESC, v.version_id DESC) = 1
),
elements AS (
    SELECT c.series_code, CAST(e.key AS INTEGER) AS pos, e.value AS elem
    FROM chosen c, json_each(CASE WHEN c.is_array THEN c.content ELSE '[]' END) e
),
raw_records AS (
    SELECT series_code, pos,
           json_extract_string(elem, '$.data') AS data_raw,
           json_extract_string(elem, '$.valor') AS valor_raw,
           coalesce(json_type(elem, '$.valor') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) AS valor_is_number,
           CASE WHEN json_type(elem) = 'OBJECT'
                THEN len(list_filter(json_keys(elem), lambda k: k NOT IN ('data', 'valor'))) ELSE 0 END AS extra_fields
    FROM elements
),
validated AS (
    SELECT series_code, pos,
           CASE WHEN data_raw IS NULL OR data_raw = '' THEN 'missing'
                WHEN regexp_full_match(data_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     AND try_strptime(data_raw, '%d/%m/%Y') IS NOT NULL THEN 'ok'
                ELSE 'invalid' END AS date_status,
           CASE WHEN valor_raw IS NULL OR (valor_raw = '' AND NOT valor_is_number) THEN 'missing'
                WHEN valor_is_number
                     OR regexp_full_match(valor_raw, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN 'ok'
                ELSE 'invalid' END AS value_status,
           data_raw, valor_raw
    FROM raw_records
),
parsed AS (
    SELECT series_code, pos, date_status, value_status,
           CASE WHEN date_status = 'ok' THEN CAST(try_strptime(data_raw, '%d/%m/%Y') AS DATE) END AS obs_date,
           CASE WHEN value_status = 'ok' THEN TRY_CAST(trim(valor_raw) AS DOUBLE) END AS value
    FROM validated
),
clean AS (
    SELECT p.series_code, k.indicator, i.value_column, p.obs_date, arg_min(p.value, p.pos) AS value
    FROM parsed p
    JOIN series_catalog k USING (series_code)
    LEFT JOIN indicators i USING (indicator)
    WHERE p.date_status = 'ok' AND p.value_status = 'ok'
    GROUP BY ALL
)"""

CHOSEN_SQL_CTES = chosen_sql_ctes()

LATEST_SNAPSHOT_SQL = f"""WITH {CHOSEN_SQL_CTES}
SELECT series_code, path, version_id, modified_at,
       CAST(strptime(regexp_extract(path, '_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.json$', 1), '%Y-%m-%d') AS DATE) AS run_date,
       is_array,
       CASE WHEN is_array THEN CAST(json_array_length(content) AS BIGINT) END AS records,
       coalesce(is_array AND json_array_length(content) = 0, false) AS is_empty
FROM chosen"""

BRONZE_RECORDS_SQL = f"""WITH {CHOSEN_SQL_CTES}
SELECT series_code, pos, data_raw, valor_raw, CAST(extra_fields AS INTEGER) AS extra_fields FROM raw_records"""

RAW_HEAD_SQL = f"""WITH {CHOSEN_SQL_CTES}
SELECT series_code, pos, data_raw, valor_raw, CAST(extra_fields AS INTEGER) AS extra_fields FROM raw_records WHERE pos < 5"""

RECORD_VALIDATION_SQL = f"""WITH {CHOSEN_SQL_CTES}
SELECT series_code, pos, date_status, value_status, obs_date, value FROM parsed"""

CLEAN_ALL_SERIES_SQL = f"""WITH {CHOSEN_SQL_CTES}
SELECT series_code, indicator, value_column, obs_date, value FROM clean"""
