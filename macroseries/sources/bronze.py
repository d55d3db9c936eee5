"""The bronze store: versions of landed JSON snapshots.

A row of ``snapshot_files`` is one stored object version: ``path``,
``modified_at``, ``version_id``, ``size_bytes`` and the response body in
``content``.  Several versions can share a path (a same-day rerun or an
intraday refresh writes the same object again), and a late backfill can give
an older-named file the newest write time, so the file name never decides
which version is current.

Choosing is done on the small metadata columns only; the large ``content``
column is joined back for the chosen versions, so it is read once and never
shuffled for versions that are not used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.functions.paths import file_name_date, file_run_date, series_folder
from macroseries.session import cut_lineage

# Version order used everywhere: newest write wins, then the greater path,
# then the greater version id, so the choice is total and repeatable.
VERSION_ORDER = ("modified_at", "path", "version_id")

# Kinds of a stored object body.
EMPTY_TEXT, NOT_JSON, NOT_ARRAY, ARRAY = "empty_text", "not_json", "not_array", "array"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def version_listing(snapshot_files: DataFrame) -> DataFrame:
    """Version metadata without contents, with the series folder and file date."""
    return snapshot_files.select(
        "version_id",
        "path",
        "modified_at",
        "size_bytes",
        series_folder(F.col("path")).alias("series_code"),
        file_name_date(F.col("path")).alias("name_date"),
    )


def current_objects(snapshot_files: DataFrame) -> DataFrame:
    """The listing as it stands now: per path, its newest version.

    Ties on ``modified_at`` go to the greater ``version_id``.  Aggregated with
    partial (map-side) aggregation, so a path rewritten many times costs one
    row per task before the shuffle.
    """
    listing = snapshot_files.select("path", "version_id", "modified_at", "size_bytes")
    chosen = F.max_by(
        F.struct("version_id", "modified_at", "size_bytes"),
        F.struct("modified_at", "version_id"),
    )
    return (
        listing.groupBy("path")
        .agg(chosen.alias("c"), F.count(F.lit(1)).alias("versions"))
        .select(
            "path",
            series_folder(F.col("path")).alias("series_code"),
            file_run_date(F.col("path")).alias("run_date"),
            F.col("c.version_id").alias("version_id"),
            F.col("c.modified_at").alias("modified_at"),
            F.col("c.size_bytes").alias("size_bytes"),
            F.col("versions").cast("bigint").alias("versions"),
        )
    )


def catalogued_versions(snapshot_files: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Version metadata of catalogued series only (exact folder match)."""
    codes = series_catalog.select("series_code")
    return version_listing(snapshot_files).join(codes, "series_code", "left_semi")


#: Series codes (about 20 bytes each) that one broadcast may hold.
BROADCAST_CODES = 1_000_000


def catalogued_bodies(snapshot_files: DataFrame, series_catalog: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Every version of a catalogued series with its body, read in place, and
    what to apply to results by series.

    For jobs that touch all versions.  While the catalogue is small enough, its
    codes are broadcast and other folders are left out at once.  A larger one is
    joined with the results instead, so bodies are never shuffled.
    """
    codes = series_catalog.select("series_code").distinct()
    listing = snapshot_files.select(
        "version_id", "path", "modified_at", "content", series_folder(F.col("path")).alias("series_code"),
    )
    if codes.count() <= BROADCAST_CODES:
        return listing.join(F.broadcast(codes), "series_code", "left_semi"), lambda results: results
    return listing, lambda results: results.join(codes, "series_code", "left_semi")


def latest_versions(versions: DataFrame, keys: tuple[str, ...] = ("series_code",)) -> DataFrame:
    """Per key, the version with the greatest (modified_at, path, version_id)."""
    order = F.struct(*VERSION_ORDER)
    chosen = F.max_by(F.struct("path", "version_id", "modified_at"), order)
    return versions.groupBy(*keys).agg(chosen.alias("c")).select(
        *keys,
        F.col("c.path").alias("path"),
        F.col("c.version_id").alias("version_id"),
        F.col("c.modified_at").alias("modified_at"),
    )


#: Chosen versions (about 100 bytes each) that one broadcast may hold.
BROADCAST_VERSIONS = 200_000


def attach_content(chosen: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """The chosen versions with their object bodies, joined by ``version_id``.

    The choice is stored first and counted.  While it is small enough it is
    broadcast, so bodies are filtered where they are read and none is
    shuffled; a larger choice is joined by a shuffle.
    """
    chosen = cut_lineage(snapshot_files.sparkSession, chosen)
    small = chosen.count() <= BROADCAST_VERSIONS
    return snapshot_files.select("version_id", "content").join(F.broadcast(chosen) if small else chosen, "version_id")


def parsed_document(content: Column) -> Column:
    """The body parsed as a semi-structured value; null when it is not JSON."""
    return F.try_parse_json(content)


#: Record cells as the JSON text parser reads them: strings unquoted, other
#: values as JSON text.  A JSON number's text always reads as a decimal literal,
#: so cells carry everything validation and cleaning need.
CELLS = "array<struct<data:string,valor:string>>"
STRICT = {"allowSingleQuotes": "false"}


def is_array(content: Column, parsed: Column) -> Column:
    """Whether the whole body is one JSON array.  ``parsed`` is the body read as
    ``CELLS``: null where its elements are not all objects, also there for a
    single object, and blind to text after the array, which the length of the
    bracketed body shows."""
    alone = F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))) == 1
    strict = (parsed.isNotNull() & content.rlike(r"^\s*\[")) | (
        F.json_array_length(content).isNotNull() & F.from_json(content, "array<string>", STRICT).isNotNull()
    )
    return F.coalesce(strict & alone, F.lit(False))


def document_kind(content: Column, parsed: Column | None = None) -> Column:
    """``empty_text``, ``not_json``, ``not_array`` or ``array``.  ``parsed`` is the
    body read as ``CELLS``, where that is at hand.

    The full parse that tells broken text from a non-array value only runs for
    non-arrays.
    """
    parsed = F.from_json(content, CELLS, STRICT) if parsed is None else parsed
    blank = content.isNull() | (F.trim(content, F.lit(" \t\n\r\f")) == "")
    return (
        F.when(blank, F.lit(EMPTY_TEXT))
        .when(is_array(content, parsed), F.lit(ARRAY))
        .when(parsed_document(content).isNull() | F.json_array_length(content).isNotNull(), F.lit(NOT_JSON))
        .otherwise(F.lit(NOT_ARRAY))
    )


def record_count(content: Column) -> Column:
    """Number of elements of an array body, null for any other body."""
    return F.json_array_length(content).cast("bigint")


def with_documents(df: DataFrame, raw: bool = False) -> DataFrame:
    """Add ``doc_kind`` and ``cells`` from ``content``, which is parsed once for both.

    ``cells`` has (pos, data_raw, valor_raw) of every element of an array body
    and is null for any other.  With ``raw`` numbers are quoted before parsing, so
    ``5.10`` stays ``5.10`` in the cells, and ``fields`` has each element's fields
    by name.
    """
    content, parsed = F.col("content"), F.col("_parsed")
    out = df.withColumn("_parsed", F.from_json(content, CELLS, STRICT)).withColumn("doc_kind", document_kind(content, parsed))
    is_array = F.col("doc_kind") == ARRAY
    out = out.withColumn("cells", F.when(is_array, F.coalesce(cells_of(parsed), loose_cells(content)))).drop("_parsed")
    if raw:
        quoted = F.regexp_replace(content, r'("(?:data|valor)"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
        written = F.coalesce(cells_of(F.from_json(quoted, CELLS, STRICT)), loose_cells(quoted))
        out = out.withColumn("fields", F.when(is_array, record_fields(content))).withColumn("cells", F.when(is_array, written))
    return out


def record_fields(content: Column) -> Column:
    """The fields of each array element with their values, null for elements
    that are not objects.  Read one by one, so that a record may repeat a name."""
    loose = F.transform(F.from_json(content, "array<variant>"), lambda e: F.try_variant_get(e, "$", "map<string,variant>"))
    return F.coalesce(F.from_json(content, "array<map<string,variant>>", STRICT), loose)


def cells_of(parsed: Column) -> Column:
    return F.transform(
        parsed, lambda c, i: F.struct(i.alias("pos"), c.getField("data").alias("data_raw"), c.getField("valor").alias("valor_raw"))
    )


def loose_cells(content: Column) -> Column:
    """The cells of an array whose elements are not all objects."""
    return F.transform(
        F.from_json(content, "array<variant>"),
        lambda e, i: F.struct(
            i.alias("pos"),
            F.try_variant_get(e, "$.data", "string").alias("data_raw"),
            F.try_variant_get(e, "$.valor", "string").alias("valor_raw"),
        ),
    )


def explode_cells(docs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per array element: (keys, pos, data_raw, valor_raw)."""
    rows = docs.select(*keys, F.explode("cells").alias("c"))
    return rows.select(*keys, F.col("c.pos").cast("int").alias("pos"), "c.data_raw", "c.valor_raw")


def explode_records(docs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per array element, in document order: (keys, pos, data_raw,
    valor_raw, extra_fields).

    ``data_raw`` and ``valor_raw`` are the fields as text: strings unquoted,
    other JSON values as written, null when absent or JSON null; of a repeated
    field the last one counts.  ``extra_fields`` counts the element's other fields.
    """
    rows = docs.select(*keys, F.inline(F.arrays_zip("cells", "fields")))
    others = F.array_except(F.map_keys("fields"), F.array(F.lit("data"), F.lit("valor")))
    return rows.select(
        *keys, F.col("cells.pos").cast("int").alias("pos"), "cells.data_raw", "cells.valor_raw",
        F.when(F.col("fields").isNotNull(), F.size(others)).otherwise(0).alias("extra_fields"),
    )


def explode_fields(docs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per field of each array element: name, presence and JSON type
    class; of a repeated field the last one counts."""
    exploded = docs.select(*keys, F.posexplode("fields").alias("pos", "f")).withColumn("entries", F.map_entries("f"))
    later = lambda e, i: F.exists(F.slice("entries", i + 2, F.size("entries")), lambda other: other["key"] == e["key"])
    fields = exploded.select(*keys, "pos", F.explode(F.filter("entries", lambda e, i: ~later(e, i))).alias("e"))
    fields = fields.select(*keys, "pos", F.col("e.key").alias("field"), F.col("e.value").alias("v"))
    kind = F.schema_of_variant(F.col("v"))
    return fields.select(
        *keys,
        "pos",
        "field",
        (~F.is_variant_null(F.col("v"))).alias("non_null"),
        F.when(F.is_variant_null(F.col("v")), F.lit(None))
        .when(kind == "STRING", F.lit("string"))
        .when(kind.rlike(_NUMBER_TYPES), F.lit("number"))
        .otherwise(F.lit("other"))
        .alias("json_type"),
    )
