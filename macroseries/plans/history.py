"""Every state a series ever had, folded from its bronze versions in order.

Each usable version is cleaned where it is read and becomes one row with its
dates and values.  Those rows are dealt by series and stretch of time and
sorted; a task then walks through consecutive versions and keeps, for every
date, only what changed.  Such partial results are merged in version order, so
what is shuffled in the second step grows with the changes instead of with all
records of all versions, and no series has to fit into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.plans.clean import usable_arrays
from macroseries.plans.monthly import ECONOMY, MONTHLY_FACT_COLUMNS, monthly_fact_frame, with_economy
from macroseries.plans.revisions import VERSION_SQL_CTES
from macroseries.session import cut_lineage, fresh_root
from macroseries.sources import bronze
from macroseries.sources.tables import SeriesInputs

UTC = dt.timezone.utc
#: Versions of a series written within so many days are walked through by one task.
DAYS_TOGETHER = 64
#: Versions compared at a time.
VERSIONS_AT_ONCE = 256

HISTORY_COLUMNS = ("series_code", "obs_date", "value", "valid_from", "valid_to")
HISTORY_SCHEMA = "series_code string, obs_date date, value double, valid_from timestamp, valid_to timestamp"

DEFAULT_BEFORE = dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=UTC)
DEFAULT_AFTER = dt.datetime(2026, 12, 31, 23, 59, 59, tzinfo=UTC)
MEASURES = MONTHLY_FACT_COLUMNS[4:]


class Stretch:
    """Consecutive versions of one or more series, with all their records."""

    def __init__(self, versions: pa.Table):
        column = lambda name: versions.column(name).combine_chunks()
        self.series = column("series_code")
        self.time = column("modified_at").cast(pa.int64()).to_numpy()
        self.path, self.version_id = column("path"), column("version_id")
        code, part = self.series.dictionary_encode().indices.to_numpy(), column("part").to_numpy()
        starts = np.append(True, (np.diff(code) != 0) | (np.diff(part) != 0))
        #: First and last version of each segment, the versions of one series and stretch.
        self.first = np.flatnonzero(starts)
        self.last = np.append(self.first[1:], len(starts)) - 1
        segment = np.cumsum(starts) - 1
        dates, values = column("dates"), column("values")
        row = np.repeat(np.arange(len(starts)), dates.value_lengths().to_numpy())
        date = dates.flatten().cast(pa.int32()).to_numpy()
        order = np.lexsort((date, segment[row]))  # stable: versions stay in order
        self.row, self.date, self.value = row[order], date[order], values.flatten().to_numpy()[order]
        self.segment = segment[self.row]
        #: Whether a record is the first of its date in its segment.
        self.new = np.append(True, (np.diff(self.date) != 0) | (np.diff(self.segment) != 0))[: len(self.date)]

    def changed(self) -> np.ndarray:
        """Whether a record's value differs from the record before it."""
        return np.append(True, self.value[1:] != self.value[:-1])[: len(self.value)]


def _timestamps(micros: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    return pa.array(micros, pa.int64(), mask=missing).cast(pa.timestamp("us", "UTC"))


PERIODS = "series_code string, segment timestamp, obs_date date, value double, valid_from timestamp, valid_to timestamp, at_start boolean"


def periods(found: Stretch) -> pa.Table:
    """The unbroken periods of each value within each segment, and one row
    without a date for each segment.  ``valid_to`` is null for periods that last
    to the segment's end."""
    starts = np.flatnonzero(found.new | found.changed() | np.append(True, np.diff(found.row) != 1)[: len(found.row)])
    ends = np.append(starts[1:], len(found.row)) - 1
    segment, opened, closed = found.segment[starts], found.row[starts], found.row[ends[: len(starts)]]
    lasting = closed == found.last[segment]
    until = found.time[np.minimum(closed + 1, len(found.time) - 1)]
    marks = np.arange(len(found.first))
    none = lambda kind: pa.nulls(len(marks), kind)
    both = lambda left, right: pa.concat_arrays([left, right])
    return pa.table({
        "series_code": found.series.take(pa.array(np.append(opened, found.first))),
        "segment": _timestamps(found.time[found.first[np.append(segment, marks)]]),
        "obs_date": both(pa.array(found.date[starts], pa.int32()).cast(pa.date32()), none(pa.date32())),
        "value": both(pa.array(found.value[starts], pa.float64()), none(pa.float64())),
        "valid_from": both(_timestamps(found.time[opened]), none(pa.timestamp("us", "UTC"))),
        "valid_to": both(_timestamps(until, lasting), none(pa.timestamp("us", "UTC"))),
        "at_start": both(pa.array(opened == found.first[segment], pa.bool_()), none(pa.bool_())),
    })


RELEASES = (
    "series_code string, modified_at timestamp, path string, version_id long, obs_date date, "
    "versions long, first_value double, latest_value double, revisions long"
)


def releases(found: Stretch) -> pa.Table:
    """Per segment and date: how many versions hold it, its first and last value
    and how often it changed."""
    starts = np.flatnonzero(found.new)
    ends = np.append(starts[1:], len(found.new)) - 1
    changes = np.append(0, np.cumsum(found.changed() & ~found.new))
    first = pa.array(found.first[found.segment[starts]])
    return pa.table({
        "series_code": found.series.take(first), "modified_at": _timestamps(found.time[first.to_numpy()]),
        "path": found.path.take(first), "version_id": found.version_id.take(first),
        "obs_date": pa.array(found.date[starts], pa.int32()).cast(pa.date32()),
        "versions": ends[: len(starts)] - starts + 1, "first_value": found.value[starts], "latest_value": found.value[ends[: len(starts)]],
        "revisions": changes[ends[: len(starts)] + 1] - changes[starts],
    })


def fold(versions: DataFrame, reduce: Callable[[Stretch], pa.Table], schema: str, last_of_moment: bool) -> DataFrame:
    """``reduce`` applied to consecutive cleaned versions of each series.  With
    ``last_of_moment`` only the last of several versions written at the same
    time counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the newest version, whose successor is not known yet
        for batch in batches:
            for at in range(0, batch.num_rows, VERSIONS_AT_ONCE):
                table = pa.Table.from_batches([batch.slice(at, VERSIONS_AT_ONCE)])
                table = table if waiting is None else pa.concat_tables([waiting, table])
                waiting, known = table.slice(table.num_rows - 1), table.slice(0, table.num_rows - 1)
                if last_of_moment and known.num_rows:
                    same = [table.column(name).combine_chunks() for name in ("series_code", "modified_at")]
                    differs = [pc.not_equal(column.slice(0, known.num_rows), column.slice(1)) for column in same]
                    known = known.filter(pc.or_(*differs))
                if known.num_rows:
                    yield from reduce(Stretch(known)).to_batches()
        if waiting is not None:
            yield from reduce(Stretch(waiting)).to_batches()

    part = (F.unix_seconds("modified_at") / (DAYS_TOGETHER * 86400)).cast("long")
    dealt = versions.withColumn("part", part).repartition("series_code", "part")
    return dealt.sortWithinPartitions("series_code", "part", "modified_at", "path", "version_id").mapInArrow(run, schema)


def usable_states(snapshot_files: DataFrame, series_catalog: DataFrame, filled: bool) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Every usable version as one row with its clean dates and values, and what
    to apply to results by series.

    A version is usable when it is an array without an invalid date and, with
    ``filled``, has any record.  Folders outside the catalogue are left out
    before their bodies are parsed.  Only a catalogue too large to broadcast is
    applied to the results, since the bodies would be shuffled otherwise.
    """
    docs, of_catalogue = bronze.catalogued_bodies(snapshot_files, series_catalog)
    states = usable_arrays(bronze.with_documents(docs), ("series_code", "modified_at", "path", "version_id"), filled)
    return states.withColumns({"dates": F.col("cleaned.obs_date"), "values": F.col("cleaned.value")}).drop("cleaned"), of_catalogue


def history_frame(snapshot_files: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Each value of each observation with the period in which it was current."""
    states, of_catalogue = usable_states(snapshot_files, series_catalog, filled=True)
    folded = cut_lineage(snapshot_files.sparkSession, of_catalogue(fold(states, periods, PERIODS, last_of_moment=True)))
    in_series = Window.partitionBy("series_code").orderBy("segment")
    segments = folded.where("obs_date IS NULL").select(
        "series_code", "segment", F.lag("segment").over(in_series).alias("before"), F.lead("segment").over(in_series).alias("after")
    )
    in_date = Window.partitionBy("series_code", "obs_date").orderBy("valid_from")
    goes_on = (
        F.col("at_start")
        & F.lag("valid_to").over(in_date).isNull()
        & (F.lag("value").over(in_date) == F.col("value"))
        & (F.lag("segment").over(in_date) == F.col("before"))
    )
    rows = folded.where("obs_date IS NOT NULL").join(segments, ["series_code", "segment"])
    rows = rows.withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn("period", F.sum("new").over(in_date))
    ended = F.max_by(F.coalesce("valid_to", "after"), "valid_from")
    return rows.groupBy("series_code", "obs_date", "period").agg(
        F.first("value").alias("value"), F.min("valid_from").alias("valid_from"), ended.alias("valid_to")
    ).select(*HISTORY_COLUMNS)


def silver_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every state the silver layer ever had, written as a table to ``out`` and
    read back."""
    t = SeriesInputs.load(spark, root)
    path = out or fresh_root(spark, "silver-history")
    history_frame(t.snapshot_files, t.series_catalog).sortWithinPartitions("series_code", "obs_date", "valid_from").write.mode("overwrite").parquet(path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def current_at(moment: F.Column) -> F.Column:
    """Whether a row of the history was current at a moment."""
    return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def release_history_frame(snapshot_files: DataFrame, series_catalog: DataFrame) -> DataFrame:
    states, of_catalogue = usable_states(snapshot_files, series_catalog, filled=False)
    parts = of_catalogue(fold(states, releases, RELEASES, last_of_moment=False))
    order = F.struct("modified_at", "path", "version_id")
    before = F.lag("latest_value").over(Window.partitionBy("series_code", "obs_date").orderBy("modified_at", "path", "version_id"))
    return parts.withColumn("_changed", F.coalesce(before != F.col("first_value"), F.lit(False))).groupBy("series_code", "obs_date").agg(
        F.sum("versions").alias("versions"),
        F.min_by("first_value", order).alias("first_value"),
        F.max_by("latest_value", order).alias("latest_value"),
        (F.sum("revisions") + F.count_if("_changed")).alias("revisions"),
    )


def release_history(spark: SparkSession, root: str) -> DataFrame:
    """Per observation: first published and latest value and how often it was revised."""
    t = SeriesInputs.load(spark, root)
    return release_history_frame(t.snapshot_files, t.series_catalog)


def fact_changes_frame(history: DataFrame, series_catalog: DataFrame, economies: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Measures of the monthly fact that differ between two moments.

    Both facts are built in one pass over the history.  Of a month that a fact
    repeats, the greatest value of each measure is compared.
    """
    moments = F.filter(F.array(F.lit(0), F.lit(1)), lambda i: current_at(F.when(i == 0, F.lit(before)).otherwise(F.lit(after))))
    rows = history.select("series_code", "obs_date", "value", F.explode(moments).alias("moment"))
    rows = with_economy(rows.join(series_catalog.select("series_code", "indicator"), "series_code"), series_catalog, economies)
    facts = monthly_fact_frame(rows, keys=(*ECONOMY, "moment"))
    of = lambda name, moment: F.max(F.when(F.col("moment") == moment, F.col(name).cast("double")))
    pairs = [F.struct(F.lit(name).alias("measure"), of(name, 0).alias("old_value"), of(name, 1).alias("new_value")) for name in MEASURES]
    both = facts.groupBy(*ECONOMY, "data_referencia").agg(F.array(*pairs).alias("pairs"))
    return both.select(*ECONOMY, "data_referencia", F.inline("pairs")).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def monthly_fact_changes(spark: SparkSession, root: str, before: dt.datetime = DEFAULT_BEFORE, after: dt.datetime = DEFAULT_AFTER) -> DataFrame:
    """Why published monthly figures moved: what two past states of the monthly
    fact have different."""
    t = SeriesInputs.load(spark, root)
    return fact_changes_frame(silver_history(spark, root), t.series_catalog, t.economies, before, after)


# Reference SQL (DuckDB dialect): all records of all usable versions, compared
# date by date.

RELEASE_HISTORY_SQL = "WITH " + VERSION_SQL_CTES + """,
ordered AS (
    SELECT *, lag(value) OVER (PARTITION BY series_code, obs_date ORDER BY modified_at, path, version_id) AS prev,
           row_number() OVER (PARTITION BY series_code, obs_date ORDER BY modified_at, path, version_id) AS first_rank,
           row_number() OVER (PARTITION BY series_code, obs_date ORDER BY modified_at DESC, path DESC, version_id DESC) AS last_rank
    FROM version_clean
)
SELECT series_code, obs_date, count(*) AS versions,
       any_value(value) FILTER (WHERE first_rank = 1) AS first_value,
       any_value(value) FILTER (WHERE last_rank = 1) AS latest_value,
       count(*) FILTER (WHERE prev IS NOT NULL AND value <> prev) AS revisions
FROM ordered GROUP BY series_code, obs_date"""

SILVER_HISTORY_SQL = "WITH " + VERSION_SQL_CTES + """,
states AS (
    SELECT u.series_code, u.version_id, u.modified_at FROM usable u
    WHERE u.version_id IN (SELECT version_id FROM cells)
    QUALIFY row_number() OVER (PARTITION BY u.series_code, u.modified_at ORDER BY u.path DESC, u.version_id DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_code ORDER BY modified_at) AS n,
           lead(modified_at) OVER (PARTITION BY series_code ORDER BY modified_at) AS next_at
    FROM states
),
held AS (SELECT s.series_code, s.n, s.modified_at, s.next_at, c.obs_date, c.value FROM numbered s JOIN version_clean c USING (version_id)),
marked AS (
    SELECT *, n - row_number() OVER (PARTITION BY series_code, obs_date, value ORDER BY n) AS island FROM held
)
SELECT series_code, obs_date, value, min(modified_at) AS valid_from,
       CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS valid_to
FROM marked GROUP BY series_code, obs_date, value, island"""
