"""What the corpus operators share: stored intermediate tables and Arrow
batches that add computed columns to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from macroseries.session import fresh_root

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}

ROWS_AT_ONCE = 256


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that several
    readers share the work and a lost executor costs only its running tasks."""
    path = fresh_root(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Rewritten:
    """A table that a loop writes anew in every step.  What it wrote in the step
    before is deleted once the next table is complete."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        before, self.path = self.path, fresh_root(self.spark, self.name)
        df.write.parquet(self.path)
        if before:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(df.schema).parquet(self.path)


def held_out(parts: int, part: int):
    """Whether a document's id falls into the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut small, so that few texts are Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def add_columns(docs: DataFrame, compute: Callable[[list], dict], added: dict[str, str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the ``added`` ones (name to type),
    which ``compute`` returns for a list of whole texts (null as None)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = compute(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keep))] + [pa.array(columns[name], ARROW_TYPES[kind]) for name, kind in added.items()],
                names=[*keep, *added],
            )

    schema = ", ".join([f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep] + [f"`{name}` {kind}" for name, kind in added.items()])
    return docs.select(*[F.col(f"`{name}`") for name in keep], F.col("text").alias("_text_to_read")).mapInArrow(run, schema)


#: Ids that one broadcast may hold (about 32 MB); beyond it they are shuffled.
BROADCAST_IDS = 1_000_000


def select_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the stored
    ``ids``.  While they are few, no text is shuffled."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)
