"""Shards of a corpus that are equal in bytes, words and rows at once.

Documents with equal texts form a group and stay together unless the group is
too large for that.  Small groups are gathered by hash into a fixed number of
bins.  Bins and large groups, the largest first, go to the shard where the dot
product of their sizes with the capacity left is highest.  Only the sizes of
bins and large groups, whose number is bounded, reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from macroseries.llm.corpus import stored
from macroseries.sources.tables import read_table

SHARDS = 8
BINS = 8192
#: A group with more than this share of a measure is placed by itself.
LARGE = 1 / 1024
#: A group with more than this share of a shard is split.
SPLIT = 1 / 4

SIZES = ("size", "words", "rows")


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``text_crc32`` and the hash of its group.
    The size is the text's UTF-8 length plus 1; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"[^ \t\n\r]+")).cast("long").alias("words"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )


def place(weights: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item by its row of measures, as shares of a shard."""
    left, chosen = np.ones((shards, weights.shape[1])), np.zeros(len(weights), int)
    for item in np.argsort(-weights.max(axis=1), kind="stable"):
        chosen[item] = (left @ weights[item]).argmax()
        left[chosen[item]] -= weights[item]
    return chosen


def assign(spark: SparkSession, measured: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` and ``slot``, a gapless number within the shard.
    ``measured`` has the columns of ``sizes`` and is read several times."""
    total = measured.agg(*[F.sum(name).alias(name) for name in SIZES]).first()
    share = F.greatest(*[F.sum(name) / F.lit(total[name] or 1) for name in SIZES])
    large = measured.groupBy("group").agg(share.alias("share")).where(F.col("share") > LARGE).collect()
    parts = spark.createDataFrame([(row["group"], int(np.ceil(row["share"] / LARGE))) for row in large], "group long, parts int")
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce(F.col("parts"), F.lit(1))).cast("int")
    binned = (
        measured.join(F.broadcast(parts), "group", "left")
        .withColumn("bin", F.when(F.col("parts").isNull(), F.pmod("group", F.lit(BINS))).otherwise(F.col("group")))
        .withColumn("part", part)
        .drop("parts")
    )
    cells = binned.groupBy("bin", "part").agg(*[F.sum(name).alias(name) for name in SIZES]).toPandas().sort_values(["bin", "part"], ignore_index=True)
    weights = cells[list(SIZES)].to_numpy(float) / np.array([(total[name] or 1) / shards for name in SIZES])
    split = {row["group"] for row in large if row["share"] * shards > SPLIT}
    unit = cells["bin"].astype(str).where(~cells["bin"].isin(split), cells["bin"].astype(str) + "/" + cells["part"].astype(str))
    units, at = np.unique(unit, return_inverse=True)
    cells["shard"] = place(np.stack([np.bincount(at, column, len(units)) for column in weights.T], axis=1), shards)[at] if len(cells) else 0
    cells["first"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    placed = spark.createDataFrame([tuple(map(int, row)) for row in cells[["bin", "part", "shard", "first"]].to_numpy()], "bin long, part int, shard int, first long")
    order = Window.partitionBy("bin", "part").orderBy("doc_id", "text_crc32")
    return (
        binned.join(F.broadcast(placed), ["bin", "part"])
        .withColumn("slot", F.col("first") + F.row_number().over(order) - 1)
        .drop("bin", "part", "first")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, balanced by size first of all.
    Repeated rows get slots of their own; an empty table gives no rows."""
    measured = stored(spark, sizes(read_table(spark, root, "documents")), "document-sizes")
    return assign(spark, measured).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "words"
    )
