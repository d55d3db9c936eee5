"""Connected components of a large graph, by Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from macroseries.llm.corpus import stored


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of
    ``edges`` (``a``, ``b``).

    In turn, every node's larger neighbours and then all its smaller ones are
    linked to its smallest neighbour.  This ends, after a number of steps that
    grows with the logarithm of the graph's diameter, in one star for each
    component.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    pairs = stored(spark, pairs, "component-edges")
    before = None
    while True:
        both = pairs.union(pairs.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("near"))
        large = (
            both.join(least, "high").where("low > high")
            .select(F.col("low"), F.least("near", "high").alias("near"))
            .where("low <> near").distinct()
        )
        near = large.groupBy("low").agg(F.min("near").alias("least"))
        small = large.join(near, "low").select(F.explode(F.array(F.struct("low", "least"), F.struct(F.col("near").alias("low"), "least"))).alias("e"))
        pairs = stored(spark, small.select(F.col("e.low").alias("high"), F.col("e.least").alias("low")).where("high <> low").distinct(), "component-edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component")).union(pairs.select("low", "low").distinct())
