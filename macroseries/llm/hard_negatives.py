"""Hard negatives for contrastive training, for many anchors at a time.

An anchor's positives are its best rows of the same label.  A negative suits a
positive if its score lies within a window below the positive's own.  The upper
limits of an anchor's windows cut the scores into slots that do not overlap.
Every task keeps the best few rows for each anchor and slot, and Spark merges
them.  Read from a slot downwards, the slots hold the best rows below its upper
limit, which answers that window, however the windows overlap.

Anchors are taken some thousands at a time, so what is sent to the tasks has a
fixed bound; the vectors themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from macroseries.llm.vectors import whole_numbers
from macroseries.session import fresh_root
from macroseries.sources.tables import read_table

FACTOR = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score in percent of the positive's.
LOWEST, HIGHEST = 30, 90
#: Anchors that one pass over the vectors serves, and scores held at a time.
ANCHORS_AT_ONCE = 8192
SCORES_AT_ONCE = 1 << 21
NONE = -np.iinfo(np.int64).max

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two tables of whole numbers."""
    size = max(left.shape[1], right.shape[1])
    left, right = (np.pad(rows, ((0, 0), (0, size - rows.shape[1]))) for rows in (left, right))
    if int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * size < 1 << 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


class Best:
    """The ``size`` best (score, id) of each of many lists, best first."""

    def __init__(self, lists: int, size: int):
        self.size = size
        self.scores, self.ids = np.full((lists, size), NONE), np.full((lists, size), np.iinfo(np.int64).max)

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Adds a column of ``scores`` for each id to the lists from ``first``
        on; ``NONE`` stands for no score."""
        last, last_id = self.scores[first : first + len(scores), -1:], self.ids[first : first + len(scores), -1:]
        better = (scores > last) | ((scores == last) & (ids < last_id) & (scores > NONE))
        if np.count_nonzero(better) > 4 * self.size * len(scores) and scores.shape[1] > self.size:
            better &= scores >= -np.partition(-scores, self.size - 1, axis=1)[:, self.size - 1 : self.size]
        line, at = np.nonzero(better)
        if not len(line):
            return
        touched = np.unique(line)
        line, new, new_ids = np.append(line, np.repeat(touched, self.size)), scores[line, at], ids[at]
        new = np.append(new, self.scores[first + touched])
        new_ids = np.append(new_ids, self.ids[first + touched])
        order = np.lexsort((new_ids, -new, line))
        starts = np.searchsorted(line[order], touched)
        chosen = order[starts[:, None] + np.arange(self.size)]
        self.scores[first + touched], self.ids[first + touched] = new[chosen], new_ids[chosen]


class Anchors:
    """The anchors of one pass, with the upper limits of their slots."""

    def __init__(self, table: pa.Table):
        column = table.column("vector").combine_chunks()
        self.vectors, usable = whole_numbers(column, FACTOR)
        self.ids, self.labels = (table.column(name).to_numpy()[usable] for name in ("vec_id", "label"))
        self.limits: np.ndarray | None = None


def best_rows(rows: DataFrame, anchors: Anchors, size: int) -> DataFrame:
    """``anchor`` (its place), ``slot``, and the ``size`` best rows there.

    Without limits there is one slot with the anchor's other rows of its own
    label.  With limits, slot ``i`` holds the rows of other labels whose scores
    are at most limit ``i`` and above the next one."""
    model = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, count = model.value, len(model.value.ids)
        slots = 1 if anchors.limits is None else anchors.limits.shape[1]
        best, step = Best(slots * count, size), max(1, SCORES_AT_ONCE // count)
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                vectors, usable = whole_numbers(batch.column("vector"), FACTOR)
                ids, labels = (batch.column(name).to_numpy()[usable] for name in ("vec_id", "label"))
                scores, alike = products(anchors.vectors, vectors), anchors.labels[:, None] == labels
                if anchors.limits is None:
                    best.offer(0, np.where(alike & (anchors.ids[:, None] != ids), scores, NONE), ids)
                    continue
                scores[alike] = NONE
                for slot in range(slots):
                    below = anchors.limits[:, slot + 1, None] if slot + 1 < slots else NONE
                    best.offer(slot * count, np.where((scores <= anchors.limits[:, slot, None]) & (scores > below), scores, NONE), ids)
        line, place = np.nonzero(best.scores > NONE)
        columns = {"anchor": (line % count).astype(np.int32), "slot": (line // count).astype(np.int32), "vec_id": best.ids[line, place], "score": best.scores[line, place]}
        yield pa.RecordBatch.from_pydict(columns)

    found = rows.mapInArrow(run, "anchor int, slot int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def percent(scores: np.ndarray, part: int) -> np.ndarray:
    """The floor of ``part`` percent of whole scores of any size."""
    return scores // 100 * part + scores % 100 * part // 100


def windows(anchors: Anchors, positives: pa.Table) -> pa.Table:
    """The score window of each positive.  The anchors get the upper limits as
    slots, in the order of the positives' ranks."""
    anchor, rank, score = (positives.column(name).to_numpy() for name in ("anchor", "rank", "score"))
    upper, lower = percent(score, HIGHEST), -percent(-score, LOWEST)
    anchors.limits = np.full((len(anchors.ids), POSITIVES), NONE)
    anchors.limits[anchor, rank - 1] = upper
    return pa.table({
        "anchor": anchor, "anchor_id": anchors.ids[anchor], "positive_id": positives.column("vec_id"),
        "first_slot": rank - 1, "positive_score": score, "lowest": lower,
    })


def mined(spark: SparkSession, rows: DataFrame, anchors: Anchors) -> DataFrame:
    """The hard negatives of the anchors of one pass."""
    positives = best_rows(rows, anchors, POSITIVES).toArrow()  # a few rows for each anchor of the pass
    asked = spark.createDataFrame(windows(anchors, positives))
    slots = best_rows(rows, anchors, NEGATIVES).groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "vec_id"))).alias("slots")
    )
    downwards = F.filter("slots", lambda row: row["slot"] >= F.col("first_slot"))
    inside = F.filter(F.slice(downwards, 1, NEGATIVES), lambda row: -row["below"] >= F.col("lowest"))
    return slots.join(F.broadcast(asked), "anchor").select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("at", "row")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"), "positive_score", (-F.col("row.below")).alias("negative_score")
    )


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels
    whose scores lie in the positive's window.

    ``rows`` has ``vec_id``, ``label`` and ``vector``.  Rows with a null in one
    of them, or with a null, infinite or undefined component, take no part.
    Missing components of shorter vectors count as zero.  Scores are inner
    products of the scaled vectors; of equal ones, smaller ids come first.  Rows
    that repeat an id are candidates each for itself but never positives of that
    id, and the smallest of them is the anchor.  An anchor without positives or
    suitable negatives gives no rows.
    """
    rows = rows.select("vec_id", "label", "vector").where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    chosen = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = chosen.select("vec_id", "row.label", "row.vector")
    passes, path = -(-chosen.count() // ANCHORS_AT_ONCE), fresh_root(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    for turn in range(passes):
        anchors = Anchors(chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).toArrow())
        if len(anchors.ids):
            mined(spark, rows, anchors).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector.  A seventh of the rows get the
    next label first, as labels of a real collection are partly wrong."""
    vectors = read_table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.select("vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(spark, rows, F.col("vec_id") % 100 == 0)
