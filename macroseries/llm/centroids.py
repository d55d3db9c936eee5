"""Exact centroid clustering that skips most distances.

Every vector keeps an upper bound of the distance to its centroid, a lower
bound of the distance to all others, and which centroid came second.  While the
bounds are apart, nothing is measured.  Otherwise the search starts from the
closer of the two remembered centroids and looks at that centroid's neighbours
in order of their distance, as far as the ball that can still hold a better
one; the ball shrinks with every better one found.  What remains is compared by
squared distances in whole numbers, so ties are seen as ties.

Vectors never leave the task that reads them: each round writes the bounds
beside the vectors, and one row of sums for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from macroseries.llm.corpus import Rewritten
from macroseries.llm.vectors import whole_numbers
from macroseries.sources.tables import read_table

SIZE = 64
FACTOR = 64
CENTROIDS = 16
ROUNDS = 3
#: Bounds this close are measured: far more than the rounding errors of a root.
MARGIN = 1e-9
UNKNOWN = np.iinfo(np.int64).max

STATE = "vec_id long, vector array<int>, cluster int, second int, upper double, lower double, distance long, sums array<long>"


class Centroids:
    """Centroids, their neighbours by distance, and how far each has moved."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points, count = points, len(points)
        apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2, dtype=np.float64))
        np.fill_diagonal(apart, -1)  # each centroid comes first among its own neighbours, also before equal ones
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.reach = np.take_along_axis(apart, self.order, axis=1)
        self.half = self.reach[:, 1] / 2 if count > 1 else np.full(count, np.inf)
        self.moved = np.zeros(count) if before is None else np.sqrt(((points - before) ** 2).sum(axis=1, dtype=np.float64))
        others = np.where(np.eye(count, dtype=bool), 0, self.moved)
        self.others_moved = others.max(axis=1)

    def squared(self, vectors: np.ndarray, number: np.ndarray) -> np.ndarray:
        apart = vectors - self.points[number]
        return np.einsum("ij,ij->i", apart, apart)

    def search(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """The nearest and second-nearest centroid of each vector with their
        squared distances; of equally near ones the smaller number comes first."""
        near, far = self.squared(vectors, first), self.squared(vectors, second)
        far[first == second] = UNKNOWN
        swap = (far < near) | ((far == near) & (second < first))
        best, other = np.where(swap, second, first), np.where(swap, first, second)
        near, far = np.minimum(near, far), np.maximum(near, far)
        start, radius, rows = best.copy(), np.sqrt(near), np.arange(len(vectors))
        for place in range(1, len(self.points)):
            ball = (radius[rows] + np.sqrt(far[rows])) * (1 + MARGIN)
            rows = rows[self.reach[start[rows], place] <= ball]
            if not len(rows):
                break
            number = self.order[start[rows], place]
            found = self.squared(vectors[rows], number)
            nearest = (found < near[rows]) | ((found == near[rows]) & (number < best[rows]))
            closer = ~nearest & ((found < far[rows]) | ((found == far[rows]) & (number < other[rows])))
            at = rows[nearest]
            other[at], far[at] = best[at], near[at]
            best[at], near[at] = number[nearest], found[nearest]
            other[rows[closer]], far[rows[closer]] = number[closer], found[closer]
        return best, other, near, far

    def assign(self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Brings the clusters and bounds up to date, in place."""
        upper += self.moved[cluster]
        lower -= self.others_moved[cluster]
        bound = np.maximum(self.half[cluster], lower) * (1 - MARGIN)
        rows = np.flatnonzero(upper >= bound)
        upper[rows] = np.sqrt(self.squared(vectors[rows], cluster[rows]))
        rows = rows[upper[rows] >= bound[rows]]
        cluster[rows], second[rows], near, far = self.search(vectors[rows], cluster[rows], second[rows])
        upper[rows], lower[rows] = np.sqrt(near), np.where(far == UNKNOWN, np.inf, np.sqrt(far))


def _start(vec_id: pa.Array, column: pa.Array, count: int) -> tuple:
    """The state of vectors that no centroid has been measured for."""
    vectors, rows = whole_numbers(column, FACTOR)
    whole = column.value_lengths().to_numpy(zero_copy_only=False)[rows] == SIZE
    vectors, rows = vectors[whole][:, :SIZE], rows[whole]
    n = len(rows)
    return vec_id.take(pa.array(rows)), vectors, np.zeros(n, np.int64), np.full(n, min(1, count - 1)), np.full(n, np.inf), np.zeros(n)


def _kept(batch: pa.RecordBatch) -> tuple:
    """The state that the round before has written."""
    column = lambda name, kind: batch.column(name).to_numpy(zero_copy_only=False).astype(kind)
    vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE).astype(np.int64)
    return batch.column("vec_id"), vectors, column("cluster", np.int64), column("second", np.int64), column("upper", float), column("lower", float)


def assign_all(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """One pass over all vectors.  The last row of each task holds the count and
    the component sums of every cluster instead of a vector."""
    model, columns = rows.sparkSession.sparkContext.broadcast(centroids), [field.split()[0] for field in STATE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = model.value
        count = len(centroids.points)
        sums = np.zeros((count, SIZE + 1), np.int64)
        for batch in batches:
            state = _kept(batch) if "cluster" in batch.schema.names else _start(batch.column("vec_id"), batch.column("embedding"), count)
            vec_id, vectors, cluster, second, upper, lower = state
            centroids.assign(vectors, cluster, second, upper, lower)
            for number in np.unique(cluster):
                members = vectors[cluster == number]
                sums[number] += np.append(len(members), members.sum(axis=0))
            n = len(vectors)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * SIZE), pa.array(vectors.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [vec_id.cast(pa.int64()), lists, pa.array(cluster.astype(np.int32)), pa.array(second.astype(np.int32)), pa.array(upper), pa.array(lower),
                 pa.array(centroids.squared(vectors, cluster)), pa.nulls(n, pa.list_(pa.int64()))], names=columns)
        kinds = [pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([*[pa.nulls(1, kind) for kind in kinds], pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))], names=columns)

    return rows.mapInArrow(run, STATE)


def moved_centroids(state: DataFrame, points: np.ndarray) -> np.ndarray:
    """The floor of each cluster's component means; empty clusters stay."""
    parts = state.where("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "part"))
    total = {row["at"]: int(row["total"]) for row in parts.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()}
    found = points.copy()
    for number in range(len(points)):
        count, *sums = [total[number * (SIZE + 1) + at] for at in range(SIZE + 1)]
        if count:
            found[number] = [value // count for value in sums]
    return found


def first_centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """The usable vectors whose ids have the smallest hashes, in that order.
    Of rows that share an id, the smaller vector comes first."""
    usable = (F.size("embedding") == SIZE) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    mixed = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where(usable).orderBy(mixed.asc_nulls_last(), "embedding").limit(count).select("embedding").collect()
    return whole_numbers(pa.array([row[0] for row in chosen], pa.list_(pa.float64())), FACTOR)[0]


def cluster_vectors(spark: SparkSession, vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable row of
    ``vectors`` (``vec_id``, ``embedding``), and the final centroids.

    Usable vectors have exactly ``SIZE`` components, none null, infinite or
    undefined; others give no row.  With fewer vectors than ``count`` there are
    fewer centroids, and an empty table gives no rows.  Rows that share an id
    count each for itself.
    """
    points = first_centroids(vectors, count)
    if not len(points):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), points
    table = Rewritten(spark, "clustered-vectors")
    state = table.write(assign_all(vectors.select("vec_id", "embedding"), Centroids(points)))
    for _ in range(rounds):
        before, points = points, moved_centroids(state, points)
        state = table.write(assign_all(state.where("sums IS NULL"), Centroids(points, before)))
    return state.where("sums IS NULL").select("vec_id", "cluster", "distance"), points


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector with the sums of squared distances, over the
    cluster and over all, and a digest of its centroid."""
    clustered, points = cluster_vectors(spark, read_table(spark, root, "embeddings"))
    sums = {row["cluster"]: int(row["total"]) for row in clustered.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in points.tolist()]
    rows = [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # one row for each centroid
    return clustered.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
