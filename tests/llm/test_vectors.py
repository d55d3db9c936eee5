"""Clustering and hard negatives against brute-force versions on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from macroseries.llm import centroids, hard_negatives


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, many equal ones, and odd rows."""
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    found = []
    for i in range(900):
        centre = centres[i % 9]
        found.append((i, [x + rng.gauss(0, 0.4) for x in centre] if i % 3 else [float(x > 0) for x in centres[0]], i % 10))
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [0.0] * 63, [math.nan] + [0.0] * 63, [math.inf] + [0.0] * 63, [0.0] * 64, [-3000.0] * 64]
    found += [(900 + i, vector, 1) for i, vector in enumerate(odd)]
    found += [(1000, found[1][1], None), (1100, found[4][1], 4), (1100, found[4][1], 4), (1200, found[5][1], 77)]
    return found


@pytest.fixture(scope="module")
def root(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vectors"))
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, cluster string")
    table.repartition(5).write.parquet(f"{path}/embeddings.parquet")
    table.limit(0).write.parquet(f"{path}/none/embeddings.parquet")
    table.where("vec_id < 5").write.parquet(f"{path}/few/embeddings.parquet")
    return path


def clusters(rows):
    """Every distance measured, in whole numbers of any size."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if usable(v) and len(v) == 64]
    start = sorted(kept, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))[:16]
    points = [v for _, v in start]

    def assign():
        nearest = [min((sum((a - b) ** 2 for a, b in zip(v, p)), n) for n, p in enumerate(points)) for _, v in kept]
        return nearest

    for _ in range(3):
        nearest = assign()
        for n in range(len(points)):
            members = [v for (_, v), (_, at) in zip(kept, nearest) if at == n]
            if members:
                points[n] = [sum(column) // len(members) for column in zip(*members)]
    nearest = assign()
    inertia = {n: sum(d for d, at in nearest if at == n) for n in range(len(points))}
    return sorted((i, at, d, inertia[at], sum(inertia.values()), hashlib.sha256(",".join(map(str, points[at])).encode()).hexdigest()) for (i, _), (d, at) in zip(kept, nearest))


@pytest.mark.parametrize("folder,last", [("", 10_000), ("few", 5)])
def test_clusters_equal_those_of_measuring_everything(spark, root, rows, folder, last):
    found = sorted(map(tuple, centroids.vector_clusters(spark, f"{root}/{folder}").collect()))
    assert found == clusters([row for row in rows if row[0] < last])


def negatives(rows):
    """All scores of every anchor, sorted."""
    kept = [(i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in v]) for i, v, label in rows if usable(v) and label is not None]
    found = []
    for anchor in sorted({row[0]: row for row in sorted(kept, reverse=True) if row[0] % 100 == 0}.values()):
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], v)), i, label) for i, label, v in kept)
        positives = [(i, -s) for s, i, label in scored if label == anchor[1] and i != anchor[0]][:5]
        for positive, p in positives:
            fitting = [(i, -s) for s, i, label in scored if label != anchor[1] and 30 * p <= -100 * s <= 90 * p][:10]
            found += [(anchor[0], positive, rank, i, p, s) for rank, (i, s) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [hard_negatives.ANCHORS_AT_ONCE, 4])
def test_hard_negatives_equal_those_of_sorting_everything(spark, root, rows, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    found = sorted(map(tuple, hard_negatives.mined_negatives(spark, root).collect()))
    assert found == negatives(rows) and len(found) > 100


def test_empty_tables_give_no_rows(spark, root):
    assert centroids.vector_clusters(spark, f"{root}/none").collect() == []
    assert hard_negatives.mined_negatives(spark, f"{root}/none").collect() == []


def test_products_of_large_numbers_are_exact():
    left, right = np.array([[1 << 27, 3], [5, -(1 << 27)]]), np.array([[(1 << 27) - 1, 1, 9]])
    assert hard_negatives.products(left, right).tolist() == [[(1 << 27) * ((1 << 27) - 1) + 3], [5 * ((1 << 27) - 1) - (1 << 27)]]
    assert hard_negatives.percent(np.array([101, -101, 7]), 90).tolist() == [90, -91, 6]
