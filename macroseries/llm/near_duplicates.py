"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its runs of a few words, ``SHINGLE`` by default.  Equal sets are merged
first.  Each distinct set then has ``MINIMA`` minwise tokens.  In every tree
the documents branch by one of these tokens: the node's own path decides which,
so similar sets tend to stay together and others part.  A node with few
documents is compared exhaustively by its tokens; a larger one branches again.
Independent trees repeat this until a pair at the threshold is missed with
probability ``1 - RECALL`` at most, even if its nodes branch to full depth.

The trees yield families of documents that may be linked.  In each family the
full sets are compared, and only confirmed links join documents.  A family too
large for one task is compared block by block, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from macroseries.llm.arrays import SMALL, CAPITALS
from macroseries.llm.components import components
from macroseries.llm.corpus import add_columns, select_ids, stored
from macroseries.sources.tables import read_table

SHINGLE = 5
#: The shorter runs by which ``near_duplicate_classes`` compares.
CLASS_SHINGLE = 4
PERCENT = 80
MINIMA = 128
DEPTH = 3
RECALL = 0.9999
TREES = math.ceil(math.log(1 - RECALL) / math.log(1 - (PERCENT / 100) ** DEPTH))
SMALL_NODE = 256
#: Estimates this far below the threshold (four standard errors) are still examined.
LEAST_ESTIMATE = PERCENT / 100 - 4 * math.sqrt(0.16 / MINIMA)
#: What one call compares: rows of nodes, shingles of families.
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 1_000_000

LOWER = bytes.maketrans(CAPITALS.encode(), SMALL.encode())


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHashes(dict):
    """Hashes of the words met so far; frequent words are hashed once."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= 200_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_digest(word)
        return found


KNOWN = WordHashes()


def shingles(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``shingle`` words; a text with fewer
    words is one run, and one without words has none."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    hashes = np.frombuffer(b"".join(map(KNOWN.__getitem__, words)), np.uint64)
    size = min(shingle, len(words))
    if not size:
        return hashes
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for shift in range(size):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[shift : len(words) - size + 1 + shift])
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


FACTORS = _mixed(np.arange(1, MINIMA + 1, dtype=np.uint64) << np.uint64(20)).astype(np.uint32)[:, None] | np.uint32(1)


def minima(runs: np.ndarray) -> np.ndarray:
    """The minwise tokens of a set, 32 bits each: for every factor, the member
    whose product with it is the smallest."""
    high, best, least = (runs >> np.uint64(32)).astype(np.uint32), None, None
    for at in range(0, len(runs), 1024):
        product = high[at : at + 1024] * FACTORS
        place = product.argmin(axis=1)
        value = np.take_along_axis(product, place[:, None], 1)[:, 0]
        if best is None:
            best, least = place, value
        else:
            best, least = np.where(value < least, place + at, best), np.minimum(value, least)
    return _mixed(runs[best]).astype("<u4")


def sketch(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the set, ``tokens``."""

    def compute(texts: list) -> dict:
        sets = [shingles(text, shingle) for text in texts]
        return {
            "n_shingles": [len(runs) for runs in sets],
            "digest": [xxhash.xxh3_128_digest(runs.tobytes()) for runs in sets],
            "tokens": [minima(runs).tobytes() if len(runs) else b"" for runs in sets],
        }

    return add_columns(docs, compute, {"n_shingles": "long", "digest": "binary", "tokens": "binary"}, ["doc_id"])


def token(at: Column) -> Column:
    """The token at a place that depends on the row."""
    return F.substring(F.col("tokens"), at * 4 + 1, F.lit(4))


def small_nodes(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """``node``, ``doc_id`` and ``tokens`` of the nodes where branching ended:
    those with few documents and, at full depth, all others with two or more."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    rows = sets.select("doc_id", "tokens", tree.alias("tree"))
    rows = rows.select("doc_id", F.xxhash64("tree", token(F.col("tree") * (MINIMA // TREES))).alias("node"))
    ended = None
    for depth in range(1, DEPTH + 1):
        counts = stored(spark, rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node-sizes")
        full = rows.join(counts, "node")
        done = full.where(F.col("n") <= SMALL_NODE) if depth < DEPTH else full
        done = stored(spark, done, "small-nodes")
        ended = done if ended is None else ended.union(done)
        large = counts.where(F.col("n") > SMALL_NODE)
        if depth == DEPTH or large.isEmpty():
            break
        place = F.pmod("node", F.lit(MINIMA)).cast("int")
        rows = stored(spark, rows.join(large, "node").join(sets, "doc_id").select("doc_id", F.xxhash64("node", token(place)).alias("node")), "branches")
    return stored(spark, ended.join(sets.select("doc_id", "tokens"), "doc_id"), "node-members")


def compare(rows: DataFrame, key: str, count: Column, calls: int, pairs: Callable[[pa.Table], list]) -> DataFrame:
    """The links (``a``, ``b``) that ``pairs`` finds among the rows of each key.

    The rows of a key are dealt into ``count`` blocks, and every two blocks meet
    in one group.  Groups share ``calls`` calls of the function, since a call for
    each small one would cost more than comparing it."""
    own = F.pmod(F.xxhash64("doc_id"), count).cast("int")
    other = F.explode(F.sequence(F.lit(0), (count - 1).cast("int")))
    dealt = rows.withColumn("own", own).withColumn("other", other)
    dealt = dealt.withColumn("group", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))).drop("other")

    def run(table: pa.Table) -> pa.Table:
        group = table.column("group").to_numpy()
        order = np.argsort(group, kind="stable")
        ends = np.append(np.flatnonzero(np.diff(group[order])) + 1, len(order))
        found = [link for start, end in zip(np.append(0, ends), ends) if end - start > 1 for link in pairs(table.take(order[start:end]))]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.groupBy(F.pmod("group", F.lit(calls + 1)).alias("call")).applyInArrow(run, "a long, b long")


class Links:
    """Documents of one task that are joined so far."""

    def __init__(self, size: int):
        #: The same number for documents that are joined.
        self.group = np.arange(size)

    def apart(self, i: int, others: np.ndarray) -> np.ndarray:
        return others[self.group[others] != self.group[i]]

    def join(self, i: int, j: int) -> None:
        self.group[self.group == self.group[j]] = self.group[i]


def likely_pairs(tokens: np.ndarray, own: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each document with the later ones whose shared tokens suggest enough
    similarity, the most similar first.  Documents of two different blocks are
    compared only across them."""
    apart = own.min() != own.max() if len(own) else False
    for i in range(len(tokens) - 1):
        alike = np.add.reduce(tokens[i + 1 :] == tokens[i], axis=1, dtype=np.uint8) / MINIMA
        at = np.flatnonzero((alike >= LEAST_ESTIMATE) & ((own[i + 1 :] != own[i]) | (not apart)))
        if len(at):
            yield i, at[np.argsort(-alike[at], kind="stable")] + i + 1


def _columns(table: pa.Table) -> tuple[list, np.ndarray, np.ndarray]:
    ids = table.column("doc_id").to_pylist()
    tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), "<u4").reshape(len(ids), MINIMA)
    return ids, tokens, table.column("own").to_numpy()


def likely_links(table: pa.Table) -> list[tuple[int, int]]:
    """Links between the documents of a node that may be similar: as few as
    join them."""
    ids, tokens, own = _columns(table)
    links, found = Links(len(ids)), []
    for i, others in likely_pairs(tokens, own):
        while len(others := links.apart(i, others)):
            links.join(i, others[0])
            found.append((ids[i], ids[others[0]]))
    return found


def confirmed_links(table: pa.Table, shingle: int = SHINGLE) -> list[tuple[int, int]]:
    """Confirmed links within a family: as few as join its linked documents.

    The likely pairs of near copies grow with the square of their number, so
    only those of one document are held at a time."""
    ids, tokens, own = _columns(table)
    sets = [shingles(text, shingle) for text in table.column("text").to_pylist()]
    # shingles are numbered from 0, so that a set is looked up in an array of marks
    known, numbers = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    sets = np.split(numbers.astype(np.int32), np.cumsum([*map(len, sets)])[:-1])
    links, found, marked = Links(len(ids)), [], np.zeros(len(known), bool)
    for i, others in likely_pairs(tokens, own):
        others = links.apart(i, others)
        marked[sets[i]] = True
        while len(others):
            for at, j in enumerate(others.tolist(), 1):
                both = np.count_nonzero(marked[sets[j]])
                if 100 * both >= PERCENT * (len(sets[i]) + len(sets[j]) - both):
                    links.join(i, j)
                    found.append((ids[i], ids[j]))
                    break
            others = links.apart(i, others[at:])
        marked[sets[i]] = False
    return found


def link(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    confirmed links reach, for every row of ``docs``.  Documents are compared by
    their runs of ``shingle`` words.

    Null texts and texts without words are linked with nothing.  Rows that share
    an id count as one document.
    """
    sketched = stored(spark, sketch(docs, shingle), "shingle-sketches")
    filled = sketched.where("n_shingles > 0")
    first = stored(spark, filled.groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-sets")
    sets = filled.join(first, (filled["doc_id"] == first["first"]) & (filled["digest"] == first["digest"]), "left_semi").dropDuplicates(["doc_id"])
    sets = stored(spark, sets.select("doc_id", "n_shingles", "tokens"), "distinct-sketches")

    nodes = small_nodes(spark, sets)
    edges = compare(nodes, "node", F.ceil(F.col("n") / F.lit(BLOCK_ROWS)), nodes.count() // BLOCK_ROWS, likely_links)
    families = components(spark, edges).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))

    members = families.join(sets, "doc_id")
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("count"))
    members = stored(spark, members.join(sizes, "family"), "families")
    volume = members.agg(F.sum("n_shingles")).first()[0] or 0
    texts = select_ids(docs.select("doc_id", "text"), members.select("doc_id"), "left_semi").join(members, "doc_id")
    confirmed = compare(texts, "family", F.col("count"), 8 * volume // BLOCK_SHINGLES, partial(confirmed_links, shingle=shingle))
    joined = components(spark, confirmed).select(F.col("id").alias("first"), "component")

    merged = first.join(joined, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    return sketched.join(merged, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates; the one with the
    smallest id of each class is kept."""
    return link(spark, read_table(spark, root, "documents"), CLASS_SHINGLE).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_first(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each class.  Rows that repeat an id are
    reduced to one, too."""
    classes = stored(spark, link(spark, docs, shingle), "near-duplicate-classes")
    copies = classes.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    if not classes.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id"])
    return select_ids(docs, stored(spark, copies, "near-duplicate-copies"), "left_anti")
