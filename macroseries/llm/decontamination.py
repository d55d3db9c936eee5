"""Benchmark passages in documents, found by winnowing.

Every text is reduced to fingerprints: of all hashes of ``GRAM`` consecutive
words, the smallest in each window of ``GRAMS_IN_WINDOW``.  Two texts that
share ``WINDOW`` words share a fingerprint, so a join on fingerprints misses no
such passage.  Each match is then extended: all windows of the item's words are
looked up in the document.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from macroseries.llm.arrays import let, small_letters
from macroseries.llm.corpus import select_ids, stored
from macroseries.sources.tables import read_table

WINDOW = 10
GRAM = 5
GRAMS_IN_WINDOW = WINDOW - GRAM + 1

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Documents whose matched items one broadcast may hold; beyond it they are shuffled.
BROADCAST_ROWS = 20_000


def word_hashes(text: Column) -> Column:
    """A hash of each word of a text."""
    return F.transform(F.array_remove(F.split(text, BETWEEN_WORDS), ""), lambda word: F.xxhash64(word))


def grams(words: Column, size: int) -> Column:
    """The hashes of all runs of ``size`` words, in order."""
    every = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, size)]))
    return F.slice(every, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))


def winnow(runs: Column) -> Column:
    """The smallest hash of each window of runs, once while it stays the same."""
    least = F.transform(runs, lambda run, i: F.least(run, *[F.get(runs, i + k) for k in range(1, GRAMS_IN_WINDOW)]))
    return let(least, lambda least: F.filter(least, lambda run, i: (i == 0) | (run != F.get(least, i - 1))))


def fingerprints(words: Column, short: list[int]) -> Column:
    """The chosen hashes of a text.  For every size in ``short``, all runs of
    that many words are added, so that such short items are found whole."""
    return F.concat(let(grams(words, GRAM), winnow), *[grams(words, size) for size in short])


def windows(words: Column, size: Column) -> Column:
    """The hashes of all windows of ``size`` words; none in shorter texts."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, size)))


def prepare_items(items: DataFrame) -> DataFrame:
    """``item_id``, ``size`` of its windows, ``prints`` and ``windows`` of each
    item that has words.  A short item is one window and its own fingerprint."""
    texts = items.select("item_id", F.explode(F.array(word_hashes(small_letters(F.col("text"))))).alias("words")).where(F.size("words") > 0)
    prints = F.coalesce(*[F.when(F.size("words") == size, grams(F.col("words"), size)) for size in range(1, WINDOW)], fingerprints(F.col("words"), []))
    size = F.least(F.lit(WINDOW), F.size("words"))
    return texts.select("item_id", size.alias("size"), prints.alias("prints"), windows(F.col("words"), size).alias("windows"))


def hit_starts(words: Column, items: Column) -> Column:
    """``item_id``, ``size`` and ``starts`` of the items with a window in a text."""

    def find(item: Column) -> Column:
        at = F.transform(windows(words, item["size"]), lambda window, i: F.when(F.array_contains(item["windows"], window), i))
        return F.struct(item["item_id"].alias("item_id"), item["size"].alias("size"), F.filter(at, lambda i: i.isNotNull()).alias("starts"))

    return F.filter(F.transform(items, find), lambda hit: F.size(hit["starts"]) > 0)


def covered(hits: Column) -> Column:
    """How many words lie in at least one hit window."""
    spans = F.array_sort(F.flatten(F.transform(hits, lambda hit: F.transform(hit["starts"], lambda at: F.struct(at.alias("at"), (at + hit["size"]).alias("end"))))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["n"] + F.greatest(span["end"] - F.greatest(done["end"], span["at"]), F.lit(0))).alias("n"),
    )
    return F.aggregate(spans, start, step, lambda done: done["n"])


def find_items(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and the array ``item_ids`` of each
    row of ``docs``.

    Null texts and items without words match nothing.  Rows that share an id
    share what is found in any of them.
    """
    items = stored(spark, prepare_items(items), "benchmark-items")
    short = sorted(row["size"] for row in items.where(F.col("size") < WINDOW).select("size").distinct().collect())
    prints = items.select("item_id", F.explode("prints").alias("hash")).distinct()
    chosen = let(word_hashes(small_letters(F.coalesce(F.col("text"), F.lit("")))), lambda words: F.concat(F.array(F.size(words).cast("long")), fingerprints(words, short)))
    rows = docs.select("doc_id", F.posexplode(chosen).alias("place", "value"))
    rows = (
        rows.withColumn("hash", F.when(F.col("place") > 0, F.col("value")))
        .join(prints, "hash", "left")
        .where((F.col("place") == 0) | F.col("item_id").isNotNull())
        .select("doc_id", F.when(F.col("place") == 0, F.col("value")).alias("n_words"), "item_id")
    )
    rows = stored(spark, rows, "fingerprint-matches")
    pairs = rows.where(F.col("n_words").isNull()).select("doc_id", "item_id").distinct()
    matched = pairs.join(items.drop("prints"), "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "size", "windows")).alias("items"))
    matched = stored(spark, matched, "matched-documents")
    if matched.count() <= BROADCAST_ROWS:
        matched = F.broadcast(matched)
    hits = let(word_hashes(small_letters(F.col("text"))), lambda words: hit_starts(words, F.col("items")))
    found = (
        docs.select("doc_id", "text").join(matched, "doc_id")
        .select("doc_id", F.explode(F.array(hits)).alias("hits"))
        .select("doc_id", covered(F.col("hits")).cast("long").alias("n_hit"), F.col("hits.item_id").alias("item_ids"))
        .groupBy("doc_id")
        .agg(F.max("n_hit").alias("n_hit"), F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"))
    )
    return rows.where(F.col("n_words").isNotNull()).select("doc_id", "n_words").join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids")
    )


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark words and items in every document."""
    found = find_items(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "item_ids",
    )


def keep_clean(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a window of any item."""
    hit = find_items(spark, docs, items).where("n_hit > 0").select("doc_id").distinct()
    return select_ids(docs, stored(spark, hit, "contaminated"), "left_anti")
