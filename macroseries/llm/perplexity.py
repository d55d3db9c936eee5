"""Quality rules by n-gram perplexity.

Two models see different faults.  The spelling model counts the
``ORDER``-grams of characters within words, so it finds text that is not made of
the language's words.  The order model counts n-grams of words across word
boundaries, with rare words merged by their form, so it finds words that do not
follow one another as in running text.

Spark counts both over all documents, each distinct text once, so the models
grow with what the corpus holds and copies do not predict each other.  From the
counts it derives modified Kneser-Ney probabilities.  Each occurrence is scored
by the counts of all others, since noise would otherwise predict itself.  While
they are few enough, the results are scored from sorted key arrays on every
executor, and beyond that by a join with the n-grams of the texts.

Each document gets both perplexities of its whole text, and each language a band
around the median of each: text below it is repetitive or templated, text above
it is noise.  Before that, two plain rules reject very short and highly
repetitive documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from macroseries.llm.corpus import add_columns, select_ids, slices, stored
from macroseries.sources.tables import read_table

ORDER = 4
#: Words in an n-gram of the order model.
WORD_ORDER = 2
#: Longer words are known to the order model by their last letter.
WHOLE_LETTERS = 3
BITS = 16
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BAND_WIDTH = 7.0
MIN_DEVIATION = 0.01
SHORT_WORDS = 200
BROADCAST_BANDS = 100_000
#: N-grams whose costs one broadcast may hold (12 bytes each); beyond it they are joined.
BROADCAST_GRAMS = 4_000_000
#: Distinct words that a task holds at a time.
KNOWN_WORDS = 200_000
#: N-grams of words that a task counts at a time (8 bytes each).
GRAMS_AT_ONCE = 4_000_000
#: Repeated texts whose digests one broadcast may hold (about 60 MB); beyond it they are joined.
BROADCAST_TEXTS = 1_000_000

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
MARKS = ".,;:!?\"'()[]{}<>«»“”„‘’…-–—#*$%&|"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all words in order, and how many each word has: one for
    each character and one for its end.

    A word starts after spaces.  An n-gram is a number of ``BITS`` bits a
    character; characters beyond U+FFFF share the numbers of others."""
    pad = b" " * (ORDER - 1)
    points = np.frombuffer((pad + pad.join(words) + b" ").decode("utf-8").encode("utf-32-le"), np.uint32)
    space, codes = points == 32, ((points ^ points >> BITS) & 0xFFFF).astype(np.uint64)
    grams = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for shift in range(ORDER):
        grams = grams << np.uint64(BITS) | codes[shift : len(grams) + shift]
    ends = space[ORDER - 1 :]
    kept = ~ends | ~space[ORDER - 2 : -1]
    return grams[kept].view(np.int64), np.diff(np.flatnonzero(ends[kept]), prepend=-1)


class WordForms(dict):
    """The number by which the order model knows each word met so far.

    Short words, among them the ones that carry a sentence, keep their letters.
    Longer ones share the number of all words with their ending.  A capital and
    a mark at either edge are part of the form; all digits are alike."""

    def __init__(self):
        super().__init__()
        #: The number of each form by its parts: far fewer than words, so most words need no text built.
        self.forms: dict[tuple[str, str, bool, str], int] = {}

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8")
        core = text.strip(MARKS)
        at = 0 if len(core) == len(text) else text.find(core) if core else len(text)
        # a core never starts with a dash, which is a mark
        parts = (text[:at][:1], core if len(core) <= WHOLE_LETTERS else "-" + core[-1], core[:1].isupper(), text[at + len(core) :][:1])
        number = self.forms.get(parts)
        if number is None:
            number = self.forms[parts] = self.number(*parts)
        self[word] = number
        return number

    @staticmethod
    def number(before: str, letters: str, capital: bool, after: str) -> int:
        letters = "".join("0" if letter.isdigit() else letter for letter in letters.lower())
        form = f"{before} {letters} {capital:d} {after}"
        return 1 + crc32(form.encode("utf-8", "replace")) % ((1 << BITS) - 1)

    def grams(self, words: list[bytes]) -> np.ndarray:
        """The n-gram that ends with each word; before the first word stand zeros."""
        for known in (self, self.forms):
            if len(known) > KNOWN_WORDS:
                known.clear()
        numbers = np.zeros(len(words) + WORD_ORDER - 1, np.int64)
        numbers[WORD_ORDER - 1 :] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        grams = np.zeros(len(words), np.int64)
        for shift in range(WORD_ORDER):
            grams = grams << BITS | numbers[shift : len(words) + shift]
        return grams


def distinct_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text a smaller id has too.  Only ids and
    digests are shuffled while such copies are few."""
    texts = docs.select("doc_id", F.md5("text").alias("digest")).where("digest is not null and doc_id is not null")
    # the digests of unrepeated texts end here, so a large group meets only as partial results
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    first = stored(spark, first, "repeated-texts")
    first = F.broadcast(first) if first.count() <= BROADCAST_TEXTS else first
    return select_ids(docs, stored(spark, texts.join(first, "digest").where("doc_id > first").select("doc_id").distinct(), "copies"), "left_anti")


def count_word_grams(docs: DataFrame) -> DataFrame:
    """How often each n-gram of words occurs in all texts: ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms, waiting, size = WordForms(), [], 0

        def total() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate([*waiting, np.zeros(0, np.int64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], names=["gram", "n"])

        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                waiting.append(forms.grams(split_words(text)))
                size += len(waiting[-1])
                if size > GRAMS_AT_ONCE:
                    yield total()
                    waiting, size = [], 0
        yield total()

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each n-gram of characters occurs in all texts: ``gram``, ``n``."""

    def total(words: Counter) -> pa.RecordBatch:
        grams, sizes = word_grams([*words])
        keys, at = np.unique(grams, return_inverse=True)
        n = np.bincount(at, np.repeat(np.fromiter(words.values(), np.int64, len(words)), sizes), len(keys))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], names=["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                words.update(split_words(text))
            if len(words) > KNOWN_WORDS:
                yield total(words)
                words.clear()
        yield total(words)

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """Modified Kneser-Ney discounts of counts 1, 2 and 3 or more, from how
    many n-grams have each count."""
    if not ones or not twos:
        return [0.5, 0.5, 0.5]
    n, y = [ones, twos, threes, fours], ones / (ones + 2 * twos)
    found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else 0.5 for k in (1, 2, 3)]
    return [min(max(d, 0.01), k - 0.01) for k, d in enumerate(found, 1)]


def gram_costs(spark: SparkSession, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram`` and ``cost``, the negative log probability of its last
    character or word after the others, by the counts without this one occurrence.

    Shorter n-grams count the different characters found before them.  Where
    the occurrence is the only one of its n-gram, it is left out of them too."""
    ending = lambda size: F.col("gram").bitwiseAND(F.lit((1 << BITS * size) - 1))
    levels = [stored(spark, counts, "gram-counts")]
    for size in range(order - 1, 0, -1):
        levels.append(stored(spark, levels[-1].groupBy(ending(size).alias("gram")).agg(F.count("*").alias("n")), "gram-counts"))

    shorter = None
    for size, level in enumerate(reversed(levels), 1):
        types, total, *few = level.agg(F.count("*"), F.sum("n"), *[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
        one, two, more = discounts(*few)
        discount: Callable[[Column], Column] = lambda n: F.when(n <= 0, 0.0).when(n == 1, one).when(n == 2, two).otherwise(more)
        n, fewer = F.col("n"), F.col("n") - 1
        if size == 1:
            held, even = one * few[0] + two * few[1] + more * (types - few[0] - few[1]), 1 / max(types, 1)
            rows = level.withColumns({"total": F.lit(total), "held": F.lit(held), "full": F.lit(even), "without": F.lit(even)})
        else:
            context = Window.partitionBy(F.shiftrightunsigned("gram", BITS))
            rows = level.withColumns({"total": F.sum("n").over(context), "held": F.sum(discount(n)).over(context), "ending": ending(size - 1)})
            rows = rows.join(shorter.withColumnRenamed("gram", "ending"), "ending")
        others = F.col("total") - 1
        rest = F.when(fewer == 0, F.col("without")).otherwise(F.col("full"))
        held = F.col("held") - discount(n) + discount(fewer)
        shorter = rows.select(
            "gram",
            ((n - discount(n) + F.col("held") * F.col("full")) / F.col("total")).alias("full"),
            F.when(others == 0, rest).otherwise((fewer - discount(fewer) + held * rest) / F.greatest(others, F.lit(1))).alias("without"),
        )
    return stored(spark, shorter.select("gram", (-F.log("without")).alias("cost")), "gram-costs")


def repeated_words(words: list) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    twice = np.zeros(len(words) + 2, bool)
    at = np.fromiter((seen[window] > 1 for window in windows), bool, len(windows))
    for shift in range(3):
        twice[shift : shift + len(at)] |= at
    return int(twice.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long"}


class WordCosts(dict):
    """The mean n-gram costs of the words met so far, from sorted arrays."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self.grams, self.costs = grams, costs

    def mean(self, texts: list[str | None]) -> list[float]:
        """The mean cost of each text's words, 0 for texts without words."""
        split = [split_words(text) for text in texts]
        if len(self) > KNOWN_WORDS:
            self.clear()
        if new := [*set(chain.from_iterable(split)).difference(self)]:
            grams, sizes = word_grams(new)
            sums = np.add.reduceat(self.costs[np.searchsorted(self.grams, grams)], np.cumsum(sizes) - sizes, dtype=np.float64)
            self.update(zip(new, (sums / sizes).tolist()))
        return [sum(map(self.__getitem__, words)) / max(len(words), 1) for words in split]


def spelling_shares(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of characters in a text and their weight: each word counts alike."""
    grams, sizes = word_grams(words)
    return grams, np.repeat(1 / sizes, sizes)


def order_shares(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of words in a text, which all weigh the same."""
    return WordForms().grams(words), np.ones(len(words))


def joined_costs(texts: DataFrame, costs: DataFrame, shares: Callable = spelling_shares) -> DataFrame:
    """The mean cost of the n-grams of each text, by its ``key``: a join for
    models that are too large for one executor.  Repeated texts change no mean."""

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                if words := split_words(text):
                    grams, weights = shares(words)
                    keys, at = np.unique(grams, return_inverse=True)
                    share = np.bincount(at, weights, len(keys))
                    yield pa.RecordBatch.from_arrays([pa.array([key] * len(keys), pa.string()), pa.array(keys), pa.array(share, pa.float64())], names=["key", "gram", "share"])

    grams = texts.mapInArrow(grams_of, "key string, gram long, share double")
    return grams.join(costs, "gram").groupBy("key").agg((F.sum(F.col("share") * F.col("cost")) / F.sum("share")).alias("cost"))


PERPLEXITIES = {"log_perplexity": spelling_shares, "order_log_perplexity": order_shares}


def score(spark: SparkSession, docs: DataFrame, keep: list[str], prefix: str = "") -> DataFrame:
    """The ``keep`` columns, the counts of ``measure`` and two perplexities.

    ``log_perplexity`` is the negative log probability per character, averaged
    over the words so that one long odd string weighs no more than others;
    ``order_log_perplexity`` is that of each word's form after the word before.
    Both are 0 for texts without words."""
    texts = distinct_texts(spark, docs)
    models = {"log_perplexity": gram_costs(spark, count_grams(texts)), "order_log_perplexity": gram_costs(spark, count_word_grams(texts), WORD_ORDER)}
    joined = [name for name, costs in models.items() if costs.count() > BROADCAST_GRAMS]
    arrays = {}
    for name in models.keys() - joined:
        grams, costs = (column.to_numpy() for column in models[name].select("gram", F.col("cost").cast("float")).toArrow().columns)
        order = np.argsort(grams)
        arrays[name] = spark.sparkContext.broadcast((grams[order], costs[order]))
    names = {prefix + name: kind for name, kind in MEASURES.items()} | {prefix + name: "double" for name in arrays}
    known: dict = {}

    def compute(texts: list) -> dict:
        columns = dict(zip([prefix + name for name in MEASURES], zip(*map(measure, texts))))
        if "log_perplexity" in arrays:
            if "spelling" not in known:
                known["spelling"] = WordCosts(*arrays["log_perplexity"].value)
            columns[f"{prefix}log_perplexity"] = known["spelling"].mean(texts)
        if "order_log_perplexity" in arrays:
            keys, costs = arrays["order_log_perplexity"].value
            forms = known.setdefault("forms", WordForms())
            grams = (forms.grams(split_words(text)) for text in texts)
            columns[f"{prefix}order_log_perplexity"] = [float(costs[np.searchsorted(keys, found)].mean(dtype=np.float64)) if len(found) else 0.0 for found in grams]
        return columns

    if not joined:
        return add_columns(docs, compute, names, keep)
    key = f"{prefix}text_key"
    scored = add_columns(docs.withColumn(key, F.md5("text")), compute, names, [*keep, key])
    for name in joined:
        means = joined_costs(docs.select(F.md5("text").alias("key"), "text"), models[name], PERPLEXITIES[name])
        scored = scored.join(means.select(F.col("key").alias(key), F.col("cost").alias(prefix + name)), key, "left")
    return scored.drop(key).fillna(0.0, [prefix + name for name in joined])


def bands(passed: DataFrame, language: Column, cost: Column, sizes: list[Column]) -> DataFrame:
    """The median and the median absolute deviation of each language's costs.

    Rows alike in language, cost and ``sizes`` are copies of one text and count
    once, so a text that fills most of a language doesn't narrow its band to itself."""
    texts = passed.select(language.alias("_band_lang"), F.round(cost, 6).alias("cost"), *[size.alias(f"size{i}") for i, size in enumerate(sizes)]).distinct()
    steps = texts.groupBy("_band_lang", F.round("cost", 3).alias("cost")).agg(F.count("*").alias("n"))
    middle = steps.groupBy("_band_lang").agg(F.expr("percentile(cost, 0.5, n)").alias("_middle"))
    return (
        steps.join(middle, "_band_lang")
        .groupBy("_band_lang", "_middle")
        .agg(F.greatest(F.expr("percentile(abs(cost - _middle), 0.5, n)"), F.lit(MIN_DEVIATION)).alias("_spread"))
    )


def judge(scored: DataFrame, prefix: str = "") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to scored documents.

    A language's band is the median of a log perplexity plus and minus
    ``BAND_WIDTH`` median absolute deviations of the documents that pass the
    plain rules; it widens for short texts, whose mean varies more.  A document
    is kept if it lies within the bands of both perplexities.  Rows without a
    language share bands of their own.
    """
    name = lambda column: F.col(f"`{prefix}{column}`")
    language = F.coalesce(F.col("lang"), F.lit(""))
    failed = (name("n_words") < MIN_WORDS) | (100 * name("n_repeat_words") > MAX_REPEATED_PERCENT * name("n_words"))
    scored = scored.withColumn(f"{prefix}base_failed", failed)
    passed, judged = scored.where(~failed), scored.withColumns({"_band_lang": language, f"{prefix}kept": ~failed})
    short = F.sqrt(1 + SHORT_WORDS / F.greatest(name("n_words"), F.lit(1)))
    for perplexity in PERPLEXITIES:
        # one row for each language: texts stay where they are instead of meeting by language
        found = stored(scored.sparkSession, bands(passed, language, name(perplexity), [name("n_words"), name("word_chars")]), "language-bands")
        found = F.broadcast(found) if found.count() <= BROADCAST_BANDS else found
        inside = F.abs(name(perplexity) - F.col("_middle")) <= BAND_WIDTH * F.col("_spread") * short
        judged = judged.join(found, "_band_lang", "left").withColumn(f"{prefix}kept", name("kept") & F.coalesce(inside, F.lit(True))).drop("_middle", "_spread")
    return judged.drop("_band_lang")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's counts, its log perplexity and whether it is kept.

    Null and empty texts have no words and fail; repeated rows are judged
    alike, each for itself; an empty table gives no rows.
    """
    docs = read_table(spark, root, "documents")
    scored = stored(spark, score(spark, docs, ["doc_id", "lang"]), "perplexity")
    return judge(scored).drop("lang")


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    scored = stored(spark, score(spark, docs, docs.columns, "_quality_"), "perplexity")
    return judge(scored, "_quality_").where("_quality_kept").select(*[F.col(f"`{name}`") for name in docs.columns])
