"""A quality classifier that can be read as tables.

A generalised additive model: every text measure is cut into bins and has a
lookup table of score contributions; the strongest pairs of measures have
small two-way tables.  Boosting visits the tables in turn and adds a shallow
tree to each.  Scoring a document adds up one entry of every table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from macroseries.llm.corpus import add_columns, held_out, stored
from macroseries.llm.perplexity import measure
from macroseries.sources.tables import read_table

MAX_TRAINING_ROWS = 50_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.15
SMOOTHING = 5.0
FOLDS = 3

FEATURES = (
    "log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals",
    "digits", "marks", "distinct_words", "line_words", "sentence_ends", "longest_word",
)


def features(text: str | None) -> tuple[float, ...]:
    """The measures of a whole text, in the order of ``FEATURES``; all are 0
    for null and empty texts."""
    text = text or ""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = measure(text)
    if not n_words:
        return (0.0,) * len(FEATURES)
    words, chars = text.split(), max(word_chars, 1)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    lines = text.count("\n") + 1
    return (
        float(np.log1p(n_words)),
        word_chars / n_words,
        n_symbols / n_words,
        n_dup_lines / lines,
        n_repeat_words / n_words,
        float(((codes > 64) & (codes < 91)).sum()) / chars,
        float(((codes > 47) & (codes < 58)).sum()) / chars,
        float(((codes > 32) & (codes < 48)).sum()) / chars,
        len(set(words)) / n_words,
        n_words / lines,
        text.count(".") / n_words,
        float(max(map(len, words), default=0)),
    )


def measure_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and one column for each of ``FEATURES``."""
    return add_columns(docs, lambda texts: dict(zip(FEATURES, zip(*map(features, texts)))), dict.fromkeys(FEATURES, "double"), keep)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A step for each bin of one measure: a tree of up to four leaves that
    splits the ordered bins where the squared gradient gains most."""

    def split(low: int, high: int, depth: int) -> None:
        g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
        if depth and high - low > 1:
            gain = g**2 / (w + SMOOTHING) + (g[-1] - g) ** 2 / (w[-1] - w + SMOOTHING)
            at = int(gain[:-1].argmax())
            if gain[at] > g[-1] ** 2 / (w[-1] + SMOOTHING) + 1e-9:
                split(low, low + at + 1, depth - 1)
                split(low + at + 1, high, depth - 1)
                return
        step[low:high] = g[-1] / (w[-1] + SMOOTHING)

    step = np.zeros(len(gradient))
    split(0, len(gradient), 2)
    return step


def crossed_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A step for each cell of a pair: one split of each measure, four leaves."""

    def quarters(table: np.ndarray) -> np.ndarray:
        """Sums of the four leaves for every pair of splits."""
        sums = table.cumsum(0).cumsum(1)
        corner, rows, columns = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1]
        return np.stack([corner, rows - corner, columns - corner, sums[-1, -1] - rows - columns + corner])

    g, w = quarters(gradient), quarters(weight)
    gain = (g**2 / (w + SMOOTHING)).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaf = 2 * (np.arange(len(gradient)) > i)[:, None] + (np.arange(gradient.shape[1]) > j)
    return (g[:, i, j] / (w[:, i, j] + SMOOTHING))[leaf]


class AdditiveModel:
    """Lookup tables for each measure and for pairs of measures."""

    def __init__(self, values: np.ndarray, labels: np.ndarray):
        """Fits the tables to rows of measures and their 0/1 labels."""
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) if len(column) else np.array([]) for column in values.T]
        self.tables = [np.zeros(len(edges) + 1) for edges in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        if not len(labels):
            return
        bins = self._bins(values)
        score = np.full(len(labels), self.base)
        for _ in range(ROUNDS):
            for k, table in enumerate(self.tables):
                step = RATE * shallow_tree(*self._sums(bins[k], len(table), score, labels))
                table += step
                score += step[bins[k]]
        coarse = self._coarse(bins)
        sums = lambda a, b: [t.reshape(PAIR_BINS, PAIR_BINS) for t in self._sums(coarse[a] * PAIR_BINS + coarse[b], PAIR_BINS**2, score, labels)]
        strength = {}
        for pair in combinations(range(len(self.tables)), 2):
            gradient, weight = sums(*pair)
            strength[pair] = float((crossed_tree(gradient, weight) * gradient).sum())
        self.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in sorted(strength, key=strength.get)[-PAIRS:]}
        for _ in range(ROUNDS // 5):
            for (a, b), table in self.pairs.items():
                step = RATE * crossed_tree(*sums(a, b))
                table += step
                score += step[coarse[a], coarse[b]]

    @staticmethod
    def _sums(bins: np.ndarray, size: int, score: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and curvature of the log loss in each bin."""
        chance = 1 / (1 + np.exp(-score))
        return np.bincount(bins, labels - chance, size), np.bincount(bins, chance * (1 - chance), size)

    def _bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, values.T)]

    def _coarse(self, bins: list[np.ndarray]) -> list[np.ndarray]:
        return [column * PAIR_BINS // len(table) for column, table in zip(bins, self.tables)]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of measures."""
        bins = self._bins(values)
        coarse = self._coarse(bins)
        score = self.base + sum(table[column] for table, column in zip(self.tables, bins))
        score = score + sum(table[coarse[a], coarse[b]] for (a, b), table in self.pairs.items())
        return 1 / (1 + np.exp(-score))


def fit(measured: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fits the model to labelled rows.  At most ``MAX_TRAINING_ROWS`` of them,
    drawn by the hash of their ids, reach the driver."""
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    sample = rows.select(*FEATURES, "quality").toPandas()
    return AdditiveModel(sample[list(FEATURES)].to_numpy(float), sample["quality"].to_numpy(float))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the
    labelled ones.

    Null and empty texts are scored by their measures, which are all 0.
    Without any labels every score is 0.5.  Repeated rows give repeated rows.
    """
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out(FOLDS, 1))
    measured = stored(spark, measure_documents(docs, ["doc_id", "held_out"]), "text-measures")
    model = fit(measured.where(~F.col("held_out")), read_table(spark, root, "labels"))

    @F.pandas_udf("double")
    def chance(*columns):
        import pandas as pd

        return pd.Series(model.probability(np.column_stack(columns)))

    scored = measured.withColumn("score", chance(*FEATURES))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *FEATURES)
