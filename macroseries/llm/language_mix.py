"""Language identification as inference of a language mixture.

Every language has a distribution over hashed character trigrams, learned
from labelled documents.  A document is taken as a mixture of languages: each
of its trigrams comes from one of them.  Expectation-maximisation estimates
the proportions, and a language stays in the document's set only if it
raises the likelihood by more than a penalty that grows with text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from macroseries.llm.corpus import add_columns, held_out, slices
from macroseries.sources.tables import read_table

SLOTS = 1 << 15
SMOOTHING = 0.5
STEPS = 12
FOLDS = 5
UNKNOWN = "und"

LETTER = re.compile(r"[^\W\d_]")


def trigram_slots(text: str) -> np.ndarray:
    """The hashed trigrams of a text in lower case, one per character; digits
    and white space count as word ends."""
    codes = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < 65, np.uint32(32), codes)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """Trigram counts by ``lang`` over whole texts: ``lang``, ``slot``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = totals.setdefault(lang, np.zeros(SLOTS, np.int64))
                total += np.bincount(trigram_slots(text), minlength=SLOTS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])], names=["lang", "slot", "n"])

    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    return rows.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))


class Mixture:
    """The languages and the probability of each trigram slot in each."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + SMOOTHING
        self.likelihood = (smoothed / smoothed.sum(axis=0)).astype(np.float64)

    def infer(self, text: str | None) -> list[tuple[str, float]]:
        """The text's languages and proportions, the largest first; none for
        texts without a letter."""
        if text is None or not self.languages or not LETTER.search(text):
            return []
        seen = np.bincount(trigram_slots(text), minlength=SLOTS)
        at = np.flatnonzero(seen)
        weight, given = seen[at].astype(float), self.likelihood[at]
        chosen = np.arange(len(self.languages))
        share, fit = self._maximise(weight, given)
        penalty = np.log(weight.sum()) * 2
        while len(chosen) > 1:
            rest = np.delete(np.arange(len(chosen)), share.argmin())
            fewer, less = self._maximise(weight, given[:, chosen[rest]], share[rest])
            if fit - less > penalty:
                break
            chosen, share, fit = chosen[rest], fewer, less
        order = np.argsort(-share, kind="stable")
        return [(self.languages[chosen[i]], float(share[i])) for i in order]

    @staticmethod
    def _maximise(weight: np.ndarray, given: np.ndarray, share: np.ndarray | None = None) -> tuple[np.ndarray, float]:
        """Proportions by expectation-maximisation, and their log likelihood."""
        share = np.full(given.shape[1], 1.0) if share is None else share + 1e-6
        share = share / share.sum()
        for _ in range(STEPS if len(share) > 1 else 0):
            mixed = given @ share
            new = share * ((weight / mixed) @ given) / weight.sum()
            moved = np.abs(new - share).max()
            share = new
            if moved < 1e-3:
                break
        return share, float(weight @ np.log(given @ share))


def fit_mixture(labelled: DataFrame) -> Mixture:
    """Learns from all rows of ``labelled`` that have a text and a language.
    What reaches the driver is bounded by the number of languages."""
    counts = count_trigrams(labelled).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((SLOTS, len(languages)))
    table[counts["slot"], np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    return Mixture(languages, table)


def identify(docs: DataFrame, model: Mixture, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, its proportion ``score`` and
    ``lang_mix``, all languages found with their percentages."""

    def compute(texts: list) -> dict:
        found = [model.infer(text) for text in texts]
        return {
            "lang_pred": [mix[0][0] if mix else UNKNOWN for mix in found],
            "score": [min(mix[0][1], 1.0) if mix else 0.0 for mix in found],
            "lang_mix": [" ".join(f"{lang}:{100 * share:.0f}" for lang, share in mix) for mix in found],
        }

    return add_columns(docs, compute, {"lang_pred": "string", "score": "double", "lang_mix": "string"}, keep)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    Texts that are null or have no letter get ``und`` with score 0; so do all
    texts if no document has a language.  Repeated rows give repeated rows.
    """
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out(FOLDS, 0))
    model = fit_mixture(docs.where(~F.col("held_out")))
    return identify(docs, model, ["doc_id", "held_out"])
