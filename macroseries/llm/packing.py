"""Token sequences of several lengths with almost no padding.

Documents are tokenized and routed to tiers by length.  Whole windows of the
longest tier are cut from long documents; what remains opens a window of the
tier it fits.  Gaps in long windows are filled from shorter tiers, the last
one by cutting a document.  Finished sequences are dealt into training steps
of equal token counts and similar attention cost.

Every task packs what it reads, a few million tokens at a time, so nothing is
shuffled and at most one sequence of each task is padded.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from macroseries.llm.corpus import slices
from macroseries.sources.tables import read_table

TIERS = (2048, 1024, 512, 256)
END = 1
TOKENS_AT_ONCE = 1 << 20
STEP_TOKENS = 32 * 2048
KNOWN_WORDS = 200_000
#: A character that is one token by itself, and a word that no text can hold.
MARK = "~"
END_OF_TEXT = " "
LETTERS = "a-z\u00df-\u00f6\u00f8-\u00ff"
LAST_MARKS = re.compile(rf"(?<=[{LETTERS}])([!-/:-@\[-`{{-~]+) ")
#: Other marks before a space, or a full stop or comma that may belong to a run of them.
OTHER_MARKS = re.compile(rf"[^{LETTERS}0-9 .,] |[^{LETTERS}0-9 ][.,] ")
ONLY_LETTERS = re.compile(rf"[{LETTERS}]+")

VOCABULARY = "word_bpe_49k.json"

PIECES = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(),
    "offset": pa.int64(), "context": pa.int32(), "step_id": pa.int64(), "token_ids": pa.binary(),
}
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, context int, step_id long, token_ids binary"


def plain(text: str) -> str:
    """A text with the same ids in which equal words are written alike: in small
    letters, and with the marks after a word set apart."""
    if not any(letter in text for letter in "\u0130\u03a3"):  # their small letters depend on more than the letter
        text = text.lower()
    text = text.replace("\n", " ")
    if OTHER_MARKS.search(text):
        return LAST_MARKS.sub(r" \1 ", text)
    return text.replace(". ", " . ").replace(", ", " , ")


class WordTokenizer:
    """Token ids of texts by a vocabulary that ignores case and never merges
    across spaces or between letters and marks; any other raises an error.

    The ids of known words lie in one array.  New words are encoded many at a
    time, with ``MARK`` between them to tell where the ids of each end.  When
    there are more than ``KNOWN_WORDS``, those met only once are forgotten, or
    all if too many are left."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        # Words of small letters need neither the normaliser nor the split by kinds of characters.
        steps = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        letters = json.loads(vocabulary) | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}
        self.of_letters = Tokenizer.from_str(json.dumps(letters))
        ids = lambda tokenizer, text: tokenizer.encode(text, add_special_tokens=False).ids
        if not ids(self.tokenizer, "Tokens, \u00c9t\u00e9.") == ids(self.tokenizer, "tokens , \u00e9t\u00e9 .") == ids(self.of_letters, "tokens , \u00e9t\u00e9 ."):
            raise ValueError("packing needs a vocabulary that ignores case and keeps words, marks and spaces apart")
        (self.mark,) = ids(self.tokenizer, MARK)
        self.clear()

    def clear(self) -> None:
        self._keep({END_OF_TEXT: 0})
        self.starts, self.ids, self.used = np.array([0, 1]), np.array([END], "<u4"), np.array([2])

    def _keep(self, place: dict[str, int]) -> None:
        """Words and their places; looking up a new word gives it the next one."""
        self.place = defaultdict(None, place)
        self.place.default_factory = self.place.__len__

    def forget(self) -> None:
        kept = self.used > 1
        if 2 * np.count_nonzero(kept) > KNOWN_WORDS:
            return self.clear()
        lengths = np.diff(self.starts)
        self.ids = self.ids[np.repeat(kept, lengths)]
        self.starts = np.append(0, np.cumsum(lengths[kept]))
        self._keep(dict(zip(compress(self.place, kept.tolist()), range(len(self.starts)))))
        self.used = np.ones(len(self.place), np.int64)
        self.used[0] = 2

    def _encoded(self, tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words without ``MARK``, and how many each has."""
        texts = [f" {MARK} ".join([*words[at : at + 512], ""]) for at in range(0, len(words), 512)]
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(text.ids for text in found), "<u4")
        marks = np.flatnonzero(ids == self.mark)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def learn(self, words: list[str]) -> None:
        """Adds the ids of words that have got their places already."""
        kinds = np.array([0 if ONLY_LETTERS.fullmatch(word) else 2 if MARK in word else 1 for word in words], np.int8)
        lengths, parts = np.zeros(len(words), np.int64), []
        for kind, tokenizer in enumerate((self.of_letters, self.tokenizer)):
            ids, lengths[kinds == kind] = self._encoded(tokenizer, [*compress(words, (kinds == kind).tolist())])
            parts.append(ids)
        marked = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in compress(words, (kinds == 2).tolist())]
        lengths[kinds == 2] = [*map(len, marked)]
        parts.append(np.fromiter(chain.from_iterable(marked), "<u4"))
        by_kind = np.argsort(kinds, kind="stable")
        places = np.repeat(by_kind, lengths[by_kind])
        self.ids = np.concatenate([self.ids, np.concatenate(parts)[np.argsort(places, kind="stable")]])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, then the end id; null counts as empty."""
        if len(self.place) > KNOWN_WORDS:
            self.forget()
        split = [[*filter(None, plain(text or "").split(" ")), END_OF_TEXT] for text in texts]
        known = len(self.place)
        place = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64)
        self.learn([*islice(self.place, known, None)])
        uses = np.bincount(place, minlength=len(self.place))
        uses[:known] += self.used
        self.used = uses
        lengths = self.starts[place + 1] - self.starts[place]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(self.starts[place] - ends + lengths, lengths)]
        return np.split(ids, ends[np.cumsum([*map(len, split)]) - 1][:-1])


@lru_cache(maxsize=1)
def tokenizer_of(vocabulary: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with one thread,
    as Spark expects of a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(vocabulary)


class Packer:
    """Packs pieces (``doc_id``, ids of the whole document, start, end)."""

    def __init__(self, task: int):
        self.tiers = {size: deque() for size in TIERS}
        self.waiting, self.next_id, self.next_step = 0, task << 32, task << 32

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % TIERS[0]
        for start in range(0, whole, TIERS[0]):
            self.tiers[TIERS[0]].append((doc_id, ids, start, start + TIERS[0]))
        self._route(doc_id, ids, whole, len(ids))
        self.waiting += len(ids)

    def _route(self, doc_id: int | None, ids: np.ndarray, start: int, end: int) -> None:
        if start < end:
            self.tiers[min(size for size in TIERS if size >= end - start)].append((doc_id, ids, start, end))

    def _fill(self, size: int, pieces: list) -> int:
        """Fills a window from the tiers up to its size; returns what is left."""
        gap = size - sum(end - start for _, _, start, end in pieces)
        while gap:
            tiers = [self.tiers[tier] for tier in TIERS if tier <= size and self.tiers[tier]]
            if not tiers:
                break
            tier = next((tier for tier in tiers if tier[0][3] - tier[0][2] <= gap), tiers[-1])
            doc_id, ids, start, end = tier.popleft()
            cut = min(end, start + gap)
            pieces.append((doc_id, ids, start, cut))
            self._route(doc_id, ids, cut, end)
            gap -= cut - start
        return gap

    def pack(self, last: bool) -> list[tuple[int, list]]:
        """Finished windows as (context size, pieces).  Unless it is the last
        call, an unfinished window's pieces wait for more documents; in the last
        call it is padded to the longest size unless it fills a power of two."""
        done = []
        for size in TIERS:
            while self.tiers[size]:
                pieces, context = [self.tiers[size].popleft()], size
                if gap := self._fill(size, pieces):
                    if not last:
                        for piece in pieces:
                            self._route(*piece)
                        break
                    filled = size - gap
                    context = TIERS[0] if filled & (filled - 1) else filled
                done.append((context, pieces))
        self.waiting = sum(end - start for tier in self.tiers.values() for _, _, start, end in tier)
        return done

    def steps(self, windows: list[tuple[int, list]]) -> np.ndarray:
        """The step of each window: the costliest first, dealt back and forth."""
        groups = max(1, round(sum(size for size, _ in windows) / STEP_TOKENS))
        cost = np.array([(size, sum((end - start) ** 2 for _, _, start, end in pieces)) for size, pieces in windows])
        turn = np.arange(len(windows)) % (2 * groups)
        steps = np.empty(len(windows), np.int64)
        steps[np.lexsort(-cost.T[::-1])] = self.next_step + np.minimum(turn, 2 * groups - 1 - turn)
        self.next_step += groups
        return steps

    def rows(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        windows = self.pack(last)
        if not windows:
            return
        found = []
        for step, (size, pieces) in zip(self.steps(windows).tolist(), windows):
            offset = 0
            for doc_id, ids, start, end in pieces:
                found.append((doc_id, start, end - start, len(ids), self.next_id, offset, size, step, ids[start:end].tobytes()))
                offset += end - start
            self.next_id += 1
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), PIECES.values())], names=[*PIECES])


def pack(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The pieces of all documents with their token ids (little-endian, four
    bytes each), the sequence and offset where they go, the sequence's context
    size and its training step.  Null texts are packed as empty ones."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = tokenizer_of(vocabulary.value), Packer(TaskContext.get().partitionId())
        for batch in slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1).to_pylist())):
                packer.add(doc_id, ids)
            if packer.waiting >= TOKENS_AT_ONCE:
                yield from packer.rows()
        yield from packer.rows(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES_SCHEMA)


def packed_documents(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """The place of every document's pieces, with a checksum of their ids.

    The vocabulary is by default the file ``word_bpe_49k.json`` in the folder
    that ``TOKENIZER_DIR`` names.  An empty table gives no rows.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(read_table(spark, root, "documents"), path).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
