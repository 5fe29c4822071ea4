"""Benchmark items that leaked into training texts, edited copies included.

Rare three-word sequences of the test items seed the search.  Around every
seed a document shares with an item, Smith-Waterman alignment of words scores
how much of the item the text holds, so insertions, deletions and replaced
words lower the score but do not hide the copy.  Items are searched in blocks
of bounded size, each against all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import column, materialise

SEED_WORDS = 3
RARE = 1e-8  # chance of the sequence at a given place, from its words' shares of the corpus
MIN_SCORE = 0.5
ITEMS_PER_BLOCK = 5000
MATCH, MISMATCH, GAP = 2, -1, -1

_BREAKS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words; ASCII marks and white space separate them."""
    return text.lower().encode().translate(_BREAKS).split()


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """(score, start, end) of the best local alignment; the end is exclusive."""
    width = len(text)
    steps = np.arange(width + 1) * -GAP
    row, begin = np.zeros(width + 1, np.int64), np.arange(width + 1)
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        above = row[1:] + GAP
        own = np.r_[0, np.maximum(np.maximum(diagonal, above), 0)]
        own_begin = np.r_[0, np.where(diagonal >= above, begin[:-1], begin[1:])]
        own_begin = np.where(own > 0, own_begin, np.arange(width + 1))
        # A run of gaps along the text costs GAP a word from the best place before.
        raised = own + steps
        source = np.maximum.accumulate(np.where(raised == np.maximum.accumulate(raised), np.arange(width + 1), 0))
        row, begin = raised[source] - steps, own_begin[source]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (int(row[at]), int(begin[at]), at)
    return best


class ItemIndex:
    """Seeds of a block of items, by the numbers of their words."""

    def __init__(self, items: list[tuple[object, list[bytes]]], shares: dict[bytes, float]):
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for _, words in items for w in words}))}
        self.base = len(self.number) + 1
        self.ids = [i for i, _ in items]
        self.words = [np.array([self.number[w] for w in words], np.int64) for _, words in items]
        seeds = []
        for k, (_, words) in enumerate(items):
            span = min(SEED_WORDS, len(words))
            places = range(len(words) - span + 1)
            chances = [np.prod([shares.get(w, 0.0) for w in words[at:at + span]]) for at in places]
            # An item's rarer half always seeds the search, however common its words are.
            limit = max(RARE, float(np.median(chances)))
            seeds += [(self.pack(self.words[k][at:at + span]), k, at) for at in places if chances[at] <= limit]
        seeds.sort()
        self.keys = np.array([s[0] for s in seeds], np.int64)
        self.item = np.array([s[1] for s in seeds], np.int64)
        self.place = np.array([s[2] for s in seeds], np.int64)
        self.short = any(len(w) < SEED_WORDS for w in self.words)

    def pack(self, numbers: np.ndarray) -> int:
        key = 0
        for n in numbers:
            key = key * self.base + int(n)
        return key

    def search(self, words: list[bytes], min_score: float) -> list[tuple[object, float, int, int]]:
        """(item, score, start, end) for each item the words hold; the score is 1 for a whole exact copy."""
        text = np.fromiter(map(self.number.get, words, [0] * len(words)), np.int64, len(words))
        hits = []
        for span in range(1 if self.short else SEED_WORDS, SEED_WORDS + 1):
            if len(text) < span or not len(self.keys):
                continue
            parts = [text[i:len(text) - span + 1 + i] for i in range(span)]
            known = np.flatnonzero(np.logical_and.reduce([p > 0 for p in parts]))
            keys = np.zeros(len(known), np.int64)
            for p in parts:
                keys = keys * self.base + p[known]
            first = np.searchsorted(self.keys, keys, "left")
            for at, a, b in zip(known, first, np.searchsorted(self.keys, keys, "right")):
                hits += [(int(self.item[s]), int(at - self.place[s])) for s in range(a, b)]
        best: dict[int, tuple[float, int, int]] = {}
        searched: dict[int, int] = {}
        for k, start in sorted(set(hits)):
            size = len(self.words[k])
            if start < searched.get(k, -1 - size):
                continue  # the last window of this item reaches this far
            low, high = max(0, start - size // 2), start + 2 * size + size // 2
            searched[k] = start + size // 2
            score, begin, end = align(self.words[k], text[low:high])
            share = score / (MATCH * size)
            if share >= min_score and share > best.get(k, (0.0,))[0]:
                best[k] = (share, low + begin, low + end)
        return [(self.ids[k], *found) for k, found in best.items()]


def word_shares(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> dict[bytes, float]:
    """Share of all words of the corpus that each vocabulary word takes."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = {w: i for i, w in enumerate(sorted(shared.value))}
        counts = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py() or "")
                counts += np.bincount(np.fromiter(map(known.get, words, [len(known)] * len(words)), np.int64, len(words)),
                                      minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array([*known, b""], pa.binary()), pa.array(counts)], ["word", "n"])

    counts = dict(docs.select(column(text_col)).mapInArrow(run, "word binary, n long")
                  .groupBy("word").agg(F.sum("n")).collect())
    total = max(1, sum(counts.values()))
    return {bytes(w): n / total for w, n in counts.items() if w}


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, item_id, score, start_word, end_word) for every item that a document holds.

    ``score`` is the alignment's share of an exact copy's; pairs under
    ``min_score`` are left out.  Items and texts without words match nothing.
    Only the best place of an item in a document is given.
    """
    spark = docs.sparkSession
    tests = items.select(column(item_col).alias("item_id"), column(item_text_col).alias("text")).where(
        F.col("text").isNotNull() & F.col("item_id").isNotNull()).distinct()
    blocks = max(1, -(-tests.count() // ITEMS_PER_BLOCK))
    kinds = [docs.select(column(id_col)).schema[0].dataType.simpleString(), tests.schema[0].dataType.simpleString()]
    names = ["doc_id", "item_id", "score", "start_word", "end_word"]
    source = docs.select(column(id_col), column(text_col))
    found = None
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        worded = [(i, w) for i, w in ((r[0], words_of(r[1])) for r in rows) if w]
        index = ItemIndex(worded, word_shares(docs, {w for _, words in worded for w in words}, text_col))
        shared = spark.sparkContext.broadcast(index)

        def run(batches, shared=shared):
            index = shared.value
            for batch in batches:
                out = [(doc, *hit) for doc, text in zip(batch.column(0), batch.column(1))
                       for hit in index.search(words_of(text.as_py() or ""), min_score)]
                columns = list(zip(*out)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d.as_py() for d in columns[0]], batch.schema.types[0]), pa.array(columns[1], pa.int64())
                     if kinds[1] == "bigint" else pa.array(columns[1]), pa.array(columns[2], pa.float64()),
                     pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())], names)

        part = source.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, "
                                      "start_word long, end_word long")
        found = part if found is None else found.unionByName(part)
    return materialise(found, "benchmark_leaks").withColumnRenamed("doc_id", id_col)
