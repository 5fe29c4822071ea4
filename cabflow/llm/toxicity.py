"""Toxicity scores on text restored from leetspeak, spacing and repetition.

A disguised word is a noisy reading of a plain one.  Each of its characters
stands for itself, for letters it looks like, or for nothing (a separator or
a repeat), which spans a lattice of spellings; Viterbi decoding picks the
likeliest path under a character trigram model counted over all documents.
The restored words are then scored by weights learned from labelled rows.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import column, map_texts, materialise, text_chunks

# Letters that a character can stand for in a disguised word.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "#": "h", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = ".-_*~'’`^/,"
LEADING, TRAILING = "\"'([{<.,;:-_/|", "\"')]}>.,;:!?-_/|*#%&$~"

GRAM_BUCKETS = 1 << 18
ROWS_PER_CLASS = 3000
MIN_TOXIC_ROWS = 3
MIN_WEIGHT = 1.5

_MIX = np.uint64(0x9E3779B97F4A7C15)
_REPEATS = re.compile(r"(.)\1\1+")


def _gram_bucket(first, second, third):
    value = first * np.uint64(1 << 42) + second * np.uint64(1 << 21) + third
    return ((value * _MIX) >> np.uint64(46)).astype(np.int64)


def character_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Counts of hashed lower-case character trigrams over all texts.

    Each task adds up its own texts first; at most ``GRAM_BUCKETS`` rows reach
    the shuffle from a task and the driver in the end.
    """
    def run(batches):
        total = np.zeros(GRAM_BUCKETS, np.int64)
        for batch in batches:
            for texts in text_chunks(batch.column(0), 1_000_000):
                codes = np.frombuffer(" ".join(texts).lower().encode("utf-32-le"), "<u4").astype(np.uint64)
                codes[codes <= 32] = 32
                if len(codes) > 2:
                    total += np.bincount(_gram_bucket(codes[:-2], codes[1:-1], codes[2:]), minlength=GRAM_BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    parts = docs.select(column(text_col)).mapInArrow(run, "gram long, n long")
    counts = np.zeros(GRAM_BUCKETS, np.int64)
    for gram, n in parts.groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    return counts


class Restorer:
    """Restores disguised words under a character trigram model."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.word = lru_cache(maxsize=200_000)(self._word)
        self.cost = lru_cache(maxsize=200_000)(self._cost)

    def _cost(self, before: str, letter: str) -> float:
        """-log P(letter | the two characters before it), with add-one smoothing."""
        first, second = (np.uint64(ord(c)) for c in before)
        options = np.array([ord(c) for c in "abcdefghijklmnopqrstuvwxyz "], np.uint64)
        total = self.counts[_gram_bucket(first, second, options)].sum()
        own = self.counts[_gram_bucket(first, second, np.array([ord(letter)], np.uint64))[0]]
        return -log((own + 1) / (total + own + 30))

    def _word(self, word: str) -> str:
        if word.isalpha() and not _REPEATS.search(word):
            return word.lower()
        bare = word.lstrip(LEADING).rstrip(TRAILING)
        if bare.isalpha() and not _REPEATS.search(bare):
            return bare.lower()
        bare = bare.lower()
        letters = sum(c.isalpha() for c in bare)
        if not letters or any(not (c.isalpha() or c in LOOKALIKES or c in SEPARATORS) for c in bare):
            return bare
        return self.decode(bare)

    def decode(self, seen: str) -> str:
        """The likeliest plain spelling of a lower-case character string."""
        drawn_out = [False] * len(seen)  # characters after the first of a run of three or more
        for run in _REPEATS.finditer(seen):
            drawn_out[run.start() + 1:run.end()] = [True] * (run.end() - run.start() - 1)
        paths = {"  ": (0.0, "")}
        for i, char in enumerate(seen):
            repeated = drawn_out[i]
            letters = LOOKALIKES.get(char, char if char.isalpha() else "")
            silent = char in SEPARATORS or repeated
            following: dict[str, tuple[float, str]] = {}
            for before, (cost, text) in paths.items():
                for letter in letters:
                    step = cost + self.cost(before, letter)
                    state = before[1] + letter
                    if state not in following or step < following[state][0]:
                        following[state] = (step, text + letter)
                if silent and (before not in following or cost < following[before][0]):
                    following[before] = (cost, text)
            paths = following
        return min((cost + self.cost(before, " "), text) for before, (cost, text) in paths.items())[1]

    def words(self, text: str) -> set[str]:
        """Distinct restored words; three or more single characters in a row are also read as one word."""
        raw = text.split()
        out = set(map(self.word, set(raw)))
        run: list[str] = []
        for word in [*raw, ""] if any(len(w) == 1 for w in raw) else ():
            if len(word) == 1:
                run.append(word)
                continue
            if len(run) > 2:
                out.add(self.word("".join(run)))
            run = []
        out.discard("")
        return out


def fit_toxic_words(docs: DataFrame, labels: DataFrame, counts: np.ndarray, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "label",
                    rows_per_class: int = ROWS_PER_CLASS) -> tuple[dict[str, float], float]:
    """(weights of restored words, bias) from at most ``rows_per_class`` labelled rows of each class.

    Candidates are words whose share of toxic rows is clearly larger than
    their share of clean ones.  A logistic regression over their presence,
    with no weight under zero, then settles how much each says.  Both classes
    count equally, however few toxic rows there are.  Without labelled
    documents of both classes nothing is toxic.
    """
    known = labels.where(column(label_col).isin(0, 1)).select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        return {}, -4.0
    parts = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(rows_per_class)
             for label in (0, 1)]
    sample = parts[0].unionByName(parts[1])
    chosen = docs.select(column(id_col).alias("id"), column(text_col).alias("text")).join(F.broadcast(sample), "id")
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def make():
        restorer = Restorer(shared.value)
        return lambda texts: [(sorted(restorer.words(t)),) for t in texts]

    restored = materialise(map_texts(chosen, "text", ["id", "label"], [("words", "array<string>")], make),
                           "restored_sample")
    toxic, clean = min(totals[1], rows_per_class), min(totals[0], rows_per_class)
    share = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    candidates = (restored.select("label", F.explode("words").alias("word")).groupBy("word")
                  .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
                  .where((F.col("toxic") >= MIN_TOXIC_ROWS) & (share - error >= MIN_WEIGHT)))
    held = (restored.select("id", "label", F.explode_outer("words").alias("word"))
            .join(candidates.select("word", F.lit(1).alias("marks")), "word", "left")
            .groupBy("id", "label").agg(F.sort_array(F.collect_set(F.when(F.col("marks") == 1, F.col("word")))))
            .orderBy("id", "label").collect())
    if len({r[1] for r in held}) < 2:
        return {}, -4.0
    return fit_presence([r[2] for r in held], np.array([r[1] for r in held]),
                        np.array([0.5 / clean, 0.5 / toxic]))


def fit_presence(rows: list[list[str]], labels: np.ndarray, class_weights: np.ndarray, steps: int = 400,
                 penalty: float = 1e-4) -> tuple[dict[str, float], float]:
    """Logistic regression over word presence by projected gradient descent; weights stay at zero or above."""
    importance = class_weights[labels].astype(np.float32)
    names = sorted(set().union(*rows)) if rows else []
    place = {w: i for i, w in enumerate(names)}
    labels = labels.astype(np.float32)
    present = np.zeros((len(rows), len(names)), np.float32)
    for i, words in enumerate(rows):
        present[i, [place[w] for w in words]] = 1
    weights, bias = np.zeros(len(names), np.float32), 0.0
    scale = 2 / np.sqrt(present.mean(0) + 1e-3)  # rare words learn as fast as frequent ones
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(present @ weights + np.float32(bias), -30, 30))) - labels
        error *= importance
        weights = np.maximum(0, weights - scale * (present.T @ error + penalty * weights))
        bias -= 2 * float(error.sum())
    return {w: float(v) for w, v in zip(names, weights) if v > 0.05}, bias


def score_toxicity(docs: DataFrame, counts: np.ndarray, model: tuple[dict[str, float], float],
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row: 0 to 1, higher for likelier toxic texts.

    The weights of a text's distinct toxic words add up.  NULL and empty texts
    get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast((counts, *model))

    def make():
        characters, marks, bias = shared.value
        restorer = Restorer(characters)
        toxic = marks.keys()

        def score(texts):
            return [(1 / (1 + exp(-bias - min(60.0, sum(marks[w] for w in restorer.words(t) & toxic)))),)
                    for t in texts]
        return score

    return map_texts(docs, text_col, [id_col], [("score", "double")], make)
