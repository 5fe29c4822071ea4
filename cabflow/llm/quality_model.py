"""Supervised subword embeddings for document quality.

A document is the average of learned vectors of its hashed words and character
trigrams, and a softmax layer over that average gives its class.  The vectors
are trained with NumPy stochastic gradient descent on a bounded, documented
sample of labelled rows; every document is then scored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import column, map_texts

BUCKETS = 1 << 17  # half for words, half for character trigrams
ROWS_PER_CLASS = 1500
DIMENSIONS = 16
EPOCHS = 6
RATE = 0.5

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bucket(values: np.ndarray) -> np.ndarray:
    return ((values * _MIX) >> np.uint64(48)).astype(np.int64)  # 16 bits


def features(text: str) -> np.ndarray:
    """Bucket of every word and character trigram; a word repeated at once also counts as a repeat."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    grams = _bucket(codes[:-2] * np.uint64(0x1F123BB5) + codes[1:-1] * np.uint64(0x5F356495) + codes[2:])
    inside = codes > 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(starts):
        return grams
    ends = np.flatnonzero(~inside[1:] & inside[:-1]) + 1
    place = np.arange(len(codes)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(codes)]))
    mixed = (codes + place.astype(np.uint64) * np.uint64(1 << 21)) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(29))) * inside
    words = np.add.reduceat(mixed, starts)
    repeats = np.count_nonzero((words[1:] == words[:-1]) & (np.diff(ends - starts) == 0))
    return np.concatenate([grams, _bucket(words) + BUCKETS // 2, np.full(repeats, BUCKETS)])


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax; returns each bucket's share in the class-1 logit, and the bias.

    The average of vectors times the output weights equals the average of each
    vector times the weights, so scoring needs one number per bucket.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS + 1, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    steps, step = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            buckets, counts, label = rows[i]
            rate = RATE * (1 - step / steps)
            step += 1
            share = counts / max(1, counts.sum())
            mean = share @ vectors[buckets]
            logits = output @ mean + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = error @ output
            output -= rate * np.outer(error, mean)
            bias -= rate * error
            vectors[buckets] -= rate * len(buckets) ** 0.5 * np.outer(share, back)
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "label", rows_per_class: int = ROWS_PER_CLASS) -> tuple[np.ndarray, float]:
    """Train on at most ``rows_per_class`` labelled rows of each class.

    Rows are taken in the order of a hash of their id, so the sample is the
    same on every run.  The bias is moved back to the classes' shares among all
    labelled rows.  Without labels of both classes the score is constant.
    """
    known = labels.where(column(label_col).isin(0, 1)).select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        return np.zeros(BUCKETS + 1), {0: -4.0, 1: 4.0}.get(next(iter(totals), None), 0.0)
    sample = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(rows_per_class)
        sample = part if sample is None else sample.unionByName(part)
    chosen = docs.select(column(id_col).alias("id"), column(text_col).alias("text")).join(F.broadcast(sample), "id")

    def make():
        def count(texts):
            return [tuple(a.astype(np.int32) for a in np.unique(features(t), return_counts=True)) for t in texts]
        return count

    rows = map_texts(chosen, "text", ["id", "label"], [("buckets", "array<int>"), ("counts", "array<int>")],
                     make).toPandas().sort_values("id", kind="stable")
    seen = rows["label"].value_counts()
    if len(seen) < 2:
        return np.zeros(BUCKETS + 1), 0.0
    weights, bias = train([(np.array(b, np.int64), np.array(c, np.float64), int(label))
                           for b, c, label in zip(rows["buckets"], rows["counts"], rows["label"])])
    return weights, bias + float(np.log(totals[1] / totals[0]) - np.log(seen[1] / seen[0]))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, score) for every row: the probability of class 1.

    NULL and empty texts get the score of a text that says nothing either way.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def make():
        weights, bias = shared.value

        def score(texts):
            means = np.array([weights[features(t)].mean(dtype=np.float64) if t else 0.0 for t in texts])
            return [(float(p),) for p in 1 / (1 + np.exp(-np.clip(means + bias, -60, 60)))]
        return score

    return map_texts(docs, text_col, [id_col], [("score", "double")], make)
