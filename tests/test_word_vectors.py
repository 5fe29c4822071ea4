"""The learned text encoder on made-up texts of two kinds of words."""

from __future__ import annotations

from collections import Counter

import numpy as np

from cabflow.operators import word_vectors
from cabflow.operators.word_vectors import encode_texts, learn_word_vectors


def texts(spark):
    draw = np.random.default_rng(6)
    rows = [" ".join(draw.permutation([f"{kind}{w}" for w in "abcdefghijklmnop"])) for kind in ("x", "y") for _ in range(40)]
    return spark.createDataFrame([(t,) for t in rows + [None, "", "Éa éa ÉA"] + ["lone"] * 5], "text string")


def test_words_used_alike_lie_close(spark):
    df = texts(spark)
    found = {r["word"]: r for r in learn_word_vectors(df).collect()}
    assert len(found) == 33 and found["xa"]["texts"] == 40 and "éa" not in found
    vec = {w: np.array(r["embedding"], float) for w, r in found.items()}
    assert all(len(v) == 384 and abs(np.linalg.norm(v) - 1) < 1e-6 for v in vec.values())
    alike = [vec["x" + a] @ vec["x" + b] for a in "abc" for b in "def"]
    unlike = [vec["x" + a] @ vec["y" + b] for a in "abc" for b in "def"]
    assert min(alike) > max(unlike)
    again = {r["word"]: r for r in learn_word_vectors(df.repartition(7)).collect()}
    assert again == found


def test_texts_are_encoded_by_their_words(spark):
    encoder = learn_word_vectors(texts(spark))
    df = spark.createDataFrame([(1, "XA, xb!"), (2, "xc xd"), (3, "yc yd"), (4, "never seen")], "id long, text string")
    vec = {r["id"]: np.array(r["embedding"], float) for r in encode_texts(df, "id", "text", encoder).collect()}
    assert all(abs(np.linalg.norm(v) - 1) < 1e-6 for v in vec.values())
    assert vec[1] @ vec[2] > vec[1] @ vec[3]


def test_neighbours_match_brute_force_and_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "CHUNK_WORDS", 50)
    draw = np.random.default_rng(8)
    lists = [[f"w{x}" for x in draw.integers(0, 9, n)] for n in (0, 1, 2, 3, 70, 120, 0, 5, 49, 50, 51)]
    contexts = ["w3", "w0", "unseen"]
    found = word_vectors._neighbours(spark.createDataFrame([(x,) for x in lists], "words array<string>").coalesce(1), contexts)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    wanted = Counter((a, contexts.index(b)) for x in lists for i, a in enumerate(x) for k, b in enumerate(x)
                     if 0 < abs(i - k) <= word_vectors.WINDOW and b in contexts)
    assert {(r["word"], n["context"]): n["near"] for r in found.collect() for n in r["found"]} == wanted


def test_no_texts_give_no_vectors(spark):
    assert learn_word_vectors(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
