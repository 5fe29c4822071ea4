"""The document manifest against a plain recursive hash tree; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cabflow.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, digest string, tree string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars, *_):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root, and each node's siblings from the bottom up, joined."""
    proofs, level, at = [""] * len(nodes), nodes, list(range(len(nodes)))
    while len(level) > 1:
        proofs = [p + "".join(level[i ^ 1:(i ^ 1) + 1]) for p, i in zip(proofs, at)]
        level, at = [sha(*level[i:i + 2]) for i in range(0, len(level), 2)], [i // 2 for i in at]
    return level[0], proofs


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[lang] = own, *tree([leaf(*r) for r in own])
    root, tops = tree([trees[lang][1] for lang in langs]) if langs else (None, [])
    return sorted((str(r[0]), leaf(*r), trees[lang][1], root, proof + top)
                  for lang, top in zip(langs, tops) for r, proof in zip(trees[lang][0], trees[lang][2]))


def rows(n: int, lang: str, start: int = 0):
    return [(start + i * 3, f"text {i} é" if i % 5 else None, lang, "web" if i % 7 else None, i if i % 4 else None, "x", "y")
            for i in range(n)]


@pytest.mark.parametrize("table", [
    [],
    rows(1, "en"),
    rows(2, "en") + [(None, "", None, "", 0, None, None)],
    rows(3, "de") + rows(3, "de") + rows(5, "") + rows(1, "é") + rows(1, "z"),
    rows(64, "en") + rows(65, "fr", 1) + rows(700, "es", 2),
    rows(4_200, "en"),
])
def test_manifest_matches_a_plain_hash_tree(spark, table):
    manifest = merkle.dataset_manifest(spark.createDataFrame(table, SCHEMA).repartition(5))
    folded = merkle.folded_root(F.col("leaf"), F.col("siblings"), F.col("sides"))
    found = manifest.withColumn("folded", folded).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == expected(table)
    assert all(r["folded"] == r["root"] for r in found)


def test_a_changed_document_fails_its_proof(spark):
    docs = spark.createDataFrame(rows(20, "en") + rows(9, "de", 1), SCHEMA)
    other = F.when(F.col("doc_id") == 6, "forged").otherwise(F.col("text"))
    manifest = merkle.dataset_manifest(docs, keep={"now": merkle.document_leaf({"text": other})})
    folded = merkle.folded_root(F.col("now"), F.col("siblings"), F.col("sides"))
    assert [r["doc_id"] for r in manifest.where(folded != F.col("root")).collect()] == [6]
