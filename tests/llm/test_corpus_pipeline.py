"""Corpus pipeline stages on small tables; all texts, insults included, are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = ", score double, line string, component_id long"
INSULTS = ["idiot", "moron", "scumbag"]


def prose(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 30_000, n)]


def insult(seed: int) -> str:
    return " ".join(prose(seed, 20) + INSULTS + prose(seed + 1, 20))


def clean(seed: int) -> str:
    return " ".join(prose(seed, 60))


@pytest.fixture(scope="module")
def tables(spark, scratch_dir):
    """Labelled documents of both kinds, and one benchmark item."""
    folder = f"{scratch_dir}/corpus"
    rows = [(i, insult(2 * i) if i % 2 else clean(2 * i)) for i in range(80)]
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, i % 2) for i, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, " ".join(prose(9_001, 30))), (2, None), (None, "x")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def frame(spark, rows, extra=False):
    wide = [(i, t, None, None, None if t is None else len(t)) for i, t in rows]
    if extra:
        return spark.createDataFrame([(*r, 0.5, "x", 7) for r in wide], SCHEMA + EXTRA)
    return spark.createDataFrame(wide, SCHEMA)


def texts(df) -> dict:
    return {r["doc_id"]: r["text"] for r in df.collect()}


ODD = [(101, None), (103, "one"), (104, "é" * 3000)]


def test_toxic_documents_go_and_others_stay(spark, tables):
    learnt = corpus_pipeline.documents(spark, tables)
    left = texts(corpus_pipeline.drop_toxic(spark, learnt.unionByName(frame(spark, ODD)), tables))
    assert set(left) == {i for i in range(80) if i % 2 == 0} | {i for i, _ in ODD}


def test_repeated_lines_go_and_the_count_follows(spark, tables):
    menu = clean(7_000)
    docs = frame(spark, [*ODD, (1, f"{menu}\n{clean(1)}"), (2, f"{clean(2)}\n{menu}"), (3, menu), (4, " \n")], extra=True)
    out = corpus_pipeline.drop_repeated_lines(spark, docs, tables)
    assert out.columns == docs.columns
    assert texts(out) == dict(ODD) | {1: f"{menu}\n{clean(1)}", 2: clean(2), 4: " \n"}
    assert {r["n_chars"] for r in out.where("doc_id = 2").collect()} == {len(clean(2))}


def test_one_document_of_each_group_stays(spark, tables):
    words = prose(5, 400)
    edited = " ".join([*words[:-1], "new"])
    docs = frame(spark, [*ODD, (9, " ".join(words)), (5, edited), (12, " ".join(words)), (6, clean(6))], extra=True)
    out = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert out.columns == docs.columns
    assert texts(out) == dict(ODD) | {5: edited, 6: clean(6)}


def test_documents_with_benchmark_items_go(spark, tables):
    leak = " ".join(prose(1, 40) + prose(9_001, 30) + prose(2, 40))
    docs = frame(spark, [*ODD, (1, leak), (2, clean(2))], extra=True)
    out = corpus_pipeline.drop_contaminated(spark, docs, tables)
    assert out.columns == docs.columns
    assert set(texts(out)) == {i for i, _ in ODD} | {2}


def test_encoding_gives_every_text_back(spark, tables):
    rows = corpus_pipeline.encode(spark, frame(spark, ODD, extra=True), tables).collect()
    assert {r["doc_id"]: r["decoded_sha256"] for r in rows} == {
        i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in ODD}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_takes_an_empty_table(spark, tables, stage):
    assert stage(spark, frame(spark, []), tables).count() == 0


def test_whole_run_encodes_the_clean_documents(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in out.collect()} == {i for i in range(80) if i % 2 == 0}
