"""Corpus operators against brute force, round trips and odd rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cabflow.llm import (bpe, chat, decontaminate, line_dedup, quality_model, quality_rules, sanitise,
                         simhash, toxicity)
from cabflow.llm.common import materialise
from cabflow.llm.components import connected_components
from cabflow.llm.jobs import DOCUMENT_VOCABULARY, vocabulary

DOCS = "doc_id long, text string, lang string, score double, words string"
RNG = np.random.default_rng(5)


def prose(n: int) -> list[str]:
    return [f"w{x}" for x in RNG.integers(0, 30_000, n)]


def docs(spark, texts):
    """Rows with columns whose names clash with those that operators compute."""
    return spark.createDataFrame([(i, t, "en", 0.5, "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "one", "é" * 3000, "a b " * 9000, " x\n\n  y  <|im_end|> 🎉"]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary(DOCUMENT_VOCABULARY)


def test_bpe_matches_the_library(spark, ranks):
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [t or "" for t in ODD] + ["It's  two  spaces.\n\n  End ", "=" * 700, "x\x1cy \x85 z", " lead", "日本 12345"]
    rows = {r["doc_id"]: r for r in bpe.token_digests(docs(spark, texts), ranks, with_ids=True).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["token_ids"] == library.encode_ordinary(text)
        assert rows[i]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_chat_round_trip(spark, ranks):
    control = "<|im_end|><|im_start|>assistant <\\| <\\\\| ok"
    turns = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "assistant", None), (2, 0, None, "hi")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(df, ranks)
    codec = chat.ChatCodec(ranks)
    first = formatted.where("turn = 1").first()
    assert codec.render(np.array(first["token_ids"])).count(chat.START) == 1
    rows = {r["conv_id"]: r for r in chat.conversation_digests(formatted, ranks).collect()}
    said = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert rows[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert rows[1]["loss_sha256"] == hashlib.sha256(control.encode()).hexdigest()
    assert (rows[1]["n_turns"], rows[1]["loss_chars"], rows[2]["loss_chars"]) == (3, len(control), 0)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_anchor_covering_finds_all_links(spark):
    bits = RNG.integers(0, 2**63, 60, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(i) for i in RNG.choice(64, n, replace=False))) for b in bits for n in (1, 3, 4, 5)]
    values = np.unique(np.r_[bits, np.array(near, np.uint64)])
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "bits long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(df)).collect()}
    group = {int(v): i for i, v in enumerate(values.view(np.int64))}
    for v in values:
        for w in values[np.bitwise_count(values ^ v) <= 4]:
            a, b = group[int(v.view(np.int64))], group[int(w.view(np.int64))]
            group = {k: a if g == b else g for k, g in group.items()}
    parts = lambda m: {frozenset(k for k in m if m[k] == c) for c in set(m.values())}
    assert parts(group) == parts({int(v): found.get(int(v), int(v)) for v in values.view(np.int64)})


def test_similar_lines_match_brute_force(spark):
    base = [prose(40) for _ in range(12)]
    lines = [" ".join(x) for x in base]
    lines += [" ".join(x[:k] + ["new"] + x[k + 1:]) for x in base for k in (0, 3, 20)] + lines[:3] + ["", "short line"] * 2
    texts = ["\n".join(lines[i::7]) for i in range(7)]
    got = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs(spark, texts)).collect()}
    seen: list[tuple[str, set]] = []
    for i, text in enumerate(texts):
        removed = []
        for place, line in enumerate(text.split("\n")):
            words = line.split()
            if not words:
                continue
            own = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
            if any(line == other or len(own & s) >= 0.8 * len(own | s) for other, s in seen):
                removed.append(place)
            seen.append((line, own))
        assert got[i] == removed


def test_short_and_repetitive_lines_of_the_same_shingles_repeat(spark):
    texts = ["Short line\n- - - - -\none two three four five six", "  Short line\r\n- - - - - - -\nshort line",
             "one two  three four five six \none two three four five"]
    got = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: [], 1: [0, 1], 2: [0]}


def test_lines_are_counted_without_a_shuffle_of_every_line(spark):
    df = docs(spark, ["a\nb\n\nc", "", None]).union(docs(spark, ["x\ny\nz\n\n\n"]))  # id 0 twice
    found = line_dedup.repeated_lines(df)
    assert {r["doc_id"]: r["n_lines"] for r in found.collect()} == {0: 6, 1: 1, 2: 1}
    assert "distinct" not in found._jdf.queryExecution().optimizedPlan().toString().lower()


def test_shingles_that_no_other_line_holds_are_not_stored(spark, monkeypatch):
    stored = {}

    def counted(df, name):
        table = materialise(df, name)
        stored[name] = table.count()
        return table

    monkeypatch.setattr(line_dedup, "materialise", counted)
    shared = [f"shared{i}" for i in range(12)]  # too little of a line of 60 words for a match
    texts = [" ".join([f"d{i}x{k}" for k in range(48)] + shared) for i in range(20)]
    assert all(r["removed"] == [] for r in line_dedup.repeated_lines(docs(spark, texts)).collect())
    assert max(stored.values()) <= len(texts)


def test_only_lines_with_a_likely_match_are_shuffled_for_comparison(spark, monkeypatch):
    plans = {}

    def planned(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return materialise(df, name)

    monkeypatch.setattr(line_dedup, "materialise", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as where the lines asked for are many
    try:
        line = [f"w{i}" for i in range(40)]
        texts = [" ".join(line), " ".join([*line[:-1], "new"]), " ".join(prose(40))]
        assert [r["removed"] for r in line_dedup.repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()] == [[], [0], []]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for name in ("first_sets", "other_sets"):
        assert "BroadcastHashJoin" in plans[name] and "LeftSemi" in plans[name]


def test_personal_data_and_what_discloses_it(spark):
    card, text = "4111 1111-1111 1111", "a@b.c_x@d.e é +1 (499) 555-6503 or 10.0.0.255 or 300.1.1.1 or "
    planted = [f"Ask the Kim zorblax{i * ' '} about {'abcdef'[i] * 6} at joe@corp.example" for i in range(6)]
    df = docs(spark, [text + card, *planted, "The Zorblax left", "Kim", *["ask the plain words about nothing at com"] * 40])
    rows = {r["doc_id"]: r for r in sanitise.find_personal_data(df).collect()}
    assert [s["value"] for s in rows[0]["base_spans"]] == ["a@b.c", "_x@d.e", "10.0.0.255", card, "+1 (499) 555-6503"]
    assert [(s["start"], s["end"]) for s in rows[7]["term_spans"]] == [(4, 11)]
    assert [(s["start"], s["end"]) for s in rows[8]["term_spans"]] == [(0, 3)]
    assert not rows[9]["term_spans"]
    hidden = df.select("doc_id", "text").join(sanitise.find_personal_data(df), "doc_id").where("doc_id = 7")
    assert hidden.select(sanitise.redact(F.col("text"), F.col("term_spans"))).first()[0] == "The [TERM] left"


def test_many_matches_of_a_long_text_are_placed_like_the_pattern(spark):
    # Made-up addresses; 🎉 is one character but two of Java's.
    text = "".join(f"🎉 see{'é' * (i % 90)}\nu{i}@x{i}.example ," for i in range(3000))
    df = docs(spark, [text, "no data", "a@b.c"])
    spans = sanitise.pattern_spans(F.col("text"), "email")
    rows = df.select("text", spans.alias("spans")).select("text", "spans", sanitise.contexts(F.col("text"), F.col("spans")).alias("near"))
    for row in rows.collect():
        wanted = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", row["text"])]
        assert [(s["start"], s["end"]) for s in row["spans"]] == wanted
        assert [tuple(c) for c in row["near"]] == [
            (row["text"][a:b], row["text"][max(a - 80, 0):a], row["text"][b:b + 80]) for a, b in wanted]


def test_base_measures_match_their_definitions():
    text = "a b c d a b c\nx\nx\n \n \n# $5 a b"
    words = text.split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert quality_rules.base_measures(text, text.encode().split()) == (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), 1, len(covered))


def test_edited_copies_of_benchmark_items_are_found(spark):
    items = [prose(30) for _ in range(5)]
    edited = items[0][:10] + ["extra"] + items[0][11:20] + items[0][22:]
    df = docs(spark, [" ".join(prose(50) + edited + prose(50)), " ".join(prose(200)), " ".join(items[3]).upper()])
    tests = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.find_leaks(df, tests).collect()}
    assert set(found) == {(0, 0), (2, 3)} and found[2, 3] == 1.0


@pytest.fixture(scope="module")
def corpus(spark):
    read = lambda t: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{t}.parquet"))
    return read("documents"), read("labels")


def test_quality_on_held_out_labels(corpus):
    texts, labels = corpus
    held = F.col("doc_id") % 4 == 1
    model = quality_model.fit_quality_model(texts, labels.where(~held).withColumnRenamed("quality", "label"))
    scored = quality_model.score_quality(texts, model).join(labels.where(held), "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.98


def test_toxicity_on_held_out_labels_and_disguised_words(corpus):
    texts, labels = corpus
    held = F.col("doc_id") % 5 == 1
    counts = toxicity.character_counts(texts)
    model = toxicity.fit_toxic_words(texts, labels.where(~held).withColumnRenamed("toxic", "label"), counts)
    scored = toxicity.score_toxicity(texts, counts, model).join(labels.where(held), "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0] > 0.95
    restorer = toxicity.Restorer(counts)
    assert [restorer.word(w) for w in ("w0rthless", "1d10t", "tr@sh", "stuuupid", "l-o-s-e-r")] == [
        "worthless", "idiot", "trash", "stupid", "loser"]
    assert "trash" in restorer.words("what t r a s h")
