"""Corpus jobs: each reads whole tables below a folder and returns one DataFrame.

The work is done by the operators of this package; a job only names the
tables, columns and settings, and derives the reported columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import (bpe, decontaminate, line_dedup, passages, quality_model, quality_rules, sanitise, simhash,
                         toxicity, whitening, word_bpe)
from cabflow.llm.common import documents
from cabflow.sources.tables import read_table

DOCUMENT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7
TOXIC_THRESHOLD = 0.5


def vocabulary(name: str, tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Ranks of a vocabulary file in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def held_out(parts: int, part: int):
    """Whether a document's labels are kept for measuring: a stable share of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts and the verdict of the divergence rules for every document."""
    return quality_rules.divergence_rules(documents(spark, tables_dir))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out quarter's labels."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").withColumnRenamed("quality", "label")
    model = quality_model.fit_quality_model(docs, labels.where(~held_out(4, 2)))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_sanitisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, and where each span lies."""
    found = sanitise.find_personal_data(documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, sanitise.PATTERNS),
                        F.sha2(sanitise.span_list(F.col("base_spans")), 256).alias("base_sha256"),
                        sanitise.span_list(F.concat("base_spans", "term_spans")).alias("spans"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    return bpe.token_digests(documents(spark, tables_dir), vocabulary(DOCUMENT_VOCABULARY, tokenizer_dir))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicate_groups(documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, score) of ``docs``; its labels are those of the tables' training share."""
    labels = read_table(spark, tables_dir, "labels").withColumnRenamed("toxic", "label")
    counts = toxicity.character_counts(docs)
    model = toxicity.fit_toxic_words(docs, labels.where(~held_out(5, 0)), counts)
    return toxicity.score_toxicity(docs, counts, model)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out fifth's labels."""
    return toxicity_scores(spark, documents(spark, tables_dir), tables_dir).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= TOXIC_THRESHOLD).cast("int").alias("predicted"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, and which of them repeat earlier lines of the corpus."""
    return line_dedup.repeated_lines(documents(spark, tables_dir)).select(
        "doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return decontaminate.find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return passages.shared_passages(documents(spark, tables_dir))


def document_word_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, id digest and decoded digest of every document under the word-level tokenizer."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return word_bpe.word_token_digests(documents(spark, tables_dir), word_bpe.read_tokenizer(path))


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every usable embedding."""
    return whitening.whitened_components(read_table(spark, tables_dir, "embeddings"))
