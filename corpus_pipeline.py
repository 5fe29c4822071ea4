"""Prepares a document corpus for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
go on, with the same columns; the last returns their tokens.  ``run`` writes
every stage's result to shared storage and starts the next one from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import bpe, decontaminate, jobs, line_dedup, simhash
from cabflow.llm.common import documents, materialise
from cabflow.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rejected ids; rows without an id stay."""
    return docs.join(materialise(rejected.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scores = jobs.toxicity_scores(spark, docs, tables_dir)
    return _without(docs, scores.where(F.col("score") >= jobs.TOXIC_THRESHOLD), "toxic_documents")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines seen earlier; those left with no words at all go."""
    worded = lambda text: F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    cleaned = line_dedup.remove_repeated_lines(docs.withColumn("__worded", worded(F.col("text"))))
    return (cleaned.where(~F.col("__worded") | worded(F.col("text"))).drop("__worded")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of the smallest id from each group of near-duplicates."""
    groups = simhash.near_duplicate_groups(docs)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")), "near_duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark")),
                    "contaminated_documents")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return bpe.token_digests(docs, jobs.vocabulary(jobs.DOCUMENT_VOCABULARY), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
