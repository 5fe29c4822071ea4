"""A text encoder learned from the documents and zone texts, and zone embeddings through it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import zone_text
from cabflow.operators.word_vectors import encode_texts, learn_word_vectors
from cabflow.session import new_work_dir
from cabflow.sources.sinks import read_current, replace_table, stored
from cabflow.sources.tables import read_table, zones


def train_text_encoder(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Learn word vectors from all texts and publish them as the encoder table at ``path``."""
    texts = read_table(spark, tables_dir, "documents", ["text"]).unionByName(
        zones(spark, tables_dir).select(zone_text().alias("text")))
    # Stored first: sorting reads its input twice, and would work out every vector again.
    replace_table(stored(learn_word_vectors(texts), "word_vectors"), path, sort_cols=["word"])
    return read_current(spark, path)


def text_encoder_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned encoder: each word of at least five texts, how many hold it, and its vector."""
    return train_text_encoder(spark, tables_dir, new_work_dir(spark, "text_encoder"))


def encoded_zones(spark: SparkSession, tables_dir: str, encoder_path: str) -> DataFrame:
    """zone_id, text and embedding of every zone, through a stored encoder."""
    texts = zones(spark, tables_dir).select("zone_id", zone_text().alias("text"))
    return encode_texts(texts, "zone_id", "text", read_current(spark, encoder_path)).select("zone_id", "text", F.col("embedding"))
