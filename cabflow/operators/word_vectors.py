"""A text encoder learned from texts alone: word vectors from the company words keep.

Each word is described by how much more often than by chance it stands near
each of the most widespread words.  A fixed random projection folds these
descriptions into ``DIM`` numbers, which keeps their angles, so words used alike
lie close.  Weights are whole numbers: sums are exact and every run gives the same vectors.
Counting and joining run in Spark; only the list of widespread words reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions import l2_norm
from cabflow.functions.vectors import scale_elements
from cabflow.operators.embed import embed
from cabflow.sources.sinks import stored

DIM = 384
CONTEXTS = 1000  # widespread words that describe all others
WINDOW = 3       # words to either side that count as near
WEIGHT_STEPS = 256
CHUNK_WORDS = 1_000_000  # words whose neighbours a task counts at once


def text_words(text: Column) -> Column:
    """Runs of letters and combining marks of the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))


def _near_contexts(contexts: list[str]):
    """Counts of (word, context number) in Arrow batches of word lists, about ``CHUNK_WORDS`` words at a time."""
    def counted(lists: pa.ListArray) -> pa.RecordBatch:
        coded = lists.flatten().dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        number = pc.index_in(coded.dictionary, value_set=pa.array(contexts, coded.dictionary.type))
        context = number.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)[code]
        keys = []
        for gap in range(1, WINDOW + 1):
            same = text[gap:] == text[:-gap]
            for word, near in ((code[:-gap], context[gap:]), (code[gap:], context[:-gap])):
                at = same & (near >= 0)
                keys.append(word[at] * len(contexts) + near[at])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [coded.dictionary.take(pa.array(keys // len(contexts))), pa.array(keys % len(contexts), pa.int32()),
             pa.array(counts, pa.int64())], ["word", "context", "near"])

    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            ends = lists.offsets.to_numpy()
            start = 0
            while start < len(lists):
                stop = max(int(np.searchsorted(ends, ends[start] + CHUNK_WORDS, "right")) - 1, start + 1)
                yield counted(lists.slice(start, stop - start))
                start = stop
    return run


def _neighbours(texts: DataFrame, contexts: list[str]) -> DataFrame:
    """(word, found): how often each word stands within the window of each context word, by the context's number.

    Rows are dealt by word once, which serves both sums and every later join on the word.
    """
    return (texts.select("words").mapInArrow(_near_contexts(contexts), "word string, context int, near long")
            .repartition("word").groupBy("word", "context").agg(F.sum("near").alias("near"))
            .groupBy("word").agg(F.collect_list(F.struct("context", "near")).alias("found")))


def learn_word_vectors(texts: DataFrame, text_col: str = "text", min_texts: int = 5, seed: int = 42) -> DataFrame:
    """(word, texts, embedding) of every word found in at least ``min_texts`` texts.

    NULL texts are left out and repeated texts count each time.  ``embedding``
    has ``DIM`` floats of unit length.  A word that never stands near a
    widespread one gets a vector from its letters.
    """
    cut = stored(texts.where(F.col(text_col).isNotNull()).select(text_words(F.col(text_col)).alias("words")), "text_words")
    known = stored(cut.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
                   .agg(F.count("*").alias("texts")).where(F.col("texts") >= min_texts), "known_words")
    contexts = [r["word"] for r in known.orderBy(F.desc("texts"), "word").limit(CONTEXTS).collect()]
    described = stored(known.join(_neighbours(cut, contexts), "word", "left"), "word_neighbours")
    totals = dict(described.select(F.inline("found")).groupBy("context").agg(F.sum("near")).collect())
    share = np.array([totals.get(i, 0) for i in range(len(contexts))], float) ** 0.75  # lifts rare contexts, which say more
    share /= max(share.sum(), 1.0)
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (len(contexts), DIM))

    @F.pandas_udf("array<double>")
    def projected(contexts_met: pd.Series, counts: pd.Series) -> pd.Series:
        out = []
        for at, near in zip(contexts_met, counts):
            if at is None:
                out.append(None)
                continue
            n = np.asarray(near, float)
            surprise = np.log(n / n.sum() / share[at])
            out.append(np.rint(np.maximum(surprise, 0) * WEIGHT_STEPS) @ signs[at])
        return pd.Series(out)

    sums = described.withColumn("sum", projected("found.context", "found.near"))
    return _with_fallback(sums, "word", "sum").select("word", "texts", "embedding")


def _with_fallback(df: DataFrame, text_col: str, vec_col: str) -> DataFrame:
    """``embedding``: the vector at unit length, or one from the text's letters where it is NULL or zero."""
    usable = F.coalesce(F.exists(vec_col, lambda x: x != 0), F.lit(False))
    learned = F.when(usable, scale_elements(vec_col, l2_norm(vec_col)).cast("array<float>"))
    return embed(df.withColumn("_learned", learned), text_col, "_letters", dim=DIM) \
        .withColumn("embedding", F.coalesce("_learned", "_letters")).drop("_learned", "_letters")


def encode_texts(df: DataFrame, id_col: str, text_col: str, encoder: DataFrame) -> DataFrame:
    """``df`` with ``embedding``: the mean of its words' vectors at unit length.

    Rare words count more.  A text of unseen words alone gets a vector from
    its letters.  ``id_col`` must be unique.
    """
    words = df.select(id_col, F.explode(text_words(F.col(text_col))).alias("word")).groupBy(id_col, "word").count()
    known = words.join(encoder, "word").withColumn("weight", F.col("count") / F.sqrt("texts"))
    means = (known.groupBy(id_col).agg(Summarizer.mean(array_to_vector("embedding"), F.col("weight")).alias("_mean"))
             .withColumn("_mean", vector_to_array("_mean")))
    return _with_fallback(df.join(means, id_col, "left"), text_col, "_mean").drop("_mean")
