"""Text embeddings as batch jobs.

``encode_with`` runs an encoder over text as a batch job: an iterator pandas
UDF creates the encoder once per task and encodes whole Arrow batches.  A
pretrained sentence encoder is supplied by the caller as a factory.

``hashing_encoder`` needs no model: every token of the lower-cased text adds
+1 or -1 (by a bit of its 64-bit hash) to one of ``dim`` buckets, and the
vector is scaled to unit length.  Texts that share tokens (a borough, a zone
type) land closer together; equal texts give equal vectors on every run and
every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = regex.compile(r"[\p{L}\p{N}]+")


def hashing_encoder(dim: int = 64) -> Callable[[list[str]], np.ndarray]:
    """Token-hash encoder: each lower-cased token adds +1 or -1 to one of ``dim`` buckets.

    Vectors are divided by (norm + 1e-8); a text without tokens stays zero.
    """

    def encode(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float64)
        for row, text in enumerate(texts):
            for tok in TOKEN_PATTERN.findall((text or "").lower()):
                h = xxhash.xxh64_intdigest(tok.encode("utf-8"))
                out[row, h % dim] += 1.0 if (h >> 32) & 1 == 0 else -1.0
        norms = np.sqrt((out * out).sum(axis=1, keepdims=True))
        return (out / (norms + 1e-8)).astype(np.float32)

    return encode


def hashing_factory(dim: int = 64):
    return lambda: hashing_encoder(dim)


EncoderFactory = Callable[[], Callable[[list[str]], np.ndarray]]


def encode_with(df: DataFrame, text_col: str, out_col: str, factory: EncoderFactory) -> DataFrame:
    """Add ``out_col`` (array<float>) by running ``factory()`` once per task over text batches."""

    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = factory()
        for texts in batches:
            vecs = np.asarray(encoder(texts.fillna("").tolist()), dtype=np.float32)
            yield pd.Series(list(vecs))

    return df.withColumn(out_col, encode(F.col(text_col)))


def embed(df: DataFrame, text_col: str, out_col: str, factory: EncoderFactory | None = None,
          dim: int = 64) -> DataFrame:
    """Pretrained encoder when one is supplied, otherwise the token-hash fallback."""
    return encode_with(df, text_col, out_col, factory or hashing_factory(dim))
