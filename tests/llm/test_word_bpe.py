"""Word-level BPE against the tokenizers library; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from cabflow.llm import word_bpe
from cabflow.llm.jobs import WORD_TOKENIZER

PATH = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_random_texts_match_the_library(library):
    codec = word_bpe.WordCodec(*word_bpe.read_tokenizer(PATH))
    draw = random.Random(3)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 80)))
             for letters in ("aaabcdeinorsth' .", "aAbe1'<|>éΣσ\n\t🎉日本·̈", "the end of*-=") for _ in range(2000)]
    for ids, expected in zip(codec.encode_batch(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert word_bpe.np.frombuffer(ids, "<u4").tolist() == expected.ids


def test_odd_rows_match_the_library(spark, library):
    texts = [None, "", " \n ", "same", "same", "x" * 30_000, "ab" * 20_000 + "c", "ΑΣ ΣΑΣ İx \x1c\x1d a\x85b ½",
             "Hello, world's <|endoftext|>x <|startoftext|><|ENDOFTEXT|> don't I'LL", "=- " * 5000]
    df = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    tokenizer = word_bpe.read_tokenizer(PATH)
    found = word_bpe.word_token_digests(df.coalesce(1), tokenizer, with_ids=True).collect()
    for row, text in zip(found, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert word_bpe.word_token_digests(df.limit(0), tokenizer).count() == 0
