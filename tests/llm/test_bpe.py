"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer folder")


def odd_texts():
    """Made-up words, scripts, control characters and the strings of special tokens."""
    rng = random.Random(3)
    parts = ["aaaa", "aaa", "the", "ing", "É", "é", "ß", "İ", "ΑΣ", "Σ", "日本", "‍", "🙂", "1", "23", "'s", "'", "</w>", "<|endoftext|>", "<|startoftext|>", "<|", "\t", "\x1c", "\xa0", "\x85", "\n", " ", " ", "-", "zx", "q"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(3000)]


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return len(ids), " ".join(map(str, ids)), decoded


def test_texts_encode_and_decode_like_the_library(sf01):
    import pyarrow.parquet as pq

    tokenizer = Tokenizer.from_file(PATH)
    texts = odd_texts() + ["", " ", "\n\n"] + pq.read_table(f"{sf01}/documents.parquet", columns=["text"])["text"].to_pylist()[:300]
    codec = bpe.TextCodec(bpe.tokenizer_definition(PATH))
    for text, found in zip(texts, codec.encode(texts), strict=True):
        assert found == expected(tokenizer, text), text[:200]


def test_border_check_agrees_with_merging():
    merger = bpe.WordPieceMerger(bpe.tokenizer_definition(PATH))
    rng = random.Random(5)
    words = ["".join(rng.choices("aaabnthe", k=rng.randrange(1, 12))) for _ in range(5000)]
    assert merger.encode(words) == [merger._merge(word) for word in words]


def test_very_long_words():
    tokenizer, codec, rng = Tokenizer.from_file(PATH), bpe.TextCodec(bpe.tokenizer_definition(PATH)), random.Random(7)
    words = ["".join(rng.choices("aaabnthe", k=n)) for n in (199, 200, 201, 202, 5000, 300_000)] + ["a" * 1001, "ab" * 700 + "é"]
    assert list(codec.encode(words)) == [expected(tokenizer, word) for word in words]


def test_digests_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (None, "Some words", 1), (2, "", 0), (3, "long " * 300_000, 2)], "doc_id long, text string, n_tokens long")
    tokenizer, digest = Tokenizer.from_file(PATH), lambda t: hashlib.sha256(t.encode()).hexdigest()
    found = bpe.encoded_digests(docs, bpe.tokenizer_definition(PATH)).collect()
    wanted = [(r.doc_id, *expected(tokenizer, r.text)) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, found), key=str) == sorted(((i, n, digest(ids), digest(text)) for i, n, ids, text in wanted), key=str)
    assert bpe.encoded_digests(docs.where(F.lit(False)), bpe.tokenizer_definition(PATH)).collect() == []
