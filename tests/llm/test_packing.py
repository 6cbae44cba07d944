"""Packing: every token placed once, nothing overlaps, and few sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from martkit.llm import packing
from martkit.llm.bpe import tokenizer_definition
from tests.llm.test_bpe import odd_texts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer folder")


@pytest.mark.parametrize("kind", ["even", "short", "long", "few", "none", "ties"])
def test_plans_use_every_piece_once_and_waste_little(kind):
    rng, capacity = np.random.default_rng(7), 2048
    lengths = {
        "even": rng.integers(1, 2049, 50_000), "short": np.minimum(2048, rng.geometric(0.004, 50_000)), "long": 2049 - np.minimum(2048, rng.geometric(0.002, 20_000)),
        "few": np.array([2048, 1, 5, 1000, 1048]), "none": np.array([], dtype=int), "ties": np.full(1000, 700),
    }[kind]
    counts = np.bincount(lengths, minlength=capacity + 1)
    plan = packing.packing_plan(counts)
    used = np.zeros_like(counts)
    for pattern, repeats in plan:
        assert sum(pattern) <= capacity and repeats > 0
        np.add.at(used, list(pattern), repeats)
    assert (used == counts).all()
    sequences = sum(n for _, n in plan)
    # no two pieces over half the capacity share a sequence
    least = max(-(-lengths.sum() // capacity), (lengths > capacity / 2).sum(), 500 if kind == "ties" else 0)
    assert sequences <= least * 1.003 + 1


def test_ids_of_odd_texts_are_those_of_the_library():
    tokenizer, texts = Tokenizer.from_file(PATH), odd_texts()
    for text, found in zip(texts, packing.TokenIds(tokenizer_definition(PATH)).encode(texts), strict=True):
        assert np.frombuffer(found, dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packed_pieces_hold_all_tokens(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 5000), (-4, "word " * 2047), (None, "x")], docs.schema)
    docs = docs.union(odd)
    found = packing.packed_texts(spark, docs, tokenizer_definition(PATH)).toPandas()
    tokenizer = Tokenizer.from_file(PATH)
    for doc_id, text in docs.collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        rows = found[found.doc_id.isna() if doc_id is None else found.doc_id == doc_id].sort_values("piece")
        assert rows.piece.tolist() == list(range(len(rows))) and rows.start.tolist() == list(range(0, len(ids), 2048))
        assert rows.ids_crc32.tolist() == [zlib.crc32(ids[at : at + 2048].tobytes()) for at in range(0, len(ids), 2048)]
        assert rows.length.sum() == len(ids)
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        ends = rows.length.cumsum()
        assert rows.offset.tolist() == [0, *ends.tolist()[:-1]] and ends.iloc[-1] <= 2048
    assert packing.packed_texts(spark, docs.limit(0), tokenizer_definition(PATH)).collect() == []
