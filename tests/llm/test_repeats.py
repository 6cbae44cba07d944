"""Removal of repeated passages against a search through all passages."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm.repeats import LENGTH, equal_passages, remove_repeats


def plain(rows):
    """(id, text) -> kept bytes, removed bytes and spans, by the smallest id of every passage."""
    rows = [(float("inf") if i is None else i, (text or "").encode()) for i, text in rows]
    smallest = {}
    for i, raw in rows:
        for at in range(len(raw) - LENGTH + 1):
            passage = raw[at : at + LENGTH]
            smallest[passage] = min(i, smallest.get(passage, i))
    for i, raw in rows:
        gone = bytearray(len(raw))
        for at in range(len(raw) - LENGTH + 1):
            if smallest[raw[at : at + LENGTH]] < i:
                gone[at : at + LENGTH] = b"\1" * LENGTH
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(gone)))
        yield bytes(c for c, g in zip(raw, gone) if not g), len(raw), sum(gone), spans


@pytest.mark.parametrize("block_bytes, crowded", [(1 << 22, 2000), (3000, 2000), (3000, 1)])
def test_repeats_go_wherever_they_are(spark, block_bytes, crowded):
    rng = random.Random(block_bytes + crowded)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(n) for n in (6, 9, 12, 20, 60)] + ["x" * 80, "ab" * 60]
    texts = [" ".join(rng.choice([prose(rng.randrange(12)), rng.choice(shared)]) for _ in range(rng.randrange(1, 9))) for _ in range(80)]
    texts += texts[:9] + [None, "", "y" * 49, "y" * 50, "y" * 51, "y" * 200, texts[3][:70], texts[4] + "!"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [*zip(ids, texts), (None, texts[0]), (None, "y" * 60), (5, texts[7]), (5, texts[7])]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, block int").withColumn("kept", F.lit("clash"))
    found = {r.block: r for r in remove_repeats(docs, block_bytes=block_bytes, crowded=crowded).collect()}
    assert len(found) == len(rows)
    for n, wanted in enumerate(plain(rows)):
        assert (bytes(found[n].kept), found[n].n_bytes, found[n].n_removed, found[n].n_spans) == wanted, rows[n]


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    found = {r.doc_id: r for r in remove_repeats(docs, block_bytes=50_000).collect()}
    assert [(bytes(found[i].kept), found[i].n_bytes, found[i].n_removed, found[i].n_spans) for i, _ in rows] == list(plain(rows))
    assert remove_repeats(docs.limit(0)).collect() == []


def test_suffix_order_finds_equal_passages_of_periodic_and_nested_texts():
    rng = random.Random(4)
    for _ in range(40):
        base = [bytes(rng.choices(b"ab\0", k=rng.randrange(1, 30))) * 9 for _ in range(3)]
        texts = [(text := rng.choice(base))[rng.randrange(9) :] + text[: rng.randrange(60)] for _ in range(rng.randrange(1, 12))]
        owners = np.array(rng.sample(range(99), len(texts)))
        passages = [(text[at : at + LENGTH], owner) for text, owner in zip(texts, owners) for at in range(len(text) - LENGTH + 1)]
        smallest = {}
        for passage, owner in passages:
            smallest[passage] = min(owner, smallest.get(passage, owner))
        assert equal_passages(texts, owners).tolist() == [smallest[passage] for passage, _ in passages]
