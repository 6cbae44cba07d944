"""The stages in turn, on stored documents and on rows with missing values."""

from __future__ import annotations

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizer folder")


def test_stages_keep_clean_documents_and_their_columns(spark, sf01):
    from martkit.llm._common import stored

    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    foreign = "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 9  # stands for a language without labels
    docs = docs.union(spark.createDataFrame([(-1, foreign, None, None, len(foreign))], docs.schema))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    before, columns = {r.doc_id for r in docs.collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf01), "stage")
        assert docs.columns == columns
        rows = docs.collect()
        after = {r.doc_id for r in rows}
        assert after <= before and len(rows) == len(after)
        if name in ("language", "quality"):
            clean = {i for i in before if labels.get(i) == 1}
            assert len(clean & after) >= 0.97 * len(clean), name
            assert len(after) < len(before) and -1 not in after
        assert all(r.n_chars == len(r.text) for r in rows) or name == "language"
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == before


def test_stages_take_missing_values_and_empty_tables(spark):
    words = " ".join(f"word{n}" for n in range(40))
    rows = [(1, words, "en", None, 9), (1, words, "en", None, 9), (None, words, None, "s", None), (2, None, None, None, None), (None, None, None, None, None), (3, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, "").collect()
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs.where("length(text) > 0"), "").collect()] == [1]


def test_columns_named_like_those_of_the_operators_stay(spark):
    words = " ".join(f"word{n}" for n in range(400))
    names = ["quality", "kept", "n_bytes", "n_removed", "n_spans", "row", "new_text", "document_key", "component_id", "fingerprint"]
    docs = spark.createDataFrame([(1, words, *range(10)), (2, words[::-1], *range(10))], ["doc_id", "text", *names])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == sorted(map(tuple, docs.collect()))
