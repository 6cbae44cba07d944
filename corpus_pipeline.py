"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read again, so a lost executor costs
no finished stage. All but the last return the columns they are given, further ones included, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm._common import read_table, stored
from martkit.llm.bpe import tokenizer_definition
from martkit.llm.language import predicted, train
from martkit.llm.packing import packed_texts
from martkit.llm.quality import judged
from martkit.llm.repeats import remove_repeats
from martkit.llm.simhash import near_duplicates


def _set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all columns but the text in ``row``, where no operator's own columns can replace them."""
    return docs.select("doc_id", "text", F.struct(*(name for name in docs.columns if name != "text")).alias("row"))


def _with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents set aside in ``row`` with another text, and with its length in ``n_chars`` if there is such a column."""
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return rows.select("row", text.alias("new_text")).select(*(new.get(name, F.col("row")[name]).alias(name) for name in columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; those without letters or in none of the labelled languages go."""
    return docs.where(predicted(F.col("text"), train(docs))["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are short, repetitive or lose too much that way."""
    return _with_text(judged(_set_aside(docs)).where("quality.kept"), F.col("quality.cleaned"), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of equal rows.

    Of a group without any id, one document stays too.
    """
    missing = F.col("doc_id").isNull()
    # Sorts documents without id last and tells them apart by their text.
    key = F.struct(
        missing.alias("missing"), F.coalesce("doc_id", F.lit("0").cast(docs.schema["doc_id"].dataType)).alias("id"),
        F.when(missing, F.xxhash64("text")).otherwise(F.lit(0).cast("long")).alias("text_hash"),
    )
    name = max(docs.columns, key=len) + "_key"  # longer than every name in use
    keyed = docs.withColumn(name, key)
    found = near_duplicates(spark, keyed, name)
    first = found.where(F.col(name) == F.col("component_id")).select(name).distinct()
    return keyed.join(first, name, "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too; characters cut in part go, and so do documents left empty."""
    text = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit("")))
    return _with_text(remove_repeats(_set_aside(docs)).where("n_removed < n_bytes"), whole, docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048; the tokenizer's folder is named by ``TOKENIZER_DIR``."""
    return packed_texts(spark, docs, tokenizer_definition(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
