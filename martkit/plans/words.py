"""Word-count jobs over a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.words import word_count, word_occurrences
from martkit.sources.tables import write_key_value_text, write_single_value_text
from martkit.sources.text import scan_text_lines


def read_key_value_text(spark: SparkSession, path: str) -> DataFrame:
    """``(word, cnt)`` from ``word<TAB>count`` lines (words never hold a tab)."""
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(parts[0].alias("word"), parts[1].cast("bigint").alias("cnt"))


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count every word of the text files in ``input_dir`` and write ``word<TAB>count`` lines sorted by word.

    Stops before writing when the input folder is missing or empty; replaces earlier output. Returns the
    counts as written.
    """
    counts = word_count(scan_text_lines(spark, input_dir))
    write_key_value_text(counts, output_dir, key="word", value="cnt")
    return read_key_value_text(spark, output_dir)


def word_lookup_job(spark: SparkSession, counts_dir: str, word: str, answer_path: str) -> DataFrame:
    """Look one word up in written counts and store its count (0 when absent) as a one-line file."""
    answer = word_occurrences(read_key_value_text(spark, counts_dir), word)
    write_single_value_text(answer, answer_path, column="cnt")
    return spark.read.text(answer_path).select(F.col("value").cast("bigint").alias("cnt"))
