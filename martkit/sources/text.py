"""Plain text input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.sources._paths import require_input


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every file of a folder (at any depth), one row per line: ``DataFrame[value: string]``.

    Fails before reading when the folder is missing or holds no file, so that no empty result is written.
    """
    require_input(spark, path)
    return spark.read.option("recursiveFileLookup", "true").text(path)
