"""Stored tables: preview, overwrite, append, marts and text sinks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.sources._paths import qualified

MART_MODES = ("if_absent", "replace", "schema_only")


def _uri_parts(uri: str) -> tuple[str, str, str]:
    """Scheme, authority and decoded path of a URI, so that ``file:/a`` and ``file:///a`` compare equal."""
    parsed = urlparse(uri)
    return parsed.scheme, parsed.netloc, unquote(parsed.path).rstrip("/")


def reads_path(df: DataFrame, path: str) -> bool:
    """True when the DataFrame reads a file at or below ``path`` (from its own list of input files)."""
    scheme, netloc, target = _uri_parts(qualified(df.sparkSession, path))
    for uri in df.inputFiles():
        s, n, p = _uri_parts(uri)
        if (s, n) == (scheme, netloc) and (p == target or p.startswith(target + "/")):
            return True
    return False


def scan_table(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None, limit: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a stored table, by catalog name or by path, optionally only some columns and at most ``limit`` rows.

    The projection reaches the file scan, so a preview of three columns reads three columns.
    """
    if "/" in source or ":" in source:
        df = spark.read.format(fmt).load(source)
    else:
        df = spark.table(source)
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(int(limit))
    return df


def overwrite_table(df: DataFrame, target: str, partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None) -> DataFrame:
    """Replace all rows of the Parquet table at ``target``; safe to repeat.

    Overwriting a path that the DataFrame itself reads would delete its input halfway, so that is refused.
    Returns the stored table read back.
    """
    if reads_path(df, target):
        raise ValueError(f"refusing to overwrite {target}: the job reads it")
    writer = df.write.mode("overwrite").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Project rows onto a table schema: present columns are cast, omitted ones take a default or null.

    A column or default that the schema lacks is an error, so that a misspelt name loses no values.
    """
    defaults = dict(defaults or {})
    have = set(df.columns)
    if unknown := (have | set(defaults)) - set(schema.fieldNames()):
        raise ValueError(f"the table has no column {', '.join(sorted(unknown))}")
    out: list[Column] = []
    for field in schema.fields:
        if field.name in have:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            value = defaults[field.name]
            expr = value if isinstance(value, Column) else F.lit(value)
            out.append(expr.cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def append_rows(
    df: DataFrame,
    target: str,
    defaults: Mapping[str, Any] | None = None,
    schema: T.StructType | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append rows to the Parquet table at ``target`` without rewriting its existing files.

    Columns missing from ``df`` take their entry in ``defaults`` (for example a creation time) or null; all
    values are cast to the target's types. Duplicates are kept. Returns the whole table read back.
    """
    spark = df.sparkSession
    if schema is None:
        schema = spark.read.parquet(target).schema
    rows = conform(df, schema, defaults)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(schema).parquet(target)


def merged_by_key(stored: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """``newer`` and those rows of ``stored`` whose key it lacks: known keys are replaced, new ones added, others kept.

    All rows of a key are replaced by all that ``newer`` has for it, repeats included. Rows of ``stored``
    without a key stay.
    """
    kept = stored.join(newer.select(key).distinct(), key, "left_anti")
    return kept.select(*stored.columns).unionByName(newer)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database (namespace) if it is absent, at ``location`` when one is given."""
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{clause}")


def materialize_mart(
    df: DataFrame,
    name: str,
    mode: str = "if_absent",
    database: str = "marts",
    location: str | None = None,
) -> DataFrame:
    """Store a result as the table ``database.name`` and return the stored table.

    * ``if_absent``: keep an existing table untouched; create it otherwise.
    * ``replace``: drop and rebuild it from ``df``, so a reload never leaves it stale.
    * ``schema_only``: an empty table with ``df``'s columns, replacing any earlier one.

    The database is created first when missing, at ``location`` if one is given.
    """
    if mode not in MART_MODES:
        raise ValueError(f"mode must be one of {MART_MODES}, not {mode!r}")
    spark = df.sparkSession
    ensure_database(spark, database, location)
    full_name = f"`{database}`.`{name}`"
    if mode == "if_absent":
        df.write.mode("ignore").format("parquet").saveAsTable(full_name)
    elif mode == "replace":
        df.write.mode("overwrite").format("parquet").saveAsTable(full_name)
    else:
        df.limit(0).write.mode("overwrite").format("parquet").saveAsTable(full_name)
    return spark.table(full_name)


def write_key_value_text(df: DataFrame, path: str, key: str = "word", value: str = "cnt") -> None:
    """Write ``key<TAB>value`` lines sorted by key, replacing earlier output.

    The sort is a distributed range sort, so the part files, read in name order, are in key order.
    """
    lines = df.orderBy(F.col(key)).select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
    lines.write.mode("overwrite").text(path)


def write_single_value_text(df: DataFrame, path: str, column: str = "cnt") -> None:
    """Write a one-row result as a one-line text file, replacing an earlier answer."""
    df.select(F.col(column).cast("string").alias("value")).coalesce(1).write.mode("overwrite").text(path)
