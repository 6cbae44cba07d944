"""The table-folder layout: one Parquet table per name, ``<folder>/<name>.parquet``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martkit.session import work_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fresh_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new database name and a new folder for it under the session's checkpoint root."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    return name, work_path(spark, name)


def sort_columns(order):
    """Columns for ``orderBy`` from ``(name, ascending)`` pairs."""
    from pyspark.sql import functions as F

    return [F.col(name).asc() if ascending else F.col(name).desc() for name, ascending in order]


def store_and_return(df: DataFrame, name: str, order, database: str | None, mode: str, label: str) -> DataFrame:
    """Store ``df`` as mart ``name`` (in a new database when none is given) and return it in mart order."""
    from martkit.sources.tables import materialize_mart

    spark = df.sparkSession
    location = None
    if database is None:
        database, location = fresh_database(spark, label)
    stored = materialize_mart(df, name, mode=mode, database=database, location=location)
    return stored.orderBy(*sort_columns(order))


def store_marts_together(builds, source: DataFrame, database: str, location: str | None, mode: str = "replace") -> DataFrame:
    """Build and store several independent marts from one source at once; report ``(mart, rows_cnt)``.

    The marts share no work, so their jobs are submitted from parallel threads of the one session and
    run side by side on the cluster; the row counts are read from the stored tables.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import functions as F

    from martkit.sources.tables import ensure_database, materialize_mart

    ensure_database(source.sparkSession, database, location)

    def store(item):
        name, build = item
        return name, materialize_mart(build(source), name, mode=mode, database=database, location=location)

    with ThreadPoolExecutor(max_workers=max(1, len(builds))) as pool:
        stored = list(pool.map(store, builds.items()))
    counts = [df.agg(F.count(F.lit(1)).alias("rows_cnt")).select(F.lit(name).alias("mart"), "rows_cnt") for name, df in stored]
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    from martkit.operators._ordering import sort_bounded

    return sort_bounded(report, "mart")
