"""Table layout: month partitions, re-sorting, compaction and recompression of Parquet tables.

Every rewrite reads the source and writes a **new** path: rewriting a table in place would delete the
files being read, so a target equal to or inside the source is refused, and an existing target is
never replaced. Sorting uses a range shuffle, so each output file covers its own slice of the sort key
and row-group statistics let filters on that key skip data. Timestamps are written as
``TIMESTAMP_MICROS`` so that their statistics are usable too.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import year_month
from martkit.session import session_conf
from martkit.sources._paths import refuse_overlap

TARGET_FILE_BYTES = 128 * 1024 * 1024
WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Opening a small file takes about as long as reading so many bytes. Spark reckons with 4 MiB, which leaves a task only a few files.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(256 * 1024)}


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below a path, from one file-system summary call."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jpath).getLength())


def file_count(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Files needed to hold ``total_bytes`` at ``target_bytes`` each: rounded up, at least one."""
    return max(1, math.ceil(total_bytes / max(1, target_bytes)))


def _sorted_by_range(df: DataFrame, keys: Sequence[str], files: int | None) -> DataFrame:
    """Range-shuffle into ``files`` slices (Spark's shuffle-partition setting when None), each sorted."""
    ranged = df.repartitionByRange(int(files), *keys) if files else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def write_month_partitioned(
    df: DataFrame,
    path: str,
    time_col: str,
    sort_by: Sequence[str],
    month_col: str = "month",
    files: int | None = None,
    mode: str = "errorifexists",
    rows_per_group: int | None = None,
) -> DataFrame:
    """Write ``df`` partitioned by ``yyyyMM`` of ``time_col``, each partition's files sorted by ``sort_by``.

    Rows are range-partitioned on ``(month, *sort_by)``: a month's rows form contiguous, non-overlapping
    files. The number of slices is left to adaptive execution, which coalesces the range shuffle to its
    advisory partition size; pass ``files`` to fix it. By default the target must not exist yet
    (``mode`` takes Spark's save modes). ``rows_per_group`` bounds the row groups, the pieces of a file that a
    filter can skip. Returns the written table.
    """
    spark = df.sparkSession
    out = df.withColumn(month_col, year_month(time_col))
    keys = [month_col, *sort_by]
    options = {"parquet.block.row.count.limit": str(int(rows_per_group))} if rows_per_group else {}
    with session_conf(spark, WRITE_CONF):
        _sorted_by_range(out, keys, files).write.mode(mode).options(**options).partitionBy(month_col).parquet(path)
    return spark.read.parquet(path)


def recluster_table(
    spark: SparkSession,
    src: str,
    dst: str,
    sort_by: Sequence[str],
    rows_per_group: int = 8192,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy a table under a new sort key, with row groups of at most ``rows_per_group`` rows.

    Files cover non-overlapping ranges of the key, so filters on its leading columns skip more. Rows are
    unchanged, repeats included. Refuses a target equal to or inside the source.
    """
    refuse_overlap(spark, src, dst)
    df = spark.read.parquet(src)
    files = file_count(folder_bytes(spark, src), target_bytes)
    with session_conf(spark, WRITE_CONF):
        (
            _sorted_by_range(df, sort_by, files)
            .write.mode("errorifexists")
            .option("parquet.block.row.count.limit", str(int(rows_per_group)))
            .parquet(dst)
        )
    return spark.read.parquet(dst)


#: Most slices of one column are 2 to this power; more would not let a filter on it skip noticeably more.
MOST_SLICE_BITS = 6
BOUNDARY_SAMPLE = 100_000


def _slice_boundaries(df: DataFrame, columns: Sequence[str], slices: int, rows: int) -> dict[str, list]:
    """For each column, values that cut the rows into about equal slices, from a sample of up to ``BOUNDARY_SAMPLE`` rows or so."""
    sample = df.select(*columns).sample(min(1.0, BOUNDARY_SAMPLE / max(rows, 1)), seed=1).toPandas()
    found = {}
    for column in columns:
        values = sorted(value for value in sample[column] if value is not None)
        found[column] = sorted({values[len(values) * n // slices] for n in range(1, slices)}) if values else []
    return found


def _curve_position(boundaries: dict[str, list], bits: int) -> Column:
    """The place of a row on a Z-order curve: the bits of its slice in each column, taken in turn."""
    place = F.lit(0)
    for n, (column, values) in enumerate(boundaries.items()):
        number = functools.reduce(operator.add, ((F.col(column) >= F.lit(value)).cast("int") for value in values), F.lit(0))
        for bit in range(bits):
            place += F.shiftleft(F.shiftright(F.coalesce(number, F.lit(0)), bit).bitwiseAND(1), bit * len(boundaries) + len(boundaries) - 1 - n)
    return place


def cluster_table(
    spark: SparkSession, src: str, dst: str, columns: Sequence[str], rows_per_group: int = 8192, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Copy a table so that a filter on any one of several columns skips most of it.

    Sorting helps filters on the leading column only. Here every column is cut into slices with about equally many
    rows, and rows are sorted along a Z-order curve through the grid of slices, so neighbouring rows are close
    in all columns and each row group covers a small range of each. Rows are unchanged, repeats included; rows
    without a value lie in the first slice. Refuses a target equal to or inside the source.
    """
    refuse_overlap(spark, src, dst)
    df = spark.read.parquet(src)
    rows = df.count()
    bits = min(MOST_SLICE_BITS, max(1, math.ceil(math.log2(max(2, rows / rows_per_group)) / len(columns))))
    place = _curve_position(_slice_boundaries(df, columns, 1 << bits, rows), bits)
    files = file_count(folder_bytes(spark, src), target_bytes)
    with session_conf(spark, WRITE_CONF):
        ranged = _sorted_by_range(df.withColumn("curve_position", place), ["curve_position", *columns], files)
        ranged.drop("curve_position").write.mode("errorifexists").option("parquet.block.row.count.limit", str(int(rows_per_group))).parquet(dst)
    return spark.read.parquet(dst)


def recompress_table(
    spark: SparkSession,
    src: str,
    dst: str,
    sort_by: Sequence[str],
    codec: str = "zstd",
    level: int | None = 3,
    delta: Sequence[str] = (),
    dictionary: Sequence[str] = (),
    rows_per_group: int | None = 8192,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite a table with another codec and per-column encodings, keeping its rows and sort key.

    Columns in ``delta`` have dictionary encoding turned off under the version-2 page format, which makes
    Parquet store integers and dates with ``DELTA_BINARY_PACKED`` (byte arrays with a delta encoding too);
    columns in ``dictionary`` keep dictionary encoding. Refuses a target equal to or inside the source.
    """
    refuse_overlap(spark, src, dst)
    df = spark.read.parquet(src)
    options: dict[str, str] = {"compression": codec}
    if level is not None and codec == "zstd":
        options["parquet.compression.codec.zstd.level"] = str(int(level))
    if delta:
        options["parquet.writer.version"] = "v2"
        for column in delta:
            options[f"parquet.enable.dictionary#{column}"] = "false"
    for column in dictionary:
        options[f"parquet.enable.dictionary#{column}"] = "true"
    if rows_per_group:
        options["parquet.block.row.count.limit"] = str(int(rows_per_group))
    files = file_count(folder_bytes(spark, src), target_bytes)
    with session_conf(spark, WRITE_CONF):
        _sorted_by_range(df, sort_by, files).write.mode("errorifexists").options(**options).parquet(dst)
    return spark.read.parquet(dst)


def partition_sizes(df: DataFrame, partition_col: str) -> list[tuple[object, int, int]]:
    """``(value, bytes, rows)`` of every partition value that has rows, as Spark itself reads them."""
    files = df.groupBy(partition_col, "_metadata.file_path").agg(F.max("_metadata.file_size").alias("size"), F.count(F.lit(1)).alias("rows"))
    sizes = files.groupBy(partition_col).agg(F.sum("size").alias("size"), F.sum("rows").alias("rows"))
    return [(r[0], int(r["size"]), int(r["rows"])) for r in sizes.orderBy(partition_col).collect()]


def compact_table(
    spark: SparkSession,
    src: str,
    dst: str,
    sort_by: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    partition_col: str = "month",
    rows: DataFrame | None = None,
) -> DataFrame:
    """Merge a partitioned table's small files into ``ceil(bytes / target_bytes)`` sorted files per partition.

    One job: for each partition value a range shuffle into its own number of slices, and the slices of all
    partitions side by side (a union keeps its children's partitions apart), so each write task holds one
    slice of one partition and writes exactly one file. Rows are unchanged, duplicates kept. The source is
    read through its root, so a stream-fed table contributes only committed files. The copy's rows are
    counted before it is returned; a difference raises an error. ``rows`` are the source's rows where its root
    alone doesn't give them.
    """
    refuse_overlap(spark, src, dst)
    return compact_rows(spark.read.parquet(src) if rows is None else rows, dst, sort_by, target_bytes, partition_col)


def compact_rows(df: DataFrame, dst: str, sort_by: Sequence[str], target_bytes: int = TARGET_FILE_BYTES, partition_col: str = "month") -> DataFrame:
    """As ``compact_table``, for the rows of any files that Spark has read.

    A union of files' rows must bring the files' ``_metadata`` along as a column, which is not stored.
    """
    spark = df.sparkSession
    with session_conf(spark, SMALL_FILES_CONF):
        sizes = partition_sizes(df, partition_col)
    slices = [_sorted_by_range(df.where(F.col(partition_col).eqNullSafe(F.lit(value))), sort_by, file_count(size, target_bytes)) for value, size, _ in sizes]
    merged = functools.reduce(DataFrame.unionByName, slices) if slices else df.limit(0)
    with session_conf(spark, WRITE_CONF | SMALL_FILES_CONF):
        merged.drop("_metadata").write.mode("errorifexists").partitionBy(partition_col).parquet(dst)
    compacted = spark.read.schema(df.drop("_metadata").schema).parquet(dst)
    expected, found = sum(rows for *_, rows in sizes), compacted.count()
    if found != expected:
        raise RuntimeError(f"the compacted copy {dst} holds {found} rows, its source {expected}; keep the source")
    return compacted
