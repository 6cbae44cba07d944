"""Layout and storage jobs: recluster and recompress the person register, month-partition the metric
rows, and measure tables from their footers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.readable import readable_size
from martkit.operators import cohorts, layout, metrics, storage
from martkit.plans._tables import read_table, table_path
from martkit.session import work_path
from martkit.sources.generate import generate_metrics, generate_persons, generate_random_rows

# The register's benchmark sort key and the encodings of its recompressed copy.
PERSON_SORT_KEY = ("region", "is_marital", "date_birth")
PERSON_DELTA_COLUMNS = ("id", "date_birth", "gender", "is_marital", "dt_create")
PERSON_DICTIONARY_COLUMNS = ("region",)
METRIC_SORT_KEY = ("str_val", "int_val")
# What the layout study keeps of each benchmark query's result.
RESULT_MEASURES = ("result_rows", "male", "female")


def recluster_persons(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """The register re-sorted by ``(region, is_marital, date_birth)`` in row groups of 8192 rows."""
    return layout.recluster_table(spark, src, dst, PERSON_SORT_KEY, rows_per_group=8192)


def recompress_persons(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """The re-sorted register rewritten with zstd level 3 and delta encodings for dates and integers."""
    return layout.recompress_table(
        spark, src, dst, PERSON_SORT_KEY, codec="zstd", level=3,
        delta=PERSON_DELTA_COLUMNS, dictionary=PERSON_DICTIONARY_COLUMNS,
    )


def person_table_recluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the person register under the benchmark sort key; return the copy's rows."""
    return recluster_persons(spark, table_path(tables_dir, "person_rows"), work_path(spark, "person_opt"))


def person_table_recompress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recluster, then recompress the person register; return the recompressed copy's rows."""
    opt = work_path(spark, "person_opt")
    recluster_persons(spark, table_path(tables_dir, "person_rows"), opt)
    return recompress_persons(spark, opt, work_path(spark, "person_codec"))


# A filter on birth date alone and one on region alone.
TWO_WAY_FILTERS = {"birth": {"date_birth": ("between", "2000-01-01", "2000-01-31")}, "region": {"region": ("in", ("80",))}}


def person_table_two_way_cluster_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the person register clustered by region and birth date at once, and report what a filter on each reads."""
    target = target or work_path(spark, "persons_clustered")
    layout.cluster_table(spark, table_path(tables_dir, "person_rows"), target, ("region", "date_birth"))
    return storage.skipping_report(spark, target, TWO_WAY_FILTERS)


def compression_savings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored size of the reclustered register before and after recompression, with the share saved."""
    opt, codec = work_path(spark, "person_opt"), work_path(spark, "person_codec")
    recluster_persons(spark, table_path(tables_dir, "person_rows"), opt)
    recompress_persons(spark, opt, codec)
    src = storage.footer_columns(storage.list_data_files(spark, {"person_opt": opt}))
    dst = storage.footer_columns(storage.list_data_files(spark, {"person_codec": codec}))
    return storage.compression_savings(src, dst)


def _q1_predicate() -> dict:
    lo, hi = cohorts.COHORT_BIRTH_RANGE
    return {"date_birth": ("between", lo.isoformat(), hi.isoformat()), "region": ("in", cohorts.COHORT_REGIONS)}


def _q2_predicate() -> dict:
    return {"is_marital": ("in", (1,)), "region": ("in", cohorts.MARRIED_REGIONS)}


def person_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout study of the person register: as stored, reclustered, and recompressed.

    For each layout: files, row groups, compressed bytes, and the rows each benchmark query must read
    after row-group skipping, next to the rows each query returns and the men and women it counts (which
    must agree across layouts).
    Expect reclustering to cut query two's rows read while raising query one's: the sort key serves one
    filter at the other's expense.
    """
    base = table_path(tables_dir, "person_rows")
    opt, codec = work_path(spark, "person_opt"), work_path(spark, "person_codec")
    recluster_persons(spark, base, opt)
    recompress_persons(spark, opt, codec)
    layouts = {"person_base": base, "person_opt": opt, "person_codec": codec}
    files = storage.list_data_files(spark, layouts)
    measures = storage.rows_read_estimate(files, {"q1_rows_read": _q1_predicate(), "q2_rows_read": _q2_predicate()})
    results = []
    for name, path in layouts.items():
        persons = spark.read.parquet(path)
        found = [F.count(F.lit(1)).alias("result_rows"), F.sum("cnt_male").alias("male"), F.sum("cnt_female").alias("female")]
        q1, q2 = (query(persons).agg(F.struct(*found)).scalar() for query in (cohorts.cohort_counts_by_region, cohorts.married_cohort_counts))
        both = spark.range(1).select(F.lit(name).alias("table"), q1.alias("q1"), q2.alias("q2"))
        results.append(both.select("table", *[F.col(f"{q}.{c}").alias(f"{q}_{c}") for q in ("q1", "q2") for c in RESULT_MEASURES]))
    result_rows = results[0]
    for part in results[1:]:
        result_rows = result_rows.unionByName(part)
    report = measures.join(F.broadcast(result_rows), "table")
    return report.select(
        F.col("table").alias("layout"), "files", "row_groups", "rows", "compressed_bytes",
        readable_size("compressed_bytes").alias("compressed"),
        "q1_rows_read", "q2_rows_read", *[f"{q}_{c}" for q in ("q1", "q2") for c in RESULT_MEASURES],
    ).orderBy("layout")


def metrics_month_partition_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the metric rows partitioned by month and sorted by ``(str_val, int_val)``; return them."""
    return layout.write_month_partitioned(
        read_table(spark, tables_dir, "metric_rows"), work_path(spark, "metrics_by_month"), "dt_val", METRIC_SORT_KEY
    )


def metrics_range_skipping_job(spark: SparkSession, tables_dir: str, start: str = "2025-12-01 00:00:00+00:00", end: str = "2025-12-08 00:00:00+00:00") -> DataFrame:
    """Store the metric rows by month in row groups of 8192 rows and report what a filter on one week reads of each month."""
    path = work_path(spark, "metrics_by_month")
    layout.write_month_partitioned(read_table(spark, tables_dir, "metric_rows"), path, "dt_val", METRIC_SORT_KEY, rows_per_group=8192)
    return storage.range_skipping_by_month(spark, path, "dt_val", start, end)


def table_storage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows, row groups and sizes of the register, metric and contract-copy tables."""
    names = ("person_rows", "metric_rows", "contract_copies")
    return storage.table_storage_report(spark, {n: table_path(tables_dir, n) for n in names})


def column_storage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column codec, encodings, sizes and compression rate of the metric table."""
    return storage.column_storage_report(spark, table_path(tables_dir, "metric_rows"), "metric_rows")


def _rows_of(spark: SparkSession, tables_dir: str, name: str) -> int:
    return read_table(spark, tables_dir, name).count()


def generate_persons_job(spark: SparkSession, tables_dir: str, seed: int = 20251214) -> DataFrame:
    """A synthetic register as long as the stored one, in its schema."""
    n = _rows_of(spark, tables_dir, "person_rows")
    schema = read_table(spark, tables_dir, "person_rows").schema
    out = generate_persons(spark, n, seed=seed, as_of="2025-12-14 00:00:00")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def generate_metrics_job(spark: SparkSession, tables_dir: str, seed: int = 20251214) -> DataFrame:
    """Synthetic metric rows as many as the stored ones, in their schema."""
    n = _rows_of(spark, tables_dir, "metric_rows")
    schema = read_table(spark, tables_dir, "metric_rows").schema
    out = generate_metrics(spark, n, seed=seed, as_of="2025-12-14 19:04:12")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def generate_random_rows_job(spark: SparkSession, tables_dir: str, seed: int = 20251214) -> DataFrame:
    """Random wide insert rows (numbers, strings, millisecond times, UUIDs) as many as the stored ingest rows."""
    source = read_table(spark, tables_dir, "ingest_rows")
    schema = source.drop("batch_id", "dt_create").schema
    return generate_random_rows(spark, schema, source.count(), seed=seed)


def metrics_generate_profile_job(spark: SparkSession, tables_dir: str, seed: int = 20251214) -> DataFrame:
    """Generate metric rows, store them month-partitioned and sorted, and profile the stored table per letter."""
    generated = generate_metrics_job(spark, tables_dir, seed=seed)
    stored = layout.write_month_partitioned(generated, work_path(spark, "generated_metrics"), "dt_val", METRIC_SORT_KEY)
    return metrics.category_profile(stored)


# Reference SQL (DuckDB): rewrites keep every row, so their rows are the source's rows.
PERSON_ROWS_SQL = "SELECT id, region, date_birth, gender, is_marital, dt_create FROM person_rows"

METRIC_ROWS_BY_MONTH_SQL = """
SELECT int_val, uuid_val, dt_val, str_val,
       (year(dt_val AT TIME ZONE 'UTC') * 100 + month(dt_val AT TIME ZONE 'UTC'))::INTEGER AS month
FROM metric_rows
"""
