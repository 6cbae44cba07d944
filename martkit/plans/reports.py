"""Jobs over the register, metric, copy and query-log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import arrivals, cohorts, counts, logs, metrics, words
from martkit.plans._tables import read_table, table_path
from martkit.session import work_path
from martkit.sources.tables import overwrite_table, scan_table


def cohort_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons born in January 2000 in the four benchmark regions, all columns."""
    return cohorts.filter_cohort(
        read_table(spark, tables_dir, "person_rows"), born_between=cohorts.COHORT_BIRTH_RANGE, regions=cohorts.COHORT_REGIONS
    )


def cohort_counts_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark query one over the person register."""
    return cohorts.cohort_counts_by_region(read_table(spark, tables_dir, "person_rows"))


def married_cohort_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark query two over the person register."""
    return cohorts.married_cohort_counts(read_table(spark, tables_dir, "person_rows"))


def category_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-letter profile of the metric rows."""
    return metrics.category_profile(read_table(spark, tables_dir, "metric_rows"))


def copy_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per copy of the replicated contract-event table."""
    return counts.copy_row_counts(read_table(spark, tables_dir, "contract_copies"))


def table_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each of the eight raw tables, in load order."""
    return counts.table_row_counts([(name, read_table(spark, tables_dir, name)) for name in counts.RAW_TABLES])


def recent_finished_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest finished queries of the query log."""
    return logs.recent_finished_queries(read_table(spark, tables_dir, "query_log"))


def recent_failed_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest failed queries of the query log."""
    return logs.recent_failed_queries(read_table(spark, tables_dir, "query_log"))


def query_run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean measures of the benchmark runs in the query log, per layout and query."""
    return logs.query_run_summary(read_table(spark, tables_dir, "query_log"))


def query_load_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute by minute, how many queries of the log ran at once and how much memory they held."""
    return logs.query_load_timeline(read_table(spark, tables_dir, "query_log"))


def query_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The query log by query shape, literals left out: runs, failures and durations, the most expensive first."""
    return logs.query_digest(read_table(spark, tables_dir, "query_log"))


def table_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most ten rows of three catalogue staging columns."""
    return scan_table(spark, table_path(tables_dir, "title_staging"), columns=("show_id", "title", "country"), limit=10)


def copy_missing_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows each copy of the contract-event table lacks against the fullest copy."""
    return counts.copy_missing_events(read_table(spark, tables_dir, "contract_copies"))


def copy_difference_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact time ranges in which a copy of the contract-event table lacks events, to send only those again."""
    return counts.copy_difference_ranges(read_table(spark, tables_dir, "contract_copies"))


def redelivered_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert batches of the ingest table that repeat rows an earlier batch delivered."""
    return arrivals.redelivered_batches(read_table(spark, tables_dir, "ingest_rows"))


def repaired_copies_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the replicated contract events with every copy brought up to date."""
    repaired = counts.repaired_copies(read_table(spark, tables_dir, "contract_copies"))
    return overwrite_table(repaired, target or work_path(spark, "repaired_copies"))


def word_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word of the text lines: the files that hold it, how often, and the first line."""
    return words.word_index(read_table(spark, tables_dir, "text_lines"))
