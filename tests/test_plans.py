"""Physical plans: filters reach the scan, aggregations combine before shuffles, top-k stays a top-k."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from martkit.operators import cohorts
from martkit.operators.layout import write_month_partitioned
from martkit.plans._tables import read_table


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return str(df._jdf.queryExecution().explainString(mode))


def test_cohort_filters_are_pushed_and_columns_pruned(spark, sf001):
    text = plan_text(cohorts.cohort_counts_by_region(read_table(spark, sf001, "person_rows")))
    assert "GreaterThanOrEqual(date_birth,2000-01-01)" in text
    assert "In(region, [20,25,43,59])" in text
    assert "ReadSchema: struct<region:string,date_birth:date,gender:smallint>" in text
    text = plan_text(cohorts.married_cohort_counts(read_table(spark, sf001, "person_rows")))
    assert "EqualTo(is_marital,1)" in text


def test_month_filter_prunes_partitions(spark, scratch):
    rows = [(i, dt.datetime(2025, 10 + i % 3, 5)) for i in range(30)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp")
    stored = write_month_partitioned(df, os.path.join(scratch, "m"), "ts", ("k",))
    text = plan_text(stored.where(F.col("month") == 202511))
    assert "PartitionFilters: [isnotnull(month" in text and "(month#" in text
    assert stored.where(F.col("month") == 202511).count() == 10


def test_month_partitioned_timestamps_carry_statistics(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    rows = [(i, dt.datetime(2025, 11, 1) + dt.timedelta(minutes=i)) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp")
    path = os.path.join(scratch, "m")
    stored = write_month_partitioned(df, path, "ts", ("ts",))
    meta = pq.ParquetFile(glob.glob(os.path.join(path, "month=*", "*.parquet"))[0]).metadata
    names = [meta.schema.column(i).path for i in range(meta.num_columns)]
    column = meta.schema.column(names.index("ts"))
    assert column.physical_type == "INT64" and column.logical_type.type == "TIMESTAMP"
    assert meta.row_group(0).column(names.index("ts")).statistics.has_min_max
    text = plan_text(stored.where(F.col("ts") < F.lit(dt.datetime(2025, 11, 1, 1))))
    assert "LessThan(ts," in text
