"""Rewrites, reports and streams keep every row, whatever files, partitions and arrival times look like."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from martkit.operators.layout import WRITE_CONF, compact_table
from martkit.session import session_conf
from martkit.sources.tables import append_rows


def test_appending_a_misspelt_column_fails(spark, scratch):
    spark.range(3).withColumn("name", F.lit("a")).write.parquet(f"{scratch}/t")
    with pytest.raises(ValueError, match="nmae"):
        append_rows(spark.range(1).withColumn("nmae", F.lit("b")), f"{scratch}/t")


def test_overlapping_settings_are_restored(spark):
    key, inside, leave = next(iter(WRITE_CONF)), threading.Event(), threading.Event()
    before = spark.conf.get(key, None)

    def hold():
        with session_conf(spark, WRITE_CONF):
            inside.set()
            leave.wait(20)

    other = threading.Thread(target=hold)
    with session_conf(spark, WRITE_CONF):
        other.start()
        inside.wait(20)
    assert spark.conf.get(key) == WRITE_CONF[key]
    leave.set()
    other.join()
    assert spark.conf.get(key, None) == before
