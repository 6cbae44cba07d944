"""Rewrites keep rows and honour layout rules; storage figures agree with PyArrow's reading of the footers."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martkit.operators import layout
from martkit.session import session_conf
from martkit.sources.tables import append_rows, materialize_mart, overwrite_table

PERSON_SCHEMA = "id decimal(20,0), region string, date_birth date, gender smallint, is_marital smallint, dt_create timestamp"


@pytest.fixture()
def person_table(spark, scratch):
    """Made-up register rows with repeats, stored sorted by birth date in several files."""
    stamp = dt.datetime(2025, 12, 14, 19, 5)
    rows = []
    for i in range(6000):
        rows.append((decimal.Decimal(i * 7919 % 10007), str(20 + i % 70), dt.date(1990, 1, 1) + dt.timedelta(days=i % 5000), i % 2, (i // 7) % 2, stamp))
    rows += rows[:25]
    path = os.path.join(scratch, "persons")
    spark.createDataFrame(rows, PERSON_SCHEMA).orderBy("date_birth").repartition(4).write.parquet(path)
    return path


def _files(path):
    return sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))


def _most_tasks(spark, group, action):
    """The number of tasks in the largest stage of what ``action`` runs."""
    spark.sparkContext.setJobGroup(group, group)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    return max(stage.numTasks for stage in stages if stage)


@pytest.fixture()
def small_files(spark, scratch):
    """Sixty-four files of a few rows each, in one month."""
    path = os.path.join(scratch, "small")
    spark.range(640).withColumn("month", F.lit(202512)).repartition(64).write.partitionBy("month").parquet(path)
    return path


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_recluster_keeps_rows_sorts_files_and_bounds_row_groups(spark, scratch, person_table):
    dst = os.path.join(scratch, "opt")
    out = layout.recluster_table(spark, person_table, dst, ("region", "is_marital", "date_birth"), rows_per_group=500, target_bytes=20_000)
    assert _same_rows(out, spark.read.parquet(person_table))
    files = _files(dst)
    assert len(files) > 1
    keys = []
    for f in files:
        meta = pq.ParquetFile(f).metadata
        assert all(meta.row_group(i).num_rows <= 500 for i in range(meta.num_row_groups))
        t = pq.read_table(f, columns=["region", "is_marital", "date_birth"]).to_pylist()
        k = [(r["region"], r["is_marital"], r["date_birth"]) for r in t]
        assert k == sorted(k)
        keys.append((k[0], k[-1]))
    keys.sort()
    assert all(prev[1] <= nxt[0] for prev, nxt in zip(keys, keys[1:]))


def test_rewrites_refuse_overlapping_paths_before_writing(spark, scratch, person_table):
    before = _files(person_table)
    for dst in (person_table, os.path.join(person_table, "inner")):
        with pytest.raises(ValueError):
            layout.recluster_table(spark, person_table, dst, ("region",))
        with pytest.raises(ValueError):
            layout.recompress_table(spark, person_table, dst, ("region",))
        with pytest.raises(ValueError):
            layout.compact_table(spark, person_table, dst, ("region",))
    assert _files(person_table) == before


def test_recompress_uses_zstd_and_delta_encodings(spark, scratch, person_table):
    dst = os.path.join(scratch, "codec")
    out = layout.recompress_table(
        spark, person_table, dst, ("region", "is_marital", "date_birth"),
        delta=("date_birth", "gender", "is_marital", "dt_create"), dictionary=("region",),
    )
    assert _same_rows(out, spark.read.parquet(person_table))
    meta = pq.ParquetFile(_files(dst)[0]).metadata
    names = [meta.schema.column(i).path for i in range(meta.num_columns)]
    chunk = lambda name: meta.row_group(0).column(names.index(name))
    assert chunk("region").compression == "ZSTD"
    assert "DELTA_BINARY_PACKED" in chunk("date_birth").encodings
    assert "DELTA_BINARY_PACKED" in chunk("dt_create").encodings
    assert any("DICTIONARY" in e for e in chunk("region").encodings)
    assert meta.schema.column(names.index("dt_create")).logical_type.type == "TIMESTAMP"


def test_mart_modes(spark, scratch):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "k int, v string")
    for mode, expected in (("if_absent", [(1, "x")]), ("replace", [(2, "y"), (3, "z")]), ("schema_only", [])):
        db, loc = f"marts_{mode}", os.path.join(scratch, mode)
        materialize_mart(a, "m", database=db, location=loc)
        stored = materialize_mart(b, "m", mode=mode, database=db, location=loc)
        assert sorted(tuple(r) for r in stored.collect()) == expected
        assert stored.columns == ["k", "v"]
    with pytest.raises(ValueError):
        materialize_mart(a, "m", mode="upsert", database="marts_if_absent")


def test_overwrite_refuses_its_own_input_and_append_fills_defaults(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([(1, dt.datetime(2020, 1, 1))], "k bigint, made timestamp").write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(ValueError):
        overwrite_table(df, path)
    assert spark.read.parquet(path).count() == 1
    stamp = dt.datetime(2025, 12, 14, 19, 30)
    before = set(_files(path))
    extra = spark.createDataFrame([(2,), (2,)], "k int")
    out = append_rows(extra, path, defaults={"made": stamp})
    assert sorted((r.k, r.made) for r in out.collect()) == [(1, dt.datetime(2020, 1, 1)), (2, stamp), (2, stamp)]
    assert before <= set(_files(path))
    assert dict(out.dtypes)["k"] == "bigint"


def test_rewrites_never_replace_an_existing_target(spark, scratch, person_table):
    dst = os.path.join(scratch, "taken")
    spark.createDataFrame([(1,)], "k int").write.parquet(dst)
    before = _files(dst)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        layout.recluster_table(spark, person_table, dst, ("region",))
    assert _files(dst) == before and spark.read.parquet(dst).count() == 1


def test_compaction_keeps_a_null_partition(spark, scratch):
    rows = [(i, None if i % 4 == 0 else 202500 + i % 3) for i in range(40)]
    src = os.path.join(scratch, "src")
    spark.createDataFrame(rows, "k bigint, month int").repartition(5).write.partitionBy("month").parquet(src)
    out = layout.compact_table(spark, src, os.path.join(scratch, "dst"), ("k",))
    assert _same_rows(out, spark.read.parquet(src))
    assert out.where(F.col("month").isNull()).count() == 10


def test_tasks_of_a_compaction_read_many_small_files_each(spark, scratch, small_files):
    out = os.path.join(scratch, "merged")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        assert _most_tasks(spark, "compaction", lambda: layout.compact_table(spark, small_files, out, ("id",))) <= 64 / 6
    assert _same_rows(spark.read.parquet(out), spark.read.parquet(small_files))
