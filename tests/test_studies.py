"""End-to-end studies checked by their laws and by brute force over the files they write."""

from __future__ import annotations

import glob
import math
import os
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from martkit.plans import layout, reports
from martkit.plans._tables import read_table, table_path


def test_metrics_study_laws(spark, sf01):
    profile = {r.str_val: r for r in layout.metrics_generate_profile_job(spark, sf01).collect()}
    n = read_table(spark, sf01, "metric_rows").count()
    assert sorted(profile) == list("ABCDEF")
    assert sum(r.rows_cnt for r in profile.values()) == n
    shares = {"A": 0.1746, "B": 0.1746, "C": 0.1746, "D": 0.1746, "E": 0.1513, "F": 0.1502}
    for letter, p in shares.items():
        r = profile[letter]
        assert abs(r.rows_cnt / n - p) <= 4 * math.sqrt(p * (1 - p) / n)
        assert r.uniq_int_val <= 999 and (r.rows_cnt <= 3000 or r.uniq_int_val >= 900)
        assert abs(r.avg_int_val - 500) <= 4 * 288.4 / math.sqrt(r.rows_cnt)


def test_preview_rows_come_from_the_table(spark, sf01):
    preview = reports.table_preview_job(spark, sf01)
    rows = preview.collect()
    staged = read_table(spark, sf01, "title_staging").select("show_id", "title", "country")
    assert len(rows) == min(10, staged.count()) and preview.columns == ["show_id", "title", "country"]
    assert preview.exceptAll(staged).count() == 0


def _brute_rows_read(path: str, keep) -> int:
    total = 0
    local = urlparse(path).path or path
    files = [local] if os.path.isfile(local) else glob.glob(os.path.join(local, "**", "*.parquet"), recursive=True)
    for f in files:
        meta = pq.ParquetFile(f).metadata
        idx = {meta.schema.column(i).path: i for i in range(meta.num_columns)}
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            stats = {c: group.column(i).statistics for c, i in idx.items()}
            if keep({c: (str(s.min), str(s.max)) for c, s in stats.items() if s is not None and s.has_min_max}):
                total += group.num_rows
    return total


def test_layout_study_agrees_with_brute_force(spark, sf01):
    report = {r.layout: r for r in layout.person_layout_job(spark, sf01).collect()}
    assert set(report) == {"person_base", "person_opt", "person_codec"}
    rows = read_table(spark, sf01, "person_rows").count()
    assert all(r.rows == rows for r in report.values())
    assert len({(r.q1_result_rows, r.q1_male, r.q1_female, r.q2_result_rows, r.q2_male, r.q2_female) for r in report.values()}) == 1
    assert next(iter(report.values())).q2_male is not None
    assert report["person_opt"].q2_rows_read < report["person_base"].q2_rows_read
    assert report["person_codec"].compressed_bytes < report["person_opt"].compressed_bytes

    def q2(stats):
        region, married = stats.get("region"), stats.get("is_marital")
        ok_region = region is None or region[0] <= "80" <= region[1]
        ok_married = married is None or married[0] <= "1" <= married[1]
        return ok_region and ok_married

    base = table_path(sf01, "person_rows")
    assert report["person_base"].q2_rows_read == _brute_rows_read(base, q2)
