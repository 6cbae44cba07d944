"""The command line lists the jobs and runs one over a tables folder."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> str:
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run([sys.executable, "-m", "martkit", *args], cwd=ROOT, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_run_writes_a_job_result(sf001, scratch):
    out = os.path.join(scratch, "counts")
    _run("run", "copy_row_counts", sf001, "--output", out)
    import pyarrow.parquet as pq

    table = pq.read_table(out)
    assert table.column_names == ["host", "rows_cnt"] and table.num_rows >= 1
