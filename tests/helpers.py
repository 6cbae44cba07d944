"""Comparison helpers: Spark results against DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return norm_rows([tuple(r) for r in df.collect()])


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, f"{x:.6g}"))
        else:
            out.append((2, str(x)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_match(got: list[tuple], exp: list[tuple], ordered: bool) -> bool:
    if len(got) != len(exp):
        return False
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    return all(len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)) for g, e in zip(got, exp))


def assert_same(df, sql: str, tables_dir: str, ordered: bool = False):
    """The DataFrame holds the rows the reference SQL returns: same columns, same multiset (or same order)."""
    cols, expected = duck_rows(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    exp = norm_rows(expected)
    if not rows_match(got, exp, ordered):
        diff_got = [r for r in got if r not in exp][:5]
        diff_exp = [r for r in exp if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; only ours: {diff_got}; only expected: {diff_exp}")
