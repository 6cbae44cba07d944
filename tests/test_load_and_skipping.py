"""Query load minute by minute, and what a time filter reads, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq

from martkit.operators.layout import write_month_partitioned
from martkit.operators.logs import query_digest, query_load_timeline, query_shape

UTC = dt.timezone.utc
LOG_SCHEMA = "event_time timestamp, query_id string, type string, query_duration_ms bigint, memory_usage bigint, query string"


def plain_timeline(rows):
    runs = {r for r in rows if r[2] in ("QueryFinish", "ExceptionWhileProcessing")}
    spans = [(r[0] - dt.timedelta(milliseconds=max(r[3], 0)), r[0], r[4], r[2]) for r in runs]
    found = []
    minute = min((s[0] for s in spans), default=dt.datetime.max.replace(tzinfo=UTC)).replace(second=0, microsecond=0)
    while spans and minute <= max(s[1] for s in spans):
        after = minute + dt.timedelta(minutes=1)
        at_once = lambda t: [s for s in spans if s[0] <= t <= s[1]]
        instants = {minute, *(s[0] for s in spans if minute <= s[0] < after)}  # counts only rise where a run starts
        running = max(len(at_once(t)) for t in instants)
        ended = [s for s in spans if minute <= s[1] < after]
        if running:
            found.append((minute, running, max(sum(s[2] for s in at_once(t)) for t in instants), len(ended), sum(s[3] != "QueryFinish" for s in ended)))
        minute = after
    return found


def test_timeline_of_overlapping_and_touching_runs(spark):
    rng, start = random.Random(4), dt.datetime(2025, 12, 14, 23, 50, tzinfo=UTC)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    rows = [
        (at(60), "touches", "QueryFinish", 60_000, 5, "a"), (at(120), "touches", "QueryFinish", 60_000, 7, "a"),
        (at(9000), "long", "ExceptionWhileProcessing", 8_000_000, 11, "b"), (at(9000), "long", "ExceptionWhileProcessing", 8_000_000, 11, "b"),
        (at(30), "negative", "QueryFinish", -5, 3, "c"), (at(40), "start", "QueryStart", 0, 0, "c"), (at(20_000), "after a gap", "QueryFinish", 1, 2, "d"),
    ]
    rows += [(at(rng.randrange(0, 3_000_000) / 1000), f"q{n}", "QueryFinish", rng.choice([0, 5, 900, 60_000, 200_000]), rng.randrange(100), "e") for n in range(150)]
    for some in (rows, rows[:2], rows[5:6]):
        found = query_load_timeline(spark.createDataFrame(some, LOG_SCHEMA)).collect()
        assert [(r.minute.astimezone(UTC), *tuple(r)[1:]) for r in found] == plain_timeline(some)


def test_query_shapes_and_their_durations(spark):
    shapes = {
        "SELECT  a1, 12.5\n FROM t2 WHERE x = 'it''s' AND y='a\\'b' ": "SELECT a1, ? FROM t2 WHERE x = ? AND y=?",
        "INSERT INTO t VALUES (1, 'a', 2.5),\t(3,'b' , 4)": "INSERT INTO t VALUES (?)",
        "f(1 ,2) + 'open\nend 5": "f(?) + ?", "v_1 -3 '' x": "v_1 -? ? x", "'" + "ab\\'''" * 50_000 + "'": "?", "tail '\\": "tail ?", "": "",
    }
    found = spark.createDataFrame([(q,) for q in shapes], "query string").select("query", query_shape("query").alias("shape")).collect()
    assert {r.query: r.shape for r in found} == shapes
    at = dt.datetime(2025, 12, 14, tzinfo=UTC)
    rows = [(at, f"q{n}", "QueryFinish", n, 0, f"SELECT {n}") for n in range(1, 21)] + [(at, "q1", "QueryFinish", 1, 0, "SELECT 1")]
    rows += [(at, "slow", "ExceptionWhileProcessing", 500, 0, "SELECT x"), (at, "start", "QueryStart", 0, 0, "SELECT x")]
    assert [tuple(r) for r in query_digest(spark.createDataFrame(rows, LOG_SCHEMA)).collect()] == [("SELECT x", 1, 1, 500, 500), ("SELECT ?", 20, 0, 210, 19)]
