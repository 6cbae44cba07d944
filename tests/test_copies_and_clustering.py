"""Ranges in which copies differ, and tables clustered for several filters, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from martkit.operators.counts import copy_difference_ranges, repaired_copies
from martkit.operators.layout import cluster_table

UTC = dt.timezone.utc


def plain_ranges(rows):
    held = {host: Counter(r[1:] for r in rows if r[0] == host) for host, *_ in rows}
    found = []
    for host, own in sorted(held.items()):
        missing = Counter()
        for event in {e for events in held.values() for e in events}:
            missing[event[0].replace(second=0, microsecond=0)] += max(events[event] for events in held.values()) - own[event]
        for minute in sorted(m for m, n in missing.items() if n):
            if found and found[-1][0] == host and found[-1][2] == minute:
                found[-1][3] += missing[minute]
            else:
                found.append([host, minute, minute, missing[minute]])
            found[-1][2] = minute + dt.timedelta(minutes=1)
    return [tuple(r) for r in found]


def test_ranges_in_which_copies_lack_events(spark):
    rng, start = random.Random(8), dt.datetime(2025, 12, 1, 23, 57, tzinfo=UTC)
    events = [(start + dt.timedelta(seconds=rng.randrange(3000)), rng.randrange(3), rng.randrange(3)) for _ in range(400)]
    rows = [(host, *event) for host in "abc" for event in events if rng.random() > {"a": 0, "b": 0.02, "c": 0.3}[host]]
    rows += [("a", *events[0]), ("b", *events[5]), ("b", *events[5])]
    schema = "host string, ts timestamp, contractid long, userid long"
    read = lambda df: [(r.host, r.range_start.astimezone(UTC), r.range_end.astimezone(UTC), r.missing_rows) for r in copy_difference_ranges(df).collect()]
    copies = spark.createDataFrame(rows, schema)
    assert read(copies) == plain_ranges(rows) and max(r[2] - r[1] for r in read(copies)) > dt.timedelta(minutes=5)
    swapped = [("a", start, 1, 1), ("b", start, 1, 2)]  # as many rows, but others
    assert read(spark.createDataFrame(swapped, schema)) == plain_ranges(swapped) and len(plain_ranges(swapped)) == 2
    assert read(repaired_copies(copies)) == [] == read(copies.where("host = 'a'")) == read(copies.limit(0))
