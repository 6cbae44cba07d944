"""Updates of stored tables, each run twice: merged exports, new persons, and the report on stale marts."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pytest

from martkit.operators.counts import multiset_difference

DIALECT = {"sep": ";", "escape": '"', "multiline": True, "null_value": ""}


@pytest.mark.parametrize("left, right", [([], []), ([(1, None)], []), ([(1, None), (1, None), (2, 0.5)], [(1, None), (2, 0.25), (2, 0.25)])])
def test_difference_of_multisets(spark, left, right):
    frame = lambda rows: spark.createDataFrame(rows, "a int, b double")
    a, b = Counter(left), Counter(right)
    assert tuple(multiset_difference(frame(left), frame(right)).first()) == (len(left), len(right), (b - a).total(), (a - b).total())
