"""Registers of persons: which of the arriving rows are new."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_persons(arrivals: DataFrame, register: DataFrame, key: str = "id") -> DataFrame:
    """One row for each key of ``arrivals`` that ``register`` lacks; of rows that share a key, the smallest.

    Arrivals without a key are left out, as nothing could tell them from a repeated delivery. The keys that
    are known already are looked up first: a few arrivals are then sent to the register's files, and the
    register itself is not shuffled.
    """
    others = [c for c in arrivals.columns if c != key]
    known = register.select(key).join(arrivals.select(key).distinct(), key, "left_semi").distinct()
    unknown = arrivals.where(F.col(key).isNotNull()).join(known, key, "left_anti")
    return unknown.groupBy(key).agg(F.min(F.struct(*others)).alias("row")).select(*(F.col(key) if c == key else F.col("row")[c].alias(c) for c in arrivals.columns))
