"""Ordering of results whose size the call fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sort_bounded(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort a result whose row count is bounded by the call's parameters, not by the data.

    For reports with one row per listed region, pattern, table or segment: the rows are moved into one
    partition and sorted there, which gives the same order as ``orderBy`` without the sampling job of a
    distributed range sort. Never used for results that grow with the data.
    """
    return df.repartition(1).sortWithinPartitions(*cols)
