"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm._common import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each pass hangs every node's neighbours on the smallest node seen near it: first those larger than
    the node, then those not larger. The graph turns into one star per component after a number of passes
    that grows with the logarithm of the longest chain. A pass is two aggregations over the links; their
    count never grows, and each pass starts from a written table. Links with a null end are ignored; an
    empty table gives an empty result.
    """
    links = stored(spark, _distinct_links(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")), "links")
    state = _state(links)
    while True:
        links = stored(spark, _hang_smaller(_hang_larger(links)), "links")
        state, before = _state(links), state
        if state == before:
            break
    stars = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.union(centres)


def _distinct_links(links: DataFrame) -> DataFrame:
    """Links as (larger, smaller) node, without loops and repeats."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame):
    """Count and order-free checksum of the links: equal before and after a pass that changes nothing."""
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = links.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low"))
    return _distinct_links(links.join(smallest, links.b == smallest.centre, "left").select("a", F.coalesce("low", "b").alias("b")))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low"))
    return _distinct_links(
        links.join(smallest, links.a == smallest.centre).select(F.col("b").alias("a"), F.col("low").alias("b"))
        .union(smallest.select(F.col("centre").alias("a"), F.col("low").alias("b")))
    )
