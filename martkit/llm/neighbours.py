"""Near-duplicate embeddings by the reference points that lie nearest to them.

Every vector is described by its nearest reference points in order. Vectors that point nearly the same way
share most of them, so a vector is filed in one list for each pair of its points, and two vectors meet exactly
if they share at least two. Those that meet are compared in full. A pair that meets in several lists counts in
one only, that of the two lowest points they share, so links are counted without writing down pairs.

Long lists are cut into blocks and every two blocks compared in a task of their own. Their sizes never change
what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm._common import read_table, stored
from martkit.llm.components import connected_components
from martkit.llm.whitening import matrix, whole_vectors

LEAST_COSINE = 0.95
#: Reference points, chosen from up to ``SAMPLE`` distinct vectors, none of which are closer than ``APART``.
REFERENCES, SAMPLE, APART = 512, 4096, 0.8
#: How many of the nearest points describe a vector. With two shared, 99.3% of pairs at a cosine of 0.95 meet and 99.9% at 0.98.
NEAREST = 6
BLOCK = 1024


def reference_points(vectors: DataFrame, count: int = REFERENCES, sample: int = SAMPLE) -> np.ndarray:
    """Up to ``count`` unit vectors, well apart, from a fixed pseudo-random sample of the column ``vector``."""
    drawn = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(sample).toArrow().column("vector").combine_chunks()
    points = _unit(matrix(drawn, np.float64))
    chosen = np.zeros(len(points), dtype=bool)
    near = np.zeros(len(points), dtype=bool)
    for n, point in enumerate(points):
        if not near[n] and chosen.sum() < count:
            chosen[n] = True
            near |= points @ point > APART
    return points[chosen]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)  # so that no square is too large or small
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_points(vectors: np.ndarray, points: np.ndarray, nearest: int = NEAREST) -> np.ndarray:
    """The numbers of each vector's nearest points, nearest first; of equally near ones the lower."""
    return np.argsort(-np.round(_unit(vectors) @ points.T, 12), axis=1, kind="stable")[:, :nearest]


def _described(nodes: DataFrame, points: np.ndarray, nearest: int) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.sort(nearest_points(matrix(batch.column(2), np.float64), points, nearest), axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found))], [*batch.schema.names, "points"])

    return nodes.mapInArrow(of_batches, f"node long, copies long, vector {nodes.dtypes[2][1]}, points array<int>")


def _meetings(described: DataFrame, nearest: int, block: int) -> DataFrame:
    """``(low, high, block_a, block_b, members)``: per list and two of its blocks, the vectors filed there; lists of one are left out.

    Sizes are kept for pairs of reference points, whose number is fixed, so that table is small enough to broadcast.
    """
    pairs = F.array(*(F.struct(F.col("points")[a].alias("low"), F.col("points")[b].alias("high")) for a, b in combinations(range(nearest), 2)))
    filed = described.select("node", "copies", "vector", "points", F.explode(pairs).alias("list"))
    sizes = described.select(F.explode(pairs).alias("list")).groupBy("list").count().where("count > 1")
    filed = filed.join(F.broadcast(sizes), "list").withColumn("blocks", F.ceil(F.col("count") / block).cast("int"))
    filed = filed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    filed = filed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    member = F.struct("node", "copies", "block", "points", "vector")
    return filed.groupBy("list", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b")).agg(F.collect_list(member).alias("members"))


def _first_of_each_group(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is linked to, directly or through others."""
    first = np.full(len(close), -1)
    for start in range(len(close)):
        new = np.array([start]) if first[start] < 0 else np.empty(0, int)
        while len(new):
            first[new] = start
            new = np.flatnonzero(close[new].any(axis=0) & (first < 0))
    return first


def _links(meetings: DataFrame, least_cosine: float) -> DataFrame:
    """``(node, links, first)`` per meeting and vector linked there: the vectors it is linked to, copies counted, and one node of its group."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                low, high = (batch.column(0).field(name)[n].as_py() for name in ("low", "high"))
                members = batch.column(3).slice(n, 1).flatten()
                node, copies, block = (members.field(name).to_numpy() for name in ("node", "copies", "block"))
                vectors = _unit(matrix(members.field("vector"), np.float64))
                close = vectors @ vectors.T >= least_cosine
                np.fill_diagonal(close, False)
                if len(set(block.tolist())) > 1:
                    close &= block[:, None] != block  # a block is compared with itself in its own meeting
                linked = np.flatnonzero(close.any(axis=1))
                if not len(linked):
                    continue
                close = close[np.ix_(linked, linked)]
                points = matrix(members.field("points"), np.int64)[linked]
                lower = np.zeros((len(linked), high + 1), dtype=np.float32)  # their points below the list's higher one, without its lower
                row, column = np.nonzero((points < high) & (points != low))
                lower[row, points[row, column]] = 1
                counted = close & (lower @ lower.T == 0)
                yield pa.RecordBatch.from_pydict({"node": node[linked], "links": counted @ copies[linked], "first": node[linked][_first_of_each_group(close)]})

    return meetings.mapInArrow(of_batches, "node long, links long, first long")


def near_duplicate_vectors(
    spark: SparkSession, rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    least_cosine: float = LEAST_COSINE, references: int = REFERENCES, nearest: int = NEAREST, block: int = BLOCK,
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row: how many other rows are linked to it, and the smallest id it can reach.

    Rows are linked when the cosine of their vectors, in double precision, is ``least_cosine`` or more and they
    share two of their nearest reference points; copies are always linked. ``kept`` marks the row that stands for its
    group. Vectors that are null, empty, zero or have null or non-finite entries, or another length than most,
    link with nothing and keep their own id. Repeated rows count as further vectors. A row without id takes
    part and has its group's smallest id, null if none has one. Other columns are not read; an empty table
    gives an empty one.
    """
    rows = rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    valid, _ = whole_vectors(rows, "vector")
    valid = valid.where(F.exists("vector", lambda c: c != 0))
    distinct = valid.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    nodes = stored(spark, distinct.select(F.monotonically_increasing_id().alias("node"), "copies", "vector", "first_id"), "vectors")
    points = reference_points(nodes, references)
    if len(points) == 1:  # all vectors lie around it: with any second point they meet
        points = np.vstack([points, -points])
    links = nodes.limit(0).select("node", F.col("node").alias("links"), F.col("node").alias("first"))
    if len(points):
        nearest = min(nearest, len(points))
        described = stored(spark, _described(nodes.select("node", "copies", "vector"), points, nearest), "described")
        links = stored(spark, _links(_meetings(described, nearest, block), least_cosine), "links")
    groups = connected_components(spark, links.select(F.col("node").alias("a"), F.col("first").alias("b")))
    named = nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
    named = named.select("vector", "first_id", "copies", "links", F.coalesce("component", "node").alias("group"))
    names = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = named.join(names, "group").select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    result = rows.join(found, "vector", "left")
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark, read_table(spark, tables_dir, "embeddings"))
