"""Whiten embeddings: centre them, turn them onto their main directions and scale each to unit variance.

The main directions are the leading eigenvectors of the covariance. They are found without building it, by
passes over the stored vectors that multiply it with a few columns. Each round filters the columns with a
Chebyshev polynomial, which keeps directions above the unwanted part of the spectrum and damps that part, then
makes them orthogonal and solves the small problem within their span (Rayleigh-Ritz). It ends when the
remaining error of every wanted direction is down to rounding.

Entries are first put on a grid, as whole multiples of ``1 / GRID``. Counts and sums are then exact and do not
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm._common import read_table, stored

GRID = 256
COMPONENTS = 4
#: Columns filtered together for each wanted direction; more of them need fewer passes.
COLUMNS_EACH = 12
#: A direction counts as found when what the covariance adds to it outside itself is this small a part of its variance.
TOLERANCE = 2e-14
MOST_ROUNDS = 100
MOST_DEGREE = 30
VECTORS_TOGETHER = 8192


class Directions(NamedTuple):
    """Unit eigenvectors as columns, their variances, largest first, and the covariance between them."""

    vectors: np.ndarray
    variances: np.ndarray
    covariance: np.ndarray


def leading_directions(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int = COMPONENTS) -> Directions:
    """Leading eigenvectors of a covariance of ``size`` dimensions that is known only by ``multiply(columns)``.

    Directions without variance are left out, so fewer than ``wanted`` may come back.
    """
    columns = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(size, wanted * COLUMNS_EACH))))[0]
    before = math.inf
    for _ in range(MOST_ROUNDS):
        product = multiply(columns)
        within = columns.T @ product
        variances, turn = np.linalg.eigh((within + within.T) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        columns, product = columns @ turn, product @ turn
        kept = min(wanted, int(np.sum(variances > 1e-12 * max(variances[0], 0))))
        errors = np.linalg.norm(product[:, :kept] - columns[:, :kept] * variances[:kept], axis=0)
        error = (errors / variances[:kept]).max(initial=0)
        at_rounding = errors.max(initial=0) <= 1e-12 * variances[0] and error >= before / 2  # small, and no longer falling
        if error <= TOLERANCE or at_rounding:
            found = columns[:, :kept]
            return Directions(found, variances[:kept], found.T @ product[:, :kept])
        before = error
        columns = np.linalg.qr(_filtered(multiply, columns, product, variances, kept, error))[0]
    raise ArithmeticError(f"directions not found to double precision after {MOST_ROUNDS} rounds; relative error {error:.1e}")


def _filtered(multiply: Callable[[np.ndarray], np.ndarray], columns: np.ndarray, product: np.ndarray, variances: np.ndarray, kept: int, error: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times the columns: small from 0 to their least variance, steep above.

    The degree is what the error left calls for, but stays low enough for the largest direction not to drown the
    smaller ones in its rounding errors.
    """
    half = max(variances[-1], 1e-12 * variances[0]) / 2
    growth = [math.acosh(max(1.0, variance / half - 1)) for variance in (variances[0], variances[kept - 1])]
    needed = math.log(max(error, TOLERANCE) / TOLERANCE * 10) / max(growth[1], 1e-9)
    degree = max(2, math.ceil(min(MOST_DEGREE if error < 0.05 else 8, needed, math.log(1e8) / max(growth[0] - growth[1], 1e-9), 300 / max(growth[0], 1e-9))))
    earlier, latest = columns, product / half - columns
    for _ in range(degree - 1):
        earlier, latest = latest, 2 * (multiply(latest) / half - latest) - earlier
    return latest / np.linalg.norm(latest, axis=0)


def whole_vectors(rows: DataFrame, vector_column: str) -> tuple[DataFrame, int]:
    """``rows`` without those whose vector is null, empty or has null or non-finite entries, and the vectors' length.

    Where vectors differ in length, those of the most frequent length stay (the longest of equally frequent ones).
    """
    whole = rows.where(F.forall(vector_column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf)))
    lengths = whole.groupBy(F.size(vector_column).alias("size")).count().where("size > 0")
    size = next((r["size"] for r in lengths.orderBy(F.desc("count"), F.desc("size")).take(1)), 0)
    return whole.where((F.size(vector_column) == size) & F.lit(size > 0)), size


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1) if len(column) else np.empty((0, 0), kind)


def _packed(vectors: DataFrame) -> DataFrame:
    """``(kind, vectors)``: thousands of vectors in one value, in the smallest type that holds them, quick to read again and again."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, VECTORS_TOGETHER):
                x = matrix(batch.column(0).slice(at, VECTORS_TOGETHER), np.int64)
                kind = next((k for k in ("i2", "i4") if np.iinfo(k).min <= x.min() and x.max() <= np.iinfo(k).max), "i8")
                yield pa.RecordBatch.from_pydict({"kind": [kind], "vectors": [x.astype(kind).tobytes()]})

    return vectors.mapInArrow(of_batches, "kind string, vectors binary")


def _sums(packed: DataFrame, size: int) -> tuple[int, np.ndarray, int]:
    """How many vectors, and exactly the sum of each dimension and of all squares."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                x = np.frombuffer(raw.as_buffer(), kind).reshape(-1, size).astype(object if kind == "i8" else np.int64)
                values = [len(x), int((x * x).sum()), *x.sum(axis=0).tolist()]
                yield pa.RecordBatch.from_pydict({"place": list(range(size + 2)), "value": [str(value) for value in values]})

    totals = packed.mapInArrow(of_batches, "place long, value string").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    found = {r.place: int(r.value) for r in totals.collect()}  # a row for each dimension
    return found[0], np.array([found[n + 2] for n in range(size)], dtype=object), found[1]


def _product(packed: DataFrame, mean: np.ndarray, count: int, columns: np.ndarray) -> np.ndarray:
    """Covariance times columns: every task centres its vectors, multiplies them and adds up; only the sums travel."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(columns.shape)
        for batch in batches:
            for kind, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                centred = np.frombuffer(raw.as_buffer(), kind).reshape(-1, len(mean)) - mean
                total += centred.T @ (centred @ columns)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = packed.mapInArrow(of_batches, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(columns.size)
    total[sums["place"]] = sums["value"]
    return total.reshape(columns.shape) / count


def whitened(spark: SparkSession, rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS, grid: int = GRID) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` per row with a whole vector and leading direction.

    Mean and covariance are those of the ``n`` distinct vectors on the grid, so copies carry no weight.
    ``whitened`` is the row's coordinate on the component, with unit variance; ``explained`` the component's part
    of all variance; ``deviation`` the sum over dimensions of ``(n * x - sum)^2``, exact, or null beyond 64
    bits; ``identity_error`` tells how far the covariance of the whitened vectors is from the identity.

    Rows without a vector or with null or non-finite entries give no result, nor do rows whose vector has
    another length than most. Repeated rows are repeated, null ids stay null, other columns are not read.
    Directions without variance are left out: vectors that are all equal, or no vectors, give an empty table.
    Only one number for each dimension and column reaches Spark's driver in a pass.
    """
    valid, size = whole_vectors(rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")), "vector")
    valid = valid.select("id", F.transform("vector", lambda c: F.floor(c.cast("double") * grid)).alias("on_grid"))
    schema = f"id {valid.dtypes[0][1]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not size:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_column)
    packed = stored(spark, _packed(valid.select("on_grid").distinct()), "whitening")
    n, sums, squares = _sums(packed, size)
    spread = n * squares - sum(s * s for s in sums)
    if not spread:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_column)
    mean = sums.astype(float) / n
    found = leading_directions(lambda columns: _product(packed, mean, n, columns), size, components)
    deviations = np.sqrt(found.variances)
    identity_error = float(np.abs(found.covariance / np.outer(deviations, deviations) - np.eye(len(deviations))).max())
    explained = found.variances / (spread / n**2)
    turn = found.vectors / deviations

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(explained)
        for batch in batches:
            x = matrix(batch.column(1), np.int64)
            values = {
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)), "n": np.full(count * len(x), n),
                "deviation": pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), count))),
                "whitened": ((x - mean) @ turn).ravel(), "explained": np.tile(explained, len(x)), "identity_error": np.full(count * len(x), identity_error),
            }
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count)))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(column) for column in values.values())], ["id", *values])

    return valid.mapInArrow(of_batches, schema).withColumnRenamed("id", id_column)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over dimensions of ``(n * x - sum)^2``, in machine numbers where all of them are surely small enough."""
    most = (n * max(abs(int(x.min())), abs(int(x.max()))) + max(abs(s) for s in sums)) if len(x) else 0
    kind = np.int64 if most**2 * x.shape[1] < 2**63 else object
    found = ((x.astype(kind) * n - sums.astype(kind)) ** 2).sum(axis=1).tolist()
    return [value if value < 2**63 else None for value in found]


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main coordinates of every stored embedding."""
    return whitened(spark, read_table(spark, tables_dir, "embeddings"))
