"""Whitening of embeddings: projected on their principal components, each with variance 1.

Covariances come from variances alone: the variance of a sum of two dimensions exceeds
the sum of their variances by twice their covariance. Components are turned into
integers first, so tasks sum exact squares of centred values for every dimension and
every sum of two dimensions, in any order and with the same result. Only these sums,
one per pair of dimensions, reach the driver, which finds the eigenvectors.

Copies of a vector count once in the fit, so a vector stored thousands of times does
not bend the components towards itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.words import batches, map_batches
from loadgate.session import stored

STEPS = 64  # steps a unit
SHIFT = 1_000_000
SUMS = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("total", pa.int64())])
MOMENTS = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("total", pa.float64())])
PROJECTED = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("deviation", pa.decimal128(38, 0)), ("whitened", pa.float64())])


@dataclass(frozen=True)
class Whitening:
    """Components fitted on ``n`` distinct vectors, most variance first."""

    n: int
    sums: list[int]  # of every dimension over the fitted vectors
    axes: np.ndarray  # unit eigenvectors of the covariance, one a column
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance

    @property
    def nearest(self) -> np.ndarray:
        """The mean, rounded to integers: values are centred on it, so their squares stay small and exact."""
        return np.array([s // self.n for s in self.sums], np.int64)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Rows of integer vectors on the components, each with mean 0 and variance 1 over the fitted vectors."""
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - self.nearest - rest) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum over all dimensions of (n * x - sum)^2 for each row."""
        y, rest = x - self.nearest, np.array([s % self.n for s in self.sums], np.int64)
        squares, mixed, fixed = (y * y).sum(1).tolist(), [sum(map(int.__mul__, row, rest.tolist())) for row in y.tolist()], sum(r * r for r in rest.tolist())
        return [self.n * self.n * s - 2 * self.n * m + fixed for s, m in zip(squares, mixed)]


def integer_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, x)``: every component c as floor(64 c) + 1,000,000.

    Vectors that are null or empty, or hold a null or non-finite component, are left
    out, and so are those whose length is not the commonest (the longest among equals).
    """
    v = F.col("v")
    usable = (F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v")).where(usable)
    lengths = rows.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform(v, lambda c: F.floor(c * STEPS) + SHIFT)
    return rows.where(F.size(v) == (lengths["length"] if lengths else 0)).select("vec_id", x.alias("x"))


def fit(distinct: DataFrame, components: int | None = None) -> Whitening | None:
    """The components of distinct integer vectors in column ``x``; None if there are no vectors.

    Directions in which the vectors do not vary are no components. An axis has its
    largest entry positive.
    """
    first = F.posexplode("x").alias("a", "value")
    sums = [(int(total), n) for _, total, n in distinct.select(first).groupBy("a").agg(
        F.sum(F.col("value").cast("decimal(38,0)")), F.count(F.lit(1))).orderBy("a").collect()]  # one row a dimension
    if not sums:
        return None
    n, width = sums[0][1], len(sums)
    totals = [total for total, _ in sums]
    centre = np.array([total // n for total in totals], np.int64)

    def square(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            y = _matrix(batch.column(0), width) - centre
            for a in range(width):
                pair_sums = y[:, a:] + y[:, a:a + 1]
                yield from batches(((a, a + i, s) for i, s in enumerate((pair_sums * pair_sums).sum(0).tolist())), SUMS)

    squares = distinct.select("x").transform(map_batches, square, "a int, b int, total bigint").groupBy("a", "b").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    variance = np.zeros((width, width), object)  # of x_a + x_b, times n squared
    rest = [total % n for total in totals]
    for a, b, total in squares.collect():  # one row a pair of dimensions
        variance[a, b] = variance[b, a] = n * int(total) - (rest[a] + rest[b]) ** 2
    alone = variance.diagonal() // 4  # x_a + x_a has four times the variance of x_a
    covariance = ((variance - alone[:, None] - alone[None, :]) / (2 * n * n)).astype(float)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    varying = int((values > values[:1] * width * np.finfo(float).eps).sum())
    kept = min(components or width, varying)
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(width)])
    return Whitening(n, totals, axes[:, :kept], values[:kept], values[:kept] / max(np.trace(covariance), np.finfo(float).tiny))


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """Largest absolute difference between the covariance of the whitened vectors and the identity."""
    width, shared = len(fitted.variances), distinct.sparkSession.sparkContext.broadcast(fitted)

    def multiply(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            w = shared.value.project(_matrix(batch.column(0), len(shared.value.sums)))
            w = np.column_stack([w, np.ones(len(w))])  # products with 1 are the plain sums
            products = (w.T @ w).tolist()
            yield from batches(((a, b, products[a][b]) for a in range(width) for b in range(a, width + 1)), MOMENTS)

    found = distinct.select("x").transform(map_batches, multiply, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total"))
    means = {(a, b): total / fitted.n for a, b, total in found.collect()}
    return max((abs(m - means[a, width] * means[b, width] - (a == b)) for (a, b), m in means.items() if b < width), default=0.0)


def whiten(vectors: DataFrame, components: int = 16, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    vec_id, component, n (distinct vectors fitted), deviation (exact sum of
    (n * x - sum)^2 over all dimensions), whitened (the centred vector on the
    component, over its standard deviation), explained (the component's share of the
    variance) and identity_error (the same value in all rows). ``integer_vectors``
    says which vectors are usable; components beyond 2^24 in size are too large for
    exact sums. Repeated rows give repeated results, null ids stay null. Tables without
    vectors, or with only one distinct vector, have no components and give no rows.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, id_column, vector_column)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit(distinct, components)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation decimal(38,0), "
                                         "whitened double, explained double, identity_error double")
    shared = spark.sparkContext.broadcast(fitted)

    def project(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            x = _matrix(batch.column(1), len(shared.value.sums))
            found = zip(batch.column(0).to_pylist(), shared.value.deviations(x), shared.value.project(x).tolist())
            yield from batches(((i, c, d, w) for i, d, values in found for c, w in enumerate(values, 1)), PROJECTED, 20_000)

    explained = F.element_at(F.array(*map(F.lit, fitted.explained.tolist())), F.col("component"))
    return rows.transform(map_batches, project, "vec_id bigint, component int, deviation decimal(38,0), whitened double").select(
        "vec_id", "component", F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(identity_error(distinct, fitted)).alias("identity_error"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A column of integer vectors as one matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
