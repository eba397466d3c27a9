"""Whitening of vectors by shifted Cholesky-QR.

The centred vectors are the rows of a tall matrix.  A pass over them adds up
their Gram matrix, whose Cholesky factor turns the rows into nearly orthogonal
ones by a triangular solve.  The first factor is taken of a slightly shifted
matrix, so it exists however unequal the directions are; further passes over
the solved rows take out the error that this leaves.  The product of all factors
is the R of the matrix' QR decomposition.  R has one row and column for each
entry of a vector, and its singular value decomposition gives the principal
directions of all vectors and their variances.  The squares of small variances
are never formed, which keeps them exact where a covariance matrix would not.

Vectors come as whole numbers, so counts and sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import saved, small_batches
from marquee.llm.vectors import is_finite, matrix, on_grid, read_embeddings, summed, width_of

#: Grid that real vectors are put on before they are whitened.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Orthogonal enough: the largest entry by which the solved rows' Gram matrix may differ from the identity.
ORTHOGONAL = 1e-13
PASSES = 4
#: Directions in which vectors vary less than this share of the widest one don't count as varying.
LEAST_SPREAD = 1e-12


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the difference between each row and the mean, in exact whole numbers."""
    if len(x) and float(np.abs(x).max()) * n >= 2.0**62:
        raise OverflowError("vectors are too large to be centred exactly")
    return n * x - sums


def solve(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Divide rows by upper triangular factors, one after the other; returns them as columns."""
    columns = np.ascontiguousarray(rows.T)
    for factor in factors:
        for i in range(len(factor)):
            columns[i] = (columns[i] - factor[:i, i] @ columns[:i]) / factor[i, i]
    return columns


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: ``directions`` has one column for each component, widest first."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Each row's place along the components, in standard deviations."""
        return centred(x, self.n, self.sums) / self.n @ self.directions / np.sqrt(self.variances)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the widest ``components`` directions of the rows of ``vectors``, a table with the one column ``x``.

    Directions without variance are left out, so there are fewer of them than
    asked for if the vectors are short, few or all in a plane.
    """
    width, n = width_of(vectors, "x"), vectors.count()
    sums = summed(vectors, lambda batch: matrix(batch.column(0)).sum(0), (width,), "bigint")
    factors: list[np.ndarray] = []

    def gram() -> np.ndarray:
        def work(batch: pa.RecordBatch) -> np.ndarray:
            columns = solve(centred(matrix(batch.column(0)), n, sums) / n, factors)
            return columns @ columns.T

        return summed(vectors, work, (width, width))

    now = gram()
    total = float(np.trace(now))
    if total == 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    while len(factors) < PASSES and np.abs(now - np.eye(width)).max() > ORTHOGONAL:
        shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 if not factors else width * np.finfo(float).eps
        factors.append(np.linalg.cholesky(now + min(shift, 1e-3) * np.trace(now) * np.eye(width)).T)
        now = gram()
    # What is left of the last Gram matrix: the identity, but for directions in which nothing varies.
    squares, axes = np.linalg.eigh(now)
    r = np.sqrt(np.maximum(squares, 0))[:, None] * axes.T
    for factor in reversed(factors):
        r = r @ factor
    _, spreads, directions = np.linalg.svd(r)
    kept = int((spreads[:components] > LEAST_SPREAD * spreads[0]).sum())
    directions = directions[:kept].T
    largest = directions[np.abs(directions).argmax(0), np.arange(kept)]
    return Whitening(n, sums, directions * np.sign(largest), spreads[:kept] ** 2 / n, total / n)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""

    def work(batch: pa.RecordBatch) -> np.ndarray:
        white = model.apply(matrix(batch.column(0)))
        return white.T @ white

    kept = len(model.variances)
    return float(np.abs(summed(vectors, work, (kept, kept)) / model.n - np.eye(kept)).max()) if kept else 0.0


def whiten(rows: DataFrame, model: Whitening, *, key: str = "vec_id", vector: str = "x") -> DataFrame:
    """Whiten vectors of whole numbers.

    Returns one row for each vector and component with ``key``, ``component``
    (from 1), ``deviation`` (the squared distance from the mean, times the
    square of the number of vectors learned from, exact) and ``whitened``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(model.variances)
        for batch in small_batches(batches, 1 << 20):
            x = matrix(batch.column(1))
            away = centred(x, model.n, model.sums)
            if (np.square(away.astype(float)).sum(1) >= 2.0**63).any():
                raise OverflowError("a deviation is too large for a 64-bit integer")
            yield pa.RecordBatch.from_pydict({
                "key": batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), kept))),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                "deviation": np.repeat(np.square(away).sum(1), kept),
                "whitened": model.apply(x).ravel(),
            })

    pairs = rows.select(F.col(key).alias("key"), F.col(vector).alias("x"))
    return pairs.mapInArrow(run, f"key {pairs.schema['key'].dataType.simpleString()}, component int, deviation bigint, whitened double").withColumnRenamed("key", key)


def whiten_embeddings(rows: DataFrame, *, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whiten real vectors, having learned from each distinct vector once.

    Adds to the columns of ``whiten`` the figures of the model: ``n`` distinct
    vectors, each component's share ``explained`` of all variance, and
    ``identity_error``.  Rows whose vector is null or holds null, infinite or
    undefined entries are left out.  Repeated rows and ids, and rows without an
    id, are whitened row by row.  If no direction has variance, as with no rows
    or a single distinct vector, nothing is returned.  Vectors of different
    lengths are an error.
    """
    placed = rows.where(is_finite(F.col(vector))).select(F.col(key).alias("key"), on_grid(F.col(vector), SCALE, OFFSET).alias("x"))
    distinct = saved(placed.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, components)
    explained = F.get(F.lit((model.variances / model.total_variance).tolist()).cast("array<double>"), F.col("component") - 1) if len(model.variances) else F.lit(None).cast("double")
    return whiten(placed, model, key="key").select(
        F.col("key").alias(key),
        "component",
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(identity_error(distinct, model)).alias("identity_error"),
    )


def whiten_all(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings of a dataset folder."""
    return whiten_embeddings(read_embeddings(spark, folder))
