"""Whitened embeddings: uncorrelated directions of variance one.

Spark sums the scatter of the distinct vectors; only that square matrix, whose
size depends on the number of dimensions alone, reaches the driver. There its
pivoted Cholesky factor is rotated until its columns are orthogonal (one-sided
Jacobi), which gives small eigenvalues as exactly as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.common import staged

EPS = np.finfo(float).eps

# Coordinates beyond this size have no place on the grid and count as non-finite.
LARGEST = float(1 << 40)

# Sweeps over all pairs of columns; about six are enough for double precision.
MOST_SWEEPS = 60


def on_grid(vectors: DataFrame, steps: int, origin: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, the vector in whole steps from ``-origin``; vectors with unusable entries go, and so do those not of the usual length."""
    usable = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    grid = vectors.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda c: c.cast("double")).alias("v")).where(F.col("v").isNotNull() & (F.size("v") > 0) & usable)
    grid = staged(grid.select("id", F.transform("v", lambda c: F.floor(c * steps) + F.lit(origin).cast("long")).alias("x")), "grid-vectors")
    usual = grid.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return grid.where(F.size("x") == (usual.d if usual else 0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(grid: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of the array that ``values`` makes from a batch of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = values(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "value"])

    sums = grid.select("x").mapInArrow(run, f"slot long, value {kind}").groupBy("slot").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("slot")["value"].to_numpy()


def triangular_factor(v: np.ndarray) -> np.ndarray:
    """``f`` with ``f @ f.T == v`` for a positive semidefinite ``v``: its Cholesky factor with the largest pivot first, rows in their old order.

    It has as many columns as ``v`` has independent directions.
    """
    rest, columns = v.astype(float).copy(), []
    least = EPS * len(v) * max(rest.diagonal().max(initial=0.0), 0.0)
    while len(columns) < len(v):
        p = int(rest.diagonal().argmax())
        if rest[p, p] <= least:
            break
        column = rest[:, p] / np.sqrt(rest[p, p])
        rest -= np.outer(column, column)
        rest[p], rest[:, p] = 0.0, 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(v)).T


def principal_axes(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues of a covariance, largest first, and their unit eigenvectors as columns.

    Each round rotates disjoint pairs of columns at once; rounds pair every column with every other.
    """
    f = triangular_factor(v)
    rank = f.shape[1]
    if rank % 2:
        f = np.column_stack([f, np.zeros(len(f))])
    order = np.arange(f.shape[1])
    for _ in range(MOST_SWEEPS if rank > 1 else 0):
        turned = False
        for _ in range(order.size - 1):
            i, j = order[: order.size // 2], order[order.size // 2 :][::-1]
            a, b = f[:, i], f[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            open_ = np.abs(ab) > len(f) * EPS * np.sqrt(aa * bb)
            turned |= bool(open_.any())
            zeta = (bb - aa) / np.where(open_, 2 * ab, 1.0)
            tangent = np.where(open_, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            f[:, i], f[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order[1:] = np.roll(order[1:], 1)
        if not turned:
            break
    norms = np.sqrt((f * f).sum(0))
    falling = np.argsort(-norms, kind="stable")[:rank]
    return norms[falling] ** 2, f[:, falling] / norms[falling]


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64, origin: int = 0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector on the ``components`` directions of largest variance.

    Coordinates are first put on a grid of ``steps`` per unit, counted from
    ``-origin``, so that equality, sums and deviations are exact. Mean and
    covariance are those of the distinct vectors, so copies do not weigh more.

    Returns a row per vector and component: the id; ``component`` from 1;
    ``n`` distinct vectors; ``deviation``, the squared distance to the mean times
    ``n`` squared (exact, decimal); ``whitened``; ``explained``, the component's
    share of the variance; and ``identity_error``, by how much the covariance of
    the whitened distinct vectors differs from the identity at most.

    Vectors that are null or empty, hold a null, non-finite or immense entry, or
    have another length than most are left out. Rows that repeat an id, and null
    ids, are kept as they are. There are never more components than directions
    in which the vectors differ, so equal vectors or an empty table give no rows.
    """
    grid = on_grid(vectors, steps, origin, id_col, vector_col)
    fit = staged(grid.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = _summed(fit, lambda x: x.sum(0), "long").astype(np.int64) if n else np.zeros(0, np.int64)
    near = sums // max(n, 1)  # whole part of the mean, so that differences stay small and exact
    rest = sums - near * n
    centred = lambda x: (x - near) - rest / n

    axes, explained, error = np.zeros((sums.size, 0)), np.zeros(0), 0.0
    if n > 1:
        covariance = _summed(fit, lambda x: centred(x).T @ centred(x), "double").reshape(sums.size, -1) / n
        values, directions = principal_axes((covariance + covariance.T) / 2)
        explained = (values / values.sum())[:components]
        axes = (directions / np.sqrt(values))[:, :components]
        k = explained.size

        def moments(x: np.ndarray) -> np.ndarray:
            w = centred(x) @ axes
            return np.vstack([w.T @ w, w.sum(0)])

        found = _summed(fit, moments, "double").reshape(k + 1, k) / n
        error = float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())
    k = explained.size

    def deviations(x: np.ndarray) -> pa.Array:
        apart = x - near
        small = (float(np.abs(apart).max()) + 1) * n < (2**62 / x.shape[1]) ** 0.5
        whole = apart.astype(np.int64 if small else object) * n - rest
        squares = (whole * whole).sum(1)
        return pa.array(squares).cast(pa.decimal128(38, 0)) if small else pa.array(squares.tolist(), pa.decimal128(38, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(batch.column(1))
            row = pa.array(np.repeat(np.arange(len(x)), k))
            number = np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))
            constant = lambda v, t: pa.array(np.full(number.size, v, t))
            columns = [batch.column(0).take(row), number, constant(n, np.int64), deviations(x).take(row), (centred(x) @ axes).ravel(), explained[number - 1], constant(error, float)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    id_type = grid.schema["id"].dataType.simpleString()
    return grid.mapInArrow(project, f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")

