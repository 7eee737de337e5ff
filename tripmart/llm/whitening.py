"""Whitening of embeddings: uncorrelated components of equal variance.

Entries become whole numbers on a fine grid, so sums and means are exact and the
result does not depend on how rows are dealt to tasks. Tasks centre their rows
before they multiply, and their covariances are added up. The driver holds one
square matrix with the vectors' size, never the vectors.

Only the leading components are wanted. Householder reflections make the matrix
tridiagonal; counting sign changes in its Sturm sequence tells how many
eigenvalues lie below a number, so bisection closes in on each of the largest;
and inverse iteration finds their vectors, made orthogonal again wherever
eigenvalues lie close together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 1024
SHIFT = 100_000
# Eigenvalues closer than this share of the largest belong to one cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and the orthogonal ``q`` of ``matrix = q @ t @ q.T``."""
    a, size = matrix.astype(float).copy(), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each ``x``."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, below = np.ones_like(x), np.zeros(len(x), dtype=int)
    for d, s in zip(diagonal, np.r_[0.0, side]):
        pivot = d - x - s * s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, to the last bit that bisection can tell apart."""
    reach = np.abs(np.r_[side, 0.0]) + np.abs(np.r_[0.0, side])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, side, middle) < wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix as columns, for its falling ``values``."""
    t = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    size, scale = len(diagonal), max(np.abs(diagonal).max(), np.abs(side).max(initial=0.0)) or 1.0
    chance, found, first = np.random.default_rng(1), np.zeros((size, len(values))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * scale:
            first = k
        near = found[:, first:k]
        # A shift beside the eigenvalue keeps the system solvable; equal eigenvalues get shifts of their own.
        shifted = t - np.eye(size) * (value + (k - first + 1) * 4 * np.finfo(float).eps * scale)
        v = chance.standard_normal(size)
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v = v / np.linalg.norm(v)
                v -= near @ (near.T @ v)
        found[:, k] = v / np.linalg.norm(v)
    return found


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance, falling, and their unit vectors as columns."""
    diagonal, side, q = tridiagonal(covariance)
    values = largest_eigenvalues(diagonal, side, k)
    return values, q @ eigenvectors(diagonal, side, values)


def usable(vectors: DataFrame, row_id: str, vector: str) -> DataFrame:
    """``id`` and ``v`` (doubles) of the rows whose vector is neither null nor empty and has finite entries only."""
    v = F.col(f"`{vector}`").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(v) > 0)
    return vectors.select(F.col(f"`{row_id}`").alias("id"), v.alias("v")).where(F.coalesce(fine, F.lit(False)))


def on_grid(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    column = batch.column(batch.schema.get_field_index("v"))
    entries = np.floor(column.flatten().to_numpy(zero_copy_only=False) * GRID)
    if np.abs(entries).max(initial=0.0) > 2.0**52:
        raise OverflowError("an embedding has an entry too large to whiten")
    return entries.astype("i8").reshape(len(batch), -1) + SHIFT


def sums(rows: DataFrame) -> np.ndarray:
    """The exact sum per dimension; each task sends one row per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((on_grid(b).sum(axis=0) for b in batches if len(b)), np.zeros(1, dtype="i8"))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["dimension", "total"])

    table = rows.mapInArrow(add, "dimension int, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in table.orderBy("dimension").collect()], dtype="i8")


def covariance(rows: DataFrame, centred: Callable[[pa.RecordBatch], np.ndarray], size: int, n: int) -> np.ndarray:
    """The covariance of what ``centred`` makes of the rows, ``size`` numbers each; tasks send one matrix each."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                part = centred(batch)
                total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(list(total))], ["line", "products"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        # As many parts as there were tasks.
        return pd.DataFrame({"line": parts["line"].iloc[:1], "products": [np.sum(parts["products"].tolist(), axis=0)]})

    kind = "line int, products array<double>"
    lines = rows.mapInArrow(multiply, kind).groupBy("line").applyInPandas(add, kind).orderBy("line").collect()
    return np.array([r.products for r in lines]) / n


def whiten(vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per vector and component: its whitened value and how good the components are.

    Returns the id, ``component`` (from 1, by falling variance), ``n`` (vectors
    fitted), ``deviation`` (the vector's squared distance from the mean, times
    ``n`` squared, exact), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (the largest difference between the
    whitened values' covariance and the identity).

    Null and empty vectors, and those with null or non-finite entries, are left
    out; so are vectors of another length than most have (of equally frequent
    lengths, the greater). Repeated rows and null ids count as any others. A
    component without variance has null for ``whitened``. No vectors, no rows.
    Distances beyond a long raise an error.
    """
    fine = usable(vectors, row_id, vector)
    kind = f"`{row_id}` {fine.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = fine.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], kind)
    size, n = lengths
    rows = fine.where(F.size("v") == size)
    total = sums(rows)
    apart = lambda batch: on_grid(batch) * n - total
    spread = covariance(rows, lambda batch: apart(batch) / n, size, n)

    k = min(components, size)
    values, axes = leading_components(spread, k)
    trace = float(np.trace(spread))
    varied = values > trace * 1e-12
    scaled = axes[:, varied] / np.sqrt(values[varied])
    seen = covariance(rows, lambda batch: apart(batch) / n @ scaled, int(varied.sum()), n) if varied.any() else np.zeros((0, 0))
    error = float(np.abs(seen - np.eye(len(seen))).max(initial=0.0))
    explained = np.maximum(values, 0) / trace if trace > 0 else np.zeros(k)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            far = apart(batch)
            if (far.astype(float) ** 2).sum(axis=1).max() >= 2.0**63:
                raise OverflowError("a vector's distance from the mean does not fit into a long")
            out = np.full((len(batch), k), np.nan)
            out[:, varied] = far / n @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), k))),
                    pa.array(np.tile(np.arange(1, k + 1), len(batch)), pa.int32()),
                    pa.array(np.full(len(batch) * k, n)),
                    pa.array(np.repeat((far**2).sum(axis=1), k)),
                    pa.array(out.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(batch))),
                    pa.array(np.full(len(batch) * k, error)),
                ],
                [row_id, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, kind)
