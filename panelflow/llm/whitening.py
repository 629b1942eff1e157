"""Whitening of vectors: rotate them onto their principal axes and give each axis unit variance.

Spark adds up one number per pair of dimensions over all vectors.  Entries are taken in whole steps and
centred to the nearest step before they are multiplied, so these sums are whole numbers and equal however
the vectors are dealt over tasks.  The axes come from the resulting square matrix, whose size depends
on the dimensions alone: a pivoted Cholesky factor of it is rotated until its columns are orthogonal.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.vectors import common_length, whole_steps

MAX_SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor L with L L' = ``matrix``, lower triangular in the order of its pivots, with one column per rank."""
    left = np.diag(matrix).astype(float)
    factor = np.zeros_like(matrix, dtype=float)
    least = left.max(initial=0.0) * len(matrix) * np.finfo(float).eps
    used = np.zeros(len(matrix), bool)
    for k in range(len(matrix)):
        pivot = int(np.argmax(np.where(used, -1.0, left)))
        if used[pivot] or left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[:, k] = np.where(used, 0.0, column)
        used[pivot] = True
        left -= factor[:, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns (one-sided Jacobi) until all are orthogonal.

    Each step rotates disjoint pairs at once; a sweep of steps meets every pair.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order = np.arange(columns.shape[1])
    close = len(factor) * np.finfo(float).eps
    for _ in range(MAX_SWEEPS):
        turned = False
        for _ in range(len(order) - 1):
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            apart = np.abs(xy) > close * np.sqrt(xx * yy)
            turned |= bool(apart.any())
            ratio = (yy - xx) / np.where(apart, 2 * xy, 1.0)
            tangent = np.where(apart, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.r_[order[0], np.roll(order[1:], 1)]
        if not turned:
            break
    return columns[:, : factor.shape[1]]


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero of a scatter matrix, falling, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.sqrt((columns**2).sum(0))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, columns[:, order] / norms[order]


@dataclasses.dataclass(frozen=True)
class Whitening:
    """A fitted whitening: number of vectors, their sum in whole steps, principal axes as columns, and variances."""

    steps: int
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors in whole steps, centred, on the axes, each axis with unit variance."""
        centre = np.round(self.sums / max(1, self.count))
        rest = (self.sums - centre * self.count) / max(1, self.count)
        return (vectors - centre - rest) @ (self.axes / np.sqrt(self.variances))


def total_over(vectors: DataFrame, vector_col: str, length: int, steps: int, size: int, added: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the ``size`` numbers that ``added`` gives for a block of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += added(whole_steps(batch.column(0), length, steps)[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["place", "value"])

    parts = vectors.select(vectors[vector_col]).mapInArrow(add, "place int, value double")
    total = np.zeros(size)
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    return total


def fit_whitening(vectors: DataFrame, components: int = 32, steps: int = 64, vector_col: str = "embedding") -> Whitening:
    """Principal axes of all usable vectors, at most ``components`` of them and none without variance."""
    length = common_length(vectors, vector_col)
    found = total_over(vectors, vector_col, length, steps, length + 1, lambda x: np.append(x.sum(0), len(x)))
    sums, count = found[:-1], int(found[-1])
    centre = np.round(sums / max(1, count))
    upper = np.triu_indices(length)

    def products(block: np.ndarray) -> np.ndarray:
        block = block - centre
        return (block.T @ block)[upper]

    scatter = np.zeros((length, length))
    scatter[upper] = total_over(vectors, vector_col, length, steps, len(upper[0]), products)
    scatter = np.triu(scatter) + np.triu(scatter, 1).T
    # The centre is half a step off the mean at most.
    rest = sums - centre * count
    covariance = (scatter - np.outer(rest, rest) / max(1, count)) / max(1, count)
    variances, axes = principal_axes(covariance)
    return Whitening(steps, count, sums, axes[:, :components], variances[:components], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """Largest difference between the covariance of all whitened vectors and the identity."""
    kept = len(model.variances)

    def products(block: np.ndarray) -> np.ndarray:
        block = model.whitened(block)
        return np.append((block.T @ block).ravel(), block.sum(0))

    found = total_over(vectors, vector_col, len(model.sums), model.steps, kept * kept + kept, products) / max(1, model.count)
    covariance = found[: kept * kept].reshape(kept, kept) - np.outer(found[kept * kept :], found[kept * kept :])
    return float(np.abs(covariance - np.eye(kept)).max(initial=0.0))


def whiten_vectors(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector on the model's axes.

    Returns ``id_col``, ``whitened`` (one number per axis, by falling variance) and ``deviation``, the sum of the
    squares of (count * entry - sum) over the dimensions, or null where a bigint cannot hold it.  Vectors
    that are null, hold a null or non-finite entry, or have another length than most are left out;
    repeated rows stay.
    """
    source = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = model.sums.astype(np.int64)
        for batch in batches:
            rows, block = whole_steps(batch.column("vector"), len(sums), model.steps)
            off = block.astype(np.int64) * model.count - sums
            fits = (off.astype(float) ** 2).sum(1) < 2.0**63
            found = model.whitened(block)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pc.take(batch.column("id"), pa.array(rows)), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())),
                 pa.array((off * off).sum(1), pa.int64(), mask=~fits)], [id_col, "whitened", "deviation"])

    return source.mapInArrow(whiten, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, whitened array<double>, deviation bigint")
