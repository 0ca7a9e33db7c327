"""Whitening of embeddings: uncorrelated components of equal variance, by shifted Cholesky QR.

The centred vectors are factored into orthonormal columns and a triangular factor without ever gathering
them. One pass adds up the products of all columns (the Gram matrix). Its Cholesky factor, taken after a
small shift that keeps it solvable, makes the columns nearly orthonormal by a triangular solve. Further
passes repeat this on the solved rows until nothing is left to correct. The composed factors have the
singular values and directions of the data, without the loss of precision that squaring the data brings.

Vectors are put on a grid of whole numbers first, so that their sums and means are exact and the same on
every run. Tasks add up before anything is shuffled; only matrices of the vectors' length reach the driver.

Odd rows: vectors that are null, hold null or non-finite numbers, or differ in length from most others are
left out. Repeated rows count each. Directions without variance are no components, so equal vectors, or a
single one, have no rows. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.llm.vectors import common_length, finite_rows

MOST_PASSES = 6
# Share of the greatest singular value below which a direction has no variance.
NO_VARIANCE = 1e-10

ROWS = "vec_id bigint, component int, deviation decimal(38,0), whitened double"


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: ``sums`` over ``n`` whole-number vectors, and unit ``directions`` by falling variance."""

    length: int
    steps: int
    offset: int
    n: int = 0
    sums: np.ndarray | None = None
    directions: np.ndarray | None = None
    variances: np.ndarray | None = None
    explained: np.ndarray | None = None

    def whole(self, matrix: np.ndarray) -> np.ndarray:
        return np.floor(matrix * self.steps).astype(np.int64) + self.offset

    def from_mean(self, matrix: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean in every dimension, exact."""
        return self.n * self.whole(matrix) - self.sums

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.directions.T / np.sqrt(self.variances)


def _sums(vectors: DataFrame, grid: Whitening) -> tuple[int, np.ndarray]:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(grid.length, np.int64)
        for _, matrix in finite_rows(batches, grid.length):
            n += len(matrix)
            total += grid.whole(matrix).sum(axis=0)
        yield pa.record_batch({"place": np.arange(grid.length, dtype=np.int32), "n": np.full(grid.length, n), "total": total})

    added = vectors.mapInArrow(add_up, "place int, n bigint, total bigint").groupBy("place")
    rows = added.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    return (rows[0].n if rows else 0), np.array([row.total for row in rows], np.int64)


def _gram(vectors: DataFrame, grid: Whitening, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Products of all pairs of columns of the changed, centred vectors, summed over all rows."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, matrix in finite_rows(batches, grid.length):
            columns = change(grid.from_mean(matrix) / grid.n)
            total += columns.T @ columns
        i, j = np.triu_indices(size)
        yield pa.record_batch({"i": i.astype(np.int32), "j": j.astype(np.int32), "total": total[i, j]})

    gram = np.zeros((size, size))
    for row in vectors.mapInArrow(multiply, "i int, j int, total double").groupBy("i", "j").sum("total").collect():
        gram[row.i, row.j] = gram[row.j, row.i] = row[2]
    return gram


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, column by column."""
    solved = np.empty_like(rows)
    for j in range(len(factor)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def _triangular_factor(vectors: DataFrame, grid: Whitening) -> np.ndarray:
    """A square matrix with the singular values and right singular vectors of the centred vectors."""
    size, factors, composed = grid.length, [], np.eye(grid.length)

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows

    while True:
        gram = _gram(vectors, grid, orthogonalised, size)
        sizes, directions = np.linalg.eigh(gram)
        settled = (abs(sizes - 1) < 0.5) | (sizes < 1e-9)
        if settled.all() or len(factors) == MOST_PASSES:
            # What is left of the Gram matrix, directions without variance included.
            return np.sqrt(np.maximum(sizes, 0))[:, None] * directions.T @ composed
        shift = 11 * (grid.n * size + size * (size + 1)) * np.finfo(float).eps / 2 * sizes[-1]
        factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)
        composed = factors[-1] @ composed


def fit_whitening(
    vectors: DataFrame, vector_col: str = "embedding", components: int = 8, steps: int = 1024, offset: int = 0
) -> Whitening:
    """The ``components`` directions of greatest variance of all vectors, taken as floor(steps * x) + offset."""
    column = vectors.select(vector_col)
    grid = Whitening(common_length(vectors, vector_col), steps, offset)
    n, sums = _sums(column, grid)
    grid = replace(grid, n=n, sums=sums)
    if not n:
        return replace(grid, directions=np.zeros((0, grid.length)), variances=np.zeros(0), explained=np.zeros(0))
    _, singular, directions = np.linalg.svd(_triangular_factor(column, grid))
    kept = min(components, int((singular > singular[0] * NO_VARIANCE).sum()))
    # Either sign is right; the greatest entry of a direction is made positive, so runs agree.
    directions = directions[:kept]
    directions = directions * np.sign(directions[np.arange(kept), abs(directions).argmax(axis=1)])[:, None]
    variances = singular**2 / n
    return replace(grid, directions=directions, variances=variances[:kept], explained=variances[:kept] / (variances.sum() or 1))


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the greatest absolute difference."""
    size = len(model.variances)
    if not size:
        return 0.0
    return float(abs(_gram(vectors.select(vector_col), model, model.project, size) / model.n - np.eye(size)).max())


def _exact_squares(far: np.ndarray) -> pa.Array:
    """Sums of squares of whole numbers by row, also where they exceed 64 bits."""
    if float(abs(far).max(initial=0)) ** 2 * far.shape[1] < 2**62:
        return pa.array((far**2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in row)) for row in far.tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component, numbered from 1.

    ``whitened`` is the vector's distance from the mean along the component, in standard deviations.
    ``deviation`` is its squared distance from the mean in all dimensions, times n squared, exact.
    """
    size = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in finite_rows(batches, model.length):
            far = model.from_mean(matrix)
            row = pa.array(np.repeat(np.arange(len(far)), size))
            yield pa.record_batch({
                "vec_id": rows.column(0).take(row),
                "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(far)),
                "deviation": _exact_squares(far).take(row),
                "whitened": model.project(far / model.n).ravel(),
            })

    return vectors.select(F.col(id_col).cast("long"), vector_col).mapInArrow(project, ROWS)
