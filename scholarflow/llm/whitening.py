"""Whitening of embeddings along their leading directions.

Tasks sum the vectors, then the products of the centred ones; the covariance,
one number for each pair of dimensions, is all that reaches the calling program,
whatever the number of vectors. Its leading eigenvalues are found by slicing the
spectrum: the signs of an LDLᵀ factorisation of the covariance less a shift
count the eigenvalues above the shift. Halving narrows an interval until it
holds one eigenvalue, Rayleigh quotient iteration then converges cubically, and
two more counts, just below and just above, certify which one it is.

Cases: vectors that are null, empty, or hold a null or non-finite entry are left
out, as are those of another length than most (the longer of two equally
common lengths). Directions without variance are components too: they
explain nothing and their whitened value is null. Equal eigenvalues get
orthogonal directions. Repeated rows count as often as they occur; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive
    pivots of an LDLᵀ factorisation with pivots of one or two rows."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        size = _choose_pivot(a)
        if size == 2:  # such a pivot has one eigenvalue of each sign
            above += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            above += int(a[0, 0] > 0)
            a = a[1:, 1:] - (np.outer(a[1:, 0], a[0, 1:] / a[0, 0]) if a[0, 0] else 0)
    return above


def _choose_pivot(a: np.ndarray) -> int:
    """Move a pivot that keeps the factors small to the front; its rows."""
    beside = np.abs(a[1:, 0])
    if not len(beside) or not beside.max():
        return 1
    row = int(beside.argmax()) + 1
    largest = beside[row - 1]
    if abs(a[0, 0]) >= _PIVOT * largest:
        return 1
    others = np.abs(a[row])
    others[row] = 0
    if abs(a[0, 0]) * others.max() >= _PIVOT * largest**2:
        return 1
    size = 1 if abs(a[row, row]) >= _PIVOT * others.max() else 2
    for axis in (0, 1):
        order = np.arange(len(a))
        order[[size - 1, row]] = order[[row, size - 1]]
        a[:] = np.take(a, order, axis)
    return size


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix without negative
    ones, largest first, and their unit eigenvectors as rows."""
    trace, size = float(np.trace(matrix)), len(matrix)
    count = min(count, size)
    if trace <= 0:
        return np.zeros(count), np.eye(size)[:count]
    close = 4 * size * np.finfo(float).eps * trace
    values, vectors = np.zeros(count), np.zeros((count, size))
    for k in range(count):
        low, high, above_low, above_high = -close, trace + close, size, 0
        while True:
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above > k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            tight = high - low <= close
            if tight or (above_low, above_high) == (k + 1, k):
                value, vector, error = _refine(matrix, low, high, vectors[:k], close)
                certain = error <= close and (
                    eigenvalues_above(matrix, value - 2 * close) > k >= eigenvalues_above(matrix, value + 2 * close)
                )
                if certain or tight:
                    values[k], vectors[k] = value, vector
                    break
    return values, vectors


def _refine(matrix: np.ndarray, low: float, high: float, found: np.ndarray, close: float):
    """Rayleigh quotient iteration from the middle of an interval, at right
    angles to the vectors already found: (value, vector, error)."""
    size = len(matrix)
    vector = np.random.default_rng(len(found)).standard_normal(size)
    shift, best = (low + high) / 2, (0.0, vector, np.inf)
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue
            vector = np.linalg.solve(matrix - (shift + close) * np.eye(size), vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        image = matrix @ vector
        value = float(vector @ image)
        error = float(np.linalg.norm(image - value * vector))
        if error < best[2]:
            best = (value, vector, error)
        elif step > 3:
            break
        if step and low < value < high:
            shift = value
    return best


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the number of vectors, their sums by dimension, and
    the leading eigenvalues and directions of their covariance."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return (self.values / self.trace if self.trace > 0 else self.values).tolist()

    @property
    def scales(self) -> np.ndarray:
        """What makes a projection's variance one; NaN where there is no variance."""
        none = self.values <= 1e-12 * self.trace
        return 1 / np.sqrt(np.where(none, np.nan, self.values))


def usable(df: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector can be whitened; see the cases above."""
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = df.where(F.col(vector_col).isNotNull() & finite & (F.size(vector_col) > 0))
    size = F.size(vector_col)
    usual = whole.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(size == (usual["size"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows; whole numbers stay so."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _centred(rows: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Rows less their mean; for whole numbers no digit is lost to its size."""
    base = sums // n
    return (rows - base) - (sums - base * n) / n


def _sums(df: DataFrame, vector_col: str) -> tuple[int, np.ndarray]:
    """Number of rows, and sums by dimension, exact for whole numbers."""
    kind = df.schema[vector_col].dataType.elementType.simpleString()
    kind = "long" if kind in ("tinyint", "smallint", "int", "bigint") else "double"

    def summed(batches):
        for batch in batches:
            if batch.num_rows:
                total = _matrix(batch.column(0)).sum(axis=0, dtype=np.int64 if kind == "long" else np.float64)
                yield pa.record_batch(
                    [pa.array([batch.num_rows] * len(total)), pa.array(range(len(total))), pa.array(total)],
                    names=["n", "i", "total"],
                )

    rows = (
        df.select(vector_col)
        .mapInArrow(summed, f"n long, i long, total {kind}")
        .groupBy("i")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .orderBy("i")
        .collect()
    )
    return (rows[0].n if rows else 0), np.array([r.total for r in rows])


def _covariance(df: DataFrame, vector_col: str, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Mean products of the centred entries, summed task by task."""

    def products(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                rows = centred(_matrix(batch.column(0)))
                total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])

    cells = (
        df.select(vector_col)
        .mapInArrow(products, "i long, j long, total double")
        .groupBy("i", "j")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    i, j, total = (cells[c].to_numpy() for c in ("i", "j", "total"))
    matrix = np.zeros((int(j.max()) + 1,) * 2)
    matrix[i, j] = matrix[j, i] = total / n
    return matrix


def fit(vectors: DataFrame, vector_col: str, components: int = 8) -> Whitening:
    """Learn from all `vectors`, which are `usable` ones."""
    n, sums = _sums(vectors, vector_col)
    if not n:
        return Whitening(0, sums, 0.0, np.zeros(0), np.zeros((0, 0)))
    covariance = _covariance(vectors, vector_col, lambda rows: _centred(rows, sums, n), n)
    return Whitening(n, sums, float(np.trace(covariance)), *leading_eigenpairs(covariance, components))


def _projected(model: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    to_components = model.directions.T * model.scales
    return lambda rows: _centred(rows, model.sums, model.n) @ to_components


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str) -> float:
    """How far the covariance of the whitened vectors is from the identity: the
    largest difference of an entry, measured over `vectors`."""
    live = np.isfinite(model.scales)
    if not live.any():
        return 0.0
    project = _projected(model)
    found = _covariance(vectors, vector_col, lambda rows: project(rows)[:, live], model.n)
    return float(np.abs(found - np.eye(len(found))).max())


def whiten(vectors: DataFrame, model: Whitening, vector_col: str, new_col: str = "whitened") -> DataFrame:
    """`vectors` with one more column: the projections on the model's
    components, each with variance one."""
    project = _projected(model) if model.n else None
    schema = StructType([*vectors.schema.fields, StructField(new_col, ArrayType(DoubleType()))])
    place = vectors.columns.index(vector_col)

    def added(batches):
        for batch in batches:
            if batch.num_rows:
                found = project(_matrix(batch.column(place)))
                ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                values = pa.array(found.ravel(), from_pandas=True)  # NaN becomes null
                column = pa.ListArray.from_arrays(pa.array(ends), values)
                yield pa.record_batch([*batch.columns, column], names=schema.names)

    return vectors.mapInArrow(added, schema)
