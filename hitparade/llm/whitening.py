"""Whitening of vectors: rotated and scaled so that their covariance is the identity.

Entries become whole numbers first, so that sums are exact on any number of tasks.
The covariance comes from a second pass over centred entries. Its pivoted Cholesky
factor is then made orthogonal by one-sided Jacobi rotations of column pairs: the
squared lengths of the rotated columns are the eigenvalues, and the columns scaled
to length one the components. Working on the factor, not on its square, keeps
small eigenvalues precise.

The driver holds one matrix of the vectors' length squared, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS, SHIFT = 64, 1_000_000
# Larger entries would not stay exact; no embedding comes near.
LARGEST = 2.0**40
# Rows whose components are made at a time.
ROWS = 2000


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T`` equal to a positive semidefinite matrix, and as many columns as its rank."""
    rest = matrix.diagonal().copy()
    least = len(rest) * np.finfo(float).eps * rest.max(initial=0)
    factor, done = np.zeros_like(matrix), np.zeros(len(rest), bool)
    for k in range(len(rest)):
        pivot = int(np.where(done, -1, rest).argmax())
        if rest[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        column[done] = 0
        factor[:, k] = column
        rest = rest - column * column
        done[pivot] = True
    return factor


def orthogonal_columns(factor: np.ndarray, passes: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; disjoint pairs are rotated together."""
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    half, order = columns.shape[1] // 2, np.arange(columns.shape[1])
    for _ in range(passes if half else 0):
        turned = False
        for _ in range(2 * half - 1):
            left, right = order[:half], order[half:][::-1]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            needed = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if needed.any():
                turned = True
                zeta = (bb - aa) / (2 * np.where(needed, ab, 1))
                tangent = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.sqrt(1 + zeta * zeta))
                tangent = np.where(needed, tangent, 0)
                cosine = 1 / np.sqrt(1 + tangent * tangent)
                columns[:, left] = cosine * (a - tangent * b)
                columns[:, right] = cosine * (tangent * a + b)
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if not turned:
            break
    return columns[:, : factor.shape[1]]


@dataclass
class Whitening:
    """What a fit leaves: the number of vectors, exact sums, covariance, and components as columns by falling eigenvalue."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray

    def identity_error(self, k: int) -> float:
        """How far the covariance of the first ``k`` whitened columns is from the identity, at most."""
        scaled = self.components[:, :k] / np.sqrt(self.eigenvalues[:k])
        return float(np.abs(scaled.T @ self.covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0))


def whole_numbers(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of ``length`` finite entries as whole numbers, and their row numbers."""
    usable = pc.equal(pc.fill_null(pc.list_value_length(column), -1), length).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(usable)
    flat = pc.list_flatten(column.take(pa.array(places))).to_numpy(zero_copy_only=False)
    rows = flat.astype(float).reshape(-1, length)
    fit = (np.abs(rows) < LARGEST).all(axis=1)
    return np.floor(STEPS * rows[fit]).astype(np.int64) + SHIFT, places[fit]


def _lengths(column: pa.Array) -> list[int]:
    return [n for n in pc.list_value_length(column).unique().to_pylist() if n]


def fit(vectors: DataFrame, vector_col: str = "embedding") -> dict[int, Whitening]:
    """Fit a whitening on all vectors, one for each length of vectors.

    Null vectors, and those with a null or non-finite entry, are left out; repeated
    rows count as often as they occur.
    """
    vectors = vectors.select(F.col(vector_col).cast("array<double>").alias("v")).where("size(v) > 0")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for length in _lengths(batch.column(0)):
                x, _ = whole_numbers(batch.column(0), length)
                held[length] = held.get(length, 0) + np.append(x.sum(axis=0), len(x))
        for length, total in held.items():
            yield pa.record_batch({"length": np.full(length + 1, length), "cell": np.arange(length + 1), "total": total})

    totals: dict[int, np.ndarray] = {}
    cells = vectors.mapInArrow(sums, "length long, cell long, total long").groupBy("length", "cell")
    for length, cell, total in cells.agg(F.sum("total")).collect():
        totals.setdefault(length, np.zeros(length + 1, np.int64))[cell] = total
    totals = {length: total for length, total in totals.items() if total[-1]}

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for length in totals.keys() & set(_lengths(batch.column(0))):
                x, _ = whole_numbers(batch.column(0), length)
                centred = x - totals[length][:-1] / totals[length][-1]
                held[length] = held.get(length, 0) + centred.T @ centred
        for length, total in held.items():
            upper = np.triu_indices(length)
            cell = upper[0] * length + upper[1]
            yield pa.record_batch({"length": np.full(len(cell), length), "cell": cell, "total": total[upper]})

    scatter = {length: np.zeros(length * length) for length in totals}
    cells = vectors.mapInArrow(products, "length long, cell long, total double").groupBy("length", "cell")
    for length, cell, total in cells.agg(F.sum("total")).collect():
        scatter[length][cell] = total
    models = {}
    for length, total in totals.items():
        upper = scatter[length].reshape(length, length)
        covariance = (upper + np.triu(upper, 1).T) / total[-1]
        columns = orthogonal_columns(pivoted_cholesky(covariance))
        eigenvalues = (columns * columns).sum(axis=0)
        order = np.argsort(-eigenvalues, kind="stable")
        components = columns[:, order] / np.sqrt(eigenvalues[order])
        models[length] = Whitening(int(total[-1]), total[:-1], covariance, components, eigenvalues[order])
    return models


def _exact_deviation(x: np.ndarray, model: Whitening) -> list[int | None]:
    """The sum of squares of ``n * x - sums``, exactly; null where it exceeds 64 bits."""
    if np.abs(x).max(initial=0) * float(model.n) < 2**62:
        apart = x * model.n - model.sums
        if np.abs(apart).max(initial=0) ** 2.0 * apart.shape[1] < 2**62:
            return (apart * apart).sum(axis=1).tolist()
    exact = ((x.astype(object) * model.n - model.sums.astype(object)) ** 2).sum(axis=1).tolist()
    return [v if v < 2**63 else None for v in exact]


def whiten(
    vectors: DataFrame, models: dict[int, Whitening], k: int = 32, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector and component, up to the ``k`` with the largest eigenvalues.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (vectors fitted on),
    ``deviation`` (exact sum of squares of n times the vector less the sums),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``. Rows that ``fit`` leaves out give none, and vectors that
    are all equal have no component. Repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = {length: model.identity_error(k) for length, model in models.items()}
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                for length in models.keys() & set(_lengths(batch.column(1))):
                    model = models[length]
                    x, places = whole_numbers(batch.column(1), length)
                    scores = (x - model.sums / model.n) @ model.components[:, :k] / np.sqrt(model.eigenvalues[:k])
                    rows, width = scores.shape
                    each = pa.array(np.repeat(places, width))
                    deviation = pa.array(_exact_deviation(x, model), pa.int64())
                    explained = model.eigenvalues[:k] / model.covariance.trace()
                    yield pa.record_batch(
                        {
                            "vec_id": batch.column(0).take(each),
                            "component": np.tile(np.arange(1, width + 1, dtype=np.int32), rows),
                            "n": np.full(rows * width, model.n),
                            "deviation": deviation.take(pa.array(np.repeat(np.arange(rows), width))),
                            "whitened": scores.ravel(),
                            "explained": np.tile(explained, rows),
                            "identity_error": np.full(rows * width, errors[length]),
                        }
                    )

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    chosen = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    return chosen.where("size(v) > 0").mapInArrow(run, schema)
