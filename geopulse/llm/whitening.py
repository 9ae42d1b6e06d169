"""Whitening of embeddings along their principal components, by contour integration.

The covariance of the distinct vectors is summed in Spark; only that square matrix
reaches the driver. Its eigenvalues are split into intervals by inertia counts. For
each interval, solves with the covariance shifted to points on a circle around it
project random vectors onto its components (FEAST), and a small eigenproblem in their
span gives the components themselves. An interval is done when as many were found
as the inertia says.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import read, written

SLICE_ROWS = 4096
# Points on the upper half of the circle.
POINTS = 8
# Eigenvalues that one interval holds, unless more of them lie too close to part.
INTERVAL = 16


@dataclass
class Whitening:
    """Components of the vectors of one length, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def basis(self) -> np.ndarray:
        """Columns that turn centred vectors into whitened ones; nan where there is no variance."""
        spread = np.where(self.values > 1e-12 * self.trace, self.values, np.nan)
        return self.components / np.sqrt(spread)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.basis


def count_above(matrix: np.ndarray, at: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``at``.

    By Sylvester's law they are as many as positive pivots in a symmetric
    elimination. Pivots are single entries, or two rows at once where an entry
    off the diagonal outweighs it; such a pair has one eigenvalue of each sign.
    """
    left = matrix - at * np.eye(len(matrix))
    above = 0
    while len(left):
        size = np.abs(left)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        one, (p, q) = int(diagonal.argmax()), np.unravel_index(size.argmax(), size.shape)
        if diagonal[one] >= 0.64 * size[p, q]:
            if not diagonal[one]:
                break
            pivot = [one]
            above += int(left[one, one] > 0)
        else:
            pivot = [int(p), int(q)]
            above += 1
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(pivot, pivot)], side.T)
    return above


def interval_below(matrix: np.ndarray, high: float, found: int, least: float) -> tuple[float, float, int]:
    """The next interval with eigenvalues under ``high``, above which ``found`` lie, and their number."""
    low, inside = -least, len(matrix) - found
    while inside > INTERVAL and high - low > least:
        middle = (low + high) / 2
        above = count_above(matrix, middle) - found
        if above:
            low, inside = middle, above
        else:
            high = middle
    return low, high, inside


def components_between(matrix: np.ndarray, low: float, high: float, inside: int,
                       known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues from ``low`` to ``high`` and their vectors, by contour integration."""
    size, norm = len(matrix), np.abs(matrix).sum(0).max()
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1)) * (high - low) / 2
    room = size - known.shape[1]
    rng = np.random.default_rng(11)
    span = rng.normal(size=(size, min(2 * inside + 8, room)))
    best = None
    for attempt in range(60):
        if span.shape[1] < room:
            span = sum(w / 2 * (turn * np.linalg.solve(((low + high) / 2 + turn) * np.eye(size) - matrix, span)).real
                       for turn, w in zip(turns, weights))
        for _ in range(2):
            span = np.linalg.qr(span - known @ (known.T @ span))[0]
        values, turned = np.linalg.eigh(span.T @ matrix @ span)
        span = span @ turned
        # Of equal distance to the interval's middle, the components have the smallest residuals.
        off = np.linalg.norm(matrix @ span - span * values, axis=0)
        held = np.flatnonzero((values > low) & (values <= high) & (off <= 1e-9 * norm))
        if len(held) == inside:
            worst = off[held].max()
            if best is not None and worst >= best[0] / 2:
                return best[1], best[2]
            best = worst, values[held], span[:, held]
            if worst <= 4e-16 * norm:
                return best[1], best[2]
        elif attempt % 10 == 9:
            span = np.concatenate([span, rng.normal(size=(size, min(span.shape[1], room - span.shape[1])))], 1)
    if best is None:
        raise ArithmeticError(f"{inside} components between {low} and {high} were not all found")
    return best[1], best[2]


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit vectors as columns."""
    size = len(matrix)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    bound = float(np.abs(matrix).sum(0).max())
    if not bound:
        return np.zeros(min(count, size)), np.eye(size)[:, :count]
    high = bound * (1 + 1e-9)
    while len(values) < min(count, size):
        low, high, inside = interval_below(matrix, high, len(values), 1e-11 * bound)
        own, columns = components_between(matrix, low, high, inside, vectors)
        values, vectors = np.r_[values, own[::-1]], np.concatenate([vectors, columns[:, ::-1]], 1)
        high = low
    return np.maximum(values[:count], 0), vectors[:, :count]


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length as one matrix, with their row numbers."""
    lengths = np.diff(column.offsets.to_numpy())
    flat, owner = column.flatten().to_numpy(zero_copy_only=False), np.repeat(lengths, lengths)
    for size in np.unique(lengths).tolist():
        yield np.flatnonzero(lengths == size), flat[owner == size].reshape(-1, size)


def partial_products(batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray] | None,
                     models: dict[int, Whitening] | None) -> Iterator[pa.RecordBatch]:
    """One task's sums by length: row 0 holds the count and plain sums, later rows the products.

    Without ``centres`` and ``models`` there are only sums. Vectors are whole
    numbers and so are centres, so those sums do not depend on their order.
    """
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            for _, rows in matrices(batch.column(0).slice(at, SLICE_ROWS)):
                size = rows.shape[1]
                if models:
                    rows = models[size].whitened(rows)
                elif centres:
                    rows = (rows - centres[size]).astype(float)
                own = np.r_[len(rows), rows.sum(0)][None]
                if centres or models:
                    own = np.concatenate([own, np.pad(rows.T @ rows, ((0, 0), (1, 0)))])
                totals[size] = totals.get(size, 0) + own
    for size, total in totals.items():
        yield pa.record_batch([pa.array([size] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()),
                               pa.array(list(total.astype(float if centres or models else np.int64)))],
                              names=["size", "line", "values"])


def add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all rows with the same size and line, which come side by side."""
    key, total = None, None
    for batch in batches:
        for own, values in zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), batch.column(2)):
            values = values.values.to_numpy()
            if own != key:
                if key is not None:
                    yield pa.record_batch([pa.array([k], pa.int32()) for k in key] + [pa.array([total])],
                                          names=batch.schema.names)
                key, total = own, values
            else:
                total = total + values
    if key is not None:
        yield pa.record_batch([pa.array([k], pa.int32()) for k in key] + [pa.array([total])],
                              names=["size", "line", "values"])


def products(fit: DataFrame, centres: dict[int, np.ndarray] | None = None,
             models: dict[int, Whitening] | None = None) -> dict[int, np.ndarray]:
    """By length of the vectors: their count and sums, then their products, added up over all tasks."""
    kind = f"size int, line int, values array<{'double' if centres or models else 'bigint'}>"
    lines = (fit.mapInArrow(partial(partial_products, centres=centres, models=models), kind)
             .repartition("size", "line").sortWithinPartitions("size", "line").mapInArrow(add_lines, kind))
    found: dict[int, dict[int, list]] = {}
    for row in lines.toLocalIterator():  # one line for each dimension
        found.setdefault(row["size"], {})[row["line"]] = row["values"]
    return {size: np.array([own[i] for i in range(len(own))]) for size, own in found.items()}


def scaled(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """``vectors`` whose components are all finite, with them as whole numbers in ``_v``."""
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).filter(~odd)
            .withColumn("_v", F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))))


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 4,
        scale: int = 256) -> dict[int, Whitening]:
    """Whitening for the vectors of each length, fitted on every distinct vector once.

    A component x counts as ``floor(scale * x)``. Rows whose vector is null,
    empty, or holds a null or non-finite component take no part. Scaled
    components must stay below 2**24 for exact sums.
    """
    distinct = written(scaled(vectors, vector_col, scale).select("_v").distinct(), "distinct-vectors")
    sums = {size: (int(own[0, 0]), own[0, 1:]) for size, own in products(distinct).items()}
    centres = {size: np.rint(total / n).astype(np.int64) for size, (n, total) in sums.items()}
    models = {}
    for size, own in (products(distinct, centres=centres) if sums else {}).items():
        n, total = sums[size]
        shift = own[0, 1:] / n
        covariance = own[1:, 1:] / n - np.outer(shift, shift)
        models[size] = Whitening(n, total, *principal_components(covariance, components), float(covariance.trace()))
    for size, own in (products(distinct, models=models) if models else {}).items():
        mean = own[0, 1:] / models[size].n
        off = own[1:, 1:] / models[size].n - np.outer(mean, mean) - np.eye(len(mean))
        models[size].identity_error = float(np.nanmax(np.abs(off), initial=0))
    return models


def transform(batches: Iterator[pa.RecordBatch], models: dict[int, Whitening]) -> Iterator[pa.RecordBatch]:
    """Rows (..., vector) with the columns that ``whiten`` adds in place of the vector."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            found = [None] * len(part)
            for rows, own in matrices(part.column(part.num_columns - 1)):
                model = models[own.shape[1]]
                share = (model.values / model.trace if model.trace else model.values).tolist()
                # Whole numbers wrap around, so sums are exact wherever the result fits.
                total = np.square(model.n * own - model.sums).sum(1).tolist()
                fits = np.square(model.n * own.astype(float) - model.sums).sum(1) < 2.0**63
                for row, off, fit, white in zip(rows.tolist(), total, fits, model.whitened(own)):
                    found[row] = (model.n, off if fit else None, white, share, model.identity_error)
            n, deviation, white, share, error = zip(*found)
            yield pa.record_batch(
                [*part.columns[:-1], pa.array(n, pa.int64()), pa.array(deviation, pa.int64()),
                 pa.array(white, pa.list_(pa.float64())), pa.array(share, pa.list_(pa.float64())),
                 pa.array(error, pa.float64())],
                names=[*part.schema.names[:-1], "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(vectors: DataFrame, models: dict[int, Whitening], id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 256) -> DataFrame:
    """``id_col, n, deviation, whitened, explained, identity_error`` of every row that ``fit`` would use.

    ``whitened`` and ``explained``, the share of the variance, have one entry for
    each component; a component without variance gives nan. ``n`` is the number of
    distinct vectors of that length, ``deviation`` the sum over dimensions of
    (n * x - sum of all x) squared, null where it exceeds 64 bits. ``identity_error``
    tells how far the covariance of the whitened vectors is from the identity.
    Repeated rows and null ids stay.
    """
    rows = scaled(vectors, vector_col, scale).select(F.col(id_col), "_v")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(partial(transform, models=models), f"`{id_col}` {kind}, n bigint, deviation bigint, "
                           "whitened array<double>, explained array<double>, identity_error double")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the four strongest components, one row for each of them."""
    vectors = read(spark, base_dir, "embeddings")
    each = F.posexplode(F.arrays_zip("whitened", "explained"))
    return (whiten(vectors, fit(vectors)).select("vec_id", "n", "deviation", "identity_error", each.alias("at", "own"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
                    F.expr("nullif(own.whitened, double('nan'))").alias("whitened"),
                    F.col("own.explained").alias("explained"), "identity_error"))
