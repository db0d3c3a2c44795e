"""Whitening of integer vectors (quantised embeddings) along their leading principal components.

Spark adds up the covariance; its leading eigenvectors come from contour integration (FEAST). Counts
of the eigenvalues above a shift, read from the signs of the pivots of the shifted matrix, bracket
the wanted ones in intervals. Complex solves at points around an interval project a random basis onto
its eigenvectors, a small Rayleigh-Ritz problem separates them, and this repeats until nothing moves.
The counts also say how many there must be, so that none is missed.

Only sums over all rows, the square of the number of dimensions at most, come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gridlens.session import cut_lineage

POINTS = 8
MOST_ROUNDS = 60
#: Eigenvalues this close, as a share of the largest entry, stay in one interval.
SAME = 1e-11


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of a tridiagonal matrix with the eigenvalues of a symmetric one (by reflections)."""
    rest = matrix.astype(float)
    for k in range(len(rest) - 2):
        column = rest[k + 1 :, k].copy()
        length = np.copysign(np.linalg.norm(column), column[0])
        column[0] += length
        size = np.linalg.norm(column)
        if size:
            column /= size
            below = rest[k + 1 :, k + 1 :]
            moved = below @ column
            moved -= (column @ moved) * column
            below -= 2 * (np.outer(column, moved) + np.outer(moved, column))
            rest[k + 1, k] = -length
    return np.diag(rest).copy(), np.diag(rest, -1).copy()


def eigenvalues_above(bands: tuple[np.ndarray, np.ndarray], shifts: np.ndarray | float) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted tridiagonal matrix."""
    diagonal, beside = bands
    least = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0), np.finfo(float).tiny)
    pivot, above = np.inf, 0
    for centre, side in zip(diagonal, np.append(0.0, beside)):
        pivot = centre - np.asarray(shifts) - side**2 / pivot
        pivot = np.where(np.abs(pivot) > least, pivot, -least)
        above = above + (pivot > 0)
    return above


def _located(bands: tuple[np.ndarray, np.ndarray], count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection of all at once."""
    reach = np.abs(bands[0]).max() + 2 * np.abs(bands[1]).max(initial=0.0)
    low, high, wanted = np.full(count, -1.01 * reach), np.full(count, 1.01 * reach), np.arange(1, count + 1)
    for _ in range(50):
        middle = (low + high) / 2
        below = eigenvalues_above(bands, middle) >= wanted
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


def _within(matrix: np.ndarray, bands: tuple[np.ndarray, np.ndarray], low: float, high: float) -> np.ndarray:
    """The eigenvectors whose eigenvalues lie between two shifts, from the largest."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    between = lambda a, b: int(eigenvalues_above(bands, a) - eigenvalues_above(bands, b))
    inside = between(low, high)
    # Eigenvalues beyond twice the radius all but vanish in one round; nearer ones need room in the basis.
    near = between(centre - 2 * radius, centre + 2 * radius)
    basis = np.random.default_rng(0).standard_normal((size, min(size, near + 2)))
    turns = np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    before = np.inf
    for _ in range(MOST_ROUNDS):
        # Points below the real axis are mirror images, so the real part of those above it is enough.
        solves = (np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis) * t for t in turns)
        basis, _ = np.linalg.qr(sum(solves).real)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        chosen = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.abs(matrix @ basis[:, chosen] - basis[:, chosen] * values[chosen]).max(initial=0.0)
        if len(chosen) == inside and error < 1e-12 and error >= before / 2:
            return basis[:, chosen]
        before = error
    raise ArithmeticError(f"{len(chosen)} of {inside} eigenvalues found, error {error}")


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors in columns."""
    size = len(matrix)
    count = min(count, size)
    scale = np.abs(matrix).max() if size else 0.0
    if not scale:
        return np.zeros(count), np.eye(size)[:, :count]
    matrix = matrix / scale
    bands = tridiagonal(matrix)
    places = _located(bands, min(count + 1, size))
    gaps = np.append(places[:-1] - places[1:], 1.0 if count == size else [])
    found = []

    def search(first: int, last: int) -> None:
        """Find the vectors from ``first`` to ``last``, in two intervals where a wide gap parts them."""
        widest = first + int(np.argmax(gaps[first:last])) if last > first else last
        if last > first and gaps[widest] > max((places[first] - places[last]) / 4, SAME):
            search(first, widest)
            search(widest + 1, last)
            return
        margin = max(min(gaps[last], gaps[first - 1] if first else 1.0), SAME) / 2
        found.append(_within(matrix, bands, places[last] - margin, places[first] + margin)[:, : last - first + 1])

    search(0, count - 1)
    # Vectors of close intervals are made orthogonal together.
    basis, _ = np.linalg.qr(np.hstack(found))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1] * scale, basis @ turned[:, ::-1]


def _entries(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _added(df: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum ``part`` (an array of one length) of all rows' vectors: one partial sum for each task, added by Spark."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_entries(batch, column)).ravel() for batch in batches if len(batch))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = df.select(column).mapInArrow(work, f"part array<{kind}>").select(F.posexplode("part"))
    return np.array([row[0] for row in parts.groupBy("pos").agg(F.sum("col")).orderBy("pos").select("sum(col)").collect()])


@dataclass(frozen=True)
class Moments:
    """The number of vectors, their sum in each dimension and their covariance (divisor: their number)."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


def moments(df: DataFrame, column: str) -> Moments:
    """Moments of an array column (bigint or double) whose arrays have one length and no nulls.

    Values are centred before they are multiplied. Sums of whole numbers are exact.
    """
    kind = df.schema[column].dataType.elementType.simpleString()
    count = df.count()
    if not count:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    sums = _added(df, column, lambda x: x.sum(axis=0), kind)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (count * x - sums) / count
        return centred.T @ centred

    return Moments(count, sums, _added(df, column, products, "double").reshape(len(sums), -1) / count)


@dataclass(frozen=True)
class Whitening:
    """``rows`` with ``deviation`` and ``whitened``; and for all of them: ``count``, the share of the
    variance that each component explains, and how far the covariance of ``whitened`` is from the identity."""

    rows: DataFrame
    count: int
    explained: list[float | None]
    identity_error: float | None


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and has finite entries only."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whiten(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """Whiten an ``array<bigint>`` column on its leading principal components.

    The column is replaced by ``deviation``, the exact sum over dimensions of (count * x - sum)^2 (null
    beyond the range of a long), and ``whitened``, one number for each component: the centred vector
    along it, over the root of its eigenvalue. Components without variance are null, as where all rows
    are equal. Vectors that are null or hold a null take no part, nor do those of another length than
    most (of equally frequent lengths, the smallest). Repeated rows count each. Other columns stay.
    """
    whole = vectors.where(usable(F.col(column)))
    lengths = whole.groupBy(F.size(column).alias("_length")).count().orderBy(F.desc("count"), "_length").first()
    whole = whole.where(F.size(column) == (lengths[0] if lengths else 0))
    found = moments(whole, column)
    values, axes = largest_eigenpairs(found.covariance, components)
    total = float(np.trace(found.covariance))
    spread = values > len(found.sums) * np.finfo(float).eps * max(values.max(initial=0.0), 0.0)
    weights = np.where(spread, axes / np.sqrt(np.where(spread, values, 1.0)), 0.0)
    count, sums, flat = found.count, found.sums, ~spread
    kept = [f for f in whole.schema if f.name.lower() not in {column.lower(), "deviation", "whitened"}]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = count * _entries(batch, column) - sums if len(batch) else np.zeros((0, len(sums)), np.int64)
            large = (centred.astype(float) ** 2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
            deviation = pa.array((centred**2).sum(axis=1), mask=large)
            scores = centred / count @ weights
            absent = np.broadcast_to(flat, scores.shape)
            scores = pa.array(scores.ravel(), mask=absent.ravel())
            ends = pa.array(np.arange(len(batch) + 1) * weights.shape[1], pa.int32())
            arrays = [batch.column(f.name) for f in kept] + [deviation, pa.ListArray.from_arrays(ends, scores)]
            yield pa.RecordBatch.from_arrays(arrays, [f.name for f in kept] + ["deviation", "whitened"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "deviation bigint", "whitened array<double>"])
    rows = whole.select(*[F.col(f"`{f.name}`") for f in kept], column).mapInArrow(work, schema)
    rows = cut_lineage(rows)
    filled = rows.select(F.filter("whitened", F.isnotnull).alias("whitened")).where(F.size("whitened") > 0)
    identity = moments(filled, "whitened").covariance
    error = float(np.abs(identity - np.eye(len(identity))).max()) if len(identity) else None
    return Whitening(rows, count, [float(v) / total if total else None for v in values], error)
