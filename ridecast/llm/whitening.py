"""Whitening of embedding vectors, with eigenvectors from contour integrals.

Spark sums up the exact covariance of all vectors, and its leading eigenvectors
come from the FEAST method. A contour integral of (zI - V)^-1 around an interval
projects any vector onto the eigenvectors whose eigenvalues lie inside. A few
complex solves along the contour stand for the integral, and a Rayleigh-Ritz step
extracts the eigenvectors from the projected space. The pivots of V - sI tell how
many eigenvalues exceed s (Sylvester's law of inertia), which finds the intervals
beforehand and proves afterwards that no eigenvalue was missed.

Vectors are rounded to a grid of integers first. Sums of integers don't depend on
how Spark deals the rows out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.session import ship_package

COMPONENTS = 8
STEPS = 1024       # grid steps per unit
ORIGIN = 100_000   # grid position of zero
FARTHEST = 2.0 ** 30
NODES = 16         # of the contour, of which half are mirror images
FEWEST = 1e-10     # share of the upper bound of all eigenvalues below which a direction has no variance

ROW_SCHEMA = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def grid_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, grid positions) per vector length, without null, empty and unusable vectors."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), size)
        good = (np.abs(values) < FARTHEST).all(axis=1)  # false for NaN, which also stands for null
        yield rows[good], np.floor(values[good] * STEPS).astype(np.int64) + ORIGIN


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and their exact sum, for the most common length (the greater on a tie)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, grid in grid_vectors(batch.column(0)):
                size = grid.shape[1]
                totals[size] = totals.get(size, 0) + np.concatenate([[len(grid)], grid.sum(axis=0)])
        for size, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size + 1, size, np.int32)), pa.array(np.arange(size + 1, dtype=np.int32)), pa.array(total)], ["size", "slot", "total"])

    sums = (vectors.mapInArrow(add, "size int, slot int, total bigint").groupBy("size", "slot")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    lengths = {row["size"]: int(row["total"]) for row in sums if row["slot"] == 0}
    size = max(lengths, key=lambda s: (lengths[s], s), default=0)
    return lengths.get(size, 0), [int(row["total"]) for row in sorted(sums, key=lambda r: r["slot"]) if row["size"] == size and row["slot"]]


def _covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance with divisor ``n``. Products are taken around the rounded mean, so they stay small and exact."""
    size = len(sums)
    middle = np.array([round(total / n) for total in sums], np.int64)
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            for _, grid in grid_vectors(batch.column(0)):
                if grid.shape[1] == size:
                    centred = (grid - middle).astype(float)
                    products += centred.T @ centred
        if products.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]), dtype=np.int64)), pa.array(products[upper])], ["cell", "total"])

    cells = vectors.mapInArrow(multiply, "cell bigint, total double").groupBy("cell").agg(F.sum("total")).collect()
    products = np.zeros(len(upper[0]))
    for cell, total in cells:
        products[cell] = total
    rest = np.array([total - n * int(m) for total, m in zip(sums, middle, strict=True)], float) / n
    covariance = np.zeros((size, size))
    covariance[upper] = products / n - rest[upper[0]] * rest[upper[1]]
    return covariance + np.triu(covariance, 1).T


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of a symmetric matrix that exceed ``shift``: the positive pivots of its elimination.

    Where every diagonal entry is small against the largest other one, that one's two rows are
    eliminated together. Such a block has one positive and one negative eigenvalue.
    """
    rest, found = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        pair = np.unravel_index(sizes.argmax(), rest.shape)
        if sizes[pair] == 0:
            break
        place = sizes.diagonal().argmax()
        picked = [place] if sizes[place, place] >= 0.64 * sizes[pair] else list(pair)
        others = np.delete(np.arange(len(rest)), picked)
        block, side = rest[np.ix_(picked, picked)], rest[np.ix_(others, picked)]
        found += 1 if len(picked) == 2 else int(block[0, 0] > 0)
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return found


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenvalues in (low, high) with their unit eigenvectors as columns."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(NODES // 2) + 0.5) / (NODES // 2)
    space = np.random.default_rng(size).standard_normal((size, min(size, 2 * expected + 8)))
    for _ in range(60):
        projected = np.zeros_like(space)
        for turn in np.exp(1j * angles):
            projected += (turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, space)).real
        basis = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ mixed
        inside = np.flatnonzero((values > low) & (values < high))
        errors = np.linalg.norm(matrix @ space[:, inside] - space[:, inside] * values[inside], axis=0)
        if len(inside) == expected and errors.max() <= 1e-15 * size:
            return values[inside], space[:, inside]
    raise ArithmeticError(f"{expected} eigenvalues lie between {low} and {high}, but only {len(inside)} were found")


def leading_eigenpairs(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues that aren't zero, falling, with their eigenvectors as columns.

    The range below the largest is cut into intervals whose ends differ by a factor of two at most.
    """
    scale = np.abs(covariance).sum(axis=1).max(initial=0)  # no eigenvalue is larger
    values, vectors = [np.zeros(0)], [np.zeros((len(covariance), 0))]
    if scale > 0:
        matrix, high, above = covariance / scale, 1 + 1e-9, 0
        while above < most and high > FEWEST:
            low = max(high / 2, FEWEST)
            count = count_above(matrix, low)
            if count > above:
                for a, b, held in _parts(matrix, low, high, count, above):
                    found, directions = eigenpairs_between(matrix, a, b, held)
                    values.append(found[::-1] * scale)
                    vectors.append(directions[:, ::-1])
            high, above = (low, count) if low > FEWEST else (0, count)
    return np.concatenate(values)[:most], np.concatenate(vectors, axis=1)[:, :most]


def _parts(matrix: np.ndarray, low: float, high: float, above_low: int, above_high: int) -> Iterator[tuple[float, float, int]]:
    """(low, high] cut into parts with at most 16 eigenvalues, the highest first, unless they are nearly equal."""
    if above_low - above_high <= 16 or high - low < 1e-6 * high:
        if above_low > above_high:
            yield low, high, above_low - above_high
        return
    middle = (low + high) / 2
    above = count_above(matrix, middle)
    yield from _parts(matrix, middle, high, above, above_high)
    yield from _parts(matrix, low, middle, above_low, above)


def whiten(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Project vectors (``vec_id, embedding``) onto their ``most`` leading principal components, each with variance 1.

    Returns a row per vector and component: ``vec_id, component, n, deviation, whitened,
    explained, identity_error``. ``n`` vectors set the mean and the covariance. ``deviation`` is
    the squared distance from the mean on the grid, times n squared (null beyond 64 bits);
    ``explained`` the component's share of the variance; ``identity_error`` the largest entry by
    which the covariance of the whitened values departs from the identity.

    Vectors that are null or empty, hold null, non-finite or huge entries (2^30 or more), or have
    another length than most, are left out. So are components without variance: fewer than
    ``most`` remain if the vectors span fewer directions, and none if all are equal. Repeated rows
    count and are returned each time.
    """
    ship_package(embeddings.sparkSession)
    vectors = embeddings.select("embedding")
    n, sums = _sums(vectors)
    covariance = _covariance(vectors, n, sums) if n else np.zeros((0, 0))
    values, directions = leading_eigenpairs(covariance, most)
    weights, size = directions / np.sqrt(values), len(sums)
    error = float(np.abs(weights.T @ covariance @ weights - np.eye(len(values))).max(initial=0))
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)
    middle = np.array([round(total / n) for total in sums], np.int64)
    rest = [total - n * int(m) for total, m in zip(sums, middle, strict=True)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            for rows, grid in grid_vectors(batch.column("embedding")):
                if grid.shape[1] != size or not count or not len(rows):
                    continue
                centred = grid - middle
                whitened = (centred - np.array(rest, float) / n) @ weights
                farthest = n * int(np.abs(centred).max()) + max(map(abs, rest))
                exact = np.int64 if farthest ** 2 * size < 1 << 63 else object
                distances = ((centred.astype(exact) * n - np.array(rest, exact)) ** 2).sum(axis=1).tolist()
                deviation = pa.array([d if d < 1 << 63 else None for d in distances], pa.int64())
                every = pa.array(np.repeat(np.arange(len(rows)), count))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(np.repeat(rows, count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                     pa.array(np.full(len(every), n)), deviation.take(every), pa.array(whitened.ravel()),
                     pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(every), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return embeddings.select("vec_id", "embedding").mapInArrow(project, f"vec_id {kind}, {ROW_SCHEMA}")
