"""Whitens vectors along their strongest principal components, which contour integration finds.

1. Spark adds up the covariance of all vectors, one partial sum per partition.
2. The signs in a Sturm sequence (the matrix's inertia) tell how many eigenvalues lie
   above a value, so the spectrum is cut in slices that hold a few components each.
3. Each slice is a task of its own.  Solves of the covariance, shifted by points on a
   circle around the slice, are added up; the sum projects random vectors onto the
   slice's eigenvectors, and a Rayleigh-Ritz step extracts them (the FEAST method).
   A slice that does not find as many as the inertia promises fails.

What reaches the driver has as many rows and columns as a vector has entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A slice of the spectrum is halved until it holds at most so many components.
SLICE_COMPONENTS = 8
#: Points on the upper half of the circle around a slice.
NODES = 8
#: Vectors beyond the expected number, which take in what the filter lets through from outside the slice.
SPARE = 8
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def finite_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector has no NULL or non-finite entry and the most common length."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.filter(F.size("vector") > 0).filter(
        F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (size.n if size else -1))


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors in whole steps of 1/64, moved by a million so that they are positive."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(64 * values).astype(np.int64).reshape(batch.num_rows, -1) + 1_000_000


def _totals(rows: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their exact sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _whole(batch).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()])], ["n", "total"])

    parts = rows.select("vector").mapInArrow(add, "n long, total array<long>")
    sums = parts.select("n", F.posexplode("total").alias("entry", "value")).groupBy("entry").agg(
        F.sum("n").alias("n"), F.sum("value").alias("value")).orderBy("entry").collect()
    return (sums[0].n if sums else 0), np.array([row.value for row in sums], dtype=np.int64)


def _second_moments(rows: DataFrame, centred: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of the outer products of all centred vectors, gathered row by row of the matrix."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = centred(batch)
                total = values.T @ values + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([row.tobytes() for row in total])],
                                             ["entry", "sums"])

    def add(table: pa.Table) -> pa.Table:
        parts = np.frombuffer(b"".join(table["sums"].to_pylist())).reshape(table.num_rows, -1)
        return pa.table({"entry": table["entry"][:1], "sums": pa.array([parts.sum(axis=0).tobytes()])})

    schema = "entry int, sums binary"
    lines = rows.select("vector").mapInArrow(multiply, schema).groupBy("entry").applyInArrow(add, schema).orderBy("entry").collect()
    return np.stack([np.frombuffer(line.sums) for line in lines])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    beside = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        column = a[k + 1:, k].copy()
        norm = np.linalg.norm(column)
        beside[k] = norm
        column[0] += norm if column[0] >= 0 else -norm
        length = np.linalg.norm(column)
        if length:
            mirror = column / length
            rest = a[k + 1:, k + 1:]
            turned = 2 * (rest @ mirror)
            turned -= (mirror @ turned) * mirror
            rest -= np.outer(mirror, turned) + np.outer(turned, mirror)
    return np.diagonal(a).copy(), beside


def count_above(bands: tuple[np.ndarray, np.ndarray], value: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are greater than ``value``: the positive pivots of a shifted elimination."""
    diagonal, beside = bands
    tiny = np.finfo(float).tiny ** 0.5
    above, pivot = 0, np.inf
    for entry, square in zip(diagonal.tolist(), [0.0, *(beside ** 2).tolist()]):
        pivot = entry - value - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def slices(bands: tuple[np.ndarray, np.ndarray], low: float, high: float, most: int) -> list[tuple[float, float, int]]:
    """Cuts the top of the spectrum into (low, high, components) so that the slices hold the ``most`` greatest eigenvalues."""
    waiting, found, have = [(low, high, count_above(bands, low), 0)], [], 0
    while waiting and have < most:
        a, b, above_a, above_b = waiting.pop()
        inside, middle = above_a - above_b, (a + b) / 2
        if inside > SLICE_COMPONENTS and b - a > 1e-10 * high:
            above = count_above(bands, middle)
            waiting += [(a, middle, above_a, above), (middle, b, above, above_b)]
        elif inside:
            found.append((a, b, inside))
            have += inside
    return found


def slice_components(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit eigenvectors (columns) of the ``count`` eigenvalues between ``low`` and ``high``."""
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (1 + points))
    centre, radius = (low + high) / 2, (high - low) / 2
    scale, identity = np.abs(matrix).sum(axis=1).max(), np.eye(len(matrix))
    basis = np.random.default_rng(0).standard_normal((len(matrix), min(count + SPARE, len(matrix))))
    for _ in range(40):
        filtered = sum(weight / 2 * (radius * way * np.linalg.solve((centre + radius * way) * identity - matrix, basis)).real
                       for way, weight in zip(turn, weights))
        left, strength, _ = np.linalg.svd(filtered, full_matrices=False)
        left = left[:, strength > 1e-14 * strength[0]]
        values, mixture = np.linalg.eigh(left.T @ matrix @ left)
        basis = left @ mixture
        inside = (values > low) & (values <= high)
        error = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if inside.sum() == count and error.max(initial=0) < 1e-13 * scale:
            return basis[:, inside]
    raise ArithmeticError(f"found {inside.sum()} of {count} components between {low} and {high}")


def principal_components(spark: SparkSession, covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors as columns; those without variance are left out."""
    bands, trace = tridiagonal(covariance), float(np.trace(covariance))
    parts = slices(bands, 1e-12 * trace, 1.001 * trace, most) if trace > 0 else []
    if not parts:
        return np.zeros(0), np.zeros((len(covariance), 0))
    shared = spark.sparkContext.broadcast(covariance)

    def solve(table: pa.Table) -> pa.Table:
        low, high, count = (table[name][0].as_py() for name in ("low", "high", "count"))
        vectors = slice_components(shared.value, low, high, count)
        return pa.table({"vector": pa.array(vectors.T.tolist(), pa.list_(pa.float64()))})

    found = (spark.createDataFrame(parts, "low double, high double, count int").groupBy("low", "high")
             .applyInArrow(solve, "vector array<double>").collect())
    basis, _ = np.linalg.qr(np.array([row.vector for row in found]).T)
    values, mixture = np.linalg.eigh(basis.T @ covariance @ basis)  # slices that touch share no direction after this
    order = np.argsort(-values, kind="stable")[:most]
    return values[order], basis @ mixture[:, order]


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", most: int = 32) -> DataFrame:
    """Every vector on the ``most`` strongest principal components of all vectors, each scaled to variance 1.

    Entries count in whole steps of 1/64.  Returns a row per vector and component (from
    1, strongest first): ``n`` vectors in all; ``deviation``, the squared distance from
    the mean times n^2, exact, or NULL where it exceeds a long; ``whitened``;
    ``explained``, the component's share of all variance; and ``identity_error``,
    how far the covariance of the results is from the identity, measured on them.

    Vectors that are NULL, empty, hold NULL or non-finite entries or have another length
    than most are left out.  Zero vectors, repeated rows, repeated and NULL ids are rows
    like all others.  There are no more components than directions in which the vectors
    vary; an empty table, or one of equal vectors, gives no rows.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = finite_vectors(vectors, id_column, vector_column)
    n, total = _totals(rows)
    if not n:
        return spark.createDataFrame([], WHITENED)
    mean = total / n
    covariance = _second_moments(rows, lambda batch: _whole(batch) - mean) / n
    values, basis = principal_components(spark, covariance, most)
    count = len(values)
    if not count:
        return spark.createDataFrame([], WHITENED)
    scaled, explained = basis / np.sqrt(values), values / np.trace(covariance)
    check = _second_moments(rows, lambda batch: (_whole(batch) - mean) @ scaled) / n
    identity_error = float(np.abs(check - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch)
            centred = whole - mean
            exact = ((n * whole - total) ** 2).sum(axis=1)
            too_large = (centred ** 2).sum(axis=1) * float(n) ** 2 > 9.2e18
            size = batch.num_rows * count
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.repeat(np.arange(batch.num_rows), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)), pa.array(np.full(size, n)),
                pa.array(np.repeat(exact, count), mask=np.repeat(too_large, count)), pa.array((centred @ scaled).ravel()),
                pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(size, identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, WHITENED)
