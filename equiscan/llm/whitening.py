"""Whitening of embeddings: projection on the leading principal components, scaled to unit variance.

The covariance is summed up by tasks and needs room for one number per pair of
dimensions, whatever the number of vectors. Its leading eigenvectors are found
on the driver by Householder reflections to a tridiagonal matrix, bisection with
Sturm counts and inverse iteration. They go to every task with the projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.tables import map_batches, read_table, save_step

COMPONENTS = 4
#: Entries are rounded down to this fraction of one, so that equal vectors are equal integers.
STEPS = 256
#: An integer entry from here on is taken for a fault.
LIMIT = 2**31
#: Eigenvalues closer than this, in relation to the largest, get their vectors made orthogonal.
CLUSTER = 1e-3


class Whitener(NamedTuple):
    """What ``fit_whitener`` learned; ``axes`` has one column per component, already scaled."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def _integer_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the sound vectors with ``size`` entries, and these as rows of integers."""
    right = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    places = np.flatnonzero(right.to_numpy(zero_copy_only=False))
    entries = column.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    entries = np.floor(entries.reshape(len(places), size) * STEPS)
    # Nulls have become NaN, which no comparison accepts.
    sound = (np.abs(entries) < LIMIT).all(axis=1)
    return places[sound], entries[sound].astype(np.int64)


def _common_size(vectors: DataFrame) -> int:
    """The most frequent number of entries; of equally frequent ones the largest; 0 without any."""
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().filter("size > 0")
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def _distinct_rows(vectors: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.unique(_integer_rows(batch.column("embedding"), size)[1], axis=0)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * size
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, rows.astype(np.int32).ravel())], ["x"])

    return save_step(map_batches(vectors.select("embedding"), run, "x array<int>").distinct())


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _count_and_sums(rows: DataFrame, size: int) -> tuple[int, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(size, np.int64)
        for batch in batches:
            n += batch.num_rows
            sums += _matrix(batch.column("x"), size).sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"i": np.arange(size, dtype=np.int32), "n": np.full(size, n), "total": sums})

    found = map_batches(rows, run, "i int, n long, total long").groupBy("i").agg(F.sum("n"), F.sum("total")).collect()
    return (found[0][1], np.array([x[2] for x in sorted(found)])) if found else (0, np.zeros(size, np.int64))


def _covariance(rows: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance of the rows after projection on the columns of ``axes``.

    Each task sends one row of sums per row of the matrix.
    """
    size, width = axes.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = (_matrix(batch.column("x"), size) - sums / n) @ axes
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total))], ["i", "row"])

    def add(part: pa.Table) -> pa.Table:
        total = _matrix(part.column("row").combine_chunks(), width).sum(axis=0)
        return pa.table({"i": part.column("i")[:1], "row": pa.array([total])})

    sent = map_batches(rows, products, "i int, row array<double>")
    found = sent.groupBy("i").applyInArrow(add, "i int, row array<double>").collect()
    return np.array([x.row for x in sorted(found)]) / n


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit vectors of the reflections used."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
        mirrors.append(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def _count_above(diagonal: np.ndarray, squares: np.ndarray, value: float, least: float) -> int:
    """How many eigenvalues exceed ``value``: the positive terms of the Sturm sequence."""
    count, q = 0, 1.0
    for d, s in zip(diagonal.tolist(), [0.0, *squares.tolist()], strict=True):
        q = d - value - s / q
        if abs(q) < least:
            q = -least
        count += q > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns."""
    diagonal, beside, mirrors = _tridiagonal(matrix)
    size = len(diagonal)
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = float((diagonal - around).min()), float((diagonal + around).max())
    scale = max(abs(low), abs(high))
    if not scale:
        return np.zeros(min(count, size)), np.eye(size)[:, :count]
    tiny = np.finfo(float).eps * scale

    values = []
    for k in range(1, min(count, size) + 1):
        a, b = low - tiny, high + tiny
        while True:
            middle = (a + b) / 2
            if not a < middle < b:
                break
            if _count_above(diagonal, beside**2, middle, tiny * 1e-16) >= k:
                a = middle
            else:
                b = middle
        values.append(b)

    narrow = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    random, vectors = np.random.RandomState(0), []
    for k, value in enumerate(values):
        near = [v for v, other in zip(vectors, values) if other - value < CLUSTER * scale]
        # A few units beside the eigenvalue the equations can still be solved.
        shifted = narrow - (value + (4 + k) * tiny) * np.eye(size)
        v = random.standard_normal(size)
        for _ in range(4):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                for other in near:
                    v -= (v @ other) * other
        vectors.append(v / np.linalg.norm(v))

    out = np.array(vectors).T
    for k in reversed(range(len(mirrors))):
        out[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ out[k + 1:])
    return np.array(values), out


def fit_whitener(vectors: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Learn the projection from the distinct vectors of the column embedding; None if there is no usable one.

    There are fewer components where the vectors vary in fewer directions.
    """
    size = _common_size(vectors)
    if not size:
        return None
    rows = _distinct_rows(vectors, size)
    n, sums = _count_and_sums(rows, size)
    if not n:
        return None
    covariance = _covariance(rows, n, sums, np.eye(size))
    values, axes = leading_eigenpairs(covariance, components)
    varying = values > size * np.finfo(float).eps * max(np.trace(covariance), 1)
    values, axes = values[varying], axes[:, varying]
    axes = axes / np.sqrt(values)
    error = np.abs(_covariance(rows, n, sums, axes) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitener(n, sums, axes, values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable row of ``vectors`` (vec_id, embedding) and component, numbered from 1.

    Entries are rounded down to steps of 1/256 and given as integers x. n:
    distinct vectors x, from which everything is learned. deviation: squared
    distance of n times x from the sum of these vectors; null if beyond the range
    of a long. whitened: the coordinate on the component, with mean 0 and variance
    1. explained: the component's share of the whole variance. identity_error: how
    far the whitened coordinates' covariance is from the identity.

    Left out are vectors that are null or empty, hold a null, NaN, infinite or
    huge entry (8 million or more), or have another length than most. Repeated
    and null ids are kept as they come. Other columns are ignored. An empty table,
    or one in which all vectors are equal, gives an empty result.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    fitted = fit_whitener(vectors, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, axes, explained, error = fitted
    size, width = axes.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, x = _integer_rows(batch.column("embedding"), size)
            fits = ((float(n) * x - sums) ** 2).sum(axis=1) < 2.0**63 * 0.999
            deviation = ((n * x - sums) ** 2).sum(axis=1)
            each = np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(places[each])),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)),
                pa.array(deviation[each], mask=~fits[each]),
                pa.array(((x - sums / n) @ axes).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_batches(vectors.select("vec_id", "embedding"), run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(read_table(spark, folder, "embeddings"))
