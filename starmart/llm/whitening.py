"""Whitening: vectors projected on their principal components, each scaled to variance 1.

Sums and the centred covariance are added up by Spark, one matrix for each task. The
matrix is as large as the vectors are long, however many there are, so its leading
eigenvectors are found in one place: it is made tridiagonal by Householder reflections,
eigenvalues are bracketed by Sturm counts and halved down, and inverse iteration gives
the vectors, made orthogonal within clusters of close eigenvalues. They are then sent
to all tasks, which project their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm.texts import fields

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the Householder vectors that lead there."""
    a, reflections = matrix.copy(), []
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        v = x / size if size else x
        reflections.append(v)
        below = a[k + 1:, k + 1:]
        p = below @ v
        w = 2 * (p - (v @ p) * v)
        below -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection.

    The signs of the Sturm sequence at x tell how many eigenvalues are less than x.
    """
    squares = np.r_[0.0, off ** 2]
    reach = np.r_[np.abs(off), 0.0] + np.r_[0.0, np.abs(off)]
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = max(EPS * max(abs(low[0]), abs(high[0])), np.finfo(float).tiny)
    below = len(diagonal) - 1 - np.arange(count)  # how many eigenvalues are less than the wanted one
    for _ in range(120):
        x = (low + high) / 2
        less, q = np.zeros(count, int), np.ones(count)
        for d, s in zip(diagonal, squares):
            q = d - x - s / q
            q = np.where(np.abs(q) < tiny * EPS, -tiny * EPS, q)
            less += q < 0
        high, low = np.where(less > below, x, high), np.where(less > below, low, x)
    return (low + high) / 2


def solve(diagonal: np.ndarray, off: np.ndarray, shift: float, y: np.ndarray, tiny: float) -> np.ndarray:
    """x with (T - shift) x = y for a tridiagonal T, by elimination with row exchanges."""
    n = len(diagonal)
    d, e, f, x = (diagonal - shift).tolist(), off.tolist() + [0.0], [0.0] * n, y.tolist()
    for i in range(n - 1):
        below = off[i]
        if abs(below) > abs(d[i]):
            d[i], e[i], f[i], d[i + 1], e[i + 1], below = below, d[i + 1], e[i + 1], e[i], 0.0, d[i]
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = below / (d[i] or tiny)
        d[i + 1] -= factor * e[i]
        e[i + 1] -= factor * f[i]
        x[i + 1] -= factor * x[i]
    for i in reversed(range(n)):
        x[i] = (x[i] - (e[i] * x[i + 1] if i + 1 < n else 0) - (f[i] * x[i + 2] if i + 2 < n else 0)) / (d[i] or tiny)
    return np.array(x)


def components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors, one a row."""
    scale = np.abs(matrix).max() if matrix.size else 0
    if not scale:
        return np.zeros(count), np.eye(count, len(matrix))
    diagonal, off, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, off, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    vectors, start, random = np.empty((count, len(matrix))), 0, np.random.default_rng(3)
    for i in range(count):
        if i and values[i - 1] - values[i] > 1e-3 * norm:
            start = i  # the first of its cluster
        v, shift = random.standard_normal(len(matrix)), values[i] - (i - start) * 2 * EPS * norm
        for _ in range(5):
            v = solve(diagonal, off, shift, v / np.linalg.norm(v), EPS * norm)
            v /= np.abs(v).max()
            for _ in range(2):
                v -= vectors[start:i].T @ (vectors[start:i] @ v)
        vectors[i] = v / np.linalg.norm(v)
    for k, v in reversed(list(enumerate(reflections))):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ v, v)
    return values * scale, vectors


def matrices(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(rows: DataFrame, column: str, mean: np.ndarray, n: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance, by ``n``, of what ``change`` makes of the vectors, whose mean is ``mean``.

    Each task adds up the products of its rows; the sums are added line by line of the matrix.
    """
    size = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = change(matrices(batch.column(0))) - mean
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"line": list(range(size)), "sums": total.tolist()})

    def add(rows):
        return pa.table({"line": rows["line"][:1], "sums": [matrices(rows["sums"].combine_chunks()).sum(0)]})

    schema = fields("line long, sums array<double>")
    lines = rows.select(column).mapInArrow(products, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.array([line.sums for line in sorted(lines)]).reshape(size, size) / n


def whiten(vectors: DataFrame, keep: list[str], most: int = 32, column: str = "embedding", grid: int = 64,
           offset: int = 1_000_000) -> DataFrame:
    """Each vector on up to ``most`` principal components, one row each.

    Entries count as whole numbers, ``floor(grid * entry) + offset``, so sums are exact. Returns the
    columns ``keep`` and ``component`` (from 1, by falling variance), ``n`` (vectors used), ``deviation``
    (squared distance from the mean, times n squared; NULL if it exceeds 64 bits), ``whitened`` (NULL on a
    component without variance), ``explained`` (the component's share of all variance) and
    ``identity_error`` (by how much the whitened values' covariance, measured again, misses the identity).

    Vectors that are NULL or hold NULL, NaN or infinite entries are left out, and so are those of
    another length than most have. Equal rows all count. Without vectors, no rows come back. Where a
    kept column has the name of a new one, the new one replaces it.
    """
    added = fields("component int, n long, deviation long, whitened double, explained double, identity_error double")
    keep = [c for c in keep if c not in added.names]
    schema = T.StructType([*(vectors.schema[c] for c in keep), *added])
    entries = F.transform(F.col(column).cast("array<double>"), lambda c: F.floor(c * grid).cast("long") + offset)
    good = vectors.filter(F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(column) > 0))
    lengths = good.groupBy(F.size(column)).count().orderBy(F.desc("count"), F.desc(F.size(column))).head(1)
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = lengths[0]
    good = good.filter(F.size(column) == size).select(entries.alias("_x"), *(good[c] for c in keep))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += matrices(batch.column(0)).sum(0)
        yield pa.RecordBatch.from_pydict({"at": list(range(size)), "part": total.tolist()})

    parts = good.select("_x").mapInArrow(add_up, fields("at long, part long"))
    sums = np.array([r[1] for r in sorted(parts.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)"))).collect())], object)
    whole = (sums // n).astype(np.int64)  # the mean, and what remains of it, which keeps all digits
    rest = (sums % n).astype(np.int64)
    variance = covariance(good, "_x", rest / n, n, lambda x: x - whole)
    values, axes = components(variance, min(most, size))
    trace = np.trace(variance)
    varied = values > 1e-12 * trace
    scaled = axes[varied].T / np.sqrt(values[varied])

    def project(x: np.ndarray) -> np.ndarray:
        return (x - whole - rest / n) @ scaled

    count = int(varied.sum())
    error = covariance(good, "_x", np.zeros(count), n, project) - np.eye(count) if count else np.zeros((1, 1))
    explained = np.maximum(values, 0) / trace if trace else np.zeros(len(values))
    worst, arrow = float(np.abs(error).max()), to_arrow_schema(added)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for start in range(0, big.num_rows, 1000):
                batch = big.slice(start, 1000)
                x, each = matrices(batch.column(0)), len(values)
                white = np.full((len(x), each), np.nan)
                white[:, varied] = project(x)
                apart = n * (x - whole) - rest
                fits = size * float(np.abs(apart).max()) ** 2 < 2**63
                squares = (apart ** 2).sum(1).tolist() if fits else [s if s < 2**63 else None for s in (apart.astype(object) ** 2).sum(1)]
                new = [np.tile(np.arange(1, each + 1), len(x)), np.full(white.size, n), pa.array(squares, "int64").take(pa.array(np.repeat(np.arange(len(x)), each))),
                       white.ravel(), np.tile(explained, len(x)), np.full(white.size, worst)]
                again = pa.array(np.repeat(np.arange(len(x)), each))
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(again) for c in batch.columns[1:]), *(pa.array(v, f.type, from_pandas=True) for v, f in zip(new, arrow))],
                    names=schema.names)

    return good.mapInArrow(rows, schema)
