"""Whitening of embeddings: principal components by QDWH spectral divide-and-conquer, applied to every row.

Rows are only ever summed and projected by tasks. The Spark driver sees one ``d x d`` covariance for
vectors of ``d`` entries, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.vectors import matrix
from quarry.sources.tables import read_table

SCALE, SHIFT = 64, 1_000_000
LIMB = 31  # sums are kept in two parts, split at this bit, so that 2^32 rows cannot overflow them
EPS = float(np.finfo(np.float64).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric ``a`` by QR-based dynamically weighted Halley steps.

    For a symmetric matrix this is its sign: +1 on eigenvectors above zero, -1 on those below.
    """
    d, eye = len(a), np.eye(len(a))
    x = a / max(float(np.linalg.norm(a)), np.finfo(np.float64).tiny)
    low = max(0.9 * float(np.linalg.svd(x, compute_uv=False)[-1]), EPS / 10)
    for _ in range(30):
        # The weights lift the smallest singular value, at least ``low``, as far as one step can.
        cube = (4 * (1 - low * low) / low ** 4) ** (1 / 3)
        root = math.sqrt(1 + cube)
        alpha = root + math.sqrt(max(0.0, 8 - 4 * cube + 8 * (2 - low * low) / (low * low * root))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(gamma) * x, eye]))
        new = beta / gamma * x + (alpha - beta / gamma) / math.sqrt(gamma) * q[:d] @ q[d:].T
        low = min(1.0, low * (alpha + beta * low * low) / (1 + gamma * low * low))
        step, x = float(np.linalg.norm(new - x)), (new + new.T) / 2
        if step <= 10 * d * EPS:
            break
    return x


def _basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of what a projector keeps, by subspace iteration from fixed random columns."""
    q = np.random.default_rng(rank).standard_normal((len(projector), rank))
    for _ in range(3):
        q, _ = np.linalg.qr(projector @ q)
    return q


def _divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces of ``a``, larger eigenvalues first; None if all eigenvalues agree."""
    d, diagonal = len(a), np.diag(a)
    # The median of the diagonal about halves the spectrum; the mean always lies inside it.
    for shift in (np.median(diagonal), diagonal.mean(), diagonal.mean() + EPS ** 0.75 * np.linalg.norm(a)):
        above = (polar_factor(a - shift * np.eye(d)) + np.eye(d)) / 2
        trace = float(np.trace(above))
        rank = round(trace)
        if 0 < rank < d and abs(trace - rank) < 1e-8:
            return _basis(above, rank), _basis(np.eye(d) - above, d - rank)
    return None


def spectral_components(a: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric ``a``, falling, and their unit eigenvectors as columns.

    The polar factor of ``a`` minus a shift gives the projectors onto the eigenvectors above and
    below the shift. Both subspaces are divided again until each holds one direction, or several of
    one eigenvalue, where any basis will do. Subspaces beyond the largest ``most`` are left out.
    """
    d = len(a)
    most = d if most is None else min(most, d)
    size = float(np.linalg.norm(a))
    values: list[float] = []
    vectors: list[np.ndarray] = []
    # Last in, first out: the larger eigenvalues of every division are finished first.
    ahead = [(np.eye(d), (a + a.T) / 2)] if d else []
    while ahead and len(values) < most:
        basis, part = ahead.pop()
        diagonal = np.diag(part)
        settled = len(part) == 1 or np.linalg.norm(part - np.diag(diagonal)) <= EPS * size
        halves = None if settled else _divide(part)
        if halves is None:
            order = np.argsort(-diagonal, kind="stable")
            values += diagonal[order].tolist()
            vectors += list(basis[:, order].T)
            continue
        for half in reversed(halves):
            inner = half.T @ part @ half
            ahead.append((basis @ half, (inner + inner.T) / 2))
    return np.array(values[:most]), np.array(vectors[:most]).reshape(-1, d).T


def _whole_numbers(embedding: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """floor(64 c) + 1,000,000 for every entry c; what lies beyond 2^61 stays there."""
    return np.clip(np.floor(SCALE * matrix(embedding)), -2.0 ** 61, 2.0 ** 61).astype(np.int64) + SHIFT


def _sums(rows: DataFrame) -> tuple[int, list[int]]:
    """The number of rows and the exact sum of every dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, low, high = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                x = _whole_numbers(batch.column("embedding"))
                n, low, high = n + len(x), low + (x & ((1 << LIMB) - 1)).sum(axis=0), high + (x >> LIMB).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(low), dtype=np.int32)), pa.array(low), pa.array(high),
                                              pa.array(np.full(len(low), n))], names=["i", "low", "high", "n"])

    parts = rows.select("embedding").mapInArrow(add, "i int, low long, high long, n long")
    found = parts.groupBy("i").agg(*[F.sum(F.col(c).cast("decimal(19,0)")).alias(c) for c in ("low", "high", "n")])
    found = found.orderBy("i").collect()
    return (int(found[0].n), [(int(r.high) << LIMB) + int(r.low) for r in found]) if found else (0, [])


def _centred(x: np.ndarray, sums: list[int], n: int) -> np.ndarray:
    """x minus the mean, subtracting its whole part before any rounding."""
    return (x - np.array([s // n for s in sums])).astype(np.float64) - np.array([s % n / n for s in sums])


def _covariance(rows: DataFrame, sums: list[int], n: int) -> np.ndarray:
    """The covariance with divisor ``n``: tasks multiply centred rows, then each matrix row is added up by one task."""
    d = len(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            if batch.num_rows:
                y = _centred(_whole_numbers(batch.column("embedding")), sums, n)
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(d, dtype=np.int32)),
                                          pa.array(list(total), pa.list_(pa.float64()))], names=["i", "values"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for i, values in zip(batch.column("i").to_pylist(), matrix(batch.column("values"))):
                    total[i] = total.get(i, 0) + values
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()),
                                          pa.array(list(total.values()), pa.list_(pa.float64()))], names=["i", "values"])

    schema = "i int, values array<double>"
    parts = rows.select("embedding").mapInArrow(multiply, schema).repartition("i").mapInArrow(add, schema)
    v = np.array([r["values"] for r in parts.orderBy("i").collect()]).reshape(d, d) / n
    return (v + v.T) / 2


def _deviations(x: np.ndarray, sums: list[int], n: int) -> pa.Array:
    """The sum over dimensions of (n x - S)^2, exact; null where it does not fit 64 bits."""
    rough = n * _centred(x, sums, n)
    fits = (rough * rough).sum(axis=1) < 2.0 ** 62
    whole, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])
    out: list[int | None] = [None] * len(x)
    small = n * (x[fits] - whole) - rest
    for i, value in zip(np.flatnonzero(fits).tolist(), (small * small).sum(axis=1).tolist()):
        out[i] = value
    for i in np.flatnonzero(~fits).tolist():
        value = sum((n * v - s) ** 2 for v, s in zip(x[i].tolist(), sums))
        out[i] = value if value < 1 << 63 else None
    return pa.array(out, pa.int64())


def whiten(rows: DataFrame, components: int = 32, slice_rows: int = 4096) -> DataFrame:
    """Project every row of (vec_id, embedding) on the leading principal components, scaled to variance 1.

    Entries c become whole numbers x = floor(64 c) + 1,000,000, whose sums are exact on any
    partitioning. Returns one row per vector and component, numbered from 1 by falling variance:
    vec_id, component, n (vectors used), deviation (squared distance from the mean, times n^2; null
    beyond 64 bits), whitened, explained (share of the total variance) and identity_error (largest
    entry of the whitened covariance minus the identity).

    Vectors that are null or hold null or non-finite entries are left out; all others count, also
    zero vectors, repeated rows and rows without an id. Directions whose variance rounding cannot
    tell from zero have no component, so one vector, or equal ones, give no rows. Equal variances may
    come in any order, the same for all rows. Vectors of different lengths raise an error.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    good = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("embedding").isNotNull() & finite)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    n, sums = _sums(good)
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    covariance = _covariance(good, sums, n)
    values, vectors = spectral_components(covariance, components)
    kept = values > 1e4 * len(sums) * EPS * max(values.max(initial=0.0), 0.0)
    values, vectors = values[kept], vectors[:, kept]
    k = len(values)
    if not k:
        return rows.sparkSession.createDataFrame([], schema)
    scaled = vectors / np.sqrt(values)
    explained = values / np.trace(covariance)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                x = _whole_numbers(part.column("embedding"))
                m = len(x)
                each = pa.array(np.repeat(np.arange(m), k))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                     pa.array(np.full(m * k, n)), _deviations(x, sums, n).take(each),
                     pa.array((_centred(x, sums, n) @ scaled).ravel()), pa.array(np.tile(explained, m)),
                     pa.array(np.full(m * k, error))], names=[f.split()[0] for f in schema.split(", ")])

    return good.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 leading principal components, scaled to variance 1."""
    return whiten(read_table(spark, data_dir, "embeddings"))
