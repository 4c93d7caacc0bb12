"""Whiten embeddings: uncorrelated components of unit variance, by incremental eigendecomposition.

Every partition keeps the eigenvalues and eigenvectors of what it has seen and updates them
by centred rank-one steps. Each step solves the secular equation for the new eigenvalues;
directions that do not change are deflated. Spectra of partitions are combined by the same
steps, in a tree. A Rayleigh-Ritz pass over all vectors then takes the covariance in the
found basis and removes what rounding has left.

A block of vectors enters as the triangular factor of its centred rows: no more rows than
dimensions, with the same scatter. So an update costs the same whatever the table's size.

Vectors are put on an integer grid first. Each distinct grid vector counts once in the
fit, however many rows share it. Sums are exact, and rows are centred before they are multiplied.

Defined cases: rows whose vector is null, or holds a null or non-finite entry, are dropped, as
are vectors of another length than the most common one (ties: the longer); repeated rows each
get their result; entries beyond +-2^40 grid steps count as that; a component without variance has
``whitened`` null; a deviation beyond a long is null; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepforge.llm.store import saved
from sweepforge.session import ship_package

#: Grid steps per unit and the grid value of zero.
SCALE, ZERO, FURTHEST = 64, 1_000_000, 1 << 40
COMPONENTS = 16
#: Partial results that one task combines, and how often; this covers 64^3 partitions.
FAN, ROUNDS = 64, 3
EPS = np.finfo(float).eps


class Spectrum(NamedTuple):
    """Eigenvalues (ascending) and eigenvectors (columns) of the scatter of ``n`` vectors with these sums."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, each as the pole nearest to it and the distance from it.

    Poles ascend and are distinct, weights are positive. Each root lies right of its pole. A step
    replaces the poles on either side of a root by one that fits value and slope, and takes the
    root of that; where it leaves the bracket, the bracket is halved.
    """
    k = len(poles)
    width = np.append(np.diff(poles), weights.sum())
    left = 1 + (weights[:, None] / (poles[:, None] - (poles + width / 2))).sum(0) >= 0
    nearest = np.arange(k) + ~left
    last = ~left[-1]
    nearest[-1] = k - 1
    gaps = poles[:, None] - poles[nearest]
    low, high = np.where(left, 0.0, -width / 2), np.where(left, width / 2, 0.0)
    if last:
        low[-1], high[-1] = width[-1] / 2, width[-1]
    below = np.arange(k)[:, None] <= np.arange(k)
    a = np.where(nearest == np.arange(k), 0.0, -width)
    b = a + width
    x = (low + high) / 2
    with np.errstate(all="ignore"):
        for _ in range(100):
            away = gaps - x
            terms = weights[:, None] / away
            f = 1 + terms.sum(0)
            low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
            slopes = terms / away
            lower = np.where(below, slopes, 0).sum(0)
            p, q = a - x, b - x
            s, t = lower * p * p, (slopes.sum(0) - lower) * q * q
            c = f - s / p - t / q
            middle = c * (p + q) + s + t
            step = 2 * p * q * f / (middle + np.copysign(np.sqrt(middle * middle - 4 * c * p * q * f), middle))
            step[-1] = p[-1] + s[-1] / (f[-1] - s[-1] / p[-1])
            done = (np.abs(step) <= 4 * EPS * np.abs(x)) | (high - low <= 2 * EPS * np.abs(x))
            if done.all():
                break
            inside = (x + step > low) & (x + step < high)
            x = np.where(done, x, np.where(inside, x + step, (low + high) / 2))
    return nearest, x


def add_outer(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors after adding the outer product of ``row`` with itself."""
    z = row @ vectors
    size = z @ z
    least = 8 * EPS * max(values[-1], size)
    if size <= least * EPS:
        return values, vectors
    vectors, values = vectors.copy(), values.copy()
    # Deflation: of equal eigenvalues only one direction changes; turn the others away from the row.
    starts = np.flatnonzero(np.append(True, np.diff(values) > least))
    for i, j in zip(starts, np.append(starts[1:], len(values))):
        part = z[i:j].copy()
        length = np.sqrt(part @ part)
        if j - i > 1 and length > 0:
            part[-1] += np.copysign(length, part[-1])
            vectors[:, i:j] -= np.outer(vectors[:, i:j] @ part, part) * (2 / (part @ part))
            z[i:j], z[j - 1] = 0, -np.copysign(length, part[-1])
    # ... and directions that the row does not reach stay as they are.
    moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > least)
    if len(moved):
        poles = values[moved]
        nearest, off = secular_roots(poles, z[moved] ** 2)
        gaps = poles[:, None] - poles[nearest] - off
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1)
        # Weights for which the computed roots are exact keep the eigenvectors orthogonal.
        weights = np.copysign(np.sqrt(np.abs(np.prod(-gaps / between, axis=1))), z[moved])
        turn = weights[:, None] / gaps
        vectors[:, moved] = vectors[:, moved] @ (turn / np.sqrt((turn * turn).sum(0)))
        values[moved] = poles[nearest] + off
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def combine(a: Spectrum, n: int, sums: np.ndarray, rows: np.ndarray) -> Spectrum:
    """Add ``n`` vectors with these sums, whose scatter is that of ``rows``."""
    values, vectors = a.values, a.vectors
    if a.n:
        shift = (sums / n - a.sums / a.n) * np.sqrt(a.n * n / (a.n + n))
        rows = np.vstack([rows, shift])
    for row in rows:
        values, vectors = add_outer(values, vectors, row)
    return Spectrum(a.n + n, a.sums + sums, values, vectors)


def _start(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))


def _grid(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("grid").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


PARTIAL = "n long, sums array<long>, numbers array<double>"


def _partial(n: int, sums: np.ndarray, *numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([sums], pa.list_(pa.int64())),
                                       pa.array([np.concatenate([x.ravel() for x in numbers])], pa.list_(pa.float64()))], ["n", "sums", "numbers"])


def _reduced(rows: DataFrame, each: Callable[[Iterator[np.ndarray]], pa.RecordBatch], merge: Callable[[list[tuple]], pa.RecordBatch], size: int) -> tuple | None:
    """One partial result per partition, merged in a tree of tasks; only the last one reaches the caller."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (_grid(b, size) for b in batches if b.num_rows)
        one = next(blocks, None)
        if one is not None:
            yield each((b for part in ([one], blocks) for b in part))

    def merged(table: pa.Table) -> pa.Table:
        parts = zip(*(table.column(c).to_pylist() for c in ("place", "n", "sums", "numbers")))
        return pa.Table.from_batches([merge([(n, np.array(s, np.int64), np.array(x)) for _, n, s, x in sorted(parts)])])

    partial = rows.select("grid").mapInArrow(first, PARTIAL).withColumn("place", F.spark_partition_id())
    for _ in range(ROUNDS):
        group = F.floor(F.col("place") / FAN).cast("int")
        partial = (partial.withColumn("_group", group).groupBy("_group")
                   .applyInArrow(lambda key, t: merged(t).append_column("place", pa.array([key[0].as_py()], pa.int32())), PARTIAL + ", place int"))
    found = partial.first()
    return (found.n, np.array(found.sums, np.int64), np.array(found.numbers)) if found else None


def fit_spectrum(fit: DataFrame, size: int) -> Spectrum | None:
    """Spectrum of all vectors in the column ``grid``, by rank-one updates."""
    def each(blocks: Iterator[np.ndarray]) -> pa.RecordBatch:
        s = _start(size)
        for x in blocks:
            sums = x.sum(0)
            s = combine(s, len(x), sums, np.linalg.qr(x - sums / len(x), mode="r"))
        return _partial(*s)

    def merge(parts: list[tuple]) -> pa.RecordBatch:
        s = Spectrum(parts[0][0], parts[0][1], parts[0][2][:size], parts[0][2][size:].reshape(size, size))
        for n, sums, x in parts[1:]:
            s = combine(s, n, sums, np.sqrt(np.maximum(x[:size], 0))[:, None] * x[size:].reshape(size, size).T)
        return _partial(*s)

    found = _reduced(fit, each, merge, size)
    return found and Spectrum(found[0], found[1], found[2][:size], found[2][size:].reshape(size, size))


def covariance_in(fit: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' coordinates in ``basis``."""
    size, k = basis.shape

    def each(blocks: Iterator[np.ndarray]) -> pa.RecordBatch:
        n, total = 0, np.zeros((k, k))
        for x in blocks:
            y = (x - mean) @ basis
            n, total = n + len(y), total + y.T @ y
        return _partial(n, np.zeros(0, np.int64), total)

    def merge(parts: list[tuple]) -> pa.RecordBatch:
        return _partial(sum(p[0] for p in parts), parts[0][1], sum(p[2] for p in parts))

    n, _, total = _reduced(fit, each, merge, size)
    return total.reshape(k, k) / n


def on_grid(vector: Column) -> Column:
    """Whole grid steps of each entry."""
    steps = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(float(FURTHEST))), F.lit(-float(FURTHEST)))) + ZERO)
    return steps.cast("array<long>")


def usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Add the column ``grid`` to rows with a finite vector of the most common length; return that length too."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.where(F.col(column).isNotNull() & finite)
    common = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    size = common.length if common else 0
    return rows.where(F.size(column) == size).withColumn("grid", on_grid(F.col(column))), size


def whitening_report(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector, with the share of variance that each component explains."""
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    spark = embeddings.sparkSession
    ship_package(spark)
    rows, size = usable(embeddings.select("vec_id", F.col(column).alias("vector")), "vector")
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not size:
        return spark.createDataFrame([], schema)
    fit = saved(rows.select("grid").distinct(), "whitening-fit")
    spectrum = fit_spectrum(fit, size)
    n, sums, mean = spectrum.n, spectrum.sums, spectrum.sums / spectrum.n
    inner = covariance_in(fit, mean, spectrum.vectors)
    values, turn = np.linalg.eigh(inner)
    values, basis = values[::-1][:components], (spectrum.vectors @ turn)[:, ::-1][:, :components]
    trace = np.trace(inner)
    real = values > 1e-12 * trace
    scaled = basis / np.where(real, np.sqrt(np.maximum(values, 0)), np.inf)
    off = np.abs(covariance_in(fit, mean, scaled) - np.diag(real.astype(float))).max()

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _grid(b, size)
            apart = n * (x - ZERO) - (sums - n * ZERO)
            fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array((np.where(fits[:, None], apart, 0) ** 2).sum(1), mask=~fits)
            y = ((x - mean) @ scaled).ravel()
            whitened = pa.ListArray.from_arrays(np.arange(0, len(y) + 1, len(real), dtype=np.int32), pa.array(y, mask=~np.tile(real, len(x))))
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), deviation, whitened], ["vec_id", "deviation", "values"])

    explained = F.array(*[F.lit(float(v / trace) if trace else 0.0) for v in values])
    return (rows.select("vec_id", "grid").mapInArrow(whiten, f"vec_id {kind}, deviation long, values array<double>")
            .select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("place")].alias("explained"), F.lit(float(off)).alias("identity_error")))
