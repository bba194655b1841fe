"""Whitening of embeddings, with a covariance that is exact.

Vector entries become whole numbers on a grid.  The covariance then needs only sums of
products of whole numbers, and these come from bits: every task shifts each dimension to
start at 0, packs its bit planes across rows into 64-bit words, and counts the ones in the
AND of every two planes, weighted by their powers of two.  Task sums are added up per pair
of dimensions by Spark, so what reaches the driver depends on the dimensions alone.  The
sums are centred as whole numbers before they are divided and decomposed.

Copies of a vector count once in the fit, so a vector that many rows share does not decide
the axes.

Defined results for odd rows:
- vectors that are null or hold null, NaN or infinite entries are left out;
- a vector shorter than the longest one counts as 0 in the missing dimensions;
- entries beyond what a long holds on the grid count as the largest or smallest long;
- repeated ids give one result per row, and a null id is kept;
- directions in which the vectors do not differ have null whitened values;
- without any vector the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import written

#: Rows whose bits are packed together: 64 words for every bit plane.
ROWS_AT_ONCE = 4096
#: Eigenvalues below this share of the total variance are rounding errors of zero.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """n distinct vectors with their sums, and the axes (one column each) that give them unit variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def grid_points(vectors: DataFrame, vector: str = "embedding", steps: int = 256) -> DataFrame:
    """Add x: the entries times steps, rounded down, all of one length.  Unusable vectors are left out."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = vectors.where(F.col(vector).isNotNull() & F.forall(vector, finite))
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * steps))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size(vector))
    return usable.withColumn("x", F.concat(x, missing))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _planes(shifted: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of unsigned whole numbers: (dimensions, bits, words), a row of numbers in each bit position."""
    rows, dims = shifted.shape
    padded = np.zeros((-(-rows // 64) * 64, dims), np.uint64)
    padded[:rows] = shifted
    planes = [np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8).T, axis=1) for b in range(bits)]
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(np.uint64)


def products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums of x, and sums of the products of every two columns, as Python's whole numbers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = x.astype(np.uint64) - low.astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    planes = _planes(shifted, bits)
    weight = np.array([1 << b for b in range(bits)], object)
    sums = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object) @ weight
    cross = np.zeros((dims, dims), object)
    for i in range(dims):
        ones = np.bitwise_count(planes[i, None, :, None] & planes[i:, None]).sum(axis=3, dtype=np.int64)
        by_power = np.zeros((dims - i, 2 * bits - 1), np.int64)
        for b in range(bits):
            by_power[:, b:b + bits] += ones[:, b]
        cross[i, i:] = cross[i:, i] = by_power.astype(object) @ np.array([1 << b for b in range(2 * bits - 1)], object)
    start = low.astype(object)
    cross += np.outer(start, sums) + np.outer(sums, start) + rows * np.outer(start, start)
    return sums + rows * start, cross


def _scatter(points: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and sums of products over the rows of points (x)."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, cross = 0, 0, 0
        for batch in batches:
            x = _matrix(batch.column(0))
            for start in range(0, len(x), ROWS_AT_ONCE):
                part = x[start:start + ROWS_AT_ONCE]
                s, c = products(part)
                n, sums, cross = n + len(part), sums + s, cross + c
        if n:
            i, j = np.triu_indices(len(sums))
            # The row of dimension -1 holds the sums, and their number in the first column.
            total = [Decimal(int(v)) for v in [n, *sums, *cross[i, j]]]
            dims = np.arange(-1, len(sums))
            yield pa.record_batch({"i": np.r_[np.full(len(dims), -1), i], "j": np.r_[dims, j],
                                   "total": pa.array(total, pa.decimal128(38, 0))})

    rows = points.select("x").mapInArrow(add_up, "i long, j long, total decimal(38, 0)") \
        .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    dims = max((r.j for r in rows), default=-1) + 1
    n, sums, cross = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
    for i, j, total in rows:
        if j < 0:
            n = int(total)
        elif i < 0:
            sums[j] = int(total)
        else:
            cross[i, j] = cross[j, i] = int(total)
    return n, sums, cross


def fit(points: DataFrame, components: int = 4) -> Whitening | None:
    """Learn the axes of the largest variance from the distinct points x; None if there is no point.

    points should be a written table: it is read once, as is its number of distinct rows.
    """
    n, sums, cross = _scatter(points)
    if not n or not len(sums):
        return None
    centred = n * cross - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = sum(int(v) for v in centred.diagonal()) / (n * n)
    spread = values > LEAST_SHARE * total
    scale = np.where(spread, 1 / np.sqrt(np.where(spread, values, 1)), np.nan)
    return Whitening(n, [int(s) for s in sums], vectors * scale,
                     np.where(spread, values, 0) / total if total else np.zeros(len(values)))


def whiten(points: DataFrame, model: Whitening, id_column: str = "vec_id") -> DataFrame:
    """For every row of points (id, x): deviation, an exact measure of its distance from the centre, and whitened.

    deviation is the sum over dimensions of (n * x - sum)^2.  whitened holds the row's position on each
    axis, in units of the standard deviation there.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, centre = np.array(model.sums, object), model.centre
        for batch in batches:
            x = _matrix(batch.column(1))
            for start in range(0, len(x), ROWS_AT_ONCE):
                part = x[start:start + ROWS_AT_ONCE]
                away = ((model.n * part.astype(object) - sums) ** 2).sum(axis=1)
                places = (part - centre) @ model.axes
                flat = pa.array(places.ravel(), pa.float64(), from_pandas=True)
                ends = pa.array(np.arange(0, places.size + 1, places.shape[1]), pa.int32())
                yield pa.record_batch({
                    id_column: batch.column(0).slice(start, len(part)),
                    "deviation": pa.array([Decimal(int(v)) for v in away], pa.decimal128(38, 0)),
                    "whitened": pa.ListArray.from_arrays(ends, flat)})

    kind = points.schema[id_column].dataType.simpleString()
    return points.select(id_column, "x").mapInArrow(
        measure, f"`{id_column}` {kind}, deviation decimal(38, 0), whitened array<double>")


def identity_error(points: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened points is from the identity, at most."""
    axes = [k for k in range(model.axes.shape[1]) if not np.isnan(model.axes[0, k])]
    if not axes:
        return 0.0
    places = whiten(points.select(F.lit(0).alias("row"), "x"), model, "row")
    pairs = [(a, b) for a in axes for b in axes if a <= b]
    found = places.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for (a, b), value in zip(pairs, found))


def whitened_vectors(vectors: DataFrame, components: int = 4, id_column: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """Per usable vector and component (from 1): its whitened value, with figures of the fit.

    Columns: the id, component, n (distinct vectors), deviation, whitened, explained (the component's share
    of all variance) and identity_error.
    """
    points = grid_points(vectors.select(id_column, vector), vector)
    distinct = written(points.select("x").distinct(), "distinct_vectors")
    model = fit(distinct, components)
    if model is None:
        kind = points.schema[id_column].dataType.simpleString()
        return vectors.sparkSession.createDataFrame(
            [], f"`{id_column}` {kind}, component int, n long, deviation decimal(38, 0), whitened double, "
                "explained double, identity_error double")
    explained = F.array(*[F.lit(float(v)) for v in model.explained])
    return whiten(points, model, id_column) \
        .select(id_column, "deviation", F.posexplode("whitened").alias("place", "whitened")) \
        .select(id_column, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                "whitened", explained[F.col("place")].alias("explained"),
                F.lit(identity_error(distinct, model)).alias("identity_error"))
