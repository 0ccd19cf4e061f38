"""Whitening of embeddings: principal components from exact covariances.

Covariances come from variances alone: for two dimensions, the variance of their
sum exceeds the sum of their variances by twice their covariance. Vectors are
whole numbers, so every sum of squares is exact, however many rows there are
and however Spark splits them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sums of squares are passed on before they could exceed a 64-bit integer.
MOST = 1 << 62
# Whole numbers above this are squared as Python integers, which have no limit.
WIDE = 1 << 29
BLOCK_ROWS = 4096


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def whole_numbers(vector: Column, steps: int, shift: int = 0) -> Column:
    """Entries in whole steps of ``1 / steps``, rounded down, plus ``shift``."""
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * steps) + shift).cast("long"))


@dataclass(frozen=True)
class Whitening:
    """Components of the ``n`` vectors it was learned from, by falling variance.

    ``centre`` is the mean of each dimension rounded to whole numbers, and
    ``remainder`` is ``n`` times what the mean exceeds it by.
    """

    n: int
    centre: np.ndarray
    remainder: np.ndarray
    components: np.ndarray  # one column each
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the variance of all dimensions."""
        return [float(e / self.total_variance) for e in self.variances]

    def apply(self, vector: Column) -> Column:
        """``values``, the vector's whitened coordinates, and ``deviation``, its distance from the mean.

        ``deviation`` is the exact squared distance times ``n * n``, or null if that
        exceeds a long. Vectors that are null or of another length give null.
        """
        fitted, dims = self, len(self.centre)
        scale = self.components / np.sqrt(self.variances)

        @F.arrow_udf("deviation long, values array<double>")
        def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                offsets = np.asarray(vectors.offsets)
                usable = np.asarray(vectors.is_valid()) & (np.diff(offsets) == dims)
                off_mean = fitted.n * (_matrix(vectors.filter(pa.array(usable)), dims) - fitted.centre) - fitted.remainder
                values = (off_mean / fitted.n) @ scale
                # Integer arithmetic wraps around, so the sum is right whenever it fits.
                fits = np.square(off_mean.astype(float)).sum(axis=1) < 2.0**62
                squares = np.square(off_mean).sum(axis=1)
                counts = np.where(usable, scale.shape[1], 0)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values.ravel()))
                place = np.cumsum(usable) - 1
                deviation = pa.array(squares, pa.int64(), mask=~fits).take(pa.array(place, mask=~usable))
                yield pa.StructArray.from_arrays([deviation, lists], ["deviation", "values"], mask=pa.array(~usable))

        return whiten(vector)


def fit_whitening(vectors: DataFrame, vector_col: str, components: int) -> Whitening:
    """Learn the first ``components`` principal components of all vectors.

    The column holds whole numbers (``array<long>``, see ``whole_numbers``).
    Null and empty vectors do not count, nor do vectors of another length than
    most have (of equally many, the longest). Directions without variance are no
    components, so there may be fewer, or none for an empty table. Only sums
    per dimension and per pair of dimensions reach the driver.
    """
    rows = vectors.select(F.col(vector_col).alias("vector")).filter(F.size("vector") > 0)
    lengths = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        none = np.zeros(0, dtype=np.int64)
        return Whitening(0, none, none, np.zeros((0, 0)), np.zeros(0), 0.0)
    dims, n = lengths
    rows = rows.filter(F.size("vector") == dims)

    sums = _summed(rows, lambda x: x.sum(axis=0), np.zeros(dims, dtype=np.int64))
    centre = np.array([(2 * s + n) // (2 * n) for s in sums])
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    first, second = np.triu_indices(dims)
    squares = _summed(rows, lambda x: np.concatenate(list(_squares_of_sums(x))), centre)

    # n * n times the variances: centring by whole numbers leaves a remainder to take off, exactly.
    spread = [n * q - (rest[i] + (rest[j] if i != j else 0)) ** 2 for q, i, j in zip(squares, first.tolist(), second.tolist(), strict=True)]
    own = [s for s, i, j in zip(spread, first, second, strict=True) if i == j]
    covariance = np.zeros((dims, dims))
    for s, i, j in zip(spread, first.tolist(), second.tolist(), strict=True):
        covariance[i, j] = covariance[j, i] = s / n**2 if i == j else (s - own[i] - own[j]) / (2 * n**2)

    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > dims * np.finfo(float).eps * max(variances.max(), 0.0)]
    directions = directions[:, order]
    # Either sign is right; the largest entry decides, so that reruns agree.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(order))])
    return Whitening(n, centre, np.array(rest), directions, variances[order], sum(own) / n**2)


def identity_error(whitened: DataFrame, values_col: str, components: int) -> float:
    """The largest entry by which the covariance of whitened coordinates, measured over all rows, differs from the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    entries = [F.abs(F.covar_pop(F.col(values_col)[i], F.col(values_col)[j]) - int(i == j)) for i, j in pairs]
    return max((x for x in whitened.agg(*entries).first() if x is not None), default=0.0) if pairs else 0.0


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(len(vectors), dims)


def _squares_of_sums(x: np.ndarray) -> Iterator[np.ndarray]:
    """For each dimension: the sum of its squares, and those of its sums with every later dimension."""
    for i in range(x.shape[1]):
        sums = x[:, i:] + x[:, i : i + 1]
        sums[:, 0] = x[:, i]
        yield (sums * sums).sum(axis=0)


def _summed(rows: DataFrame, measure, centre: np.ndarray) -> list[int]:
    """Exact sums over all rows of what ``measure`` gives for blocks of vectors, each less ``centre``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, most = None, 0
        for batch in batches:
            vectors = batch.column(0)
            for start in range(0, len(vectors), BLOCK_ROWS):
                x = _matrix(vectors[start : start + BLOCK_ROWS], len(centre)) - centre
                largest = int(np.abs(x).max())
                bound = 4 * largest * largest * len(x)
                if total is not None and most + bound >= MOST:
                    yield _numbered(total)
                    total, most = None, 0
                part = measure(x if largest < WIDE else x.astype(object))
                total, most = part if total is None else total + part, most + bound
        if total is not None:
            yield _numbered(total)

    added = rows.mapInArrow(add, "place int, part decimal(38,0)").groupBy("place").agg(F.sum("part").alias("total"))
    return [int(row.total) for row in added.orderBy("place").collect()]


def _numbered(total: np.ndarray) -> pa.RecordBatch:
    exact = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), exact], ["place", "part"])
