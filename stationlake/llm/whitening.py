"""Whitening of embeddings, from exact cross-products counted by bits.

Entries become whole numbers, in steps of 1/256.  Shifted so that none is
negative, the values of a dimension are cut into bit planes, and a plane's bits
of all rows are packed into words.  The cross-product of two dimensions is then
the number of ones that two planes have in common, weighted by the planes'
powers of two: exact, in any order of the rows.  The matrix is centred in whole
numbers too, and only the result is divided and decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import saved

STEPS = 256  # whole numbers for each unit of an entry
COMPONENTS = 4
#: Larger entries count as not finite: their products would not fit into 38 digits.
LARGEST = float(1 << 32)
VALUE = np.dtype("<i8")
WHITENED = "vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"


class Whitening(NamedTuple):
    n: int  # distinct vectors it was learned from
    sums: list[int]  # their sum in each dimension
    axes: np.ndarray  # a column of unit length for each component
    variances: np.ndarray  # along each component; 0 if there is none but rounding
    total: float  # variance of all dimensions

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows less the mean, and n**2 times their squared distance from it."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if most**2 * len(self.sums) < 1 << 63 else object
        away = self.n * x.astype(kind) - np.array(self.sums, kind)
        return away.astype(float) / self.n, (away**2).sum(axis=1)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        """A column for each component, undefined where it has no variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, centred @ self.axes / np.sqrt(self.variances), np.nan)


def quantised(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole numbers of 64 bits, of rows whose
    vector has entries, all of them finite."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            values = pc.fill_null(lists.flatten().cast(pa.float64()), np.nan).to_numpy()
            fine, ends = np.abs(values) <= LARGEST, np.cumsum(sizes)
            wrong = np.concatenate([[0], np.cumsum(~fine)])
            good = np.flatnonzero((sizes > 0) & (wrong[ends] == wrong[ends - sizes]))
            whole = np.floor(np.where(fine, values, 0) * STEPS).astype(VALUE)
            vectors = [whole[ends[k] - sizes[k] : ends[k]].tobytes() for k in good.tolist()]
            yield pa.record_batch([batch.column("vec_id").cast(pa.int64()).take(pa.array(good)), pa.array(vectors, pa.binary())], names=["vec_id", "x"])

    return embeddings.select("vec_id", "embedding").mapInArrow(packed, "vec_id BIGINT, x BINARY")


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The products of all pairs of columns, summed over the rows, as Python integers."""
    low = rows.min(axis=0)
    shifted = (rows - low).astype(np.uint64)
    count, dimensions = rows.shape
    bits = max(1, int(shifted.max()).bit_length())
    packed = np.zeros((dimensions, bits, -(-count // 64) * 8), np.uint8)
    for k in range(bits):
        packed[:, k, : -(-count // 8)] = np.packbits((shifted.T >> np.uint64(k)).astype(np.uint8) & 1, axis=1)
    planes = packed.view(np.uint64)
    ones = np.zeros((2 * bits - 1, dimensions, dimensions), np.int64)  # by the sum of two planes' powers
    for i in range(dimensions):
        for k in range(bits):
            ones[k : k + bits, i] += np.bitwise_count(planes & planes[i, k]).sum(axis=2, dtype=np.int64).T
    products = sum(part.astype(object) << k for k, part in enumerate(ones))
    sums, low = shifted.sum(axis=0).astype(object), low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + count * np.outer(low, low)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), VALUE).reshape(len(column), -1)


def _summed(distinct: DataFrame, products, kind: str) -> np.ndarray:
    """What ``products`` makes of the vectors ``x``, a square matrix for each batch,
    added up by Spark.  The driver gets one number for each pair of columns."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = products(_matrix(batch.column("x")))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.triu_indices(len(total))
            made = [Decimal(v) for v in total[i, j]] if total.dtype == object else total[i, j]
            yield pa.record_batch([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(made, pa.decimal128(38, 0) if total.dtype == object else None)], names=["i", "j", "part"])

    found = distinct.mapInArrow(parts, f"i INT, j INT, part {kind}").groupBy("i", "j").agg(F.sum("part").alias("part")).collect()
    size = 1 + max(r["i"] for r in found)
    out = np.zeros((size, size), object)
    for i, j, part in found:
        out[i, j] = out[j, i] = int(part) if isinstance(part, Decimal) else part
    return out


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from all rows of ``x``, of equal length, as :func:`quantised` makes them."""
    found = _summed(distinct, lambda x: cross_products(np.column_stack([x, np.ones(len(x), VALUE)])), "DECIMAL(38, 0)")
    n, sums = found[-1, -1], found[:-1, -1]
    covariance = ((n * found[:-1, :-1] - np.outer(sums, sums)) / n**2).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    chosen = np.argsort(-variances, kind="stable")[:components]
    rounding = max(variances.max(), 0) * len(variances) * np.finfo(float).eps
    return Whitening(n, list(sums), axes[:, chosen], np.where(variances[chosen] > rounding, variances[chosen], 0), float(np.trace(covariance)))


def identity_error(distinct: DataFrame, fitted: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity at most."""

    def products(x: np.ndarray) -> np.ndarray:
        rows = np.column_stack([fitted.whiten(fitted.centred(x)[0])[:, fitted.variances > 0], np.ones(len(x))])
        return rows.T @ rows

    found = _summed(distinct, products, "DOUBLE").astype(float) / fitted.n
    error = np.abs(found[:-1, :-1] - np.outer(found[:-1, -1], found[:-1, -1]) - np.eye(len(found) - 1))
    return float(error.max()) if error.size else None


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first principal components of each vector, each with unit variance.

    One row for each row of ``embeddings`` (``vec_id``, ``embedding``) and component:
    ``component`` from 1 by falling variance, ``n`` distinct vectors, ``deviation``
    (n**2 times the squared distance from the mean, NULL beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (of the whole result).

    Equal vectors count once in the means and variances, so copies move nothing.
    Rows are left out if their vector is NULL, empty, of another length than most
    are, or has an entry that is NULL, not finite or above 2**32.  A component
    without variance has NULL in ``whitened``.  Other columns are not read.
    """
    spark = embeddings.sparkSession
    rows = saved(quantised(embeddings), "quantised-vectors")
    lengths = rows.groupBy(F.octet_length("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], WHITENED)
    rows = rows.where(F.octet_length("x") == lengths["size"])
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, components)
    error, shares = identity_error(distinct, fitted), fitted.variances / fitted.total if fitted.total else np.zeros(len(fitted.variances))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, deviation = fitted.centred(_matrix(batch.column("x")))
            found, many = fitted.whiten(centred), len(shares)
            every, rows = np.repeat(np.arange(len(found)), many), len(found) * many
            columns = [
                batch.column("vec_id").take(pa.array(every)),
                pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(found))),
                pa.array(np.full(rows, fitted.n)),
                pa.array([v if v < 1 << 63 else None for v in deviation.tolist()], pa.int64()).take(pa.array(every)),
                pa.array(found.reshape(-1), from_pandas=True),
                pa.array(np.tile(shares, len(found))),
                pa.array([error] * rows, pa.float64()),
            ]
            yield pa.record_batch(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(made, WHITENED)
