"""Whitening embeddings: projecting them on principal components of unit variance.

Vectors are turned into whole numbers first, so their sums and products over
any number of rows are exact and do not depend on how Spark splits the work.
The covariance matrix, one row per dimension, is then solved by slicing its
spectrum. An LDL' factorisation of the matrix less a shift tells how many
eigenvalues lie above that shift. Halving intervals by these counts isolates
the wanted eigenvalue, Rayleigh quotient iteration pins it down, and two more
counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package
from eventide.sources.tables import read_table

COMPONENTS = 8
SCALE, OFFSET = 1024.0, 100_000
# A 1x1 pivot must be at least this share of the largest other entry, or a 2x2 pivot is taken.
_PIVOT_SHARE = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``, from the signs of its LDL' pivots."""
    rest, count = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        r = int(size.diagonal().argmax())
        largest = size[r, r]
        np.fill_diagonal(size, 0)
        p, q = divmod(int(size.argmax()), len(rest))
        if largest == 0 and size[p, q] == 0:
            break
        if largest >= _PIVOT_SHARE * size[p, q]:
            pivot, positive = [r], rest[r, r] > 0
        else:
            pivot, positive = [p, q], True  # such a 2x2 pivot has one eigenvalue of either sign
        count += positive
        keep = np.setdiff1d(np.arange(len(rest)), pivot)
        across = rest[np.ix_(keep, pivot)]
        rest = rest[np.ix_(keep, keep)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return int(count)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix and, as rows, their unit eigenvectors.

    Eigenvalues that rounding cannot tell from 0 are left out. Equal
    eigenvalues get orthogonal eigenvectors.
    """
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    norm = np.abs(matrix).sum(axis=1).max(initial=0)
    tiny = 4 * len(matrix) * np.finfo(float).eps * norm
    if not norm:
        return values, vectors
    start = np.cos(np.arange(len(matrix)) ** 1.5)
    for number in range(1, min(count, eigenvalues_above(matrix, tiny)) + 1):
        low, high, above_low, above_high = 0.0, norm + tiny, len(matrix), 0
        while True:
            middle = (low + high) / 2
            if above_low - above_high == 1 or high - low <= tiny:
                value, vector, error = _rayleigh(matrix, middle, start, vectors, tiny)
                slack = error + tiny
                if eigenvalues_above(matrix, value + slack) < number <= eigenvalues_above(matrix, value - slack) and error <= tiny:
                    break
                if high - low <= tiny / 4:
                    raise ArithmeticError(f"component {number} does not converge")
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _rayleigh(matrix: np.ndarray, shift: float, start: np.ndarray, found: np.ndarray, tiny: float) -> tuple[float, np.ndarray, float]:
    """Eigenpair near ``shift``, orthogonal to the ``found`` vectors, and how far it is from being one."""
    vector, best = start, (shift, start, np.inf)
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift += tiny / 8
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if error < best[2]:
            best = quotient, vector, error
        elif step > 3 and best[2] <= tiny:
            break
        if step >= 2:  # the first steps keep the shift and so turn towards the nearest eigenvector
            shift = quotient
    return best


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact ``left.T @ right`` of whole numbers, as Python integers where 64 bits do not hold it."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * len(left)
    if bound < 2**53:
        return (left.astype(float).T @ right.astype(float)).astype(np.int64).astype(object)
    return left.T @ right if bound < 2**62 else left.astype(object).T @ right.astype(object)


def _totals(rows: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the tables of whole numbers that ``part`` makes from blocks of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_whole(batch, dims)).astype(object)
        if not isinstance(total, int):
            i, j = np.indices(total.shape)
            values = pa.array(total.ravel().tolist(), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), values], names=["i", "j", "value"])

    sums = rows.select("x").mapInArrow(add, "i long, j long, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = {(r.i, r.j): int(r.value) for r in sums.collect()}  # one row per pair of dimensions
    shape = tuple(max(k[a] for k in found) + 1 for a in (0, 1))
    return np.array([[found[i, j] for j in range(shape[1])] for i in range(shape[0])], object)


def _whole(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
           scale: float = SCALE, offset: int = OFFSET) -> DataFrame:
    """Project every vector on the leading principal components, scaled to unit variance.

    A component c counts as the whole number floor(scale * c) + offset. Returns
    for every row and component ``key, component`` (from 1, by falling
    variance), ``n`` (vectors fitted), ``deviation`` (sum over the dimensions
    of (n * x - sum of x) squared, exact), ``whitened, explained`` (share of
    the total variance) and ``identity_error`` (largest difference between the
    covariance of the whitened vectors and the identity).

    Vectors that are null, hold null or non-finite entries, or differ in
    length from most others take no part. Null keys and repeated rows count
    like any row. Components without variance are left out, so equal vectors,
    a single vector or an empty table give no rows. Entries beyond 2**40 after
    scaling raise an error.
    """
    spark = df.sparkSession
    ship_package(spark)
    kind = df.schema[key].dataType.simpleString()
    schema = (f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("x"))
    rows = rows.where(F.col("x").isNotNull() & (F.size("x") > 0) & F.forall("x", finite))
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    dims, n = lengths
    fits = lambda v: F.when(F.abs(v) < float(1 << 40), F.floor(v) + offset).otherwise(F.raise_error(F.lit("vector entry too large to whiten")))
    rows = rows.where(F.size("x") == dims).select("key", F.transform("x", lambda v: fits(v * scale)).alias("x"))

    sums = _totals(rows, dims, lambda x: _products(np.ones((len(x), 1), np.int64), x))[0]
    # Subtracting the whole number next to the mean centres the vectors before they are multiplied and
    # keeps the products exact; what is left of the mean is taken off the sums.
    near = np.array([round(s / n) for s in sums.tolist()], np.int64)
    left = sums - n * near.astype(object)
    products = _totals(rows, dims, lambda x: _products(x - near, x - near))
    covariance = ((n * products - np.outer(left, left)) / n**2).astype(float)
    values, vectors = leading_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    explained = values / np.trace(covariance)
    projection = (vectors / np.sqrt(values)[:, None]).T
    remainder = (left / n).astype(float)
    project = lambda x: ((x - near) - remainder) @ projection

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values) + 1, len(values)))
        for batch in batches:
            white = project(_whole(batch, dims))
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (i, j, total)], names=["i", "j", "value"])

    moments = np.zeros((len(values) + 1, len(values)))
    for r in rows.select("x").mapInArrow(spread, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        moments[r.i, r.j] = r.value / n
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch, dims)
            short = n * (float(np.abs(x - near).max(initial=0)) + 1) * dims**0.5 < 2**31
            away = n * (x - near).astype(np.int64 if short else object) - left.astype(np.int64 if short else object)
            deviation = pa.array((away**2).sum(axis=1).tolist(), pa.decimal128(38, 0))
            each = np.repeat(np.arange(len(x)), len(values))
            again = lambda v: pa.array(np.tile(v, len(x)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(each)), again(np.arange(1, len(values) + 1, dtype=np.int32)),
                 pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(project(x).ravel()),
                 again(explained), pa.array(np.full(len(each), error))],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(output, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
