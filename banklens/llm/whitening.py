"""Whitens embeddings by an exactly computed covariance.

The entries become whole numbers, and their cross-products are summed without rounding: each block of
rows is turned into bit planes, one for each dimension and binary digit, packed 64 rows to a word; the rows
in which two digits are both set are counted by AND and a population count, and weighted by the
digits' values.  A block shifts each dimension by its own smallest value, so that few digits are needed.
The sums are centred as integers, and only the small matrix that remains is turned into floating-point
numbers for the eigenvectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An entry c counts as floor(c * SCALE) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Rows whose bit planes are held at once.
BLOCK = 1 << 15
#: Components with less than this share of the largest variance are rounding noise.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """Number of vectors, sum of each dimension, the components as columns, their variances, all
    variances' sum, and the largest error of the whitened covariance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def whole_numbers(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy().astype(np.float64)
    return (np.floor(values * SCALE).astype(np.int64) + OFFSET).reshape(len(column), -1)


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each column of x, and of the product of each two columns, as Python integers."""
    low = x.min(axis=0)
    shifted = (x - low).T
    digits = max(1, int(shifted.max()).bit_length())
    planes = np.packbits([(shifted >> k) & 1 for k in range(digits)], axis=2).reshape(digits * len(low), -1)
    planes = np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).view(np.uint64)
    weights = np.array([1 << k for k in range(digits)], dtype=object)
    counts = np.bitwise_count(planes).sum(axis=1, dtype=np.int64).reshape(digits, -1)
    sums = weights @ counts.astype(object)
    products = np.zeros((len(low), len(low)), dtype=object)
    narrow = len(x) << digits < 1 << 62
    for k in range(digits):
        for i in range(len(low)):
            both = np.bitwise_count(planes[k * len(low) + i] & planes).sum(axis=1, dtype=np.int64).reshape(digits, -1)
            row = weights.astype(np.int64) @ both if narrow else weights @ both.astype(object)
            products[i] += row.astype(object) * (1 << k)
    low = low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
    return sums + len(x) * low, products


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All sums of a task's rows: i, j and the sum of the products of columns i and j; column -1 is all ones."""
    total, waiting, rows = None, [], 0

    def add():
        nonlocal total, waiting
        x = np.concatenate(waiting)
        sums, products = cross_products(x)
        block = np.vstack([np.append(sums, len(x)), np.column_stack([products, sums])])
        total, waiting = block if total is None else total + block, []

    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            waiting.append(whole_numbers(batch.column("vector").slice(at, BLOCK)))
            rows += len(waiting[-1])
            if rows >= BLOCK:
                add()
                rows = 0
    if rows:
        add()
    if total is not None:
        size = total.shape[1] - 1
        cells = [(i - 1, j if j < size else -1) for i in range(size + 1) for j in range(size + 1) if i == 0 or i - 1 <= j < size]
        values = [Decimal(int(total[i + 1, j])) for i, j in cells]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x, pa.int32()) for x in zip(*cells)), pa.array(values, pa.decimal128(38, 0))], ["i", "j", "value"])


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``vector``, the entries as doubles, and keep the rows in which all are finite and fit the whole
    numbers, and that are as long as most (the longer of two lengths that are equally frequent)."""
    number = F.col(column).cast("array<double>")
    held = vectors.select("vec_id", number.alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0 ** 50)) & (F.size("vector") > 0))
    common = held.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return held.where(F.size("vector") == (common["size"] if common else 0))


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The leading components of all rows of ``vectors`` (vector); None for an empty table."""
    cells = vectors.select("vector").mapInArrow(_scatter, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(
        F.sum("value").alias("value")).collect()  # one cell for each two dimensions
    if not cells:
        return None
    size = max(c.j for c in cells) + 1
    sums, products, n = np.zeros(size, dtype=object), np.zeros((size, size), dtype=object), 0
    for c in cells:
        if c.i >= 0:
            products[c.i, c.j] = products[c.j, c.i] = int(c.value)
        elif c.j >= 0:
            sums[c.j] = int(c.value)
        else:
            n = int(c.value)
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[v / n ** 2 for v in row] for row in centred], dtype=np.float64)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(variances.max(), 0) * LEAST_SHARE]
    whiten = axes[:, order] / np.sqrt(variances[order])
    error = np.abs(whiten.T @ covariance @ whiten - np.eye(len(order))).max(initial=0.0)
    return Whitening(n, sums, axes[:, order], variances[order], float(np.trace(covariance)), float(error))


def _project(fit: Whitening):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(fit.variances)
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                x = whole_numbers(batch.column("vector"))
                exact = x.astype(object) if np.abs(x).max(initial=0) * 2 * fit.rows >= 2 ** 63 else x
                apart = exact * fit.rows - (fit.sums if exact.dtype == object else fit.sums.astype(np.int64))
                wide = apart if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 2 ** 63 else apart.astype(object)
                deviation = [Decimal(int(v)) for v in (wide * wide).sum(axis=1)]
                values = (apart.astype(np.float64) / fit.rows) @ fit.components / np.sqrt(fit.variances)
                rows, component = np.repeat(np.arange(len(x)), count), np.tile(np.arange(count), len(x))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)), pa.array((component + 1).astype(np.int32)),
                     pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(rows)), pa.array(values.ravel()),
                     pa.array((fit.variances / fit.total)[component])],
                    ["vec_id", "component", "deviation", "whitened", "explained"])
    return emit


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project every vector on the leading components of all vectors, each with variance 1.

    ``vectors`` needs ``vec_id`` (long) and ``embedding``; other columns are ignored.  Returns one row for
    each vector and component: vec_id, component (from 1, the largest variance first), n (vectors), deviation
    (exact: the sum over dimensions of (n * x - sum of x) squared), whitened, explained (the component's
    share of the variance) and identity_error (largest entry of the whitened covariance minus the identity).
    Vectors that are null or empty, hold null or non-finite entries or entries of 2^50 and more, or differ
    in length from most take no part.  Repeated rows count as often as they occur.  Components without
    variance are left out, so that equal vectors, a single one or an empty table give no rows."""
    usable = usable_vectors(vectors)
    fit = fit_whitening(usable, components)
    kind = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, deviation decimal(38,0), whitened double, explained double"
    if fit is None or not len(fit.variances):
        found, fit = usable.sparkSession.createDataFrame([], kind), Whitening(0, *[np.zeros(0)] * 3, 0.0, 0.0)
    else:
        found = usable.mapInArrow(_project(fit), kind)
    return found.select("vec_id", "component", F.lit(fit.rows).cast("long").alias("n"), "deviation", "whitened", "explained",
                        F.lit(fit.identity_error).alias("identity_error"))


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened values of all embeddings; a deviation that no long can hold is null."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
