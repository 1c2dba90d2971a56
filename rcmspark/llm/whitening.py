"""Whitening of embeddings with exactly computed principal components.

Vectors are rounded to integers, so that their scatter matrix is a sum of integers
and the same however the rows are dealt out. Its eigenvalues come from the exact
characteristic polynomial (:mod:`rcmspark.llm.spectrum`): tasks compute it modulo
one prime each, and later one component each. Only tables whose size depends on
the dimension alone pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.llm import spectrum

#: Steps per unit into which entries are rounded down, and what the rounded entries are moved by.
STEPS = 64
SHIFT = 1_000_000
COMPONENTS = 32
#: Rounded entries beyond this count as it, so that sums of products fit 38 digits.
_MOST = 2.0**52
_ROWS = 4096


def _points(batch: pa.RecordBatch, dimension: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and rounded vectors of the rows whose vector has ``dimension`` finite entries."""
    vectors = batch["vector"].cast(pa.list_(pa.float64()))
    batch = batch.filter(pa.array(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dimension))
    entries = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)  # a null entry is NaN
    finite = np.isfinite(entries).all(1)
    with np.errstate(over="ignore"):
        rounded = np.clip(np.floor(STEPS * entries[finite]), -_MOST, _MOST)
    return batch["id"].filter(pa.array(finite)), rounded.astype(np.int64)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact matrix product of integers: in floating point where no sum leaves its 53 digits, else in Python's integers."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2.0**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def _rows(vectors: DataFrame, each: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                yield each(batch.slice(at, _ROWS))

    return vectors.mapInArrow(mapped, schema)


def _scatter(vectors: DataFrame, dimension: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of finite vectors, their sum, and the sum of their outer products."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension + 1, dimension + 1), object)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                points = _points(batch.slice(at, _ROWS), dimension)[1]
                points = np.hstack([points, np.ones((len(points), 1), np.int64)])  # its products are the sums and the count
                total += _product(points.T, points)
        i, j = np.triu_indices(dimension + 1)
        sums = pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], names=["i", "j", "value"])

    total = np.zeros((dimension + 1, dimension + 1), object)
    sums = vectors.mapInArrow(gathered, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    for i, j, value in sums.collect():
        total[i, j] = total[j, i] = int(value)
    return total[-1, -1], total[-1, :-1], total[:-1, :-1]


def principal_components(spark: SparkSession, matrix: np.ndarray, most: int = COMPONENTS) -> tuple[list[float], np.ndarray]:
    """The largest eigenvalues above zero of an integer scatter matrix, and their eigenvectors as columns."""
    dimension, trace = len(matrix), int(np.trace(matrix))
    if not trace:
        return [], np.zeros((dimension, 0))

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array([spectrum.polynomial_modulo(matrix, p) for p in batch["prime"].to_pylist()], pa.list_(pa.int64()))], names=["prime", "rest"])

    moduli = spectrum.primes(spectrum.primes_needed(trace, dimension))
    width = min(len(moduli), spark.sparkContext.defaultParallelism)
    found = spark.createDataFrame([(p,) for p in moduli], "prime long").repartition(width).mapInArrow(residues, "prime long, rest array<long>")
    coefficients = spectrum.polynomial({p: rest for p, rest in found.collect()})

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [spectrum.eigenpair(matrix, coefficients, rank) for rank in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([e for e, _ in own], pa.float64()), pa.array([v.tolist() for _, v in own], pa.list_(pa.float64()))], names=["id", "value", "vector"])

    count = min(most, spectrum.roots_above(coefficients, 0))
    components = spark.range(1, count + 1, 1, min(count, width)).mapInArrow(pairs, "id long, value double, vector array<double>").collect()
    components.sort()
    return [c.value for c in components], np.array([c.vector for c in components]).T


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error`` of each vector with finite entries.

    ``whitened`` has an entry for each of the up to ``most`` largest components, and
    ``explained`` their shares of the variance; components without variance are left
    out. ``deviation`` is the squared distance from the mean, times ``n`` squared.
    ``identity_error`` is the largest entry by which the covariance of all whitened
    vectors differs from the identity. Null vectors and those with a null, infinite
    or NaN entry are dropped, as are vectors of another length than most have (of
    equally frequent lengths the larger counts). Repeated and null ids keep their
    rows. Without any two different vectors no component exists: the arrays are
    empty and the error is null. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_column).alias("id"), F.col(column).alias("vector")).where(F.col("vector").isNotNull())
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimension = length.length if length else 0
    n, sums, products = _scatter(vectors, dimension)
    matrix = products * n - np.outer(sums, sums)
    values, components = principal_components(spark, matrix, most)
    projection = components / np.sqrt(values)  # of n times the distance from the mean
    explained = [float(e / int(np.trace(matrix))) for e in values]

    def whitened(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = _product(np.full((1, 1), n), points.reshape(1, -1)).reshape(points.shape) - sums
        return apart, apart.astype(float) @ projection

    def products_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = whitened(_points(batch, dimension)[1])[1]
        own = np.hstack([own, np.ones((len(own), 1))])
        i, j = np.indices((own.shape[1],) * 2).reshape(2, -1)
        return pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array((own.T @ own).ravel())], names=["i", "j", "value"])

    def result(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, points = _points(batch, dimension)
        apart, own = whitened(points)
        deviation = pa.array([Decimal(int(x)) for x in (apart * apart).sum(1)], pa.decimal128(38, 0))
        return pa.RecordBatch.from_arrays([ids, deviation, pa.array(own.tolist(), pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    error = None
    if values:
        covariance = np.zeros((len(values) + 1,) * 2)
        for i, j, value in _rows(vectors, products_of, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
            covariance[i, j] = value / n
        means = covariance[-1, :-1]
        error = float(np.abs(covariance[:-1, :-1] - np.outer(means, means) - np.eye(len(values))).max())
    kind = vectors.schema["id"].dataType.simpleString()
    rows = _rows(vectors, result, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    return rows.select(F.col("id").alias(id_column), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """A row for each vector and component; a deviation beyond 64 bits (from about ten million vectors on) is null."""
    return whiten(vectors).select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("component", "whitened"), "explained", "identity_error").select(
        "vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", "component").alias("explained"), "identity_error"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings, whitened."""
    return whitened_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
