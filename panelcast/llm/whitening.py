"""Whitening of embeddings: uncorrelated components of unit variance.

Spark adds up the covariance of all vectors. Its eigenvectors are first found in single
precision, which is cheap. Ogita and Aishima's iteration then corrects them by matrix
products in higher precision, doubling the right digits each time. Eigenvalues too close to
be told apart this way form a cluster, whose few vectors are turned by a small eigenproblem
of their own, shifted so that the differences inside the cluster count in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import bound_batches, read_table

#: The corrections double the right digits, so single precision needs two or three.
MOST_CORRECTIONS = 12
#: A component with less than this share of the variance per dimension is rounding error.
LEAST_SHARE = 1e-14


def _correction(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The change of the approximate eigenvectors ``x`` of ``a``, their eigenvalues, and the
    distance up to which two of these cannot be told apart."""
    norm = lambda m: float(np.linalg.norm(m.astype(float), 2))
    skew = np.eye(len(a), dtype=a.dtype) - x.T @ x
    product = x.T @ (a @ x)
    product = (product + product.T) / 2  # else close eigenvalues blow rounding up to skew vectors
    values = np.diag(product) / (1 - np.diag(skew))
    blur = 2 * (norm(product - np.diag(values)) + norm(a) * norm(skew))
    gap = values - values[:, None]
    apart = np.abs(gap) > blur
    return x @ np.where(apart, (product + values * skew) / np.where(apart, gap, 1), skew / 2), values, blur


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from the largest down, and unit eigenvectors as
    columns, right to double precision."""
    scale = np.abs(matrix).max() or 1.0
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(a.dtype)
    last = np.inf
    for _ in range(MOST_CORRECTIONS):
        change, values, blur = _correction(a, x)
        order = np.argsort(values)
        x, values = (x + change)[:, order], values[order]
        ends = np.flatnonzero(np.diff(values) > blur) + 1
        for cluster in np.split(np.arange(len(a)), ends):
            if len(cluster) > 1:
                v = x[:, cluster]
                inner = v.T @ (a @ v) - values[cluster].mean() * (v.T @ v)
                x[:, cluster] = v @ np.linalg.eigh(inner.astype(float))[1]
        size = np.abs(change).max()
        if size < np.finfo(float).eps or size >= last:
            break
        last = size
    x += x @ (np.eye(len(a), dtype=a.dtype) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values)
    return (values[order] * scale).astype(float), x[:, order].astype(float)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _moments(vectors: DataFrame, width: int, view: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of what ``view`` makes of the vectors: ``width`` numbers each,
    which should have a mean near zero."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for b in batches:
            z = np.column_stack([np.ones(b.num_rows), view(b.column(0))])
            total += z.T @ z
        if total[0, 0]:
            i, j = np.triu_indices(width + 1)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "x"])

    sums = vectors.mapInArrow(add, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    full = np.zeros((width + 1, width + 1))
    full[sums["i"], sums["j"]] = full[sums["j"], sums["i"]] = sums["x"]
    mean = full[0, 1:] / full[0, 0]
    return mean, full[1:, 1:] / full[0, 0] - np.outer(mean, mean)


@dataclass(frozen=True)
class Whitening:
    """A fitted map: ``(vector - centre) @ weights`` has unit covariance over the fit rows."""

    n: int
    sums: list
    centre: np.ndarray
    weights: np.ndarray
    explained: list[float]

    def of(self, column: pa.Array) -> np.ndarray:
        return (_matrix(column, len(self.centre)) - self.centre) @ self.weights

    def apply(self, vectors: Column) -> Column:
        """The components of each vector as an array; null for a null vector."""
        whiten = self.of

        @F.arrow_udf("array<double>")
        def whitened(column: pa.Array) -> pa.Array:
            flat = whiten(column.fill_null([]))
            ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
            return pa.ListArray.from_arrays(ends, flat.ravel())

        return F.when(vectors.isNotNull(), whitened(vectors))

    def identity_error(self, vectors: DataFrame) -> float:
        """Largest difference between the components' covariance over ``vectors`` and the
        identity matrix."""
        k = len(self.explained)
        return float(np.abs(_moments(vectors, k, self.of)[1] - np.eye(k)).max())


def fitted_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on the one column of ``vectors``, arrays of numbers without null or non-finite
    ones. Null vectors take no part, repeated ones count each time, and a vector shorter
    than others counts as ending in zeros.

    Components come in order of falling variance, ``components`` of them at most. Fewer are
    returned if the vectors vary in fewer directions, and None if they do not vary at all or
    there are none.
    """
    bound_batches(vectors.sparkSession)
    v = vectors.toDF("v").where("v IS NOT NULL")
    sums = [r["s"] for r in v.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s")).orderBy("at").collect()]
    if not sums:
        return None
    n, width = v.count(), len(sums)
    # The sums of large numbers are a little off as doubles; what is left of the mean shows by how much.
    near = np.array([float(s / n) for s in sums])
    rest, covariance = _moments(v, width, lambda column: _matrix(column, width) - near)
    values, axes = eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = min(components, int((values > LEAST_SHARE * width * total).sum()))
    if not kept or total <= 0:
        return None
    return Whitening(n, sums, near + rest, axes[:, :kept] / np.sqrt(values[:kept]), [float(e) / total for e in values[:kept]])


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))), F.lit(False))


def squared_deviation(vector: Column, fit: Whitening) -> Column:
    """Sum over the dimensions of ``(n * x - sum)**2`` for a vector of whole numbers, exact
    as decimal(38, 0): the squared distance from the mean, times ``n**2``."""
    apart = F.zip_with(vector, F.lit([int(s) for s in fit.sums]).cast("array<bigint>"),
                       lambda x, s: (F.coalesce(x, F.lit(0)) * F.lit(fit.n).cast("bigint") - s).cast("decimal(19,0)"))
    return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, on whole steps of 1/64.

    One row for each embedding and component. Embeddings that are null or hold a null or
    non-finite number are left out, as are components in which the embeddings do not vary.
    ``deviation`` is null where it exceeds a long; ``exact_deviation`` always has it.
    """
    steps = F.when(finite(F.col("embedding")), F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000))
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", steps.alias("steps")).where("steps IS NOT NULL")
    schema = ("vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double, "
              "exact_deviation decimal(38,0)").format(rows.schema["vec_id"].dataType.simpleString())
    fit = fitted_whitening(rows.select("steps"), 32)
    if fit is None:
        return spark.createDataFrame([], schema)
    error = fit.identity_error(rows.select("steps"))
    wide = rows.select("vec_id", squared_deviation(F.col("steps"), fit).alias("exact"), fit.apply(F.col("steps")).alias("parts"))
    return wide.select("vec_id", "exact", F.posexplode("parts").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"),
        F.expr("try_cast(exact AS bigint)").alias("deviation"), "whitened",
        F.element_at(F.lit(fit.explained), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"), F.col("exact").alias("exact_deviation"))
