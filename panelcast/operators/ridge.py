"""Weighted ridge regression from a distributed Gram matrix.

Executors add up X'WX for the augmented design [1, x_1 … x_p, y] batch by batch with
NumPy (a p x p product per Arrow batch, never a row per pair); Spark sums the
per-partition matrices; the driver solves the (p+1) x (p+1) system, whose size
depends on the number of inputs only. The same Gram matrix serves any penalty.

The objective is sum w (y - b - x.beta)^2 + alpha * |beta|^2 with the intercept b
unpenalised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

GRAM_SCHEMA = StructType([StructField("i", IntegerType()), StructField("j", IntegerType()),
                          StructField("value", DoubleType())])


def _partial_gram(x_cols: list[str], y_col: str, w_col: str):
    def run(batches):
        k = len(x_cols) + 2
        g = np.zeros((k, k))
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            z = np.empty((len(pdf), k))
            z[:, 0] = 1.0
            z[:, 1:k - 1] = pdf[x_cols].to_numpy(dtype=float)
            z[:, k - 1] = pdf[y_col].to_numpy(dtype=float)
            w = pdf[w_col].to_numpy(dtype=float)
            g += (z * w[:, None]).T @ z
        if seen:
            iu, ju = np.triu_indices(k)
            yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"), "value": g[iu, ju]})
    return run


def gram_matrix(df: DataFrame, x_cols: list[str], y_col: str, w_col: str) -> DataFrame:
    """Rows (i, j, value) for i <= j of sum w z_i z_j with z = [1, x…, y]: positions 0
    (intercept), 1..p (inputs) and p+1 (target)."""
    parts = df.select(*x_cols, y_col, w_col).mapInPandas(_partial_gram(x_cols, y_col, w_col), GRAM_SCHEMA)
    return parts.groupBy("i", "j").agg(F.sum("value").alias("value"))


def solve_ridge(gram_rows, p: int, alpha: float, left_out=()) -> np.ndarray:
    """theta = [b, beta_1 … beta_p] from collected Gram rows. Inputs at the positions
    ``left_out`` (from 1) take no part: the block of the others is solved, and they get 0."""
    k = p + 2
    g = np.zeros((k, k))
    for r in gram_rows:
        g[r["i"], r["j"]] = r["value"]
        g[r["j"], r["i"]] = r["value"]
    theta = np.zeros(p + 1)
    if g[0, 0] <= 0:
        return theta    # no positive weight: nothing to fit
    used = np.setdiff1d(np.arange(p + 1), left_out)
    a, rhs = g[np.ix_(used, used)], g[used, p + 1]
    a[np.arange(1, len(used)), np.arange(1, len(used))] += alpha
    try:
        theta[used] = np.linalg.solve(a, rhs)
    except np.linalg.LinAlgError:
        theta[used] = np.linalg.lstsq(a, rhs, rcond=None)[0]
    return theta


@dataclass
class RidgeModel:
    intercept: float
    coefficients: list[float]
    names: list[str]

    def predict(self, x_cols: list[str]) -> Column:
        """b + x.beta as one SQL expression."""
        terms = [f"{float(self.intercept)!r}D"] + [f"`{c}` * {float(b)!r}D" for c, b in zip(x_cols, self.coefficients)]
        return F.expr(" + ".join(terms))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(0, "intercept", float(self.intercept))]
        rows += [(i + 1, n, float(b)) for i, (n, b) in enumerate(zip(self.names, self.coefficients))]
        schema = StructType([StructField("position", IntegerType()), StructField("input", StringType()),
                             StructField("coefficient", DoubleType())])
        return spark.createDataFrame(rows, schema)


def fitted_ridge(gram_rows, names: list[str], alpha: float, left_out=()) -> RidgeModel:
    theta = solve_ridge(gram_rows, len(names), alpha, left_out)
    return RidgeModel(float(theta[0]), [float(t) for t in theta[1:]], names)
