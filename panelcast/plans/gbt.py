"""Boosted trees per series, with a global boosted model as the fallback.

Every series with enough clean train rows gets its own weighted gradient-boosted
model of depth-one trees, fitted with NumPy inside ``cogroup().applyInPandas`` (a
series holds at most one row per time step, so a group always fits in a task).
Series that are short, weightless or seen only in test are predicted by one MLlib
``GBTRegressor`` trained on all clean train rows with the row weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import clamp
from panelcast.plans.forecast_job import run_forecast
from panelcast.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC
MIN_ROWS = 60
ROUNDS = 40
GLOBAL_ROUNDS = 20
LEARNING_RATE = 0.1


def fit_stumps(x: np.ndarray, y: np.ndarray, w: np.ndarray, rounds: int = ROUNDS, rate: float = LEARNING_RATE):
    """Weighted least-squares boosting of depth-one trees. Returns (base, stumps) with
    stumps as (feature, threshold, left value, right value)."""
    base = float(np.sum(w * y) / np.sum(w))
    pred = np.full(len(y), base)
    order = np.argsort(x, axis=0, kind="mergesort")
    xs = np.take_along_axis(x, order, axis=0)
    ws = w[order]
    cw = np.cumsum(ws, axis=0)
    total_w = cw[-1]
    valid = xs[1:] > xs[:-1]                      # split only between distinct values
    stumps = []
    for _ in range(rounds):
        r = y - pred
        rs = (w * r)[order]
        cr = np.cumsum(rs, axis=0)
        wl, rl = cw[:-1], cr[:-1]
        wr, rr = total_w - wl, cr[-1] - rl
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(valid & (wl > 0) & (wr > 0), rl * rl / wl + rr * rr / wr, -np.inf)
        if not np.isfinite(gain).any():
            break
        i, f = np.unravel_index(np.argmax(gain), gain.shape)
        thr = 0.5 * (xs[i, f] + xs[i + 1, f])
        left, right = rate * rl[i, f] / wl[i, f], rate * rr[i, f] / wr[i, f]
        stumps.append((int(f), float(thr), float(left), float(right)))
        pred = pred + np.where(x[:, f] <= thr, left, right)
    return base, stumps


def predict_stumps(x: np.ndarray, base: float, stumps) -> np.ndarray:
    out = np.full(len(x), base)
    for f, thr, left, right in stumps:
        out += np.where(x[:, f] <= thr, left, right)
    return out


def _per_series(x_cols: list[str], lo: float, hi: float, min_rows: int):
    def run(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
        if len(test) == 0 or len(train) < min_rows or train["weight"].sum() <= 0:
            return pd.DataFrame({"id": pd.Series([], dtype=str), "prediction": pd.Series([], dtype=float)})
        base, stumps = fit_stumps(train[x_cols].to_numpy(float), train["y_target"].to_numpy(float),
                                  train["weight"].to_numpy(float))
        p = predict_stumps(test[x_cols].to_numpy(float), base, stumps)
        if lo is not None:
            p = np.clip(p, lo, hi)
        return pd.DataFrame({"id": test["id"].astype(str), "prediction": p})
    return run


def per_group_gbt(spark: SparkSession, data_dir: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """One prediction per test id: from its series' own boosted model when the series
    has at least ``min_rows`` clean train rows, else from the global boosted model."""
    run = run_forecast(spark, data_dir)
    f = run.forecaster
    keys = list(SPEC.keys)
    tr = f.scaled(run.train, keep=[SPEC.id, *keys, SPEC.target, SPEC.weight])
    te = f.scaled(run.test, keep=[SPEC.id, *keys])
    x_cols = f.x_columns
    local = (tr.groupBy(*keys).cogroup(te.groupBy(*keys))
             .applyInPandas(_per_series(x_cols, f.y_min, f.y_max, min_rows), "id string, prediction double"))
    assembler = VectorAssembler(inputCols=x_cols, outputCol="_features")
    gbt = GBTRegressor(featuresCol="_features", labelCol=SPEC.target, weightCol=SPEC.weight,
                       maxIter=GLOBAL_ROUNDS, maxDepth=3, stepSize=LEARNING_RATE, seed=7)
    weighted = tr.where(F.col(SPEC.weight) > 0)
    if weighted.limit(1).count() == 0:
        # Nothing to learn from: the global fallback is the ridge forecast.
        glob = f.predict(run.test).select(SPEC.id, F.col("prediction").alias("_g"))
    else:
        global_model = gbt.fit(assembler.transform(weighted))
        glob = global_model.transform(assembler.transform(te)).select(
            SPEC.id, clamp(F.col("prediction"), F.lit(f.y_min), F.lit(f.y_max)).alias("_g"))
    return (glob.join(local, SPEC.id, "left")
            .select(SPEC.id, F.coalesce(F.col("prediction"), F.col("_g")).alias("prediction"),
                    F.when(F.col("prediction").isNotNull(), "series").otherwise("global").alias("model")))
