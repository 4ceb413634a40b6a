"""Recursive forecasting: test steps predicted in time order per series, each
prediction fed into the lag and rolling inputs of the later steps.

Only the lag and rolling inputs change along the recursion. Spark computes the rest of each
test row's linear score as a column expression (the static part) and gathers each series'
last train targets and its test rows. Many series then advance in lockstep: one NumPy step
predicts the next row of all series of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import distinct_ids
from panelcast.plans.feature_job import TRAIN_TABLE, series_columns
from panelcast.plans.forecast_job import Forecaster, run_forecast
from panelcast.session import fresh_dir
from panelcast.sources.panel_io import read_panel, write_submission_csv
from panelcast.spec import DEFAULT_SPEC, PanelSpec

SPEC = DEFAULT_SPEC
#: Series that advance together; each takes a few kilobytes.
TOGETHER = 2000


def dynamic_inputs(spec: PanelSpec = SPEC) -> list[str]:
    return [f"lag_{k}" for k in spec.lags] + [f"rolling_{what}_{w}" for w in spec.windows for what in ("mean", "std")]


def _input(targets: np.ndarray, now: int, name: str) -> np.ndarray:
    """A lag or rolling input of all series at one step; NaN where a target is missing."""
    size = int(name.rsplit("_", 1)[1])
    if name.startswith("lag"):
        return targets[:, now - size]
    window = targets[:, now - size:now]
    return window.mean(axis=1) if name.startswith("rolling_mean") else window.std(axis=1, ddof=1)


def _lockstep(model: Forecaster, spec: PanelSpec):
    """``steps`` of a batch of series -> id and prediction of their test rows."""
    depth = max(*spec.lags, *spec.windows)
    inputs = [(s.input, s.median, s.min_value, s.max_value, s.scale, model.model.coefficients[s.position - 1])
              for s in model.state.inputs if s.input in dynamic_inputs(spec) and s.median is not None]
    bounds = (-np.inf, np.inf) if model.y_min is None else (model.y_min, model.y_max)

    def forecast(steps: pa.ListArray) -> pa.RecordBatch:
        size, rows = steps.value_lengths().to_numpy(), steps.flatten()
        series = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(series)) - np.repeat(np.cumsum(size) - size, size)
        column = lambda name: rows.field(name).to_numpy(zero_copy_only=False)
        targets = np.full((len(size), depth + size.max()), np.nan)
        targets[series, depth + at] = column("target")
        static, open_ = np.zeros((len(size), size.max())), np.zeros((len(size), size.max()), dtype=bool)
        static[series, at], open_[series, at] = column("static"), column("open")
        for k in range(size.max()):
            score = static[:, k].copy()
            for name, median, low, high, scale, beta in inputs:
                value = _input(targets, depth + k, name)
                score += beta * (np.where(np.isnan(value), median, np.clip(value, low, high)) - median) / scale
            targets[:, depth + k] = np.where(open_[:, k], np.clip(score, *bounds), targets[:, depth + k])
        found = column("open").astype(bool)
        return pa.RecordBatch.from_arrays([rows.field("id").filter(pa.array(found)), pa.array(targets[series, depth + at][found])],
                                          names=["id", "prediction"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, TOGETHER):
                yield forecast(b.column(0).slice(start, TOGETHER))

    return run


def sequential_predictions(model: Forecaster, train: DataFrame, test: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """``id, prediction`` for every row of the test feature table ``test``. ``train`` holds the
    ids, keys, steps and targets of the raw train rows, one per id."""
    dynamic = set(dynamic_inputs(spec))
    static = " + ".join([f"{model.model.intercept!r}D"] + [f"x{s.position} * {model.model.coefficients[s.position - 1]!r}D"
                                                           for s in model.state.inputs if s.input not in dynamic])
    x = model.scaled(test, keep=[spec.id, *spec.keys, spec.time])
    step = lambda open_, target, static: F.struct(F.col(spec.time).alias("t"), F.lit(open_).alias("open"), F.col(spec.id).alias("id"),
                                                  target.alias("target"), static.alias("static"))
    rows = train.select(*spec.keys, step(False, F.col(spec.target), F.lit(0.0)).alias("step")).unionByName(
        x.select(*spec.keys, step(True, F.lit(None).cast("double"), F.expr(static)).alias("step")))
    # Of what a series knows before its first test row only the latest rows matter. Later train
    # rows stay: truth can be known of steps after an open one.
    first = F.min(F.when(F.col("step.open"), F.col("step.t"))).over(Window.partitionBy(*spec.keys))
    rows = rows.withColumn("first", first).where("first IS NOT NULL").withColumn("early", ~F.col("step.open") & (F.col("step.t") <= F.col("first")))
    nth = F.row_number().over(Window.partitionBy(*spec.keys, "early").orderBy(F.desc("step.t"), F.desc("step.id")))
    rows = rows.withColumn("nth", nth).where(~F.col("early") | (F.col("nth") <= max(*spec.lags, *spec.windows)))
    steps = rows.groupBy(*spec.keys).agg(F.array_sort(F.collect_list("step")).alias("steps"))
    return steps.select("steps").mapInArrow(_lockstep(model, spec), "id string, prediction double")


def sequential_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive forecast of every test id; written as a submission CSV."""
    run = run_forecast(spark, data_dir)
    train = distinct_ids(read_panel(spark, data_dir, TRAIN_TABLE).select(*series_columns(SPEC)), SPEC)
    out = fresh_dir(spark, "sequential")
    write_submission_csv(sequential_predictions(run.forecaster, train, run.test), out)
    return spark.read.schema("id string, prediction double").option("header", True).csv(out)
