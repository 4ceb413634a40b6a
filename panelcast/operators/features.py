"""Series features: lags, trailing rolling statistics, trend terms and expanding
target means.

All per-series features share one window spec, so Spark computes them with one
exchange and one sort. Cross-series means are aggregated per (key, time step) first
and joined back, so no window ever runs over a low-cardinality key of the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import series_label
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def series_window(spec: PanelSpec = DEFAULT_SPEC, df_columns=None):
    order = [spec.time]
    if df_columns is None or spec.flag in df_columns:
        order.append(spec.flag)
    order.append(spec.id)
    return Window.partitionBy(*spec.keys).orderBy(*order)


def feature_expressions(spec: PanelSpec = DEFAULT_SPEC, df_columns=None) -> dict:
    """Lag, rolling and trend columns as window expressions over one shared spec.

    ``lag_k`` is the target k rows earlier in the series (gaps in time are ignored).
    Rolling values cover the w previous rows, the current one excluded, and are NULL
    unless all w targets are present.
    """
    w = series_window(spec, df_columns)
    y = F.col(spec.target)
    exprs = {f"lag_{k}": F.lag(y, k).over(w) for k in spec.lags}
    for n in spec.windows:
        frame = w.rowsBetween(-n, -1)
        full = F.count(y).over(frame) == n
        exprs[f"rolling_mean_{n}"] = F.when(full, F.avg(y).over(frame))
        exprs[f"rolling_std_{n}"] = F.when(full, F.stddev_samp(y).over(frame))
    t = F.col(spec.time).cast("long")
    exprs["time"] = t
    exprs["time_sq"] = t * t
    return exprs


def add_series_label(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return df.withColumn(spec.label, series_label(spec.keys))


def add_series_features(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Label, lags, rolling statistics and trend terms in one projection."""
    exprs = {spec.label: series_label(spec.keys), **feature_expressions(spec, df.columns)}
    return df.withColumns(exprs)


def trend_features(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    t = F.col(spec.time).cast("long")
    return df.withColumns({"time": t, "time_sq": t * t})


def prior_mean_lookup(df: DataFrame, by: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (non-null ``by`` value, time step) occurring in ``df``: count and mean of the
    non-null targets with the same value at strictly earlier steps.

    Rows of one step never see each other. The window runs over the aggregated
    (value, step) table, whose size is bounded by values x steps, not by rows.
    """
    y = F.col(spec.target)
    per_step = (df.where(F.col(by).isNotNull())
                .groupBy(F.col(by).alias("value"), F.col(spec.time).alias(spec.time))
                .agg(F.sum(y).alias("_s"), F.count(y).alias("_n")))
    earlier = Window.partitionBy("value").orderBy(spec.time).rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("long")
    return per_step.select(
        "value", spec.time,
        n.alias("prior_count"),
        F.when(n > 0, F.sum("_s").over(earlier) / n).alias("prior_mean"),
    )


def add_expanding_means(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Leakage-free target means: for each (key, name) in ``spec.mean_keys`` the mean
    target of earlier steps with the same non-null key; NULL when there is none."""
    out = df
    for by, name in spec.mean_keys:
        lk = prior_mean_lookup(df, by, spec).select(
            F.col("value").alias(by), spec.time, F.col("prior_mean").alias(name))
        out = out.join(lk, [by, spec.time], "left")
    return out


def add_group_means(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Whole-history mean target of each key on every row (uses later values)."""
    out = df
    for by, name in spec.mean_keys:
        means = (df.where(F.col(by).isNotNull()).groupBy(by)
                 .agg(F.avg(spec.target).alias(name)))
        out = out.join(means, by, "left")
    return out
