"""Statistical summaries of panels: cross-sections, groups, correlations, drift.

Weighted moments are computed in two passes where cancellation would hurt: first the
means (a small aggregate), then centred sums against those means. Pairwise feature
statistics are accumulated as matrix products per Arrow batch on the executors and
summed by a final aggregate, so no row ever expands into one row per pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, IntegerType

from panelcast.functions.columns import safe_div
from panelcast.operators.profile import rows_from_struct_list
from panelcast.operators.quantiles import exact_quantiles
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def cross_section_stats(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per time step: rows, distinct series (NULL a value), weight, weighted mean and
    sample spread of the target."""
    y, w = F.col(spec.target), F.col(spec.weight)
    wy = F.when(y.isNotNull(), w)
    return df.groupBy(spec.time).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*spec.keys)).alias("n_series"),
        F.sum(w).alias("weight_sum"),
        safe_div(F.sum(w * y), F.sum(wy)).alias("wmean_target"),
        F.stddev_samp(y).alias("std_target"),
    )


def weighted_group_stats(df: DataFrame, by: list[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per group of rows with a target: count, weight, weighted mean and population
    spread, min and max. NULL group keys form groups of their own."""
    y, w = F.col(spec.target), F.col(spec.weight)
    rows = df.where(y.isNotNull())
    first = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(w).alias("weight_sum"),
        safe_div(F.sum(w * y), F.sum(w)).alias("wmean"),
        F.min(y).alias("min_target"), F.max(y).alias("max_target"))
    means = first.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(by)], "wmean")
    # Group keys may be NULL (a group of its own), so the join back is null-safe.
    cond = [rows[k].eqNullSafe(means[f"_g{i}"]) for i, k in enumerate(by)]
    spread = (rows.join(means, cond)
              .groupBy(*[f"_g{i}" for i in range(len(by))])
              .agg(F.sum(w * (y - F.col("wmean")) ** 2).alias("_ss")))
    back = [first[k].eqNullSafe(spread[f"_g{i}"]) for i, k in enumerate(by)]
    return (first.join(spread, back, "left")
            .select(*[first[k] for k in by], "n_rows", "weight_sum", "wmean",
                    F.sqrt(safe_div(F.col("_ss"), F.col("weight_sum"))).alias("wstd"),
                    "min_target", "max_target"))


def weighted_feature_target_corr(df: DataFrame, features: list[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Weighted Pearson correlation of each feature with the target, over rows where
    both are present and the weight is positive."""
    y, w = F.col(spec.target), F.col(spec.weight)
    base = df.where(y.isNotNull() & (w > 0))
    means = []
    for i, c in enumerate(features):
        m = F.col(c).isNotNull()
        means += [F.count(F.when(m, 1)).alias(f"_n{i}"),
                  safe_div(F.sum(F.when(m, w * F.col(c))), F.sum(F.when(m, w))).alias(f"_mx{i}"),
                  safe_div(F.sum(F.when(m, w * y)), F.sum(F.when(m, w))).alias(f"_my{i}")]
    mrow = base.agg(*means)
    j = base.withColumn("_k", F.lit(1)).join(F.broadcast(mrow.withColumn("_k", F.lit(1))), "_k")
    sums = []
    for i, c in enumerate(features):
        m = F.col(c).isNotNull()
        dx, dy = F.col(c) - F.col(f"_mx{i}"), y - F.col(f"_my{i}")
        sums += [F.sum(F.when(m, w * dx * dy)).alias(f"_sxy{i}"), F.sum(F.when(m, w * dx * dx)).alias(f"_sxx{i}"),
                 F.sum(F.when(m, w * dy * dy)).alias(f"_syy{i}"), F.first(f"_n{i}").alias(f"_n{i}"),
                 ((F.min(F.when(m, F.col(c))) < F.max(F.when(m, F.col(c)))) & (F.min(F.when(m, y)) < F.max(F.when(m, y)))).alias(f"_varies{i}")]
    srow = j.agg(*sums)
    out = rows_from_struct_list(srow, [
        F.struct(F.lit(c).alias("feature"), F.col(f"_n{i}").alias("n_rows"), F.col(f"_sxy{i}").alias("sxy"),
                 F.col(f"_sxx{i}").alias("sxx"), F.col(f"_syy{i}").alias("syy"),
                 F.col(f"_varies{i}").alias("varies")) for i, c in enumerate(features)])
    # A constant column can have a variance of rounding errors, but not two extremes.
    ok = F.col("varies") & (F.col("n_rows") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return out.select("feature", "n_rows", F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("corr"))


_PAIR_SCHEMA = StructType([StructField("i", IntegerType()), StructField("j", IntegerType()),
                           StructField("n", DoubleType()), StructField("sx", DoubleType()),
                           StructField("sy", DoubleType()), StructField("sxx", DoubleType()),
                           StructField("syy", DoubleType()), StructField("sxy", DoubleType()),
                           StructField("x_lo", DoubleType()), StructField("x_hi", DoubleType()),
                           StructField("y_lo", DoubleType()), StructField("y_hi", DoubleType())])


def _pair_moments(features: list[str], shift: np.ndarray):
    k = len(features)

    def run(batches):
        n = np.zeros((k, k)); sx = np.zeros((k, k)); sxx = np.zeros((k, k)); sxy = np.zeros((k, k))
        lo = np.full((k, k), np.inf); hi = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float) - shift
            m = (~np.isnan(x)).astype(float)
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sx += x0.T @ m
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
            for j in range(k):  # extremes of every column over the rows that also have column j
                shared = x[m[:, j] > 0]
                if len(shared):
                    lo[:, j] = np.fmin(lo[:, j], np.fmin.reduce(shared, axis=0))
                    hi[:, j] = np.fmax(hi[:, j], np.fmax.reduce(shared, axis=0))
        iu, ju = np.triu_indices(k, 1)
        yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"), "n": n[iu, ju],
                            "sx": sx[iu, ju], "sy": sx[ju, iu], "sxx": sxx[iu, ju], "syy": sxx[ju, iu],
                            "sxy": sxy[iu, ju], "x_lo": lo[iu, ju], "x_hi": hi[iu, ju],
                            "y_lo": lo[ju, iu], "y_hi": hi[ju, iu]})
    return run


def feature_correlation_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """Unweighted Pearson correlation of every feature pair over rows where both are
    present (pairwise-complete). Each partition adds up its moment matrices with NumPy;
    Spark sums the per-partition matrices."""
    spark = df.sparkSession
    means = df.agg(*[F.avg(c).alias(c) for c in features]).collect()[0]
    shift = np.array([0.0 if means[c] is None else float(means[c]) for c in features])
    parts = df.select(*features).mapInPandas(_pair_moments(features, shift), _PAIR_SCHEMA)
    tot = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
                                       *[F.min(c).alias(c) for c in ("x_lo", "y_lo")], *[F.max(c).alias(c) for c in ("x_hi", "y_hi")])
    names = spark.createDataFrame([(i, c) for i, c in enumerate(features)], "idx int, name string")
    n = F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    ok = (n >= 2) & (vx > 0) & (vy > 0) & (F.col("x_lo") < F.col("x_hi")) & (F.col("y_lo") < F.col("y_hi"))
    nm = F.broadcast(names)
    return (tot.join(nm.select(F.col("idx").alias("i"), F.col("name").alias("feature_x")), "i")
            .join(nm.select(F.col("idx").alias("j"), F.col("name").alias("feature_y")), "j")
            .select("feature_x", "feature_y", n.cast("long").alias("n_rows"),
                    F.when(ok, cov / F.sqrt(vx * vy)).alias("corr")))


def lag_one_autocorrelation(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: Pearson correlation of (previous target, target) over consecutive
    rows where both are present."""
    w = Window.partitionBy(*spec.keys).orderBy(spec.time, spec.id)
    y = F.col(spec.target)
    rows = df.select(*spec.keys, F.lag(y, 1).over(w).alias("_x0"), y.alias("_y0"))
    both = F.col("_x0").isNotNull() & F.col("_y0").isNotNull()
    x, yy = F.when(both, F.col("_x0")), F.when(both, F.col("_y0"))
    g = rows.groupBy(*spec.keys).agg(F.count_if(both).alias("n_pairs"), F.covar_pop(x, yy).alias("_cv"),
                                     F.var_pop(x).alias("_vx"), F.var_pop(yy).alias("_vy"))
    ok = (F.col("n_pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select(*spec.keys, F.col("n_pairs").cast("long").alias("n_pairs"),
                    F.when(ok, F.col("_cv") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("acf1"))


def feature_drift(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: coverage, mean and exact median in train and test, and the share of
    test values outside the train range."""
    spark = train.sparkSession

    def side(df):
        aggs = []
        for i, c in enumerate(features):
            aggs += [F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_m{i}"),
                     F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
        row = df.agg(*aggs).first()
        med = exact_quantiles(df, features, [0.5])
        return row, med

    tr, tr_med = side(train)
    te, te_med = side(test)
    bounds = []
    for i, c in enumerate(features):
        lo, hi = tr[f"_lo{i}"], tr[f"_hi{i}"]
        v = F.col(c)
        outside = v.isNotNull() if lo is None else v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi)))
        bounds.append(F.count_if(outside).alias(f"_o{i}"))
    outs = test.agg(*bounds).first()
    rows = []
    for i, c in enumerate(features):
        tn = te[f"_n{i}"]
        rows.append((c, tr[f"_n{i}"], tn, tr[f"_m{i}"], te[f"_m{i}"], tr_med[c][0], te_med[c][0],
                     (outs[f"_o{i}"] / tn) if tn else None))
    return spark.createDataFrame(rows, "feature string, train_n bigint, test_n bigint, train_mean double, "
                                       "test_mean double, train_median double, test_median double, "
                                       "out_of_range_share double")
