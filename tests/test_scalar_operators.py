"""Encoders, preprocessing, ridge and scoring on small hand-computed inputs."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.functions.columns import clamp, series_label
from panelcast.operators.encode import apply_target_mean, label_encode, label_vocabulary, target_mean_lookup
from panelcast.operators.preprocess import fit_preprocess, transform
from panelcast.operators.profile import histogram
from panelcast.operators.ridge import fitted_ridge, gram_matrix
from panelcast.operators.truth import wrmse


def test_histogram_closes_the_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    out = [r["n_values"] for r in histogram(df, "v", 4).orderBy("bin").collect()]
    assert out == [1, 1, 1, 2]


def test_histogram_of_a_constant_column_and_of_nothing(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    rows = histogram(df, "v", 4).orderBy("bin").collect()
    assert rows[0]["lower"] == 1.5 and rows[-1]["upper"] == 2.5 and sum(r["n_values"] for r in rows) == 2
    assert histogram(df.where("v > 5"), "v", 4).count() == 0


def test_series_label_collides_but_keys_do_not(spark):
    df = spark.createDataFrame([("a_b", "c"), ("a", "b_c"), (None, "c")], "k1 string, k2 string")
    labels = [r[0] for r in df.select(series_label(["k1", "k2"])).collect()]
    assert labels[0] == labels[1] == "a_b_c" and labels[2] == "None_c"
    assert df.select("k1", "k2").distinct().count() == 3


def test_target_mean_encoding_defaults_to_zero(spark):
    train = spark.createDataFrame([("A", 1.0), ("A", 3.0)], "code string, y_target double")
    test = spark.createDataFrame([("A",), ("Z",), (None,)], "code string")
    out = apply_target_mean(test, target_mean_lookup(train, ["code"]), "code", "code_mean")
    got = {r["code"]: r["code_mean"] for r in out.collect()}
    assert got == {"A": 2.0, "Z": 0.0, None: 0.0}


def test_label_encoding_orders_by_code_point(spark):
    train = spark.createDataFrame([("b",), ("10",)], "k string")
    test = spark.createDataFrame([("3",), ("B",)], "k string")
    vocab = label_vocabulary([train, test], ["k"])
    got = {r["value"]: r["label"] for r in vocab.collect()}
    assert got == {"10": 0, "3": 1, "B": 2, "b": 3}
    coded = {r["k"] for r in label_encode(test, vocab, ["k"]).collect()}
    assert coded == {1, 2}


def test_median_imputation_is_interpolated(spark):
    train = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    state = fit_preprocess(train, ["x"])
    s = state.inputs[0]
    assert s.median == 2.5 and s.q25 == 1.75 and s.q75 == 4.75
    test = spark.createDataFrame([(None,)], "x int")
    out = transform(test, state, keep=[]).first()[0]
    assert out == 0.0          # the median, centred


def test_clipping_keeps_missing_values(spark):
    df = spark.createDataFrame([(-1.0,), (0.5,), (2.0,), (None,)], "v double")
    out = [r[0] for r in df.select(clamp("v", F.lit(0.0), F.lit(1.0))).collect()]
    assert out == [0.0, 0.5, 1.0, None]


def test_robust_scaling_and_zero_spread(spark):
    train = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (3.0, 0.0), (10.0, 0.0), (2.5, 0.0), (2.5, 9.0)],
                                  "a double, b double")
    st = fit_preprocess(train.limit(4), ["a"])
    assert st.inputs[0].median == 2.5 and st.inputs[0].scale == 3.0
    x = transform(train.limit(4).where("a = 10"), st, keep=[], clip=False).first()[0]
    assert x == 2.5
    zero = spark.createDataFrame([(0.0,)] * 5 + [(9.0,)], "b double")
    sz = fit_preprocess(zero, ["b"])
    assert sz.inputs[0].scale == 1.0
    assert transform(zero.where("b = 9"), sz, keep=[]).first()[0] == 9.0


def _ridge(spark, rows, cols, alpha):
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y double, w double")
    return fitted_ridge(gram_matrix(df, cols, "y", "w").collect(), cols, alpha)


def test_ridge_leaves_the_intercept_unpenalised(spark):
    m = _ridge(spark, [(-1.0, 0.0, 1.0), (0.0, 1.0, 2.0), (1.0, 4.0, 1.0)], ["x"], 2.0)
    assert math.isclose(m.coefficients[0], 1.0, abs_tol=1e-12)
    assert math.isclose(m.intercept, 1.5, abs_tol=1e-12)


def test_ridge_splits_a_duplicated_input(spark):
    m = _ridge(spark, [(-1.0, -1.0, 0.0, 1.0), (0.0, 0.0, 1.0, 2.0), (1.0, 1.0, 4.0, 1.0)], ["x", "x2"], 2.0)
    assert all(math.isclose(b, 2 / 3, abs_tol=1e-12) for b in m.coefficients)
    assert math.isclose(m.intercept, 1.5, abs_tol=1e-12)


def test_weighted_rmse(spark):
    df = spark.createDataFrame([(1.0, 3.0), (3.0, 1.0)], "err double, w double")
    r = df.agg(*wrmse(F.col("err"), F.col("w"))).first()
    assert math.isclose(r["wrmse"], math.sqrt(3)) and r["n_rows"] == 2
    zero = spark.createDataFrame([(1.0, 0.0)], "err double, w double")
    assert zero.agg(*wrmse(F.col("err"), F.col("w"))).first()["wrmse"] is None


@pytest.fixture(params=["sketches", "sketches that are off"])
def quantiles(request, monkeypatch):
    from panelcast.operators import quantiles
    if request.param != "sketches":
        # Two values far above every sought one, or below it.
        monkeypatch.setattr(quantiles, "_starts", lambda probs: [e for p in probs for _ in quantiles.MARGINS for e in ((0.98, 0.99) if p < 0.5 else (0.01, 0.02))])
    return quantiles


def test_exact_quantiles_equal_numpy(spark, quantiles):
    import numpy as np
    r = np.random.default_rng(1)
    n = 5000
    cols = {"smooth": r.normal(size=n), "ties": r.integers(0, 4, n).astype(float), "halves": np.repeat([0.0, 1.0], n // 2),
            "constant": np.full(n, 7.0), "gaps": np.where(r.random(n) < 0.5, np.nan, r.normal(size=n) * 1e6), "empty": np.full(n, np.nan),
            "few": np.where(np.arange(n) < 3, np.arange(n), np.nan), "one": np.where(np.arange(n) < 1, 5.0, np.nan)}
    rows = [tuple(None if np.isnan(v) and i % 2 else float(v) for v in row) for i, row in enumerate(zip(*cols.values()))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    probs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = quantiles.exact_quantiles(df, list(cols), probs)
    for c, values in cols.items():
        values = values[~np.isnan(values)]
        assert got[c] == (pytest.approx(np.quantile(values, probs), rel=1e-12) if len(values) else [None] * len(probs))
    assert quantiles.exact_quantiles(df.where("smooth > 100"), ["smooth"], [0.5]) == {"smooth": [None]}


def test_group_quantiles_equal_numpy(spark, quantiles):
    import numpy as np
    r = np.random.default_rng(2)
    groups = {None: r.normal(size=3000), 1: r.integers(0, 5, 900).astype(float), 2: np.array([4.0]), 3: np.array([1.0, 2.0]), 4: np.array([np.nan])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [(1, None)], "g long, v double")
    got = {x["g"]: (x["n"], x["quantiles"]) for x in quantiles.group_quantiles(df, "g", "v", [0.05, 0.5, 0.95]).collect()}
    assert set(got) == {None, 1, 2, 3}
    for g, (n, q) in got.items():
        assert n == len(groups[g]) and q == pytest.approx(np.quantile(groups[g], [0.05, 0.5, 0.95]), rel=1e-12)
