"""Profiling and encoding jobs on hand-made rows and against pandas."""

import numpy as np
import pandas as pd
import pytest

import pandas_reference as ref
from panelcast.operators import profile
from panelcast.operators.features import add_group_means
from panelcast.operators.stats import feature_drift
from panelcast.plans import feed_jobs


@pytest.fixture(scope="module")
def table(spark):
    nan = float("nan")
    rows = [("a", 1, 2.0, nan), ("b", None, nan, None), (None, 3, -1.5, None), ("a", 7, None, 0.0)]
    return spark.createDataFrame(rows, "key string, n long, x double, y double")


def test_table_profile_lists_every_column(table):
    got = [tuple(r) for r in profile.table_profile(table, "t").orderBy("position").collect()]
    assert got == [("t", i, name, kind, 4, 4) for i, name, kind in [(1, "key", "string"), (2, "n", "bigint"), (3, "x", "double"), (4, "y", "double")]]


def test_null_counts_take_nan_as_missing(table):
    assert {r["column_name"]: (r["n_missing"], r["n_rows"]) for r in profile.null_counts(table).collect()} == {
        "key": (1, 4), "n": (1, 4), "x": (2, 4), "y": (3, 4)}


def test_top_null_columns_break_ties_by_name(table):
    assert [tuple(r) for r in profile.top_null_columns(table, 3).orderBy("rank").collect()] == [(1, "y", 3), (2, "x", 2), (3, "key", 1)]


def test_value_range_skips_missing_values(table):
    got = {r["column_name"]: (r["min_value"], r["max_value"]) for r in profile.value_range(table, ["n", "x", "y"]).collect()}
    assert got == {"n": (1.0, 7.0), "x": (-1.5, 2.0), "y": (0.0, 0.0)}


def test_group_means_cover_the_whole_history(spark):
    rows = [("r1", "A", "X", 1.0), ("r2", "A", "Y", 3.0), ("r3", "B", None, None), ("r4", None, "X", 5.0)]
    df = spark.createDataFrame(rows, "id string, code string, sub_category string, y_target double")
    got = {r["id"]: (r["code_mean"], r["category_mean"]) for r in add_group_means(df).collect()}
    assert got == {"r1": (2.0, 3.0), "r2": (2.0, 3.0), "r3": (None, None), "r4": (None, 3.0)}


def test_drift_between_train_and_test(spark):
    train = spark.createDataFrame([(1.0, None), (2.0, None), (6.0, None), (None, None)], "a double, b double")
    test = spark.createDataFrame([(0.0, 1.0), (6.0, 2.0), (7.0, None), (4.0, None)], "a double, b double")
    got = {r["feature"]: tuple(r)[1:] for r in feature_drift(train, test, ["a", "b"]).collect()}
    assert got["a"] == (3, 4, 3.0, 4.25, 2.0, 5.0, 0.5)
    assert got["b"] == (0, 2, None, 1.5, None, 1.5, 1.0)


def test_naive_baselines(spark, sf001):
    train, test, feed = (ref.read(sf001, n) for n in ("train_panel", "test_panel", "target_feed"))
    truth = feed.sort_values(["revision", "published_at", "seq"]).drop_duplicates("id", keep="last")[["id", "y_target", "weight"]]
    rows = test[["id", *ref.KEYS]].merge(truth, on="id").fillna({"sub_category": "-"})
    known = train[train.y_target.notna()].fillna({"sub_category": "-"}).sort_values(["ts_index", "id"]).groupby(ref.KEYS).y_target
    rows = rows.join(known.last().rename("last_value"), on=ref.KEYS).join(known.mean().rename("series_mean"), on=ref.KEYS).assign(zero=0.0)
    for r in feed_jobs.naive_baseline_score(spark, sf001).collect():
        error = rows.y_target - rows[r["baseline"]].fillna(0.0)
        assert r["n_rows"] == len(rows)
        assert r["wrmse"] == pytest.approx(np.sqrt((rows.weight * error**2).sum() / rows.weight.sum()), rel=1e-9)
