"""Series windows and expanding means on a hand-computed panel."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators.features import add_expanding_means, add_series_features
from panelcast.operators.running import add_global_running_means
from panelcast.spec import PanelSpec

SPEC = PanelSpec(lags=(1,), windows=(2,), mean_keys=(("sub_category", "mean"),))

# id, code, ts_index, y_target, is_test; every row has sub_code 's', sub_category 'X', horizon 1.
ROWS = [("a1", "A", 1, 1.0, 0), ("a2", "A", 2, 2.0, 0), ("a3", "A", 4, 6.0, 0), ("a4", "A", 5, None, 1),
        ("a5", "A", 6, None, 1), ("b1", "B", 1, 10.0, 0), ("b2", "B", 2, 20.0, 0), ("b3", "B", 3, 30.0, 0)]

EXPECTED = {  # lag_1, rolling mean, rolling std, causal mean, global mean
    "a1": (None, None, None, None, None),
    "a2": (1, None, None, 5.5, 1),
    "a3": (2, 1.5, 0.707107, 12.6, 1.5),
    "a4": (6, 4, 2.828427, 11.5, 3),
    "a5": (None, None, None, 11.5, 3),
    "b1": (None, None, None, None, 3),
    "b2": (10, None, None, 5.5, 4.75),
    "b3": (20, 15, 7.071068, 8.25, 7.8),
}


@pytest.fixture
def panel(spark):
    df = spark.createDataFrame(ROWS, "id string, code string, ts_index long, y_target double, is_test int")
    return df.select("id", "code", F.lit("s").alias("sub_code"), F.lit("X").alias("sub_category"),
                     F.lit(1).cast("long").alias("horizon"), "ts_index", "y_target", "is_test")


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-6)


def test_lags_rolling_and_causal_mean(panel):
    out = add_expanding_means(add_series_features(panel, SPEC), SPEC)
    got = {r["id"]: r for r in out.collect()}
    for i, (lag, rm, rs, causal, _) in EXPECTED.items():
        r = got[i]
        assert _close(r["lag_1"], lag), i
        assert _close(r["rolling_mean_2"], rm), i
        assert _close(r["rolling_std_2"], rs), i
        assert _close(r["mean"], causal), i
    assert out.count() == len(ROWS)


def test_global_running_mean_matches_label_order(panel):
    out = add_global_running_means(add_series_features(panel, SPEC), SPEC)
    got = {r["id"]: r["mean"] for r in out.collect()}
    for i, exp in EXPECTED.items():
        assert _close(got[i], exp[4]), i


def test_changing_later_targets_leaves_earlier_features(panel):
    base = add_expanding_means(add_series_features(panel, SPEC), SPEC)
    # Changing every target from step 4 on must not move any feature at steps <= 4.
    bumped = panel.withColumn("y_target", F.when(F.col("ts_index") >= 4, F.col("y_target") + 100)
                              .otherwise(F.col("y_target")))
    moved = add_expanding_means(add_series_features(bumped, SPEC), SPEC)
    cols = ["lag_1", "rolling_mean_2", "rolling_std_2", "mean"]
    a = {r["id"]: [r[c] for c in cols] for r in base.where("ts_index <= 4").collect()}
    b = {r["id"]: [r[c] for c in cols] for r in moved.where("ts_index <= 4").collect()}
    assert a == b


def test_rolling_needs_a_full_window(spark):
    # A missing target inside the window makes the rolling value missing.
    rows = [("r1", 1, 1.0), ("r2", 2, None), ("r3", 3, 3.0), ("r4", 4, 4.0), ("r5", 5, 5.0)]
    df = spark.createDataFrame(rows, "id string, ts_index long, y_target double").select(
        "id", F.lit("A").alias("code"), F.lit("s").alias("sub_code"), F.lit(None).cast("string").alias("sub_category"),
        F.lit(1).cast("long").alias("horizon"), "ts_index", "y_target", F.lit(0).alias("is_test"))
    out = {r["id"]: r["rolling_mean_2"] for r in add_series_features(df, SPEC).collect()}
    assert out["r3"] is None and out["r4"] is None and out["r5"] == 3.5


def test_trend_terms_do_not_overflow(spark):
    df = spark.createDataFrame([("t", 50_000)], "id string, ts_index int").select(
        "id", F.lit("A").alias("code"), F.lit("s").alias("sub_code"), F.lit("X").alias("sub_category"),
        F.lit(1).cast("long").alias("horizon"), "ts_index", F.lit(1.0).alias("y_target"), F.lit(0).alias("is_test"))
    r = add_series_features(df, SPEC).first()
    assert r["time"] == 50_000 and r["time_sq"] == 2_500_000_000
