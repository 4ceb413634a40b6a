"""Boosted trees per series: own models, the global fallback, one row per test id."""

import math

import numpy as np
from pyspark.sql import functions as F

from panelcast.plans.gbt import fit_stumps, per_group_gbt, predict_stumps


def _panels(spark, folder):
    """Made-up panels: series `own` alternates between levels that only its own feature tells;
    series `short` has too few rows; series `new` occurs in test only."""
    def rows(code, steps, sign):
        return [(f"{code}-{t}", code, "s", "c", 1, t, float(t % 2), float(t % 7), sign * 10.0 * (t % 2), 1.0) for t in steps]

    schema = ("id string, code string, sub_code string, sub_category string, horizon long, ts_index long, "
              "feature_a double, feature_b double, y_target double, weight double")
    train = rows("own", range(1, 181), 1) + rows("other", range(1, 181), -1) + rows("short", range(1, 41), 1)
    test = rows("own", range(181, 191), 1) + rows("short", range(181, 184), 1) + rows("new", range(181, 184), 1)
    spark.createDataFrame(train, schema).write.parquet(f"{folder}/train_panel.parquet")
    spark.createDataFrame(test, schema).drop("y_target", "weight").write.parquet(f"{folder}/test_panel.parquet")
    return {r[0]: r[8] for r in test}


def test_long_series_use_their_own_model_and_others_the_global_one(spark, tmp_path):
    truth = _panels(spark, str(tmp_path))
    got = {r["id"]: r for r in per_group_gbt(spark, str(tmp_path)).collect()}
    assert set(got) == set(truth)
    assert {i.split("-")[0]: r["model"] for i, r in got.items()} == {"own": "series", "short": "global", "new": "global"}
    # `other` moves the opposite way, so one model for all cannot tell the levels of `own` apart by the feature alone.
    own = [i for i in truth if i.startswith("own")]
    assert math.sqrt(np.mean([(got[i]["prediction"] - truth[i]) ** 2 for i in own])) < 1.0


def test_one_prediction_per_test_id_within_the_train_range(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = per_group_gbt(spark, folder)
    ids = spark.read.parquet(f"{folder}/test_panel.parquet").select("id").distinct()
    assert got.count() == ids.count() == got.join(ids, "id").count()
    lo, hi = spark.read.parquet(f"{folder}/train_panel.parquet").agg(F.min("y_target"), F.max("y_target")).first()
    assert got.where(~F.col("prediction").between(lo, hi) | F.col("prediction").isNull()).count() == 0


def test_stumps_recover_a_weighted_step():
    x = np.arange(20.0)[:, None]
    y = np.where(x[:, 0] < 8, 1.0, 5.0)
    w = np.where(x[:, 0] == 3, 0.0, 1.0)
    base, stumps = fit_stumps(x, np.where(w == 0, 1e6, y), w, rounds=200)
    assert np.allclose(predict_stumps(x, base, stumps)[w > 0], y[w > 0], atol=1e-3)
