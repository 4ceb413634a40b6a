"""Validation, refitting, repair and saved models against pandas, on the small panels."""

import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import pandas_reference as ref
from panelcast.plans import refit_job, repair_job, saved_model, sequential, validation


@pytest.fixture(scope="module")
def panels(sf001):
    return ref.read(sf001, "train_panel"), ref.read(sf001, "test_panel")


@pytest.fixture(scope="module")
def folds(panels):
    """Per cutoff the clean train features, and the scored rows with their true targets."""
    train, _ = panels
    out = {}
    for c in validation.CUTOFFS:
        held = train[(train.ts_index > c) & (train.ts_index <= c + validation.SPAN)]
        clean, test = ref.features(train[train.ts_index <= c], held.drop(columns=["y_target", "weight"]))
        true = held.set_index("id")
        test = test[test.id.map(true.y_target).notna()]
        out[c] = clean, test, test.id.map(true.y_target).to_numpy(), test.id.map(true.weight).to_numpy()
    return out


def _same(got: pd.DataFrame, expected: pd.Series):
    got = got.set_index("id").prediction
    assert got.index.is_unique and set(got.index) == set(expected.index)
    assert np.allclose(got.reindex(expected.index), expected, rtol=1e-7, atol=1e-10)


def test_walk_forward_errors_and_ablation(spark, sf001, folds):
    cv = validation.walk_forward_cv(spark, sf001).toPandas().set_index("cutoff")
    ablation = validation.feature_ablation(spark, sf001).toPandas().set_index(["cutoff", "dropped"])
    assert len(ablation) == 18 and len(cv) == 3
    raw = [c for c in folds[900][0].columns if c.startswith("feature_")]
    groups = {"none": [], "raw": raw, "lag": ref.DERIVED[:6], "rolling": ref.DERIVED[6:12], "trend": ["time", "time_sq"],
              "mean": ["category_mean", "code_mean", "sub_category_mean"]}
    for c, (clean, test, y, w) in folds.items():
        assert (cv.n_train_clean[c], cv.n_scored[c]) == (len(clean), len(y)) and np.isclose(cv.weight_sum[c], w.sum())
        for name, columns in groups.items():
            model = ref.fit(clean, without=columns)
            wrmse = np.sqrt((w * (y - model.predict(test)) ** 2).sum() / w.sum())
            row = ablation.loc[c, name]
            assert (row.n_inputs, row.n_scored) == (len(model.used), len(y)) and np.isclose(row.wrmse, wrmse, rtol=1e-7)
        assert np.isclose(cv.wrmse[c], ablation.wrmse[c, "none"], rtol=1e-12)


def test_folds_with_a_gap_and_shared_steps(spark, sf001, panels):
    train, _ = panels
    panel = spark.read.parquet(f"{sf001}/train_panel.parquet").dropDuplicates(["id"]).withColumn("y_target", F.nanvl("y_target", F.lit(None)))
    got = validation.held_features(panel, (700, 720), 60, 5).toPandas().set_index(["cutoff", "id"])
    for c in (700, 720):
        held = train[(train.ts_index > c + 5) & (train.ts_index <= c + 65)]
        expected = ref.stacked(train[train.ts_index <= c], held.drop(columns=["y_target", "weight"]))
        expected = expected[expected.is_test == 1].set_index("id")
        assert len(got.loc[c]) == len(expected) > 0
        assert np.allclose(got.loc[c].reindex(expected.index)[ref.DERIVED].astype(float), expected[ref.DERIVED].astype(float), rtol=1e-8, atol=1e-10, equal_nan=True)


def test_intervals_are_quantiles_of_walk_forward_errors(spark, sf001, panels, folds):
    errors = pd.concat([pd.DataFrame({"horizon": test.horizon, "e": y - ref.fit(clean).predict(test)}) for clean, test, y, _ in folds.values()])
    clean, test = ref.features(*panels)
    expected = pd.Series(ref.fit(clean).predict(test), index=test.id)
    got = validation.prediction_intervals(spark, sf001).toPandas()
    _same(got[["id", "prediction"]], expected)
    for h, rows in got.groupby("horizon"):
        e = errors.e[errors.horizon == h] if (errors.horizon == h).any() else errors.e
        assert (rows.n_residuals == len(e)).all()
        assert np.allclose(rows.lower - rows.prediction, np.quantile(e, 0.05), rtol=1e-7, atol=1e-10)
        assert np.allclose(rows.upper - rows.prediction, np.quantile(e, 0.95), rtol=1e-7, atol=1e-10)


def test_intervals_share_feature_tables_unless_test_rows_come_early(spark, sf001, monkeypatch, tmp_path):
    build, calls = validation.build_feature_tables, []
    monkeypatch.setattr(validation, "build_feature_tables", lambda *a, **k: calls.append(1) or build(*a, **k))
    test = spark.read.parquet(f"{sf001}/test_panel.parquet")
    spark.read.parquet(f"{sf001}/train_panel.parquet").write.parquet(f"{tmp_path}/train_panel.parquet")
    # Made-up steps: the test rows come before most train rows of their series.
    test.withColumn("ts_index", test.ts_index - 900).write.parquet(f"{tmp_path}/test_panel.parquet")
    widths = []
    for folder, builds in ((sf001, 1), (str(tmp_path), 3)):
        got = validation.prediction_intervals(spark, folder).toPandas().set_index("id").sort_index()
        assert len(calls) == builds
        widths.append(got.upper - got.lower)
    assert np.allclose(*widths, rtol=1e-7)


def test_every_step_of_the_recursive_forecast(spark, sf001, panels):
    clean, test = ref.features(*panels)
    _same(sequential.sequential_forecast(spark, sf001).toPandas(), ref.recursive(ref.fit(clean), panels[0], test))


def test_refit_uses_only_what_was_published(spark, sf001, panels):
    train, open_rows = ref.as_of(*panels, ref.read(sf001, "target_feed"), refit_job.AS_OF)
    clean, test = ref.features(train, open_rows)
    _same(refit_job.refit_on_truth(spark, sf001).toPandas(), pd.Series(ref.fit(clean).predict(test), index=test.id))
    # A message of the very moment is not known yet, in any time zone of the session.
    feed = spark.sql("SELECT timestamp'2026-05-01 00:00:00+00:00' AS published_at UNION ALL SELECT timestamp'2026-04-30 23:59:59.999999+00:00'")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert refit_job.known_messages(feed, refit_job.AS_OF).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_repair_joins_spellings_and_restated_steps(spark, data_root, tmp_path, size):
    folder = f"{data_root}/{size}"
    if not os.path.isdir(folder):
        pytest.skip("this table set is optional")
    got = repair_job.panel_repair(spark, folder).toPandas().set_index(["table_name", "id"])
    assert len(got) == got.index.nunique()
    for name in ("train_panel", "test_panel"):
        expected = ref.repaired(ref.read(folder, name)).set_index("id")
        rows = got.loc[name].reindex(expected.index)
        assert len(got.loc[name]) == len(expected)
        columns = [*ref.KEYS, "ts_index", "n_replaced"]
        assert rows[columns].fillna("-").astype(str).equals(expected[columns].fillna("-").astype(str))


def test_a_second_repair_changes_nothing(spark, tmp_path):
    # Made-up rows: one series in three spellings, a restated step with a null target, a copy.
    rows = [("b", "ä1 ", "s", None, 1, 5, 1.0), ("a", " Ä1", "s", None, 1, 5, 2.0), ("c", "Ä1", "S", None, 1, 5, None),
            ("d", "Ä1", "S", None, 1, 6, 4.0), ("d", "Ä1", "S", None, 1, 6, 4.0), ("e", "Ä1", "S", "x", 1, 6, 5.0)]
    panel = spark.createDataFrame(rows, "id string, code string, sub_code string, sub_category string, horizon long, ts_index long, y_target double")
    once = repair_job.repair_panel(panel, f"{tmp_path}/once")
    assert {(r["id"], r["code"], r["y_target"], r["n_replaced"]) for r in once.read(spark).collect()} == {
        ("c", "Ä1", None, 2), ("d", "Ä1", 4.0, 0), ("e", "Ä1", 5.0, 0)}
    assert {r["id"] for r in once.read(spark, replaced=True).collect()} == {"a", "b"}
    twice = repair_job.repair_panel(once.read(spark), f"{tmp_path}/twice")
    assert twice.read(spark, replaced=True).count() == 0
    same = lambda p: sorted(map(str, p.read(spark).drop("n_replaced").collect()))
    assert same(once) == same(twice)


def test_nightly_run(spark, sf001, panels):
    train, test = (ref.repaired(p).drop(columns="n_replaced") for p in panels)
    train, open_rows = ref.as_of(train, test, ref.read(sf001, "target_feed"), refit_job.AS_OF)
    clean, features = ref.features(train, open_rows)
    got = repair_job.nightly_forecast(spark, sf001).toPandas()
    assert list(got.columns) == ["id", *ref.KEYS, "ts_index", "prediction"]
    _same(got, ref.recursive(ref.fit(clean), train, features))


def test_saved_forecaster_outlives_its_panels_and_never_serves_others(spark, data_root, tmp_path):
    folder, root = tmp_path / "panels", f"{tmp_path}/saved"
    shutil.copytree(f"{data_root}/sf0.001", folder)
    os.chmod(folder, 0o755)
    clean, test = ref.features(ref.read(str(folder), "train_panel"), ref.read(str(folder), "test_panel"))
    saved = saved_model.saved_forecast_dir(spark, str(folder), root)
    assert saved_model.saved_forecast_dir(spark, str(folder), root) == saved
    other = pd.read_parquet(folder / "train_panel.parquet").iloc[:100]
    for name in ("train_panel", "test_panel"):
        os.rename(folder / f"{name}.parquet", tmp_path / f"{name}.away")
    whole = saved_model.predict_saved(spark, saved).toPandas()
    assert set(whole.id) == set(test.id)
    if len(clean):
        _same(whole, pd.Series(ref.fit(clean).predict(test), index=test.id))
    rows = spark.read.parquet(f"{saved}/features/is_test=1").limit(1)
    one = saved_model.predict_saved(spark, saved, rows).first()
    assert one["prediction"] == whole.set_index("id").prediction[one["id"]]
    os.rename(tmp_path / "test_panel.away", folder / "test_panel.parquet")
    other.to_parquet(folder / "train_panel.parquet")
    assert saved_model.saved_forecast_dir(spark, str(folder), root) != saved
