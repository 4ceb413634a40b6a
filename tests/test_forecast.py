"""The forecast against a NumPy brute force, and the recursive forecast's first step."""

import numpy as np
import pandas as pd
import pytest

from pandas_reference import fit
from panelcast.plans.forecast_job import run_forecast
from panelcast.plans.sequential import sequential_predictions
from panelcast.operators.panel import distinct_ids
from panelcast.plans.feature_job import load_panels


@pytest.fixture(scope="module")
def run(spark, sf001):
    return run_forecast(spark, sf001)


def _brute_force(train: pd.DataFrame, test: pd.DataFrame):
    model = fit(train)
    return model.theta, pd.Series(model.predict(test), index=test.id.to_numpy())


def test_ridge_forecast_matches_closed_form(run):
    train, test = run.train.toPandas(), run.test.toPandas()
    theta, expected = _brute_force(train, test)
    model = run.forecaster.model
    assert len(model.coefficients) == 105
    assert np.allclose([model.intercept, *model.coefficients], theta, rtol=1e-8, atol=1e-12)
    got = run.predictions().toPandas().set_index("id").prediction
    assert got.index.is_unique and len(got) == test.id.nunique()
    assert np.allclose(got.reindex(expected.index).to_numpy(), expected.to_numpy(), rtol=1e-8, atol=1e-12)
    lo, hi = train.y_target.min(), train.y_target.max()
    assert got.between(lo, hi).all()


def test_recursive_forecast_agrees_on_the_first_step(spark, sf001, run):
    train, _ = load_panels(spark, sf001)
    seq = sequential_predictions(run.forecaster, distinct_ids(train.select("id", "code", "sub_code", "sub_category", "horizon", "ts_index", "y_target")), run.test).toPandas()
    one = run.predictions().toPandas()
    test = run.test.toPandas().sort_values(["ts_index", "id"])
    firsts = test.groupby(["code", "sub_code", "sub_category", "horizon"], dropna=False).head(1).id
    a = seq.set_index("id").prediction.reindex(firsts)
    b = one.set_index("id").prediction.reindex(firsts)
    assert len(seq) == len(one)
    assert np.allclose(a.to_numpy(), b.to_numpy(), rtol=1e-9, atol=1e-12)


def test_in_sample_fit_by_step(spark, sf001, run):
    from panelcast.plans.forecast_job import train_fit_by_step
    train = run.train.toPandas()
    _, pred = _brute_force(train, train)
    got = train_fit_by_step(spark, sf001).toPandas().set_index("ts_index").sort_index()
    t = train.assign(p=train.id.map(pred))
    for ts, g in t.groupby("ts_index"):
        ws = g.weight.sum()
        exp = np.sqrt((g.weight * (g.y_target - g.p) ** 2).sum() / ws) if ws else np.nan
        row = got.loc[ts]
        assert row.n_rows == len(g)
        assert (np.isnan(exp) and np.isnan(row.wrmse)) or np.isclose(row.wrmse, exp, rtol=1e-9, atol=1e-12)
    assert len(got) == t.ts_index.nunique()
