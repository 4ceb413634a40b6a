"""Jobs without reference SQL against pandas brute force on the sf0.01 tables."""

import os

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import feed_jobs, forecast_job, profile_jobs
from panelcast.streaming import feed_stream

KEYS = ["code", "sub_code", "sub_category", "horizon"]


def _close(a, b, tol=1e-9):
    a, b = np.asarray(a, float), np.asarray(b, float)
    return bool(np.all((np.isnan(a) & np.isnan(b)) | np.isclose(a, b, rtol=tol, atol=1e-12)))


@pytest.fixture(scope="module")
def frames(sf001):
    tr_raw = pd.read_parquet(os.path.join(sf001, "train_panel.parquet"))
    te_raw = pd.read_parquet(os.path.join(sf001, "test_panel.parquet"))
    feed = pd.read_parquet(os.path.join(sf001, "target_feed.parquet"))
    return tr_raw, te_raw, feed


def test_pairwise_feature_correlations(spark, sf001, frames):
    tr = frames[0].drop_duplicates("id")
    feats = [c for c in tr.columns if c.startswith("feature_")]
    got = profile_jobs.feature_correlation_matrix(spark, sf001).toPandas()
    pc = tr[feats].corr(min_periods=2)
    assert len(got) == len(feats) * (len(feats) - 1) // 2
    assert _close(got["corr"], [pc.loc[a, b] for a, b in zip(got.feature_x, got.feature_y)], 1e-6)


def test_lag_one_autocorrelation(spark, sf001, frames):
    tr = frames[0].drop_duplicates("id").sort_values(["ts_index", "id"])
    rows = []
    for k, s in tr.groupby(KEYS, dropna=False):
        y = s.y_target.to_numpy()
        x = np.r_[np.nan, y[:-1]]
        m = ~np.isnan(x) & ~np.isnan(y)
        ok = m.sum() >= 3 and np.std(x[m]) > 0 and np.std(y[m]) > 0
        rows.append((*k, m.sum(), np.corrcoef(x[m], y[m])[0, 1] if ok else np.nan))
    exp = pd.DataFrame(rows, columns=KEYS + ["n_pairs", "acf1"])
    got = profile_jobs.target_autocorrelation(spark, sf001).toPandas()
    m = got.merge(exp, on=KEYS, how="outer", suffixes=("_s", "_e"))
    assert len(got) == len(exp) == len(m)
    assert (m.n_pairs_s == m.n_pairs_e).all() and _close(m.acf1_s, m.acf1_e, 1e-7)


def test_scores_and_live_scores(spark, sf001, frames):
    _, te_raw, feed = frames
    te = te_raw.drop_duplicates("id")
    pred = forecast_job.forecast_submission(spark, sf001).toPandas()
    msgs = feed.drop_duplicates("seq").copy()
    best = msgs.sort_values(["revision", "published_at", "seq"]).groupby("id").tail(1)
    s = te[["id", "horizon"]].merge(best, on="id").merge(pred, on="id")
    wr = lambda x: np.sqrt((x.weight * (x.y_target - x.prediction) ** 2).sum() / x.weight.sum())
    got = feed_jobs.score_submission(spark, sf001).toPandas()
    allrow = got[got.scope == "all"].iloc[0]
    assert allrow.n_rows == len(s) and _close([allrow.wrmse], [wr(s)])
    live = feed_stream.live_score_stream(spark, sf001).toPandas()
    msgs["day"] = msgs.published_at.dt.tz_convert("UTC").dt.date
    assert len(live) == msgs.day.nunique()
    for day in msgs.day.unique():
        upto = msgs[msgs.day <= day].sort_values(["revision", "published_at", "seq"]).groupby("id").tail(1)
        x = te[["id"]].merge(upto, on="id").merge(pred, on="id")
        row = live[live.day == day].iloc[0]
        assert row.n_ids == len(x)
        assert _close([row.wrmse], [wr(x) if x.weight.sum() else np.nan], 1e-7)
