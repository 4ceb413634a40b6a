"""The panel jobs once more in plain pandas and NumPy, row by row where that is simplest."""

from types import SimpleNamespace

import numpy as np
import pandas as pd

from panelcast.plans.forecast_job import NOT_INPUTS

KEYS = ["code", "sub_code", "sub_category", "horizon"]
LAGS, WINDOWS = (1, 2, 3, 7, 14, 30), (7, 14, 30)
DERIVED = [f"lag_{k}" for k in LAGS] + [f"rolling_{what}_{w}" for w in WINDOWS for what in ("mean", "std")] + ["category_mean", "code_mean"]


def read(folder: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    return df.drop_duplicates("id") if "id" in df and name != "target_feed" else df


def stacked(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
    """Train and test rows with all features, in the order of their series."""
    st = pd.concat([train.assign(is_test=0), test.assign(is_test=1)], ignore_index=True)
    st = st.sort_values([*KEYS, "ts_index", "is_test", "id"], kind="stable").reset_index(drop=True)
    y = st.groupby(KEYS, dropna=False).y_target
    new = {f"lag_{k}": y.shift(k) for k in LAGS}
    for w in WINDOWS:
        new[f"rolling_mean_{w}"] = y.transform(lambda s: s.shift(1).rolling(w).apply(np.mean, raw=True))
        new[f"rolling_std_{w}"] = y.transform(lambda s: s.shift(1).rolling(w).apply(lambda v: np.std(v, ddof=1), raw=True))
    new |= {"time": st.ts_index, "time_sq": st.ts_index**2}
    for key, name in (("sub_category", "category_mean"), ("code", "code_mean")):
        known = st[st.y_target.notna() & st[key].notna()]
        before = {k: (g.ts_index.to_numpy(), g.y_target.to_numpy()) for k, g in known.groupby(key)}
        mean = lambda k, t: before[k][1][before[k][0] < t].mean() if k in before and (before[k][0] < t).any() else np.nan
        new[name] = [mean(k, t) for k, t in zip(st[key], st.ts_index)]
    label = st[KEYS].astype(object).where(st[KEYS].notna(), "None").astype(str).agg("_".join, axis=1)
    return st.assign(group_id=label, **new)


def features(train: pd.DataFrame, test: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Clean train features and all test features, inputs in the order of the feature tables."""
    st = stacked(train, test)
    raw = [c for c in train.columns]
    derived = ["group_id", *DERIVED[:12], "time", "time_sq", *DERIVED[12:]]
    st = st[[*raw, *derived, "is_test"]]
    return st[st.is_test == 0].drop(columns="is_test").dropna(), st[st.is_test == 1].drop(columns="is_test")


def fit(train: pd.DataFrame, alpha: float = 500.0, without=()) -> SimpleNamespace:
    """The ridge forecaster; ``without`` names inputs that take no part."""
    base = [c for c in train.columns if c not in NOT_INPUTS]
    code, category = train.groupby("code").y_target.mean(), train.groupby("sub_category").y_target.mean()
    used = [c for c in [*base, "code_mean_again", "sub_category_mean"] if c.removesuffix("_again") not in without]

    def inputs(df: pd.DataFrame) -> np.ndarray:
        mean = df.code.map(code).fillna(0.0)
        return df.assign(code_mean=mean, code_mean_again=mean, sub_category_mean=df.sub_category.map(category).fillna(0.0))[used].astype(float).to_numpy()

    x, y, w = inputs(train), train.y_target.to_numpy(), train.weight.to_numpy()
    q25, median, q75 = np.percentile(x, [25, 50, 75], axis=0)
    low, high, scale = x.min(0), x.max(0), np.where(q75 == q25, 1.0, q75 - q25)
    scaled = lambda x: (np.clip(np.where(np.isnan(x), median, x), low, high) - median) / scale
    z = np.column_stack([np.ones(len(x)), scaled(x)])
    theta = np.linalg.solve(z.T @ (z * w[:, None]) + alpha * np.diag([0] + [1] * len(used)), z.T @ (w * y))
    return SimpleNamespace(theta=theta, used=used, predict=lambda df: np.clip(theta[0] + scaled(inputs(df)) @ theta[1:], y.min(), y.max()))


def recursive(model: SimpleNamespace, train: pd.DataFrame, test_features: pd.DataFrame) -> pd.Series:
    """Predict test rows one by one, each from the targets and predictions before it."""
    rows = pd.concat([train[["id", "ts_index", "y_target", *KEYS]].assign(is_test=0), test_features.assign(is_test=1)])
    features, out = test_features.set_index("id", drop=False), {}
    for _, series in rows.groupby(KEYS, dropna=False):
        past = []
        for _, r in series.sort_values(["ts_index", "is_test", "id"]).iterrows():
            if not r.is_test:
                past.append(r.y_target)
                continue
            row = features.loc[[r.id]].copy()
            tail = lambda n: np.array(past[-n:], dtype=float) if len(past) >= n else np.full(n, np.nan)
            for lag in LAGS:
                row[f"lag_{lag}"] = tail(lag)[0]
            for w in WINDOWS:
                row[f"rolling_mean_{w}"], row[f"rolling_std_{w}"] = tail(w).mean(), tail(w).std(ddof=1)
            past.append(model.predict(row)[0])
            out[r.id] = past[-1]
    return pd.Series(out)


def as_of(train: pd.DataFrame, test: pd.DataFrame, feed: pd.DataFrame, moment: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    known = feed[feed.published_at.dt.tz_localize(None) < pd.Timestamp(moment)] if feed.published_at.dt.tz is None else feed[feed.published_at < pd.Timestamp(moment, tz="UTC")]
    truth = known.sort_values(["revision", "published_at", "seq"]).drop_duplicates("id", keep="last").set_index("id")
    published = test.id.isin(truth.index)
    added = test[published].assign(y_target=test.id.map(truth.y_target), weight=test.id.map(truth.weight))
    return pd.concat([train, added[train.columns]], ignore_index=True), test[~published]


def repaired(panel: pd.DataFrame) -> pd.DataFrame:
    out = panel.copy()
    for k in KEYS[:3]:
        out[k] = [v if v is None or v != v else v.strip().upper() for v in out[k]]
    out = out.sort_values("id")
    steps = out.groupby([*KEYS, "ts_index"], dropna=False).id
    return out.assign(n_replaced=steps.transform("size") - 1)[out.id == steps.transform("last")]
