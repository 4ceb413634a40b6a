"""Streaming jobs: batch boundaries, redeliveries and restarts do not change results."""

from datetime import datetime
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from panelcast.operators.truth import latest_truth
from panelcast.streaming import feed_stream as feed_streams
from panelcast.streaming.feed_stream import daily_counts, daily_scores, feed_stream, logged_messages, stream_truth
from panelcast.streaming.incremental import IncrementalFeatures
from panelcast.streaming.truth_store import TruthStore


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(feed_streams, "FILES_PER_BATCH", 1)


def _split_feed(src: str, dest: str, parts: int, upto: int | None = None) -> None:
    table = pq.read_table(os.path.join(src, "target_feed.parquet"))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts if upto is None else upto):
        # Each part repeats the last rows of the previous one, as a redelivery would.
        start = max(0, bounds[i] - 5)
        pq.write_table(table.slice(start, bounds[i + 1] - start), os.path.join(dest, f"target_feed_{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_truth_stream_equals_batch_truth_across_restart(spark, sf001):
    src = tempfile.mkdtemp(prefix="feed-")
    _split_feed(sf001, src, 4, upto=2)
    root = tempfile.mkdtemp(prefix="truth-")
    stream_truth(spark, feed_stream(spark, src), root)
    _split_feed(sf001, src, 4)              # the rest of the feed arrives; the job restarts
    store = stream_truth(spark, feed_stream(spark, src), root)
    expected = latest_truth(spark.read.parquet(os.path.join(sf001, "target_feed.parquet")))
    assert _rows(store.read(spark)) == _rows(expected.select(*store.read(spark).columns))


def test_truth_merge_is_idempotent(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "target_feed.parquet"))
    store = TruthStore(tempfile.mkdtemp(prefix="truth-"))
    store.merge(feed)
    first = _rows(store.read(spark))
    assert first == _rows(latest_truth(feed))
    store.merge(feed)
    assert _rows(store.read(spark)) == first


def test_a_merge_that_died_while_writing_is_applied_again(spark):
    # Made-up feed messages: the second batch dies before its table is committed.
    schema = "seq bigint, id string, ts_index bigint, y_target double, weight double, revision int, published_at timestamp"
    batches = [spark.createDataFrame([(n, f"x{n}", 1, float(n), 1.0, 1, datetime(2026, 1, n))], schema) for n in (1, 2)]
    store = TruthStore(tempfile.mkdtemp(prefix="truth-"))
    store.merge(batches[0])
    store.merge(batches[1])
    os.remove(os.path.join(store.truth.path(2), "_SUCCESS"))
    assert [r["id"] for r in store.read(spark).collect()] == ["x1"]
    store.merge(batches[1])
    assert sorted((r["id"], r["n_messages"]) for r in store.read(spark).collect()) == [("x1", 1), ("x2", 1)]


def test_late_losing_message_does_not_replace_the_winner(spark):
    # Made-up feed messages for one id: revision 2 arrives first, revision 1 later.
    schema = "seq bigint, id string, ts_index bigint, y_target double, weight double, revision int, published_at timestamp"
    store = TruthStore(tempfile.mkdtemp(prefix="truth-"))
    store.merge(spark.createDataFrame([(2, "x", 1, 5.0, 1.0, 2, datetime(2026, 1, 3))], schema))
    store.merge(spark.createDataFrame([(1, "x", 1, 4.0, 1.0, 1, datetime(2026, 1, 2))], schema))
    r = store.read(spark).first()
    assert r["y_target"] == 5.0 and r["n_messages"] == 2


def test_daily_counts_stream_counts_each_message_once(spark, sf001):
    src = tempfile.mkdtemp(prefix="feed-")
    _split_feed(sf001, src, 3)
    got = _rows(daily_counts(logged_messages(spark, feed_stream(spark, src), tempfile.mkdtemp(prefix="daily-"))))
    expected = _rows(daily_counts(spark.read.parquet(os.path.join(sf001, "target_feed.parquet"))))
    assert got == expected


def _split(src_dir, name, dest, parts):
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = t.num_rows
    for i in range(parts):
        a, b = round(i * n / parts), round((i + 1) * n / parts)
        pq.write_table(t.slice(a, b - a), os.path.join(dest, f"{name}_{i:03d}.parquet"))


def _rounded(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_streamed_panel_features_equal_the_batch_tables(spark, sf001):
    from panelcast.plans.feature_job import feature_tables
    from panelcast.streaming.feature_stream import panel_stream_features
    src = tempfile.mkdtemp(prefix="panel-")
    for name in ("train_panel", "test_panel"):
        _split(sf001, name, src, 3)
    expected = feature_tables(spark, sf001)
    got = panel_stream_features(spark, src)
    assert _rounded(got, expected.columns) == _rounded(expected, expected.columns)


def test_revealed_features_equal_a_batch_recompute(spark, sf001):
    from panelcast.operators.panel import distinct_ids
    from panelcast.plans.feature_job import OUTPUT_COLUMNS, clean_features, load_panels
    from panelcast.streaming.feature_stream import revealed_lag_features, revealed_stacked
    src = tempfile.mkdtemp(prefix="reveal-")
    for name in ("train_panel", "test_panel"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), src)
    _split(sf001, "target_feed", src, 3)
    got = revealed_lag_features(spark, src)
    train, test = load_panels(spark, sf001)
    truth = latest_truth(spark.read.parquet(os.path.join(sf001, "target_feed.parquet")))
    expected = clean_features(revealed_stacked(distinct_ids(train), distinct_ids(test), truth)).select(*OUTPUT_COLUMNS)
    assert _rounded(got, OUTPUT_COLUMNS) == _rounded(expected, OUTPUT_COLUMNS)


def _panels_and_feed(sf001, src, parts, upto=None):
    for name in ("train_panel", "test_panel"):
        if not os.path.exists(os.path.join(src, f"{name}.parquet")):
            shutil.copy(os.path.join(sf001, f"{name}.parquet"), src)
    _split_feed(sf001, src, parts, upto)


def test_live_scores_do_not_depend_on_batches_or_restarts(spark, sf001, tmp_path):
    from panelcast.streaming.feed_stream import live_score_stream
    src, root = tempfile.mkdtemp(prefix="live-"), f"{tmp_path}/state"
    _panels_and_feed(sf001, src, 4, upto=2)
    first = live_score_stream(spark, src, root).count()
    _panels_and_feed(sf001, src, 4)
    many, one = live_score_stream(spark, src, root), live_score_stream(spark, sf001)
    assert 0 < first < one.count()
    assert _rounded(many, one.columns) == _rounded(one, one.columns)


def test_corrected_weights_leave_nothing_behind(spark):
    # Made-up messages: ten ids with odd weights, all corrected to 0 two days later.
    schema = "seq bigint, id string, ts_index bigint, y_target double, weight double, revision int, published_at timestamp"
    rows = [(k, f"x{k}", 1, k / 7, k / 10 + 0.1, 1, datetime(2026, 1, 1 + k % 3, 12)) for k in range(10)]
    rows += [(k + 10, f"x{k}", 1, k / 7, 0.0, 2, datetime(2026, 1, 5, 12)) for k in range(10)]
    predictions = spark.createDataFrame([(f"x{k}", 0.3) for k in range(10)], "id string, prediction double")
    got = {r["day"].day: r for r in daily_scores(spark.createDataFrame(rows, schema), predictions).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    for day in (1, 2, 3):
        known = [r for r in rows[:10] if r[6].day <= day]
        weight = sum(r[4] for r in known)
        assert got[day]["n_ids"] == len(known) and got[day]["weight_sum"] == pytest.approx(weight)
        assert got[day]["wrmse"] == pytest.approx((sum(r[4] * (r[3] - 0.3) ** 2 for r in known) / weight) ** 0.5)
    assert (got[5]["n_ids"], got[5]["weight_sum"], got[5]["wrmse"]) == (10, 0.0, None)


def test_live_forecasts_follow_the_revealed_features(spark, sf001, tmp_path):
    from panelcast.plans.forecast_job import Forecaster
    from panelcast.streaming.feature_stream import live_one_step_forecast, revealed_stacked
    from panelcast.operators.panel import distinct_ids
    from panelcast.plans.feature_job import load_panels
    src, root = tempfile.mkdtemp(prefix="forecast-"), f"{tmp_path}/state"
    _panels_and_feed(sf001, src, 3, upto=1)
    first = {r["id"]: r["prediction"] for r in live_one_step_forecast(spark, src, root).collect()}
    _panels_and_feed(sf001, src, 3)
    got = {r["id"]: r["prediction"] for r in live_one_step_forecast(spark, src, root).collect()}
    train, test = load_panels(spark, sf001)
    truth = latest_truth(spark.read.parquet(os.path.join(sf001, "target_feed.parquet")))
    rows = revealed_stacked(distinct_ids(train), distinct_ids(test), truth).where("is_test = 1")
    expected = {r["id"]: r["prediction"] for r in Forecaster.load(spark, f"{root}/model").predict(rows).collect()}
    assert got == pytest.approx(expected, rel=1e-9, abs=1e-12) and first.keys() == got.keys() and first != got


def test_a_replayed_batch_is_logged_once(spark, tmp_path):
    from panelcast.sources.store import BatchLog
    log = BatchLog(f"{tmp_path}/log", "k bigint")
    assert log.read(spark).collect() == []
    for batch_id, k in ((0, 1), (1, 2), (1, 2)):
        log.append(spark.createDataFrame([(k,)], "k bigint"), batch_id)
    assert sorted(r["k"] for r in log.read(spark).collect()) == [1, 2]


def test_raw_inputs_are_not_copied_with_the_features(spark, sf001, tmp_path):
    from panelcast.spec import DEFAULT_SPEC as spec
    from panelcast.streaming.feature_stream import revealed_lag_features
    revealed_lag_features(spark, sf001, f"{tmp_path}/state")
    raw = spec.feature_columns(spark.read.parquet(os.path.join(sf001, "test_panel.parquet")).columns)
    rows = IncrementalFeatures(f"{tmp_path}/state/features").rows.read(spark)
    assert raw and not set(raw) & set(rows.columns)
