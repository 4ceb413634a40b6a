"""Feature tables kept current from streams.

Panel rows, or realised targets from the feed, arrive in micro-batches through
``foreachBatch``. Each batch is first recorded idempotently (rows by id, messages by
sequence number), so replays after a restart change nothing; then only the series
the batch touched, and the rows whose expanding means moved, are recomputed and
merged by id into the feature rows (see ``streaming.incremental``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.panel import distinct_ids
from panelcast.plans.feature_job import OUTPUT_COLUMNS, TEST_TABLE, TRAIN_TABLE, load_panels, stacked_features
from panelcast.plans.forecast_job import Forecaster, run_forecast
from panelcast.session import fresh_dir
from panelcast.sources.panel_io import nan_as_null, read_panel
from panelcast.sources.store import BatchLog, VersionedTable, exists
from panelcast.spec import DEFAULT_SPEC
from panelcast.streaming.feed_stream import feed_stream, run_to_end, table_stream
from panelcast.streaming.incremental import IncrementalFeatures, recorded_rows
from panelcast.streaming.truth_store import TruthStore

SPEC = DEFAULT_SPEC


def panel_stream_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Feature tables kept current while train and test panel rows stream in.

    Each batch records its new rows (once per id), then recomputes only the series it
    touched and the rows whose expanding means moved, and merges them by id.
    """
    root = root or fresh_dir(spark, "panel-stream")
    train_schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{TRAIN_TABLE}*.parquet").schema
    test_schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{TEST_TABLE}*.parquet").schema
    logs = {TRAIN_TABLE: BatchLog(f"{root}/log_train", train_schema), TEST_TABLE: BatchLog(f"{root}/log_test", test_schema)}
    features = IncrementalFeatures(f"{root}/features")

    def handler(name):
        def apply(batch: DataFrame, batch_id: int) -> None:
            logs[name].append(batch, batch_id)
            train, test = (recorded_rows(nan_as_null(logs[t].read(spark)), SPEC) for t in (TRAIN_TABLE, TEST_TABLE))
            features.update(train, test, batch.select(*SPEC.keys).distinct())
        return apply

    for name, schema in ((TRAIN_TABLE, train_schema), (TEST_TABLE, test_schema)):
        stream = table_stream(spark, data_dir, schema, f"{name}*.parquet")
        run_to_end(stream, handler(name), f"{root}/checkpoint_{name}")
    return features.read_clean(spark).select(*OUTPUT_COLUMNS)


def revealed_stacked(train: DataFrame, test: DataFrame, truth: DataFrame) -> DataFrame:
    """Stacked features in which each test row carries its published truth (batch form)."""
    t = truth.select(SPEC.id, F.col("y_target").alias(SPEC.target), F.col("weight").alias(SPEC.weight))
    test_t = test.drop(SPEC.target, SPEC.weight).join(t, SPEC.id, "left")
    return stacked_features(train, test_t, SPEC)


def _revealed_features(spark: SparkSession, data_dir: str, root: str,
                       after: Callable[[IncrementalFeatures], None] = lambda features: None) -> IncrementalFeatures:
    """Features kept current with the feed; ``after`` is called whenever they changed."""
    train, test = (recorded_rows(panel, SPEC) for panel in load_panels(spark, data_dir))
    test = test.drop(SPEC.target, SPEC.weight)
    truth = TruthStore(f"{root}/truth")
    features = IncrementalFeatures(f"{root}/features")

    def update(ids: DataFrame) -> None:
        t = truth.read(spark).select(SPEC.id, F.col("y_target").alias(SPEC.target), F.col("weight").alias(SPEC.weight))
        features.update(train, test.join(t, SPEC.id, "left"), test.join(ids, SPEC.id, "left_semi").select(*SPEC.keys).distinct())
        after(features)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        truth.merge(batch)
        update(batch.select(SPEC.id).distinct())

    if features.rows.latest(spark) is None:
        update(test.select(SPEC.id))
    run_to_end(feed_stream(spark, data_dir), apply, f"{root}/checkpoint")
    return features


def revealed_lag_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Test features recomputed as realised targets are published."""
    root = root or fresh_dir(spark, "revealed")
    return _revealed_features(spark, data_dir, root).read_clean(spark).select(*OUTPUT_COLUMNS)


def refresh_predictions(spark: SparkSession, model: Forecaster, features: IncrementalFeatures, inputs: DataFrame,
                        predictions: VersionedTable) -> None:
    """Predict the test rows whose features changed since the version of ``features`` that the
    prediction table was made from, and keep the other predictions. ``inputs`` holds the raw
    inputs of each test id."""
    version, done = features.rows.latest(spark), predictions.latest(spark)
    if done == version:
        return
    rows = features.read_test(spark, version)
    if done is not None:
        row = F.struct(*[c for c in rows.columns if c != SPEC.id])
        before = features.read_test(spark, done).select(SPEC.id, row.alias("_before"))
        rows = rows.join(before, SPEC.id, "left").where(~row.eqNullSafe(F.col("_before"))).drop("_before")
    fresh = model.predict(rows.join(inputs, SPEC.id))
    if done is not None:
        kept = predictions.read(spark, done).withColumnRenamed("prediction", "_kept")
        fresh = kept.join(fresh, SPEC.id, "full").select(SPEC.id, F.coalesce("prediction", "_kept").alias("prediction"))
    predictions.write(fresh, version)


def live_one_step_forecast(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One-step-ahead forecasts of all test rows, updated as messages reveal their inputs. The
    forecaster is fitted once; a later run with the same ``root`` goes on with it."""
    root = root or fresh_dir(spark, "live-forecast")
    if not exists(spark, f"{root}/model/meta/_SUCCESS"):
        run_forecast(spark, data_dir).forecaster.save(f"{root}/model")
    model, predictions = Forecaster.load(spark, f"{root}/model"), VersionedTable(f"{root}/predictions")
    test = read_panel(spark, data_dir, TEST_TABLE)
    inputs = distinct_ids(test.select(SPEC.id, *SPEC.feature_columns(test.columns)), SPEC)
    _revealed_features(spark, data_dir, root, lambda features: refresh_predictions(spark, model, features, inputs, predictions))
    return predictions.read(spark)
