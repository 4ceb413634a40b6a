"""Scoring with a saved forecaster.

A fitting run writes the feature tables and the forecaster under a fingerprint of the panel
files that they came from. A scoring run needs these files only: no panel, no train rows, no
fit. If a panel file changes, its fingerprint does, and files made from the old one are never
used for it.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.feature_job import TEST_TABLE, TRAIN_TABLE, FeatureTables, build_feature_tables
from panelcast.plans.forecast_job import Forecaster, fit_forecaster
from panelcast.session import fresh_dir, shared_dir
from panelcast.sources.panel_io import table_path, write_submission_csv
from panelcast.sources.store import data_files, exists, list_children
from panelcast.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC


def panel_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A hash of the paths, sizes and modification times of both panels' files."""
    files = [data_files(spark, table_path(data_dir, name)) for name in (TRAIN_TABLE, TEST_TABLE)]
    return hashlib.sha256(json.dumps(files).encode()).hexdigest()[:32]


def fit_and_save(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the feature tables of the panels, fit on the written train table, and save the
    forecaster. A run that fails leaves no complete forecaster."""
    tables = build_feature_tables(spark, data_dir, f"{out_dir}/features")
    model, _ = fit_forecaster(tables.read(spark)[0])
    model.save(f"{out_dir}/model")


def predict_saved(spark: SparkSession, saved_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Predictions for all saved test features, or for any ``rows`` with their columns. Each
    depends on the saved state and the row's own features only."""
    if rows is None:
        rows = spark.read.parquet(FeatureTables(f"{saved_dir}/features").test_path)
    return Forecaster.load(spark, f"{saved_dir}/model").predict(rows)


def saved_forecast_dir(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """The folder with the forecaster of exactly these panels, made first if there is none."""
    home = f"{root or shared_dir(spark) + '/forecasters'}/{panel_fingerprint(spark, data_dir)}"
    # Each fit has a folder of its own, so runs at the same time never mix their files.
    for attempt in list_children(spark, home):
        if exists(spark, f"{home}/{attempt}/model/meta/_SUCCESS"):
            return f"{home}/{attempt}"
    new = f"{home}/{uuid.uuid4().hex[:12]}"
    fit_and_save(spark, data_dir, new)
    return new


def saved_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The submission from saved features and a saved forecaster."""
    out = fresh_dir(spark, "saved-model-submission")
    write_submission_csv(predict_saved(spark, saved_forecast_dir(spark, data_dir)), out)
    return spark.read.schema("id string, prediction double").option("header", True).csv(out)
