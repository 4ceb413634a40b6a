"""Repair of the raw panels, and the nightly run that starts from it.

Series fall apart when a key is spelled in several ways, and a step counts twice when its
observation was restated under a new id. The repair writes keys in one form and keeps one row
for each series and step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import canonical_key
from panelcast.operators.panel import distinct_ids
from panelcast.plans.feature_job import TEST_TABLE, TRAIN_TABLE, build_feature_tables, load_panels, series_columns
from panelcast.plans.forecast_job import run_forecast
from panelcast.plans.refit_job import AS_OF, panels_as_of
from panelcast.plans.sequential import sequential_predictions
from panelcast.session import fresh_dir
from panelcast.sources.panel_io import read_feed, write_submission_csv, write_table
from panelcast.spec import DEFAULT_SPEC, PanelSpec

SPEC = DEFAULT_SPEC
REPLACED, N_REPLACED = "replaced", "n_replaced"


@dataclass(frozen=True)
class RepairedPanel:
    """A repaired panel and the rows that it lost, two tables with the columns of the raw one."""

    root: str
    schema: object

    def read(self, spark: SparkSession, replaced: bool = False) -> DataFrame:
        both = spark.read.schema(self.schema).parquet(self.root)
        return both.where(F.col(REPLACED) == replaced).drop(REPLACED)


def repair_panel(panel: DataFrame, out_dir: str, spec: PanelSpec = SPEC) -> RepairedPanel:
    """Write the rows of ``panel`` with canonical keys: those that stay, with the number of
    ids that each replaced, and apart from them the replaced ones.

    Copies of an id count once. Of several ids at one step of a series, the one that sorts
    last by code point stays, whole. A repaired panel is repaired already.
    """
    with_keys = lambda df: df.withColumns({k: canonical_key(k) for k in spec.string_keys})
    steps = distinct_ids(with_keys(panel.select(spec.id, *spec.keys, spec.time)), spec)
    kept = steps.groupBy(*spec.keys, spec.time).agg(F.max(spec.id).alias(spec.id), (F.count(F.lit(1)) - 1).alias(N_REPLACED))
    wide = distinct_ids(with_keys(panel.drop(N_REPLACED)), spec).join(kept.select(spec.id, N_REPLACED), spec.id, "left")
    rows = wide.withColumn(REPLACED, F.col(N_REPLACED).isNull())
    write_table(rows, out_dir, partition_by=[REPLACED])
    return RepairedPanel(out_dir, rows.schema)


def repaired_panels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, RepairedPanel]:
    out_dir = out_dir or fresh_dir(spark, "repaired")
    return {name: repair_panel(panel, f"{out_dir}/{name}")
            for name, panel in zip((TRAIN_TABLE, TEST_TABLE), load_panels(spark, data_dir))}


def panel_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair both panels, write them and their replaced rows, and list the rows that stay."""
    out = None
    for name, panel in repaired_panels(spark, data_dir).items():
        rows = panel.read(spark)
        target = F.col(SPEC.target) if SPEC.target in rows.columns else F.lit(None).cast("double")
        rows = rows.select(F.lit(name).alias("table_name"), SPEC.id, *SPEC.keys, SPEC.time, target.alias(SPEC.target), N_REPLACED)
        out = rows if out is None else out.unionByName(rows)
    return out


def nightly_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The whole operational run: repair both panels, learn from all truth published so far,
    refit, and forecast the rows still open step by step.

    Writes the repaired panels, their replaced rows, the feature tables, the fitted forecaster
    and the submission into one new folder.
    """
    out = fresh_dir(spark, "nightly")
    repaired = repaired_panels(spark, data_dir, f"{out}/repaired")
    train, test = (repaired[name].read(spark).drop(N_REPLACED) for name in (TRAIN_TABLE, TEST_TABLE))
    train, open_rows = panels_as_of(train, test, read_feed(spark, data_dir), as_of)
    run = run_forecast(spark, data_dir, tables=build_feature_tables(spark, data_dir, f"{out}/features", train=train, test=open_rows))
    run.forecaster.save(f"{out}/model")
    predictions = sequential_predictions(run.forecaster, distinct_ids(train.select(*series_columns(SPEC)), SPEC), run.test)
    write_submission_csv(predictions, f"{out}/submission")
    submission = spark.read.schema("id string, prediction double").option("header", True).csv(f"{out}/submission")
    return run.test.select(SPEC.id, *SPEC.keys, SPEC.time).join(submission, SPEC.id)
