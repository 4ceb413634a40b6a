"""Rolling the forecast forward: test rows whose truth is known by a moment become train rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.panel import distinct_ids
from panelcast.operators.truth import latest_truth
from panelcast.plans.feature_job import build_feature_tables, load_panels
from panelcast.plans.forecast_job import run_forecast, submitted
from panelcast.session import stored
from panelcast.sources.panel_io import read_feed
from panelcast.spec import DEFAULT_SPEC, PanelSpec

SPEC = DEFAULT_SPEC
#: The moment of knowledge in UTC: messages published then or later are not known yet.
AS_OF = "2026-05-01 00:00:00"


def known_messages(feed: DataFrame, as_of: str) -> DataFrame:
    """The messages published before a moment given in UTC, whatever the session's time zone."""
    return feed.where(F.col("published_at") < F.lit(f"{as_of}+00:00").cast("timestamp"))


def panels_as_of(train: DataFrame, test: DataFrame, feed: DataFrame, as_of: str,
                 spec: PanelSpec = SPEC) -> tuple[DataFrame, DataFrame]:
    """Train and test panel as known at a moment. Test rows with a truth join the train rows
    with its target and weight; the others stay open. Each id has the truth that its last
    revision before the moment gave."""
    truth = latest_truth(known_messages(feed, as_of)).select(spec.id, F.lit(True).alias("_known"), spec.target, spec.weight)
    rows = stored(distinct_ids(test.drop(spec.target, spec.weight), spec).join(truth, spec.id, "left"), "test-as-known")
    known = rows.where("_known").select(*train.columns)
    return train.unionByName(known), rows.where("_known IS NULL").drop("_known", spec.target, spec.weight)


def refit_on_truth(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Forecast the test rows still open, after learning from those whose truth is published."""
    train, open_rows = panels_as_of(*load_panels(spark, data_dir), read_feed(spark, data_dir), as_of)
    tables = build_feature_tables(spark, data_dir, train=train, test=open_rows)
    return submitted(spark, run_forecast(spark, data_dir, tables=tables), "refit-submission")
