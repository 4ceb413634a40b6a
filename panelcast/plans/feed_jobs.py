"""Jobs over the target feed: the truth table, scores, reconciliation and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import truth as TR
from panelcast.operators.panel import distinct_ids
from panelcast.plans.feature_job import TEST_TABLE, TRAIN_TABLE
from panelcast.plans.forecast_job import run_forecast
from panelcast.session import fresh_dir, stored
from panelcast.sources.panel_io import read_feed, read_panel
from panelcast.spec import DEFAULT_SPEC
from panelcast.streaming.truth_store import TruthStore

SPEC = DEFAULT_SPEC


def _test_rows(spark, data_dir) -> DataFrame:
    return distinct_ids(read_panel(spark, data_dir, TEST_TABLE), SPEC).select(SPEC.id, *SPEC.keys, SPEC.time)


def truth_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed into a new truth table and return its current rows."""
    store = TruthStore(fresh_dir(spark, "truth"))
    store.merge(read_feed(spark, data_dir))
    return store.read(spark)


def _scored(spark, data_dir, run=None) -> DataFrame:
    run = run or run_forecast(spark, data_dir)
    truth = TR.latest_truth(read_feed(spark, data_dir))
    return TR.scored_rows(_test_rows(spark, data_dir), truth, run.predictions())


def score_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted RMSE of the submission against the latest truth, overall and per horizon."""
    rows = _scored(spark, data_dir).select("horizon", "y_target", "weight", "prediction")
    return TR.score_overall_and_by(stored(rows, "scored-rows"), "horizon")   # stored, as it is read twice


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored(spark, data_dir)
    err = F.col("y_target") - F.col("prediction")
    w = F.col("weight")
    return s.groupBy("sub_category", "horizon").agg(
        *TR.wrmse(err, w),
        F.when(F.sum(w) != 0, F.sum(w * (F.col("prediction") - F.col("y_target"))) / F.sum(w)).alias("bias"))


def worst_series(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    s = _scored(spark, data_dir)
    err = F.col("y_target") - F.col("prediction")
    per = s.groupBy(*SPEC.keys).agg(*TR.wrmse(err, F.col("weight"))).where("weight_sum > 0")
    order = [F.desc("wrmse")] + [F.col(k).asc_nulls_last() for k in SPEC.keys]
    return (per.orderBy(*order).limit(top)
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *SPEC.keys, "n_rows", "weight_sum",
                    "wrmse"))


def naive_baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score last-value, series-mean and zero forecasts against the latest truth."""
    train = distinct_ids(read_panel(spark, data_dir, TRAIN_TABLE), SPEC)
    y = F.col(SPEC.target)
    order_key = F.struct(F.col(SPEC.time), F.col(SPEC.id))
    per_series = (train.where(y.isNotNull()).groupBy(*SPEC.keys)
                  .agg(F.max_by(y, order_key).alias("_last"), F.avg(y).alias("_mean")))
    test = _test_rows(spark, data_dir)
    truth = TR.latest_truth(read_feed(spark, data_dir)).select("id", "y_target", "weight")
    cond = [test[k].eqNullSafe(per_series[k]) for k in SPEC.keys]
    rows = (test.join(truth, "id").join(per_series, cond, "left")
            .select("y_target", "weight", F.coalesce("_last", F.lit(0.0)).alias("last_value"),
                    F.coalesce("_mean", F.lit(0.0)).alias("series_mean"), F.lit(0.0).alias("zero")))
    long = rows.select("y_target", "weight", F.inline(F.array(*[
        F.struct(F.lit(b).alias("baseline"), F.col(b).alias("forecast")) for b in ("last_value", "series_mean", "zero")])))
    err = F.col("y_target") - F.col("forecast")
    return long.groupBy("baseline").agg(*TR.wrmse(err, F.col("weight")))


def feed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    test = read_panel(spark, data_dir, TEST_TABLE).select("id").distinct()
    feed = read_feed(spark, data_dir).select("id").distinct()
    return (test.join(feed, "id", "left_anti").select("id", F.lit("unpublished").alias("kind"))
            .unionByName(feed.join(test, "id", "left_anti").select("id", F.lit("orphan").alias("kind"))))


def feed_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir)
    first = TR.first_message(feed).select("id", F.col("y_target").alias("first_y"),
                                          F.col("published_at").alias("first_published_at"))
    last = TR.latest_truth(feed).select("id", F.col("y_target").alias("final_y"),
                                        F.col("published_at").alias("final_published_at"))
    nrev = feed.groupBy("id").agg(F.count_distinct("revision").alias("n_revisions")).where("n_revisions > 1")
    return (nrev.join(first, "id").join(last, "id")
            .select("id", "n_revisions", "first_y", "final_y", (F.col("final_y") - F.col("first_y")).alias("y_change"),
                    "first_published_at", "final_published_at"))


def late_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir).where("revision = 1")
    first = (feed.groupBy("id").agg(F.min(F.struct("published_at", "seq", "ts_index")).alias("_m"))
             .select("id", "_m.published_at", "_m.ts_index"))
    test = distinct_ids(read_panel(spark, data_dir, TEST_TABLE), SPEC).select("id", *SPEC.keys)
    pubs = first.join(test, "id")
    return TR.late_first_publications(pubs, list(SPEC.keys))
