"""Feature tables -> one bounded ridge prediction per test id.

Fit on the clean train table T: per-key train target means (code, sub_category),
then exact quartiles, min and max per input, then the weighted Gram matrix of the
scaled inputs, then the ridge solve. Apply to test rows: encode -> impute with the
train median -> clip to the train range -> scale -> predict -> clip to the train
target range. Everything after the fit is one projection with no shuffle.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import clamp
from panelcast.operators.encode import apply_target_mean
from panelcast.operators.encode import target_mean_lookup as mean_lookup
from panelcast.operators.preprocess import InputStats, PreprocessState, clip_counts, fit_preprocess, transform
from panelcast.operators.ridge import GRAM_SCHEMA, RidgeModel, fitted_ridge, gram_matrix
from panelcast.plans.feature_job import FeatureTables, build_feature_tables
from panelcast.session import fresh_dir, stored
from panelcast.sources.panel_io import write_submission_csv
from panelcast.spec import DEFAULT_SPEC, PanelSpec

log = logging.getLogger(__name__)

ALPHA = 500.0
# Columns of the feature table that are not model inputs.
NOT_INPUTS = ("id", "group_id", "code", "sub_code", "sub_category", "ts_index", "y_target", "weight")
# The code mean is listed twice among the inputs (halving its penalty); the copy
# lives in its own column.
CODE_MEAN_COPY = "code_mean__copy"
ENCODED = (("code", "code_mean"), ("sub_category", "sub_category_mean"))


def model_inputs(feature_columns: list[str]) -> tuple[list[str], list[str]]:
    """(names, columns) of the 105 inputs, in model order."""
    base = [c for c in feature_columns if c not in NOT_INPUTS]
    return base + ["code_mean", "sub_category_mean"], base + [CODE_MEAN_COPY, "sub_category_mean"]


@dataclass
class Forecaster:
    encodings: DataFrame      # column_name, value, mean_target: a stored table
    state: PreprocessState
    model: RidgeModel
    y_min: float | None
    y_max: float | None
    names: list[str]
    columns: list[str]

    def encode(self, df: DataFrame) -> DataFrame:
        out = df
        for key, name in ENCODED:
            out = apply_target_mean(out, self.encodings, key, name)
        return out.withColumn(CODE_MEAN_COPY, F.col("code_mean"))

    def scaled(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return transform(self.encode(df), self.state, keep=keep)

    @property
    def x_columns(self) -> list[str]:
        return [f"x{s.position}" for s in self.state.inputs]

    def predict(self, df: DataFrame, id_col: str = "id", keep: tuple[str, ...] = ()) -> DataFrame:
        """The prediction of each row beside its id and the columns ``keep``."""
        x = self.scaled(df, keep=[id_col, *keep])
        pred = self.model.predict(self.x_columns)
        if self.y_min is not None and self.y_max is not None:
            pred = clamp(pred, F.lit(self.y_min), F.lit(self.y_max))
        return x.select(id_col, *keep, pred.alias("prediction"))

    def save(self, path: str) -> None:
        """Write all that ``load`` needs; the table ``meta`` comes last and completes it."""
        spark = self.encodings.sparkSession
        self.state.to_frame(spark).write.mode("overwrite").parquet(f"{path}/state")
        self.model.to_frame(spark).write.mode("overwrite").parquet(f"{path}/coefficients")
        self.encodings.write.mode("overwrite").parquet(f"{path}/encodings")
        meta = {"y_min": self.y_min, "y_max": self.y_max, "columns": self.columns}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Forecaster":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        st = spark.read.parquet(f"{path}/state").orderBy("position").collect()
        cols = meta["columns"]
        state = PreprocessState([InputStats(r["position"], r["input"], cols[r["position"] - 1], r["median"], r["q25"],
                                            r["q75"], r["min_value"], r["max_value"]) for r in st])
        co = spark.read.parquet(f"{path}/coefficients").orderBy("position").collect()
        model = RidgeModel(co[0]["coefficient"], [r["coefficient"] for r in co[1:]], [r["input"] for r in co[1:]])
        return Forecaster(spark.read.parquet(f"{path}/encodings"), state, model, meta["y_min"], meta["y_max"], [s.input for s in state.inputs], cols)


def fit_forecaster(train: DataFrame, alpha: float = ALPHA, exact: bool = True,
                   spec: PanelSpec = DEFAULT_SPEC) -> tuple[Forecaster, list]:
    """Fit on the clean train feature table; returns the model and the rows of its Gram matrix."""
    names, cols = model_inputs(train.columns)
    enc = stored(mean_lookup(train, [key for key, _ in ENCODED], spec), "encodings")
    f = Forecaster(enc, PreprocessState(), RidgeModel(0.0, [], []), None, None, names, cols)
    f.state = fit_preprocess(f.encode(train), [*cols, spec.target], [*names, spec.target], exact=exact)
    target = f.state.inputs.pop()
    f.y_min, f.y_max = target.min_value, target.max_value
    if f.y_min is None:
        log.warning("the clean train table is empty; every prediction is 0")
    x = f.scaled(train, keep=[spec.target, spec.weight])
    gram = gram_matrix(x, f.x_columns, spec.target, spec.weight).collect()   # one row per pair of inputs
    f.model = fitted_ridge(gram, names, alpha)
    return f, gram


@dataclass
class ForecastRun:
    tables: FeatureTables
    train: DataFrame
    test: DataFrame
    forecaster: Forecaster
    gram: list

    def predictions(self) -> DataFrame:
        return self.forecaster.predict(self.test)


def run_forecast(spark: SparkSession, data_dir: str, alpha: float = ALPHA, exact: bool = True,
                 tables: FeatureTables | None = None) -> ForecastRun:
    tables = tables or build_feature_tables(spark, data_dir)
    train, test = tables.read(spark)
    f, gram = fit_forecaster(train, alpha, exact)
    return ForecastRun(tables, train, test, f, gram)


def submitted(spark: SparkSession, run: ForecastRun, name: str) -> DataFrame:
    """Write the predictions as a submission CSV, save the forecaster, and report the ranges."""
    out = fresh_dir(spark, name)
    write_submission_csv(run.predictions(), f"{out}/submission")
    run.forecaster.save(f"{out}/model")
    sub = spark.read.schema("id string, prediction double").option("header", True).csv(f"{out}/submission")
    r = sub.agg(F.min("prediction"), F.max("prediction")).first()
    log.info("train target range [%s, %s]; prediction range [%s, %s]",
             run.forecaster.y_min, run.forecaster.y_max, r[0], r[1])
    return sub


def forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weighted ridge forecaster and write the submission CSV; return it."""
    return submitted(spark, run_forecast(spark, data_dir), "submission")


def approx_forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same forecast with approximate medians and quartiles."""
    return submitted(spark, run_forecast(spark, data_dir, exact=False), "approx-submission")


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_forecast(spark, data_dir)
    run.forecaster.save(fresh_dir(spark, "model"))
    return run.forecaster.model.to_frame(spark)


def preprocess_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train statistics of every input. They are saved with the target-mean encodings, so
    ``Forecaster.load`` can encode, impute, clip and scale test rows without refitting."""
    path = fresh_dir(spark, "preprocess-state")
    run_forecast(spark, data_dir).forecaster.save(path)
    return spark.read.parquet(f"{path}/state")


def ridge_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(run_forecast(spark, data_dir).gram, GRAM_SCHEMA)


def ridge_feature_ranking(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    from pyspark.sql import Window
    coefs = run_forecast(spark, data_dir).forecaster.model.to_frame(spark).where("position > 0")
    order = [F.abs("coefficient").desc(), F.col("position").asc()]
    return (coefs.orderBy(*order).limit(top)
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "position", "input", "coefficient"))


def prediction_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_forecast(spark, data_dir)
    lo, hi = run.forecaster.y_min, run.forecaster.y_max
    p = F.col("prediction")
    return run.predictions().agg(
        F.lit(lo).cast("double").alias("y_min"), F.lit(hi).cast("double").alias("y_max"), F.min(p).alias("pred_min"), F.max(p).alias("pred_max"),
        F.count(F.lit(1)).alias("n_predictions"), F.count_if(F.coalesce(p == F.lit(lo), F.lit(False))).alias("n_at_min"),
        F.count_if(F.coalesce(p == F.lit(hi), F.lit(False))).alias("n_at_max"))


def input_clip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_forecast(spark, data_dir)
    return clip_counts(run.forecaster.encode(run.test), run.forecaster.state)


def target_mean_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = build_feature_tables(spark, data_dir).read(spark)
    return mean_lookup(train, [k for k, _ in ENCODED])


def train_fit_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample fit of the forecaster over time: per time step of the clean train
    rows, their count, weight and the weighted RMSE and bias of the fitted model.
    A rising error towards the end of training warns of drift before the test period."""
    run = run_forecast(spark, data_dir)
    f = run.forecaster
    x = f.scaled(run.train, keep=["id", "ts_index", "y_target", "weight"])
    p = f.model.predict(f.x_columns)
    if f.y_min is not None:
        p = clamp(p, F.lit(f.y_min), F.lit(f.y_max))
    err = F.col("y_target") - F.col("prediction")
    w = F.col("weight")
    return (x.withColumn("prediction", p).groupBy("ts_index")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(w).alias("weight_sum"),
                 F.sqrt(F.when(F.sum(w) != 0, F.sum(w * err * err) / F.sum(w))).alias("wrmse"),
                 F.when(F.sum(w) != 0, F.sum(w * (F.col("prediction") - F.col("y_target"))) / F.sum(w)).alias("bias")))
