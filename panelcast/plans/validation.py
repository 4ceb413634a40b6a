"""Model validation: walk-forward folds, what each input group adds, the penalty grid, and
prediction intervals from walk-forward errors.

Every fold fits encodings, quartiles, bounds, scales and coefficients on its own train rows,
and no fold sees a later target. Features of train rows look back only, so one feature table
serves all folds. A fold's test rows see the end of their series up to the cutoff, and from
then on hidden targets; their features come from those few rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import clamp, safe_div
from panelcast.operators.features import add_series_features, add_series_label
from panelcast.operators.panel import distinct_ids
from panelcast.operators.quantiles import exact_quantiles, group_quantiles
from panelcast.operators.ridge import fitted_ridge
from panelcast.plans.feature_job import TRAIN_TABLE, FeatureTables, build_feature_tables, load_panels, series_columns
from panelcast.plans.forecast_job import ALPHA, Forecaster, fit_forecaster, run_forecast
from panelcast.session import stored
from panelcast.sources.panel_io import read_panel
from panelcast.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC
CUTOFFS = (800, 850, 900)
SPAN = 50
ALPHAS = (1.0, 10.0, 100.0, 500.0, 1000.0, 10000.0)
CUTOFF = "cutoff"
#: Input groups that the ablation leaves out, by the names of their inputs; raw inputs are
#: those that the panel itself holds.
INPUT_GROUPS = {
    "lag": [f"lag_{k}" for k in SPEC.lags],
    "rolling": [f"rolling_{what}_{w}" for w in SPEC.windows for what in ("mean", "std")],
    "trend": ["time", "time_sq"],
    "mean": ["category_mean", "code_mean", "sub_category_mean"],
}


@dataclass(frozen=True)
class Folds:
    """What all folds share: the clean feature rows of the whole panel, and for each cutoff
    the feature rows to score, with their true targets and weights."""

    cutoffs: tuple[int, ...]
    clean: DataFrame
    held: DataFrame

    def train(self, cutoff: int) -> DataFrame:
        return self.clean.where(F.col(SPEC.time) <= cutoff)

    def scored(self, cutoff: int) -> DataFrame:
        return self.held.where((F.col(CUTOFF) == cutoff) & F.col(SPEC.target).isNotNull())


def held_features(panel: DataFrame, cutoffs, span: int, gap: int) -> DataFrame:
    """Cutoff, id and derived columns of each fold's test rows, their targets hidden."""
    t, y = F.col(SPEC.time), F.col(SPEC.target)
    series = panel.select(*series_columns(SPEC))
    folds = series.withColumn(CUTOFF, F.explode(F.array(*[F.lit(c).cast("long") for c in cutoffs])))
    start = F.col(CUTOFF) + gap
    latest = Window.partitionBy(CUTOFF, *SPEC.keys).orderBy(F.desc(SPEC.time), F.desc(SPEC.id))
    seen = folds.where(t <= F.col(CUTOFF)).withColumn("_nth", F.row_number().over(latest))
    seen = seen.where(F.col("_nth") <= max(*SPEC.lags, *SPEC.windows)).drop("_nth").withColumn(SPEC.flag, F.lit(0))
    held = folds.where((t > start) & (t <= start + span)).withColumns({SPEC.target: F.lit(None).cast("double"), SPEC.flag: F.lit(1)})
    out = add_series_features(seen.unionByName(held), replace(SPEC, keys=(CUTOFF, *SPEC.keys))).where(F.col(SPEC.flag) == 1)
    for key, name in SPEC.mean_keys:
        # All targets up to the cutoff are earlier than any test row.
        means = folds.where((t <= F.col(CUTOFF)) & F.col(key).isNotNull()).groupBy(CUTOFF, key).agg(F.avg(y).alias(name))
        out = out.join(means, [CUTOFF, key], "left")
    return add_series_label(out, SPEC).select(CUTOFF, SPEC.id, *SPEC.derived_columns())


def walk_forward_folds(spark: SparkSession, data_dir: str, cutoffs=CUTOFFS, span: int = SPAN, gap: int = 0,
                       tables: FeatureTables | None = None) -> Folds:
    """Fit on steps up to each cutoff, score the ``span`` steps that follow after ``gap``.
    ``tables`` may hold the features that train rows have without any test row."""
    train = read_panel(spark, data_dir, TRAIN_TABLE)
    tables = tables or build_feature_tables(spark, data_dir, train=train, test=train.limit(0))
    clean, _ = tables.read(spark)
    t = F.col(SPEC.time)
    scored = reduce(Column.__or__, [(t > c + gap) & (t <= c + gap + span) for c in cutoffs])
    series = distinct_ids(train.select(*series_columns(SPEC)), SPEC)
    held = distinct_ids(train.where(scored), SPEC).join(held_features(series, cutoffs, span, gap), SPEC.id)
    return Folds(tuple(cutoffs), clean, stored(held, "held-features"))


def _per_fold(folds: Folds, work) -> list:
    """Folds are independent: their jobs are sent from parallel threads and share the cluster."""
    with ThreadPoolExecutor(max_workers=len(folds.cutoffs)) as pool:
        return list(pool.map(work, folds.cutoffs))


def _error_sums(model: Forecaster, rows: DataFrame, ridges: list) -> list[Column]:
    """Aggregates of the scaled ``rows``: count, weight, and the weighted squared error of each ridge."""
    y, w = F.col(SPEC.target), F.col(SPEC.weight)
    bound = (lambda p: p) if model.y_min is None else (lambda p: clamp(p, F.lit(model.y_min), F.lit(model.y_max)))
    errors = [y - bound(r.predict(model.x_columns)) for r in ridges]
    x = model.scaled(rows, keep=[SPEC.target, SPEC.weight])
    return list(x.agg(F.count(F.lit(1)), F.sum(w), *[F.sqrt(safe_div(F.sum(w * e * e), F.sum(w))) for e in errors]).first())


def walk_forward_cv(spark: SparkSession, data_dir: str, cutoffs=CUTOFFS, span: int = SPAN, gap: int = 0) -> DataFrame:
    """Walk-forward validation of the whole feature and ridge forecast, one row per cutoff."""
    folds = walk_forward_folds(spark, data_dir, cutoffs, span, gap)

    def fold(c: int) -> tuple:
        model, _ = fit_forecaster(folds.train(c))
        return c, folds.train(c).count(), *_error_sums(model, folds.scored(c), [model.model])

    return spark.createDataFrame(_per_fold(folds, fold), "cutoff bigint, n_train_clean bigint, n_scored bigint, weight_sum double, wrmse double")


def input_positions(model: Forecaster, group: str) -> list[int]:
    """Positions, from 1, of the inputs of a group."""
    derived = {SPEC.keys[-1], *(name for names in INPUT_GROUPS.values() for name in names)}
    member = {"none": lambda n: False, "raw": lambda n: n not in derived}.get(group, lambda n: n in INPUT_GROUPS.get(group, ()))
    return [i for i, n in enumerate(model.names, 1) if member(n)]


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each group of inputs adds to the forecast: the walk-forward error without it.

    Leaving inputs out leaves the scaled values of the others as they are, so each fold's one
    Gram matrix serves all groups, and its test rows are read once for all of them.
    """
    folds = walk_forward_folds(spark, data_dir)
    groups = ["none", "raw", *INPUT_GROUPS]

    def fold(c: int) -> list[tuple]:
        model, gram = fit_forecaster(folds.train(c))
        left_out = [input_positions(model, g) for g in groups]
        n, _, *scores = _error_sums(model, folds.scored(c), [fitted_ridge(gram, model.names, ALPHA, out) for out in left_out])
        return [(c, g, len(model.names) - len(out), n, None if model.y_min is None else s) for g, out, s in zip(groups, left_out, scores)]

    return spark.createDataFrame(sum(_per_fold(folds, fold), []), "cutoff bigint, dropped string, n_inputs int, n_scored bigint, wrmse double")


def steps_follow_train(spark: SparkSession, data_dir: str) -> bool:
    """Whether no test row comes before a train row. Then train rows have the same features
    with and without the test rows, as features look back only."""
    last, first = (p.agg(f(SPEC.time)).first()[0] for p, f in zip(load_panels(spark, data_dir), (F.max, F.min)))
    return last is None or first is None or last <= first


def walk_forward_residuals(spark: SparkSession, data_dir: str, tables: FeatureTables | None = None) -> DataFrame:
    """``horizon, residual`` (target minus prediction) of every scored row of every fold. A
    fold without clean train rows has none."""
    folds = walk_forward_folds(spark, data_dir, tables=tables)

    def fold(c: int) -> DataFrame | None:
        model, _ = fit_forecaster(folds.train(c))
        if model.y_min is None:
            return None
        rows = model.predict(folds.scored(c), keep=("horizon", SPEC.target))
        return rows.select("horizon", (F.col(SPEC.target) - F.col("prediction")).alias("residual"))

    nothing = spark.createDataFrame([], "horizon bigint, residual double")
    return stored(reduce(DataFrame.unionByName, filter(None, _per_fold(folds, fold)), nothing), "residuals")


def prediction_intervals(spark: SparkSession, data_dir: str, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """The submission with an interval around each prediction, from the exact quantiles of the
    walk-forward errors at its horizon, or of all errors for a horizon without any. One pair of
    feature tables serves the folds and the submission, unless test rows change train features."""
    tables = build_feature_tables(spark, data_dir)
    residuals = walk_forward_residuals(spark, data_dir, tables if steps_follow_train(spark, data_dir) else None)
    of_all, n = exact_quantiles(residuals, ["residual"], [low, high])["residual"], residuals.count()
    per_horizon = group_quantiles(residuals, "horizon", "residual", [low, high])
    run = run_forecast(spark, data_dir, tables=tables)
    rows = run.forecaster.predict(run.test, keep=("horizon",)).join(per_horizon, "horizon", "left")
    bound = lambda k: F.col("prediction") + F.coalesce(F.get("quantiles", F.lit(k)), F.lit(of_all[k]).cast("double"))
    return rows.select(SPEC.id, "horizon", "prediction", bound(0).alias("lower"), bound(1).alias("upper"),
                       F.coalesce("n", F.lit(n)).cast("long").alias("n_residuals"))


def ridge_alpha_grid(spark: SparkSession, data_dir: str, alphas=ALPHAS, split: int = 850) -> DataFrame:
    """Score the whole forecast on the last train steps for each candidate penalty. One Gram
    matrix and one pass over the held-out rows serve all penalties."""
    train = read_panel(spark, data_dir, TRAIN_TABLE)
    clean, _ = build_feature_tables(spark, data_dir, train=train, test=train.limit(0)).read(spark)
    t = F.col(SPEC.time)
    fit_rows, held = clean.where(t <= split), clean.where(t > split)
    model, gram = fit_forecaster(fit_rows)
    n, weight, *scores = _error_sums(model, held, [fitted_ridge(gram, model.names, a) for a in alphas])
    n_fit = fit_rows.count()
    return spark.createDataFrame([(float(a), n_fit, n, weight, s) for a, s in zip(alphas, scores)],
                                 "alpha double, n_fit bigint, n_scored bigint, weight_sum double, wrmse double")
