"""Train-fitted preprocessing: median imputation, clipping to the train range and
robust scaling by the interquartile range.

The fitted
state has one row per input, so it is small whatever the data size, and is applied
to any table as plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from panelcast.functions.columns import clamp
from panelcast.operators.quantiles import exact_quantiles

STATE_SCHEMA = StructType([
    StructField("position", IntegerType()), StructField("input", StringType()),
    StructField("median", DoubleType()), StructField("q25", DoubleType()), StructField("q75", DoubleType()),
    StructField("min_value", DoubleType()), StructField("max_value", DoubleType()), StructField("scale", DoubleType()),
])


@dataclass
class InputStats:
    position: int
    input: str          # reported name
    column: str         # column holding the values (unique per position)
    median: float | None
    q25: float | None
    q75: float | None
    min_value: float | None
    max_value: float | None

    @property
    def scale(self) -> float:
        if self.q25 is None or self.q75 is None:
            return 1.0
        s = self.q75 - self.q25
        return 1.0 if s == 0 else s


@dataclass
class PreprocessState:
    inputs: list[InputStats] = field(default_factory=list)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(s.position, s.input, s.median, s.q25, s.q75, s.min_value, s.max_value, s.scale) for s in self.inputs]
        return spark.createDataFrame(rows, STATE_SCHEMA)


def fit_preprocess(train: DataFrame, columns: list[str], names: list[str] | None = None,
                   exact: bool = True, accuracy: int = 10_000) -> PreprocessState:
    """Exact (linearly interpolated) or approximate quartiles, min and max of each input
    over ``train``. An input with no train value keeps NULL statistics and is scaled
    to 0 everywhere, so it does not enter the model.

    Exact quartiles come from a distributed selection (see ``operators.quantiles``), never
    from one task holding a whole column.
    """
    names = names or columns
    if exact:
        qs = exact_quantiles(train, columns, [0.0, 0.25, 0.5, 0.75, 1.0])
    else:
        v = lambda c: F.col(c).cast("double")
        row = train.agg(*[F.struct(F.min(v(c)), F.max(v(c)), F.percentile_approx(v(c), [0.25, 0.5, 0.75], accuracy)).alias(f"_s{i}")
                          for i, c in enumerate(columns)]).first()
        qs = {c: [low, *(q or [None] * 3), high] for c, (low, high, q) in zip(columns, row)}
    return PreprocessState([InputStats(i + 1, n, c, median, q25, q75, low, high)
                            for i, (c, n) in enumerate(zip(columns, names)) for low, q25, median, q75, high in [qs[c]]])


def imputed(s: InputStats) -> Column:
    return F.coalesce(F.col(s.column).cast("double"), F.lit(s.median).cast("double"))


def clipped(s: InputStats) -> Column:
    if s.min_value is None or s.max_value is None:
        return imputed(s)
    return clamp(imputed(s), F.lit(s.min_value), F.lit(s.max_value))


def scaled(s: InputStats, clip: bool = True) -> Column:
    if s.median is None:
        return F.lit(0.0)
    base = clipped(s) if clip else imputed(s)
    return (base - F.lit(s.median)) / F.lit(s.scale)


def _lit(v: float) -> str:
    return f"{float(v)!r}D"


def scaled_sql(s: InputStats, clip: bool = True) -> str:
    """The scaled input as one SQL expression, so a wide projection is built with a
    single call rather than one per column function."""
    if s.median is None:
        return "0.0D"
    v = f"coalesce(CAST(`{s.column}` AS DOUBLE), {_lit(s.median)})"
    if clip and s.min_value is not None and s.max_value is not None:
        v = f"least(greatest({v}, {_lit(s.min_value)}), {_lit(s.max_value)})"
    return f"(({v}) - {_lit(s.median)}) / {_lit(s.scale)}"


def transform(df: DataFrame, state: PreprocessState, keep: list[str], clip: bool = True,
              prefix: str = "x") -> DataFrame:
    """Impute, clip and scale every input: columns ``x1 … xN`` plus ``keep``."""
    exprs = [f"`{k}`" for k in keep] + [f"{scaled_sql(s, clip)} AS {prefix}{s.position}" for s in state.inputs]
    return df.selectExpr(*exprs)


def clip_counts(df: DataFrame, state: PreprocessState) -> DataFrame:
    """Per input: how many imputed values lie below the train minimum or above the maximum."""
    aggs = []
    for s in state.inputs:
        v = imputed(s)
        lo = F.lit(s.min_value).cast("double")
        hi = F.lit(s.max_value).cast("double")
        aggs += [F.count_if(F.coalesce(v < lo, F.lit(False))).alias(f"_b{s.position}"),
                 F.count_if(F.coalesce(v > hi, F.lit(False))).alias(f"_a{s.position}")]
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(s.position).alias("position"), F.lit(s.input).alias("input"),
                 F.col(f"_b{s.position}").alias("n_below"), F.col(f"_a{s.position}").alias("n_above"))
        for s in state.inputs])))
