"""Leakage audit: do features of early rows change when all later targets are hidden?"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.panel import distinct_ids
from panelcast.plans.feature_job import derived_features, load_panels, series_columns, stacked_series
from panelcast.plans.quality_jobs import train_only_derived
from panelcast.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC
#: Values that differ by less are equal but for the order of their sums.
TOLERANCE = 1e-9


def _stacked(expanding: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    return lambda train, test: derived_features(stacked_series(train, test, SPEC), SPEC, expanding).where(F.col(SPEC.flag) == 0)


FEATURE_SETS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "feature_tables": _stacked("causal"),
    "feature_tables_as_coded": _stacked("global"),
    "train_only_features": lambda train, test: train_only_derived(train),
}


def changed_features(early: DataFrame, seen: DataFrame, hidden: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, n_rows, n_changed``: for each column the rows of ``early`` whose value
    differs between two builds of the features, a null on one side only included."""
    other = hidden.select(SPEC.id, *[F.col(c).alias(f"_{c}") for c in columns])
    both = early.join(seen.select(SPEC.id, *columns), SPEC.id).join(other, SPEC.id)
    differs = lambda c: F.coalesce(F.abs(F.col(c) - F.col(f"_{c}")) > TOLERANCE, F.col(c).isNull() != F.col(f"_{c}").isNull())
    counts = both.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(differs(c)).alias(c) for c in columns])
    return counts.unpivot("n_rows", columns, "column_name", "n_changed").select("column_name", "n_rows", "n_changed")


def leakage_audit(spark: SparkSession, data_dir: str, last_step: int = 800) -> DataFrame:
    """Build each feature set twice, from the panels as stored and with every target after
    ``last_step`` hidden, and count the train rows up to that step whose features change."""
    train, test = (p.select(*[c for c in series_columns(SPEC) if c in p.columns]) for p in load_panels(spark, data_dir))
    late = F.col(SPEC.time) > last_step
    hidden = train.withColumn(SPEC.target, F.when(~late, F.col(SPEC.target)))
    early = distinct_ids(train.where(~late).select(SPEC.id), SPEC)
    columns = [c for c in SPEC.derived_columns() if c not in (SPEC.label, "time", "time_sq")]
    out = None
    for name, build in FEATURE_SETS.items():
        rows = changed_features(early, build(train, test), build(hidden, test), columns)
        rows = rows.select(F.lit(name).alias("feature_set"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out
