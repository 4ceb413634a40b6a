"""Panel shaping: repeated ids, stacking train and test, splitting, cleaning, ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import all_present
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def distinct_ids(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per id, within train and test where the two are stacked. Rows sharing an id
    are exact copies, so any one is kept. An aggregate, so copies collapse before any
    exchange: even an id stored a billion times costs one row per input partition."""
    return df.dropDuplicates([spec.id, *([spec.flag] if spec.flag in df.columns else [])])


def stack_train_test(train: DataFrame, test: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Union-all by name under an ``is_test`` flag; columns test lacks become NULL."""
    for c in (spec.target, spec.weight):
        if c not in test.columns:
            test = test.withColumn(c, F.lit(None).cast("double"))
    cols = train.columns
    return (train.withColumn(spec.flag, F.lit(0))
            .unionByName(test.select(*cols).withColumn(spec.flag, F.lit(1))))


def copartition_series(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Hash-partition by the series keys once; every series window downstream reuses
    this single exchange."""
    return df.repartition(*spec.keys)


def split_train_test(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    flag = F.col(spec.flag)
    return df.where(flag == 0).drop(spec.flag), df.where(flag == 1).drop(spec.flag)


def complete_rows(cols) -> Column:
    """True on rows with no missing value in ``cols``."""
    return all_present(cols)


def drop_incomplete(df: DataFrame, cols=None) -> DataFrame:
    return df.where(complete_rows(cols or df.columns))


def series_order(spec: PanelSpec = DEFAULT_SPEC, by_label: bool = False) -> list[Column]:
    """Series then time, ascending, missing keys last, id as the final tie-break."""
    keys = [spec.label] if by_label else list(spec.keys)
    return [F.col(k).asc_nulls_last() for k in keys] + [F.col(spec.time).asc_nulls_last(), F.col(spec.id).asc()]
