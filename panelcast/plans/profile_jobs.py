"""Profiling and inspection jobs over the raw panels.

Each job takes a session and the folder holding the panel tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import profile as P
from panelcast.operators import stats as S
from panelcast.operators.features import add_series_label
from panelcast.operators.panel import distinct_ids, series_order
from panelcast.plans.feature_job import (TEST_TABLE, TRAIN_TABLE, build_feature_tables, load_panels,
                                         stacked_features)
from panelcast.sources.panel_io import read_panel, read_raw
from panelcast.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC


def _train(spark, data_dir) -> DataFrame:
    return distinct_ids(read_panel(spark, data_dir, TRAIN_TABLE), SPEC)


def _features(df: DataFrame) -> list[str]:
    return SPEC.feature_columns(df.columns)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and stored size of both raw panels."""
    return (P.table_profile(read_raw(spark, data_dir, TRAIN_TABLE), TRAIN_TABLE)
            .unionByName(P.table_profile(read_raw(spark, data_dir, TEST_TABLE), TEST_TABLE)))


def feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered columns and types of the feature tables the feature job writes."""
    train, test = load_panels(spark, data_dir)
    plan = stacked_features(train, test, SPEC).drop(SPEC.flag)
    return P.schema_rows(spark, plan)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_counts(read_raw(spark, data_dir, TRAIN_TABLE))


def top_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten columns of the stacked, uncleaned feature table with the most nulls."""
    train, test = load_panels(spark, data_dir)
    return P.top_null_columns(stacked_features(train, test, SPEC).drop(SPEC.flag), 10)


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.key_cardinality(read_raw(spark, data_dir, TRAIN_TABLE), list(SPEC.keys))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_key_cardinality(read_raw(spark, data_dir, TRAIN_TABLE), list(SPEC.keys))


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_raw(spark, data_dir, TRAIN_TABLE)
    cols = [SPEC.time, "horizon", *_features(df), SPEC.target, SPEC.weight]
    return P.value_range(df, cols)


def series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.series_count(read_raw(spark, data_dir, TRAIN_TABLE), SPEC)


def approx_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_series_count(read_raw(spark, data_dir, TRAIN_TABLE), SPEC)


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histogram(read_panel(spark, data_dir, TRAIN_TABLE), SPEC.target, 100)


def entity_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _train(spark, data_dir)
    return P.first_row_slice(df, series_order(SPEC), ["code", "sub_code"],
                             [SPEC.id, "sub_category", "horizon", SPEC.time, SPEC.target])


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _train(spark, data_dir).select(SPEC.id, *SPEC.keys, SPEC.time)
    return P.rows_with_position(df, series_order(SPEC)).select(SPEC.id, "position")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_ids(read_raw(spark, data_dir, TRAIN_TABLE), SPEC)
    cols = [SPEC.id, *SPEC.keys, SPEC.time, SPEC.target, SPEC.weight]
    return P.first_rows(df.select(*cols), series_order(SPEC), 5).select("position", *cols)


def first_n_series(spark: SparkSession, data_dir: str) -> DataFrame:
    df = add_series_label(_train(spark, data_dir), SPEC)
    return P.first_n_labels(df, SPEC.label, 10, [SPEC.id, SPEC.label, SPEC.time, SPEC.target])


def feature_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes the feature job reports: stacked, train, clean train and test rows, width."""
    tables = build_feature_tables(spark, data_dir)
    train_f, test_f = tables.read(spark)
    train, test = load_panels(spark, data_dir)
    k = F.lit(1).alias("_k")
    n_train = train.agg(F.count_distinct(SPEC.id).alias("n_train")).select("*", k)
    n_test = test.agg(F.count_distinct(SPEC.id).alias("n_test")).select("*", k)
    n_clean = train_f.agg(F.count(F.lit(1)).alias("n_train_clean")).select("*", k)
    width = len(train_f.columns)
    return (n_train.join(n_test, "_k").join(n_clean, "_k")
            .select((F.col("n_train") + F.col("n_test")).alias("n_stacked"), "n_train", "n_train_clean", "n_test",
                    F.lit(width).alias("n_columns")))


def code_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.row_share(read_raw(spark, data_dir, TRAIN_TABLE), "code")


def weight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.weight_summary(_train(spark, data_dir), SPEC.weight)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _train(spark, data_dir)
    return P.approx_quartiles(df, _features(df))


def cross_section_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cross_section_stats(_train(spark, data_dir), SPEC)


def target_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weighted_group_stats(_train(spark, data_dir), ["sub_category", "horizon"], SPEC)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _train(spark, data_dir)
    return S.weighted_feature_target_corr(df, _features(df), SPEC)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _train(spark, data_dir)
    return S.feature_correlation_matrix(df, _features(df))


def target_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.lag_one_autocorrelation(_train(spark, data_dir), SPEC)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir)
    test = distinct_ids(read_panel(spark, data_dir, TEST_TABLE), SPEC)
    return S.feature_drift(train, test, _features(train))
