"""Raw train and test panels -> train and test feature tables.

Features are derived from the ids, keys, steps and targets alone: one exchange on the
series keys serves every lag, rolling and trend column, and expanding target means come
from small (key, step) aggregates. The wide rows, with all raw inputs, are exchanged once,
by id, to drop repeated ids (combined before the exchange, so a hot group of copies never
reaches one task), and meet their features there. Train rows that lack a raw input feed the
features of others, but are not kept, so they stay out of that exchange. Both tables are written by one job,
partitioned on the flag, and read back from storage, which also cuts the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from panelcast.functions.columns import all_present
from panelcast.operators.features import add_expanding_means, add_series_features
from panelcast.operators.panel import copartition_series, distinct_ids, stack_train_test
from panelcast.operators.running import add_global_running_means
from panelcast.session import fresh_dir
from panelcast.sources.panel_io import read_panel, write_table
from panelcast.spec import DEFAULT_SPEC, PanelSpec

TRAIN_TABLE = "train_panel"
TEST_TABLE = "test_panel"


def load_panels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_panel(spark, data_dir, TRAIN_TABLE), read_panel(spark, data_dir, TEST_TABLE)


def series_columns(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    """The columns that features are derived from."""
    return [spec.id, *spec.keys, spec.time, spec.target]


def stacked_series(train: DataFrame, test: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Ids, keys, steps and targets of train and test under one flag, one row per id,
    hash-partitioned by series."""
    narrow = lambda df: df.select(*[c for c in series_columns(spec) if c in df.columns])
    return copartition_series(distinct_ids(stack_train_test(narrow(train), narrow(test), spec), spec), spec)


def derived_features(series: DataFrame, spec: PanelSpec = DEFAULT_SPEC, expanding: str = "causal",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Id, flag, the columns ``keep`` and derived columns of every row of ``stacked_series``.

    ``expanding='causal'`` gives means over strictly earlier steps of the same key;
    ``expanding='global'`` reproduces the single running mean down the label-sorted
    table: the legacy definition, kept for parity with feature tables saved under it.
    """
    means = {"causal": add_expanding_means, "global": add_global_running_means}[expanding]
    return means(add_series_features(series, spec), spec).select(spec.id, spec.flag, *keep, *spec.derived_columns())


def stacked_features(train: DataFrame, test: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                     expanding: str = "causal") -> DataFrame:
    """Every train and test row with all feature columns and the flag, before cleaning."""
    return _with_derived(train, train, test, spec, expanding)


def _with_derived(kept: DataFrame, train: DataFrame, test: DataFrame, spec: PanelSpec, expanding: str) -> DataFrame:
    """The train rows ``kept`` and all test rows, with the features that they have among all rows."""
    series = tuple(c for c in series_columns(spec) if c != spec.id)
    # Without text besides the id, copies are dropped by hashing and not by sorting wide rows.
    wide = distinct_ids(stack_train_test(kept, test, spec).drop(*series), spec)
    derived = derived_features(stacked_series(train, test, spec), spec, expanding, keep=series)
    return wide.join(derived, [spec.id, spec.flag]).select(*train.columns, *spec.derived_columns(), spec.flag)


def clean_features(features: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    cols = [c for c in features.columns if c != spec.flag]
    return features.where((F.col(spec.flag) == 1) | all_present(cols))


@dataclass(frozen=True)
class FeatureTables:
    """Paths of a written pair of feature tables."""
    root: str
    flag: str = DEFAULT_SPEC.flag
    schema: object = None

    @property
    def train_path(self) -> str:
        return f"{self.root}/{self.flag}=0"

    @property
    def test_path(self) -> str:
        return f"{self.root}/{self.flag}=1"

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Train and test rows; a half without rows has no folder and reads as empty.

        Each half is a scan of its own, so the two can be joined or cogrouped."""
        schema = self.schema or spark.read.parquet(self.root).drop(self.flag).schema
        stored = StructType([*schema.fields, StructField(self.flag, IntegerType())])
        return tuple(spark.read.schema(stored).parquet(self.root).where(F.col(self.flag) == k).drop(self.flag)
                     for k in (0, 1))

    def read_stacked(self, spark: SparkSession) -> DataFrame:
        train, test = self.read(spark)
        return train.withColumn(self.flag, F.lit(0)).unionByName(test.withColumn(self.flag, F.lit(1)))


def write_feature_tables(features: DataFrame, out_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> FeatureTables:
    """Write the clean train rows and all test rows as two tables with one schema,
    replacing earlier output, in a single pass partitioned by the flag."""
    write_table(clean_features(features, spec), out_dir, partition_by=[spec.flag])
    return FeatureTables(out_dir, spec.flag, features.drop(spec.flag).schema)


def build_feature_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         spec: PanelSpec = DEFAULT_SPEC, expanding: str = "causal",
                         train: DataFrame | None = None, test: DataFrame | None = None) -> FeatureTables:
    if train is None or test is None:
        train, test = load_panels(spark, data_dir)
    out_dir = out_dir or fresh_dir(spark, "feature-tables")
    complete = train.where(all_present(train.columns))
    return write_feature_tables(_with_derived(complete, train, test, spec, expanding), out_dir, spec)


OUTPUT_COLUMNS = [
    "id", "code", "sub_code", "sub_category", "horizon", "ts_index", "y_target", "weight",
    *DEFAULT_SPEC.derived_columns(), DEFAULT_SPEC.flag,
]


def feature_tables(spark: SparkSession, data_dir: str, expanding: str = "causal") -> DataFrame:
    """Build and write both feature tables; return their rows without raw features."""
    tables = build_feature_tables(spark, data_dir, expanding=expanding)
    return tables.read_stacked(spark).select(*OUTPUT_COLUMNS)


def feature_tables_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature tables whose category and code means are the single running mean taken
    down the label-sorted table (the legacy definition, for parity with saved tables)."""
    return feature_tables(spark, data_dir, expanding="global")
