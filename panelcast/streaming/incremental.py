"""Feature rows kept current by recomputing only what a batch of new inputs touches.

Series features (lags, rolling values, trend) depend on the series alone, so only
series that received rows are recomputed, from their recorded rows. Expanding means
depend on (key, step) aggregates: the lookup is re-aggregated from the narrow key,
step and target columns, compared with the previous lookup, and only rows whose
(key, step) entries changed get new means; their other columns are kept.

No raw input moves: features do not depend on their values, so a row holds its keys, step,
target, weight and features, and whether all its raw inputs are there. All rows, clean or
not, live in one table keyed by id, so a train row that becomes complete (or incomplete) is
found again later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import all_present
from panelcast.operators.features import add_series_features, prior_mean_lookup
from panelcast.operators.panel import copartition_series, distinct_ids, stack_train_test
from panelcast.session import stored
from panelcast.sources.store import VersionedTable
from panelcast.spec import DEFAULT_SPEC, PanelSpec

#: Whether all raw inputs of a row are there.
COMPLETE = "_complete"


def recorded_rows(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """What features need of a panel, one row per id, written once for all who read it."""
    complete = all_present(spec.feature_columns(panel.columns)).alias(COMPLETE)
    return stored(distinct_ids(panel.select(*[c for c in spec.reserved if c in panel.columns], complete), spec), "recorded-rows")


def _on_keys(df: DataFrame, keys_df: DataFrame, keys, how: str) -> DataFrame:
    k = keys_df.select(*[F.col(c).alias(f"_k_{c}") for c in keys])
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k[f"_k_{c}"]) for c in keys])
    return df.join(k, cond, how)


class IncrementalFeatures:
    def __init__(self, root: str, spec: PanelSpec = DEFAULT_SPEC):
        self.spec = spec
        self.rows = VersionedTable(f"{root}/rows")
        # One table for each key: a short one, such as that of a few categories, joins without an exchange.
        self.means = {by: VersionedTable(f"{root}/means/{by}") for by, _ in spec.mean_keys}

    def _with_means(self, df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
        """``df`` with the means of ``lookups``; where these have no entry, a mean stays as it is."""
        out = df
        for by, name in self.spec.mean_keys:
            entries = lookups[by].select(F.col("value").alias("_v"), F.col(self.spec.time).alias("_t"), F.col("prior_mean").alias("_mean"))
            before = F.col(name) if name in df.columns else F.lit(None)
            mean = F.when(F.col("_v").isNotNull(), F.col("_mean")).otherwise(before)
            out = out.join(entries, (F.col(by) == F.col("_v")) & (F.col(self.spec.time) == F.col("_t")), "left")
            out = out.withColumn(name, mean).drop("_v", "_t", "_mean")
        return out

    def update(self, train: DataFrame, test: DataFrame, touched: DataFrame) -> None:
        """``train`` and ``test`` hold the ``recorded_rows`` of every current input row;
        ``touched`` the series keys whose rows changed since the last update."""
        spark, spec = train.sparkSession, self.spec
        stacked = stack_train_test(train, test, spec)
        # The means are written first; those that belong to the current rows have their version.
        current = self.rows.latest(spark)
        version = (current or 0) + 1
        for by, table in self.means.items():
            table.write(prior_mean_lookup(stacked.select(by, spec.time, spec.target), by, spec), version)
        means = {by: table.read(spark, version) for by, table in self.means.items()}
        # Every row of a touched series (of every series, the first time) is recomputed.
        again = stacked if current is None else _on_keys(stacked, touched, spec.keys, "left_semi")
        rows = self._with_means(add_series_features(copartition_series(again, spec), spec), means)
        if current is not None:
            moved = {by: means[by].exceptAll(table.read(spark, current)) for by, table in self.means.items()}
            others = _on_keys(self.rows.read(spark, current), touched, spec.keys, "left_anti")
            rows = rows.unionByName(self._with_means(others, moved))
        self.rows.write(rows.select(*train.columns, *spec.derived_columns(), spec.flag), version)

    def read_clean(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """Clean train rows and all test rows, with the flag."""
        rows = self.rows.read(spark, version)
        clean = F.col(COMPLETE) & all_present(rows.columns)
        return rows.where((F.col(self.spec.flag) == 1) | clean).drop(COMPLETE)

    def read_test(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The test feature table: every test row, without the flag."""
        return self.read_clean(spark, version).where(F.col(self.spec.flag) == 1).drop(self.spec.flag)
