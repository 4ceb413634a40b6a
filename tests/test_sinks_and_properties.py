"""Sinks round-trip; series features do not depend on row order or partitioning."""

import math
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators.features import add_expanding_means, add_series_features
from panelcast.sources.panel_io import write_submission_csv, write_table
from panelcast.spec import PanelSpec

SPEC = PanelSpec(lags=(1, 2), windows=(2, 3))


def test_parquet_and_csv_sinks_round_trip(spark):
    df = spark.createDataFrame([("a", 0.1), ("b", 1e-300), ("c", -123456.789012345), ("d", None)],
                               "id string, prediction double")
    out = tempfile.mkdtemp(prefix="sink-")
    write_table(df, f"{out}/t")
    write_table(df, f"{out}/t")            # replacing earlier output
    assert sorted(spark.read.parquet(f"{out}/t").collect()) == sorted(df.collect())
    write_submission_csv(df, f"{out}/csv")
    back = spark.read.schema("id string, prediction double").option("header", True).csv(f"{out}/csv")
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


rows = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(1, 12),
                          st.one_of(st.none(), st.integers(-5, 5).map(float))), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(1, 5))
def test_features_ignore_row_order_and_partitioning(spark, data, parts):
    # Small generated panels: one key with a null value, repeated steps, missing targets.
    recs = [(f"r{i}", k, t, y) for i, (k, t, y) in enumerate(data)]
    df = spark.createDataFrame(recs, "id string, sub_category string, ts_index long, y_target double").select(
        "id", F.lit("C").alias("code"), F.col("sub_category").alias("sub_code"), "sub_category",
        F.lit(1).cast("long").alias("horizon"), "ts_index", "y_target", F.lit(0).alias("is_test"))

    def feats(frame):
        out = add_expanding_means(add_series_features(frame, SPEC), SPEC)
        cols = ["id", "lag_1", "lag_2", "rolling_mean_2", "rolling_std_3", "category_mean", "code_mean"]
        return {r["id"]: tuple(r[c] for c in cols[1:]) for r in out.select(*cols).collect()}

    a = feats(df)
    b = feats(df.orderBy(F.rand(7)).repartition(parts))
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)
