"""Streams over tables stored as folders of part files, resumed, and constant columns."""

from pyspark.sql import functions as F

from panelcast.operators.stats import feature_correlation_matrix, weighted_feature_target_corr
from panelcast.plans.feed_jobs import truth_table_upsert
from panelcast.streaming.feed_stream import truth_stream_upsert


def test_truth_stream_reads_part_files_and_resumes(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/target_feed.parquet")
    table, root = f"{tmp_path}/target_feed.parquet", f"{tmp_path}/state"
    half = feed.stat.approxQuantile("seq", [0.5], 0.01)[0]
    feed.where(F.col("seq") <= half).repartition(2).write.parquet(table)
    first = truth_stream_upsert(spark, str(tmp_path), root).count()
    feed.where(F.col("seq") > half).repartition(2).write.mode("append").parquet(table)
    streamed = truth_stream_upsert(spark, str(tmp_path), root)
    batch = truth_table_upsert(spark, sf001).select(*streamed.columns)
    assert 0 < first < streamed.count()
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))


def test_constant_columns_have_no_correlation(spark):
    rows = [(0.1 * 3, float(i), float(i % 7), 0.3 + i * 0.1) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "a double, b double, y_target double, weight double")
    assert feature_correlation_matrix(df, ["a", "b"]).first()["corr"] is None
    found = {r["feature"]: r["corr"] for r in weighted_feature_target_corr(df, ["a", "b"]).collect()}
    assert found["a"] is None and found["b"] is not None
