"""Realised targets from the target feed, and forecast scoring against them.

A feed message wins over another of the same id when its revision is higher, then
its publication later, then its sequence number higher. Exact redeliveries share a
sequence number and count once. Picking the winner is a max over a struct, which
Spark aggregates partially on every partition before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import safe_div

TRUTH_COLUMNS = ["id", "seq", "ts_index", "y_target", "weight", "revision", "published_at", "n_messages"]


def latest_truth(feed: DataFrame) -> DataFrame:
    """One row per id: its winning message and the number of distinct messages."""
    msg = F.struct(F.col("revision"), F.col("published_at"), F.col("seq"), F.col("ts_index"),
                   F.col("y_target"), F.col("weight"))
    g = feed.groupBy("id").agg(F.max(msg).alias("_m"), F.count_distinct("seq").alias("n_messages"))
    return g.select("id", "_m.seq", "_m.ts_index", "_m.y_target", "_m.weight", "_m.revision", "_m.published_at",
                    "n_messages")


def first_message(feed: DataFrame) -> DataFrame:
    """One row per id: its first message (lowest revision, earliest, lowest seq)."""
    msg = F.struct(F.col("revision"), F.col("published_at"), F.col("seq"), F.col("ts_index"), F.col("y_target"))
    g = feed.groupBy("id").agg(F.min(msg).alias("_m"))
    return g.select("id", "_m.seq", "_m.ts_index", "_m.y_target", "_m.revision", "_m.published_at")


def wrmse(err: Column, w: Column) -> list[Column]:
    """Aggregates n_rows, weight_sum and weighted RMSE of ``err``."""
    return [F.count(F.lit(1)).alias("n_rows"), F.sum(w).alias("weight_sum"),
            F.sqrt(safe_div(F.sum(w * err * err), F.sum(w))).alias("wrmse")]


def scored_rows(test_ids: DataFrame, truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Test rows with a truth and a prediction: the test columns plus truth target and
    weight and the prediction."""
    t = truth.select("id", F.col("y_target").alias("_y"), F.col("weight").alias("_w"))
    return (test_ids.join(t, "id").join(predictions, "id")
            .select(*test_ids.columns, F.col("_y").alias("y_target"), F.col("_w").alias("weight"), "prediction"))


def score_overall_and_by(scored: DataFrame, by: str) -> DataFrame:
    err = F.col("y_target") - F.col("prediction")
    w = F.col("weight")
    allrow = scored.agg(*wrmse(err, w)).select(F.lit("all").alias("scope"), F.lit(None).cast(scored.schema[by].dataType).alias(by),
                                               "n_rows", "weight_sum", "wrmse")
    per = scored.groupBy(by).agg(*wrmse(err, w)).select(F.lit(by).alias("scope"), by, "n_rows", "weight_sum", "wrmse")
    return allrow.unionByName(per)


def _overtaken(keys: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        # Visit messages in publication order; a Fenwick tree over step ranks counts
        # the earlier publications of later steps in O(n log n).
        pdf = pdf.sort_values(["_pub", "ts_index", "id"], kind="mergesort").reset_index(drop=True)
        steps = np.sort(pdf["ts_index"].unique())
        rank = np.searchsorted(steps, pdf["ts_index"].to_numpy()) + 1
        m = len(steps)
        tree = np.zeros(m + 1, dtype=np.int64)
        pubs = pdf["_pub"].to_numpy()
        counts = np.zeros(len(pdf), dtype=np.int64)
        seen = 0
        i = 0
        n = len(pdf)
        while i < n:
            j = i
            while j < n and pubs[j] == pubs[i]:
                j += 1
            for t in range(i, j):          # only strictly earlier publications count
                r, le = rank[t], 0
                while r > 0:
                    le += tree[r]
                    r -= r & -r
                counts[t] = seen - le
            for t in range(i, j):
                r = rank[t]
                while r <= m:
                    tree[r] += 1
                    r += r & -r
            seen += j - i
            i = j
        pdf["overtaken_by"] = counts
        return pdf[pdf["overtaken_by"] > 0][["id", "overtaken_by"]]
    return run


def late_first_publications(first_pubs: DataFrame, series_keys: list[str]) -> DataFrame:
    """First publications overtaken by an earlier publication of a later step of the
    same series: how many such steps and the delay since the earliest of them.

    The earliest publication of any later step is a window minimum over the series
    ordered by step (a range frame, so equal steps do not count). The number of such
    overtaking steps is a dominance count, done per series with a Fenwick tree in
    ``applyInPandas``; a series holds at most one row per published step.
    """
    later = Window.partitionBy(*series_keys).orderBy(F.col("ts_index").desc()).rangeBetween(
        Window.unboundedPreceding, -1)
    marked = first_pubs.withColumn("_first", F.min("published_at").over(later))
    late = marked.where(F.col("_first") < F.col("published_at"))
    counts = (first_pubs.select(*series_keys, "id", "ts_index", F.unix_micros("published_at").alias("_pub"))
              .groupBy(*series_keys).applyInPandas(_overtaken(series_keys), "id string, overtaken_by long"))
    return (late.join(counts, "id")
            .select("id", "ts_index", "published_at", "overtaken_by",
                    F.floor((F.unix_micros("published_at") - F.unix_micros("_first")) / F.lit(1_000_000))
                    .cast("long").alias("delay_seconds")))
