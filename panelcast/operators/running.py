"""Order-dependent computations over a whole table, without a single-task window.

Spark has no distributed running sum. These helpers range-partition the rows on the
order, sort inside each partition, number the rows there, and then add the totals of
all earlier partitions, which form a table of one row per partition. The ranged,
numbered rows are checkpointed into the shared folder so that every later use sees
the same partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.spec import DEFAULT_SPEC, PanelSpec

PID = "_pid"
LOCAL = "_local"
TIE = "_tie"
# monotonically_increasing_id() puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def ranged(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, with their partition index and
    0-based place inside the partition, materialised in the shared folder."""
    spark = df.sparkSession
    from panelcast.session import shared_dir
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A unique tie-breaker lets the range partitioner split runs of equal keys, so a
    # value shared by a third of the rows still spreads over many partitions.
    order = [*order, F.col(TIE)]
    out = (df.withColumn(TIE, F.monotonically_increasing_id())
           .repartitionByRange(n, *order).sortWithinPartitions(*order)
           .drop(TIE)
           .withColumn(PID, F.spark_partition_id())
           .withColumn(LOCAL, F.monotonically_increasing_id()))
    out = out.withColumn(LOCAL, F.col(LOCAL) - F.shiftleft(F.col(PID).cast("long"), _PARTITION_SHIFT))
    return out.checkpoint(eager=True)


def partition_offsets(r: DataFrame, sums: dict[str, Column] | None = None) -> DataFrame:
    """Per partition: rows (and ``sums``) in all earlier partitions. One row per partition."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [e.alias(k) for k, e in (sums or {}).items()]
    per = r.groupBy(PID).agg(*aggs)
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before")]
    cols += [F.sum(k).over(before).alias(f"{k}_before") for k in (sums or {})]
    return per.select(PID, *cols)


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add the 1-based place of each row in ``order`` over the whole table."""
    r = ranged(df, order, partitions)
    offs = F.broadcast(partition_offsets(r))
    return (r.join(offs, PID)
            .withColumn(name, F.col("_rows_before") + F.col(LOCAL) + 1)
            .drop(PID, LOCAL, "_rows_before"))


def add_global_running_means(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The running target mean taken down the whole label-sorted table.

    Order: label, time, train before test, id. For each (key, name) in
    ``spec.mean_keys`` a row's shifted value is the target of the nearest earlier row
    with the same non-null key; the feature is the mean of all non-null shifted values
    at or before the row in the order, whatever their key.
    """
    order = [F.col(spec.label), F.col(spec.time), F.col(spec.flag), F.col(spec.id)]
    r = ranged(df, order)
    y = F.col(spec.target)
    in_part = Window.partitionBy(PID).orderBy(LOCAL)
    upto = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for by, name in spec.mean_keys:
        # Nearest earlier row with the same key inside the partition ...
        w_key = Window.partitionBy(by, PID).orderBy(LOCAL)
        r = r.withColumn("_prev", F.lag(y, 1).over(w_key)).withColumn("_first", F.row_number().over(w_key) == 1)
        # ... and, for a partition's first row of a key, the last such row of earlier partitions.
        last = (r.where(F.col(by).isNotNull()).groupBy(by, PID)
                .agg(F.max_by(y, F.col(LOCAL)).alias("_last_y")))
        carry = last.select(by, PID, F.lag("_last_y", 1).over(Window.partitionBy(by).orderBy(PID)).alias("_carry"))
        r = (r.join(carry, [by, PID], "left")
             .withColumn("_shift", F.when(F.col(by).isNotNull(),
                                          F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))))
             .drop("_prev", "_first", "_carry"))
        offs = partition_offsets(r, {"_s": F.sum("_shift"), "_n": F.count("_shift")})
        r = r.join(F.broadcast(offs.select(PID, "_s_before", "_n_before")), PID)
        total = F.coalesce(F.col("_s_before"), F.lit(0.0)) + F.coalesce(F.sum("_shift").over(upto), F.lit(0.0))
        count = F.coalesce(F.col("_n_before"), F.lit(0)) + F.count("_shift").over(upto)
        r = (r.withColumn(name, F.when(count > 0, total / count))
             .drop("_shift", "_s_before", "_n_before"))
    return r.drop(PID, LOCAL)
