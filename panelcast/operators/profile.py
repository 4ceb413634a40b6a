"""Profiling: schema, sizes, missing values, distinct counts, ranges, histograms.

Every per-column statistic is computed in one aggregate over the table and turned
into one row per column afterwards, so a wide table costs one scan, not one job per
column.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType, StructField, StructType

from panelcast.operators.running import with_global_position
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN on floating columns."""
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_float(df, c) else col.isNull()


def rows_from_struct_list(row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct."""
    return row.select(F.inline(F.array(*structs)))


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Position (from 1), column name and Spark SQL type name of every column."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = StructType([StructField("position", IntegerType()), StructField("column_name", StringType()),
                         StructField("data_type", StringType())])
    return spark.createDataFrame(rows, schema)


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, name, type, plus the table's row and column count."""
    spark = df.sparkSession
    n = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_k", F.lit(1))
    cols = schema_rows(spark, df).withColumn("_k", F.lit(1))
    return (cols.join(F.broadcast(n), "_k").drop("_k")
            .select(F.lit(table_name).alias("table_name"), "position", "column_name", "data_type",
                    "n_rows", F.lit(len(df.columns)).alias("n_columns")))


def null_counts(df: DataFrame, cols=None) -> DataFrame:
    """Missing values (NULL or NaN) per column, with the row count, in column order."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    return rows_from_struct_list(row, [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"_m{i}").alias("n_missing"), F.col("_n").alias("n_rows"))
        for i, c in enumerate(cols)])


def top_null_columns(df: DataFrame, k: int = 10) -> DataFrame:
    """The k columns with the most missing values; ties by name."""
    counts = null_counts(df).select("column_name", F.col("n_missing").alias("n_null"))
    top = counts.orderBy(F.desc("n_null"), F.asc("column_name")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n_null"), F.asc("column_name"))).alias("rank"),
                      "column_name", "n_null")


def key_cardinality(df: DataFrame, cols) -> DataFrame:
    """Exact number of distinct non-null values per column."""
    row = df.agg(*[F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(cols)])
    return rows_from_struct_list(row, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("n_distinct")) for i, c in enumerate(cols)])


def approx_key_cardinality(df: DataFrame, cols, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column."""
    row = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(cols)])
    return rows_from_struct_list(row, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("double").alias("approx_distinct"))
        for i, c in enumerate(cols)])


def value_range(df: DataFrame, cols) -> DataFrame:
    """Smallest and largest non-null, non-NaN value per column, as double."""
    def clean(c):
        v = F.col(c).cast("double")
        return F.nanvl(v, F.lit(None).cast("double"))
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(clean(c)).alias(f"_lo{i}"), F.max(clean(c)).alias(f"_hi{i}")]
    row = df.agg(*aggs)
    return rows_from_struct_list(row, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
        for i, c in enumerate(cols)])


def series_count(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct key tuples with no null member."""
    return df.agg(F.count_distinct(*spec.keys).alias("n_series"))


def approx_series_count(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, rsd: float = 0.01) -> DataFrame:
    complete = df.where(F.lit(True) if not spec.keys else
                        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in spec.keys)))
    return complete.agg(F.approx_count_distinct(F.xxhash64(*spec.keys), rsd).cast("double").alias("approx_series"))


def histogram(df: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max] of the non-null values.

    The last bin is closed; a constant column is widened by 0.5 on each side; empty
    bins are kept. No rows when there is no value.
    """
    spark = df.sparkSession
    v = F.col(col)
    vals = df.where(v.isNotNull()).select(v.cast("double").alias("v"))
    stats = vals.agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"), F.count(F.lit(1)).alias("_n"))
    stats = stats.where("_n > 0").select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_k", F.lit(1))
    st = F.broadcast(stats)
    width = F.col("_hi") - F.col("_lo")
    counted = (vals.withColumn("_k", F.lit(1)).join(st, "_k")
               .select(F.least(F.floor((F.col("v") - F.col("_lo")) * bins / width), F.lit(bins - 1)).cast("int").alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("n_values")))
    frame = (spark.range(bins).select(F.col("id").cast("int").alias("bin")).withColumn("_k", F.lit(1))
             .join(st, "_k"))
    return (frame.join(counted, "bin", "left")
            .select("bin",
                    (F.col("_lo") + F.col("bin") * width / bins).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * width / bins).alias("upper"),
                    F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values")))


def first_row_slice(df: DataFrame, order: list[Column], on: list[str], cols: list[str]) -> DataFrame:
    """All rows sharing ``on`` with the first row in ``order``."""
    first = df.orderBy(*order).limit(1).select(*on)
    return df.join(F.broadcast(first), on=on, how="left_semi").select(*cols)


def first_n_labels(df: DataFrame, label: str, n: int, cols: list[str]) -> DataFrame:
    """All rows whose label is among the n smallest distinct labels."""
    labels = df.select(label).distinct().orderBy(label).limit(n)
    return df.join(F.broadcast(labels), on=[label], how="left_semi").select(*cols)


def rows_with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    return with_global_position(df, order, name)


def first_rows(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first n rows in ``order`` with their 1-based position."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def row_share(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, share of all rows, and rank by count (ties by key)."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    whole = Window.partitionBy()
    return per.select(key, "n_rows",
                      (F.col("n_rows") / F.sum("n_rows").over(whole)).alias("share"),
                      F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc(key))).cast("long").alias("rank"))


def weight_summary(df: DataFrame, col: str, top_share: float = 0.01) -> DataFrame:
    """Count, zeros, total, extremes, exact median and the share of the total held by
    the ceil(n x top_share) largest values. NaN counts as missing and is skipped.

    The median and the top share both come from one distributed sort on the value.
    """
    w = F.nanvl(F.col(col), F.lit(None).cast("double"))
    vals = df.select(w.alias("w")).where("w IS NOT NULL")
    stats = vals.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("w") == 0).alias("n_zero"),
                     F.sum("w").alias("weight_sum"), F.min("w").alias("min_weight"), F.max("w").alias("max_weight"))
    ranked = with_global_position(vals, [F.col("w").desc()], "_pos")
    st = F.broadcast(stats.withColumn("_k", F.lit(1)))
    j = ranked.withColumn("_k", F.lit(1)).join(st, "_k")
    n = F.col("n_rows")
    asc_pos = n + 1 - F.col("_pos")
    mid_lo, mid_hi = F.floor((n + 1) / 2), F.ceil((n + 1) / 2)
    top_k = F.ceil(n * F.lit(top_share))
    parts = j.agg(
        F.avg(F.when((asc_pos == mid_lo) | (asc_pos == mid_hi), F.col("w"))).alias("median_weight"),
        F.sum(F.when(F.col("_pos") <= top_k, F.col("w"))).alias("_top"))
    return (stats.withColumn("_k", F.lit(1)).join(parts.withColumn("_k", F.lit(1)), "_k", "left")
            .select("n_rows", "n_zero", "weight_sum", "min_weight", "max_weight", "median_weight",
                    F.when(F.col("weight_sum") != 0, F.col("_top") / F.col("weight_sum")).alias("share_top1pct")))


def approx_quartiles(df: DataFrame, cols, accuracy: int = 10_000) -> DataFrame:
    """Non-null count and approximate quartiles of each column (rank error <= n / accuracy)."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        aggs += [F.count(v).alias(f"_n{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}")]
    row = df.agg(*aggs)
    return rows_from_struct_list(row, [
        F.struct(F.lit(c).alias("feature"), F.col(f"_n{i}").alias("n_values"),
                 F.col(f"_q{i}")[0].alias("q25"), F.col(f"_q{i}")[1].alias("q50"), F.col(f"_q{i}")[2].alias("q75"))
        for i, c in enumerate(cols)])
