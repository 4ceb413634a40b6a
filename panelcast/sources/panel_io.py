"""Parquet and CSV sources and sinks.

Panels are read with NaN turned into NULL on every floating column, right at the
scan, so that every later aggregate skips missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table exactly as it is, repeats and NaN included."""
    return spark.read.parquet(table_path(data_dir, name))


def nan_as_null(df: DataFrame) -> DataFrame:
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    if not floats:
        return df
    # One SQL projection: a panel is wide, and column functions take a millisecond each to build.
    return df.selectExpr(*[f"nanvl(`{c}`, CAST(NULL AS DOUBLE)) AS `{c}`" if c in floats else f"`{c}`" for c in df.columns])


def read_panel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw panel with NaN as NULL. Repeated ids are left for the caller to resolve."""
    return nan_as_null(read_raw(spark, data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str = "target_feed") -> DataFrame:
    return read_raw(spark, data_dir, name)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Write a table, replacing any earlier output at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_submission_csv(df: DataFrame, path: str, id_col: str = "id", value_col: str = "prediction",
                         single_file: bool = False) -> None:
    """Write ``id,prediction`` as CSV with a header, one row per input row.

    Executors write in parallel; ``single_file`` funnels the output through one task
    and is meant only for small submissions.
    """
    out = df.select(id_col, value_col)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
