"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import fresh_dir


#: Bytes of rows that go to a Python worker at once.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Bound what a Python worker receives at once by bytes, as Spark's usual count of rows
    can be gigabytes of text. A limit that the session has already stays."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def lacks_ids(docs: DataFrame, id_col: str) -> bool:
    return not docs.where(F.col(id_col).isNull()).isEmpty()


def document_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """What tells documents apart: their ids. If some are null it is a struct with the field
    ``id``, in the order of the ids with null last, where a document without an id is known
    by its text."""
    if not lacks_ids(docs, id_col):
        return F.col(id_col)
    missing, text = F.col(id_col).isNull(), F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return F.struct(missing.alias("missing"), F.col(id_col).alias("id"), F.when(missing, F.sha2(text, 256)).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    Later steps start from the written rows, so a lost executor never repeats the work
    before them and every reader sees the same rows.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
