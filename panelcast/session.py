"""Where jobs put the tables they materialise.

Jobs cut long lineages by writing tables into the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is required on every master: it must name a
folder the driver and all executors can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    path = spark.conf.get(_CONF, None)
    if not path:
        raise RuntimeError(f"set {_CONF} to a folder that the driver and every executor can reach")
    path = path.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{path}/rdd")
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back: later steps start
    from the written rows, and Spark knows their size when it plans a join."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
