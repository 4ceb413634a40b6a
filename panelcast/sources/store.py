"""Versioned Parquet tables in a shared folder.

Each write goes to a new numbered version folder; a version counts once Spark has
committed it (its ``_SUCCESS`` marker exists), so a job that dies mid-write leaves the
previous version current. Folders are listed through the Hadoop FileSystem API so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of a table's files, in the order of their paths."""
    fs, p = _fs(spark, path)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        f = found.next()
        if not f.getPath().getName().startswith(("_", ".")):
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(files)


class VersionedTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def versions(self, spark: SparkSession) -> list[int]:
        out = []
        for name in list_children(spark, self.root):
            if name.startswith("v=") and exists(spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, spark: SparkSession) -> int | None:
        v = self.versions(spark)
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        v = self.latest(spark) if version is None else version
        return None if v is None else spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))


class BatchLog:
    """The rows of a stream, one folder per micro-batch. A batch that comes again after a
    failure replaces its own folder. Repeated rows stay, for the reader to drop."""

    def __init__(self, root: str, schema):
        self.root, self.schema = root.rstrip("/"), schema

    def append(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        if not list_children(spark, self.root):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/batch=*")
