"""Randomly shuffled shards of a corpus, by a two-pass external shuffle.

The first pass scatters the records over buckets by a seeded hash of their contents; the
number of buckets follows the size of the data, so that one bucket always fits into
the memory of a task. The second pass puts each bucket into random order with a
Fisher-Yates shuffle. Read one after the other, the buckets are a random permutation
of the whole corpus, which is then cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table, stored

#: Record bytes that one bucket holds on average.
BUCKET_BYTES = 16 << 20
#: Buckets that one task shuffles, once there are more buckets than tasks run by default.
TASK_BUCKETS = 16
_BUCKET, _MIX, _RECORD, _RECORDS, _PLACE, _BEFORE = "__bucket", "__mix", "__record", "__records", "__place", "__before"


def record_bytes(text: Column) -> Column:
    """Size of a record in a shard file: its UTF-8 text and an eight-byte length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shuffled_shards(df: DataFrame, id_col: str, size: Column, shards: int, seed: int = 7,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``df`` with its ``shard`` and its ``slot`` in that shard.

    Shards are numbered from 0 and their row counts differ by at most one; slots run
    from 0 without gaps. ``size`` gives the bytes of a record and only sets the number
    of buckets. Rows that share an id or have none are scattered like any others; only
    rows that agree in every column share a bucket. An empty table gives an empty result. ``df`` may
    have columns called ``shard`` or ``slot``: they are replaced.
    """
    df = df.drop("shard", "slot")
    total = df.agg(F.sum(size).alias("b"), F.count(F.lit(1)).alias("n")).first()
    n_rows, buckets = total["n"], 1 + (total["b"] or 0) // bucket_bytes
    hashed = [c for c, t in df.dtypes if "map<" not in t and "variant" not in t]  # the others have no hash
    mix = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in hashed])
    bucket = F.pmod(mix, F.lit(buckets))
    tasks = min(buckets, max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), buckets // TASK_BUCKETS))
    counts = df.groupBy(bucket.alias(_BUCKET)).count()
    # A written table has a known size: Spark broadcasts it if it is small and merges it otherwise.
    before = stored(counts.select(_BUCKET, (F.sum("count").over(Window.orderBy(_BUCKET)) - F.col("count")).alias(_BEFORE)), "bucket-starts")
    # Sorted input makes the shuffled order the same in every run and after a lost task.
    scattered = (df.select(bucket.alias(_BUCKET), mix.alias(_MIX),
                           F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(_RECORD))
                 .repartition(tasks, _BUCKET).sortWithinPartitions(_BUCKET, _MIX))
    ordered = (scattered.groupBy(_BUCKET).agg(F.collect_list(_RECORD).alias(_RECORDS))
               .select(_BUCKET, F.posexplode(F.shuffle(_RECORDS, seed)).alias(_PLACE, _RECORD)))
    place = F.col(_BEFORE) + F.col(_PLACE)
    # Shard s holds the places from ceil(s * n / shards) on.
    shard = F.expr(f"({_BEFORE} + {_PLACE}) * {shards} div {max(n_rows, 1)}")
    return (ordered.join(before, _BUCKET)
            .select(f"{_RECORD}.*", shard.cast("int").alias("shard"), place.alias(_PLACE))
            .withColumn("slot", F.col(_PLACE) - F.expr(f"(shard * {max(n_rows, 1)}L + {shards - 1}) div {shards}"))
            .drop(_PLACE))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard. A bucket lies in one shard or in neighbours, so
    the rows are written where they are, in shuffled order, without another exchange."""
    sharded.write.partitionBy("shard").parquet(path)


def shuffled_document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Where each document lands in a shuffled training set of 24 shards, with the size
    and the CRC-32 of the text that arrived there."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffled_shards(docs, "doc_id", record_bytes(F.col("text")), shards).select(
        "doc_id", record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
