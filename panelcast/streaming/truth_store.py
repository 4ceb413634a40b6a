"""The truth table: the current realised target and weight of every published id.

Each row also holds the sequence numbers of all messages applied to its id, so a merge is
one write of one table: a restart sees the whole merge or none of it, and a message that
comes again, alone or in a replayed batch, changes nothing. An id has a handful of
messages (a publication and its corrections), so the lists stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.truth import TRUTH_COLUMNS, latest_truth
from panelcast.sources.store import VersionedTable

TRUTH_SCHEMA = ("id string, seq bigint, ts_index bigint, y_target double, weight double, revision int, "
                "published_at timestamp, n_messages bigint, applied array<bigint>")
FEED_COLUMNS = ["seq", "id", "ts_index", "y_target", "weight", "revision", "published_at"]


class TruthStore:
    def __init__(self, root: str):
        self.truth = VersionedTable(f"{root.rstrip('/')}/truth")

    def _stored(self, spark: SparkSession) -> DataFrame:
        t = self.truth.read(spark)
        return t if t is not None else spark.createDataFrame([], TRUTH_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).select(*TRUTH_COLUMNS)

    def merge(self, messages: DataFrame) -> None:
        """Apply a batch of feed messages. The winner of an id has the highest revision,
        then the latest publication, then the highest sequence number."""
        spark = messages.sparkSession
        new = messages.select(*FEED_COLUMNS).dropDuplicates(["seq"])
        new = latest_truth(new).join(new.groupBy("id").agg(F.collect_set("seq").alias("applied")), "id")
        key = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in ("revision", "published_at", "seq")])
        both = self._stored(spark).alias("c").join(new.alias("n"), "id", "full")
        new_wins = F.col("c.seq").isNull() | (F.col("n.seq").isNotNull() & (key("n") > key("c")))
        pick = [F.when(new_wins, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in TRUTH_COLUMNS[1:-1]]
        none = F.array().cast("array<bigint>")
        applied = F.array_union(F.coalesce("c.applied", none), F.coalesce("n.applied", none))
        merged = both.select("id", *pick, applied.alias("applied")).withColumn("n_messages", F.size("applied").cast("long"))
        self.truth.write(merged, (self.truth.latest(spark) or 0) + 1)
