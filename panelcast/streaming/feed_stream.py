"""The target feed read as a stream.

Progress lives in the stream checkpoint. Messages are logged by Spark's own Parquet sink,
which commits each micro-batch once; redelivered ones are dropped on reading. State kept with
``foreachBatch`` is idempotent on the message sequence number, so a batch replayed after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import safe_div, utc_day
from panelcast.operators.panel import distinct_ids
from panelcast.plans.feature_job import TEST_TABLE
from panelcast.plans.forecast_job import run_forecast
from panelcast.session import fresh_dir
from panelcast.sources.panel_io import read_panel
from panelcast.sources.store import exists
from panelcast.streaming.truth_store import TruthStore

FEED_SCHEMA = ("seq bigint, id string, ts_index bigint, y_target double, weight double, revision int, "
               "published_at timestamp")
#: Files that a micro-batch takes at most.
FILES_PER_BATCH = 100


def table_stream(spark: SparkSession, folder: str, schema, pattern: str) -> DataFrame:
    """Tables of ``folder`` whose names match ``pattern``, each a Parquet file or a folder
    of part files, read as a stream."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(f"{folder.rstrip('/')}/{pattern}"))


def feed_stream(spark: SparkSession, data_dir: str, pattern: str = "target_feed*.parquet") -> DataFrame:
    return table_stream(spark, data_dir, FEED_SCHEMA, pattern)


def start_stream(stream: DataFrame, handler, checkpoint: str, processing_time: str | None = None):
    """Start a ``foreachBatch`` query: continuous with ``processing_time`` (e.g. '1 minute'),
    otherwise over what is available now."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available, batch by batch, then stop."""
    start_stream(stream, handler, checkpoint).awaitTermination()


def stream_truth(spark: SparkSession, stream: DataFrame, root: str) -> TruthStore:
    store = TruthStore(f"{root}/store")
    run_to_end(stream, lambda batch, _id: store.merge(batch), f"{root}/checkpoint")
    return store


def truth_stream_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the truth table current from the feed read as a stream."""
    root = root or fresh_dir(spark, "truth-stream")
    return stream_truth(spark, feed_stream(spark, data_dir), root).read(spark)


def logged_messages(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Append what the stream has to a log under ``root``; all logged messages, each once."""
    log = f"{root}/messages"
    (stream.writeStream.format("parquet").option("path", log).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    if not exists(spark, log):
        return spark.createDataFrame([], FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).parquet(log).dropDuplicates(["seq"])


def daily_counts(messages: DataFrame) -> DataFrame:
    """Per UTC publication day: distinct messages, ids, corrections and weight."""
    m = messages.dropDuplicates(["seq"]).withColumn("day", utc_day("published_at"))
    return m.groupBy("day").agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("id").alias("n_ids"),
                                F.count_if(F.col("revision") > 1).alias("n_corrections"),
                                F.sum("weight").alias("weight_sum"))


def feed_daily_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "feed-daily")
    return daily_counts(logged_messages(spark, feed_stream(spark, data_dir), root))


def truth_spans(messages: DataFrame) -> DataFrame:
    """``id, y_target, weight, start, end``: each truth of an id and the days, counted from
    1970, on which it was the one to go by: from ``start`` to the day before ``end``, or null
    if nothing replaced it."""
    key = F.struct("revision", "published_at", "seq", "y_target", "weight")
    best = messages.groupBy("id", F.unix_date(utc_day("published_at")).alias("start")).agg(F.max(key).alias("best"))
    by_day = Window.partitionBy("id").orderBy("start")
    so_far = best.withColumn("best", F.max("best").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return so_far.select("id", "best.y_target", "best.weight", "start", F.lead("start").over(by_day).alias("end"))


#: Sizes of the blocks of days; together they cover 179 years.
_SIZES = [1 << k for k in range(17)]


def daily_scores(messages: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per UTC day with any publication: the weighted RMSE of ``predictions`` over the
    ids whose truth is known by the end of that day, each with its truth as of then.

    Days are cut into blocks of 1, 2, 4, 8 … days. A truth counts in the few largest blocks
    that make up its days, and a day adds up the blocks that hold it. Nothing is ever taken
    away again, so a truth that was corrected leaves no rounding error behind.
    """
    days = messages.select(F.unix_date(utc_day("published_at")).alias("d")).distinct()
    last = days.agg((F.max("d") + 1).alias("last"))
    error = F.col("y_target") - F.col("prediction")
    spans = truth_spans(messages).join(predictions, "id").crossJoin(F.broadcast(last)).withColumn("end", F.coalesce("end", "last"))
    # Blocks of a size are numbered; those of a span that no larger block of it covers lie at its ends.
    sized, size = F.explode(F.lit(_SIZES)), F.col("size")
    ends = spans.withColumn("size", sized).withColumns({"a": F.ceil(F.col("start") / size), "b": F.floor(F.col("end") / size)})
    at_ends = F.array(F.when(F.col("a") % 2 != 0, F.col("a")), F.when(F.col("b") % 2 != 0, F.col("b") - 1))
    blocks = (ends.where("a < b").withColumn("block", F.explode(at_ends)).where("block IS NOT NULL").groupBy("size", "block")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"), F.sum(F.col("weight") * error * error).alias("se")))
    held = days.withColumn("size", sized).withColumn("block", F.floor(F.col("d") / size))
    sums = held.join(blocks, ["size", "block"], "left").groupBy("d").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_ids"), F.sum("w").alias("weight_sum"), F.sum("se").alias("se"))
    return sums.select(F.date_from_unix_date("d").alias("day"), "n_ids", "weight_sum", F.sqrt(safe_div(F.col("se"), F.col("weight_sum"))).alias("wrmse"))


def live_score_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The submission's daily weighted error as realised targets stream in. A late correction
    moves the days from its publication on. A later run with the same ``root`` goes on with its
    predictions and reads new messages only."""
    root = root or fresh_dir(spark, "live-score")
    predictions = f"{root}/predictions"
    if not exists(spark, f"{predictions}/_SUCCESS"):
        test_ids = distinct_ids(read_panel(spark, data_dir, TEST_TABLE)).select("id")
        run_forecast(spark, data_dir).predictions().join(test_ids, "id", "left_semi").write.mode("overwrite").parquet(predictions)
    messages = logged_messages(spark, feed_stream(spark, data_dir), root)
    return daily_scores(messages, spark.read.parquet(predictions))
