"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be taken equally often: the source's target
divided by its size. Laid end to end, these expected copies form a line; a comb of
integer marks with one random offset for each source is put on it, and a document is
taken once for each mark in its own stretch. Documents lie on the line in order of
size, so the words taken differ from the target by little more than the longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import document_key, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one stretch of the ordered line holds on average.
STRETCH_ROWS = 2_000_000
#: Rates are multiples of 2**-20 and offsets of 2**-10, so their sums are exact.
_RATE_STEPS, _OFFSET_STEPS = 1 << 20, 1 << 10


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Add ``target`` to ``source, source_size``, one row for each source.

    Sources in code-point order, null last, take the weights in turn. Together they aim
    at ``share`` times all sizes; no target exceeds ``most`` times its source's size and
    what is cut off goes to the others by weight. That is a level L with
    target = min(most * size, weight * L), found by filling the sources that are full
    first, in order of most * size / weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    s = sizes.withColumn("w", weight).withColumn("cap", (F.col("source_size") * most).cast("double"))
    by_fill = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    full = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    # The level if exactly the sources before this one are full.
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(full), F.lit(0.0))) / F.sum("w").over(rest)
    s = s.withColumn("level", level).withColumn("nth", F.row_number().over(by_fill))
    # The first source in this order that stays below its cap settles the level.
    settles = F.when(F.col("level") <= F.col("cap") / F.col("w"), F.struct("nth", "level"))
    s = s.withColumn("level", F.min(settles).over(everything)["level"])
    return s.select("source", "source_size", F.coalesce(F.least("cap", F.col("w") * F.col("level")), "cap").alias("target"))


def sampled_copies(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[int] = (5, 2, 1),
                   share: float = 1.5, most: int = 2, seed: int = 11) -> DataFrame:
    """``id, size, source, source_size, target, copies`` for every row of ``docs``.

    ``size`` counts words (0 for a null text). ``copies`` is how often the mix takes the
    document: never more than ``most``, possibly 0. Rows of a null source form a source.
    Repeated rows are sampled like others. Runs over the same rows agree.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               F.xxhash64(F.lit(seed), F.col(id_col)).alias("mix")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(totals.drop("rows"), weights, share, most)
    # Range partitions cut the line into stretches; `place` numbers the rows of a stretch.
    order = ["source", "size", "mix", "id"]
    stretches = max(1, sized.count() // STRETCH_ROWS + 1)
    line = stored(sized.repartitionByRange(stretches, *order).sortWithinPartitions(*order)
                  .withColumn("stretch", F.spark_partition_id())
                  .withColumn("place", F.monotonically_increasing_id()), "source-lines")
    # A source's rows lie together, so its rows before a stretch are those of its earlier stretches.
    parts = line.groupBy("source", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("start"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * _RATE_STEPS) / _RATE_STEPS).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(_OFFSET_STEPS)) / F.lit(float(_OFFSET_STEPS))
    rates = targets.select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"), offset.alias("offset"))
    parts = (parts.join(rates, F.col("source").eqNullSafe(F.col("of")))
             .select(F.col("source").alias("of"), F.col("stretch").alias("at"), "start", "before", "source_size", "target", "rate", "offset"))
    place = F.col("before") + F.col("place") - F.col("start")
    marks = lambda n: F.floor(F.col("offset") + F.col("rate") * n)
    return (line.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
            .select("id", "size", "source", "source_size", "target", (marks(place + 1) - marks(place)).alias("copies")))


def mixed_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str, **mix) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken. Rows that share
    an id are each taken as often as one of them (the one taken most) is. Rows with a null
    id are known by their texts."""
    keyed = docs.withColumn("__key", document_key(docs, id_col, text_col))
    copies = sampled_copies(keyed, "__key", text_col, source_col, **mix).where("copies > 0")
    copies = copies.groupBy(F.col("id").alias("__id")).agg(F.max("copies").alias("__copies"))
    return (keyed.join(copies.hint("merge"), F.col("__key") == F.col("__id"))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*docs.columns))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes at weights 5, 2, 1 in
    turn and 150 % of the corpus size."""
    copies = sampled_copies(read_table(spark, data_dir, "documents"), "doc_id", "text", "source")
    return copies.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
