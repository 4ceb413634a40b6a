"""Exact, linearly interpolated quantiles at any size.

A sketch tells between which two values a sought rank lies, give or take a few thousandths of
the rows. One more pass counts the distinct values between the two, and all smaller ones as
one; their running sum finds the value at the rank. No task holds a column or a group, and
repeated values cost one row. If a sketch was off, the rank is sought among all values.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A sketch of this accuracy is off by one in so many rows at most.
ACCURACY = 10_000
#: Distances from a sought quantile at which a search may start, as shares of the rows. The
#: first one counts that is at least two rows wide.
MARGINS = (5e-4, 5e-3, 5e-2)

#: A column's number and the two values between which a rank is sought.
Range = tuple[int, float, float]


def _present(value: str) -> str:
    return f"nanvl(CAST(`{value}` AS DOUBLE), CAST(NULL AS DOUBLE))"


def _starts(probs: list[float]) -> list[float]:
    """For each quantile the ends of its possible ranges, narrow ones first."""
    return [min(max(p + d, 0.0), 1.0) for p in probs for m in MARGINS for d in (-m, m)]


def _counted(df: DataFrame, cols: list[str], ranges: list[Range]) -> DataFrame:
    """``at, v, n``: how often each value of a range occurs; ``v`` is null for all below it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for at, (k, low, high) in enumerate(ranges):
                values = b.column(k).drop_null().to_numpy()
                found, n = np.unique(values[(values >= low) & (values <= high)], return_counts=True)
                out.append((np.full(len(found) + 1, at), np.append(found, np.nan), np.append(n, (values < low).sum())))
            at, v, n = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(v, from_pandas=True), pa.array(n, pa.int64())], names=["at", "v", "n"])

    values = df.selectExpr(*[f"{_present(c)} AS c{i}" for i, c in enumerate(cols)])
    return values.mapInArrow(count, "at int, v double, n long").groupBy("at", "v").agg(F.sum("n").alias("n"))


def _values_at(df: DataFrame, cols: list[str], ranks: dict[Range, set[int]]) -> dict[tuple[int, int], float | None]:
    """{(column, rank): value} for ranks counted from 0; None where the value is below the range."""
    ranges = list(ranks)
    upto = F.sum("n").over(Window.partitionBy("at").orderBy(F.asc_nulls_first("v")))
    sought = df.sparkSession.createDataFrame([(i, r) for i, key in enumerate(ranges) for r in ranks[key]], "of int, rank long")
    line = _counted(df, cols, ranges).select("at", "v", (upto - F.col("n")).alias("before"), upto.alias("upto"))
    hit = (F.col("at") == F.col("of")) & (F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("upto"))
    return {(ranges[r["at"]][0], r["rank"]): r["v"] for r in line.join(F.broadcast(sought), hit).select("at", "rank", "v").collect()}


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """{column: [quantile per prob]}, exact with linear interpolation between neighbours.

    Null and NaN count as missing; a column without values has None for each quantile. The
    table is read twice. What reaches the driver depends on the number of columns only.
    """
    long = df.selectExpr(f"inline(array({', '.join(f'struct({i} AS k, {_present(c)} AS v)' for i, c in enumerate(cols))}))")
    shapes = {r["k"]: r for r in long.where("v IS NOT NULL").groupBy("k").agg(
        F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"),
        F.percentile_approx("v", _starts(probs), ACCURACY).alias("cuts")).collect()}
    found: dict[tuple[int, int], float | None] = {}
    ranks: dict[Range, set[int]] = defaultdict(set)
    for i, r in shapes.items():
        n = r["n"]
        found |= {(i, 0): r["low"], (i, n - 1): r["high"]}
        level = next((m for m, margin in enumerate(MARGINS) if n * margin >= 2), None)
        for j, p in enumerate(probs):
            wanted = {math.floor(p * (n - 1)), math.ceil(p * (n - 1))} - {0, n - 1}
            at = 2 * (j * len(MARGINS) + (level or 0))
            ends = (-math.inf, math.inf) if level is None else r["cuts"][at:at + 2]
            if wanted:
                ranks[i, *ends] |= wanted
    if ranks:
        found |= _values_at(df, cols, ranks)
        missed = defaultdict(set)
        for (i, *_), wanted in ranks.items():
            missed[i, -math.inf, math.inf] |= {r for r in wanted if found.get((i, r)) is None}
        if any(missed.values()):
            found |= _values_at(df, cols, missed)

    def quantile(i: int, p: float) -> float | None:
        if i not in shapes:
            return None
        h = p * (shapes[i]["n"] - 1)
        low, high = found[i, math.floor(h)], found[i, math.ceil(h)]
        return low if low == high else low + (h - math.floor(h)) * (high - low)

    return {c: [quantile(i, p) for p in probs] for i, c in enumerate(cols)}


def group_quantiles(df: DataFrame, by: str, value: str, probs: list[float]) -> DataFrame:
    """``by, n, quantiles``: for each group the number of its values and their exact quantiles.

    Null and NaN count as missing, a null group as a group; groups without values are left
    out. Groups can have any size and number.
    """
    rows = df.select(F.col(by).alias("g"), F.expr(_present(value)).alias("v")).where("v IS NOT NULL")
    shapes = rows.groupBy("g").agg(F.count("v").alias("n"), F.percentile_approx("v", _starts(probs), ACCURACY).alias("cuts"))

    def sought(j: int, p: float) -> Column:
        """What to look for: the lower of two neighbouring ranks, and where."""
        low, high = F.lit(-math.inf), F.lit(math.inf)
        for m in reversed(range(len(MARGINS))):
            at, wide = 2 * (j * len(MARGINS) + m), F.col("n") * MARGINS[m] >= 2
            low, high = F.when(wide, F.get("cuts", F.lit(at))).otherwise(low), F.when(wide, F.get("cuts", F.lit(at + 1))).otherwise(high)
        return F.struct(F.lit(j).alias("j"), ((F.col("n") - 1) * F.lit(p)).alias("h"), low.alias("low"), high.alias("high"))

    def answers(ranges: DataFrame) -> DataFrame:
        near = rows.join(ranges.withColumnRenamed("g", "of"), F.col("g").eqNullSafe(F.col("of"))).where("v <= high")
        counts = near.groupBy("g", "j", "h", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).agg(F.count(F.lit(1)).alias("c"))
        upto = F.sum("c").over(Window.partitionBy("g", "j").orderBy(F.asc_nulls_first("v")))
        line = counts.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("c"))
        at = lambda rank: F.max(F.when((F.col("before") <= rank) & (rank < F.col("upto")), F.col("v")))
        ends = line.groupBy("g", "j", "h").agg(at(F.floor("h")).alias("a"), at(F.ceil("h")).alias("b"))
        return ends.select("g", "j", F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.col("a") + (F.col("h") - F.floor("h")) * (F.col("b") - F.col("a"))).alias("q"))

    ranges = shapes.select("g", F.inline(F.array(*[sought(j, p) for j, p in enumerate(probs)])))
    first = answers(ranges)
    # Where a sketch was off, the rank is sought once more among all values of the group.
    missed = first.where("q IS NULL").select(F.col("g").alias("mg"), F.col("j").alias("mj"))
    again = ranges.join(missed, F.col("g").eqNullSafe(F.col("mg")) & (F.col("j") == F.col("mj")), "left_semi")
    again = answers(again.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)}))
    found = first.where("q IS NOT NULL").unionByName(again).groupBy("g").agg(F.array_sort(F.collect_list(F.struct("j", "q"))).alias("q"))
    return (found.join(shapes.select(F.col("g").alias("of"), "n"), F.col("g").eqNullSafe(F.col("of")))
            .select(F.col("g").alias(by), "n", F.transform("q", lambda x: x["q"]).alias("quantiles")))
