"""Exact top-k search by inner product, as a Voronoi join.

With one more component, sqrt(R**2 - |x|**2) for data and 0 for queries, the largest inner
products become the smallest distances. Pivots divide the space. For each cell of queries,
the distances of the nearest data to each pivot bound how far a query's k-th neighbour can
be, and only vectors within that bound are sent to the cell. Cells are solved apart, in
blocks, and the best of the blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table, stored

#: Queries that a cell holds on average, up to the largest number of pivots.
CELL_QUERIES, MOST_PIVOTS = 500, 256
QUERY_BLOCK, DATA_BLOCK = 16_000, 50_000
#: Scores that a task holds at a time.
MOST_SCORES = 1 << 23


def _matrix(rows: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for k, r in enumerate(rows.to_pylist() if isinstance(rows, pa.Array) else rows):
        out[k, :len(r)] = r
    return out


def _lifted(x: np.ndarray, radius2: float, query: np.ndarray | bool = False) -> np.ndarray:
    rest = np.sqrt(np.maximum(radius2 - (x * x).sum(axis=1), 0))
    return np.column_stack([x, np.where(query, 0, rest)])


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _same_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal ids together, and where in it each id starts. Ids that
    are in order already keep it."""
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    return order, np.flatnonzero(np.diff(codes[order], prepend=-1))


def top_inner_products(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, id, score``: for each query id the ``k`` other ids with the largest
    inner products, ties to the smaller id.

    Components must be whole numbers whose products stay below 2**53, so scores are exact.
    Vectors that are null take no part; a vector shorter than others counts as ending in
    zeros. Rows that share an id, or have none, count as one, by the best score of any of
    them; those that share the query's id are the query itself. With fewer than ``k`` other
    ids all are returned.
    """
    v = stored(vectors.where(F.col(vector_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")), "vectors")
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    facts = v.agg(F.max(F.size("v")).alias("width"), F.max(norm).alias("radius2"), F.count(F.lit(1)).alias("n"), F.count_if("q").alias("queries")).first()
    id_type = v.schema["id"].dataType.simpleString()
    answer = f"query_id {id_type}, id {id_type}, score double"
    if not facts["queries"]:
        return v.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, id {id_type}, score long")
    width, radius2 = facts["width"], facts["radius2"]
    count = min(MOST_PIVOTS, -(-facts["queries"] // CELL_QUERIES))
    sample = v.orderBy(F.xxhash64("id"), "id").limit(count).collect()
    pivots = _lifted(_matrix(pd.Series([r["v"] for r in sample]), width), radius2)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each batch: the k + 1 ids nearest to each pivot, the farthest query and the queries of its cell."""
        for b in batches:
            if not b.num_rows:
                continue
            x, q = _matrix(b.column("v"), width), b.column("q").to_numpy(zero_copy_only=False)
            order, first = _same_ids(b.column("id"))
            apart = np.minimum.reduceat(_distances(_lifted(x, radius2), pivots)[order], first, axis=0)
            near = np.argpartition(apart, min(k, len(apart) - 1), axis=0)[:k + 1]
            out = [(c, "near", apart[i, c], order[first[i]]) for c in range(len(pivots)) for i in near[:, c]]
            if q.any():
                own = _distances(_lifted(x[q], radius2, True), pivots)
                cell = own.argmin(axis=1)
                out += [(int(c), "far", float(own[cell == c, c].max()), None) for c in np.unique(cell)]
                out += [(int(c), "queries", float((cell == c).sum()), None) for c in np.unique(cell)]
            columns = [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int32(), pa.string(), pa.float64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns[:3], b.column("id").take(columns[3])], names=["cell", "what", "x", "id"])

    parts = stored(v.mapInArrow(summary, f"cell int, what string, x double, id {id_type}"), "cell-summaries")
    place = F.row_number().over(Window.partitionBy("cell").orderBy("x"))
    near = parts.where("what = 'near'").groupBy("cell", "id").agg(F.min("x").alias("x")).withColumn("place", place).where(F.col("place") <= k + 1).collect()
    reach = {r["cell"]: (r["far"], r["queries"]) for r in parts.where("what <> 'near'").groupBy("cell").agg(
        F.max(F.when(F.col("what") == "far", F.col("x"))).alias("far"), F.sum(F.when(F.col("what") == "queries", F.col("x"))).alias("queries")).collect()}
    apart = _distances(pivots, pivots)
    cells = sorted(reach)
    # A query of cell c is at most `far` from its pivot, and so its k-th neighbour at most `bound` from it.
    # The data near one pivot have distinct ids; each pivot alone gives a bound, the least one counts.
    held = {j: sorted(r["x"] for r in near if r["cell"] == j) for j in range(len(pivots))}
    bound = {c: min((reach[c][0] + apart[c, j] + d[k] for j, d in held.items() if len(d) > k), default=np.inf) for c in cells}
    limit = np.array([(bound[c] + reach[c][0]) * (1 + 1e-9) + 1e-3 for c in cells])
    blocks = np.array([-(-int(reach[c][1]) // QUERY_BLOCK) for c in cells])
    data_blocks = -(-facts["n"] // DATA_BLOCK)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with the parts that need them: part = cell, query block, data block."""
        for b in batches:
            if not b.num_rows:
                continue
            x, salt = _matrix(b.column("v"), width), b.column("salt").to_numpy()
            q = b.column("q").to_numpy(zero_copy_only=False)
            rows, part, role = [], [], []
            near_by = _distances(_lifted(x, radius2), pivots)[:, cells] <= limit
            for c in range(len(cells)):
                for qb in range(blocks[c]):
                    at = np.flatnonzero(near_by[:, c])
                    rows.append(at)
                    part.append((c * 1_000_000 + qb) * 1_000_000 + salt[at] % data_blocks)
                    role.append(np.zeros(len(at), dtype=bool))
            at = np.flatnonzero(q)
            if len(at):
                c = np.searchsorted(cells, _distances(_lifted(x[at], radius2, True), pivots).argmin(axis=1))
                for d in range(data_blocks):
                    rows.append(at)
                    part.append((c * 1_000_000 + salt[at] % blocks[c]) * 1_000_000 + d)
                    role.append(np.ones(len(at), dtype=bool))
            take = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part).astype(np.int64)), pa.array(np.concatenate(role)),
                                              b.column("id").take(take), b.column("v").take(take)], names=["part", "asks", "id", "v"])

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        asks, data = rows[rows["asks"]], rows[~rows["asks"]].sort_values("id")
        if asks.empty or data.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        x, own, ids = _matrix(asks["v"], width), asks["id"].to_numpy(), data["id"].to_numpy()
        _, first = _same_ids(pa.array(data["id"], from_pandas=True))
        ends, step = np.append(first, len(ids)), max(1, MOST_SCORES // len(own))
        best, best_ids = np.empty((len(own), 0)), np.empty((len(own), 0), dtype=ids.dtype)
        at = 0
        while at < len(first):  # some ids at a time, each with all of its rows
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + step, side="right")) - 1)
            score = x @ _matrix(data["v"].iloc[ends[at]:ends[to]], width).T
            score = np.maximum.reduceat(score, first[at:to] - first[at], axis=1)
            score[own[:, None] == ids[first[at:to]]] = -np.inf
            # The best so far stand before the new ones: the first of equal scores has the smallest id.
            score = np.concatenate([best, score], axis=1)
            names = np.concatenate([best_ids, np.broadcast_to(ids[first[at:to]], (len(own), to - at))], axis=1)
            top = []
            for _ in range(min(k, score.shape[1])):
                top.append(score.argmax(axis=1))
                found = score[np.arange(len(own)), top[-1]]
                best = found[:, None] if len(top) == 1 else np.column_stack([best, found])
                score[np.arange(len(own)), top[-1]] = -np.inf
            best_ids = np.take_along_axis(names, np.column_stack(top), axis=1)
            at = to
        found = pd.DataFrame({"query_id": np.repeat(own, best.shape[1]), "id": best_ids.ravel(), "score": best.ravel()})
        return found[np.isfinite(found["score"])]

    dealt = v.withColumn("salt", F.pmod(F.xxhash64("id", "v"), F.lit(1 << 40))).mapInArrow(deal, f"part long, asks boolean, id {id_type}, v array<double>")
    best = dealt.groupBy("part").applyInPandas(solve, answer).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", F.col("score").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector its five best matches among all others, on components
    rounded down to steps of 1/256."""
    e = read_table(spark, data_dir, "embeddings")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    steps = F.when(F.forall("embedding", finite), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    found = top_inner_products(e.select("vec_id", steps.alias("steps")), "vec_id", "steps", F.col("vec_id") % 50 == 0, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
