"""Ranked lexical search: the best documents for each query text.

A document is a vector of impacts, one for each query term that it holds, and a query a
vector of term weights; the score is their inner product. Documents are ordered by the
length of their vectors and searched from the longest down, in buckets of neighbours. With
the k-th best score of a query so far:

1. Cauchy-Schwarz rules out a bucket if the query's length times the longest vector in it
   stays below that score.
2. Inside a bucket only the query's heaviest terms are looked up, so many that the rest
   alone cannot reach the score. A document stays if these terms and the bound on the rest
   can.
3. What is left is scored anew from all terms, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import bound_batches, read_table, stored

#: Queries are searched together up to this number of terms, counted per query.
BLOCK_TERMS = 20_000
#: Pairs of a document's term and a query that are scored at a time.
_PAIRS = 4_000_000
#: Vectors searched before the others, to learn scores to beat; each later round takes ten times more.
FIRST_ROUND = 20_000
#: Share of the score to beat that the terms not looked up may reach together.
_REST = 0.3
_CHUNK = 1 << 20

#: Digits, letters and all bytes of non-ASCII characters form terms; A-Z count as a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, some at a time."""
    plain, at = (text or b"").translate(_TERM_BYTES), 0
    while at < len(plain):
        end = plain.find(b" ", at + _CHUNK)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


@dataclass(frozen=True)
class Query:
    id: object
    counts: Counter


def _query_blocks(queries: DataFrame) -> Iterator[list[Query]]:
    block, size = [], 0
    for query_id, text in queries.toLocalIterator():
        counts = Counter(t for part in terms(bytes(text or b"")) for t in part)
        if block and size + len(counts) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append(Query(query_id, counts))
        size += len(counts)
    if block:
        yield block


def _flat_lists(lists: Iterable[np.ndarray], type_: pa.DataType) -> pa.Array:
    lists = list(lists)
    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*lists, np.empty(0)]), type_))


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``id, n, terms, counts`` for documents with a term: how many they have, and which of
    the numbered ones how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, found = [], []
            for text in b.column(1):
                n, hits = 0, Counter()
                for part in terms(text.as_py()):
                    n += len(part)
                    hits.update(map(numbers.get, part))
                hits.pop(None, None)
                sizes.append(n)
                found.append(np.array(sorted(hits.items()), dtype=np.int64).reshape(-1, 2).T)
            out = pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes, pa.int64()), _flat_lists((f[0] for f in found), pa.int32()),
                                              _flat_lists((f[1] for f in found), pa.int32())], names=["id", "n", "terms", "counts"])
            yield out.filter(pc.greater(out.column("n"), 0))

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(count, f"id {kind}, n long, terms array<int>, counts array<int>")


def _impact_vectors(counted: DataFrame, documents: int, all_terms: int) -> DataFrame:
    """``id, length, terms, impacts``, longest vectors first. The impact of a term grows with
    its count in the document, up to a limit, and falls with the document's size."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = b.column("counts")
            size = counts.value_lengths().to_numpy()
            row, tf = np.repeat(np.arange(len(size)), size), counts.flatten().to_numpy().astype(np.int64)
            m = np.array([25 + 75 * n * documents // all_terms for n in b.column("n").to_pylist()], dtype=np.int64)
            impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[row])
            length = np.sqrt(np.bincount(row, weights=impact.astype(float) ** 2, minlength=len(size)))
            ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(length), b.column("terms"), pa.ListArray.from_arrays(ends, pa.array(impact, pa.int32()))],
                                             names=["id", "length", "terms", "impacts"])

    kind = counted.schema["id"].dataType.simpleString()
    vectors = counted.where(F.size("terms") > 0).mapInArrow(weigh, f"id {kind}, length double, terms array<int>, impacts array<int>")
    order = [F.desc("length"), F.xxhash64("id")]
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order)


class Block:
    """Term weights of the queries that are searched together, and the scores to beat."""

    def __init__(self, queries: list[dict[int, int]]):
        self.size = len(queries)
        heavy_first = [sorted(q.items(), key=lambda x: (-x[1], x[0])) for q in queries]
        flat = np.array([(i, t, w) for i, q in enumerate(heavy_first) for t, w in q], dtype=np.int64).reshape(-1, 3)
        self.query, self.term, self.weight = flat.T
        self.starts = np.searchsorted(self.query, np.arange(self.size + 1))
        # Length of what is left of a query from each of its terms on.
        rest = [np.sqrt(np.cumsum(np.array([w for _, w in q[::-1]], dtype=float) ** 2))[::-1] for q in heavy_first]
        self.rest = np.concatenate([*rest, np.empty(0)])
        self.by_term = np.argsort(self.term, kind="stable")

    def bucket(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, length: np.ndarray, beat: np.ndarray, k: int):
        """Rows, queries and scores of the documents in a bucket that may be among the best.
        Raises the scores to beat."""
        looked_up = self.rest * length.max() >= _REST * beat[self.query]
        left = np.zeros(self.size)
        np.maximum.at(left, self.query[~looked_up], self.rest[~looked_up])
        use = self.by_term[looked_up[self.by_term]]
        first, last = np.searchsorted(self.term[use], term), np.searchsorted(self.term[use], term, side="right")
        fan = last - first
        at = np.repeat(first - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
        pair = use[at]
        cells = np.repeat(row, fan) * self.size + self.query[pair]
        partly = np.bincount(cells, weights=np.repeat(impact, fan) * self.weight[pair].astype(float), minlength=len(length) * self.size)
        partly = partly.reshape(len(length), self.size)
        if len(length) >= k:
            np.maximum(beat, np.partition(partly, len(length) - k, axis=0)[len(length) - k], out=beat)
        reach = partly + length[:, None] * left
        rows, queries = np.nonzero((reach * (1 + 1e-9) >= beat) & (reach > 0))
        return rows, queries, self.scores(rows, queries, row, term, impact)

    def scores(self, rows: np.ndarray, queries: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Exact scores of pairs from all terms of the queries."""
        if not len(rows):
            return np.empty(0, dtype=np.int64)
        width = int(max(self.term.max(), term.max())) + 1
        held, out, step = row * width + term, [], max(1, _PAIRS // max(1, int(np.diff(self.starts).max())))
        for a in range(0, len(rows), step):
            q = queries[a:a + step]
            n = self.starts[q + 1] - self.starts[q]
            begin = np.cumsum(n) - n
            at = np.repeat(self.starts[q] - begin, n) + np.arange(n.sum())
            sought = np.repeat(rows[a:a + step], n) * width + self.term[at]
            place = np.minimum(np.searchsorted(held, sought), len(held) - 1)
            out.append(np.add.reduceat(np.where(held[place] == sought, impact[place], 0) * self.weight[at], begin))
        return np.concatenate(out)


def _searched(vectors: DataFrame, block: Block, beat: np.ndarray, k: int) -> DataFrame:
    """``query, id, score``: of each bucket the documents that may be among the ``k`` best."""
    bucket_rows = max(1, _PAIRS // max(1, len(block.query)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = beat.copy()
        for whole in batches:
            for start in range(0, whole.num_rows, bucket_rows):
                b = whole.slice(start, bucket_rows)
                size = b.column("terms").value_lengths().to_numpy()
                values = lambda name: b.column(name).flatten().to_numpy().astype(np.int64)
                rows, queries, scores = block.bucket(np.repeat(np.arange(len(size)), size), values("terms"), values("impacts"),
                                                     b.column("length").to_numpy(), best, k)
                by_id = np.empty(b.num_rows, dtype=np.int64)
                by_id[pc.sort_indices(b.column("id"), null_placement="at_end").to_numpy()] = np.arange(b.num_rows)
                order = np.lexsort((by_id[rows], -scores, queries))
                rows, queries, scores = rows[order], queries[order], scores[order]
                place = np.arange(len(rows)) - np.searchsorted(queries, queries)
                last = place == k - 1
                best[queries[last]] = np.maximum(best[queries[last]], scores[last])
                keep = (place < k) & (scores > 0) & (scores >= best[queries])
                yield pa.RecordBatch.from_arrays([pa.array(queries[keep], pa.int32()), b.column("id").take(pa.array(rows[keep])), pa.array(scores[keep])],
                                                 names=["query", "id", "score"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(search, f"query int, id {kind}, score long")


def _rounds(vectors: DataFrame) -> list[tuple[float, float]]:
    """Ranges of vector lengths from the longest down, each with ten times more vectors."""
    level = F.floor(F.log2("length") * 8)
    levels = vectors.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n"), F.min("length").alias("low")).orderBy(F.desc("level")).collect()
    out, high, n, wanted = [], math.inf, 0, FIRST_ROUND
    for r in levels:
        n += r["n"]
        if n >= wanted or r is levels[-1]:
            out.append((r["low"], high))
            high, n, wanted = r["low"], 0, wanted * 10
    return out


def _best_for(docs: DataFrame, queries: list[Query], k: int) -> DataFrame | None:
    numbers = {t: i for i, t in enumerate(sorted(set().union(*(q.counts for q in queries))))}
    counted = stored(_term_counts(docs, numbers), "query-term-counts")
    documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    held_by = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held_by.items()}
    block = Block([{numbers[t]: n * weight[numbers[t]] for t, n in q.counts.items() if weight.get(numbers[t])} for q in queries])
    if not len(block.query):
        return None
    vectors = stored(_impact_vectors(counted, documents, all_terms), "impact-vectors")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    best, beat = None, np.zeros(len(queries))
    for low, high in _rounds(vectors):
        found = _searched(vectors.where((F.col("length") >= low) & (F.col("length") < high)), block, beat, k)
        found = found if best is None else found.unionByName(best.drop("rank"))
        best = stored(found.withColumn("rank", place).where(F.col("rank") <= k), "best-documents")
        for query, score in best.where(F.col("rank") == k).select("query", "score").collect():
            beat[query] = score
    return best


def ranked_documents(docs: DataFrame, id_col: str, text_col: str, queries: DataFrame, query_id_col: str,
                     query_text_col: str, k: int) -> DataFrame:
    """``query_id, rank, id, score``: for each row of ``queries`` the ``k`` documents with the
    highest scores above 0, ties to the smaller id, null ids last.

    Null and empty texts have no terms: such documents are never found and such queries find
    nothing. Repeated rows count each time, on both sides. Queries are answered in blocks,
    each with one pass over the documents' texts.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).cast("binary"))
    kinds = asked.schema["id"].dataType.simpleString(), texts.schema["id"].dataType.simpleString()
    answers = docs.sparkSession.createDataFrame([], "query_id {}, rank int, id {}, score long".format(*kinds))
    for block in _query_blocks(asked):
        best = _best_for(texts, block, k)
        if best is not None:
            ids = docs.sparkSession.createDataFrame([(i, q.id) for i, q in enumerate(block)], f"query int, query_id {kinds[0]}")
            answers = answers.unionByName(best.join(ids, "query").select("query_id", "rank", "id", "score"))
    return answers


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item the ten documents that match its words best, to see where
    test questions occur in the training data."""
    found = ranked_documents(read_table(spark, data_dir, "documents"), "doc_id", "text",
                             read_table(spark, data_dir, "benchmark"), "item_id", "text", 10)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
