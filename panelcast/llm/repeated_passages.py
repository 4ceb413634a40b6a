"""Removing byte strings that occur more than once in a corpus.

A string of ``length`` bytes is repeated when it also starts anywhere else, in the same
document or another. Every byte that a repeated string covers is removed.

1. Each window of ``length`` bytes is filed under the least hash among its short grams.
   Equal windows have equal least hashes. Neighbouring windows mostly share theirs, so a
   document becomes a list of runs, one for each 70 bytes or so.
2. Only runs whose hash occurs again can hold a repeated window. Equal runs are folded
   into one with a count.
3. Different runs of one hash are the edges of repeated passages. Their texts are brought
   together and their suffixes sorted; equal windows are then neighbours in the order.
4. A line that very many documents hold, each time before another text, gives one hash more
   runs than a task can sort. Their windows are filed again, each under a hash of all its
   bytes, and counted.
5. The repeated windows go back to their documents, which lose the bytes they cover.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.near_dedup import _groups
from panelcast.llm.suffix_sort import suffix_array
from panelcast.llm.tables import bound_batches, document_key, lacks_ids, read_table, stored

LENGTH = 200
GRAM = 64
#: Bytes of run texts whose suffixes are sorted together; the runs of one hash stay together.
SORT_BYTES = 1 << 11
#: Bytes of run texts of one hash up to which their suffixes are sorted.
MOST_SORTED = 1 << 17
#: Windows of a text that are cut into runs at a time; each takes about 130 bytes of memory.
MOST_WINDOWS = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_RANDOM = np.random.default_rng(17).integers(1, 1 << 63, size=256, dtype=np.uint64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to n."""
    for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
        while len(_powers[k]) <= n:
            p = _powers[k]
            _powers[k] = np.concatenate([p, p * np.uint64(pow(base, len(p), 1 << 64))])
    return _powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any stretch of the bytes follows."""
    return np.concatenate([[np.uint64(0)], np.cumsum(_RANDOM[data] * _powers_to(len(data) + 1)[0][:len(data)], dtype=np.uint64)])


def _stretch_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``size`` bytes."""
    return _mixed((sums[size:] - sums[:-size]) * _powers_to(len(sums))[1][:len(sums) - size])


def window_runs(text: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one least gram hash: the hash, the first window, the number of
    windows, a hash of the bytes they cover, and whether the gram occurs there twice."""
    data = np.frombuffer(text, dtype=np.uint8)
    sums = _sums(data)
    grams, down = _stretch_hashes(sums, gram), _powers_to(len(sums))[1]
    least, span, width = grams, 1, length - gram + 1
    while span < width:  # least of `span` grams, doubled up to the width of a window
        step = min(span, width - span)
        least, span = np.minimum(least[:len(least) - step], least[step:]), span + step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(first, len(least)))
    cover = _mixed((sums[first + count + length - 1] - sums[first]) * down[first])
    reach = count + width - 1  # grams that start in a run
    place = np.repeat(first - np.concatenate([[0], np.cumsum(reach)[:-1]]), reach) + np.arange(reach.sum())
    twice = np.add.reduceat((grams[place] == np.repeat(least[first], reach)).astype(np.int64), np.concatenate([[0], np.cumsum(reach)[:-1]])) > 1
    return least[first].view(np.int64), first, count, cover.view(np.int64), twice


def text_runs(text: bytes, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs of a text of any size, some at a time. A run that is cut in two counts as two
    different runs of its hash."""
    for start in range(0, len(text) - length + 1, MOST_WINDOWS):
        least, first, *rest = window_runs(text[start:start + MOST_WINDOWS + length - 1], length, gram)
        yield least, first + start, *rest


def repeated_windows(runs: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """For each run text, the starts of its windows that occur in another place of the
    runs; a run that stands for several copies is repeated as a whole."""
    data = np.frombuffer(b"\0".join(runs) + b"\0" * length, dtype=np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(r) + 1 for r in runs])])
    symbols = data[:starts[-1]].astype(np.int64) + 2
    symbols[starts[1:] - 1] = 1
    symbols[-1] = 0
    is_window = np.zeros(starts[-1], dtype=bool)
    for s, r in zip(starts, runs, strict=False):
        is_window[s:s + len(r) - length + 1] = True
    order = np.array(suffix_array(symbols.tolist()))
    order = order[is_window[order]]
    views = np.lib.stride_tricks.sliding_window_view(data, length)
    repeated = np.zeros(starts[-1], dtype=bool)
    for k in range(0, len(order) - 1, 4096):
        a, b = order[k:k + 4096], order[k + 1:k + 4097]
        same = (views[a[:len(b)]] == views[b]).all(axis=1)
        repeated[a[:len(b)][same]] = repeated[b[same]] = True
    return [np.arange(len(r) - length + 1) if c > 1 else np.flatnonzero(repeated[s:s + len(r)])
            for s, r, c in zip(starts, runs, copies, strict=False)]


def _spans(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each stretch of consecutive numbers."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.concatenate([[0], cut + 1])], starts[np.concatenate([cut, [len(starts) - 1]])]


def _sorted_runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "cover", "windows", "lo", "hi"]
        for t in _groups(batches, 1):
            gram, cover = t.column("gram").to_numpy(), t.column("cover").to_numpy()
            texts, copies = t.column("piece").to_pylist(), t.column("copies").to_pylist()
            new = np.append(np.flatnonzero(np.diff(gram)) + 1, len(gram))
            out: list[list[int]] = [[] for _ in names]
            a = size = 0
            for b, before in zip(new, [0, *new], strict=False):
                size += sum(map(len, texts[before:b]))
                if size < SORT_BYTES and b < len(gram):
                    continue
                for k, found in enumerate(repeated_windows(texts[a:b], copies[a:b], length), a):
                    if len(found):
                        for lo, hi in zip(*_spans(found), strict=True):
                            for column, x in zip(out, (gram[k], cover[k], len(texts[k]) - length + 1, lo, hi), strict=True):
                                column.append(x)
                a, size = b, 0
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=names)

    return find


def _hashed_windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each window of the runs, with its place and a hash of its bytes."""
        names = ["gram", "cover", "windows", "copies"]
        for b in batches:
            for k in range(0, b.num_rows, 500):
                part = b.slice(k, 500)
                words = [_stretch_hashes(_sums(np.frombuffer(t.as_py(), dtype=np.uint8)), length) for t in part.column("piece")]
                owner = pa.array(np.repeat(np.arange(len(words)), [len(w) for w in words]))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(owner) for c in names), pa.array(np.concatenate([np.arange(len(w)) for w in words])),
                     pa.array(np.concatenate(words).view(np.int64))], names=[*names, "at", "word"])

    return cut


def _counted_windows(pieces: DataFrame, length: int) -> DataFrame:
    """``gram, cover, windows, lo, hi``: stretches of repeated windows in the runs that occur
    once. No task needs the runs of one gram together."""
    key = ["gram", "cover", "windows"]
    windows = stored(pieces.mapInArrow(_hashed_windows(length), "gram long, cover long, windows int, copies long, at long, word long"), "crowded-windows")
    again = windows.groupBy("gram", "word").agg(F.sum("copies").alias("n")).where("n > 1").select("gram", "word")
    again = stored(again, "repeated-words")  # a plain table, so that the rows of a common window can be split
    found = windows.where("copies = 1").join(again.hint("merge"), ["gram", "word"], "left_semi")
    # In a stretch of consecutive windows, place and rank differ by the same number.
    found = found.withColumn("stretch", F.col("at") - F.row_number().over(Window.partitionBy(*key).orderBy("at")))
    return found.groupBy(*key, "stretch").agg(F.min("at").alias("lo"), F.max("at").alias("hi")).select(*key, "lo", "hi")


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``id, spans``: for each document with a repeated string, the first and the last
    window of every stretch of repeated windows. ``docs`` has ``id`` and binary ``text``."""
    id_type = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts = b.column(0), b.column(1)
            long = [k for k in range(len(texts)) if len(texts[k].as_buffer() or b"") >= length]
            found = [(k, f) for k in long for f in text_runs(texts[k].as_py(), length, gram)]
            if found:
                owner = np.repeat([k for k, _ in found], [len(f[0]) for _, f in found])
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), *(pa.array(np.concatenate(c)) for c in zip(*(f for _, f in found), strict=True))],
                                                 names=["id", "gram", "at", "windows", "cover", "twice"])

    runs = stored(docs.mapInArrow(cut, f"id {id_type}, gram long, at long, windows long, cover long, twice boolean")
                  .withColumns({"at": F.col("at").cast("int"), "windows": F.col("windows").cast("int")}), "window-runs")
    again = runs.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("t")).where("n > 1 or t").select("gram")
    runs = stored(runs.join(again, "gram", "left_semi"), "shared-runs")
    key = ["gram", "cover", "windows"]
    kinds = runs.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "at")).alias("sample"), F.max("twice").alias("twice"))
    kinds = stored(kinds, "run-kinds")
    mixed = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("t"), F.sum(F.col("windows") + F.lit(length - 1)).alias("bytes"))
    mixed = mixed.where("n > 1 or t").select("gram", (F.col("bytes") > MOST_SORTED).alias("crowded"))
    edges = stored(kinds.join(mixed, "gram"), "edge-runs")
    whole = kinds.where("copies > 1").select(*key, F.lit(0).alias("lo"), (F.col("windows") - 1).alias("hi"))
    # One text of each kind, cut out where it stands.
    wanted = edges.groupBy(F.col("sample.id").alias("id")).agg(
        F.collect_list(F.struct(F.col("sample.at").alias("at"), *key, "copies", "crowded")).alias("cuts"))
    pieces = docs.join(wanted, "id").select(F.inline("cuts"), "text").select(
        *key, "copies", "crowded", F.expr(f"substring(text, at + 1, windows + {length - 1})").alias("piece"))
    pieces = stored(pieces, "edge-texts")
    few = pieces.where("not crowded").select("gram", "cover", "copies", "piece").repartition("gram").sortWithinPartitions("gram", "cover")
    partly = few.mapInArrow(_sorted_runs(length), "gram long, cover long, windows long, lo long, hi long")
    partly = partly.join(kinds.where("copies = 1").select(*key), key, "left_semi").select(*key, "lo", "hi")
    found = whole.union(partly).union(_counted_windows(pieces.where("crowded"), length))
    found = stored(found, "repeated-windows")
    return (runs.join(found, key).groupBy("id")
            .agg(F.collect_list(F.struct((F.col("at") + F.col("lo")).cast("int").alias("lo"), (F.col("at") + F.col("hi")).cast("int").alias("hi"))).alias("spans")))


def without_repeats(docs: DataFrame, id_col: str, text_col: str, length: int = LENGTH) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept_text`` for every document.

    ``kept_text`` holds the remaining bytes, which may cut through a character, and
    ``n_spans`` counts the stretches removed. A null text is empty. Texts shorter than
    ``length`` lose nothing. Ids should be unique: rows that share one should share the text.
    Documents with a null id are known by their texts and treated like others.
    """
    if lacks_ids(docs, id_col):
        keyed = docs.select(document_key(docs, id_col, text_col).alias("id"), F.col(text_col).alias("text"))
        return without_repeats(keyed, "id", "text", length).withColumn("id", F.col("id.id"))
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(docs, length)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            removed, pieces, kept = [], [], []
            for text, found in zip(b.column("text"), b.column("spans"), strict=True):
                text, parts, n = text.as_py(), [], 0
                end = 0
                for s in sorted((s["lo"], s["hi"] + length) for s in found.as_py() or []):
                    if s[0] > end or not n:
                        parts.append(text[end:s[0]])
                        n += 1
                    end = max(end, s[1])
                parts.append(text[end:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                pieces.append(n)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(pieces, pa.int64()), pa.array(kept, pa.binary())],
                                             names=["id", "n_bytes", "n_removed", "n_spans", "kept_text"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.join(stored(spans, "repeated-spans"), "id", "left").select("id", "text", "spans").mapInArrow(
        strip, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept_text binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere."""
    found = without_repeats(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
