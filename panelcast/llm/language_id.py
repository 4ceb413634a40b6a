"""Language identification by rank-order profiles.

The most frequent letter n-grams of a language, in order of frequency, are its profile.
A document gets a profile of its own; its out-of-place distance to a language is the sum,
over its n-grams, of how far each stands from its place in the language's profile. The
nearest language wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import bound_batches, read_table

#: N-grams in a profile.
PROFILE_SIZE = 300
UNKNOWN = "und"
_EDGE = 1  # stands for everything between two words
_STEP = 1 << 17


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point the lower-case letter, or _EDGE if it is none."""
    out = np.full(0x110000, _EDGE, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.add.reduceat(counts, first)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Distinct n-grams of one to three letters, in order, and their counts; None without
    a letter. N-grams take in the edges of words but never reach across two words."""
    codes = _folded()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    codes = np.concatenate([[_EDGE], codes, [_EDGE]])
    codes = codes[np.concatenate([[True], (codes[1:] != _EDGE) | (codes[:-1] != _EDGE)])]
    if len(codes) < 2:
        return None
    found = []
    for s in range(0, len(codes), _STEP):  # n-grams that start in this step
        w = codes[s:s + _STEP + 2].astype(np.int64)
        a, b, c = w[:_STEP], w[1:_STEP + 1], w[2:]
        pairs = a[:len(b)] << 21 | b
        triples = (pairs[:len(c)] << 21 | c)[b[:len(c)] != _EDGE]
        grams = np.concatenate([a[a != _EDGE], pairs, triples])
        grams.sort()
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        found.append((grams[first], np.diff(np.append(first, len(grams)))))
    return found[0] if len(found) == 1 else _summed(*map(np.concatenate, zip(*found, strict=True)))


def language_profiles(docs: DataFrame, text_col: str, lang_col: str, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, counted over every row with a
    language and a text. What reaches the driver is bounded by ``size`` for each language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums = defaultdict(list)
            for text, lang in zip(b.column(0), b.column(1), strict=True):
                if (found := gram_counts(text.as_py())) is not None:
                    sums[lang.as_py()].append(found)
                    if len(sums[lang.as_py()]) == 256:
                        sums[lang.as_py()] = [_summed(*map(np.concatenate, zip(*sums[lang.as_py()], strict=True)))]
            for lang, parts in sums.items():
                grams, counts = _summed(*map(np.concatenate, zip(*parts, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                                 names=["lang", "gram", "n"])

    bound_batches(docs.sparkSession)
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(text_col, F.col(lang_col).cast("string"))
    counts = known.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place")
    profiles: dict[str, list[int]] = {}
    for r in top.collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def predicted_language(text: Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """struct<lang: string, score: double, letters: boolean> for a text.

    ``score`` is 1 for a document whose n-grams all stand in place and 0 if the profile
    has none of them. Of equally near languages the first in code-point order wins. A text
    that is null or has no letter is ``und`` with score 0, as is everything without profiles;
    ``letters`` tells the two apart.
    """
    langs = sorted(profiles)
    grams = np.unique(np.array([g for p in profiles.values() for g in p] or [-1], dtype=np.int64))
    places = np.full((len(grams), max(len(langs), 1)), -1, dtype=np.int64)
    for k, lang in enumerate(langs):
        places[np.searchsorted(grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def nearest(t: str | None) -> tuple[str, float, bool]:
        found = gram_counts(t)
        if found is None or not langs:
            return UNKNOWN, 0.0, found is not None
        own = found[0][np.argsort(-found[1], kind="stable")[:size]]
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        there = np.where((grams[at] == own)[:, None], places[at], -1)
        apart = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return langs[best], float(1 - apart[best] / (size * len(own))), True

    @F.arrow_udf("struct<lang: string, score: double, letters: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [nearest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.float64(), pa.bool_()))],
                                          names=["lang", "score", "letters"])

    return predict.asNondeterministic()(text)  # or Spark runs it again for a filter on its result


def held_out(id_col: str) -> Column:
    """A quarter of the documents, chosen by the CRC-32 of their id, that no profile sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from profiles of the documents that are not
    held out. A repeated row counts as often in the profiles as it is there."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language_profiles(docs.where(~held_out("doc_id")), "text", "lang")
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), predicted_language(F.col("text"), profiles).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
