"""Exact deduplication of documents by composable polynomial fingerprints.

The fingerprint of a text is the polynomial of its bytes, sum(byte[i] * base**i), modulo
two primes. A chunk that starts at byte k contributes its own polynomial times base**k,
so the chunks of a huge document are hashed independently and their contributions are
simply added. Texts with equal length and fingerprint are then compared chunk by chunk,
so a collision never merges two different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import bound_batches, read_table, stored

CHUNK_BYTES = 1 << 16
#: Two primes below 2**31: sums of byte * power stay far below 2**63.
PRIMES = (2147483647, 2147483629)
BASES = (1000003, 69069069)
_PIECE_BYTES = 1 << 22


@lru_cache(maxsize=8)
def _powers(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(1, dtype=np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(base, len(out), prime) % prime])
    return out[:n]


def _chunk_hashes(parts: pa.Array, offsets: np.ndarray, base: int, prime: int, chunk_bytes: int) -> np.ndarray:
    """Contribution of each chunk to the fingerprint of its document."""
    ends = np.frombuffer(parts.buffers()[1], dtype=np.int32)[parts.offset:parts.offset + len(parts) + 1].astype(np.int64)
    data = np.frombuffer(parts.buffers()[2] or b"", dtype=np.uint8)
    powers, sums = _powers(base, prime, chunk_bytes), np.zeros(len(parts), dtype=np.int64)
    first = 0
    while first < len(parts):  # a few MB at a time
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _PIECE_BYTES, "right")) - 1)
        sizes = np.diff(ends[first:last + 1])
        full = np.flatnonzero(sizes)
        if len(full):
            starts = ends[first:last] - ends[first]
            place = np.arange(ends[last] - ends[first]) - np.repeat(starts, sizes)
            terms = data[ends[first]:ends[last]] * powers[place]
            sums[first + full] = np.add.reduceat(terms, starts[full]) % prime
        first = last
    shifts = {int(k): pow(base, int(k), prime) for k in np.unique(offsets)}
    return sums * np.array([shifts[int(k)] for k in offsets], dtype=np.int64) % prime


def text_fingerprints(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES,
                      primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``id, digest, n_bytes, h1, h2, copies``: one row for each distinct (id, text).

    ``digest`` is the SHA-256 of the text and ``copies`` the number of equal rows. A null
    text counts as empty.
    """
    bound_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    whole = docs.select(F.col(id_col).alias("id"), text.alias("b"), F.unhex(F.sha2(text, 256)).alias("digest"))
    chunks = whole.select("id", "digest", F.posexplode(F.expr(
        f"transform(sequence(0, greatest(octet_length(b) - 1, 0) div {chunk_bytes}), "
        f"i -> substring(b, i * {chunk_bytes} + 1, {chunk_bytes}))")).alias("k", "part"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts, k = b.column("part"), b.column("k").to_numpy(zero_copy_only=False).astype(np.int64)
            h = [_chunk_hashes(parts, k * chunk_bytes, *x, chunk_bytes) for x in zip(BASES, primes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), b.column("digest"), pa.array((k == 0).astype(np.int64)),
                 pa.compute.binary_length(parts).cast(pa.int64()), pa.array(h[0]), pa.array(h[1])],
                names=["id", "digest", "first", "n", "h1", "h2"])

    id_type = whole.schema["id"].dataType.simpleString()
    contributions = chunks.mapInArrow(hashed, f"id {id_type}, digest binary, first long, n long, h1 long, h2 long")
    # Equal rows add up to a multiple of one row's sums.
    mean = lambda c: F.expr(f"sum({c}) div sum(first)")
    return contributions.groupBy("id", "digest").agg(
        mean("n").alias("n_bytes"), (mean("h1") % primes[0]).alias("h1"), (mean("h2") % primes[1]).alias("h2"),
        F.sum("first").alias("copies"))


def _collisions(docs: DataFrame, members: DataFrame, id_col: str, text_col: str, chunk_bytes: int) -> DataFrame:
    """Fingerprints ``n_bytes, h1, h2`` that stand for more than one text.

    Chunks of equal place are reduced to their distinct contents before they are
    exchanged, so a large group of true copies sends one row from each task.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("b"), F.unhex(F.sha2(text, 256)).alias("digest"))
    members = members.withColumnsRenamed({"id": "__id", "digest": "__digest"})
    # Ids can be null or shared; the digest keeps such rows from meeting each other's texts.
    same = F.col("id").eqNullSafe(F.col("__id")) & (F.col("digest") == F.col("__digest"))
    key = ["n_bytes", "h1", "h2"]
    # A merge join at every size: what is broadcast on a small corpus would not fit on a large one.
    chunks = texts.join(members.hint("merge"), same).select(*key, F.posexplode(F.expr(
        f"transform(sequence(0, greatest(octet_length(b) - 1, 0) div {chunk_bytes}), "
        f"i -> substring(b, i * {chunk_bytes} + 1, {chunk_bytes}))")).alias("k", "part"))
    return chunks.distinct().groupBy(*key, "k").count().where("count > 1").select(*key).distinct()


def duplicate_groups(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES,
                     primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``id, keep_id, group_size, kept, digest`` for every document.

    Documents are equal when their texts are identical byte for byte; a null text equals
    an empty one. The document with the largest id stays. Rows equal in id and text are
    one document: they come back as one row, and each counts in ``group_size``. Rows
    that share an id but not the text are separate documents. A null id is an id like
    others, less than any.
    """
    key = ["n_bytes", "h1", "h2"]
    prints = stored(text_fingerprints(docs, id_col, text_col, chunk_bytes, primes), "fingerprints")
    # A group of one id needs no comparison: its rows were grouped by their digest.
    shared = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = stored(shared, "shared-fingerprints")
    members = stored(prints.join(shared, key, "left_semi").select("id", "digest", *key), "fingerprint-members")
    collided = stored(_collisions(docs, members, id_col, text_col, chunk_bytes), "collided-fingerprints")
    # Where the comparison found different texts, the digest tells them apart.
    told = prints.join(collided.withColumn("collided", F.lit(True)), key, "left").select(
        prints["*"], F.when(F.col("collided"), F.col("digest")).otherwise(F.lit(b"")).alias("part"))
    told = told if collided.isEmpty() else stored(told, "told-apart")
    groups = stored(told.groupBy(*key, "part").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"),
                                                   F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "copy-groups")
    # Both sides are plain tables, so that a group holding much of the corpus can be split.
    return told.join(groups, [*key, "part"], "left").select(
        "id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", "copies").alias("group_size"),
        F.coalesce("keep_id", "id").eqNullSafe(F.col("id")).alias("kept"), "digest")


def without_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose text no document with a larger id repeats, each once. A
    null id is less than any other."""
    kept = duplicate_groups(docs, id_col, text_col).where("kept").select(F.col("id").alias("__id"), F.col("digest").alias("__kept"))
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    found = docs.withColumn("__digest", digest).join(stored(kept, "kept-documents").hint("merge"), F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__kept")), "left_semi")
    return found.dropDuplicates([id_col, "__digest"]).select(*docs.columns)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy of its text that stays, and how many share the text."""
    groups = duplicate_groups(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))
