"""Near-duplicate documents by min-max hashing.

1. Each document becomes the set of its word shingles. Equal sets form a class, of which
   one member goes on.
2. A signature keeps the least and the greatest shingle under each permutation. Documents
   that agree in one whole band of it meet in a bucket.
3. Inside a bucket the signatures rule out pairs that are clearly apart. A pair counts only
   in the first band that it shares.
4. A bucket too large for that is compared with one centre first; only members that are not
   linked to it go on to be compared with the others.
5. What is left brings its full sets. Exact intersection sizes decide the links, and a
   bucket gives only the links that join its parts.
6. Links are joined to components; the smallest id of each stays.

With 32 bands of 5 values a pair at similarity 0.8 is missed once in 300,000 cases, and
less often the closer the two are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.shingles import band_keys, min_max_signature, set_key, shingle_set
from panelcast.llm.tables import bound_batches, document_key, lacks_ids, read_table, stored

PERMUTATIONS = 80
BANDS = 32
#: A pair at similarity 0.8 agrees in fewer of its 160 values once in ten billion cases.
LEAST_AGREEMENT = 96
#: Members of a bucket that are compared in one piece; larger buckets are compared with a centre first.
BLOCK = 4000


def _binary(rows: list[bytes]) -> pa.Array:
    return pa.array(rows, pa.binary())


def set_signatures(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``id, n, set_key, bands, marks``: size of the shingle set, a key that equal sets
    share, the band keys, and bytes that compare two signatures: four of each band key and
    one of each value."""

    def marks(signature: np.ndarray) -> bytes:
        return band_keys(signature, BANDS).astype(np.uint32).tobytes() + (signature >> np.uint64(40)).astype(np.uint8).tobytes()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingle_set(t.as_py(), width) for t in b.column(1)]
            signs = [min_max_signature(s, PERMUTATIONS) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                b.column(0), pa.array([len(s) for s in sets], pa.int64()), _binary([set_key(s) for s in sets]),
                pa.array([None if s is None else band_keys(s, BANDS) for s in signs], pa.list_(pa.int64())),
                _binary([None if s is None else marks(s) for s in signs])],
                names=["id", "n", "set_key", "bands", "marks"])

    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), text_col)
    return rows.mapInArrow(sign, f"id {rows.schema['id'].dataType.simpleString()}, n long, set_key binary, bands array<long>, marks binary")


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows sorted by their first ``keys`` columns, in tables that never split a key."""
    rest: pa.Table | None = None
    for b in batches:
        if not b.num_rows:
            continue
        t = pa.Table.from_batches([b])
        t = t if rest is None else pa.concat_tables([rest, t])
        new = np.zeros(t.num_rows, dtype=bool)
        for k in range(keys):
            c = t.column(k).to_numpy()
            new[1:] |= c[1:] != c[:-1]
        at = np.flatnonzero(new)
        if len(at):
            yield t.slice(0, at[-1])
            rest = t.slice(at[-1])
        else:
            rest = t
    if rest is not None:
        yield rest


def _close_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that have a partner in their bucket whose signature is close enough and that
    they did not meet in an earlier band."""
    for t in _groups(batches, 2):
        bucket, part, band = (t.column(k).to_numpy() for k in range(3))
        marks = np.frombuffer(b"".join(t.column("marks").to_pylist()), dtype=np.uint8).reshape(t.num_rows, -1)
        bands, marks = np.ascontiguousarray(marks[:, :4 * BANDS]).view(np.uint32), marks[:, 4 * BANDS:]
        keep, at = np.zeros(t.num_rows, dtype=bool), np.arange(t.num_rows)
        for apart in range(1, t.num_rows):
            at = at[at < t.num_rows - apart]
            at = at[(bucket[at] == bucket[at + apart]) & (part[at] == part[at + apart])]
            if not len(at):
                break
            for some in np.array_split(at, len(at) // 50_000 + 1):
                alike = (marks[some] == marks[some + apart]).sum(axis=1)
                first = (bands[some] == bands[some + apart]).argmax(axis=1)
                close = some[(alike >= LEAST_AGREEMENT) & (first == band[some])]
                keep[close] = keep[close + apart] = True
        yield from t.filter(pa.array(keep)).select(["bucket", "part", "id"]).to_batches()


def _joining_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each bucket that join parts of it that no other link has joined."""
        for t in _groups(batches, 2):
            bucket, part = t.column(0).to_numpy(), t.column(1).to_numpy()
            cut = np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1
            pairs = []
            ids, sets = t.column("id").to_numpy(), t.column("shingles").to_pylist()
            for a, b in zip([0, *cut], [*cut, len(ids)], strict=True):
                own = [np.frombuffer(s, dtype=np.uint64) for s in sets[a:b]]
                n = np.array([len(s) for s in own])
                starts = np.concatenate([[0], np.cumsum(n)[:-1]])
                values, codes = np.unique(np.concatenate(own), return_inverse=True)
                held, label = np.zeros(len(values), dtype=np.int64), np.arange(len(own))
                for i in range(len(own) - 1):
                    mine = codes[starts[i]:starts[i] + n[i]]
                    held[mine] = 1
                    common = np.add.reduceat(held[codes], starts)
                    held[mine] = 0
                    for j in np.flatnonzero(100 * common >= percent * (n[i] + n - common)):
                        if label[j] != label[i]:
                            pairs.append((ids[a + i], ids[a + j]))
                            label[label == label[j]] = label[i]
                    if (label == label[0]).all():
                        break
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], t.schema.field("id").type) for k in (0, 1)], names=["a", "b"])

    return link


def _confirmed_pairs(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of a centre and a member whose full sets are similar enough."""
        for b in batches:
            keep = []
            for pair in zip(b.column("middle"), b.column("shingles"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in pair)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield b.filter(pa.array(keep, pa.bool_())).select(["centre", "id"])

    return confirm


def _crowded_parts(crowded: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Parts in which the members of crowded buckets (``bucket, band, id``) are compared, and
    the links ``a, b`` that are known before.

    The member that most crowded buckets hold is the centre of a bucket. Members linked to it
    are joined already and need no comparison with each other: only blocks with members that
    are not linked to the centre are compared, with each other and with all the rest. A bucket
    of near copies of one text so takes time that grows with its size, not with its square.
    """
    id_type = crowded.schema["id"].dataType.simpleString()
    held = crowded.groupBy("id").agg(F.count(F.lit(1)).alias("held"))
    centres = crowded.join(held, "id").groupBy("bucket").agg(F.max_by("id", F.struct("held", "id")).alias("centre"))
    centres = stored(centres, "bucket-centres")
    members = stored(crowded.join(centres, "bucket"), "crowded-members")
    middles = centres.select(F.col("centre").alias("id")).distinct().join(sets, "id").select(F.col("id").alias("centre"), F.col("shingles").alias("middle"))
    pairs = members.select("centre", "id").distinct().join(sets, "id").join(stored(middles, "centre-sets"), "centre")
    links = stored(pairs.select("centre", "id", "middle", "shingles").mapInArrow(_confirmed_pairs(percent), f"centre {id_type}, id {id_type}"), "centre-links")
    members = members.join(links.withColumn("linked", F.lit(True)), ["centre", "id"], "left").withColumn("linked", F.col("linked").isNotNull())
    members = stored(members, "linked-members")
    blocks = members.groupBy("bucket").agg(F.ceil(F.count_if("linked") / BLOCK).alias("joined"), F.ceil(F.count_if(~F.col("linked")) / BLOCK).alias("open"))
    mix = F.xxhash64("id")
    own = F.when(F.col("linked"), F.pmod(mix, F.col("joined"))).otherwise(F.col("joined") + F.pmod(mix, F.col("open")))
    # The joined blocks come first; a part holds two blocks, one of them open.
    parts = F.expr("transform(filter(sequence(0L, joined + open - 1), x -> not linked or x >= joined), "
                   "x -> least(own, x) * (joined + open) + greatest(own, x))")
    parts = members.join(blocks, "bucket").withColumn("own", own).select("bucket", F.explode(parts).alias("part"), "band", "id")
    return parts, links.toDF("a", "b")


def near_links(docs: DataFrame, signed: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """``a, b``: enough links between documents of similar sets to join every component.
    ``signed`` holds the signatures of the documents to compare, one for each set."""
    id_type = signed.schema["id"].dataType.simpleString()

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), _binary([shingle_set(t.as_py(), width).tobytes() for t in b.column(1)])],
                                             names=["id", "shingles"])

    def full_sets(members: DataFrame) -> DataFrame:
        needed = stored(members.select("id").distinct(), "close-documents")
        texts = docs.select(F.col(id_col).alias("id"), text_col).join(needed.hint("merge"), "id", "left_semi")
        return stored(texts.mapInArrow(shingled, f"id {id_type}, shingles binary"), "shingle-sets")

    met = signed.select("id", F.posexplode("bands").alias("band", "bucket"))
    sizes = stored(met.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "bucket-sizes")
    parts = met.join(sizes.where(F.col("size") <= BLOCK).hint("merge"), "bucket").select("bucket", F.lit(0).cast("long").alias("part"), "band", "id")
    large, known = sizes.where(F.col("size") > BLOCK), None
    if not large.isEmpty():
        crowded = stored(met.join(large, "bucket").select("bucket", "band", "id"), "crowded-buckets")
        more, known = _crowded_parts(crowded, full_sets(crowded), percent)
        parts = parts.union(more)
    # Only now, with the lone members gone, the rows take their signatures along.
    met = parts.join(signed.select("id", "marks").hint("merge"), "id")
    met = met.select("bucket", "part", "band", "id", "marks").repartition("bucket", "part").sortWithinPartitions("bucket", "part", "id")
    close = stored(met.mapInArrow(_close_members, f"bucket long, part long, id {id_type}"), "close-members")
    full = close.join(full_sets(close), "id").select("bucket", "part", "id", "shingles")
    full = full.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "id")
    links = full.mapInArrow(_joining_links(percent), f"a {id_type}, b {id_type}")
    return links if known is None else links.union(known)


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles have at least
    ``percent`` % of their union in common. ``component_id`` is the smallest id that links
    lead to, and that document is kept. A text that is null or has no words has an empty
    set, links to nothing and is kept. A text shorter than a shingle is one shingle.
    Repeated rows come back as often as they are there; rows that share an id should share
    the text. Documents with a null id are known by their texts; they come after all others,
    so one of them is kept only if nothing with an id is linked to it.
    """
    if lacks_ids(docs, id_col):
        keyed = docs.select(document_key(docs, id_col, text_col).alias("id"), F.col(text_col).alias("text"))
        found = near_duplicate_groups(keyed, "id", "text", width, percent)
        return found.select("id.id", "n_shingles", F.col("component_id.id").alias("component_id"), "kept")
    signed = stored(set_signatures(docs, id_col, text_col, width), "signatures")
    some = signed.where("n > 0")
    classes = stored(some.groupBy("set_key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("members")), "shingle-classes")
    first = some.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    links = near_links(docs, stored(first, "class-signatures"), id_col, text_col, width, percent)
    roots = stored(connected_components(links), "components")
    classes = classes.where("members > 1").select("set_key", "first_id")
    found = signed.select("id", "n", "set_key").join(classes, "set_key", "left")
    found = found.withColumn("first_id", F.when(F.col("n") > 0, F.coalesce("first_id", "id")).otherwise(F.col("id")))
    root = F.coalesce("root", "first_id")
    return found.join(roots, found["first_id"] == roots["node"], "left").select(
        "id", F.col("n").alias("n_shingles"), root.alias("component_id"), (root == F.col("id")).alias("kept"))


def without_near_copies(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that are kept: one document of each group of near copies."""
    keyed = docs.withColumn("__key", document_key(docs, id_col, text_col))
    kept = near_duplicate_groups(keyed, "__key", text_col, width, percent).where("kept").select(F.col("id").alias("__id"))
    return keyed.join(kept.hint("merge"), F.col("__key") == F.col("__id"), "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their two-word shingles."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"), "doc_id", "text", width=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
