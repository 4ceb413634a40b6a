"""Shuffled shards and source mixing."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from panelcast.llm.sharding import record_bytes, shuffled_document_shards, shuffled_shards
from panelcast.llm.source_mix import mixed_documents, sampled_copies


def _shards(docs, **how):
    return shuffled_shards(docs, "doc_id", record_bytes(F.col("text")), 4, **how)


def test_shards_are_even_gapless_and_repeatable(documents):
    docs = documents([(i, "x" * (i % 50), None, "s") for i in range(203)] + [(7, None, None, None)] * 2)
    rows = _shards(docs, bucket_bytes=500).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, _shards(docs, bucket_bytes=500).collect()))
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert order != sorted(order)


def test_rows_that_share_an_id_are_scattered(documents):
    docs = documents([(None if i % 2 else 1, f"text {i}", None, "s") for i in range(400)]).withColumn("shard", F.lit("old"))
    rows = _shards(docs, bucket_bytes=200).collect()
    assert sorted(r["text"] for r in rows) == sorted(f"text {i}" for i in range(400))
    assert all(20 < sum(r["doc_id"] == 1 for r in rows if r["shard"] == s) < 80 for s in range(4))
    # Many buckets share a task.
    assert _shards(docs, bucket_bytes=20).rdd.getNumPartitions() < 60


def test_stored_documents_give_shard_rows(documents, spark, tmp_path):
    texts = ["", None, "é", "plain"] * 20
    documents([(i, t, None, None) for i, t in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = shuffled_document_shards(spark, str(tmp_path)).collect()
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "rows", None)
    per_shard = Counter(r["shard"] for r in rows)
    assert sorted(r["doc_id"] for r in rows) == list(range(80)) and set(per_shard) == set(range(24)) and set(per_shard.values()) == {3, 4}


def test_shards_of_an_empty_table(documents):
    assert _shards(documents([])).collect() == []


def _targets(sizes, weights, share, most):
    """Share out by weight; cut at the cap; share the excess again until none is above."""
    target, left = {}, dict(zip(sizes, weights, strict=True))
    while left:
        level = (share * sum(sizes.values()) - sum(target.values())) / sum(left.values())
        full = [s for s, w in left.items() if w * level > most * sizes[s]]
        if not full:
            return target | {s: w * level for s, w in left.items()}
        for s in full:
            target[s] = most * sizes[s]
            del left[s]
    return target


def test_mix_meets_the_targets(documents):
    texts = {"a": ["w " * (i % 9) for i in range(300)], "b": ["w " * (i % 31) for i in range(500)], "c": ["w"] * 900, None: [None, "w w", ""]}
    rows = [(i, t, None, s) for i, (s, t) in enumerate((s, t) for s, ts in texts.items() for t in ts)]
    found = sampled_copies(documents(rows), "doc_id", "text", "source").collect()
    sizes = {s: sum((t or "").count("w") for t in ts) for s, ts in texts.items()}
    want = _targets(sizes, [5, 2, 1, 5], 1.5, 2)
    for s in texts:
        own = [r for r in found if r["source"] == s]
        assert abs(own[0]["target"] - want[s]) < 1e-6 * want[s]
        assert abs(sum(r["size"] * r["copies"] for r in own) - want[s]) <= 2 * max(r["size"] for r in own)
        assert all(0 <= r["copies"] <= 2 for r in own)
    mix = Counter(r["doc_id"] for r in mixed_documents(documents(rows), "doc_id", "text", "source").collect())
    assert mix == Counter({r["id"]: r["copies"] for r in found if r["copies"]})


def test_mix_takes_rows_without_an_id(documents):
    docs = documents([(None, f"text {i}", None, "s") for i in range(40)] + [(1, "text", None, "s")])
    taken = Counter(r["text"] for r in mixed_documents(docs, "doc_id", "text", "source", weights=(1,), share=2).collect())
    assert set(taken.values()) == {2} and len(taken) == 41


def test_mix_of_an_empty_table(documents):
    assert sampled_copies(documents([]), "doc_id", "text", "source").collect() == []
