import math
import random
import re
from collections import Counter

import pytest

from panelcast.llm import lexical_search
from panelcast.llm.lexical_search import best_documents_per_item, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {a: a + 32 for a in range(65, 91)}


def by_all_scores(docs, items, k):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 25 + (75 * sum(c.values()) * n_docs) // n_terms
            s = sum(q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t, q in Counter(TERM.findall((text or "").translate(LOWER))).items() if t in c)
            if s > 0:
                scores.append((-s, i is None, i or 0, i))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.fixture
def texts():
    """Made-up documents of very different lengths, with copies, and queries taken from them."""
    r = random.Random(4)
    word = lambda: f"w{int(r.paretovariate(0.6)) % 900}"
    docs = [(i, " ".join(word() for _ in range(int(r.paretovariate(0.7)) * 3 % 2000))) for i in range(1500)]
    docs += [(5000 - i, docs[3][1]) for i in range(300)]
    items = [(j, " ".join(docs[j * 29 + 1][1].split()[:40]) + " w1 w1") for j in range(40)]
    return docs, items


@pytest.mark.parametrize("first_round, pairs, block", [(20_000, 4_000_000, 20_000), (20, 30_000, 200)])
def test_equals_the_scores_of_all_pairs(spark, texts, monkeypatch, first_round, pairs, block):
    monkeypatch.setattr(lexical_search, "FIRST_ROUND", first_round)
    monkeypatch.setattr(lexical_search, "_PAIRS", pairs)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    docs, items = texts
    got = ranked_documents(spark.createDataFrame(docs, "d long, t string"), "d", "t", spark.createDataFrame(items, "i long, q string"), "i", "q", 5)
    assert sorted(map(tuple, got.collect()), key=str) == by_all_scores(docs, items, 5)


def test_odd_texts_and_clashing_columns(spark, tmp_path):
    docs = [(3, "Ärger-im BÜRO 42", "x"), (1, "ärger im büro", "x"), (2, None, "x"), (4, "", "x"), (None, "im Ärger", "x"), (5, "?!", "x"),
            (6, "one two", "x"), (6, "one two", "x"), (7, "ONE" + " filler" * 300_000, "x")]
    items = [(9, "Ärger im"), (8, None), (7, "--"), (6, "two"), (None, "one"), (6, "two")]
    spark.createDataFrame(docs, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/a/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/a/benchmark.parquet")
    got = best_documents_per_item(spark, f"{tmp_path}/a")
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == by_all_scores([d[:2] for d in docs], items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "d long, t string"), spark.createDataFrame([(1, "a")], "i long, q string")
    assert ranked_documents(docs.limit(0), "d", "t", items, "i", "q", 3).collect() == []
    assert ranked_documents(docs, "d", "t", items.limit(0), "i", "q", 3).collect() == []
