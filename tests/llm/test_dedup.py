"""Exact, near and passage-level deduplication against brute-force versions."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import near_dedup, repeated_passages
from panelcast.llm.components import connected_components
from panelcast.llm.exact_dedup import duplicate_groups, without_copies
from panelcast.llm.near_dedup import near_duplicate_groups, without_near_copies
from panelcast.llm.repeated_passages import without_repeats
from panelcast.llm.suffix_sort import suffix_array

# Made-up texts: copies, null, empty, shorter and longer than a chunk.
TEXTS = ["same text", "same text", None, "", "other text", "same text", "x" * 5000, "x" * 5000, "x" * 4999 + "y"]


@pytest.mark.parametrize("primes", [(2147483647, 2147483629), (2, 3)])  # the small ones collide nearly always
def test_equal_texts_form_groups_even_when_fingerprints_collide(documents, primes):
    docs = documents([(i, t, None, None) for i, t in enumerate(TEXTS)])
    found = {r["id"]: r for r in duplicate_groups(docs, "doc_id", "text", chunk_bytes=1024, primes=primes).collect()}
    for i, t in enumerate(TEXTS):
        same = [k for k, u in enumerate(TEXTS) if (u or "") == (t or "")]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))
        assert bytes(found[i]["digest"]) == hashlib.sha256((t or "").encode()).digest()


def test_repeated_rows_are_one_document(documents):
    docs = documents([(1, "a", "en", "s"), (1, "a", "en", "s"), (2, "b", "en", "s")])
    assert sorted(r["doc_id"] for r in without_copies(docs, "doc_id", "text").collect()) == [1, 2]


@pytest.mark.parametrize("primes", [(2147483647, 2147483629), (2, 3)])
def test_copies_without_an_id(documents, primes):
    docs = documents([(i, t, None, None) for i, t in [(None, "alone"), (None, "twice"), (None, "twice"), (None, "given"), (4, "given"), (5, "other")]])
    found = duplicate_groups(docs, "doc_id", "text", primes=primes).collect()
    assert sorted(((r["id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found)) == [
        (0, 0, 1, True), (0, 0, 2, True), (0, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True)]
    assert sorted(r["text"] for r in without_copies(docs, "doc_id", "text").collect()) == ["alone", "given", "other", "twice"]


def test_near_copies_and_passages_without_an_id(documents):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(None, a), (None, a + " more"), (None, b), (7, b + " more"), (None, c), (None, None), (8, "lone")]
    docs = documents([(i, t, None, None) for i, t in rows])
    kept = [(r["doc_id"], r["text"]) for r in without_near_copies(docs, "doc_id", "text").collect()]
    assert len(kept) == 5 and set(kept) - {(None, a), (None, a + " more")} == {(7, b + " more"), (None, c), (None, None), (8, "lone")}
    found = near_duplicate_groups(docs, "doc_id", "text").collect()
    assert sorted((r["id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, False), (0, 0, True), (0, 0, True), (0, 0, True), (0, 7, False), (7, 7, True), (8, 8, True)]
    left = without_repeats(docs, "doc_id", "text").collect()
    assert sorted((r["id"] or 0, bytes(r["kept_text"]).decode()) for r in left) == [
        (0, ""), (0, ""), (0, ""), (0, " more"), (0, c), (7, " more"), (8, "lone")]


def test_near_copies_link_at_exactly_four_fifths(documents):
    words = [f"w{i}" for i in range(60)]
    rows = [(5, " ".join(words)), (3, " ".join(words[:49])), (4, " ".join(words[:48])), (9, "W0 " + " ".join(words[1:])),
            (10, None), (11, " \n"), (12, "one"), (13, "ONE"), (14, "é É")]
    found = near_duplicate_groups(documents([(i, t, None, None) for i, t in rows]), "doc_id", "text", width=2)
    # 59 pairs against 48 are 81 %; against 47 79.7 %, but 48 against 47 link.
    assert {r["id"]: r["component_id"] for r in found.collect()} == {5: 3, 3: 3, 4: 3, 9: 3, 10: 10, 11: 11, 12: 12, 13: 12, 14: 14}


def _linked_groups(texts, width, percent):
    """Least id that each text reaches over links, from all pairs of shingle sets."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + width]) for k in range(max(len(w) - width + 1, 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root)), [len(s) for s in sets]


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 6])  # with small blocks most buckets are crowded
def test_near_copies_equal_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    texts = [None, "", "one", "ONE", "one two"]
    for family in range(4):  # made-up texts: each family drifts away from its first text, word by word
        words = [f"f{family}w{i}" for i in range(90)]
        for n in range(40):
            own = list(words)
            for k in rng.choice(90, size=rng.integers(0, 9), replace=False):
                own[k] = f"new{n}x{k}"
            texts.append(" ".join(own))
            if n % 10 == 9:
                words = own
    found = {r["id"]: r for r in near_duplicate_groups(documents([(i, t, None, None) for i, t in enumerate(texts)]), "doc_id", "text", width=2).collect()}
    roots, sizes = _linked_groups(texts, 2, 80)
    assert {i: r["component_id"] for i, r in found.items()} == roots
    assert [found[i]["n_shingles"] for i in range(len(texts))] == sizes


def test_a_crowded_bucket_is_compared_with_its_centre_only(documents, monkeypatch):
    compared = []
    parts = near_dedup._crowded_parts

    def counted(*args):
        found, known = parts(*args)
        compared.append(found.count())
        return found, known

    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    monkeypatch.setattr(near_dedup, "_crowded_parts", counted)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[:i], "new", *words[i + 1:]]) for i in range(150)]
    found = near_duplicate_groups(documents([(i, t, None, None) for i, t in enumerate(texts)]), "doc_id", "text")
    assert {r["component_id"] for r in found.collect()} == {0}
    assert compared == [0]


def test_near_copies_of_an_empty_table_and_a_clashing_column(documents, spark):
    assert without_near_copies(documents([]), "doc_id", "text").count() == 0
    docs = spark.createDataFrame([(1, "a b c d e f", 7), (2, "a b c d e f", 8)], "doc_id long, text string, id long")
    assert [tuple(r) for r in without_near_copies(docs, "doc_id", "text").collect()] == [(1, "a b c d e f", 7)]


def test_components_reach_along_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: 1 for i in range(2, 41)} | {101: 100}


@pytest.mark.parametrize("text", ["", "a", "banana", "aaaaaa", "abababab", "mississippi", "cbacbacb"])
def test_suffix_array_equals_sorted_suffixes(text):
    symbols = [ord(c) for c in text] + [0]
    assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("windows", [repeated_passages.MOST_WINDOWS, 17])
def test_repeated_strings_are_removed_as_by_brute_force(documents, monkeypatch, windows):
    monkeypatch.setattr(repeated_passages, "MOST_WINDOWS", windows)  # few windows: texts are cut up
    n = 80
    passage = "".join(chr(97 + i * i % 23) for i in range(130))
    texts = ["start " + passage + " end", passage + "tail", "ab" * 90, "z" * n, "y" * (n - 1), None, "", "é" * 60, "lone" + passage[:n - 1]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + n] for t in data for k in range(len(t) - n + 1))
    found = {r["id"]: r for r in without_repeats(documents([(i, t, None, None) for i, t in enumerate(texts)]), "doc_id", "text", length=n).collect()}
    for i, t in enumerate(data):
        gone = {p for k in range(len(t) - n + 1) if seen[t[k:k + n]] > 1 for p in range(k, k + n)}
        assert bytes(found[i]["kept_text"]) == bytes(b for p, b in enumerate(t) if p not in gone)
        assert (found[i]["n_removed"], found[i]["n_spans"]) == (len(gone), sum(p - 1 not in gone for p in gone))


def test_a_line_before_ever_new_texts_is_never_sorted_as_a_whole(documents, monkeypatch):
    sort = repeated_passages.repeated_windows

    def bounded(runs, copies, length):
        assert sum(map(len, runs)) < 150_000
        return sort(runs, copies, length)

    monkeypatch.setattr(repeated_passages, "repeated_windows", bounded)
    # Made-up texts: a common line of 90 bytes between hexadecimal digests.
    line = "".join(chr(97 + i * i % 23) for i in range(90))
    new = [hashlib.sha512(str(i).encode()).hexdigest() for i in range(1500)]
    texts = [n + line + n[::-1] for n in new] + [new[0][-40:] + line + "!", new[1] + line + "?" * 90]
    n = 80
    seen = Counter(t[k:k + n] for t in texts for k in range(len(t) - n + 1))
    found = without_repeats(documents([(i, t, None, None) for i, t in enumerate(texts)]), "doc_id", "text", length=n)
    for r in found.collect():
        t = texts[r["id"]]
        gone = {p for k in range(len(t) - n + 1) if seen[t[k:k + n]] > 1 for p in range(k, k + n)}
        assert bytes(r["kept_text"]).decode() == "".join(c for p, c in enumerate(t) if p not in gone)
