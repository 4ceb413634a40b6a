"""Tokenizers against their libraries, languages on held-out rows, search and URL lists."""

import hashlib
import os
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from panelcast.llm import vector_search
from panelcast.llm.bpe_codec import document_token_digests, tokenized_documents
from panelcast.llm.language_id import document_languages, language_profiles, predicted_language
from panelcast.llm.pipeline_stages import drop_unreadable_languages
from panelcast.llm.token_counts import token_count, unigram_vocabulary
from panelcast.llm.url_filter import judged_captures
from panelcast.llm.vector_search import nearest_embeddings, top_inner_products

# Made-up odd texts: white space, special tokens, several scripts, one very long word.
ODD = ["", None, "  a\n\n b ", "<|endoftext|>x<|endoftext|>", "don't 日本語 \U0001f600 é²Ⅳ", "a" * 3000, " " * 300 + "x", "word " * 300_000]


def test_bpe_equals_the_tokenizers_library_and_decodes(documents, sf001, spark):
    stored = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    texts = ODD + stored
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in tokenized_documents(documents([(i, t, None, None) for i, t in enumerate(texts)])).toLocalIterator():
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == library.encode(text, add_special_tokens=False).ids
        assert r["decoded_text"] == text


def test_token_counts_equal_the_unigram_tokenizer(documents):
    vocabulary = unigram_vocabulary()
    pieces = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)] + list(vocabulary)
    library = Tokenizer(models.Unigram(pieces, 0, True))
    texts = [t for t in ODD if "<" not in (t or "")] + ["the theatre then", "aaaa bbbb", "x\ty"]
    found = documents([(i, t, None, None) for i, t in enumerate(texts)]).select("doc_id", token_count(F.col("text"), vocabulary).alias("n"))
    for r in found.collect():
        text = texts[r["doc_id"]]
        assert r["n"] == (len(library.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(truth, "doc_id").collect()
    assert len(found) > 100
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97


def test_texts_without_letters_have_no_language(documents):
    docs = documents([(1, "the cat", "en", None), (2, "le chat", "fr", None), (3, "12 !?", None, None), (4, None, "en", None), (5, "", None, None)])
    profiles = language_profiles(docs, "text", "lang")
    found = {r["doc_id"]: r["p"]["lang"] for r in docs.select("doc_id", predicted_language(F.col("text"), profiles).alias("p")).collect()}
    assert found == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und"}


def test_documents_with_letters_stay_when_no_language_is_given(documents, spark):
    docs = documents([(1, "the cat", None, "s"), (2, "12 !?", None, "s"), (3, None, None, "s"), (4, "le chat", None, None)])
    kept = drop_unreadable_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, None), (4, None)]


def test_search_equals_all_products_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 10, size=(400, 6))
    vectors[100:200] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None)]
    found = top_inner_products(spark.createDataFrame(rows, "n long, v array<double>"), "n", "v", F.col("n") % 50 == 0, 5)
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in found.collect()}
    for q in range(0, 400, 50):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, score[i]) for i in best]
    assert len(got) == 40


def test_search_over_many_cells_and_blocks(spark, monkeypatch):
    for name, value in {"CELL_QUERIES": 10, "QUERY_BLOCK": 4, "DATA_BLOCK": 150, "MOST_SCORES": 64}.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(4)
    centres = rng.integers(-400, 400, size=(12, 5))
    vectors = centres[rng.integers(0, 12, size=900)] + rng.integers(-5, 6, size=(900, 5))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    found = top_inner_products(spark.createDataFrame(rows + rows[::7], "n long, v array<double>").repartition(5), "n", "v", F.col("n") % 6 == 0, 5)
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in found.collect()}
    for q in range(0, 900, 6):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, score[i]) for i in best]
    assert len(got) == 750


def test_stored_embeddings_are_searched_in_steps_without_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(120, 4)))]
    odd = [(200, None), (250, [1.0, None, 9.0, 9.0]), (300, [float("nan")] * 4), (301, [float("inf"), 1.0, 1.0, 1.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = np.floor(np.array([v for _, v in rows], dtype=np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in (0, 50, 100):
        score = steps @ steps[q]
        best = [i for i in np.lexsort((np.arange(120), -score)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(score[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in nearest_embeddings(spark, str(tmp_path)).collect()} == want


def test_search_counts_repeated_rows_once(spark):
    # Queries, neighbours and rows without an id are there several times, one id with two vectors.
    rows = [(0, [9.0, 0.0])] * 4 + [(i, [float(9 - i), 1.0]) for i in range(1, 8) for _ in range(3)] + [(7, [8.0, 0.0])] + [(None, [5.0, 0.0])] * 3
    found = top_inner_products(spark.createDataFrame(rows, "n long, v array<double>").repartition(3), "n", "v", F.col("n") == 0, 6).collect()
    assert sorted((r["rank"], r["id"], r["score"]) for r in found) == [
        (1, 1, 72), (2, 7, 72), (3, 2, 63), (4, 3, 54), (5, 4, 45), (6, None, 45)]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = spark.createDataFrame([("bad.org", day(5), True), ("bad.org", day(9), False), ("x.bad.org", day(7), True), (None, day(1), True)],
                                    "domain string, dated timestamp, listed boolean")
    asked = [("http://BAD.org/a", 4, None), ("http://u@bad.org:80?x", 5, "bad.org"), ("https://y.x.bad.org.", 8, "x.bad.org"),
             ("http://y.bad.org", 9, None), ("http://notbad.org", 6, None), (None, 6, None), ("no url", 6, None), ("http://bad.org", None, None)]
    captures = spark.createDataFrame([(i, u, d and day(d)) for i, (u, d, _) in enumerate(asked)], "n int, url string, fetched_at timestamp")
    found = {r["n"]: r["listed_domain"] for r in judged_captures(captures, entries).collect()}
    assert found == {i: want for i, (_, _, want) in enumerate(asked)}


def test_captures_equal_a_walk_through_the_entries(spark):
    rng = np.random.default_rng(6)
    names = ["a.org", "b.a.org", "c.b.a.org", "org", "d.net"]
    at = lambda: datetime(2024, 1, 1) + timedelta(hours=int(rng.integers(0, 240)))
    entries = [(names[rng.integers(0, 5)], at(), bool(rng.integers(0, 2))) for _ in range(60)]
    captures = [(i, f"https://{names[rng.integers(0, 5)]}/p", at()) for i in range(400)]

    def listed(host, when):
        labels = host.split(".")
        for k in range(len(labels)):
            domain = ".".join(labels[k:])
            past = [(dated, on) for d, dated, on in entries if d == domain and dated <= when]
            if past and max(past)[1]:
                return domain

    frame = spark.createDataFrame(captures, "n int, url string, fetched_at timestamp").withColumn("listed_domain", F.lit("old"))
    made = spark.createDataFrame(entries, "domain string, dated timestamp, listed boolean")
    found = {r["n"]: r["listed_domain"] for r in judged_captures(frame, made).collect()}
    assert found == {i: listed(u[8:-2], t) for i, u, t in captures}
    assert judged_captures(frame.where("n < 0"), made).count() == 0
    assert judged_captures(frame, made.where("listed is null")).where("listed_domain is null").count() == 400


def test_copies_side_by_side_keep_their_tokens(documents):
    texts = ["two words"] * 3 + [None, "", "x", "x"]
    rows = tokenized_documents(documents([(i, t, None, None) for i, t in enumerate(texts)]).coalesce(1)).collect()
    assert [r["decoded_text"] for r in rows] == [t or "" for t in texts]
    assert [len(r["token_ids"]) for r in rows] == [2, 2, 2, 0, 0, 1, 1]


def test_stored_documents_give_token_digests(documents, spark, tmp_path):
    texts = ["", None, "some words, and more", "some words, and more", "é"]
    documents([(i, t, None, None) for i, t in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for r in document_token_digests(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_the_language_stage_reads_each_text_once(documents, spark):
    docs = documents([(1, "the cat", "en", "s"), (2, "12", None, "s")])
    plan = drop_unreadable_languages(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_token_columns_replace_older_ones_and_an_empty_table_stays_empty(documents):
    docs = documents([(1, None, None, None), (2, "", None, None), (2, "two words", None, None)]).withColumn("token_ids", F.lit("old"))
    rows = tokenized_documents(docs).orderBy("doc_id", "text").collect()
    assert [(r["doc_id"], len(r["token_ids"]), r["decoded_text"]) for r in rows] == [(1, 0, ""), (2, 0, ""), (2, 2, "two words")]
    assert tokenized_documents(docs.where("doc_id > 2")).count() == 0
