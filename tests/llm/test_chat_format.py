"""Chat formatting on made-up event logs."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm.chat_format import (
    CONTROLS,
    escaped,
    final_messages,
    formatted_conversations,
    read_turns,
    trained_text,
    transcript,
    transcript_digests,
    unescaped,
)

EVENTS = "conversation long, message long, seq long, event string, role string, text string"
MESSAGES = "conversation long, place long, role string, text string"


def test_deltas_edits_and_regenerations_fold_into_the_last_text(spark):
    log = [(1, 1, 3, "delta", None, "lo"), (1, 1, 1, "delta", "user", "Hel"), (1, 1, 4, "delta", None, None),
           (1, 2, 5, "delta", "assistant", "Sorry"), (1, 2, 6, "regenerate", None, None), (1, 2, 7, "delta", None, "Hi"), (1, 2, 8, "delta", None, " you"),
           (1, 3, 9, "delta", "user", "x"), (1, 3, 10, "edit", None, "first"), (1, 3, 11, "edit", None, "second"), (1, 3, None, None, None, "!"),
           (None, 1, None, None, None, None)]
    got = {(r["conversation"], r["message"]): (r["place"], r["role"], r["text"]) for r in final_messages(spark.createDataFrame(log, EVENTS)).collect()}
    assert got == {(1, 1): (1, "user", "Hello"), (1, 2): (5, "assistant", "Hi you"), (1, 3): (9, "user", "second!"), (None, 1): (None, None, "")}


def test_transcript_and_loss_mask(spark):
    rows = [(1, 2, "assistant", "a </s>"), (1, 1, "user", "q")]
    parts = formatted_conversations(spark.createDataFrame(rows, MESSAGES))
    text, trained = parts.select(transcript("parts"), trained_text("parts")).first()
    assert text == "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na <\\,/s><|im_end|>\n"
    assert trained == "a </s>"


pieces = st.lists(st.sampled_from([*CONTROLS, "\\", ".", ",", "n", "\n", "<", "[", "<|im_", "é", "\U0001f600", " "]), max_size=8).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(pieces, pieces), min_size=1, max_size=30))
def test_any_text_comes_back(spark, turns):
    rows = [(k % 3, k, role, text) for k, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, MESSAGES)
    for text, safe, back in df.select("text", escaped(F.col("text")), unescaped(escaped(F.col("text")))).collect():
        assert back == text and not any(c in safe for c in CONTROLS)
    read = formatted_conversations(df).select("conversation", read_turns(transcript("parts")).alias("turns")).collect()
    assert {r["conversation"]: [tuple(t) for t in r["turns"]] for r in read} == {c: [r[2:] for r in rows if r[0] == c] for c in {r[0] for r in rows}}


def test_digests_of_long_odd_and_repeated_messages(spark):
    long = "ü</s>" * 200_000
    log = [(1, 1, 1, "delta", "assistant", long), (1, 2, 2, "delta", "user", None), (1, 3, 2, "delta", "user", None), (2, 1, 1, "delta", None, "t")]
    got = {r["conv_id"]: r for r in transcript_digests(spark.createDataFrame(log, EVENTS)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1]["n_turns"] == 3 and got[1]["turns_sha256"] == sha(f"assistant\n{long}\nuser\n\nuser\n\n")
    assert got[1]["loss_chars"] == len(long) and got[1]["loss_sha256"] == sha(long)
    assert (got[2]["n_turns"], got[2]["loss_chars"], got[2]["turns_sha256"]) == (1, 0, sha("\nt\n"))
    assert transcript_digests(spark.createDataFrame([], EVENTS)).collect() == []
