"""Chat transcripts from the event log of a chat service.

Replies are streamed: a log holds the pieces of each message, later edits and regenerated
replies. Events are dealt by message, so one long conversation spreads over many tasks, and
folded in order of their sequence numbers into the text that stood in the end. Only these
final messages come together by conversation, where they are put into a chat template.

The template marks each turn as ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break. A text that holds a control string of a common chat model is escaped, so
that no tokenizer reads it as control and it can be had back exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: What follows a backslash in an escaped text: a dot for the backslash itself, a comma in the
#: midst of a control string, and n for a line break in a role.
_BACKSLASH, _INSIDE, _LINE = "\\.", "\\,", "\\n"


def escaped(text: Column) -> Column:
    """The text without control strings; ``unescaped`` gives it back."""
    apart = lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + _INSIDE + c[1:]))
    return reduce(apart, CONTROLS, F.replace(text, F.lit("\\"), F.lit(_BACKSLASH)))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(_INSIDE), F.lit("")), F.lit(_BACKSLASH), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """``conversation, message, place, role, text``: what each message said in the end.

    ``events`` has the columns conversation, message, seq, event, role and text. Events named
    ``edit`` or ``regenerate`` replace what the message said before, all others add to it.
    ``place`` is the first sequence number of the message, ``role`` that of its first event
    with a role. A null text adds nothing. Of events with one number, those with the smaller
    text come first; events without a number come last. An event that is logged several times
    counts each time.
    """
    event = F.struct(F.col("seq").isNull().alias("late"), "seq", F.coalesce("text", F.lit("")).alias("text"),
                     F.coalesce(F.col("event").isin("edit", "regenerate"), F.lit(False)).alias("anew"), "role")
    log = events.groupBy("conversation", "message").agg(F.array_sort(F.collect_list(event)).alias("log"), F.min("seq").alias("place"))
    restarts = F.transform("log", lambda e, i: F.when(e["anew"], i + 1).otherwise(1))
    standing = F.slice("log", F.array_max(restarts), F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return log.select("conversation", "message", "place", F.get(roles, F.lit(0)).alias("role"),
                      F.array_join(F.transform(standing, lambda e: e["text"]), "").alias("text"))


def formatted_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conversation, parts``: each conversation as one text, cut where its loss mask changes.

    ``parts`` are structs of ``text`` and ``trained``; joined, the texts are the transcript. A
    model learns from the parts that are ``trained``: the texts of ``trained_role``, without
    the marks around them. Messages are ordered by ``place``, null last, then by role and
    text; repeated ones stay. A null role or text counts as empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(_LINE)), F.lit("\n"))
    turn = F.struct(F.col("place").isNull().alias("late"), "place", head.alias("head"), escaped(text).alias("text"), (role == trained_role).alias("trained"))
    part = lambda t, trained: F.struct(t.alias("text"), trained.alias("trained"))
    parts = lambda t: F.array(part(t["head"], F.lit(False)), part(t["text"], t["trained"]), part(F.lit(END), F.lit(False)))
    return (messages.groupBy("conversation").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conversation", F.flatten(F.transform("turns", parts)).alias("parts")))


def transcript(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def trained_text(parts: Column) -> Column:
    """The texts under the loss mask as they were written, one after the other."""
    return unescaped(F.array_join(F.transform(F.filter(parts, lambda p: p["trained"]), lambda p: p["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a transcript, as an array of structs."""
    inside = F.substring(formatted, len(START) + 1, F.length(formatted) - len(START + END))
    turns = F.split(inside, "\\Q" + END + START + "\\E", -1)
    role = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(turns, lambda t: F.struct(unescaped(F.replace(role(t), F.lit(_LINE), F.lit("\n"))).alias("role"),
                                                 unescaped(F.substring(t, F.length(role(t)) + 2, F.length(t))).alias("text")))


def transcript_digests(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log and read them back: number of turns, hash of
    all roles and texts, size and hash of the text to learn from, and length of the transcript."""
    chats = formatted_conversations(final_messages(events)).select("conversation", transcript("parts").alias("chat"), trained_text("parts").alias("loss"))
    turns = chats.select("conversation", "chat", "loss", read_turns(F.col("chat")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    size = lambda c: F.length(c).cast("long")
    return turns.select(F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        size("loss").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), size("chat").alias("formatted_chars"))
