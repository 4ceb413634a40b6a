"""Token counts under a unigram vocabulary, without building the tokens.

The unigram tokenizer cuts a text into the pieces with the largest sum of scores. An
Aho-Corasick automaton lists every vocabulary piece that ends at a position; dynamic
programming over the positions carries the best score and the number of pieces, and
nothing else. Of equal scores the longest last piece wins, as in the tokenizer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import bound_batches, read_table

SPACE = "▁"
#: Below the lowest score of the vocabulary by this much: a character without a piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker remembers.
KNOWN_WORDS = 100_000
#: Characters of a long text that are cut into words at a time.
STEP = 1 << 17


def unigram_vocabulary(path: str | None = None) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a SentencePiece file; by default piece_bpe_32k.model in
    TOKENIZER_DIR. Control, unknown and byte pieces never match text and are left out."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = (i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)))
    return tuple((sp.id_to_piece(i), sp.get_score(i)) for i in plain)


class PieceCounter:
    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(s for _, s in vocabulary) - UNKNOWN_PENALTY
        # No piece holds a space after another character, so the best cut of a text is
        # made of the best cuts of its words, each with the spaces before it.
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p, _ in vocabulary)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, int] = {}

    def viterbi(self, word: str) -> int:
        """Pieces in the best cut. A character without a piece counts its UTF-8 bytes."""
        score, count = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        ends = self.matches.iter(word)
        end, match = next(ends, (len(word), None))
        for n in range(1, len(word) + 1):
            best, pieces, single = None, 0, False
            while end == n - 1:  # longest match first
                size, s = match
                s += score[n - size]
                if best is None or s > best:
                    best, pieces = s, count[n - size] + 1
                single = single or size == 1
                end, match = next(ends, (len(word), None))
            if not single and (best is None or score[n - 1] + self.unknown > best):
                best, pieces = score[n - 1] + self.unknown, count[n - 1] + len(word[n - 1].encode())
            score[n], count[n] = best, pieces
        return count[len(word)]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.words_apart:
            return self.viterbi(text)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        total, at = 0, 0
        while at < len(text):
            end = at + STEP
            while end < len(text) and not (text[end] == SPACE != text[end - 1]):
                end += 1
            words = self.words.findall(text, at, end)
            for w in set(words).difference(self.known):
                self.known[w] = self.viterbi(w)
            total += sum(map(self.known.__getitem__, words))
            at = end
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(vocabulary)


def token_count(text: Column, vocabulary: tuple[tuple[str, float], ...]) -> Column:
    """Number of unigram tokens of a text as long; 0 for a null or empty one. A space is
    put before the text and spaces are kept, as SentencePiece does."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram tokens and characters of every document, to plan a training budget."""
    bound_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text"), unigram_vocabulary()).alias("n_tokens"),
                       F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
