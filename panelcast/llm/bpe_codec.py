"""Byte-level BPE encoding and decoding of whole texts.

The distinct words of a block of texts go into a trie of their bytes. The encoding of a
prefix ends in exactly one token that is a suffix of the prefix and may follow the last
token of what stands before it, so one number for each trie node, the last token, holds
the encodings of all prefixes. A depth-first walk carries these numbers down, and a
prefix that many words share is encoded once.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.tables import bound_batches, read_table

#: How byte-level BPE cuts a text into words.
WORDS = r""" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
#: Characters of text whose new words are put into one trie.
BLOCK_CHARS = 1 << 18
#: Words after which a worker forgets the encodings that it has not used since it last did so.
KNOWN_WORDS = 200_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1
    characters for themselves, the other bytes for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class BpeCodec:
    """Encoder and decoder for the contents of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters, model = _byte_letters(), spec["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        self.ids = {b: i for i, b in self.token_bytes.items()}
        self.merges = {(vocab[a], vocab[b]): n for n, (a, b) in enumerate(merges)}
        # The pieces at either end of a token, from the single byte up, each with the rank
        # of the merge that takes it in. Tokens that no merge reaches never occur.
        self.left_edge: dict[int, list] = {i: [] for i, b in self.token_bytes.items() if len(b) == 1}
        self.right_edge: dict[int, list] = {i: [] for i in self.left_edge}
        for (left, right), rank in self.merges.items():
            token = self.ids[self.token_bytes[left] + self.token_bytes[right]]
            if left in self.left_edge and right in self.left_edge and self._apart(left, right, rank):
                self.left_edge[token] = [*self.left_edge[left], (left, rank)]
                self.right_edge[token] = [*self.right_edge[right], (right, rank)]
        self.ids = {b: i for b, i in self.ids.items() if i in self.left_edge}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.sizes = {i: len(b) for b, i in self.ids.items()} | {-1: 0}
        self.packed = {i: array("i", [i]).tobytes() for i in self.ids.values()}
        self.words = regex.compile(WORDS)
        self.between_words = regex.compile(r"(?<=\S)(?= \S)")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.apart = lru_cache(KNOWN_WORDS)(self._apart)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _apart(self, before: int, token: int, until: float = float("inf")) -> bool:
        """Whether two tokens side by side stay two, up to the merge of rank ``until``.

        They grow from single bytes by merges of rising rank. At each moment one piece of
        either touches the other; if these two merge before one of them is taken in by its
        own token, the pair does not survive. Of equal merges the left one goes first.
        """
        left, right = [*self.right_edge[before], (before, until)], [*self.left_edge[token], (token, until)]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            rank = self.merges.get((a, b), until)
            if rank < a_until and rank <= b_until:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if j == len(right) - 1 or i < len(left) - 1 and a_until <= b_until:
                i += 1
            else:
                j += 1

    def _longer_token(self, word: bytes, n: int, last: list[int]) -> int:
        """Last token of the encoding of word[:n] if it takes in more than the last token
        of the prefix before grown by one byte."""
        for start in range(n - 2 - self.sizes[last[n - 1]], max(-1, n - self.longest - 1), -1):
            token = self.ids.get(word[start:n])
            if token is not None and (start == 0 or self.apart(last[start], token)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def learn(self, words: set[str]) -> None:
        """Encode new words by one depth-first walk over their trie.

        Sorted words are a trie in depth-first order: each one branches off its
        predecessor's path where their common prefix ends. ``last`` holds the last tokens
        of the prefixes on the path, so a word starts from what it shares.
        """
        ids, sizes, apart, packed = self.ids, self.sizes, self.apart, self.packed
        path, last = b"", [-1]
        for text in sorted(words):
            word = text.encode()
            shared = 0
            for x, y in zip(path, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:]
            for n in range(shared + 1, len(word) + 1):
                # Only one token fits, so the likely ones go first: the last token grown by
                # the new byte, then shorter ones.
                for start in range(n - 1 - sizes[last[-1]], n):
                    token = ids.get(word[start:n])
                    if token is not None and (start == 0 or apart(last[start], token)):
                        break
                else:
                    token = self._longer_token(word, n, last)
                last.append(token)
            path = word
            tokens, n = [], len(word)
            while n:
                tokens.append(packed[last[n]])
                n -= sizes[last[n]]
            self.known[text] = b"".join(tokens[::-1])

    def _pieces(self, text: str) -> Iterator[str]:
        """The text in pieces of bounded length that end between two words."""
        at = 0
        while len(text) - at > BLOCK_CHARS and (cut := self.between_words.search(text, at + BLOCK_CHARS)):
            yield text[at:cut.start()]
            at = cut.start()
        yield text[at:]

    def encode_block(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.specials.split(t) if self.specials else [t] for t in texts]
        words = [self.words.findall(parts[0]) for parts in split]
        for found, parts in zip(words, split, strict=True):
            for special, part in zip(parts[1::2], parts[2::2], strict=True):
                found.append(special)
                found.extend(self.words.findall(part))
        if len(self.known) > KNOWN_WORDS:
            self.earlier, self.known = self.known, {}
        self.known.update({t: array("i", [i]).tobytes() for t, i in self.special.items()})
        new = set(chain.from_iterable(words)).difference(self.known)
        again = new & self.earlier.keys()
        self.known.update({w: self.earlier[w] for w in again})
        self.learn(new - again)
        look = self.known.__getitem__
        return [np.frombuffer(b"".join(map(look, w)), dtype=np.int32) for w in words]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; no ids for None."""
        block: list[str] = []
        size = 0
        for t in texts:
            t = t or ""
            if len(t) > BLOCK_CHARS:
                yield from self.encode_block(block)
                block, size = [], 0
                # A special token holds no space, so no cut falls into one.
                yield np.concatenate([self.encode_block([p])[0] for p in self._pieces(t)])
                continue
            block.append(t)
            size += len(t)
            if size > BLOCK_CHARS:
                yield from self.encode_block(block)
                block, size = [], 0
        yield from self.encode_block(block)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> BpeCodec:
    return BpeCodec(tokenizer_json)


def tokenizer_file(path: str | None = None) -> str:
    """Contents of the tokenizer file; by default byte_bpe_50k.json in TOKENIZER_DIR. They
    travel to the executors with the job, which need no copy of the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def tokenized_documents(docs: DataFrame, text_col: str = "text", path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text``, the tokens of each text and what
    they decode to; columns of these names are replaced. A null or empty text has no tokens
    and an empty text. Strings of special tokens in a text become the special tokens.

    One function encodes and decodes, so a task needs one worker that holds the vocabulary,
    and rows leave it in blocks of bounded size. Equal texts in neighbouring rows, such as the
    copies that a source mix takes, are encoded once."""
    bound_batches(docs.sparkSession)
    contents = tokenizer_file(path)
    docs = docs.drop("token_ids", "decoded_text")
    names, at = [*docs.columns, "token_ids", "decoded_text"], docs.columns.index(text_col)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(contents)

        def coded(rows: pa.RecordBatch, ids: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            texts: list[str] = []
            for k, x in enumerate(ids):
                texts.append(texts[-1] if k and x is ids[k - 1] else codec.decode(x.tolist()))
            return pa.RecordBatch.from_arrays([*rows.columns, tokens, pa.array(texts, pa.string())], names=names)

        for b in batches:
            done, size, block = 0, 0, []
            runs = [(text, len(list(same))) for text, same in groupby(b.column(at).to_pylist())]
            for (_, copies), ids in zip(runs, codec.encode(text for text, _ in runs), strict=True):
                for _ in range(copies):
                    block.append(ids)
                    size += len(ids)
                    if size > BLOCK_CHARS:
                        yield coded(b.slice(done, len(block)), block)
                        done, size, block = done + len(block), 0, []
            yield coded(b.slice(done), block)

    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded_text", T.StringType())])
    return docs.mapInArrow(code, schema)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document and digests of its ids and of the text they decode to."""
    docs = tokenized_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
