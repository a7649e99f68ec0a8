"""Byte-pair encoding and decoding of whole texts, exact to the merge order of a tokenizer file.

Greedy merging is replaced by dynamic programming over prefixes. For every prefix of a word there
is exactly one token that its encoding ends with: the vocabulary entry that is a suffix of the
prefix and that can stand next to the last token of what comes before it. An Aho-Corasick automaton
(a suffix automaton over the vocabulary) lists the suffix matches, a pair test decides whether two
tokens can be neighbours, and following the stored last tokens backwards gives the ids.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm.texts import load_documents, tokenizer_file

# Stands for the end of a word inside the automaton; byte-level pieces never hold a line feed.
WORD_END = "\n"
NEVER = 1 << 60
# Stands before the first token of a word; every token can follow it.
START = -1
# Characters that str.split() takes for white space and the tokenizer's \s doesn't.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
UNSPLIT = re.compile("[^" + "".join(map(chr, WHITE_SPACE)) + "]+")
# Up to here every letter is its own normal form and its lower case is one letter, but for the dotted capital I.
LATIN_END, DOTTED_I = "\u0250", "\u0130"
# Longer chunks (text without white space) are encoded but not remembered.
REMEMBERED_CHARS = 64
# Chunks that a worker process remembers, at about 200 bytes each. Fewer save memory and cost time.
REMEMBERED_CHUNKS = 900_000


def byte_alphabet() -> dict[int, int]:
    """The letter that stands for each byte: printable Latin-1 letters for themselves, the others from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class Remembered(dict):
    """What a function makes of a key, remembered unless the key is a long text; starts anew at ``limit`` entries."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        made = self.make(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= self.limit:
                self.clear()
            self[key] = made
        return made


class BpeCodec:
    """Encodes and decodes by a tokenizers JSON file with word-end suffixes and a byte-level alphabet."""

    def __init__(self, spec: str, remembered: int = REMEMBERED_CHUNKS // 2):
        tokenizer, parsed = Tokenizer.from_str(spec), json.loads(spec)
        model = parsed["model"]
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.word_pattern = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.token_of = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        suffix = model["end_of_word_suffix"] or ""

        def inner(token: str) -> str:
            return token[: -len(suffix)] + WORD_END if suffix and token.endswith(suffix) else token

        vocab = {inner(t): i for t, i in model["vocab"].items()}
        self.word_end = WORD_END if suffix else ""
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocab[inner(left)], vocab[inner(right)]
            self.rank[pair] = rank
            parts[vocab[inner(left) + inner(right)]] = (*pair, rank)
        self.parts = parts
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.edges = Remembered(self.edge, 200_000)
        self.neighbours = Remembered(self.can_follow, 1_000_000)
        self.word_ids = Remembered(self.encode_word, remembered)

    def edge(self, place: tuple[int, int]) -> list[tuple[int, int]]:
        """The pieces that ever stood at one edge of a token while it was merged (side 0: left, 1: right),
        each with the rank of the merge that swallowed it."""
        token, side = place
        edge, swallowed = [(token, NEVER)], NEVER
        while token in self.parts:
            swallowed = self.parts[token][2]
            token = self.parts[token][side]
            edge.append((token, swallowed))
        return edge

    def can_follow(self, pair: tuple[int, int]) -> bool:
        """False if merging would have joined pieces across the border of the two tokens: some pair of
        edge pieces has a merge that comes before either piece was swallowed. Of equal merges the
        leftmost goes first, so a tie is lost by the left token's piece and won by the right one's."""
        left, right = pair
        before_border, behind_border = self.edges[left, 1], self.edges[right, 0]
        for a, left_until in before_border:
            for b, right_until in behind_border:
                rank = self.rank.get((a, b))
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one pre-tokenized word, as a tuple, which garbage collection needn't walk through when remembered."""
        word += self.word_end
        neighbours = self.neighbours
        last = [None] * len(word) + [START]  # index -1 is the empty prefix
        length_of = last[:]
        for end, (length, token) in self.automaton.iter(word):  # longest first
            # Some token must be the last one, so a single letter needs no test once all longer ones failed.
            if last[end] is None and (length == 1 or neighbours[last[end - length], token]):
                last[end], length_of[end] = token, length
        ids, at = [], len(word) - 1
        while at >= 0:
            ids.append(last[at])
            at -= length_of[at]
        return tuple(ids[::-1])

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a stretch of text without white space."""
        if self.special_split and "<" in chunk and len(parts := self.special_split.split(chunk)) > 1:
            return [i for p in parts if p for i in ([self.special[p]] if p in self.special else self.encode_chunk(p))]
        return [i for word in self.words(chunk) for i in self.word_ids[word]]

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk, normalized and spelled in the byte alphabet. Latin letters take a short
        way with the same result as the library's own steps."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        if not chunk or max(chunk) >= LATIN_END or DOTTED_I in chunk:
            return [w for w, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(chunk))]
        lower = chunk.lower()
        if lower.isascii() and lower.isprintable():
            return self.word_pattern.findall(lower)
        return [w.encode().decode("latin-1").translate(self.letters) for w in self.word_pattern.findall(lower)]

    def encode(self, text: str) -> list[int]:
        return [i for chunk in chunks(text) for i in self.encode_chunk(chunk)]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.token_of.__getitem__, ids))


def chunks(text: str) -> list[str]:
    """The stretches between white space, as the tokenizer sees it."""
    return UNSPLIT.findall(text) if any(c in text for c in SEPARATOR_CONTROLS) else text.split()


@lru_cache(maxsize=2)
def codec(spec: str, remembered: int = REMEMBERED_CHUNKS // 2) -> BpeCodec:
    """One codec for each worker process, which remembers the ids of so many words."""
    return BpeCodec(spec, remembered)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _id_bytes(spec: str, remembered: int) -> Remembered:
    bpe = codec(spec, remembered // 2)
    return Remembered(lambda chunk: pack_ids(bpe.encode_chunk(chunk)), remembered)


def token_bytes(spec: str, text: str | None, remembered: int = REMEMBERED_CHUNKS) -> bytes:
    """A text's ids as little-endian unsigned 32-bit numbers."""
    return b"".join(map(_id_bytes(spec, remembered).__getitem__, chunks(text or "")))


@lru_cache(maxsize=2)
def _digest_parts(spec: str) -> Remembered:
    bpe = codec(spec)

    def make(chunk: str) -> tuple[bytes, bytes]:
        ids = bpe.encode_chunk(chunk)
        return " ".join(map(str, ids)).encode(), bpe.decode(ids).encode()

    return Remembered(make, 600_000)


def read_spec(path: str) -> str:
    """The tokenizer file's text, read once by the driver and shipped with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ids(text: Column, spark: SparkSession, tokenizer: str) -> Column:
    """Token ids of a text column as array<int>. A null text gives an empty array."""
    shared = spark.sparkContext.broadcast(read_spec(tokenizer))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.frombuffer(token_bytes(shared.value, t), "<u4").astype(np.int32) for t in texts], dtype=object)

    return encode(text)


def decoded_text(ids: Column, spark: SparkSession, tokenizer: str) -> Column:
    """The text that an array of token ids decodes to. A null array gives an empty text."""
    shared = spark.sparkContext.broadcast(read_spec(tokenizer))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in batches:
            yield pd.Series([codec(shared.value).decode(a if a is not None else []) for a in arrays], dtype=object)

    return decode(ids)


def round_trip_digests(text: Column, spark: SparkSession, tokenizer: str) -> Column:
    """Encode a text column and decode it again; per text the number of tokens and the SHA-256 of the
    ids (decimal, joined by a space) and of the decoded text. Ids and decoded text never leave the
    worker, so memory stays at one text. Null and empty texts have no tokens."""
    shared = spark.sparkContext.broadcast(read_spec(tokenizer))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _digest_parts(shared.value)
        for texts in batches:
            rows = []
            for t in texts:
                parts = [known[c] for c in chunks(t or "")]
                ids = b" ".join([p[0] for p in parts])
                rows.append((ids.count(b" ") + bool(ids), hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(b" ".join([p[1] for p in parts])).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    docs = load_documents(spark, sf_dir)
    made = docs.select("doc_id", round_trip_digests(F.col("text"), spark, tokenizer_file("word_bpe_49k.json")).alias("made"))
    return made.select("doc_id", "made.*")
