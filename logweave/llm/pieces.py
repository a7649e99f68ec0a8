"""SentencePiece encoding and decoding of whole texts by merge rounds over flat arrays.

The new words of a batch lie behind one another in one array of symbols. In every round each word finds the
best-scored pair of neighbours (a segmented minimum over pair ranks), the leftmost such pair of every word is
merged at once, and the arrays close up; words without a pair leave. No word sees another, so all of them
advance together in the order in which the model would merge each alone.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logweave.llm.merging import MergeTable
from logweave.llm.texts import load_documents, tokenizer_file

SPACE = "▁"  # stands for a space inside pieces
# Words that a worker process remembers, at about 300 bytes each, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_CHARS = 500_000, 64
# Texts are encoded together until they hold so many words.
WORDS_AT_ONCE = 200_000

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class PieceCodec:
    """Encodes and decodes by a SentencePiece BPE model that spells unknown characters in bytes. Models without
    such byte pieces, or with pieces marked unused, are refused."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([i for i in range(size) if self.library.is_byte(i)], np.int32)
        if len(self.byte_ids) != 256 or any(self.library.is_unused(i) for i in range(size)):
            raise ValueError("the model needs 256 byte pieces and no unused ones")
        kept = [i for i in range(size) if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.size = size
        self.surface = [b""] * size
        for value, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([value])
        for i in kept:
            self.surface[i] = names[i].replace(SPACE, " ").encode()
        self.surface[self.library.unk_id()] = " ⁇ ".encode()
        self.starts_with_space = self.library.normalize("a").startswith(SPACE)

        number = {names[i]: i for i in kept}
        for char in sorted({c for i in kept for c in names[i]} - number.keys()):
            number[char] = size + len(number) - len(kept)  # letters that occur in pieces but are none
        self.outside = size + len(number) - len(kept)  # every other character
        self.symbol_of = np.full(0x110000, self.outside, np.int32)
        for name, i in number.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = i
        # Pairs of symbols that spell a piece, and the piece's rank: equal scores share one.
        ranks = np.unique([-self.library.get_score(i) for i in kept], return_inverse=True)[1]
        pairs = ((number[names[i][:cut]], number[names[i][cut:]], i, rank) for i, rank in zip(kept, ranks.tolist())
                       for cut in range(1, len(names[i])) if names[i][:cut] in number and names[i][cut:] in number)
        self.merges = MergeTable(self.outside + 1, pairs)
        # Characters that are neighbours in some piece; between all others no merge ever happens.
        near = {number[a] * (self.outside + 1) + number[b] for i in kept for a, b in zip(names[i], names[i][1:])}
        self.near = np.array(sorted(near), np.int64)
        inner_space = any(re.search(f"[^{SPACE}]{SPACE}", names[i]) for i in kept)
        self.word = re.compile("(?s).+" if inner_space else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.remembered: dict[str, tuple[bytes, int, bytes]] = {}

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words (none empty) behind one another, and how many each word has."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word_starts = np.cumsum([0, *map(len, words[:-1])])
        symbols = self.symbol_of[letters]
        keys = symbols[:-1].astype(np.int64) * (self.outside + 1) + symbols[1:]
        cut = np.append(True, self.near[np.minimum(np.searchsorted(self.near, keys), len(self.near) - 1)] != keys)
        cut[word_starts] = True
        starts = np.flatnonzero(cut)
        last, where = self.merges.merge(symbols, starts)
        spelled = np.flatnonzero(last >= self.size)  # letters that are no piece
        spelling = [chr(c).encode() for c in letters[where[spelled]]]
        repeats = np.ones(len(last), np.int64)
        repeats[spelled] = [len(b) for b in spelling]
        ids = np.repeat(np.where(last < self.size, last, -1), repeats)
        ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(spelling), np.uint8)]
        return ids, np.add.reduceat(repeats, np.searchsorted(where, word_starts))

    def words(self, text: str | None) -> list[str]:
        """The stretches of a normalized text that no piece crosses: spaces with what follows them."""
        return self.word.findall(self.library.normalize(text)) if text else []

    def encode(self, text: str | None) -> list[int]:
        words = self.words(text)
        return self.encode_words(words)[0].tolist() if words else []

    def decode(self, ids: list[int]) -> str:
        """The text that ids spell, without the space that encoding put first. Bytes that are no UTF-8 become U+FFFD."""
        return self.text(b"".join([self.surface[i] for i in ids])).decode("utf-8", "each_byte")

    def text(self, spelled: bytes) -> bytes:
        return spelled[1:] if self.starts_with_space and spelled.startswith(b" ") else spelled

    def digests(self, texts: list[str | None]) -> Iterator[tuple[int, str, str]]:
        """Per text the number of ids, the SHA-256 of the ids joined by commas, and that of the decoded text."""
        batch, size = [], 0
        for text in texts:
            batch.append(self.words(text))
            size += len(batch[-1])
            if size >= WORDS_AT_ONCE:
                yield from self.batch_digests(batch)
                batch, size = [], 0
        yield from self.batch_digests(batch)

    def batch_digests(self, texts: list[list[str]]) -> Iterator[tuple[int, str, str]]:
        if len(self.remembered) > REMEMBERED_WORDS:
            self.remembered = {}
        known = self.remembered
        new = list({word for words in texts for word in words if word not in known})
        extra = {}
        if new:
            ids, counts = self.encode_words(new)
            at, ids = 0, ids.tolist()
            for word, count in zip(new, counts.tolist()):
                own = ids[at : at + count]
                at += count
                (known if len(word) <= REMEMBERED_CHARS else extra)[word] = (
                    ",".join(map(str, own)).encode(), count, b"".join([self.surface[i] for i in own]))
        for words in texts:
            parts = [known.get(w) or extra[w] for w in words]
            yield (sum([p[1] for p in parts]), hashlib.sha256(b",".join([p[0] for p in parts])).hexdigest(),
                   hashlib.sha256(self.text(b"".join([p[2] for p in parts]))).hexdigest())


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """One codec for each worker process."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """The model file, read once by the driver and shipped with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def piece_ids(text: Column, spark: SparkSession, model: str) -> Column:
    """Piece ids of a text column as array<int>. Null and empty texts give an empty array."""
    shared = spark.sparkContext.broadcast(read_model(model))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([codec(shared.value).encode(t) for t in texts], dtype=object)

    return encode(text)


def decoded_pieces(ids: Column, spark: SparkSession, model: str) -> Column:
    """The text that an array of piece ids decodes to. A null array gives an empty text."""
    shared = spark.sparkContext.broadcast(read_model(model))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in batches:
            yield pd.Series([codec(shared.value).decode(a if a is not None else []) for a in arrays], dtype=object)

    return decode(ids)


def round_trip_digests(text: Column, spark: SparkSession, model: str) -> Column:
    """Encode a text column and decode it again; per text the number of ids and the SHA-256 of the ids (decimal,
    joined by commas) and of the decoded text. Both stay in the worker. Null and empty texts have no ids."""
    shared = spark.sparkContext.broadcast(read_model(model))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(codec(shared.value).digests(list(texts)), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece count and digests of the ids and of the decoded text, for every document."""
    docs = load_documents(spark, sf_dir)
    made = docs.select("doc_id", round_trip_digests(F.col("text"), spark, tokenizer_file("piece_bpe_32k.model")).alias("made"))
    return made.select("doc_id", "made.*")
