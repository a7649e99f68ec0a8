"""SentencePiece encoding against the library itself. The texts are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logweave.llm import merging, pieces
from logweave.llm.texts import tokenizer_file

ODD = [None, "", " ", "  two  spaces ", "tab\tline\nend\r\n", "▁", "a▁b", "\x00", "<s> </s> <unk> <0x0A>", "漢字 한국어 😀😀!!", "ﬁ Ⅳ é é", "�",
       "=" * 3000 + " " * 40 + "b", " " * 5000 + "x", "a" * 5000, "ab " * 400, "--------" * 9, "日本語" * 2000]


@pytest.fixture(scope="module")
def model() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


def test_random_texts_equal_the_library(model, library):
    own, draw = pieces.PieceCodec(pieces.read_model(model)), random.Random(5)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(300, library.get_piece_size())]
    letters = "abehtnig  ▁=-aaa\n\t日本éñß.,012𝕏ABCth in er on"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(draw.choices(names, k=draw.randint(1, 8))) for _ in range(3000)]
    for text in texts + ODD:
        ids = library.encode(text or "")
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)


def test_the_queue_merges_like_the_rounds(model, monkeypatch):
    own = pieces.PieceCodec(pieces.read_model(model))
    texts = ["international thunderstorms", "    indented", "aaaaaaaaa", "=====-----====="]
    by_rounds = [own.encode(t) for t in texts]
    monkeypatch.setattr(merging, "LONG_STRETCH", 2)
    assert [own.encode(t) for t in texts] == by_rounds


def test_decoding_faulty_bytes(model, library):
    own = pieces.PieceCodec(pieces.read_model(model))
    for ids in ([3 + 0xE2, 3 + 0x82], [3 + 0xFF, 3 + 0x41], [3 + 0xE2, 3 + 0x82, 264], []):
        assert own.decode(ids) == library.decode(ids)


def test_columns_and_digests(spark, model, library):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens string").repartition(3)
    made = docs.select("doc_id", pieces.piece_ids(F.col("text"), spark, model).alias("ids"), pieces.round_trip_digests(F.col("text"), spark, model).alias("d"))
    for row in made.withColumn("back", pieces.decoded_pieces(F.col("ids"), spark, model)).collect():
        ids = library.encode(ODD[row.doc_id] or "")
        back = library.decode(ids)
        assert (row.ids, row.back, row.d.n_tokens) == (ids, back, len(ids))
        assert row.d.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.d.decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()
    assert docs.limit(0).select(pieces.piece_ids(F.col("text"), spark, model)).count() == 0


def test_small_batches_and_a_full_memory_change_nothing(model, library, monkeypatch):
    own = pieces.PieceCodec(pieces.read_model(model))
    monkeypatch.setattr(pieces, "WORDS_AT_ONCE", 5)
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 3)
    texts = ["one two three four five six", None, "seven " + "x" * 100, "one two"] * 3
    assert [n for n, _, _ in own.digests(texts)] == [len(library.encode(t or "")) for t in texts]
