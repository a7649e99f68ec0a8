import math

import pytest

from logweave.plans import words

from conftest import assert_same


def test_global_sort_laws(spark, base):
    rows = words.global_sort_words(spark, base).collect()
    counts = {r.word: r["count"] for r in words.word_count(spark, base).collect()}
    assert {r.word: r["count"] for r in rows} == counts
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.word.encode("utf-8"))
    shards = sorted(by_shard)
    assert set(shards) <= {0, 1, 2, 3}
    for a, b in zip(shards, shards[1:]):
        assert max(by_shard[a]) < min(by_shard[b])


def test_split_rules_on_hand_built_text(spark):
    rows = [("a  b \n\n  \r\nc\rd",), ("",), (None,)]
    got = {r.word: r["count"] for r in words.count_words(spark.createDataFrame(rows, "text string")).collect()}
    # "a  b " -> a, '', b ; "" -> '' ; "  " -> none ; "c\rd" -> c\rd ; "" text -> ''
    assert got == {"a": 1, "": 3, "b": 1, "c\rd": 1}


def test_event_bodies_are_trimmed_and_split(spark):
    rows = [(b" \x01hello  world\nx \t",), ("ü b".encode("utf-8"),)]
    df = spark.createDataFrame(rows, "body binary")
    got = {r.word: r["count"] for r in words.body_word_count(df).collect()}
    assert got == {"hello": 1, "": 1, "world\nx": 1, "ü": 1, "b": 1}


def test_alphabetic_shard_edges(spark):
    from logweave.operators.ordering import alphabetic_shard
    rows = [("aa",), ("a",), ("zz",), ("",), ("Ab",), ("m",), ("é",)]
    df = spark.createDataFrame(rows, "w string").select(alphabetic_shard("w", 4).alias("s"))
    assert [r.s for r in df.collect()] == [0, 0, 3, 3, 3, 1, 3]
    with pytest.raises(ValueError):
        alphabetic_shard("w", 677)


def test_global_sort_is_repeatable(spark, base):
    a = {(r.word, r.shard) for r in words.global_sort_words(spark, base).collect()}
    b = {(r.word, r.shard) for r in words.global_sort_words(spark, base).collect()}
    assert a == b and {s for _, s in a} == {0, 1, 2, 3}


def test_rare_terms_get_their_idf_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(words, "MAX_BROADCAST_TERMS", 4)
    rows = [(1, "a b a"), (1, "a c"), (2, "a  b"), (3, "a d"), (4, None), (None, "a")]
    got = {(r.doc_id, r.term): (r.tf, round(r.idf, 9)) for r in words.tf_idf(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    idf = {term: round(math.log(7 / (n + 1)), 9) for term, n in {"a": 4, "b": 2, "c": 1, "d": 1}.items()}
    counts = {(1, "a"): 3, (1, "b"): 1, (1, "c"): 1, (2, "a"): 1, (2, "b"): 1, (3, "a"): 1, (3, "d"): 1, (None, "a"): 1}
    assert got == {key: (tf, idf[key[1]]) for key, tf in counts.items()}
