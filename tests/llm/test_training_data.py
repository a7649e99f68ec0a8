"""The training-data operators against brute force, the tokenizers library, exact round trips and held-out labels.

All texts, pages and vectors here are made up for the tests."""

import base64
import hashlib
import html
import math
import os
import random
import re
import time
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logweave.llm import bitslices, bpe, components, curves, packing, quality, sharding, simhash, toxicity, warc
from logweave.llm.texts import load_documents, tokenizer_file

WORDS = "river stone cloud apple window garden silver paper mountain letter bridge candle forest button market".split()
ODD_TEXTS = [None, "", "   ", "a", "x" * 5000, "ΑΣ ΌΣΟΣ Σ", "<|endoftext|> mid<|startoftext|>dle", "tab\tand\x1cseparator\x85 é", "漢字 한국어 😀😀!!", "aaaaaaaa aaa " * 50]


def texts(n: int, seed: int = 0) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, k=draw.randint(3, 60))) + "." for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokenizer_file("word_bpe_49k.json")


def documents(spark, rows):
    """Documents with an extra column that clashes with results."""
    return spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, score string").repartition(3)


def test_encoding_equals_the_library(tokenizer, base, spark):
    library, own = Tokenizer.from_file(tokenizer), bpe.codec(bpe.read_spec(tokenizer))
    for text in [*(t or "" for t in ODD_TEXTS), *texts(50), *(r.text for r in load_documents(spark, base).limit(100).collect())]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_token_digests_of_odd_texts(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    docs = documents(spark, enumerate(ODD_TEXTS))
    made = docs.select("doc_id", bpe.round_trip_digests(F.col("text"), spark, tokenizer).alias("d"), bpe.token_ids(F.col("text"), spark, tokenizer).alias("ids"))
    for row in made.withColumn("back", bpe.decoded_text(F.col("ids"), spark, tokenizer)).collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.ids, row.back, row.d.n_tokens) == (ids, decoded, len(ids))
        assert row.d.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.d.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_packing_places_every_piece_once_and_without_gaps(spark, tokenizer):
    rows = list(enumerate([*ODD_TEXTS, *texts(120), " ".join(WORDS * 40)]))
    capacity, library = 64, Tokenizer.from_file(tokenizer)
    placed = packing.pack_documents(documents(spark, rows), tokenizer, capacity).toPandas()
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = placed[placed.doc_id == doc_id].sort_values("piece")
        assert own["start"].tolist() == list(range(0, len(ids), capacity)) and own["length"].sum() == len(ids)
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(ids[i : i + capacity], "<u4").tobytes()) for i in own["start"]]
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]] and sequence["length"].sum() <= capacity
    assert packing.pack_documents(documents(spark, []), tokenizer).isEmpty()


def test_sequence_plan_is_near_the_bound():
    counts = np.bincount(np.random.default_rng(1).integers(1, 1500, 20_000), minlength=2049)
    plan = packing.plan_sequences(counts, 2048)
    used = Counter()
    for pattern, many in plan:
        assert sum(pattern) <= 2048
        for length in pattern:
            used[length] += many
    assert used == Counter({i: int(n) for i, n in enumerate(counts) if n})
    assert sum(n for _, n in plan) <= 1.002 * math.ceil((counts * np.arange(2049)).sum() / 2048)


def reference_fingerprint(text: str | None) -> int:
    import xxhash

    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs_comparison(spark):
    own = texts(150, 3)
    rows = list(enumerate([*ODD_TEXTS, *own, *own[:20], *(" ".join(t.split() * 12 + [w]) for t in own[:10] for w in WORDS)], 100))
    prints = {i: reference_fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    for i in sorted(prints):
        for j in sorted(prints):
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    assert found == {i: (prints[i], root[i]) for i in prints}
    assert len(set(root.values())) < len(set(prints.values()))  # some different fingerprints are linked
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()


def test_large_buckets_lose_no_pair():
    draw = np.random.default_rng(5)
    prints = np.unique(np.uint64(7) ^ (np.uint64(1) << draw.integers(40, 64, 6000).astype(np.uint64)) ^ (np.uint64(1) << draw.integers(30, 64, 6000).astype(np.uint64)))
    pairs = set()
    for a, b in simhash.close_pairs(prints, np.zeros(len(prints), np.int64), simhash.references(), 2):
        pairs |= {(min(x, y), max(x, y)) for x, y in zip(a.tolist(), b.tolist())}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert len(prints) > 64 and pairs == {(a, b) for a, b in zip(*(x.tolist() for x in np.nonzero(near))) if a < b}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (201, 200)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}


def vectors(n: int = 400) -> list[tuple[int, list[float] | None]]:
    """Vectors with a third of equal ones, and some that can't take part."""
    draw = np.random.default_rng(2)
    rows = [(i, [0.5, -0.25, 0.125, 0.0] if i % 3 == 0 else draw.normal(size=4).tolist()) for i in range(n)]
    return rows + [(n, None), (n + 1, [1.0, None, 0.0, 0.0]), (n + 2, [float("nan")] * 4), (n + 3, [float("inf"), 0.0, 0.0, 0.0]), (n + 4, [])]


def brute_force(rows, asked, k):
    found = {}
    for q, x in asked:
        scores = sorted(((-float(np.dot(x, y)), i) for i, y in rows if i != q))[:k]
        found[q] = [(i, -s) for s, i in scores]
    return found


def test_bit_sliced_search_is_exact(spark):
    rows = [(i, [int(64 * v) for v in x]) for i, x in vectors()[:400]]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = bitslices.top_k(table, table.where("vec_id % 20 = 0"), 20, rows_per_block=150, queries_per_batch=8).toPandas()
    want = brute_force(rows, [r for r in rows if r[0] % 20 == 0], 20)
    for q, own in found.sort_values("rank").groupby("query_id"):
        assert [(i, s) for i, s in zip(own.vec_id, own.score)] == want[q]
    assert found.query_id.nunique() == len(want)
    assert bitslices.top_k(table.limit(0), table.limit(0), 3).isEmpty() and bitslices.top_k(table.limit(1), table.limit(1), 3).isEmpty()


def test_repeated_vectors_take_one_rank(spark):
    rows = [(0, [1, 1]), (0, [1, 1]), (1, [5, 5]), (1, [5, 5]), (1, [9, 9]), (2, [4, 4])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    found = bitslices.top_k(table, table.where("vec_id = 0"), 3).collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 10), (2, 2, 8)]


def test_large_components_take_part_in_the_search(spark, tmp_path):
    def search(name: str, rows: list) -> list:
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        return [(r.query_id, r.vec_id, r.score) for r in bitslices.top_scores_of_embeddings(spark, f"{tmp_path}/{name}").orderBy("query_id", "rank").collect()]

    rows = [(20, [1.0, -0.5]), (1, [2.0**30, 3.0]), (2, [-(2.0**50), 0.25]), (3, [0.5, 0.5])]
    assert search("large", rows) == [(20, 1, 2**42 - 32 * 192), (20, 3, 64 * 32 - 32 * 32), (20, 2, -(2**62) - 32 * 16)]
    for name, odd in (("score", 2.0**55), ("component", 2.0**60)):
        with pytest.raises(Exception, match="fit 64 bits|2\\^56"):
            search(name, [*rows, (4, [odd, 0.0])])


def test_curves_find_the_nearest(spark, base):
    from logweave.llm.blocks import usable_vectors

    table = usable_vectors(spark.createDataFrame(vectors(), "vec_id long, embedding array<double>"), nonzero=True)
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    assert len(rows) == 400
    found = curves.nearest(table, table.where("vec_id % 20 = 0"), 20, range_rows=40).toPandas()
    want = brute_force(rows, [r for r in rows if r[0] % 20 == 0], 20)
    hits = sum(abs(s - w) < 1e-9 for q, own in found.sort_values("rank").groupby("query_id") for s, (_, w) in zip(own.score, want[q]))
    assert (found.groupby("query_id").size() == 20).all() and hits >= 0.9 * 20 * len(want)


def test_windows_hold_their_share_of_the_rows(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=4).tolist()) for i in range(390)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # So many are asked for that every row met is returned.
    found = curves.nearest(table, table.where("vec_id % 5 = 0"), 390, curves=1, range_rows=10).groupBy("query_id").count().collect()
    assert len(found) == 78 and min(r["count"] for r in found) >= 0.1 * 390 - 1


def test_curves_find_long_vectors_at_wide_angles(spark):
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=16) * math.exp(draw.normal())).tolist()) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = curves.nearest(table, table.where("vec_id % 50 = 0"), 10, range_rows=30).toPandas()
    want = brute_force(rows, [r for r in rows if r[0] % 50 == 0], 10)
    hits = sum(len(set(own.vec_id) & {i for i, _ in want[q]}) for q, own in found.groupby("query_id"))
    assert hits >= 0.95 * 10 * len(want)


def test_hilbert_curve_visits_neighbours():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    keys = curves.hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_archives_round_trip(spark, tmp_path):
    pages = ["<p>one</p>", "<p>two\r\n\r\nWARC/1.1</p>", None, "", "<p>one</p>", "ü" * 3000, "<p>one</p>"]
    rows = [(i + 10, None if i == 3 else f"http://a.example/ {i}\n", t) for i, t in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash")).repartition(2)
    found = {r.page_id: r for r in warc.archive_pages(table, f"file://{tmp_path}/archives", records_per_archive=2).collect()}
    first = {}
    for page, _, text in rows:
        data, row = (text or "").encode(), found[page]
        first.setdefault(data, page)
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first[data] == page else ("revisit", first[data]))
    assert len(found) == len(rows) and not [p for p in os.listdir(tmp_path) if p != "archives"]
    assert warc.archive_pages(table.limit(0), f"file://{tmp_path}/none").isEmpty()


def test_pages_without_an_id_are_not_archived(spark, tmp_path):
    table = spark.createDataFrame([(None, "http://a.example/", "x"), (2, None, "x"), (3, None, None)], "page_id long, url string, html string")
    assert sorted((r.page_id, r.record_type) for r in warc.archive_pages(table, f"{tmp_path}/a").collect()) == [(2, "response"), (3, "response")]
    assert warc.archive_pages(table.limit(0), f"{tmp_path}/b").count() == 0


def test_shards_are_gapless_and_grow_by_one(spark):
    rows = list(enumerate([*ODD_TEXTS, *["same text"] * 600]))
    placed = sharding.shard_documents(documents(spark, rows), [1.0, 1.0, 2.0, 0.0]).toPandas()
    assert ((placed.grown_shard == placed.shard) | (placed.grown_shard == 4)).all() and (placed.shard != 3).all()
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    sizes = placed.shard.value_counts()
    assert 1.4 < sizes[2] / sizes[0] < 2.9
    by_id = placed.set_index("doc_id")
    assert all((by_id["size"][i], by_id["text_crc32"][i]) == (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)


@pytest.mark.parametrize("model, label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_labels(spark, base, model, label):
    scored = model.scored_documents(spark, os.path.join(os.path.dirname(base), "sf0.1")).join(
        spark.read.parquet(os.path.join(os.path.dirname(base), "sf0.1", "labels.parquet")), "doc_id").where("held_out").toPandas()
    assert scored.score.between(0, 1).all()
    for value in (0, 1):
        own = scored[scored[label] == value]
        assert (own.predicted == value).mean() > 0.85


def test_classifiers_without_labels_and_with_odd_texts(spark):
    docs = documents(spark, enumerate(ODD_TEXTS))
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    good = docs.select(quality.scorer(spark, quality.fit(docs, none))(F.col("text")).alias("s")).collect()
    clean = docs.select(toxicity.scorer(spark, toxicity.fit(docs, none))(F.col("text")).alias("s")).collect()
    assert {r.s for r in good} == {0.5} and all(r.s.score < 0.5 for r in clean)


def test_length_makes_no_text_toxic(spark):
    docs = [(i, f"The {WORDS[i % 15]} stood by the {WORDS[i % 7]}. " * (1 + i % 5) + ("You grumblewort! " if i % 4 == 0 else ""), "x") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    score = toxicity.scorer(spark, toxicity.fit(documents(spark, [d[:2] for d in docs]), labels))
    long = "The river stood by the stone. " * 100_000
    clean, offending = (r.s for r in spark.createDataFrame([(long,), (long + "You grumblewort! " + long,)], "text string").select(score(F.col("text")).alias("s")).collect())
    assert clean.score < 0.5 and not clean.starts
    assert offending.score >= 0.5 and offending.starts == [len(long) - 1]


def test_offending_sentences_are_located(spark):
    model = toxicity.SentenceModel(-8.0, {f: 12.0 for f in toxicity.word_features("grumblewort")})
    text = "A fine day. You grumblewort! Good night."
    row = spark.createDataFrame([(text,)], "text string").select(toxicity.scorer(spark, model)(F.col("text")).alias("s")).first().s
    assert row.score > 0.9 and [text[a:b].strip() for a, b in zip(row.starts, row.ends)] == ["You grumblewort!"]


def test_near_duplicate_stage_keeps_one_row_of_each_document(spark):
    long = " ".join(WORDS * 4)
    rows = [(1, long, "a"), (1, long, "a"), (2, long, "b"), (4, "something else entirely, you see", "d"),
            (None, "lost text", "e"), (None, "lost text", "f"), (None, "other text", "g"), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:10]) for r in kept.collect()) == sorted(
        [(0, "lost text"), (0, "other text"), (1, long[:10]), (4, "something "), (5, "")])


def test_pipeline_packs_what_the_stages_keep(spark, base):
    docs = load_documents(spark, base)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() < docs.count() and packed.where("offset + length > 2048").isEmpty()
