"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths is planned, never the pieces: patterns of a few lengths that fill
a sequence are fitted to the histogram by non-negative least squares, their repeat counts are rounded
down, and best fit packs the lengths that remain. Numbering the pieces of each length then tells every
piece its place, so the plan has at most a few entries per length however many documents there are.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.bpe import read_spec
from logweave.llm.merging import word_encoder
from logweave.llm.texts import load_documents, numbered, tokenizer_file
from logweave.session import cut_lineage

# Chunks of text whose ids a worker process remembers, at about 200 bytes each. Fewer save memory and cost time.
REMEMBERED_CHUNKS = 700_000


def token_pieces(text: Column, spark: SparkSession, tokenizer: str, capacity: int, end_id: int,
                 remembered: int = REMEMBERED_CHUNKS) -> Column:
    """A text's ids with ``end_id`` behind them, cut every ``capacity`` tokens: array of (piece, start,
    length, CRC-32 of the ids). Null and empty texts are one piece that holds only ``end_id``."""
    shared = spark.sparkContext.broadcast(read_spec(tokenizer))
    end = int(end_id).to_bytes(4, "little")

    @F.pandas_udf("piece array<int>, start array<long>, length array<long>, ids_crc32 array<long>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for ids in word_encoder(shared.value, remembered).encode(texts):
                ids += end
                parts = [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                rows.append((list(range(len(parts))), [i * capacity for i in range(len(parts))],
                             [len(p) // 4 for p in parts], [zlib.crc32(p) for p in parts]))
            yield pd.DataFrame(rows, columns=["piece", "start", "length", "ids_crc32"])

    made = cut(text)
    return F.arrays_zip(*[made[c].alias(c) for c in ("piece", "start", "length", "ids_crc32")])


def length_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of two, three and four present lengths that fill a sequence wholly, as rows of lengths
    padded with 0. Every length gets patterns with partners spread over the histogram."""
    present = np.flatnonzero(counts)
    chosen = np.unique(np.quantile(np.repeat(present, np.minimum(counts[present], 50)), np.linspace(0, 1, 24)).astype(int))
    held = np.zeros(capacity + 1, bool)
    held[present] = True
    found = []
    for partners in [(), *[(a,) for a in chosen], *[(a, b) for a in chosen for b in chosen if a <= b]]:
        rest = capacity - present - sum(partners)
        fits = (rest > 0) & held[np.maximum(rest, 0)]
        row = np.zeros((int(fits.sum()), 4), np.int64)
        row[:, 0], row[:, 1] = present[fits], rest[fits]
        for i, p in enumerate(partners):
            row[:, 2 + i] = p
        found.append(row)
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to use each pattern: non-negative least squares of the patterns' length counts against
    the histogram, by accelerated projected gradient steps."""
    size, width = len(counts), patterns.shape[1]
    flat = patterns.ravel()

    def lengths(repeats: np.ndarray) -> np.ndarray:
        made = np.bincount(flat, np.repeat(repeats, width), size)
        made[0] = 0
        return made

    target = counts.astype(float)
    target[0] = 0
    probe = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        image = lengths(probe)[patterns].sum(axis=1)
        scale = np.linalg.norm(image)
        probe = image / scale
    repeats = ahead = np.zeros(len(patterns))
    for k in range(steps):
        miss = lengths(ahead) - target
        moved = np.maximum(ahead - miss[patterns].sum(axis=1) / (1.05 * scale), 0)
        ahead = moved + k / (k + 3) * (moved - repeats)
        repeats = moved
    return repeats


def whole_repeats(patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Repeats rounded down and held to what the histogram has left; the plan and the remaining counts."""
    left, plan = counts.copy(), []
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 1:
            break
        pattern = tuple(int(x) for x in patterns[i] if x)
        uses = int(min(repeats[i], *(left[x] // pattern.count(x) for x in set(pattern))))
        if uses:
            plan.append((pattern, uses))
            for x in pattern:
                left[x] -= uses
    return plan, left


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, over equal lengths and equal sequences at once."""
    open_: dict[int, list[list]] = defaultdict(list)  # free tokens: [pattern, how many sequences]
    free = np.zeros(capacity + 1, np.int64)
    for length in np.flatnonzero(counts)[::-1]:
        length, items = int(length), int(counts[length])
        while items:
            fitting = np.flatnonzero(free[length:])
            if len(fitting):
                room = length + int(fitting[0])
                pattern, many = open_[room].pop()
                used = min(items, many)
                if many > used:
                    open_[room].append([pattern, many - used])
                free[room] -= used
            else:
                room, pattern = capacity, ()
                each = capacity // length  # new sequences take as many of this length as they hold
                used = items // each if items >= each else 1
                each = min(each, items)
                open_[capacity - each * length].append([(length,) * each, used])
                free[capacity - each * length] += used
                items -= used * each
                continue
            open_[room - length].append([(*pattern, length), used])
            free[room - length] += used
            items -= used
    return [(tuple(p), n) for groups in open_.values() for p, n in groups]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(pattern of lengths, number of sequences) that use up the histogram ``counts`` (index: length)."""
    rest = counts.copy()
    rest[capacity] = rest[0] = 0
    full = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    patterns = length_patterns(rest, capacity) if rest.any() else ()
    if not len(patterns):
        return full + best_fit(rest, capacity)
    fitted, left = whole_repeats(patterns, fit_repeats(patterns, rest), rest)
    return full + fitted + best_fit(left, capacity)


def places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first number among pieces of that length, first sequence, offset), sorted."""
    rows, used, sequence = [], defaultdict(int), 0
    for pattern, many in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += many
            offset += length
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int, order: str = "piece_id") -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which hold a ``length`` from 1 to ``capacity`` and a
    column ``order`` that tells pieces apart. ``pieces`` is read twice, so pass materialised rows.
    An empty table stays empty."""
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length: capacity rows at most
        counts[row["length"]] = row["count"]
    shared = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table = shared.value
        starts = table[:, 0] << 44 | table[:, 1]
        at = np.searchsorted(starts, length.to_numpy(np.int64) << 44 | number.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + number.to_numpy() - table[at, 1], "offset": table[at, 3]})

    placed = numbered(pieces, "length", order, "_number").withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   remembered: int = REMEMBERED_CHUNKS) -> DataFrame:
    """Tokenize whole documents, end each with ``end_id``, cut those over ``capacity`` tokens and pack the
    pieces. Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset; other columns of
    ``docs`` are ignored. Texts are tokenized once; only the pieces' numbers are kept for planning.
    A worker process remembers the ids of up to ``remembered`` words; that changes its memory and time only."""
    spark = docs.sparkSession
    cut = docs.select("doc_id", F.explode(token_pieces(F.col("text"), spark, tokenizer, capacity, end_id, remembered)).alias("p"))
    pieces = cut_lineage(cut.select("doc_id", "p.*").withColumn("piece_id", F.struct("doc_id", "piece")))
    return pack(pieces, capacity).drop("piece_id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(load_documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))
