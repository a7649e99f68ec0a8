"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared through pivot distance tables. Each table holds a fingerprint's Hamming
distances to a set of reference fingerprints. Two fingerprints that are ``max_bits`` apart have distances
that are at most ``max_bits`` apart in every column, so pairs with a larger difference are discarded
before the fingerprints themselves are compared.

So that a join can find the pairs, distances are also taken over parts of the fingerprint. It is cut into
``max_bits + 4`` segments; differing bits touch at most ``max_bits`` of them, so some four segments agree
wholly, and so do all distances over those four. Rows that share such a row of distances meet in one
bucket. No pair is lost, and no bucket holds more than close relatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import connected_components, local_links
from logweave.llm.texts import load_documents
from logweave.session import cut_lineage, shuffle_partitions

BITS = 64
AGREEING_SEGMENTS = 4
REFERENCES = 24
# Rows compared with each other at once, in pairs of blocks.
BLOCK = 2048
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """64 bits, each set if it is set in over half of the shingles' XXH64 hashes. Words are split at ASCII
    white space, A-Z lower-cased; a text of fewer words is one shingle, one without words gives 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return made(text)


def references(count: int = REFERENCES) -> np.ndarray:
    """Reference fingerprints: the hashes of 0, 1, 2, ..., spread evenly over the space."""
    return np.array([xxhash.xxh64_intdigest(str(i), 0) for i in range(count)], np.uint64)


def agreeing_masks(max_bits: int) -> list[int]:
    """A mask for every choice of four of the ``max_bits + 4`` segments."""
    edges = np.linspace(0, BITS, max_bits + AGREEING_SEGMENTS + 1).astype(int)
    segments = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(segments, AGREEING_SEGMENTS)]


def distance_table(prints: np.ndarray, pivots: np.ndarray, mask: int = (1 << BITS) - 1) -> np.ndarray:
    """Hamming distances of fingerprints (rows) to the pivots (columns) over the masked bits."""
    return np.bitwise_count((prints[:, None] ^ pivots[None, :]) & np.uint64(mask))


def bucket_keys(prints: np.ndarray, pivots: np.ndarray, max_bits: int) -> np.ndarray:
    """For each mask (columns), a fingerprint's row of masked distances, hashed to one number."""
    keys = np.empty((len(prints), len(agreeing_masks(max_bits))), np.uint64)
    mixers = references(len(pivots) + 1)[1:] | np.uint64(1)
    for i, mask in enumerate(agreeing_masks(max_bits)):
        keys[:, i] = distance_table(prints, pivots, mask).astype(np.uint64) @ mixers + np.uint64(i)
    return keys.view(np.int64)


def close_pairs(prints: np.ndarray, keys: np.ndarray, pivots: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs in equal buckets (``keys`` are sorted) that are at most ``max_bits`` apart."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(keys)))
    table = None
    # Small buckets all at once: each row against the one 1, 2, ... places further on.
    small = np.repeat(sizes <= 64, sizes)
    for step in range(1, int(sizes[sizes <= 64].max(initial=1))):
        a = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if len(a):
            table = distance_table(prints, pivots).astype(np.int8) if table is None else table
            a = a[np.abs(table[a] - table[a + step]).max(axis=1) <= max_bits]
            a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
            yield a, a + step
    # Larger ones in blocks, sorted by the distance to the first pivot: blocks further apart are skipped.
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        own = distance_table(prints[start : start + size], pivots).astype(np.int8)
        order = np.argsort(own[:, 0], kind="stable")
        own, rows = own[order], start + order
        for i in range(0, size, BLOCK):
            for j in range(i, size, BLOCK):
                if own[j, 0] - own[min(i + BLOCK, size) - 1, 0] > max_bits:
                    break
                near = np.ones((len(own[i : i + BLOCK]), len(own[j : j + BLOCK])), bool)
                for column in range(8):
                    near &= np.abs(own[i : i + BLOCK, column, None] - own[None, j : j + BLOCK, column]) <= max_bits
                a, b = np.nonzero(near)
                a, b = rows[i + a], rows[j + b]
                kept = (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits) & (a != b)
                yield a[kept], b[kept]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join the ids of all fingerprints at most ``max_bits`` apart into the right
    components. ``prints`` holds distinct fingerprints (print) with an id each (node). Within a bucket
    only as many links are returned as join its members, not all pairs."""

    @F.pandas_udf("array<long>")
    def keys(values: pd.Series) -> pd.Series:
        return pd.Series(list(bucket_keys(values.to_numpy(np.int64).view(np.uint64), references(), max_bits)), dtype=object)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivots, held = references(), None
        for batch in chain(batches, [None]):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch])
            if rows is None or rows.empty:
                continue
            # The last bucket may go on in the next batch.
            ready = len(rows) if batch is None else int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]))
            held, rows = rows.iloc[ready:], rows.iloc[:ready]
            nodes = rows["node"].to_numpy()
            found = [*close_pairs(rows["print"].to_numpy(np.int64).view(np.uint64), rows["key"].to_numpy(), pivots, max_bits)]
            if found:
                a, b = local_links(*(nodes[np.concatenate(side)] for side in zip(*found)))
                yield pd.DataFrame({"a": a, "b": b})

    spread = prints.select("node", "print", F.explode(keys("print")).alias("key"))
    return (spread.repartition(shuffle_partitions(prints.sparkSession), "key").sortWithinPartitions("key")
            .mapInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document: the smallest doc_id that can
    be reached over fingerprints at most ``max_bits`` apart, its own included. Other columns are ignored.
    Null and empty texts have fingerprint 0 and are linked like any other. Rows without a doc_id get the
    component of their fingerprint, null if nobody in it has an id."""
    marked = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")))
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("node"))
    members = connected_components(near_links(distinct.where("node is not null"), max_bits))
    grouped = distinct.join(members, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return (marked.join(grouped, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, fingerprints at most 2 bits apart."""
    return near_duplicates(load_documents(spark, sf_dir))
