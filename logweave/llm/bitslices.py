"""Exact top-k search by integer inner product over a bit-sliced index.

The index keeps one bitmap for every attribute and bit: which rows have that bit set. A query multiplies
and adds whole slices with bitmap arithmetic (64 rows per word), which leaves the scores of all rows
as slices too. The best rows are then picked from the most significant slice downward, and only rows that
tie at the border are told apart by their ids.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.blocks import best_per_query, usable_vectors
from logweave.sources.tables import table_path

FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def slice_rows(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps [attribute, bit, word] of integer rows, counted from their smallest value, and that value."""
    low = int(values.min())
    bits = max(1, int(values.max() - low).bit_length())
    padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
    padded[:, : len(values)] = (values - low).T
    planes = [np.packbits((padded >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(bits)]
    return np.stack(planes, axis=1).view("<u8"), low


def add_slices(planes: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Slices, least significant first, of each row's score with ``query``, moved up by a constant so that
    all are positive. A negative factor multiplies the complement of its attribute instead."""
    bits = planes.shape[1]
    columns: dict[int, list[np.ndarray]] = {}
    size, flip = np.abs(query), np.where(query < 0, FULL, np.uint64(0))
    for bit in range(int(size.max()).bit_length()):
        factors = np.flatnonzero(size >> bit & 1)
        if len(factors):
            for s in range(bits):
                columns.setdefault(bit + s, []).append(planes[factors, s] ^ flip[factors, None])
    scores, weight = [], 0
    while any(w >= weight for w in columns):
        column = np.concatenate(columns.pop(weight)) if weight in columns else np.zeros((1, planes.shape[2]), np.uint64)
        while len(column) > 1:  # full adders take three bitmaps of one weight to a sum and a carry
            thirds = len(column) // 3
            if thirds:
                a, b, c = column[:thirds], column[thirds : 2 * thirds], column[2 * thirds : 3 * thirds]
                half = a ^ b
                total, carry = half ^ c, (a & b) | (half & c)
                column = np.concatenate([total, column[3 * thirds :]])
            else:
                carry = column[:1] & column[1:]
                column = column[:1] ^ column[1:]
            columns.setdefault(weight + 1, []).append(carry)
        scores.append(column[0])
        weight += 1
    return scores


def top_rows(scores: list[np.ndarray], taking_part: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores among the rows of the bitmap ``taking_part``; of rows that tie
    at the border the first."""
    sure, open_ = np.zeros_like(taking_part), taking_part
    for plane in reversed(scores):
        higher = open_ & plane
        many = int(np.bitwise_count(sure | higher).sum())
        if many > k:
            open_ = higher
        else:
            sure, open_ = sure | higher, open_ & ~plane
            if many == k:
                break
    positions = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    chosen = positions(sure)
    return np.concatenate([chosen, positions(open_)[: k - len(chosen)]]) if len(chosen) < k else chosen


def search_block(block: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows of one index block, a query's own row left out."""
    ids, width = np.frombuffer(block["ids"].iloc[0], np.int64), int(block["width"].iloc[0])
    planes = np.frombuffer(block["slices"].iloc[0], np.uint64).reshape(width, -1, -(-len(ids) // 64))
    low, bits = int(block["low"].iloc[0]), planes.shape[1]
    everyone = np.packbits(np.arange(planes.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    found = []
    for query_id, values in zip(queries["query_id"], queries["vector"]):
        query = np.asarray(values, np.int64)
        if len(query) != width or not len(ids):
            continue
        own = np.flatnonzero(ids == query_id)
        others = everyone.copy()
        for at in own:
            others[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        slices = add_slices(planes, query)
        rows = top_rows(slices, others, k) if slices else np.setdiff1d(np.arange(min(len(ids), k + len(own))), own)[:k]
        # The chosen rows' scores are read back from the slices; the constant is what the moves added.
        factors = query.tolist()
        moved = sum(-f for f in factors if f < 0) * ((1 << bits) - 1) - low * sum(factors)
        kind = np.int64 if len(slices) < 63 and abs(moved) < 1 << 62 else object  # whole numbers of any size where 64 bits may not do
        score = sum(((s[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64).astype(kind) << w for w, s in enumerate(slices)) + np.zeros(len(rows), kind) - moved
        if kind is object and any(not -(1 << 63) <= x < 1 << 63 for x in score):
            raise OverflowError(f"a score of query {query_id} does not fit 64 bits")
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows], "score": score.astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def build_index(vectors: DataFrame, rows_per_block: int) -> DataFrame:
    """One row for every block of about ``rows_per_block`` vectors (vec_id, vector) of one width: its sorted
    ids and its slices. Blocks are dealt by a hash of the id. Of rows that share an id and a width the one with the
    smallest vector stays."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["vec_id"].duplicated().any():
            rows = rows.assign(order=rows["vector"].map(tuple)).sort_values(["vec_id", "order"]).drop_duplicates("vec_id")
        rows = rows.sort_values("vec_id")
        planes, low = slice_rows(np.stack(rows["vector"].to_numpy()))
        return pd.DataFrame({"block": rows["block"].iloc[:1], "width": rows["width"].iloc[:1], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                             "low": [low], "slices": [planes.tobytes()]})

    blocks = max(1, math.ceil(vectors.count() / rows_per_block))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("width", F.size("vector"))
    return dealt.groupBy("block", "width").applyInPandas(build, "block int, width int, ids binary, low long, slices binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int, rows_per_block: int = 1 << 15, queries_per_batch: int = 2048) -> DataFrame:
    """The ``k`` highest inner products of every query with the other ``vectors``: query_id, rank, vec_id,
    score. Both tables hold (vec_id, vector array<long>); a query meets vectors of its own length only.
    Ties go to the smaller vec_id. Of rows that share a vec_id the one with the smallest vector takes part. Every batch of queries meets every block of the index in a task step of
    bounded size; a block returns at most ``k`` rows a query. Empty tables give an empty result."""
    index = build_index(vectors, rows_per_block)
    queries = queries.groupBy("vec_id", F.size("vector")).agg(F.min("vector").alias("vector"))
    batches = max(1, math.ceil(queries.count() / queries_per_batch))
    dealt = queries.select(F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(batches)).cast("int").alias("batch"))
    batched = dealt.groupBy("batch").agg(F.collect_list(F.struct("query_id", "vector")).alias("queries"))
    # A packed block is one row, and so is a batch: each pair of them is one unit of work.
    units = index.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1)))).join(batched, "batch")

    def search(unit: pd.DataFrame) -> pd.DataFrame:
        queries = unit["queries"].iloc[0]
        batch = pd.DataFrame({"query_id": [q["query_id"] for q in queries], "vector": [q["vector"] for q in queries]})
        return search_block(unit, batch, k)

    found = units.groupBy("block", "width", "batch").applyInPandas(search, "query_id long, vec_id long, score long")
    return best_per_query(found, k)


def top_scores_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, components as floor(64 x).
    Components that would not fit 63 bits so, and scores that do not fit 64, are an error."""
    usable = usable_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
    too_large = F.raise_error(F.lit("an embedding has a component of 2^56 or more")).cast("long")
    vectors = usable.select("vec_id", F.transform("embedding", lambda x: F.when(F.abs(x) < float(1 << 56), F.floor(x * 64)).otherwise(too_large)).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
