"""Hard negatives: for an anchor and one of its positives, the best-scoring rows of other labels that stay below
the positive by a margin.

Anchors that lie near each other are joined by a spanning tree. By Cauchy-Schwarz a row's score at an anchor
differs from its score at the parent anchor by no more than the edge's length times the row's own length, so
only rows whose bounds reach into the wanted window of scores are scored again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import cut_lineage

PACKED = "width int, ids binary, labels binary, vectors binary"
FOUND = "query_id long, vec_id long, score long"
LIMIT = float(1 << 62)


def packed(rows: pd.DataFrame, **more) -> pd.DataFrame:
    """Rows of one width as a single row of plain bytes."""
    return pd.DataFrame({**{k: [v] for k, v in more.items()}, "width": [len(rows["vector"].iloc[0])], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                         "labels": [rows["label"].to_numpy(np.int64).tobytes()], "vectors": [np.stack(rows["vector"].to_numpy()).astype(np.int64).tobytes()]})


def unpacked(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
    return ids, labels, np.frombuffer(row.vectors, np.int64).reshape(len(ids), row.width)


def spanning_tree(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Levels, parents and edge lengths of the shortest tree that joins all vectors, grown from the first."""
    x = vectors.astype(float)
    parent, depth, edge = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64), np.zeros(len(x))
    nearest = np.linalg.norm(x - x[0], axis=1)
    waiting = np.ones(len(x), bool)
    waiting[0] = False
    while waiting.any():
        i = int(np.where(waiting, nearest, np.inf).argmin())
        waiting[i] = False
        edge[i], depth[i] = nearest[i], depth[parent[i]] + 1
        length = np.linalg.norm(x - x[i], axis=1)
        closer = waiting & (length < nearest)
        nearest[closer], parent[closer] = length[closer], i
    return [np.flatnonzero(depth == d) for d in range(depth.max() + 1)], parent, edge


def scores_in_reach(anchors: np.ndarray, rows: np.ndarray, reaches: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, row positions, their exact scores) for every anchor. ``reaches(anchors, low, high)`` tells from
    bounds on the scores [anchor, row] which rows matter; all others may be missing."""
    levels, parent, edge = spanning_tree(anchors)
    lengths = np.linalg.norm(rows.astype(float), axis=1)
    most = np.linalg.norm(anchors.astype(float), axis=1).max() * lengths.max()
    if most >= LIMIT:
        raise OverflowError("scores of these vectors may not fit 64 bits")
    kind = np.float64 if most < 1 << 52 else np.int64  # doubles hold such whole numbers exactly, and multiply faster
    anchors, rows = anchors.astype(kind), rows.astype(kind)
    middle, radius = np.zeros((len(anchors), len(rows))), np.zeros((len(anchors), len(rows)))
    for level in levels:
        near = np.arange(len(rows))
        if level[0]:  # all but the root, which is anchor 0
            middle[level] = middle[parent[level]]
            radius[level] = radius[parent[level]] + edge[level, None] * lengths * (1 + 1e-9)
            near = np.flatnonzero(reaches(level, middle[level] - radius[level], middle[level] + radius[level]).any(axis=0))
        scores = anchors[level] @ rows[near].T
        middle[np.ix_(level, near)], radius[np.ix_(level, near)] = scores, 0
        for anchor, exact in zip(level, scores):
            yield int(anchor), near, exact.astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, ties to the smaller id."""
    at = np.arange(len(ids))
    if len(ids) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def find_positives(block, batch, k: int) -> Iterator[pd.DataFrame]:
    """Each anchor's ``k`` best other rows of its own label within one block."""
    (ids, labels, rows), (anchor_ids, anchor_labels, anchors) = unpacked(block), unpacked(batch)

    def reaches(level: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        own = (labels == anchor_labels[level, None]) & (ids != anchor_ids[level, None])
        if len(ids) <= k:
            return own
        floor = np.partition(np.where(own, low, -np.inf), len(ids) - k, axis=1)[:, len(ids) - k]
        return own & (high >= floor[:, None])

    for anchor, near, scores in scores_in_reach(anchors, rows, reaches):
        own = (labels[near] == anchor_labels[anchor]) & (ids[near] != anchor_ids[anchor])
        near, scores = near[own], scores[own]
        top = best(ids[near], scores, k)
        yield pd.DataFrame({"query_id": anchor_ids[anchor], "vec_id": ids[near[top]], "score": scores[top]})


def find_negatives(block, batch, k: int, low: int, high: int) -> Iterator[pd.DataFrame]:
    """For each anchor and positive score the ``k`` best rows of other labels within one block whose scores are
    ``low`` to ``high`` percent of it."""
    (ids, labels, rows), (anchor_ids, anchor_labels, anchors) = unpacked(block), unpacked(batch)
    # A window holds whole scores s with low * positive <= 100 * s <= high * positive; negative scores leave it empty.
    windows = {a: [] for a in anchor_ids.tolist()}
    for p in batch.positives:
        windows[p["query_id"]].append((p["score"], -(-low * p["score"] // 100), high * p["score"] // 100))
    windows = {a: [w for w in found if w[1] <= w[2]] for a, found in windows.items()}
    lowest = np.array([min((w[1] for w in windows[a]), default=np.inf) for a in anchor_ids.tolist()])
    highest = np.array([max((w[2] for w in windows[a]), default=-np.inf) for a in anchor_ids.tolist()])

    def reaches(level: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return (labels != anchor_labels[level, None]) & (most >= lowest[level, None]) & (least <= highest[level, None])

    for anchor, near, scores in scores_in_reach(anchors, rows, reaches):
        inside = (labels[near] != anchor_labels[anchor]) & (scores >= lowest[anchor]) & (scores <= highest[anchor])
        near, scores = near[inside], scores[inside]
        for positive, least, most in set(windows[int(anchor_ids[anchor])]):
            fitting = np.flatnonzero((scores >= least) & (scores <= most))
            top = fitting[best(ids[near[fitting]], scores[fitting], k)]
            yield pd.DataFrame({"query_id": anchor_ids[anchor], "positive_score": positive, "vec_id": ids[near[top]], "score": scores[top]})


def meet(blocks: DataFrame, batches: DataFrame, find: Callable, schema: str, batches_together: int = 64) -> DataFrame:
    """Apply ``find`` to every block of rows and every batch of anchors of one width. A task holds one block and up
    to ``batches_together`` batches, so rows are sent once for that many and anchors once for each block."""
    numbers, sets = [r[0] for r in blocks.select("block").distinct().collect()], max(1, math.ceil(batches.count() / batches_together))
    rows = blocks.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(sets - 1))))
    asked = (batches.withColumn("set", F.pmod(F.xxhash64("batch"), F.lit(sets)).cast("int"))
             .withColumn("block", F.explode(F.array(*map(F.lit, numbers)).cast("array<int>"))))

    def search(block: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        found = [f for b in block.itertuples() for a in batch.itertuples() for f in find(b, a)]
        return pd.concat(found) if found else pd.DataFrame()

    return rows.groupBy("block", "width", "set").cogroup(asked.groupBy("block", "width", "set")).applyInPandas(search, schema)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows (vec_id, label, vector); of those that share a vec_id the smallest by label and vector."""
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   rows_per_block: int = 1 << 14, anchors_per_tree: int = 256) -> DataFrame:
    """Hard negatives of ``anchors`` among ``rows``; both hold (vec_id long, label long, vector array<long>) without
    nulls, and an anchor meets vectors of its own length only. A score is the inner product.

    An anchor's positives are its ``positives`` best other rows of the same label. For each of them the ``negatives``
    best rows of other labels are returned whose score is ``low`` to ``high`` percent of the positive's: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score. Ties go to the smaller id. A positive without such
    rows has none in the result, an empty table gives an empty one. Of rows that share a vec_id one takes part, the
    smallest by label and vector. Scores that may not fit 64 bits are an error."""
    rows = cut_lineage(distinct_rows(rows))
    count = math.ceil(rows.count() / rows_per_block) or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    blocks = cut_lineage(dealt.groupBy("block", F.size("vector").alias("width")).applyInPandas(
        lambda key, block: packed(block, block=key[0]), f"block int, {PACKED}"))

    # Anchors in the same corner of space come together, so that their trees have short edges.
    corner = F.transform(F.slice("vector", 1, 24), lambda x: x >= 0)
    anchors = cut_lineage(distinct_rows(anchors).select("*", F.size("vector").alias("width"), corner.alias("corner")))
    parts = math.ceil(anchors.count() / anchors_per_tree) or 1

    def plant(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for table in tables:
            for _, same in table.groupby("width"):
                for at in range(0, len(same), anchors_per_tree):
                    yield packed(same[at : at + anchors_per_tree], batch=number)
                    number += 1

    trees = cut_lineage(anchors.repartitionByRange(parts, "width", "corner", "vec_id").sortWithinPartitions("width", "corner", "vec_id")
                        .mapInPandas(plant, f"batch long, {PACKED}"))
    found = meet(blocks, trees, lambda b, a: (f.assign(batch=a.batch) for f in find_positives(b, a, positives)), f"{FOUND}, batch long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    chosen = cut_lineage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives))
    wanted = trees.join(chosen.groupBy("batch").agg(F.collect_list(F.struct("query_id", "score")).alias("positives")), "batch")
    below = meet(blocks, wanted, lambda b, a: find_negatives(b, a, negatives, low, high), f"positive_score long, {FOUND}")
    order = Window.partitionBy("query_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    below = below.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    # Positives with equal scores have the same negatives.
    pairs = chosen.select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(below, ["query_id", "positive_score"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
