"""The prefix trie of conversations: which opening turns conversations share, and what sharing them saves.

Conversations are sorted by their turns and dealt in ranges. Each range numbers its turns and lays the
conversations out as rows of a padded matrix, so that a numpy lexsort orders them and the columns that changed
from one row to the next tell where nodes start. A node is then a stretch of rows, and every figure of a depth is
one reduceat. Only nodes that cross the border of two ranges are put together afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.sizing import broadcast_if_small
from logweave.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16  # bytes that stand for a turn
COLUMNS = 16  # of a padded matrix; longer conversations go on in the next one
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
PART = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, begun int, parent_begun int, shard int, ends binary")


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text), other columns ignored: per conversation its turns in
    order, each a digest of role and text and the text's words. Null turns come first; equal ones are ordered by
    role and text. A null role or text is empty; rows without conv_id are left out. All turns of a conversation, at
    about 100 bytes each, pass through one task."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    kept = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("begin"), digest.alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ordered = F.sort_array(F.collect_list(kept))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))
            .select(F.col("conv_id").cast("long"), F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns")))


def padded(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """Turns ``first`` to ``first + COLUMNS`` of some conversations as rows, -1 where one has ended."""
    column = first + np.arange(COLUMNS)
    inside = column < lengths[:, None]
    return np.where(inside, ids[np.where(inside, begins[:, None] + column, 0)], -1)


def sort_rows(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of conversations by their turns, then by id, and how many turns each shares with the one before
    it (-1 for the first)."""
    order = np.argsort(conv, kind="stable")
    shared = np.full(len(order), -1)
    group, open_, first = np.zeros(len(order), np.int64), np.arange(len(order)), 0
    while len(open_):
        rows = order[open_]
        matrix = padded(ids, begins[rows], lengths[rows], first)
        inner = np.lexsort((*matrix.T[::-1], group[open_]))
        order[open_], matrix = rows[inner], matrix[inner]
        together = np.append(False, np.diff(group[open_]) == 0)
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        same = first + np.append(0, (~changed).sum(axis=1))
        shared[open_] = np.where(together, np.minimum(same, lengths[order[open_]]), shared[open_])
        first += COLUMNS
        starts = ~together | (same < first)
        run = np.cumsum(starts) - 1
        group[open_] = open_[np.flatnonzero(starts)][run]
        open_ = open_[(np.bincount(run)[run] > 1) & (lengths[order[open_]] > first)]
    return order, shared


def begin_of(shard: int, depth: int, borders: dict[int, tuple[int, int]]) -> int:
    """The range where the node begins that holds the first conversation of ``shard`` at ``depth``."""
    earlier = sorted((s for s in borders if s <= shard), reverse=True)
    for here, previous in zip(earlier, earlier[1:]):
        if borders[here][0] < depth:
            return here
        if borders[previous][1] < depth:
            return previous
    return earlier[-1]


def shard_nodes(conv: np.ndarray, digests: np.ndarray, words: np.ndarray, lengths: np.ndarray, shard: int, borders: dict[int, tuple[int, int]]) -> Iterator[pd.DataFrame]:
    """The nodes of one range. ``borders`` tells for every range how many turns its first conversation shares with
    the last one before it, and how many with its own last one. Nodes that cross a border come as parts, named by
    the range where they begin."""
    numbers = np.lexsort((digests[:, 1], digests[:, 0]))
    ids = np.zeros(len(digests), np.int64)
    ids[numbers] = np.cumsum(np.append(0, (np.diff(digests[numbers].view(np.int64), axis=0) != 0).any(axis=1)))[: len(ids)]
    begins = np.cumsum(lengths) - lengths
    order, shared = sort_rows(ids if len(ids) else np.zeros(1, np.int64), begins, lengths, conv)
    conv, lengths, begins = conv[order], lengths[order], begins[order]
    spoken = np.append(0, np.cumsum(words))
    after = min((s for s in borders if s > shard), default=None)
    shared[0], next_shared = borders[shard][0], np.append(shared[1:], borders[after][0] if after is not None else -1)
    leaf = next_shared < lengths
    reused = spoken[begins + np.maximum(shared, 0)] - spoken[begins]  # words of the turns shared with the row before
    common = np.maximum(shared, next_shared)  # deeper nodes hold this conversation alone
    # Of each row's deepest node so far, the smallest conversation and, if the node crosses a border, where it begins.
    parent, parent_begun = np.full(len(conv), -1), np.full(len(conv), -1)
    for depth in range(int(common.max()) + 1):
        rows = np.flatnonzero(common >= depth)
        starts = np.flatnonzero((shared[rows] < depth) | (rows == 0))
        sizes = np.diff(starts, append=len(rows))
        smallest = np.minimum.reduceat(conv[rows], starts)
        begun = np.full(len(starts), -1)
        if next_shared[-1] >= depth:
            begun[-1] = shard
        if shared[0] >= depth:
            begun[0] = begin_of(shard, depth, borders)
        again = shared[rows] >= depth
        saved = np.where(again, reused[rows] - (spoken[begins[rows] + max(depth - 1, 0)] - spoken[begins[rows]]), 0)
        ending = lengths[rows] == depth
        ends = np.add.reduceat(ending, starts, dtype=np.int64)
        texts = [",".join(map(str, conv[rows[s : s + n]].tolist())).encode() for s, n in zip(starts, ends)]
        first = rows[starts]
        yield pd.DataFrame({
            "conv_id": smallest, "depth": depth, "parent_conv_id": nullable(parent[first], depth > 0), "n_convs": sizes,
            "n_children": np.add.reduceat((lengths[rows] > depth) & (shared[rows] <= depth), starts, dtype=np.int64),
            "n_leaves": np.add.reduceat(leaf[rows], starts, dtype=np.int64), "saved_tokens": np.add.reduceat(saved, starts),
            "ends_sha256": [hashlib.sha256(t).hexdigest() for t in texts], "begun": nullable(begun, begun >= 0),
            "parent_begun": nullable(parent_begun[first], parent_begun[first] >= 0), "shard": shard,
            "ends": [t if b >= 0 else None for t, b in zip(texts, begun)]})
        parent[rows], parent_begun[rows] = np.repeat(smallest, sizes), np.repeat(begun, sizes)
    alone = lengths - common
    row = np.repeat(np.arange(len(conv)), alone)
    depth = common[row] + 1 + np.arange(len(row)) - np.repeat(np.cumsum(alone) - alone, alone)
    top, last = depth == common[row] + 1, depth == lengths[row]
    nothing = hashlib.sha256(b"").hexdigest()
    own = [hashlib.sha256(str(c).encode()).hexdigest() for c in conv.tolist()]
    crossing = top & (parent_begun[row] >= 0)
    for at in range(0, len(row), 100_000):  # long conversations have many nodes
        s = slice(at, at + 100_000)
        yield pd.DataFrame({
            "conv_id": conv[row[s]], "depth": depth[s], "parent_conv_id": nullable(np.where(top[s], parent[row[s]], conv[row[s]]), depth[s] > 0),
            "n_convs": 1, "n_children": np.where(last[s], 0, 1), "n_leaves": 1, "saved_tokens": 0,
            "ends_sha256": [own[r] if l else nothing for r, l in zip(row[s], last[s])], "begun": nullable(depth[s], False),
            "parent_begun": nullable(parent_begun[row[s]], crossing[s]), "shard": shard, "ends": None})


def nullable(values: np.ndarray, present) -> pd.Series:
    return pd.Series(pd.arrays.IntegerArray(np.asarray(values, np.int64), ~np.broadcast_to(present, len(values)).copy()))


def hash_ends(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's joined ids, from parts sorted by node and range. Holds one part at a time."""
    node, state, filled = None, None, False
    for batch in parts:
        done = []
        for begun, depth, ends in zip(batch["begun"], batch["depth"], batch["ends"]):
            if (begun, depth) != node:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state, filled = (begun, depth), hashlib.sha256(), False
            if ends:
                state.update(b"," + ends if filled else ends)
                filled = True
        yield pd.DataFrame(done, columns=["begun", "depth", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=["begun", "depth", "ends_sha256"])


def prefix_trie(conversations: DataFrame, rows_per_shard: int = 50_000) -> DataFrame:
    """One row for every distinct opening of the ``conversations`` (conv_id, turns as :func:`gather_turns` makes
    them; ids unique), from the empty one at depth 0:

    conv_id (smallest conversation that opens so) and depth name the node; parent_conv_id is its parent's (null for
    the root); n_convs, n_children and n_leaves (childless nodes below, itself included) count; saved_tokens are the
    words that needn't be repeated when every node below is stored once; ends_sha256 is the SHA-256 of the ids of the
    conversations that end here, ascending and joined by commas. Null or empty ``turns`` end at the root. An empty
    table has no nodes. Turns are told apart by 128 bits of their SHA-256."""
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = cut_lineage(conversations.select("conv_id", F.unhex(F.array_join(turns["digest"], "")).alias("sequence"), turns["words"].alias("words")))
    shards = max(1, math.ceil(rows.count() / rows_per_shard))
    dealt = cut_lineage(rows.repartitionByRange(shards, "sequence", "conv_id").withColumn("shard", F.spark_partition_id()))

    @F.pandas_udf("int")
    def shared_turns(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([-1 if a is None else len(commonprefix([a, b])) // DIGEST for a, b in zip(left, right)])

    # One row for each range: its first and last sequence, and the last one before it.
    edges = dealt.groupBy("shard").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last"))
    edges = edges.withColumn("before", F.lag("last").over(Window.orderBy("shard")))
    shared = edges.select("shard", shared_turns("before", "first"), shared_turns("first", "last"))
    borders = {shard: (before, within) for shard, before, within in shared.collect()}

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = [b for b in batches if len(b)]
        if batches:
            shard = pd.concat(batches, ignore_index=True)
            lengths = np.array([len(s) for s in shard["sequence"]]) // DIGEST
            digests = np.frombuffer(b"".join(shard["sequence"]), ">u8").astype(np.uint64).reshape(-1, 2)
            yield from shard_nodes(shard["conv_id"].to_numpy(np.int64), digests, np.concatenate([np.zeros(0, np.int64), *shard["words"]]).astype(np.int64),
                                   lengths, int(shard["shard"].iloc[0]), borders)

    nodes = cut_lineage(dealt.mapInPandas(build, PART))
    parts = nodes.where("begun is not null")
    hashes = (parts.select("begun", "depth", "shard", "ends").repartition("begun", "depth").sortWithinPartitions("begun", "depth", "shard")
              .mapInPandas(hash_ends, "begun int, depth long, ends_sha256 string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    crossing = cut_lineage(parts.groupBy("begun", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_begun").alias("parent_begun"), *sums)
                           .join(hashes, ["begun", "depth"]))
    whole = nodes.where("begun is null").select(*NODE, "parent_begun").unionByName(
        crossing.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*NODE, "parent_begun"))
    parents = broadcast_if_small(crossing.select(F.col("begun").alias("parent_begun"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent")))
    return (whole.join(parents, ["parent_begun", "depth"], "left")
            .withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id")).select(*NODE))
