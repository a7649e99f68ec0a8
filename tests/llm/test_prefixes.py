"""Prefix tries against nested loops. The conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from logweave.llm.prefixes import NODE, gather_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def nodes_of(conversations: dict[int, list[tuple[str, str]]]) -> set:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def rows_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, i, role, text, "mine") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("rows_per_shard", [3, 10_000])
def test_trie_equals_nested_loops(spark, rows_per_shard):
    draw = random.Random(rows_per_shard)
    turns = [("user", "a b c"), ("user", "a"), ("tool", "a b c"), ("user", "x  y")]
    conversations = {i * 3: draw.choices(turns[: 1 + i % 4], k=draw.randint(1, 6)) for i in range(120)}
    conversations |= {1000 + i: [turns[0]] * (35 + i % 3) for i in range(9)}  # longer than one padded matrix
    conversations |= {2000 + i: conversations[3] for i in range(40)}  # copies over several ranges
    got = prefix_trie(gather_turns(spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)), rows_per_shard).collect()
    assert got[0].__fields__ == NODE
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == nodes_of(conversations)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "last", "x"), (1, None, "user", "first", "x"), (1, 1, None, None, "x"), (1, 1, None, None, "x"),
            (2, 0, "user", "first", "x"), (None, 0, "user", "lost", "x"), (3, 5, "b", "tie", "x"), (3, 5, "a", "tie", "x")]
    got = prefix_trie(gather_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {tuple(r) for r in got} == nodes_of({
        1: [("user", "first"), ("", ""), ("", ""), ("user", "last")], 2: [("user", "first")], 3: [("a", "tie"), ("b", "tie")]})


def test_conversations_without_turns(spark):
    gathered = gather_turns(spark.createDataFrame([(5, 0, "user", "hello", "x")], SCHEMA))
    silent = spark.createDataFrame([(4, None), (7, [])], "conv_id long, turns array<struct<digest: string, words: long>>")
    assert {tuple(r) for r in prefix_trie(gathered.union(silent)).collect()} == nodes_of({4: [], 5: [("user", "hello")], 7: []})
    assert {tuple(r) for r in prefix_trie(silent).collect()} == nodes_of({4: [], 7: []})
    assert prefix_trie(gathered.limit(0)).count() == 0
