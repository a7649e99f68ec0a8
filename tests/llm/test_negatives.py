"""Hard negatives against a loop over all pairs. The vectors are made up for the tests."""

import random

import numpy as np
import pytest

from logweave.llm.negatives import hard_negatives, scores_in_reach

SCHEMA = "vec_id long, label long, vector array<long>, rank string"


def mined(rows: list[tuple], anchors: set[int], positives: int = 5, negatives: int = 3) -> set:
    found = set()
    for a, label, x, *_ in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), b, other == label) for b, other, y, *_ in rows if b != a and len(y) == len(x))
        for s, p, _ in [r for r in scored if r[2]][:positives]:
            fitting = [(-t, b) for t, b, same in scored if not same and 50 * -s <= 100 * -t <= 95 * -s]
            found |= {(a, p, i + 1, b, -s, t) for i, (t, b) in enumerate(fitting[:negatives])}
    return found


@pytest.mark.parametrize("sizes", [{}, {"rows_per_block": 20, "anchors_per_tree": 4}])
def test_negatives_equal_a_loop_over_all_pairs(spark, sizes):
    draw = random.Random(3)
    rows = [(i, draw.randint(0, 3), [draw.randint(-4, 9) for _ in range(6 if i % 9 else 2)], "mine") for i in range(200)]
    rows += [(500 + i, i % 2, [5, 5, 5, 5, 5, 5], "mine") for i in range(60)]  # equal vectors, so scores tie
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    anchors = {r[0] for r in rows if r[0] % 5 == 0}
    got = hard_negatives(table, table.where("vec_id % 5 = 0"), **sizes).collect()
    assert {tuple(r) for r in got} == mined(rows, anchors) and len(got) == len(set(got))


def test_repeated_rows_large_scores_and_empty_tables(spark):
    big = 1 << 29
    rows = [(1, 0, [big, 1], "x"), (2, 0, [big, 3], "x"), (3, 1, [big - (1 << 25), 2], "x"), (4, 1, [big // 3, 2], "x")]
    table = spark.createDataFrame([*rows, (3, 1, [big, 9], "x"), rows[1]], SCHEMA)
    assert {tuple(r) for r in hard_negatives(table, table.where("vec_id = 1")).collect()} == mined(rows, {1})
    assert hard_negatives(table.limit(0), table).count() == 0 and hard_negatives(table, table.limit(0)).count() == 0
    with pytest.raises(Exception, match="may not fit 64 bits"):
        wide = spark.createDataFrame([(i, 0, [1 << 40, 1], "x") for i in range(3)], SCHEMA)
        hard_negatives(wide, wide).collect()


def test_rows_out_of_reach_are_not_scored():
    draw = np.random.default_rng(0)
    anchors = draw.integers(990, 1010, (20, 8))
    rows = np.concatenate([draw.integers(990, 1010, (50, 8)), draw.integers(0, 9, (1000, 8))])
    scored = [near for _, near, _ in scores_in_reach(anchors, rows, lambda level, low, high: high > 7_000_000)]
    assert len(scored[0]) == 1050 and all(set(near) == set(range(50)) for near in scored[1:])
