import random
from collections import Counter

import pytest

from logweave.plans import behavior, distributions, location
from logweave.sources.tables import SCHEMAS

from conftest import assert_same

CASES = [
    (location, "location_heatmap", "LOCATION_HEATMAP_SQL"),
    (location, "location_pipe_export", "LOCATION_PIPE_EXPORT_SQL"),
    (behavior, "hot_items", "HOT_ITEMS_SQL"),
    (behavior, "behavior_tumbling_counts", "BEHAVIOR_TUMBLING_SQL"),
    (behavior, "behavior_sliding_counts", "BEHAVIOR_SLIDING_SQL"),
    (behavior, "category_behavior_funnel", "CATEGORY_FUNNEL_SQL"),
    (behavior, "user_timelines", "USER_TIMELINES_SQL"),
    (distributions, "air_quality_distribution", "AIR_QUALITY_SQL"),
    (distributions, "playtime_distribution", "PLAYTIME_SQL"),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_event_query_matches_sql(spark, base, duck, module, name, sql):
    assert_same(getattr(module, name)(spark, base), duck, getattr(module, sql))


def test_band_edges(spark):
    rows = [(-999.0,), (0.0,), (50.0,), (51.0,), (500.0,), (501.0,), (None,)]
    df = spark.createDataFrame(rows, "v double").select(distributions.band("v", distributions.PM25_BOUNDS).alias("b"))
    assert [r.b for r in df.collect()] == [2, 1, 1, 2, 6, 7, None]


def test_item_views_take_one_row_for_windows_alike(spark):
    views = spark.createDataFrame([(10, 7), (20, 7), (650, 7)], "ts long, item_id long")
    runs = behavior.sliding_item_views(views, 3600, 300).select("from_s", "until_s", "view_count")
    assert sorted(map(tuple, runs.collect())) == [(300, 900, 2), (900, 3900, 3), (3900, 4500, 1)]
    # Partitions of a given number are not merged into a few large ones.
    assert "REPARTITION_BY_NUM" in runs._jdf.queryExecution().executedPlan().toString()


def test_top_items_equal_counting_every_window(spark):
    """Made up: repeated views, equal counts, items and times that are null, times before 1970, a pause of hours."""
    rng = random.Random(3)
    rows = [(rng.choice([None, rng.randrange(-9000, 9000), rng.randrange(50_000, 54_000)]), rng.choice([None, 1, 1, 1, *range(2, 9)]))
            for _ in range(300)]
    windows = {}
    for ts, item in rows + rows[:20]:
        for k in range(1, 13) if ts is not None else ():
            windows.setdefault((ts // 300 + k) * 300, Counter())[item] += 1
    want = set()
    for end, counts in windows.items():
        best = sorted(counts.items(), key=lambda c: (-c[1], c[0] is not None, c[0] or 0))[:3]
        want |= {(end, rank, item, n) for rank, (item, n) in enumerate(best, 1)}
    views = spark.createDataFrame(rows + rows[:20], "ts long, item_id long")
    got = behavior.top_items(behavior.sliding_item_views(views)).selectExpr("unix_seconds(window_end)", "rank", "item_id", "view_count")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert behavior.top_items(behavior.sliding_item_views(views.where("false"))).isEmpty()


def test_journeys_leave_out_items_never_bought_early(spark, tmp_path, monkeypatch):
    """Made up: repeated rows, users and items that are null, events without a time."""
    rows = [(1, 5, "pv", 10), (1, 5, "pv", 10), (1, 5, "buy", 90_000), (1, 5, "buy", 90_000), (1, 5, "cart", 90_001), (1, 6, "pv", 20),
            (2, 5, "fav", 30), (None, 5, "cart", 40), (None, 5, "buy", 50), (None, 6, "pv", 40), (3, None, "fav", 60), (3, None, "buy", 60),
            (4, 7, "buy", None), (4, 7, "pv", 70), (5, 8, None, 80), (5, 8, "buy", 80), (5, 8, "pv", None)]
    table = spark.createDataFrame([(u, i, 1, b, t) for u, i, b, t in rows], SCHEMAS["user_behavior"])
    table.write.parquet(f"{tmp_path}/user_behavior.parquet")
    followed = []
    running_values = behavior.running_values
    monkeypatch.setattr(behavior, "running_values", lambda df, *a, **b: followed.append(df) or running_values(df, *a, **b))
    got = behavior.purchase_journeys(spark, str(tmp_path)).collect()
    assert set(map(tuple, got)) == {(1, 5, 90_000, 2, 0, 0, 89_990), (None, 5, 50, 0, 1, 0, 10), (3, None, 60, 0, 0, 1, 0), (5, 8, 80, 1, 0, 0, None)}
    assert {(r.user_id, r.item_id) for r in followed[0].collect()} == {(1, 5), (None, 5), (3, None), (4, 7), (5, 8)}
