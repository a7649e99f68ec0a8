"""User-behaviour jobs: trending items per sliding window, event-time window
counts, a per-category funnel and per-user timelines.

The batch forms count every row however late; ``logweave.streaming.behavior``
runs the window jobs on a stream with a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.chunks import number_visits, running_values
from logweave.operators.ordering import top_n_per_group
from logweave.operators.prefix import running_aggregate
from logweave.session import shuffle_partitions
from logweave.sources.tables import load


def pane_counts(events: DataFrame, pane_seconds: int) -> DataFrame:
    """Views per (pane, item): the pre-aggregation that keeps a hot item cheap."""
    return events.groupBy(F.floor(F.col("ts") / pane_seconds).alias("pane"), "item_id").agg(
        F.count(F.lit(1)).alias("views"))


def sliding_item_views(events: DataFrame, size_seconds: int = 3600, slide_seconds: int = 300) -> DataFrame:
    """Views of every item in the windows [end - size, end), ends on multiples of ``slide``. An item has one row for
    each run of windows with the same panes of it: the windows with ``from_s`` <= end < ``until_s``."""
    return window_views(pane_counts(events, slide_seconds), size_seconds, slide_seconds)


def window_views(panes: DataFrame, size_seconds: int, slide_seconds: int) -> DataFrame:
    """The same from rows already counted per pane. A pane's views come in with the first window that holds it and go
    out ``size`` later, so an item has at most two runs a pane, not ``size / slide`` windows."""
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    first = (F.col("pane") + 1) * slide_seconds
    # Panes are brought together by item before each becomes two rows. A fixed number of partitions is not merged by
    # their size, which is far below what the rows take once they are sorted.
    changes = panes.where(F.col("pane").isNotNull()).repartition(shuffle_partitions(panes.sparkSession), "item_id").select(
        "item_id", F.stack(F.lit(2), first, F.col("views"), first + size_seconds, -F.col("views")).alias("from_s", "change"))
    in_time = Window.partitionBy("item_id").orderBy("from_s")
    runs = changes.select("item_id", "from_s", F.lead("from_s").over(in_time).alias("until_s"),
                          F.sum("change").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("view_count"))
    return runs.where("from_s < until_s AND view_count > 0")


def top_items(runs: DataFrame, n: int = 3, slide_seconds: int = 300) -> DataFrame:
    """Rank items per window by views desc then id; keep ranks 1..n. Of the runs over the same windows only the first
    ``n`` can be among a window's first ``n``, so only those are laid out window by window."""
    order = [F.col("view_count").desc(), F.col("item_id").asc()]
    leading = top_n_per_group(runs, ["from_s", "until_s"], order, n)
    ends = F.sequence(F.col("from_s"), F.col("until_s") - slide_seconds, F.lit(slide_seconds))
    ranked = top_n_per_group(leading.select(F.explode(ends).alias("end_s"), "item_id", "view_count"), ["end_s"], order, n)
    return ranked.select(F.timestamp_seconds("end_s").alias("window_end"), F.col("rank").cast("int"),
                         "item_id", "view_count")


def hot_items(spark: SparkSession, base: str, n: int = 3, size_seconds: int = 3600,
              slide_seconds: int = 300) -> DataFrame:
    """Top ``n`` most viewed ('pv') items of every one-hour window sliding by five minutes."""
    views = load(spark, base, "user_behavior").where(F.col("behavior") == "pv").select("ts", "item_id")
    return top_items(sliding_item_views(views, size_seconds, slide_seconds), n, slide_seconds)


def window_counts(events: DataFrame, size_seconds: int, slide_seconds: int | None = None) -> DataFrame:
    """Rows per (window, behavior) for windows aligned to the epoch; a row lies in
    ``size / slide`` windows."""
    slide = slide_seconds or size_seconds
    if size_seconds % slide:
        raise ValueError("window size must be a multiple of the slide")
    last = F.floor(F.col("ts") / slide) * slide
    starts = F.sequence(last - (size_seconds - slide), last, F.lit(slide)) if slide != size_seconds else F.array(last)
    rows = events.where(F.col("behavior").isNotNull()).select(F.explode(starts).alias("s"), "behavior")
    agg = rows.groupBy("s", "behavior").agg(F.count(F.lit(1)).alias("events"))
    return agg.select(F.timestamp_seconds("s").alias("window_start"),
                      F.timestamp_seconds(F.col("s") + size_seconds).alias("window_end"), "behavior", "events")


def behavior_tumbling_counts(spark: SparkSession, base: str, seconds: int = 5) -> DataFrame:
    return window_counts(load(spark, base, "user_behavior"), seconds)


def behavior_sliding_counts(spark: SparkSession, base: str, size: int = 10, slide: int = 5) -> DataFrame:
    return window_counts(load(spark, base, "user_behavior"), size, slide)


def category_behavior_funnel(spark: SparkSession, base: str) -> DataFrame:
    """pv / cart / fav / buy counts and distinct viewers and buyers per category.

    First aggregates per (category, user) — which also absorbs a hot item's rows
    map-side — then per category, instead of planning two distinct aggregates
    (which would triple every row with an Expand)."""
    kinds = ["pv", "cart", "fav", "buy"]
    rows = load(spark, base, "user_behavior").where(F.col("behavior").isin(*kinds))
    per_user = rows.groupBy("category_id", "user_id").agg(
        *[F.count_if(F.col("behavior") == k).alias(k) for k in kinds])
    return per_user.groupBy("category_id").agg(
        *[F.sum(k).alias(k) for k in kinds],
        F.count_if(F.col("pv") > 0).alias("viewers"),
        F.count_if(F.col("buy") > 0).alias("buyers"))


def user_timelines(spark: SparkSession, base: str) -> DataFrame:
    """Every event numbered within its user in (ts, item_id, behavior NULLs first)
    order. Numbering is a running count over range slices, so a user holding a
    large share of all events is still split across tasks."""
    events = load(spark, base, "user_behavior").select("user_id", "ts", "item_id", "behavior")
    numbered = running_aggregate(events, None, ["ts", "item_id", "behavior"], keys=["user_id"], how="count",
                                 out="pos")
    return numbered.select("user_id", "pos", "ts", "item_id", "behavior")


HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (floor(ts / 300)::BIGINT + 1 + k) * 300 AS end_s FROM v, range(12) t(k)),
c AS (SELECT end_s, item_id, count(*)::BIGINT AS view_count FROM w GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS INTEGER) AS rank FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, rank, item_id, view_count FROM r WHERE rank <= 3
"""

BEHAVIOR_TUMBLING_SQL = """
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end, behavior,
       count(*)::BIGINT AS events
FROM (SELECT floor(ts / 5)::BIGINT * 5 AS s, behavior FROM user_behavior WHERE behavior IS NOT NULL) GROUP BY s, behavior
"""

BEHAVIOR_SLIDING_SQL = """
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 10) * 1000000) AS window_end, behavior,
       count(*)::BIGINT AS events
FROM (SELECT floor(ts / 5)::BIGINT * 5 - k * 5 AS s, behavior FROM user_behavior, range(2) t(k)
      WHERE behavior IS NOT NULL) GROUP BY s, behavior
"""

CATEGORY_FUNNEL_SQL = """
SELECT category_id,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS pv, count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS cart,
       count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS fav, count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buy,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv')::BIGINT AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy')::BIGINT AS buyers
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY category_id
"""

USER_TIMELINES_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id, behavior NULLS FIRST)::BIGINT AS pos,
       ts, item_id, behavior
FROM user_behavior
"""


# ---------------------------------------------------------------- visits and purchases

def sessions(events: DataFrame, gap: int = 1800) -> DataFrame:
    """Visits of every user: a new one starts more than ``gap`` seconds after the user's previous event."""
    return number_visits(events, ["user_id"], "ts", gap, out="session_no").groupBy("user_id", "session_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("item_id").alias("items"), F.count_if(F.col("behavior") == "pv").alias("views"),
        F.count_if(F.col("behavior") == "buy").alias("purchases"))


def user_sessions(spark: SparkSession, base: str, gap: int = 1800) -> DataFrame:
    """Every user's visits, separated by more than ``gap`` idle seconds, with what happened in each."""
    return sessions(load(spark, base, "user_behavior"), gap)


def buyer_retention(spark: SparkSession, base: str) -> DataFrame:
    """For users grouped by the UTC day of their first purchase, how many buy again on each later day."""
    buys = load(spark, base, "user_behavior").where(F.col("behavior") == "buy")
    days = buys.select("user_id", F.floor(F.col("ts") / 86_400).cast("int").alias("day")).distinct()
    first = days.withColumn("first", F.min("day").over(Window.partitionBy("user_id")))
    counts = first.groupBy("first", (F.col("day") - F.col("first")).alias("day_offset")).agg(F.count(F.lit(1)).alias("buyers"))
    # Everyone buys on their first day, so the largest count is the group's size.
    size = F.max("buyers").over(Window.partitionBy("first"))
    return counts.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("first")).alias("first_day"), "day_offset",
                         size.alias("new_buyers"), "buyers", (F.col("buyers") / size).alias("share"))


def items_bought_together(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """For every bought item the ``n`` other items that most of its buyers bought too. Each pair of a user's
    items is counted once and then seen from both sides."""
    buys = load(spark, base, "user_behavior").where(F.col("behavior") == "buy").select("user_id", "item_id").distinct()
    buyers = buys.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = (buys.join(buys.withColumnRenamed("item_id", "other_item_id"), "user_id").where("item_id < other_item_id")
             .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("buyers_both")))
    both = pairs.union(pairs.select("other_item_id", "item_id", "buyers_both"))
    best = top_n_per_group(both, ["item_id"], [F.col("buyers_both").desc(), F.col("other_item_id").asc()], n)
    return best.join(buyers, "item_id").select(
        "item_id", F.col("rank").cast("int").alias("rank"), "other_item_id", "buyers_both", (F.col("buyers_both") / F.col("buyers")).alias("share"))


def purchase_journeys(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase with the views, carts and favourites of the item by the same user since they last bought it, and
    the seconds from the first of those to the purchase."""
    events = load(spark, base, "user_behavior").where(F.col("behavior").isin("pv", "cart", "fav", "buy"))
    key = ["user_id", "item_id"]
    # Most items that a user looks at are never bought, so their events end here. Dealing the others out by time as well
    # leaves the join free to split a user and item with very many events.
    bought_items = events.where(F.col("behavior") == "buy").select(*[F.col(k).alias(f"_{k}") for k in key]).distinct()
    led_to_buy = events.join(bought_items, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], "left_semi")
    moments = led_to_buy.repartition(*key, "ts").groupBy(*key, "ts").agg(
        F.count_if(F.col("behavior") == "buy").alias("buys"), F.count_if(F.col("behavior") == "pv").alias("views"),
        F.count_if(F.col("behavior") == "cart").alias("carts"), F.count_if(F.col("behavior") == "fav").alias("favs"))
    bought = F.when(F.col("buys") > 0, F.col("ts"))
    led = running_values(moments, "ts", 86_400, {"bought_ts": (key, "min", bought)}, backwards=True).where("bought_ts IS NOT NULL")
    touched = F.min(F.when(F.col("views") + F.col("carts") + F.col("favs") > 0, F.col("ts")))
    return led.groupBy(*key, "bought_ts").agg(
        F.sum("views").alias("views"), F.sum("carts").alias("carts"), F.sum("favs").alias("favs"),
        (F.col("bought_ts") - touched).alias("seconds_to_buy"))


PURCHASE_JOURNEYS_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy'),
t AS (SELECT t.user_id, t.item_id, t.ts, t.behavior, b.ts AS bought_ts FROM user_behavior t
      ASOF JOIN b ON t.user_id = b.user_id AND t.item_id = b.item_id AND t.ts <= b.ts WHERE t.behavior IN ('pv', 'cart', 'fav'))
SELECT b.user_id, b.item_id, b.ts AS bought_ts, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, b.ts - min(t.ts) AS seconds_to_buy
FROM b LEFT JOIN t ON t.user_id = b.user_id AND t.item_id = b.item_id AND t.bought_ts = b.ts GROUP BY b.user_id, b.item_id, b.ts
"""

USER_SESSIONS_SQL = """
WITH marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > 1800, true) AS starts FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING)::BIGINT AS session_no FROM marked)
SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events, count(DISTINCT item_id) AS items,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS purchases
FROM numbered GROUP BY 1, 2
"""

BUYER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS d FROM user_behavior WHERE behavior = 'buy'),
firsts AS (SELECT user_id, min(d) AS first_day FROM days GROUP BY 1),
sizes AS (SELECT first_day, count(*) AS new_buyers FROM firsts GROUP BY 1)
SELECT first_day, (d - first_day)::INT AS day_offset, any_value(new_buyers) AS new_buyers, count(*) AS buyers, count(*) / any_value(new_buyers) AS share
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY 1, 2
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
n AS (SELECT item_id, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS buyers_both FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY 1, 2)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY buyers_both DESC, other_item_id)::INT AS rank, other_item_id, buyers_both, buyers_both / buyers AS share
FROM p JOIN n USING (item_id) QUALIFY rank <= 5
"""
