"""Hand-derived cases for the building blocks, on small rows built here."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logweave.functions import timefmt
from logweave.operators import extend, ordering, relational
from logweave.operators.prefix import running_aggregates
from logweave.operators.ranges import attach_ip_range
from logweave.plans import cdn


def test_joins_with_fill(spark):
    left = spark.createDataFrame([(k, f"l{k}") for k in (1, 2, 3, 4)], "k int, l string")
    right = spark.createDataFrame([(k, f"r{k}") for k in (1, 2, 3, 5)], "k int, r string")
    assert relational.inner_join(left, right, "k").count() == 3
    lj = {r.k: r.r for r in relational.left_join(left, right, "k").collect()}
    assert len(lj) == 4 and lj[4] == "-"
    fj = {r.k: (r.l, r.r) for r in relational.full_join(left, right, "k").collect()}
    assert len(fj) == 5 and fj[4] == ("l4", "-") and fj[5] == ("-", "r5")
    assert relational.cross_join(left.limit(2), right.limit(3)).count() == 6


def test_joins_fill_unmatched_rows_only(spark):
    left = spark.createDataFrame([(1, None), (2, "a"), (3, None)], "k int, l string")
    right = spark.createDataFrame([(1, 7), (2, None), (4, None)], "k int, r int")
    assert {tuple(r) for r in relational.left_join(left, right, "k").collect()} == {(1, None, "7"), (2, "a", None), (3, None, "-")}
    assert {tuple(r) for r in relational.full_join(left, right, "k").collect()} == {
        (1, None, "7"), (2, "a", None), (3, None, "-"), (4, "-", None)}
    assert {tuple(r) for r in relational.full_join(left, right, "k", fill=None).collect()} == {(1, None, 7), (2, "a", None), (3, None, None), (4, None, None)}


def test_share_of_total(spark):
    table = spark.createDataFrame([("x", 1), ("x", 1), ("y", 1), ("x", 2)], "key string, year int")
    assert {(r.key, r["count"], r.share) for r in relational.share_of_total(table, "key", scale=100).collect()} == {("x", 3, 75.0), ("y", 1, 25.0)}
    by_year = relational.share_of_total(table.where("year = 1"), "key", ["year"]).collect()
    assert {(r.key, round(r.share, 3)) for r in by_year} == {("x", 0.667), ("y", 0.333)}


def test_word_count_and_distinct(spark):
    df = spark.createDataFrame([("a,b",), ("a,c",), ("c,c",)], "line string")
    got = {r.word: r["count"] for r in relational.word_count(df, "line", ",").collect()}
    assert got == {"a": 2, "b": 1, "c": 3}
    assert relational.distinct_values(relational.tokenize(df, "line", ","), ["word"]).count() == 3


def test_tokenize_rules(spark):
    df = spark.createDataFrame([("A,,b,",), ("Héllo wörld-x",)], "t string")
    assert [r.word for r in relational.tokenize(df.limit(1), "t", ",").collect()] == ["A", "", "b"]
    assert [r.word for r in relational.tokenize(df.limit(1), "t", ",", lower=True, drop_empty=True).collect()] == ["a", "b"]
    words = [r.word for r in relational.tokenize(df.where("t like 'H%'"), "t", r"\W+", regex=True).collect()]
    assert words == ["H", "llo", "w", "rld", "x"]


def test_derive_and_filter(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "x")
    out = relational.filter_rows(relational.derive(df, x=F.col("x") + 1), F.col("x") > 5)
    assert sorted(r.x for r in out.collect()) == list(range(6, 12))


def test_filters_on_blank_and_prefix(spark):
    df = spark.createDataFrame([("",), ("NULL",), (None,), ("  ",), ("Mike",), (" Mo",)], "name string")
    assert relational.filter_blank(df, "name").count() == 2
    assert [r.name for r in relational.filter_prefix(df, "name", "M").collect()] == ["Mike"]


def test_route_even_odd(spark):
    df = spark.range(10)
    rules = {"even": F.col("id") % 2 == 0, "odd": F.col("id") % 2 != 0}
    assert sorted(r.id for r in relational.route(df, rules, "odd").collect()) == [1, 3, 5, 7, 9]


def test_split_rejects(spark):
    df = spark.createDataFrame([(1, None), (2, "bad"), (3, None)], "id int, error string")
    good, bad = relational.split_rejects(df)
    assert sorted(r.id for r in good.collect()) == [1, 3] and "error" not in good.columns
    assert [r.id for r in bad.collect()] == [2]


def test_top_n_per_group_and_first_n(spark):
    rows = [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 1), ("d", 1)]
    df = spark.createDataFrame(rows, "g string, v int")
    top = ordering.top_n_per_group(df, ["g"], [F.col("v").desc()], 2)
    assert top.count() == 6 and {(r.g, r.v) for r in top.where("g = 'a'").collect()} == {("a", 3), ("a", 2)}
    assert ordering.first_n_per_group(df, ["g"], 2, tie=["v"]).count() == 6
    firsts = ordering.first_n(df, 3, [F.col("v").desc(), F.col("g")], pos="pos").collect()
    assert [(r.pos, r.g, r.v) for r in firsts] == [(1, "a", 3), (2, "a", 2), (3, "b", 2)]


def test_top_k_of_counted_pairs(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("a", 5), ("a", 2)], "ip string, n int")
    got = [(r.ip, r.n) for r in ordering.top_k(df, "ip", "n", 10, distinct=True).orderBy("rank").collect()]
    assert got == [("a", 5), ("b", 5), ("a", 2)]


def test_secondary_and_global_sort(spark):
    rows = [(3, 1), (1, 2), (1, 0), (2, 5), (3, 0), (1, 2)]
    df = spark.createDataFrame(rows, "a int, b int")
    parts = ordering.secondary_sort(df, "a", "b", 2).rdd.glom().collect()
    for part in parts:
        keys = [(r.a, r.b) for r in part]
        assert keys == sorted(keys)
    assert sum(len(p) for p in parts) == 6
    words = spark.createDataFrame([(w,) for w in ["pear", "apple", "fig", "kiwi", "date", "lime", "plum"]], "w string")
    shards = ordering.global_sort(words, "w", 3).collect()
    by = {}
    for r in shards:
        by.setdefault(r.shard, []).append(r.w)
    ks = sorted(by)
    assert all(max(by[a]) < min(by[b]) for a, b in zip(ks, ks[1:]))


def test_shard_by_mapping(spark):
    df = spark.createDataFrame([("x",), ("y",), ("z",), ("w",)], "b string")
    got = [r.s for r in df.select(ordering.shard_by_mapping("b", ["x", "y", "z"]).alias("s")).collect()]
    assert got == [0, 1, 2, 3]


def test_count_window_on_one_word(spark):
    rows = [("w", i, 1) for i in range(17)]  # one word seen 17 times, value 1 each
    df = spark.createDataFrame(rows, "domain string, offset long, traffic long").withColumn(
        "arrival_ts", F.timestamp_seconds(F.col("offset")))
    got = sorted((r.n, r.traffic_sum) for r in cdn.count_window_sums(df, "domain", "traffic").collect())
    assert got == [(5, 5), (10, 10), (15, 10)]


def test_running_aggregates_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}"  # one key holds 40% of rows
        rows.append((key, rnd.randrange(500), i, rnd.randrange(-50, 1000)))
    df = spark.createDataFrame(rows, "key string, t long, id long, v long")
    got = running_aggregates(df, {"s": ("v", "sum"), "m": ("v", "max"), "n": (None, "count")},
                             ["t", "id"], keys=["key"], slices=7).collect()
    want = {}
    for key in {r[0] for r in rows}:
        run_s, run_m, n = 0, None, 0
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            run_s += r[3]
            run_m = r[3] if run_m is None else max(run_m, r[3])
            n += 1
            want[r[2]] = (run_s, run_m, n)
    assert {r.id: (r.s, r.m, r.n) for r in got} == want
    excl = running_aggregates(df, {"m": ("v", "max")}, ["t", "id"], inclusive=False, slices=5).collect()
    order = sorted(rows, key=lambda r: (r[1], r[2]))
    best, expect = None, {}
    for r in order:
        expect[r[2]] = best
        best = r[3] if best is None else max(best, r[3])
    assert {r.id: r.m for r in excl} == expect


def test_ip_ranges_with_overlap_and_wide_range(spark):
    ranges = spark.createDataFrame(
        [(2, "10.0.0.0", "10.0.0.255", "B"), (1, "10.0.0.10", "10.0.1.5", "A"), (3, "10.1.0.0", "10.3.0.0", "C")],
        "range_id long, start_ip string, end_ip string, city string")
    d = spark.createDataFrame([(1, "10.0.0.20"), (2, "10.0.0.5"), (3, "10.2.9.9"), (4, "x"), (5, "10.0.1.6"),
                               (6, "10.0.0.256")], "k long, ip string")
    got = {r.k: r.city for r in attach_ip_range(d, "ip", ranges, ["city"], record_key=["k"]).collect()}
    assert got == {1: "A", 2: "B", 3: "C", 4: None, 5: None, 6: None}


def test_time_rendering_by_zone(spark):
    df = spark.createDataFrame([("[10/Nov/2016:00:01:02 +0800]",), ("[30/Feb/2016:00:01:02 +0800]",)], "t string")
    ts = timefmt.parse_access_time("t")
    out = df.select(timefmt.render(ts, "yyyy-MM-dd HH:mm:ss").alias("u"),
                    timefmt.render(ts, "yyyy-MM-dd HH:mm:ss", "Asia/Shanghai").alias("s")).collect()
    assert (out[0].u, out[0].s) == ("2016-11-09 16:01:02", "2016-11-10 00:01:02")
    assert out[1].u is None
    keys = spark.createDataFrame([("2017-10-22 14:46:01",)], "t string").select(
        timefmt.compact_key("t").alias("c"), timefmt.day_key("t").alias("d")).collect()[0]
    assert (keys.c, keys.d) == ("20171022144601", "20171022")


def test_user_functions_equal_builtins(spark):
    df = spark.createDataFrame([(k % 4, float(k)) for k in range(200)], "k int, v double")
    scaled = extend.apply_scalar(df, lambda s: s * 2.0, "double", ["v"], "w")
    assert scaled.where("w != v * 2").count() == 0

    def explode_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": pdf["k"].repeat(2).to_numpy()})
    assert extend.apply_table_function(df, explode_pairs, "k int").count() == 400

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "s": [pdf["v"].sum()], "n": [len(pdf)]})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "avg": [pdf["s"].sum() / pdf["n"].sum()]})
    udaf = {r.k: r.avg for r in extend.apply_aggregate(df.repartition(5), ["k"], add, merge,
                                                       "k int, s double, n long", "k int, avg double").collect()}
    builtin = {r.k: r.a for r in df.groupBy("k").agg(F.avg("v").alias("a")).collect()}
    assert udaf == pytest.approx(builtin)

    def count_rows(pdf: pd.DataFrame, resource) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(pdf) * resource]})
    total = extend.apply_per_partition(df, count_rows, "n long", open_resource=lambda: 1).agg(F.sum("n")).collect()[0][0]
    assert total == 200

    timed = df.withColumn("ts", F.timestamp_seconds(F.col("v").cast("long") * 60))

    def per_window(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)]})
    per = extend.apply_per_window(timed, ["k"], "ts", "1 hour", per_window, "k int, n long")
    twin = timed.groupBy(F.window("ts", "1 hour"), "k").count()
    assert sorted(r.n for r in per.collect()) == sorted(r["count"] for r in twin.collect())


def test_chart_exports(spark, base):
    from logweave.plans import access, clicks, location
    top = access.top_videos_by_day(spark, base)
    import json
    arr = json.loads(access.chart_json(top, "20260301").collect()[0].json)
    want = [(r.name, r.times) for r in top.where("day = '20260301'").orderBy("rank").collect()]
    assert [(o.get("name"), o["value"]) for o in arr] == want
    assert json.loads(clicks.report_json(clicks.course_click_report(spark, base)).collect()[0].json)
    pts = json.loads(location.heatmap_json(location.location_heatmap(spark, base)).collect()[0].json)
    assert sum(p["count"] for p in pts) == location.location_heatmap(spark, base).agg(F.sum("count")).collect()[0][0]


def test_epoch_millis_of_text(spark):
    df = spark.createDataFrame([("2026-03-01 00:00:01",), ("[2026-03-01 00:00:01]",), ("1772323201",), ("[--]",)],
                               "t string")
    got = [r.m for r in df.select(timefmt.epoch_millis_of_text("t").alias("m")).collect()]
    assert got == [1772323201000, 1772323201000, 1772323201000, None]


def test_table_functions_in_lateral_joins_and_per_group(spark):
    class Pieces:
        def eval(self, text: str):
            for n, piece in enumerate((text or "").split()):
                yield n, piece

    class Climbs:
        """Per key, how often the value rises from one row to the next."""

        def __init__(self):
            self.key, self.last, self.climbs = None, None, 0

        def eval(self, row):
            self.key, self.climbs = row["k"], self.climbs + (self.last is not None and row["v"] > self.last)
            self.last = row["v"]

        def terminate(self):
            yield self.key, self.climbs

    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None), (4, "c")], "id int, text string")
    inner = extend.join_table_function(df, Pieces, "n int, piece string", ["text"])
    assert {tuple(r) for r in inner.select("id", "n", "piece").collect()} == {(1, 0, "a"), (1, 1, "b"), (4, 0, "c")}
    left = extend.join_table_function(df, Pieces, "n int, piece string", ["text"], how="left")
    assert {r.id for r in left.where("n IS NULL").collect()} == {2, 3} and left.count() == 5
    values = spark.createDataFrame([("x", 3), ("x", 1), ("y", 5), ("x", 2)], "k string, v int")
    got = extend.apply_to_groups(values, Climbs, "k string, climbs int", ["k"], ["v"])
    assert {tuple(r) for r in got.collect()} == {("x", 2), ("y", 0)}


def test_global_sort_takes_even_borders_from_a_small_sample(spark):
    words = spark.range(5000).selectExpr("format_string('%05d', id) AS w").union(spark.sql("SELECT '00000' FROM range(5000)")).union(spark.sql("SELECT CAST(NULL AS STRING)"))
    shards = ordering.global_sort(words, "w", 4, sample_per_shard=100).where("w > '00000'").groupBy("shard").agg(F.min("w").alias("lo"), F.max("w").alias("hi"), F.count("*").alias("n"))
    rows = sorted(shards.collect())
    assert len(rows) == 4 and all(a.hi < b.lo for a, b in zip(rows, rows[1:])) and all(900 < r.n < 1600 for r in rows)


def test_shards_by_one_letter(spark):
    rows = spark.createDataFrame([("a",), ("mz",), ("n",), ("z",), ("",), ("Q",)], "w string").select(ordering.alphabetic_shard("w", 2, letters=1)).collect()
    assert [r[0] for r in rows] == [0, 0, 1, 1, 1, 1]
