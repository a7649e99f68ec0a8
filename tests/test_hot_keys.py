"""Running values, visits and busiest spans: narrow chunks split every key, so they must add up to the plain result."""

import random

import pytest
from conftest import assert_same, rows_of_spark
from pyspark.sql import Window
from pyspark.sql import functions as F
from logweave.operators.chunks import busiest_spans, number_visits, running_values
from logweave.plans import access, behavior, cdn, clicks, distributions, health, location
from logweave.sources.tables import load


@pytest.fixture(scope="module")
def events(spark):
    """Made up: one key with over half of all rows, times before 1970 and repeated ones, a key that is null."""
    rng = random.Random(5)
    rows = [(n, rng.choice(["hot", "hot", "hot", "a", None]), rng.randrange(-300, 300), rng.choice([None, 1, 2, 7])) for n in range(400)]
    return spark.createDataFrame(rows, "id long, key string, at long, value long").persist()


@pytest.mark.parametrize("how, fold", [("sum", F.sum), ("min", F.min), ("max", F.max)])
@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_values_equal_one_window(events, how, fold, backwards, inclusive):
    way = F.desc if backwards else F.asc
    for keys in ([], ["key"]):
        got = running_values(events, "at", 10, {"so_far": (keys, how, F.col("value"))}, ["id"], backwards, inclusive)
        frame = Window.partitionBy(*keys).orderBy(way("at"), way("id")).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        assert rows_of_spark(got) == rows_of_spark(events.withColumn("so_far", fold("value").over(frame)))


def test_visits_equal_one_window(events):
    in_time = Window.partitionBy("key").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(in_time) > 3, F.lit(True)).cast("long")
    plain = events.withColumn("s", starts).withColumn("visit", F.sum("s").over(in_time)).drop("s")
    for chunk in (4, 50, 1000):
        assert rows_of_spark(number_visits(events, ["key"], "at", 3, chunk)) == rows_of_spark(plain)


def test_busiest_spans_equal_counting_every_span(events):
    times = {}
    for row in events.collect():
        times.setdefault(row.key, []).append(row.at)
    want = {}
    for key, at in times.items():
        peak, start = max((sum(t <= other < t + 6 for other in at), -t) for t in at)
        want[key] = (len(at), peak, -start)
    for chunk in (6, 7, 500):
        got = {r.key: (r.events, r.peak, r.peak_start) for r in busiest_spans(events, ["key"], "at", 6, chunk).collect()}
        assert got == want
    with pytest.raises(ValueError):
        busiest_spans(events, ["key"], "at", 6, 5)


def test_empty_tables_give_no_rows(events):
    none = events.where("false")
    assert running_values(none, "at", 10, {"v": (["key"], "sum", F.col("value"))}).isEmpty()
    assert number_visits(none, ["key"], "at", 3).isEmpty() and busiest_spans(none, ["key"], "at", 6).isEmpty()


@pytest.mark.parametrize("job, sql", [
    (access.concurrent_viewers, access.CONCURRENT_VIEWERS_SQL),
    (behavior.purchase_journeys, behavior.PURCHASE_JOURNEYS_SQL),
    (cdn.traffic_quota_alerts, cdn.TRAFFIC_QUOTA_ALERTS_SQL),
    (clicks.client_peak_clicks, clicks.CLIENT_PEAK_CLICKS_SQL),
    (clicks.visit_sources, clicks.VISIT_SOURCES_SQL),
    (distributions.pollution_episodes, distributions.POLLUTION_EPISODES_SQL),
    (health.watermark_delay_losses, health.WATERMARK_DELAY_LOSSES_SQL),
    (location.location_moves, location.LOCATION_MOVES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, base, duck, job, sql):
    assert_same(job(spark, base), duck, sql)


def test_search_phrases_read_as_typed(spark):
    # Made-up referrers, some with broken escapes.
    cases = {
        "http://s.example/s?wd=Spark+SQL%20%20Intro&x=1": "spark sql intro", "http://s.example/s?q=caf%C3%A9#top": "café",
        "http://s.example/s?q=100%+Sure": "100%+sure", "http://s.example/s?q=%FFabc": "%ffabc", "http://s.example/s?q=%+1a": "%+1a",
        "http://s.example/s?q=%EF%BF%BD": "�", "http://s.example/s?q=": "", "http://s.example/s=1": "", "-": "",
        "http://s.example/s?a&b=c=d": "c=d", "http://s.example/s?q=%09+a%0A": "a"}
    rows = spark.createDataFrame([(r,) for r in cases], "referrer string").select("referrer", clicks.search_phrase().alias("p")).collect()
    assert {r.referrer: r.p for r in rows} == cases
