from logweave.plans import clicks

from conftest import assert_same


def test_click_counters_match_sql(spark, base, duck):
    assert_same(clicks.course_clicks_stream(spark, base), duck, clicks.COURSE_CLICKS_SQL)
    assert_same(clicks.search_referral_clicks_stream(spark, base), duck, clicks.REFERRAL_CLICKS_SQL)


def test_click_reports_match_sql(spark, base, duck):
    assert_same(clicks.course_click_report(spark, base), duck, clicks.COURSE_CLICK_REPORT_SQL)
    assert_same(clicks.counter_lookup(spark, base), duck, clicks.COUNTER_LOOKUP_SQL)
    assert_same(clicks.referrer_host_daily_top(spark, base), duck, clicks.REFERRER_HOST_DAILY_TOP_SQL)
    assert_same(clicks.click_course_names_left_join(spark, base), duck, clicks.CLICK_COURSE_NAMES_SQL)


def test_click_batches_match_sql(spark, base, duck):
    assert_same(clicks.click_batch_course_counts(spark, base), duck, clicks.CLICK_BATCH_COURSE_COUNTS_SQL)
    assert_same(clicks.click_batch_record_counts(spark, base), duck, clicks.CLICK_BATCH_RECORD_COUNTS_SQL)
    assert_same(clicks.blacklist_filter_stream(spark, base), duck, clicks.BLACKLIST_FILTER_SQL)


def test_referrer_host_rules(spark):
    from pyspark.sql import functions as F
    rows = [("http://s.example/q?w=a b",), ("http://s.example/",), ("-",), ("https://A.example//x/",), ("",)]
    df = spark.createDataFrame(rows, "referrer string").select(clicks.referrer_host().alias("h"))
    assert [r.h for r in df.collect()] == ["s.example", "", "", "A.example", ""]
    del F
