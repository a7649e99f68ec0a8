from logweave.plans import access

from conftest import assert_same


def test_access_records_match_sql(spark, base, duck):
    assert_same(access.access_log_format(spark, base), duck, access.ACCESS_RECORDS_SQL)


def test_clean_access_matches_sql(spark, base, duck):
    assert_same(access.access_log_clean(spark, base), duck, access.CLEAN_ACCESS_SQL)


def test_reports_match_sql(spark, base, duck):
    assert_same(access.daily_video_views(spark, base), duck, access.DAILY_VIDEO_VIEWS_SQL)
    assert_same(access.daily_video_traffic(spark, base), duck, access.DAILY_VIDEO_TRAFFIC_SQL)
    assert_same(access.city_video_top_n(spark, base), duck, access.CITY_VIDEO_TOP_N_SQL)
    assert_same(access.top_videos_by_day(spark, base), duck, access.TOP_VIDEOS_BY_DAY_SQL)
    assert_same(access.daily_traffic_by_city(spark, base), duck, access.DAILY_TRAFFIC_BY_CITY_SQL)
    assert_same(access.daily_unique_ips(spark, base), duck, access.DAILY_UNIQUE_IPS_SQL)
    assert_same(access.top_ips(spark, base), duck, access.TOP_IPS_SQL)
    assert_same(access.browser_counts(spark, base), duck, access.BROWSER_COUNTS_SQL)


def test_unique_ips_estimate_within_five_percent(spark, base):
    exact = {r["day"]: r["ips"] for r in access.daily_unique_ips(spark, base).collect()}
    est = {r["day"]: r["est_ips"] for r in access.daily_unique_ips_approx(spark, base).collect()}
    assert exact.keys() == est.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n
