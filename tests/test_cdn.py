import pytest

from logweave.plans import cdn

from conftest import assert_same

CASES = [
    ("cdn_domain_traffic", "CDN_DOMAIN_TRAFFIC_SQL"),
    ("cdn_late_rows", "CDN_LATE_ROWS_SQL"),
    ("cdn_owner_traffic", "CDN_OWNER_TRAFFIC_SQL"),
    ("domain_owner_traffic_full_join", "DOMAIN_OWNER_FULL_JOIN_SQL"),
    ("cdn_traffic_dense_grid", "CDN_DENSE_GRID_SQL"),
    ("cdn_window_traffic_sum", "CDN_WINDOW_TRAFFIC_SUM_SQL"),
    ("cdn_window_summary", "CDN_WINDOW_SUMMARY_SQL"),
    ("cdn_count_window_traffic", "CDN_COUNT_WINDOW_SQL"),
    ("cdn_running_traffic", "CDN_RUNNING_TRAFFIC_SQL"),
    ("cdn_lane_running_traffic", "CDN_LANE_RUNNING_TRAFFIC_SQL"),
    ("cdn_minute_archive", "CDN_MINUTE_ARCHIVE_SQL"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_cdn_query_matches_sql(spark, base, duck, name, sql):
    assert_same(getattr(cdn, name)(spark, base), duck, getattr(cdn, sql))


def test_lane_modes_cover_every_record(spark, base):
    records = cdn.load_valid_e(spark, base).count()
    assert cdn.cdn_lane_running_traffic(spark, base, "field").count() == records
    assert cdn.cdn_lane_running_traffic(spark, base, "all").count() == 3 * records


def test_quantiles_within_rank_error(spark, base, duck):
    got = {(r.hour_start, r.domain): r for r in cdn.cdn_traffic_quantiles_approx(spark, base).collect()}
    rows = duck.execute(
        "SELECT date_trunc('hour', \"time\") h, domain, list(traffic) FROM (" + cdn.VALID_E_SQL + ") GROUP BY 1, 2"
    ).fetchall()
    assert len(rows) == len(got)
    for h, domain, values in rows:
        r = got[(h, domain)]
        assert r.records == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(x < v for x in values) / len(values)
            hi = sum(x <= v for x in values) / len(values)
            assert lo - 0.01 <= q <= hi + 0.01
