"""Click-log jobs: course click counters, search-referral counters and their reports.

The batch functions give the final totals a streaming run reaches; the
``logweave.streaming.clicks`` module runs the same transforms incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.text import digits_to_int, piece, signed_int, split_all, split_drop_trailing
from logweave.functions.timefmt import day_key, floor_time, parse_plain_time, render, valid_wall_clock
from logweave.operators.chunks import busiest_spans, number_visits
from logweave.operators.ordering import top_n_per_group
from logweave.operators.relational import accepted, rejected
from logweave.operators.sizing import broadcast_if_small
from logweave.sinks.files import chart_json
from logweave.sources.tables import distinct_records, load

CLICK_COLUMNS = ["offset", "arrival_ts", "ip", "time", "path", "status", "referrer", "course_id", "day"]


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Typed click records plus ``error`` (NULL when valid).

    Tab fields: ip, ``yyyy-MM-dd HH:mm:ss`` wall clock, quoted request, status,
    referrer. A path under ``/class`` must name ``<digits>.<ext>`` as its third
    '/'-piece; other paths give course 0.
    """
    split = lines.select("offset", "arrival_ts", "line", split_all("line", "\t").alias("_p"))
    fields = split.select(
        "offset", "arrival_ts", "line", F.size("_p").alias("_n"),
        *[piece(F.col("_p"), i).alias(name) for i, name in
          enumerate(["ip", "time", "_request", "_status", "referrer"])])
    with_path = fields.select(
        "*", piece(split_drop_trailing("_request", " "), 1).alias("path"),
        signed_int(F.col("_status")).alias("status"))
    with_third = with_path.withColumn("_third", piece(split_drop_trailing("path", "/"), 2))
    course = F.when(F.col("path").startswith("/class"),
                    digits_to_int(F.regexp_extract("_third", r"^(.*)\.[^.]*$", 1))).otherwise(F.lit(0))
    with_course = with_third.withColumn("course_id", course)
    error = (F.when(F.col("_n") < 5, F.lit("fewer than 5 fields"))
             .when(~valid_wall_clock("time"), F.lit("bad time"))
             .when(F.col("status").isNull(), F.lit("bad status"))
             .when(F.col("path").isNull(), F.lit("no path"))
             .when(F.col("course_id").isNull(), F.lit("bad course id")))
    return with_course.select(
        "offset", "arrival_ts", "line", "ip", "time", "path", "status", "referrer", "course_id",
        day_key("time").alias("day"), error.alias("error"))


def valid_clicks(lines: DataFrame) -> DataFrame:
    """Valid records with a course id other than 0, one per offset."""
    parsed = accepted(parse_click_lines(lines)).where(F.col("course_id") != 0)
    return distinct_records(parsed.select(*CLICK_COLUMNS))


def all_clicks(lines: DataFrame) -> DataFrame:
    """Valid records of any course, 0 included, one per offset, with ``seconds``: their time as a whole number."""
    parsed = accepted(parse_click_lines(lines)).withColumn("seconds", F.unix_seconds(parse_plain_time("time")))
    return distinct_records(parsed.select("offset", "ip", "seconds", "day", "referrer", "course_id"))


def click_rejects(lines: DataFrame) -> DataFrame:
    parsed = rejected(parse_click_lines(lines))
    return distinct_records(parsed.select("offset", "line", F.col("error").alias("reason")))


def referrer_host(referrer: str = "referrer") -> F.Column:
    """Host of a referring URL: collapse '//' to '/', split on '/', drop trailing
    empty pieces; with more than two pieces the host is piece 1, else ''."""
    pieces = split_drop_trailing(F.replace(F.col(referrer), F.lit("//"), F.lit("/")), "/")
    return F.when(F.size(pieces) > 2, piece(pieces, 1)).otherwise(F.lit(""))


def course_counts(clicks: DataFrame) -> DataFrame:
    """(day_course, day, course_id, click_count) from valid clicks."""
    counts = clicks.groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("click_count"))
    return counts.select(F.concat_ws("_", "day", F.col("course_id").cast("string")).alias("day_course"),
                         "day", "course_id", "click_count")


def referral_counts(clicks: DataFrame) -> DataFrame:
    """(day_host_course, day, host, course_id, click_count) for clicks with a host."""
    hosted = clicks.withColumn("host", referrer_host()).where(F.col("host") != "")
    counts = hosted.groupBy("day", "host", "course_id").agg(F.count(F.lit(1)).alias("click_count"))
    return counts.select(
        F.concat_ws("_", "day", "host", F.col("course_id").cast("string")).alias("day_host_course"),
        "day", "host", "course_id", "click_count")


def course_clicks_stream(spark: SparkSession, base: str) -> DataFrame:
    """Final click totals per day and course over the whole click log."""
    return course_counts(valid_clicks(load(spark, base, "click_lines")))


def search_referral_clicks_stream(spark: SparkSession, base: str) -> DataFrame:
    """Final click totals per day, search-referrer host and course."""
    return referral_counts(valid_clicks(load(spark, base, "click_lines")))


def with_names(counts: DataFrame, catalog: DataFrame, missing: str | None = None) -> DataFrame:
    """Attach ``name`` from the catalog by course id (catalog ids are unique);
    ``missing`` replaces the name only when no catalog row matches."""
    names = broadcast_if_small(catalog.select(F.col("cms_id").alias("_cid"), "name",
                                              F.lit(True).alias("_hit")))
    joined = counts.join(names, counts["course_id"] == names["_cid"], "left")
    name = F.col("name") if missing is None else F.when(F.col("_hit").isNull(), F.lit(missing)).otherwise(
        F.col("name"))
    return joined.withColumn("_name", name).drop("_cid", "_hit", "name").withColumnRenamed("_name", "name")


def course_click_report(spark: SparkSession, base: str, day: str = "20260301") -> DataFrame:
    """One day's course counters with catalog names, for a chart."""
    counts = course_clicks_stream(spark, base).where(F.col("day") == day)
    named = with_names(counts, load(spark, base, "content_catalog"))
    return named.select("course_id", "name", "click_count")


def report_json(report: DataFrame) -> DataFrame:
    """The report as one JSON array of {name, value}, ordered by course id."""
    return chart_json(report, {"name": "name", "value": "click_count"}, ["course_id"])


def counter_lookup(spark: SparkSession, base: str, first_day: str = "2026-03-01",
                   last_day: str = "2026-03-08") -> DataFrame:
    """Counter value for every catalog course ('class') and day in the span, 0 when missing."""
    span = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    courses = load(spark, base, "content_catalog").where(F.col("cms_type") == "class").select(
        F.col("cms_id").alias("course_id"))
    # Each course fans out to the days of the span (a parameter-sized list).
    grid = courses.select("course_id", F.explode(F.transform(span, lambda d: F.date_format(d, "yyyyMMdd")))
                          .alias("day"))
    counts = course_clicks_stream(spark, base).select("day", F.col("course_id").cast("long").alias("course_id"),
                                                      "click_count")
    joined = grid.join(counts, ["day", "course_id"], "left")
    return joined.select("day", "course_id", F.coalesce("click_count", F.lit(0).cast("long")).alias("click_count"))


def referrer_host_daily_top(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Each day's ``n`` search hosts with the most referred course clicks."""
    per_host = search_referral_clicks_stream(spark, base).groupBy("day", "host").agg(
        F.sum("click_count").alias("clicks"))
    ranked = top_n_per_group(per_host, ["day"], [F.col("clicks").desc(), F.col("host").asc()], n)
    return ranked.select("day", F.col("rank").cast("int"), "host", "clicks")


def click_batch_course_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per one-minute arrival batch, valid clicks per course (never cumulative)."""
    clicks = valid_clicks(load(spark, base, "click_lines"))
    return clicks.groupBy(floor_time("arrival_ts", 60).alias("batch_start"), "course_id").agg(
        F.count(F.lit(1)).alias("clicks"))


def click_batch_record_counts(spark: SparkSession, base: str, seconds: int = 5) -> DataFrame:
    """Records per ``seconds``-long arrival batch, malformed ones included."""
    lines = distinct_records(load(spark, base, "click_lines").select("offset", "arrival_ts"))
    start = floor_time("arrival_ts", seconds)
    return lines.groupBy(start.alias("batch_start")).agg(F.count(F.lit(1)).alias("records"))


def drop_blocked(lines: DataFrame, blocked: DataFrame, column: str = "ip") -> DataFrame:
    """Remove records whose text before the first tab is listed in ``blocked``;
    everything else passes through whole. Works on batch and streaming input
    (stream-static anti join against a small table read once)."""
    key = F.substring_index(F.col("line"), "\t", 1)
    blocked = broadcast_if_small(blocked.select(F.col(column).alias("_blocked")).distinct())
    tagged = lines.withColumn("_key", key)
    return tagged.join(blocked, tagged["_key"] == blocked["_blocked"], "left_anti").drop("_key")


def blacklist_filter_stream(spark: SparkSession, base: str, blocked: Sequence[str] = ("203.0.113.77",)) -> DataFrame:
    """Click records not sent from a blocked IP, lines unchanged."""
    blocked_df = spark.createDataFrame([(b,) for b in blocked], "ip string")
    lines = distinct_records(load(spark, base, "click_lines").select("offset", "line"))
    return drop_blocked(lines, blocked_df)


def click_course_names_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Valid clicks per course with the catalog name; '-' when the course is unknown."""
    counts = valid_clicks(load(spark, base, "click_lines")).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("clicks"))
    named = with_names(counts, load(spark, base, "content_catalog"), missing="-")
    return named.select("course_id", "name", "clicks")


# ---------------------------------------------------------------- visitors

def client_peak_clicks(spark: SparkSession, base: str, seconds: int = 60) -> DataFrame:
    """Every client address with its clicks and the most of them within ``seconds``, to find addresses to block."""
    peaks = busiest_spans(all_clicks(load(spark, base, "click_lines")), ["ip"], "seconds", seconds)
    return peaks.select("ip", F.col("events").alias("clicks"), "peak",
                        render(F.timestamp_seconds("peak_start"), "yyyy-MM-dd HH:mm:ss").alias("peak_start"))


def visit_sources(spark: SparkSession, base: str, gap: int = 1800) -> DataFrame:
    """Visits and their clicks per day and site that brought the visitor. A visit ends after ``gap`` idle seconds, and its
    first click decides its day and site ('' without a referrer)."""
    clicks = all_clicks(load(spark, base, "click_lines")).withColumn("source", referrer_host())
    visits = number_visits(clicks, ["ip"], "seconds", gap).groupBy("ip", "visit").agg(
        F.min(F.struct("seconds", "offset", "day", "source")).alias("first"), F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("course_id") != 0).alias("course_clicks"))
    return visits.groupBy("first.day", "first.source").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("clicks").alias("clicks"), F.sum("course_clicks").alias("course_clicks"),
        F.count_if(F.col("clicks") == 1).alias("single"))


def search_phrase(referrer: str = "referrer") -> F.Column:
    """The first query value of a referring URL as a reader would type it: decoded, in lower case, single spaces. A value
    with a broken escape or bytes that are no UTF-8 stays encoded; '' where there is none."""
    raw = F.regexp_extract(referrer, r"^[^?]*\?[^=]*=([^&#]*)", 1)
    decoded = F.try_url_decode(raw)
    # The decoder puts U+FFFD for bytes that are no UTF-8; the phrase itself may hold the same sign.
    unknown = F.regexp_count(decoded, F.lit("\ufffd")) > F.regexp_count(raw, F.lit("(?i)\ufffd|%EF%BF%BD"))
    broken = raw.rlike("%(?![0-9A-Fa-f]{2})") | decoded.isNull() | unknown
    text = F.lower(F.when(broken, raw).otherwise(decoded))
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def search_phrase_courses(spark: SparkSession, base: str) -> DataFrame:
    """Courses that visitors open after each search phrase, most clicked first."""
    found = valid_clicks(load(spark, base, "click_lines")).where(referrer_host() != "").withColumn("phrase", search_phrase())
    counts = found.where(F.col("phrase") != "").groupBy("phrase", "course_id").agg(F.count(F.lit(1)).alias("clicks"))
    order = Window.partitionBy("phrase").orderBy(F.desc("clicks"), "course_id")
    return counts.withColumn("rank", F.row_number().over(order))


# ---------------------------------------------------------------- DuckDB statements of the same results

CLICK_RECORDS_SQL = r"""
WITH d AS (SELECT "offset", any_value(line) AS line, any_value(arrival_ts) AS arrival_ts FROM click_lines GROUP BY "offset"),
p AS (SELECT "offset", arrival_ts, string_split(line, chr(9)) AS s FROM d),
q AS (SELECT *, s[2] AS t, s[3] AS req, s[4] AS st, s[5] AS referrer,
             CASE WHEN regexp_replace(s[3], ' +$', '') = '' AND s[3] <> '' THEN NULL
                  ELSE string_split(regexp_replace(s[3], ' +$', ''), ' ')[2] END AS path FROM p),
r AS (SELECT *, CASE WHEN starts_with(path, '/class') THEN
                  CASE WHEN regexp_full_match(regexp_extract(string_split(regexp_replace(path, '/+$', ''), '/')[3], '^(.*)\.[^.]*$', 1), '[0-9]+')
                       THEN try_cast(regexp_extract(string_split(regexp_replace(path, '/+$', ''), '/')[3], '^(.*)\.[^.]*$', 1) AS INTEGER) END
                  ELSE 0 END AS course_id FROM q)
SELECT "offset", arrival_ts, s[1] AS ip, strptime(t, '%Y-%m-%d %H:%M:%S') AS "time", referrer, course_id, replace(substr(t, 1, 10), '-', '') AS day FROM r
WHERE len(s) >= 5 AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(st, '[+-]?[0-9]+') AND try_cast(st AS INTEGER) IS NOT NULL
  AND path IS NOT NULL AND course_id IS NOT NULL
"""

VALID_CLICKS_SQL = 'SELECT "offset", arrival_ts, referrer, course_id, day FROM (' + CLICK_RECORDS_SQL + ") WHERE course_id <> 0"

CLIENT_PEAK_CLICKS_SQL = """
WITH c AS (SELECT ip, "time", count(*) OVER (PARTITION BY ip ORDER BY "time" RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n
           FROM (""" + CLICK_RECORDS_SQL + """))
SELECT ip, count(*) AS clicks, max(n) AS peak, strftime(arg_max("time", (n, -epoch("time"))), '%Y-%m-%d %H:%M:%S') AS peak_start FROM c GROUP BY ip
"""

VISIT_SOURCES_SQL = """
WITH m AS (SELECT *, coalesce(epoch("time") - lag(epoch("time")) OVER w > 1800, true)::INT AS starts,
                  regexp_replace(replace(referrer, '//', '/'), '/+$', '') AS site
           FROM (""" + CLICK_RECORDS_SQL + """) WINDOW w AS (PARTITION BY ip ORDER BY "time", "offset")),
n AS (SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY "time", "offset") AS visit,
             CASE WHEN len(string_split(site, '/')) > 2 THEN string_split(site, '/')[2] ELSE '' END AS host FROM m),
v AS (SELECT arg_min(day, ("time", "offset")) AS day, arg_min(host, ("time", "offset")) AS source, count(*) AS clicks,
             count(*) FILTER (course_id <> 0) AS course_clicks FROM n GROUP BY ip, visit)
SELECT day, source, count(*) AS visits, sum(clicks)::BIGINT AS clicks, sum(course_clicks)::BIGINT AS course_clicks,
       count(*) FILTER (clicks = 1) AS single FROM v GROUP BY 1, 2
"""

COURSE_CLICKS_SQL = """
SELECT day || '_' || course_id AS day_course, day, course_id, count(*)::BIGINT AS click_count
FROM (""" + VALID_CLICKS_SQL + """) GROUP BY day, course_id
"""

REFERRAL_CLICKS_SQL = """
WITH c AS (SELECT *, CASE WHEN regexp_replace(replace(referrer, '//', '/'), '/+$', '') = '' THEN 0
                          ELSE len(string_split(regexp_replace(replace(referrer, '//', '/'), '/+$', ''), '/')) END AS np,
                     string_split(replace(referrer, '//', '/'), '/')[2] AS h
           FROM (""" + VALID_CLICKS_SQL + """)),
h AS (SELECT day, CASE WHEN np > 2 THEN h ELSE '' END AS host, course_id FROM c)
SELECT day || '_' || host || '_' || course_id AS day_host_course, day, host, course_id, count(*)::BIGINT AS click_count
FROM h WHERE host <> '' GROUP BY day, host, course_id
"""

COURSE_CLICK_REPORT_SQL = """
SELECT k.course_id, c.name, k.click_count FROM (""" + COURSE_CLICKS_SQL + """) k
LEFT JOIN content_catalog c ON c.cms_id = k.course_id WHERE k.day = '20260301'
"""

COUNTER_LOOKUP_SQL = """
WITH days AS (SELECT strftime(d, '%Y%m%d') AS day FROM range(DATE '2026-03-01', DATE '2026-03-09', INTERVAL 1 DAY) t(d))
SELECT days.day, c.cms_id AS course_id, coalesce(k.click_count, 0)::BIGINT AS click_count
FROM content_catalog c CROSS JOIN days
LEFT JOIN (""" + COURSE_CLICKS_SQL + """) k ON k.day = days.day AND k.course_id = c.cms_id
WHERE c.cms_type = 'class'
"""

REFERRER_HOST_DAILY_TOP_SQL = """
SELECT day, rank, host, clicks FROM (
  SELECT day, host, clicks, CAST(row_number() OVER (PARTITION BY day ORDER BY clicks DESC, host) AS INTEGER) AS rank
  FROM (SELECT day, host, sum(click_count)::BIGINT AS clicks FROM (""" + REFERRAL_CLICKS_SQL + """) GROUP BY day, host))
WHERE rank <= 3
"""

CLICK_BATCH_COURSE_COUNTS_SQL = """
SELECT date_trunc('minute', arrival_ts AT TIME ZONE 'UTC') AS batch_start, course_id, count(*)::BIGINT AS clicks
FROM (""" + VALID_CLICKS_SQL + """) GROUP BY 1, 2
"""

CLICK_BATCH_RECORD_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(arrival_ts) / 5) * 5) AT TIME ZONE 'UTC' AS batch_start, count(*)::BIGINT AS records
FROM (SELECT "offset", any_value(arrival_ts) AS arrival_ts FROM click_lines GROUP BY "offset") GROUP BY 1
"""

BLACKLIST_FILTER_SQL = """
SELECT "offset", line FROM (SELECT "offset", any_value(line) AS line FROM click_lines GROUP BY "offset")
WHERE split_part(line, chr(9), 1) <> '203.0.113.77'
"""

CLICK_COURSE_NAMES_SQL = """
SELECT k.course_id, CASE WHEN c.cms_id IS NULL THEN '-' ELSE c.name END AS name, k.clicks
FROM (SELECT course_id, count(*)::BIGINT AS clicks FROM (""" + VALID_CLICKS_SQL + """) GROUP BY course_id) k
LEFT JOIN content_catalog c ON c.cms_id = k.course_id
"""
