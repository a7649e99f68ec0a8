"""Web access log jobs: raw lines -> typed records -> clean day table -> reports.

The chain is one lazy plan: parsing is pure column expressions, the copy removal
and the IP-range lookup share a single shuffle on ``offset``, and every report
aggregates with map-side partial aggregation, so hot IPs or videos never land
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.observation import Observation

from logweave.functions import agents
from logweave.functions.text import digits_to_long, piece, split_all, split_drop_trailing
from logweave.functions.timefmt import parse_access_time, parse_plain_time, render
from logweave.operators.chunks import running_values
from logweave.operators.ordering import top_k, top_n_per_group
from logweave.operators.ranges import attach_ip_range
from logweave.operators.relational import accepted, rejected
from logweave.operators.sizing import broadcast_if_small
from logweave.sinks import files as files_sink
from logweave.sources import files
from logweave.sources.tables import LINE_SCHEMA, distinct_records, load

SITE_PREFIX = "http://www.learnhub.example/"
TIME_FMT = "yyyy-MM-dd HH:mm:ss"

FORMAT_COLUMNS = ["offset", "time", "url", "traffic", "ip"]
CLEAN_COLUMNS = ["offset", "url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day"]
CLEAN_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("cms_type", T.StringType()), T.StructField("cms_id", T.LongType()),
    T.StructField("traffic", T.LongType()), T.StructField("ip", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("time", T.StringType()),
    T.StructField("day", T.StringType()),
])


# ---------------------------------------------------------------- parsing

def parse_access_lines(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Typed access records plus ``error`` (NULL for a valid record).

    Fields come from splitting on single spaces, keeping empty pieces: 0 ip,
    3 + 4 bracketed local time with offset, 9 bytes sent, 11 quoted URL. A raw
    space inside the request shifts later fields; such lines are taken as they come.
    """
    kept = [c for c in ("offset", "arrival_ts", "line") if c in lines.columns]
    split = lines.select(*kept, split_all("line", " ").alias("_p"))
    fields = split.select(
        *kept, F.size("_p").alias("_n"), piece(F.col("_p"), 0).alias("ip"),
        F.concat_ws(" ", piece(F.col("_p"), 3), piece(F.col("_p"), 4)).alias("_t"),
        piece(F.col("_p"), 9).alias("_traffic"), piece(F.col("_p"), 11).alias("_url"))
    typed = fields.select(
        *kept, "_n", "ip", parse_access_time(F.col("_t")).alias("_ts"),
        digits_to_long(F.col("_traffic")).alias("traffic"), F.regexp_replace("_url", '"', "").alias("url"))
    error = (F.when(F.col("_n") < 12, F.lit("fewer than 12 fields"))
             .when(F.col("_ts").isNull(), F.lit("bad time"))
             .when(F.col("traffic").isNull(), F.lit("bad traffic")))
    return typed.select(*kept, render("_ts", TIME_FMT, zone).alias("time"), "url", "traffic", "ip",
                        error.alias("error"))


def cms_pieces(url: str = "url", prefix: str = SITE_PREFIX) -> F.Column:
    """'/'-pieces of the URL path after the site prefix (trailing empty pieces
    dropped); no pieces for URLs off the site."""
    u = F.col(url)
    rest = F.when(u.startswith(prefix), F.substring(u, len(prefix) + 1, 1 << 30)).otherwise(F.lit(""))
    return split_drop_trailing(rest, "/")


def content_of_url(pieces: str = "_cms") -> tuple:
    """(cms_type, cms_id, error) from the URL pieces: fewer than two pieces give
    ('', 0); a second piece that is not all digits within bigint is an error."""
    p = F.col(pieces)
    short = F.size(p) < 2
    cms_id = digits_to_long(piece(p, 1))
    cms_type = F.when(short, F.lit("")).otherwise(piece(p, 0))
    cms_id = F.when(short, F.lit(0).cast("long")).otherwise(cms_id)
    error = F.when(~short & cms_id.isNull(), F.lit("bad content id"))
    return cms_type, cms_id, error


# ---------------------------------------------------------------- tables

def access_records(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid access records (one per offset) with columns FORMAT_COLUMNS."""
    parsed = accepted(parse_access_lines(lines, zone))
    return distinct_records(parsed.select(*FORMAT_COLUMNS))


def access_rejects(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Rejected access lines: offset, line, reason (one per offset)."""
    parsed = rejected(parse_access_lines(lines, zone))
    return distinct_records(parsed.select("offset", "line", F.col("error").alias("reason")))


def content_records(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Access records with the content that their URL names, plus ``error``."""
    cms_type, cms_id, cms_error = content_of_url("_cms")
    return parse_access_lines(lines, zone).withColumn("_cms", cms_pieces("url")).select(
        "offset", "line", "url", cms_type.alias("cms_type"), cms_id.alias("cms_id"), "traffic", "ip", "time",
        F.coalesce(F.col("error"), cms_error).alias("error"))


def _clean_with_errors(lines: DataFrame, ranges: DataFrame, zone: str) -> DataFrame:
    typed = content_records(lines, zone)
    located = attach_ip_range(typed, "ip", ranges, keep=["city"], record_key=["offset"])
    return located.drop("range_id").withColumn(
        "day", F.concat(F.substring("time", 1, 4), F.substring("time", 6, 2), F.substring("time", 9, 2)))


def clean_access(lines: DataFrame, ranges: DataFrame, zone: str = "UTC") -> DataFrame:
    """The clean access table: CLEAN_COLUMNS, one row per accepted record. Replayed
    copies are identical rows, so one hash-aggregated distinct over the output
    columns (the raw line is not among them) removes them."""
    return distinct_records(accepted(_clean_with_errors(lines, ranges, zone)).select(*CLEAN_COLUMNS))


def clean_rejects(lines: DataFrame, ranges: DataFrame, zone: str = "UTC") -> DataFrame:
    rej = rejected(_clean_with_errors(lines, ranges, zone))
    return distinct_records(rej.select("offset", "line", F.col("error").alias("reason")))


def load_clean(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    return clean_access(load(spark, base, "access_lines"), load(spark, base, "ip_ranges"), zone)


# ---------------------------------------------------------------- batch jobs with outputs

def run_format_job(spark: SparkSession, lines_path: str, out_path: str, rejects_path: str,
                   zone: str = "UTC") -> int:
    """Write tab-separated ``time, url, traffic, ip`` text (replacing earlier output)
    and the rejects; return the number of records written. ``lines_path`` may be
    one Parquet file or a folder tree (nested folders and compressed files)."""
    lines = files.read_parquet_tree(spark, lines_path, LINE_SCHEMA)
    records = access_records(lines, zone)
    seen = Observation("access_format_written")
    counted = records.observe(seen, F.count(F.lit(1)).alias("rows"))
    out = counted.select(F.concat_ws("\t", "time", "url", F.col("traffic").cast("string"), "ip").alias("value"))
    out.write.mode("overwrite").text(out_path)
    access_rejects(lines, zone).write.mode("overwrite").parquet(rejects_path)
    return int(seen.get["rows"])


def run_clean_job(spark: SparkSession, lines_path: str, ranges_path: str, out_path: str, rejects_path: str,
                  zone: str = "UTC") -> None:
    """Write the clean table partitioned by ``day``, replacing only the days this run
    rewrites, and quarantine rejected records with their reason."""
    lines = files.read_parquet_tree(spark, lines_path, LINE_SCHEMA)
    ranges = spark.read.parquet(ranges_path)
    clean = clean_access(lines, ranges, zone)
    # Rebalance (not repartition) so adaptive execution splits a heavy day into
    # several write tasks instead of one task per day.
    (clean.hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(out_path))
    clean_rejects(lines, ranges, zone).write.mode("overwrite").parquet(rejects_path)


def read_clean_day(spark: SparkSession, clean_path: str, day: str | None = None) -> DataFrame:
    """Read the stored clean table; a ``day`` filter prunes partitions at planning time."""
    df = spark.read.schema(CLEAN_SCHEMA).option("basePath", clean_path).parquet(clean_path)
    return df.where(F.col("day") == day) if day is not None else df


# ---------------------------------------------------------------- reports

def video_views(clean: DataFrame, day: str | None = None) -> DataFrame:
    """(day, cms_id, times): rows with cms_type exactly 'video' per day and video."""
    v = clean.where(F.col("cms_type") == "video")
    if day is not None:
        v = v.where(F.col("day") == day)
    return v.groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times"))


def daily_video_views(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """Video views per day and video from the clean access records."""
    return video_views(load_clean(spark, base), day)


def city_video_top_n(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Each (day, city)'s ``n`` most viewed videos; a NULL city is its own group."""
    v = load_clean(spark, base).where(F.col("cms_type") == "video")
    counts = v.groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times"))
    ranked = top_n_per_group(counts, ["day", "city"], [F.col("times").desc(), F.col("cms_id").asc()], n,
                             rank="times_rank")
    return ranked.select("day", "cms_id", "city", "times", F.col("times_rank").cast("int"))


def daily_video_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Bytes served per day and video."""
    v = load_clean(spark, base).where(F.col("cms_type") == "video")
    return v.groupBy("day", "cms_id").agg(F.sum("traffic").alias("traffics"))


def top_videos(views: DataFrame, catalog: DataFrame, n: int = 5) -> DataFrame:
    """Each day's ``n`` most viewed videos (ties by id) named from the catalog."""
    ranked = top_n_per_group(views, ["day"], [F.col("times").desc(), F.col("cms_id").asc()], n)
    names = broadcast_if_small(catalog.select(F.col("cms_id").alias("_cid"), "name"))
    named = ranked.join(names, ranked["cms_id"] == names["_cid"], "left")
    return named.select("day", F.col("rank").cast("int"), "cms_id", "name", "times")


def top_videos_by_day(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Five most viewed videos per day with catalog names, for a chart."""
    return top_videos(daily_video_views(spark, base), load(spark, base, "content_catalog"), n)


def top_videos_for_day(spark: SparkSession, lines_path: str, ranges_path: str, catalog_path: str, day: str,
                       n: int = 5) -> DataFrame:
    """The whole chain from raw access lines for one day: parse, clean, count,
    rank, name, and the chart JSON of {name, value} in rank order."""
    lines = files.read_parquet_tree(spark, lines_path, LINE_SCHEMA)
    clean = clean_access(lines, spark.read.parquet(ranges_path))
    top = top_videos(video_views(clean, day), spark.read.parquet(catalog_path), n)
    return chart_json(top, day)


def chart_json(top: DataFrame, day: str) -> DataFrame:
    """One day's ranked videos as a JSON array of {name, value} in rank order."""
    return files_sink.chart_json(top.where(F.col("day") == day), {"name": "name", "value": "times"}, ["rank"])


def daily_traffic_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Requests and bytes per day and city, every content type counted."""
    return load_clean(spark, base).groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("traffics"))


def daily_unique_ips(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct client IPs per day (two-level distinct aggregation)."""
    return load_clean(spark, base).groupBy("day").agg(F.count_distinct("ip").alias("ips"))


def daily_unique_ips_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct IPs per day: one fixed-size sketch per day
    and task, merged after the shuffle; deterministic for the same input."""
    return load_clean(spark, base).groupBy("day").agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("est_ips"))


def top_ips(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` IPs with the most requests (text before the first space)."""
    ips = load(spark, base, "access_lines").select("offset", F.substring_index("line", " ", 1).alias("ip"))
    counts = distinct_records(ips).where(F.col("ip") != "").groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, "ip", "requests", k).select(F.col("rank").cast("int"), "ip", "requests")


def browser_counts(spark: SparkSession, base: str) -> DataFrame:
    """Requests per browser family of the user agent (fourth quoted field)."""
    lines = load(spark, base, "access_lines")
    tagged = lines.select("offset", agents.browser_family(agents.quoted_field("line", 3)).alias("browser"))
    return distinct_records(tagged).groupBy("browser").agg(F.count(F.lit(1)).alias("requests"))


def user_agent_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per request: browser, engine, engine version, OS, platform, mobile flag."""
    lines = load(spark, base, "access_lines")
    agent = agents.quoted_field("line", 3)
    prof = lines.select(
        "offset", agent.alias("agent"),
    ).select(
        "offset", "agent",
        agents.browser_family("agent").alias("browser"),
        agents.engine("agent").alias("engine"),
        agents.engine_version("agent").alias("engine_version"),
        agents.operating_system("agent").alias("os"),
        agents.platform("agent").alias("platform"),
        agents.is_mobile("agent").alias("mobile"),
    )
    return distinct_records(prof)


def access_log_format(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    """Valid access records: offset, time, url, traffic, ip."""
    return access_records(load(spark, base, "access_lines"), zone)


def access_log_clean(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    return load_clean(spark, base, zone)


def concurrent_viewers(spark: SparkSession, base: str) -> DataFrame:
    """Video views begun in each UTC hour and the most that ran at one moment of it. A view runs for the video's length."""
    viewed = distinct_records(accepted(content_records(load(spark, base, "access_lines"))).where(F.col("cms_type") == "video").select(
        "offset", "cms_id", F.unix_seconds(parse_plain_time("time")).alias("start")))
    videos = load(spark, base, "content_catalog").where(F.col("duration_s") > 0).select("cms_id", F.col("duration_s").cast("long"))
    views = viewed.join(videos, "cms_id").groupBy("start", (F.col("start") + F.col("duration_s")).alias("end")).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")

    def moment(at: Column, change: Column, started: Column) -> Column:
        return F.struct(at.alias("at"), change.alias("change"), started.alias("started"))

    def hour(at: Column) -> Column:
        return at - F.pmod(at, F.lit(3600).cast("long"))

    # Every hour that a view reaches has a moment at its start, so that views of earlier hours count there.
    hours = F.transform(F.sequence(hour(F.col("start")), hour(F.col("end") - 1), F.lit(3600).cast("long")), lambda h: moment(h, none, none))
    moments = views.select(F.inline(F.concat(F.array(
        moment(F.col("start"), F.col("n"), F.col("n")), moment(F.col("end"), -F.col("n"), none)), hours)))
    changes = moments.groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    running = running_values(changes, "at", 3600, {"running": ([], "sum", F.col("change"))})
    peaks = running.groupBy(F.timestamp_seconds(hour(F.col("at"))).alias("hour_start")).agg(
        F.sum("started").alias("started"), F.max("running").alias("peak"))
    return peaks.where(F.col("peak") > 0)


# ---------------------------------------------------------------- DuckDB statements of the same results

ACCESS_RECORDS_SQL = r"""
WITH d AS (SELECT "offset", any_value(line) AS line FROM access_lines GROUP BY "offset"),
p AS (SELECT "offset", string_split(line, ' ') AS s FROM d),
q AS (SELECT "offset", len(s) AS n, s[1] AS ip, s[4] || ' ' || s[5] AS tt, s[10] AS tr, s[12] AS u FROM p),
r AS (SELECT *, CASE WHEN regexp_full_match(tt, '\[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]')
                THEN try_strptime(tt, '[%d/%b/%Y:%H:%M:%S %z]') END AS ts FROM q)
SELECT "offset", strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time, replace(u, '"', '') AS url,
       CAST(tr AS BIGINT) AS traffic, ip
FROM r
WHERE n >= 12 AND ts IS NOT NULL AND regexp_full_match(tr, '[0-9]+') AND try_cast(tr AS BIGINT) IS NOT NULL
"""

CLEAN_ACCESS_SQL = r"""
WITH f AS (""" + ACCESS_RECORDS_SQL + r"""),
c AS (SELECT *, CASE WHEN starts_with(url, 'http://www.learnhub.example/')
                     THEN substr(url, length('http://www.learnhub.example/') + 1) ELSE '' END AS rest FROM f),
s AS (SELECT *, CASE WHEN regexp_replace(rest, '/+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(rest, '/+$', ''), '/') END AS pcs FROM c),
t AS (SELECT *, CASE WHEN len(pcs) < 2 THEN '' ELSE pcs[1] END AS cms_type,
                CASE WHEN len(pcs) < 2 THEN 0::BIGINT
                     WHEN regexp_full_match(pcs[2], '[0-9]+') THEN try_cast(pcs[2] AS BIGINT) END AS cms_id FROM s),
ok AS (SELECT * FROM t WHERE cms_id IS NOT NULL),
ipn AS (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                        AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INT) <= 255))
                   THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS ipv
        FROM ok),
rg AS (SELECT range_id, city,
              list_reduce(list_transform(string_split(start_ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS lo,
              list_reduce(list_transform(string_split(end_ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS hi
       FROM ip_ranges)
SELECT ipn."offset", url, cms_type, cms_id, traffic, ip,
       (SELECT arg_min(rg.city, rg.range_id) FROM rg WHERE ipn.ipv BETWEEN rg.lo AND rg.hi) AS city,
       time, strftime(strptime(time, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS day
FROM ipn
"""

DAILY_VIDEO_VIEWS_SQL = "SELECT day, cms_id, count(*)::BIGINT AS times FROM (" + CLEAN_ACCESS_SQL + \
    ") WHERE cms_type = 'video' GROUP BY day, cms_id"

DAILY_VIDEO_TRAFFIC_SQL = "SELECT day, cms_id, sum(traffic)::BIGINT AS traffics FROM (" + CLEAN_ACCESS_SQL + \
    ") WHERE cms_type = 'video' GROUP BY day, cms_id"

CITY_VIDEO_TOP_N_SQL = """
SELECT day, cms_id, city, times, times_rank FROM (
  SELECT day, cms_id, city, times,
         CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS INTEGER) AS times_rank
  FROM (SELECT day, city, cms_id, count(*)::BIGINT AS times FROM (""" + CLEAN_ACCESS_SQL + """)
        WHERE cms_type = 'video' GROUP BY day, city, cms_id))
WHERE times_rank <= 3
"""

TOP_VIDEOS_BY_DAY_SQL = """
SELECT v.day, v.rank, v.cms_id, c.name, v.times FROM (
  SELECT day, cms_id, times, CAST(row_number() OVER (PARTITION BY day ORDER BY times DESC, cms_id) AS INTEGER) AS rank
  FROM (""" + DAILY_VIDEO_VIEWS_SQL + """)) v
LEFT JOIN content_catalog c ON c.cms_id = v.cms_id
WHERE v.rank <= 5
"""

DAILY_TRAFFIC_BY_CITY_SQL = "SELECT day, city, count(*)::BIGINT AS requests, sum(traffic)::BIGINT AS traffics FROM (" + \
    CLEAN_ACCESS_SQL + ") GROUP BY day, city"

DAILY_UNIQUE_IPS_SQL = "SELECT day, count(DISTINCT ip)::BIGINT AS ips FROM (" + CLEAN_ACCESS_SQL + ") GROUP BY day"

TOP_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests FROM (
  SELECT split_part(line, ' ', 1) AS ip, count(*)::BIGINT AS requests
  FROM (SELECT "offset", any_value(line) AS line FROM access_lines GROUP BY "offset")
  WHERE split_part(line, ' ', 1) <> '' GROUP BY 1)
ORDER BY requests DESC, ip LIMIT 10
"""

BROWSER_COUNTS_SQL = """
WITH d AS (SELECT "offset", any_value(line) AS line FROM access_lines GROUP BY "offset"),
a AS (SELECT CASE WHEN len(string_split(line, '"')) >= 9 THEN string_split(line, '"')[8] END AS agent FROM d)
SELECT CASE WHEN agent IS NULL THEN 'Unknown'
            WHEN contains(agent, 'Edg/') THEN 'Edge'
            WHEN contains(agent, 'OPR/') THEN 'Opera'
            WHEN contains(agent, 'Trident/') OR contains(agent, 'MSIE') THEN 'Internet Explorer'
            WHEN contains(agent, 'Firefox/') THEN 'Firefox'
            WHEN contains(agent, 'Chrome/') THEN 'Chrome'
            WHEN contains(agent, 'Safari/') THEN 'Safari'
            ELSE 'Unknown' END AS browser,
       count(*)::BIGINT AS requests
FROM a GROUP BY 1
"""


def user_agent_profile_counts(spark: SparkSession, base: str) -> DataFrame:
    """Requests per user-agent profile (browser, engine, OS, platform, mobile)."""
    prof = user_agent_profile(spark, base)
    return prof.groupBy("browser", "engine", "os", "platform", "mobile").agg(F.count(F.lit(1)).alias("requests"))


def publish_daily_stats(spark: SparkSession, clean_path: str, day: str, url: str, properties: dict | None = None,
                        n: int = 3) -> None:
    """Read one day of the stored clean table (partition-pruned) and replace that
    day's rows in the statistics tables DAY_VIDEO_ACCESS (views), DAY_VIDEO_TRAFFIC
    (bytes) and DAY_VIDEO_CITY_ACCESS (top ``n`` videos per city)."""
    clean = read_clean_day(spark, clean_path, day).persist()
    try:
        views = video_views(clean)
        videos = clean.where(F.col("cms_type") == "video")
        traffic = videos.groupBy("day", "cms_id").agg(F.sum("traffic").alias("traffics"))
        per_city = videos.groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times"))
        top = top_n_per_group(per_city, ["day", "city"], [F.col("times").desc(), F.col("cms_id").asc()], n,
                              rank="times_rank").select("day", "cms_id", "city", "times",
                                                        F.col("times_rank").cast("int"))
        for table, rows in (("DAY_VIDEO_ACCESS", views), ("DAY_VIDEO_TRAFFIC", traffic),
                            ("DAY_VIDEO_CITY_ACCESS", top)):
            files_sink.ensure_table(rows, url, table, properties, "day VARCHAR(8)")
            files_sink.replace_day_rows(rows, url, table, day, properties)
    finally:
        clean.unpersist()

CONCURRENT_VIEWERS_SQL = """
WITH v AS (SELECT CAST(epoch(strptime("time", '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS s, s + duration_s AS e
           FROM (""" + CLEAN_ACCESS_SQL + """) a JOIN content_catalog c USING (cms_id) WHERE a.cms_type = 'video' AND duration_s > 0),
h AS (SELECT DISTINCT unnest(range(s // 3600, (e - 1) // 3600 + 1)) * 3600 AS h FROM v),
m AS (SELECT h AS t FROM h UNION SELECT s FROM v),
n AS (SELECT t, count(*) AS n FROM m JOIN v ON v.s <= m.t AND v.e > m.t GROUP BY t)
SELECT make_timestamp(h * 1000000) AS hour_start, (SELECT count(*) FROM v WHERE v.s // 3600 * 3600 = h) AS started, max(n) AS peak
FROM h JOIN n ON n.t // 3600 * 3600 = h GROUP BY h
"""
