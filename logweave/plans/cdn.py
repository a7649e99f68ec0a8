"""CDN log jobs: per-minute domain traffic with bounded lateness, owner enrichment,
windows, running totals and archives.

"Arrival order" is (arrival_ts, offset). Anything defined over that order
(watermarks, running sums, count windows) uses the range-sliced prefix scan in
``logweave.operators.prefix``, never a global window, so one hot domain (about a
third of all lines) is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.text import digits_to_long, piece, split_all
from logweave.functions.timefmt import floor_time, parse_plain_time, render, utc_date, valid_wall_clock
from logweave.operators.prefix import running_aggregate, running_aggregates
from logweave.operators.relational import accepted, rejected
from logweave.operators.sizing import broadcast_if_small
from logweave.sources.tables import distinct_records, load

ARRIVAL_ORDER = ["arrival_ts", "offset"]
LATENESS_SECONDS = 10


def parse_cdn_lines(lines: DataFrame) -> DataFrame:
    """Typed CDN records plus ``error``: tab fields vendor, country, level, UTC time,
    client ip, domain, traffic (a trailing tab is normal)."""
    split = lines.select("offset", "arrival_ts", "line", split_all("line", "\t").alias("_p"))
    fields = split.select(
        "offset", "arrival_ts", "line", F.size("_p").alias("_n"), piece(F.col("_p"), 2).alias("level"),
        piece(F.col("_p"), 3).alias("_time"), piece(F.col("_p"), 5).alias("domain"),
        digits_to_long(piece(F.col("_p"), 6)).alias("traffic"))
    error = (F.when(F.col("_n") < 7, F.lit("fewer than 7 fields"))
             .when(~valid_wall_clock("_time"), F.lit("bad time"))
             .when(F.col("traffic").isNull(), F.lit("bad traffic")))
    return fields.select(
        "offset", "arrival_ts", "line", "level", parse_plain_time("_time").alias("time"), "domain", "traffic",
        error.alias("error"))


def parseable_records(lines: DataFrame) -> DataFrame:
    """Parseable records of any level, one per offset."""
    parsed = accepted(parse_cdn_lines(lines))
    return distinct_records(parsed.select("offset", "arrival_ts", "level", "time", "domain", "traffic"))


def valid_e_records(lines: DataFrame, level: str = "E") -> DataFrame:
    """Parseable records of ``level`` (default 'E'), one per offset."""
    return parseable_records(lines).where(F.col("level") == level).drop("level")


def cdn_rejects(lines: DataFrame) -> DataFrame:
    parsed = rejected(parse_cdn_lines(lines))
    return distinct_records(parsed.select("offset", "line", F.col("error").alias("reason")))


def load_valid_e(spark: SparkSession, base: str) -> DataFrame:
    return valid_e_records(load(spark, base, "cdn_lines"))


# ---------------------------------------------------------------- lateness

def with_watermark(records: DataFrame, delay_seconds: int = LATENESS_SECONDS, scan: Callable = running_aggregate) -> DataFrame:
    """Add ``watermark``: the largest event time among strictly earlier records in
    arrival order, minus the delay (NULL for the first record), and ``late``: the
    record's minute closes at or before that watermark. A stream passes its own
    ``scan``, which knows the records before this batch."""
    micros = records.withColumn("_t", F.unix_micros("time"))
    scanned = scan(micros, value="_t", order=ARRIVAL_ORDER, how="max", inclusive=False, out="_max_before")
    watermark = F.timestamp_micros(F.col("_max_before") - F.lit(delay_seconds * 1_000_000))
    minute_end = floor_time("time", 60) + F.expr("INTERVAL 60 SECONDS")
    return (scanned.withColumn("watermark", watermark)
            .withColumn("late", F.coalesce(minute_end <= F.col("watermark"), F.lit(False)))
            .drop("_t", "_max_before"))


def domain_minute_traffic(kept: DataFrame) -> DataFrame:
    """(time 'yyyy-MM-dd HH:mm', domain, traffics) per event-time minute and domain."""
    minute = render(floor_time("time", 60), "yyyy-MM-dd HH:mm")
    return kept.groupBy(minute.alias("time"), "domain").agg(F.sum("traffic").alias("traffics"))


def cdn_domain_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Traffic per domain and minute, records later than the 10-second bound left out."""
    marked = with_watermark(load_valid_e(spark, base))
    return domain_minute_traffic(marked.where(~F.col("late")))


def cdn_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """The records the per-minute job leaves out as late, with the watermark they missed."""
    marked = with_watermark(load_valid_e(spark, base))
    return marked.where(F.col("late")).select("offset", "time", "domain", "traffic", "watermark")


def traffic_documents(traffic: DataFrame) -> DataFrame:
    """Rows as JSON documents with id ``time-domain`` for a search index bulk load."""
    return traffic.select(F.concat_ws("-", "time", "domain").alias("id"),
                          F.to_json(F.struct("time", "domain", "traffics")).alias("doc"))


# ---------------------------------------------------------------- owners

def current_owners(owners: DataFrame) -> DataFrame:
    """One row per domain: the owner with the latest ``updated_at`` (ties: larger id)."""
    return owners.groupBy("domain").agg(
        F.max_by("owner_id", F.struct("updated_at", "owner_id")).alias("owner_id"))


def tag_owners(records: DataFrame, owners: DataFrame) -> DataFrame:
    """Left-join the current owner of each record's domain. Works on a stream too
    (stream-static join); the owner table is deduplicated first so rows never multiply."""
    cur = broadcast_if_small(current_owners(owners).select(F.col("domain").alias("_od"), "owner_id"))
    joined = records.join(cur, records["domain"] == cur["_od"], "left")
    return joined.drop("_od")


def cdn_owner_traffic(spark: SparkSession, base: str) -> DataFrame:
    tagged = tag_owners(load_valid_e(spark, base), load(spark, base, "domain_owners"))
    return tagged.select("offset", "time", "domain", "traffic", "owner_id")


def domain_owner_traffic_full_join(spark: SparkSession, base: str) -> DataFrame:
    """Total traffic per domain beside its current owner; '-' marks the missing side."""
    totals = load_valid_e(spark, base).groupBy("domain").agg(F.sum("traffic").alias("t"))
    owners = current_owners(load(spark, base, "domain_owners")).withColumnRenamed("domain", "od")
    joined = totals.join(owners, totals["domain"] == owners["od"], "full")
    return joined.select(
        F.coalesce("domain", "od").alias("domain"),
        F.coalesce(F.col("owner_id").cast("string"), F.lit("-")).alias("owner_id"),
        F.coalesce(F.col("t").cast("string"), F.lit("-")).alias("traffics"))


# ---------------------------------------------------------------- calendar grid and windows

def cdn_traffic_dense_grid(spark: SparkSession, base: str, first_day: str = "2026-03-01",
                           last_day: str = "2026-03-07") -> DataFrame:
    """Daily traffic for every active domain and every day of the span, 0-filled."""
    records = load_valid_e(spark, base)
    daily = records.groupBy(utc_date("time").alias("day"), "domain").agg(F.sum("traffic").alias("t"))
    domains = records.select("domain").distinct()
    span = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    grid = domains.select(F.explode(span).alias("day"), "domain")
    joined = grid.join(daily, ["day", "domain"], "left")
    return joined.select("day", "domain", F.coalesce("t", F.lit(0).cast("long")).alias("traffics"))


def _window_start(seconds: int) -> F.Column:
    return floor_time("time", seconds)


def cdn_window_traffic_sum(spark: SparkSession, base: str, seconds: int = 5) -> DataFrame:
    """Total traffic per tumbling event-time window."""
    start = _window_start(seconds)
    agg = load_valid_e(spark, base).groupBy(start.alias("window_start")).agg(F.sum("traffic").alias("traffics"))
    return agg.select("window_start", (F.col("window_start") + F.make_interval(secs=F.lit(seconds)))
                      .alias("window_end"), "traffics")


def cdn_window_summary(spark: SparkSession, base: str, seconds: int = 5) -> DataFrame:
    """Bounds and record count of every tumbling window, parseable records of any level."""
    start = _window_start(seconds)
    agg = parseable_records(load(spark, base, "cdn_lines")).groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"))
    return agg.select("window_start", (F.col("window_start") + F.make_interval(secs=F.lit(seconds)))
                      .alias("window_end"), "records")


# ---------------------------------------------------------------- arrival-order aggregates

def count_window_sums(records: DataFrame, key: str, value: str, size: int = 10, slide: int = 5) -> DataFrame:
    """Per ``key``, number records 1, 2, ... in arrival order; every ``slide``-th
    record emits the sum of ``value`` over its last ``size`` records (fewer at the
    start). Uses running sums: sum(n - size + 1 .. n) = S(n) - S(n - size)."""
    scanned = running_aggregates(records.select(key, value, *ARRIVAL_ORDER),
                                 {"n": (None, "count"), "s": (value, "sum")}, ARRIVAL_ORDER, keys=[key])
    marks = scanned.where(F.col("n") % slide == 0).select(key, "n", "s")
    earlier = marks.select(F.col(key).alias("_k"), (F.col("n") + size).alias("_n"), F.col("s").alias("_s"))
    if size % slide != 0:
        earlier = scanned.select(F.col(key).alias("_k"), (F.col("n") + size).alias("_n"), F.col("s").alias("_s"))
    joined = marks.join(earlier, (marks[key] == earlier["_k"]) & (marks["n"] == earlier["_n"]), "left")
    return joined.select(key, "n", (F.col("s") - F.coalesce("_s", F.lit(0).cast("long"))).alias(f"{value}_sum"))


def cdn_count_window_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Every fifth record of a domain: traffic of its last ten records."""
    return count_window_sums(load_valid_e(spark, base), "domain", "traffic")


def cdn_running_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative traffic after each record over the whole stream."""
    records = load_valid_e(spark, base).select("offset", "arrival_ts", "traffic")
    return running_aggregate(records, "traffic", ARRIVAL_ORDER, out="running_traffic").select(
        "offset", "running_traffic")


def assign_lanes(records: DataFrame, mode: str = "shuffle", lanes: int = 3) -> DataFrame:
    """Processing lanes as data: 'field' -> the domain; 'shuffle' -> offset mod
    ``lanes``; 'all' -> a copy of the record in every lane."""
    if mode == "field":
        return records.withColumn("lane", F.col("domain"))
    if mode == "shuffle":
        return records.withColumn("lane", F.pmod("offset", F.lit(lanes)).cast("string"))
    if mode == "all":
        return records.withColumn("lane", F.explode(F.array(*[F.lit(str(i)) for i in range(lanes)])))
    raise ValueError(f"unknown lane mode {mode!r}")


def cdn_lane_running_traffic(spark: SparkSession, base: str, mode: str = "shuffle") -> DataFrame:
    """Running traffic per lane in arrival order."""
    laned = assign_lanes(load_valid_e(spark, base), mode).select("lane", "offset", "arrival_ts", "traffic")
    return running_aggregate(laned, "traffic", ARRIVAL_ORDER, keys=["lane"], out="running_traffic").select(
        "lane", "offset", "running_traffic")


def cdn_traffic_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Exact record count and approximate median / 95th percentile of traffic per
    hour and domain. The quantile sketch has rank error at most 1/``accuracy`` and
    returns values that occur in the group."""
    records = load_valid_e(spark, base)
    agg = records.groupBy(floor_time("time", 3600).alias("hour_start"), "domain").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("traffic", [0.5, 0.95], accuracy).alias("q"))
    return agg.select("hour_start", "domain", "records",
                      F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95"))


def minute_buckets(lines: DataFrame) -> DataFrame:
    """Raw records with their arrival-minute folder name ``yyyy-MM-dd--HHmm`` (UTC)."""
    return lines.select(render("arrival_ts", "yyyy-MM-dd--HHmm").alias("bucket"), "offset", "line")


def cdn_minute_archive(spark: SparkSession, base: str) -> DataFrame:
    """Final archive content: every record once, with its arrival-minute bucket."""
    return minute_buckets(distinct_records(load(spark, base, "cdn_lines")))


def topic_messages(records: DataFrame) -> DataFrame:
    """Clean records as message-topic rows: a stable key (the offset) so a consumer
    can drop redeliveries, and the record as JSON."""
    return records.select(F.col("offset").cast("string").alias("key"), F.to_json(
        F.struct("offset", "time", "domain", "traffic"),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}).alias("value"))


def cdn_lines_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """The messages the publishing job sends for the clean records."""
    return topic_messages(load_valid_e(spark, base))


# ---------------------------------------------------------------- DuckDB statements of the same results

# ---------------------------------------------------------------- quotas

QUOTA_LEVELS = (100_000, 1_000_000, 10_000_000, 100_000_000, 1_000_000_000)


def levels_passed(levels: Sequence[int], before: F.Column, after: F.Column) -> F.Column:
    """The levels above ``before`` and not above ``after``, as an array."""
    return F.filter(F.array(*[F.lit(n).cast("long") for n in levels]), lambda n: (before < n) & (n <= after))


def traffic_quota_alerts(spark: SparkSession, base: str, levels: Sequence[int] = QUOTA_LEVELS) -> DataFrame:
    """The record at which an owner's traffic since the start of the log reaches each quota level. Totals per minute of
    arrival tell the minutes in which that happens; only their records are put in order."""
    owned = tag_owners(load_valid_e(spark, base), load(spark, base, "domain_owners")).where("owner_id IS NOT NULL").select(
        "owner_id", floor_time("arrival_ts", 60).alias("minute"), "arrival_ts", "offset", "traffic")
    so_far = F.sum("after").over(Window.partitionBy("owner_id").orderBy("minute"))
    minutes = owned.groupBy("owner_id", "minute").agg(F.sum("traffic").alias("after"))
    passing = minutes.select("owner_id", "minute", (so_far - F.col("after")).alias("before"),
                             levels_passed(levels, so_far - F.col("after"), so_far).alias("levels")).where(F.size("levels") > 0)
    within = Window.partitionBy("owner_id", "minute").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    counted = owned.join(passing, ["owner_id", "minute"]).withColumn("total", F.col("before") + F.sum("traffic").over(within))
    return quota_alerts(counted, levels)


def quota_alerts(counted: DataFrame, levels: Sequence[int] = QUOTA_LEVELS) -> DataFrame:
    """One row per quota level that a record's traffic takes its owner's ``total`` to or beyond."""
    passed = levels_passed(levels, F.col("total") - F.col("traffic"), F.col("total"))
    return counted.select("owner_id", F.explode(passed).alias("level"), "offset", F.col("arrival_ts").alias("arrived_at"), "total")


# ---------------------------------------------------------------- billing

SLOT_SECONDS = 300


def billed_traffic(records: DataFrame, owners: DataFrame) -> DataFrame:
    """Per owner and UTC month: total traffic, the busiest five-minute slot, and the busiest one left when the
    top twentieth of the month's slots is set aside. A record belongs to the owner its domain had at the time."""
    since = Window.partitionBy("domain").orderBy("updated_at")
    held = owners.distinct().select("domain", "owner_id", "updated_at", F.lead("updated_at").over(since).alias("_until"))
    owned = records.join(broadcast_if_small(held), "domain").where(
        (F.col("updated_at") <= F.col("time")) & (F.col("_until").isNull() | (F.col("time") < F.col("_until"))))
    slots = owned.groupBy("owner_id", floor_time("time", SLOT_SECONDS).alias("slot")).agg(F.sum("traffic").alias("traffic"))
    # A month has at most 8,928 slots, so an owner's busy ones fit in an array.
    months = slots.groupBy("owner_id", render("slot", "yyyy-MM").alias("month")).agg(
        F.sum("traffic").alias("traffics"), F.max("traffic").alias("peak"), F.sort_array(F.collect_list("traffic"), False).alias("_busiest"))
    month_days = F.dayofmonth(F.last_day(F.concat("month", F.lit("-01")).cast("date")))
    set_aside = F.floor(month_days * (86_400 // SLOT_SECONDS) / 20).cast("int")
    return months.select("owner_id", "month", "traffics", "peak", F.coalesce(F.get("_busiest", set_aside), F.lit(0)).alias("billed"))


def owner_traffic_billing(spark: SparkSession, base: str) -> DataFrame:
    """Monthly bill basis per domain owner: the 95th percentile of five-minute traffic."""
    return billed_traffic(load_valid_e(spark, base), load(spark, base, "domain_owners"))


PARSEABLE_SQL = r"""
WITH d AS (SELECT "offset", any_value(arrival_ts) AS arrival_ts, any_value(line) AS line FROM cdn_lines GROUP BY "offset"),
p AS (SELECT "offset", arrival_ts, string_split(line, chr(9)) AS s FROM d)
SELECT "offset", arrival_ts, s[3] AS level, strptime(s[4], '%Y-%m-%d %H:%M:%S') AS "time", s[6] AS domain,
       CAST(s[7] AS BIGINT) AS traffic
FROM p
WHERE len(s) >= 7 AND regexp_full_match(s[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(s[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(s[7], '[0-9]+') AND try_cast(s[7] AS BIGINT) IS NOT NULL
"""

VALID_E_SQL = "SELECT * EXCLUDE (level) FROM (" + PARSEABLE_SQL + ") WHERE level = 'E'"

MARKED_SQL = """
SELECT *, mx - INTERVAL 10 SECOND AS watermark,
       coalesce(date_trunc('minute', "time") + INTERVAL 60 SECOND <= mx - INTERVAL 10 SECOND, false) AS late
FROM (SELECT *, max("time") OVER (ORDER BY arrival_ts, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM (""" + VALID_E_SQL + """))
"""

CDN_DOMAIN_TRAFFIC_SQL = """
SELECT strftime(date_trunc('minute', "time"), '%Y-%m-%d %H:%M') AS "time", domain, sum(traffic)::BIGINT AS traffics
FROM (""" + MARKED_SQL + """) WHERE NOT late GROUP BY 1, 2
"""

CDN_LATE_ROWS_SQL = 'SELECT "offset", "time", domain, traffic, watermark FROM (' + MARKED_SQL + ") WHERE late"

CURRENT_OWNERS_SQL = """
SELECT domain, arg_max(owner_id, (updated_at, owner_id)) AS owner_id FROM domain_owners GROUP BY domain
"""

CDN_OWNER_TRAFFIC_SQL = """
SELECT e."offset", e."time", e.domain, e.traffic, o.owner_id
FROM (""" + VALID_E_SQL + """) e LEFT JOIN (""" + CURRENT_OWNERS_SQL + """) o ON o.domain = e.domain
"""

DOMAIN_OWNER_FULL_JOIN_SQL = """
SELECT coalesce(t.domain, o.domain) AS domain, coalesce(CAST(o.owner_id AS VARCHAR), '-') AS owner_id,
       coalesce(CAST(t.t AS VARCHAR), '-') AS traffics
FROM (SELECT domain, sum(traffic)::BIGINT AS t FROM (""" + VALID_E_SQL + """) GROUP BY domain) t
FULL OUTER JOIN (""" + CURRENT_OWNERS_SQL + """) o ON o.domain = t.domain
"""

CDN_DENSE_GRID_SQL = """
WITH e AS (""" + VALID_E_SQL + """),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-03-08', INTERVAL 1 DAY) t(d)),
doms AS (SELECT DISTINCT domain FROM e),
daily AS (SELECT CAST("time" AS DATE) AS day, domain, sum(traffic)::BIGINT AS t FROM e GROUP BY 1, 2)
SELECT days.day, doms.domain, coalesce(daily.t, 0)::BIGINT AS traffics
FROM days CROSS JOIN doms LEFT JOIN daily ON daily.day = days.day AND daily.domain = doms.domain
"""

CDN_WINDOW_TRAFFIC_SUM_SQL = """
SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, sum(traffic)::BIGINT AS traffics
FROM (SELECT *, make_timestamp(CAST(floor(epoch("time") / 5) * 5 * 1000000 AS BIGINT)) AS ws FROM (""" + VALID_E_SQL + """))
GROUP BY ws
"""

CDN_WINDOW_SUMMARY_SQL = """
SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, count(*)::BIGINT AS records
FROM (SELECT *, make_timestamp(CAST(floor(epoch("time") / 5) * 5 * 1000000 AS BIGINT)) AS ws FROM (""" + PARSEABLE_SQL + """))
GROUP BY ws
"""

CDN_COUNT_WINDOW_SQL = """
SELECT domain, n, traffic_sum FROM (
  SELECT domain, row_number() OVER w AS n,
         sum(traffic) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)::BIGINT AS traffic_sum
  FROM (""" + VALID_E_SQL + """) WINDOW w AS (PARTITION BY domain ORDER BY arrival_ts, "offset"))
WHERE n % 5 = 0
"""

CDN_RUNNING_TRAFFIC_SQL = """
SELECT "offset", sum(traffic) OVER (ORDER BY arrival_ts, "offset" ROWS UNBOUNDED PRECEDING)::BIGINT AS running_traffic
FROM (""" + VALID_E_SQL + """)
"""

CDN_LANE_RUNNING_TRAFFIC_SQL = """
SELECT lane, "offset", sum(traffic) OVER (PARTITION BY lane ORDER BY arrival_ts, "offset" ROWS UNBOUNDED PRECEDING)::BIGINT
       AS running_traffic
FROM (SELECT *, CAST("offset" % 3 AS VARCHAR) AS lane FROM (""" + VALID_E_SQL + """))
"""

CDN_MINUTE_ARCHIVE_SQL = """
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H%M') AS bucket, "offset", line
FROM (SELECT "offset", any_value(arrival_ts) AS arrival_ts, any_value(line) AS line FROM cdn_lines GROUP BY "offset")
"""

OWNER_TRAFFIC_BILLING_SQL = """
WITH held AS (SELECT domain, owner_id, updated_at, lead(updated_at) OVER (PARTITION BY domain ORDER BY updated_at) AS until
              FROM (SELECT DISTINCT domain, owner_id, updated_at FROM domain_owners)),
e AS (SELECT domain, traffic, "time" AT TIME ZONE 'UTC' AS seen FROM (""" + VALID_E_SQL + """)),
s AS (SELECT owner_id, CAST(epoch(seen) AS BIGINT) // 300 AS slot, strftime(min(seen), '%Y-%m') AS month, any_value(extract(day FROM last_day(CAST(seen AS DATE)))) AS days, sum(traffic)::BIGINT AS t
      FROM e JOIN held h ON h.domain = e.domain AND h.updated_at <= seen AND (until IS NULL OR seen < until) GROUP BY 1, 2)
SELECT owner_id, month, sum(t)::BIGINT AS traffics, max(t) AS peak, coalesce(list(t ORDER BY t DESC)[1 + (any_value(days) * 288 // 20)::INT], 0) AS billed
FROM s GROUP BY 1, 2
"""

TRAFFIC_QUOTA_ALERTS_SQL = """
WITH r AS (SELECT owner_id, "offset", arrival_ts, traffic, sum(traffic) OVER (PARTITION BY owner_id ORDER BY arrival_ts, "offset")::BIGINT AS total
           FROM (""" + VALID_E_SQL + """) e JOIN (""" + CURRENT_OWNERS_SQL + """) o USING (domain) WHERE owner_id IS NOT NULL)
SELECT owner_id, level, "offset", arrival_ts AS arrived_at, total FROM r, (SELECT (10 ** n)::BIGINT AS level FROM range(5, 10) t(n))
WHERE total - traffic < level AND level <= total
"""
