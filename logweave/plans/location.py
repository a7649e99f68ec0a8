"""Location pings: parsing, the recent-pings heat map and a pipe-delimited export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import piece, split_all
from logweave.functions.timefmt import parse_bracket_time, render
from logweave.operators.chunks import running_values
from logweave.operators.relational import accepted, rejected
from logweave.sinks.files import chart_json
from logweave.sources.tables import distinct_records, load

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_location_lines(lines: DataFrame) -> DataFrame:
    """Tab fields: phone, ``longitude,latitude``, ``[yyyy-MM-dd HH:mm:ss]``
    (UTC). Adds ``error`` (NULL when valid)."""
    split = lines.select("offset", "arrival_ts", "line", split_all("line", "\t").alias("_p"))
    fields = split.select(
        "offset", "arrival_ts", "line", F.size("_p").alias("_n"), piece(F.col("_p"), 0).alias("phone"),
        split_all(piece(F.col("_p"), 1), ",").alias("_c"), piece(F.col("_p"), 2).alias("_time"))
    typed = fields.select(
        "offset", "arrival_ts", "line", "phone", "_n", F.size("_c").alias("_nc"),
        F.trim(piece(F.col("_c"), 0)).alias("lng_text"), F.trim(piece(F.col("_c"), 1)).alias("lat_text"),
        parse_bracket_time("_time").alias("time"))
    error = (F.when(F.col("_n") < 3, F.lit("fewer than 3 fields"))
             .when(F.col("_nc") != 2, F.lit("coordinates need exactly two parts"))
             .when(~F.col("lng_text").rlike(DECIMAL_RE) | ~F.col("lat_text").rlike(DECIMAL_RE),
                   F.lit("bad coordinate"))
             .when(F.col("time").isNull(), F.lit("bad time")))
    return typed.select(
        "offset", "arrival_ts", "line", "phone", "time", "lng_text", "lat_text",
        F.col("lng_text").try_cast("double").alias("longitude"), F.col("lat_text").try_cast("double").alias("latitude"),
        error.alias("error"))


def valid_pings(lines: DataFrame) -> DataFrame:
    parsed = accepted(parse_location_lines(lines))
    return distinct_records(parsed.select("offset", "arrival_ts", "time", "lng_text", "lat_text",
                                          "longitude", "latitude"))


def ping_rejects(lines: DataFrame) -> DataFrame:
    parsed = rejected(parse_location_lines(lines))
    return distinct_records(parsed.select("offset", "line", F.col("error").alias("reason")))


def heatmap(pings: DataFrame, as_of=None, hours: int = 10) -> DataFrame:
    """Pings per exact coordinate with time strictly after ``as_of`` minus ``hours``
    (no upper bound). ``as_of`` defaults to the latest ping time, evaluated as a
    scalar subquery inside the same plan."""
    ref = F.lit(as_of).cast("timestamp") if as_of is not None else pings.select(F.max("time")).scalar()
    recent = pings.where(F.col("time") > ref - F.make_interval(hours=F.lit(hours)))
    return recent.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("count"))


def location_heatmap(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Heat-map points of the ten hours before ``as_of`` (default: latest ping)."""
    return heatmap(valid_pings(load(spark, base, "location_lines")), as_of)


def heatmap_json(points: DataFrame) -> DataFrame:
    """The points as one JSON array of {lng, lat, count} (a chart-sized result)."""
    return chart_json(points, {"lng": "longitude", "lat": "latitude", "count": "count"}, ["longitude", "latitude"])


def pipe_text(pings: DataFrame) -> DataFrame:
    """offset and ``time|longitude|latitude`` with the source number texts unchanged."""
    return pings.select("offset", F.concat_ws("|", render("time", "yyyy-MM-dd HH:mm:ss"), "lng_text", "lat_text")
        .alias("text"))


def location_pipe_export(spark: SparkSession, base: str) -> DataFrame:
    return pipe_text(valid_pings(load(spark, base, "location_lines")))


def location_moves(spark: SparkSession, base: str) -> DataFrame:
    """Moves from one map point to another: how often a phone's next ping came from elsewhere, and from how many phones."""
    parsed = accepted(parse_location_lines(load(spark, base, "location_lines"))).where(F.col("phone") != "")
    pings = distinct_records(parsed.select("offset", "phone", F.unix_seconds("time").alias("seconds"), "longitude", "latitude"))
    ping = F.struct("seconds", "offset", "longitude", "latitude")
    followed = running_values(pings, "seconds", 86_400, {"before": (["phone"], "max", ping)}, ties=["offset"], inclusive=False)
    moved = followed.where((F.col("before.longitude") != F.col("longitude")) | (F.col("before.latitude") != F.col("latitude")))
    return moved.groupBy(F.col("before.longitude").alias("from_longitude"), F.col("before.latitude").alias("from_latitude"),
                         F.col("longitude").alias("to_longitude"), F.col("latitude").alias("to_latitude")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("phone").alias("phones"))


VALID_PINGS_SQL = r"""
WITH d AS (SELECT "offset", any_value(line) AS line FROM location_lines GROUP BY "offset"),
p AS (SELECT "offset", string_split(line, chr(9)) AS s FROM d),
q AS (SELECT "offset", s, string_split(s[2], ',') AS c FROM p),
r AS (SELECT "offset", s, trim(c[1], ' ') AS lng_text, trim(c[2], ' ') AS lat_text,
             CASE WHEN regexp_full_match(s[3], '\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\]')
                  THEN try_strptime(s[3], '[%Y-%m-%d %H:%M:%S]') END AS t
      FROM q WHERE len(s) >= 3 AND len(c) = 2)
SELECT "offset", s[1] AS phone, t AS "time", lng_text, lat_text, CAST(lng_text AS DOUBLE) AS longitude, CAST(lat_text AS DOUBLE) AS latitude
FROM r
WHERE regexp_full_match(lng_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(lat_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND t IS NOT NULL
"""

LOCATION_HEATMAP_SQL = """
WITH v AS (""" + VALID_PINGS_SQL + """)
SELECT longitude, latitude, count(*)::BIGINT AS count FROM v
WHERE "time" > (SELECT max("time") FROM v) - INTERVAL 10 HOUR GROUP BY 1, 2
"""

LOCATION_PIPE_EXPORT_SQL = """
SELECT "offset", strftime("time", '%Y-%m-%d %H:%M:%S') || '|' || lng_text || '|' || lat_text AS text
FROM (""" + VALID_PINGS_SQL + """)
"""

LOCATION_MOVES_SQL = """
WITH m AS (SELECT phone, longitude, latitude, lag(longitude) OVER w AS from_longitude, lag(latitude) OVER w AS from_latitude
           FROM (""" + VALID_PINGS_SQL + """) WHERE phone <> '' WINDOW w AS (PARTITION BY phone ORDER BY "time", "offset"))
SELECT from_longitude, from_latitude, longitude AS to_longitude, latitude AS to_latitude, count(*) AS moves, count(DISTINCT phone) AS phones
FROM m WHERE from_longitude <> longitude OR from_latitude <> latitude GROUP BY ALL
"""
