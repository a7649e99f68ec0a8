"""Daily health of the raw log streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timefmt import parse_plain_time, utc_date
from logweave.operators.chunks import running_values
from logweave.operators.relational import accepted, union_all
from logweave.plans.access import ACCESS_RECORDS_SQL, parse_access_lines
from logweave.plans.cdn import PARSEABLE_SQL, parse_cdn_lines
from logweave.plans.clicks import CLICK_RECORDS_SQL, parse_click_lines
from logweave.plans.location import VALID_PINGS_SQL, parse_location_lines
from logweave.sources.tables import distinct_records, load

PARSERS = {"access": parse_access_lines, "click": parse_click_lines, "cdn": parse_cdn_lines, "location": parse_location_lines}


def log_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per stream and UTC day of arrival: rows delivered, distinct records, and records that the stream's own
    parser rejects. Replayed copies are folded per record first, so a day is counted from one row a record."""
    parsed = union_all(*[
        parse(load(spark, base, f"{source}_lines")).select(
            F.lit(source).alias("source"), utc_date("arrival_ts").alias("day"), "offset", F.col("error").isNotNull().alias("bad"))
        for source, parse in PARSERS.items()])
    records = parsed.groupBy("source", "day", "offset").agg(F.count(F.lit(1)).alias("delivered"), F.max("bad").alias("bad"))
    return records.groupBy("source", "day").agg(
        F.sum("delivered").alias("delivered"), F.count(F.lit(1)).alias("records"), F.count_if("bad").alias("rejected"))


EVENT_TIMES = {"access": parse_plain_time, "click": parse_plain_time, "cdn": F.col, "location": F.col}


def watermark_delay_losses(spark: SparkSession, base: str, delays: Sequence[int] = (0, 10, 60, 600, 3600, 21_600)) -> DataFrame:
    """Records of each log stream that would be dropped as late under each watermark delay in seconds. A record's lag is
    how far its time lies behind the latest time that has arrived with or before it."""
    records = union_all(*[
        distinct_records(accepted(parse(load(spark, base, f"{source}_lines"))).select(
            F.lit(source).alias("source"), "offset", "arrival_ts", F.unix_seconds(EVENT_TIMES[source]("time")).alias("seconds")))
        for source, parse in PARSERS.items()])
    arrived = records.withColumn("arrived", F.unix_seconds("arrival_ts"))
    timed = running_values(arrived, "arrived", 60, {"latest": (["source"], "max", F.col("seconds"))}, ties=["arrival_ts", "offset"])
    lag = F.col("latest") - F.col("seconds")
    counts = timed.groupBy("source").agg(F.count(F.lit(1)).alias("records"), F.array(*[
        F.struct(F.lit(d).alias("delay_s"), F.count_if(lag > d).alias("late")) for d in delays]).alias("_late"))
    return counts.select("source", "records", F.inline("_late")).select(
        "source", "delay_s", "records", "late", (F.col("late") / F.col("records")).alias("share"))


WATERMARK_DELAY_LOSSES_SQL = """
WITH t AS (SELECT 'access' AS source, "offset", strptime("time", '%Y-%m-%d %H:%M:%S') AS t FROM (""" + ACCESS_RECORDS_SQL + """)
           UNION ALL SELECT 'click', "offset", "time" FROM (""" + CLICK_RECORDS_SQL + """)
           UNION ALL SELECT 'cdn', "offset", "time" FROM (""" + PARSEABLE_SQL + """)
           UNION ALL SELECT 'location', "offset", "time" FROM (""" + VALID_PINGS_SQL + """)),
a AS (SELECT DISTINCT 'access' AS source, "offset", arrival_ts FROM access_lines UNION SELECT 'click', "offset", arrival_ts FROM click_lines
      UNION SELECT 'cdn', "offset", arrival_ts FROM cdn_lines UNION SELECT 'location', "offset", arrival_ts FROM location_lines),
l AS (SELECT source, epoch(max(t) OVER (PARTITION BY source ORDER BY arrival_ts, "offset")) - epoch(t) AS lag FROM t JOIN a USING (source, "offset"))
SELECT source, delay_s, count(*) AS records, count(*) FILTER (lag > delay_s) AS late, late / records AS share
FROM l, (SELECT unnest([0, 10, 60, 600, 3600, 21600])::INT AS delay_s) GROUP BY 1, 2
"""
