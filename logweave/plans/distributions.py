"""Banded distributions: air-quality hours per PM2.5 band and play records per
play-hour band, with their shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.chunks import number_visits
from logweave.sources.tables import load

# Inclusive upper bounds of the PM2.5 bands 1..6; anything above is band 7.
PM25_BOUNDS = [50, 100, 150, 200, 300, 500]
# Inclusive upper bounds of the play-hour bands 1..6; anything above is band 7.
PLAY_HOUR_BOUNDS = [10, 50, 100, 200, 300, 500]


def band(value: Column | str, bounds: Sequence[float], negatives_to_null: bool = False) -> Column:
    """1-based band of a number by inclusive upper bounds, first match wins: band 1
    is 0..bounds[0]; a negative value fails that test and lands in band 2 (or NULL
    with ``negatives_to_null``); above the last bound is ``len(bounds) + 1``;
    NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    expr = F.when(v.isNull(), F.lit(None))
    if negatives_to_null:
        expr = expr.when(v < 0, F.lit(None))
    expr = expr.when((v >= 0) & (v <= bounds[0]), F.lit(1))
    for i, b in enumerate(bounds[1:], start=2):
        expr = expr.when(v <= b, F.lit(i))
    return expr.otherwise(F.lit(len(bounds) + 1)).cast("int")


def share_within(counts: DataFrame, group: Sequence[str], count: str, out: str, scale: int = 1) -> DataFrame:
    """Add ``out`` = count * scale / total count of the group. The window runs over
    the already aggregated (group, band) rows, a handful per group."""
    total = F.sum(count).over(Window.partitionBy(*group))
    numer = F.col(count) * scale if scale != 1 else F.col(count)
    return counts.withColumn(out, numer.cast("double") / total)


def air_quality_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Per year and PM2.5 band: hours and their share of the year's rows (every row
    counts, missing -999 readings included)."""
    readings = load(spark, base, "air_readings")
    counts = readings.groupBy("year", band("value", PM25_BOUNDS).alias("band")).agg(
        F.count(F.lit(1)).alias("hours"))
    return share_within(counts, ["year"], "hours", "share").select("year", "band", "hours", "share")


def labelled_plays(spark: SparkSession, base: str) -> DataFrame:
    plays = load(spark, base, "game_plays").where(F.col("behavior") == "play")
    return plays.withColumn("band", band("duration", PLAY_HOUR_BOUNDS))


def playtime_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Per game and play-hour band: play records and their percentage of the game's plays."""
    counts = labelled_plays(spark, base).groupBy("game_name", "band").agg(F.count(F.lit(1)).alias("plays"))
    return share_within(counts, ["game_name"], "plays", "percent", scale=100).select(
        "game_name", "band", "plays", "percent")


def as_documents(df: DataFrame) -> DataFrame:
    """Rows as JSON documents (one per line) for a search-index bulk load."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))


def pollution_episodes(spark: SparkSession, base: str, limit: int = PM25_BOUNDS[2]) -> DataFrame:
    """Unbroken runs of hours above ``limit`` at each site, with their highest and average reading."""
    hour = F.try_make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0), F.lit("UTC"))
    readings = load(spark, base, "air_readings").select("site", "value", (F.unix_seconds(hour) / 3600).cast("long").alias("at"))
    high = readings.where(F.col("at").isNotNull()).groupBy("site", "at").agg(F.max("value").alias("value")).where(F.col("value") > limit)
    runs = number_visits(high, ["site"], "at", 1, chunk=744).groupBy("site", "visit").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("hours"), F.max("value").alias("peak"), F.avg("value").alias("mean"))
    return runs.select("site", F.timestamp_seconds(F.col("first") * 3600).alias("start_hour"),
                       F.timestamp_seconds(F.col("last") * 3600).alias("end_hour"), "hours", "peak", "mean")


POLLUTION_EPISODES_SQL = """
WITH h AS (SELECT site, try_strptime(printf('%04d-%02d-%02d %02d', year, month, day, hour), '%Y-%m-%d %H') AS t, max(value) AS value
           FROM air_readings GROUP BY 1, 2),
r AS (SELECT *, t - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY site ORDER BY t) AS run FROM h WHERE value > 150 AND t IS NOT NULL)
SELECT site, min(t) AS start_hour, max(t) AS end_hour, count(*) AS hours, max(value) AS peak, avg(value) AS mean FROM r GROUP BY site, run
"""

AIR_QUALITY_SQL = """
WITH b AS (SELECT year, CASE WHEN value >= 0 AND value <= 50 THEN 1 WHEN value <= 100 THEN 2 WHEN value <= 150 THEN 3
                             WHEN value <= 200 THEN 4 WHEN value <= 300 THEN 5 WHEN value <= 500 THEN 6 ELSE 7 END AS band
           FROM air_readings),
c AS (SELECT year, band::INTEGER AS band, count(*)::BIGINT AS hours FROM b GROUP BY 1, 2)
SELECT year, band, hours, hours::DOUBLE / sum(hours) OVER (PARTITION BY year) AS share FROM c
"""

PLAYTIME_SQL = """
WITH b AS (SELECT game_name, CASE WHEN duration IS NULL THEN NULL WHEN duration >= 0 AND duration <= 10 THEN 1
                                  WHEN duration <= 50 THEN 2 WHEN duration <= 100 THEN 3 WHEN duration <= 200 THEN 4
                                  WHEN duration <= 300 THEN 5 WHEN duration <= 500 THEN 6 ELSE 7 END AS band
           FROM game_plays WHERE behavior = 'play'),
c AS (SELECT game_name, band::INTEGER AS band, count(*)::BIGINT AS plays FROM b GROUP BY 1, 2)
SELECT game_name, band, plays, (plays * 100)::DOUBLE / sum(plays) OVER (PARTITION BY game_name) AS percent FROM c
"""
