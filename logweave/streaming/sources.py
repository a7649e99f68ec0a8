"""Streaming sources: table files, text lines, CSV replays, Kafka topics and a
counting sequence. All take a declared schema so a stream starts without
sampling its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_table(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                 max_files: int | None = None, recursive: bool = True) -> DataFrame:
    """Parquet files arriving anywhere under ``folder`` (each consumed once),
    optionally only those matching ``glob``; ``max_files`` bounds the files per
    micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_lines(spark: SparkSession, folder: str, glob: str = "*.txt", recursive: bool = True,
                 max_files: int | None = None) -> DataFrame:
    """Text lines of files dropped under ``folder`` (column ``value``); replaces
    socket feeds with a replayable, checkpointable file source."""
    reader = spark.readStream.option("pathGlobFilter", glob).option("recursiveFileLookup", recursive)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder)


def stream_csv(spark: SparkSession, folder: str, schema: T.StructType, time_col: str | None = None,
               out: str = "event_time", header: bool = False) -> DataFrame:
    """Typed CSV replayed as an event-time stream; ``time_col`` (epoch seconds)
    becomes the timestamp column ``out``."""
    df = spark.readStream.schema(schema).option("header", header).csv(folder)
    return df.withColumn(out, F.timestamp_seconds(time_col)) if time_col else df


def stream_kafka(spark: SparkSession, brokers: str, topics: str, start: str = "latest") -> DataFrame:
    """Subscribe to topics and decode message values to text (needs the Kafka
    connector package on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topics).option("startingOffsets", start).load())
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset", "timestamp")


def stream_sequence(spark: SparkSession, rate: int = 1, parallelism: int = 1) -> DataFrame:
    """1, 2, 3, ... at ``rate`` rows per second; with ``parallelism`` > 1 every
    instance emits the whole sequence (one copy per ``instance``)."""
    seq = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    seq = seq.select((F.col("value") + 1).alias("value"), "timestamp")
    if parallelism > 1:
        seq = seq.withColumn("instance", F.explode(F.sequence(F.lit(0), F.lit(parallelism - 1))))
    return seq
