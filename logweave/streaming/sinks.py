"""Exactly-once sinks for micro-batch streams.

Spark re-runs an unfinished micro-batch with the same batch id and the same input
after a failure or restart. Every sink here therefore writes a batch's output so
that writing it twice leaves the same result:

* key-value upserts and counters write one delta folder per batch id, replaced
  on a retry, and are folded on read (latest batch wins / deltas summed);
* database appends first delete the rows tagged with the batch id, then insert;
* text files lie in a folder per batch id, replaced on a retry; other file sinks use
  Spark's own commit log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.timefmt import render
from logweave.operators.prefix import running_aggregate
from logweave.sinks.files import delete_rows
from logweave.streaming.state import BATCH, write_batch_delta


def _start(stream: DataFrame, checkpoint: str, name: str | None, trigger: str | None, available_now: bool,
           mode: str = "append"):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer


def upsert_by_key(stream: DataFrame, path: str, checkpoint: str, mode: str = "update",
                  trigger: str | None = None, available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Upsert a stream of (key..., value...) rows: each batch's rows are the new
    values of their keys. Read the table with
    :func:`logweave.streaming.state.read_upserts`."""
    return _start(stream, checkpoint, name, trigger, available_now, mode).foreachBatch(
        lambda b, i: write_batch_delta(b, i, path)).start()


def increment_counters(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                       available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Add each batch's (key..., count) deltas to durable counters, read with
    :func:`logweave.streaming.state.read_counters`."""
    return _start(stream, checkpoint, name, trigger, available_now).foreachBatch(
        lambda b, i: write_batch_delta(b, i, path)).start()


def append_batch_to_jdbc(batch: DataFrame, batch_id: int, url: str, table: str,
                         properties: dict | None = None, batch_column: str = BATCH) -> None:
    """Idempotent append: delete the rows tagged with this batch id, then insert the
    batch tagged with it (one transaction per partition, batched inserts)."""
    delete_rows(batch.sparkSession, url, table, batch_column, int(batch_id), properties)
    (batch.withColumn(batch_column, F.lit(batch_id).cast("long"))
     .write.mode("append").option("batchsize", 1000).jdbc(url, table, properties=properties or {}))


def stream_to_jdbc(stream: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
                   transform: Callable[[DataFrame], DataFrame] | None = None, trigger: str | None = None,
                   available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Append records (or a per-batch result of ``transform``) to a database table,
    never duplicating a retried batch."""
    def write(b: DataFrame, i: int) -> None:
        append_batch_to_jdbc(transform(b) if transform else b, i, url, table, properties)
    return _start(stream, checkpoint, name, trigger, available_now).foreachBatch(write).start()


def write_sized_files(lines: DataFrame, batch_id: int, path: str, order: Sequence[str], max_bytes: int, folders: Sequence[str] = ()) -> None:
    """Write ``lines`` (value, order columns, folder columns) as text under ``path``, by folder in ``order``. A file
    is closed with the line that brings it to ``max_bytes``; the running total of bytes assigns lines to files, so
    a large folder is written by many tasks. A retried batch replaces its own files.
    Spark reads the name of a file's folder as the column ``file``."""
    lines = lines.persist()
    try:
        sized = lines.withColumn("_bytes", F.octet_length("value") + 1)
        before = running_aggregate(sized, "_bytes", order, folders, inclusive=False, out="_before")
    finally:
        lines.unpersist()
    numbered = before.withColumn("file", F.concat(F.lit(f"{batch_id}-"), F.floor(F.col("_before") / max_bytes)))
    parts = [*folders, "file"]
    (numbered.repartition(*parts).sortWithinPartitions(*parts, *order).select("value", *parts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).text(path))


def stream_to_time_buckets(stream: DataFrame, path: str, checkpoint: str, time_col: str = "arrival_ts",
                           fmt: str = "yyyy-MM-dd--HHmm", order: Sequence[str] = ("arrival_ts",), max_bytes: int = 400_000_000,
                           trigger: str | None = "20 minutes", available_now: bool = False,
                           name: str | None = None) -> StreamingQuery:
    """Tab-separated text files under one folder per time bucket (``bucket=<formatted time>``). Files roll at
    ``max_bytes`` and at every trigger."""
    text = F.concat_ws("\t", *[F.col(c).cast("string") for c in stream.columns]).alias("value")
    lines = stream.select(text, render(time_col, fmt).alias("bucket"), *order)
    return _start(lines, checkpoint, name, trigger, available_now).foreachBatch(
        lambda batch, i: write_sized_files(batch, i, path, order, max_bytes, ["bucket"])).start()


def stream_to_delimited(stream: DataFrame, path: str, checkpoint: str, order: Sequence[str], sep: str = "|", max_bytes: int = 5_000_000,
                        trigger: str | None = None, available_now: bool = False,
                        name: str | None = None) -> StreamingQuery:
    """Delimited text files of at most ``max_bytes`` and a line; columns named in ``order`` sort them and stay out."""
    text = F.concat_ws(sep, *[F.col(c).cast("string") for c in stream.columns if c not in order]).alias("value")
    return _start(stream.select(text, *order), checkpoint, name, trigger, available_now).foreachBatch(
        lambda batch, i: write_sized_files(batch, i, path, order, max_bytes)).start()


def stream_to_table_files(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                          trigger: str | None = None, available_now: bool = False,
                          name: str | None = None) -> StreamingQuery:
    """Parquet file sink (exactly once through the sink's commit log)."""
    writer = _start(stream, checkpoint, name, trigger, available_now).format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def stream_to_kafka(stream: DataFrame, brokers: str, topic: str, checkpoint: str, trigger: str | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Publish ``key``/``value`` text columns. Delivery is at least once; the stable
    key lets consumers drop redeliveries (needs the Kafka connector package)."""
    writer = _start(stream.select(F.col("key").cast("string"), F.col("value").cast("string")), checkpoint, name,
                    trigger, False)
    return writer.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).start()
