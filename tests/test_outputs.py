"""Output steps of the jobs: shard folders, ordered shard files, JSON lines, a cell
table, a saved model and the streaming forms not covered elsewhere."""

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from logweave.plans import access, behavior, cdn, location, words
from logweave.sources.tables import load, table_path
from logweave.streaming import jobs, state


def _tmp():
    return tempfile.mkdtemp(prefix="logweave-out-")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_top_videos_chain_for_one_day(spark, base):
    got = access.top_videos_for_day(spark, table_path(base, "access_lines"), table_path(base, "ip_ranges"),
                                    table_path(base, "content_catalog"), "20260302").collect()[0].json
    want = access.top_videos_by_day(spark, base).where("day = '20260302'").orderBy("rank").collect()
    assert [o["value"] for o in json.loads(got)] == [r.times for r in want]


def test_behavior_window_stream_equals_batch(spark, base):
    src, out, ckpt = _tmp(), _tmp(), _tmp()
    events = load(spark, base, "user_behavior")
    events.write.parquet(f"{src}/a")
    # made-up far-future event that closes every real window
    spark.createDataFrame([(0, 0, 0, "pv", 4_000_000_000)], events.schema).write.parquet(f"{src}/b")
    jobs.behavior_window_counts(spark, src, out, ckpt, "5 seconds", lateness="2 hours",
                                available_now=True).awaitTermination()
    got = spark.read.parquet(out).where(F.col("window_start") < F.timestamp_seconds(F.lit(3_000_000_000)))
    assert _rows(got.select("window_start", "window_end", "behavior", "events")) == _rows(
        behavior.behavior_tumbling_counts(spark, base))


def test_owner_stream_and_pipe_export(spark, base):
    out, ckpt = _tmp(), _tmp()
    jobs.cdn_owner_traffic(spark, base, load(spark, base, "domain_owners"), out, ckpt, glob="cdn_lines.parquet",
                           available_now=True).awaitTermination()
    assert _rows(spark.read.parquet(out)) == _rows(cdn.cdn_owner_traffic(spark, base))
    out2, ckpt2 = _tmp(), _tmp()
    jobs.location_pipe_export(spark, base, out2, ckpt2, glob="location_lines.parquet",
                              available_now=True).awaitTermination()
    assert _rows(spark.read.text(out2).select("value")) == _rows(location.location_pipe_export(spark, base).select("text"))


def test_event_body_stream_equals_batch(spark, base):
    src, out, ckpt = _tmp(), _tmp(), _tmp()
    load(spark, base, "documents").select(F.encode("text", "UTF-8").alias("body")).write.parquet(f"{src}/a")
    events = spark.readStream.schema("body binary").option("recursiveFileLookup", True).parquet(src)
    jobs.event_body_word_count(spark, events, out, ckpt, available_now=True).awaitTermination()
    bodies = load(spark, base, "documents").select(F.encode("text", "UTF-8").alias("body"))
    assert _rows(state.read_upserts(spark, out, ["word"])) == _rows(words.body_word_count(bodies))
