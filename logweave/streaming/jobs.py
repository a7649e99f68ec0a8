"""Structured Streaming forms of the log jobs.

Each job reads its table files as a stream with the declared schema, applies the
same transforms as the batch query, and writes through an exactly-once sink, so
a stopped job resumes from its checkpoint without loss or double counting.
``available_now=True`` processes what is there and stops (replays, tests).

Copies of a delivered record share offset and arrival time, so duplicates are
dropped with ``dropDuplicatesWithinWatermark`` on the arrival time; the state for
an offset is released once the watermark passes it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.text import split_drop_trailing
from logweave.functions.timefmt import floor_time, render
from logweave.operators.relational import accepted, rejected
from logweave.operators.sizing import broadcast_if_small
from logweave.plans import behavior, cdn, clicks, location, warehouse, words
from logweave.sources.tables import LINE_SCHEMA, SCHEMAS, table_path
from logweave.streaming import sinks, state
from logweave.streaming.sources import stream_table

DEDUP_DELAY = "1 hour"


def line_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None,
                dedup_delay: str = DEDUP_DELAY) -> DataFrame:
    """A raw log table as a stream, replayed copies dropped."""
    lines = stream_table(spark, folder, LINE_SCHEMA, glob, max_files)
    return lines.withWatermark("arrival_ts", dedup_delay).dropDuplicatesWithinWatermark(["offset"])


# ---------------------------------------------------------------- click counters

def course_clicks(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
                  trigger: str = "60 seconds", available_now: bool = False,
                  max_files: int | None = None) -> StreamingQuery:
    """Per micro-batch, add the batch's clicks per (day, course) and per (day,
    referrer host, course) to durable counters under ``out/courses`` and
    ``out/referrals``; quarantine rejected records under ``out/rejects``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = clicks.parse_click_lines(batch).persist()
        try:
            good = accepted(parsed).where(F.col("course_id") != 0)
            hosted = good.withColumn("host", clicks.referrer_host()).where(F.col("host") != "")
            clicked = F.count(F.lit(1)).alias("click_count")
            state.write_outputs({"courses": good.groupBy("day", "course_id").agg(clicked),
                                 "referrals": hosted.groupBy("day", "host", "course_id").agg(clicked),
                                 "rejects": rejected(parsed).select("offset", "line", F.col("error").alias("reason"))}, batch_id, out)
        finally:
            parsed.unpersist()
    stream = line_stream(spark, folder, glob, max_files)
    return sinks._start(stream, checkpoint, None, trigger, available_now).foreachBatch(write).start()


def read_course_counters(spark: SparkSession, out: str) -> DataFrame:
    """Totals per day and course of all batches that are written completely."""
    totals = state.read_counters(spark, f"{out}/courses", ["day", "course_id"], "click_count", state.complete_until(spark, out))
    return totals.select(F.concat_ws("_", "day", F.col("course_id").cast("string")).alias("day_course"),
                         "day", "course_id", "click_count")


def read_referral_counters(spark: SparkSession, out: str) -> DataFrame:
    """Totals per day, referrer host and course, of the same batches."""
    totals = state.read_counters(spark, f"{out}/referrals", ["day", "host", "course_id"], "click_count", state.complete_until(spark, out))
    return totals.select(
        F.concat_ws("_", "day", "host", F.col("course_id").cast("string")).alias("day_host_course"),
        "day", "host", "course_id", "click_count")


def fold_click_counters(spark: SparkSession, out: str) -> None:
    """Fold both counter tables, so that readers need only the deltas written since."""
    until = state.complete_until(spark, out)
    state.fold_deltas(spark, f"{out}/courses", ["day", "course_id"], "click_count", until)
    state.fold_deltas(spark, f"{out}/referrals", ["day", "host", "course_id"], "click_count", until)


def click_batch_counts_to_db(spark: SparkSession, folder: str, url: str, table: str, checkpoint: str,
                             properties: dict | None = None, glob: str | None = None, trigger: str = "60 seconds",
                             available_now: bool = False) -> StreamingQuery:
    """Each micro-batch's valid clicks per course appended to a database table,
    tagged with the batch id; a retried batch replaces its own rows."""
    def per_batch(b: DataFrame) -> DataFrame:
        good = accepted(clicks.parse_click_lines(b)).where(F.col("course_id") != 0)
        return good.groupBy("course_id").agg(F.count(F.lit(1)).alias("clicks"))
    return sinks.stream_to_jdbc(line_stream(spark, folder, glob), url, table, checkpoint, properties, per_batch,
                                trigger, available_now)


def batch_record_counts(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
                        trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Records received per micro-batch, malformed ones included and replayed copies left out."""
    def write(b: DataFrame, i: int) -> None:
        state.write_batch_delta(b.agg(F.count(F.lit(1)).alias("records")), i, out)
    return sinks._start(line_stream(spark, folder, glob), checkpoint, None, trigger, available_now).foreachBatch(write).start()


def blacklist_filter(spark: SparkSession, folder: str, blocked: DataFrame, out: str, checkpoint: str,
                     glob: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Click records not sent from a blocked IP (blocked list read once), lines unchanged."""
    kept = clicks.drop_blocked(line_stream(spark, folder, glob).select("offset", "arrival_ts", "line"), blocked)
    return sinks.stream_to_table_files(kept.select("offset", "line"), out, checkpoint, available_now=available_now)


# ---------------------------------------------------------------- words

def running_word_count(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
                       trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Running word totals over a document stream; each batch upserts the totals of
    the words it touched (update mode), latest per word wins on read."""
    docs = stream_table(spark, folder, SCHEMAS["documents"], glob)
    counts = words.count_words(docs.select("text"))
    return sinks.upsert_by_key(counts, out, checkpoint, mode="update", trigger=trigger, available_now=available_now)


def event_body_word_count(spark: SparkSession, events: DataFrame, out: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Word counts over a stream of byte bodies, kept as upserted totals."""
    return sinks.upsert_by_key(words.body_word_count(events), out, checkpoint, available_now=available_now)


# ---------------------------------------------------------------- behaviour windows

def behavior_events(spark: SparkSession, folder: str, glob: str | None = None, lateness: str = "1 hour",
                    max_files: int | None = None) -> DataFrame:
    events = stream_table(spark, folder, SCHEMAS["user_behavior"], glob, max_files)
    return events.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", lateness)


def hot_items(spark: SparkSession, folder: str, out: str, checkpoint: str, n: int = 3, size_seconds: int = 3600,
              slide_seconds: int = 300, glob: str | None = None, available_now: bool = False,
              max_files: int | None = None) -> StreamingQuery:
    """Top ``n`` viewed items per sliding window, right however late a view comes. Views are kept as durable counts per
    slide and item; every batch ranks the windows anew that its views fall in, and the new ranking of a window takes
    the place of its earlier one. Read it with :func:`read_hot_items`."""
    per_window = size_seconds // slide_seconds

    def write(batch: DataFrame, batch_id: int) -> None:
        views = behavior.pane_counts(batch.where(F.col("behavior") == "pv"), slide_seconds).persist()
        try:
            state.write_batch_delta(views, batch_id, f"{out}/panes")
            # Few rows from here on: one for each slide that the batch brings views of.
            touched = views.select(F.explode(F.sequence("pane", F.col("pane") + per_window - 1)).alias("last")).distinct().persist()
            first, last = touched.agg(F.min("last") - per_window + 1, F.max("last")).first()
            if first is not None:
                counts = state.read_counters(spark, f"{out}/panes", ["pane", "item_id"], "views").where(F.col("pane").between(first, last))
                windows = behavior.window_views(counts, size_seconds, slide_seconds)
                ends = touched.select(F.timestamp_seconds((F.col("last") + 1) * slide_seconds).alias("window_end"))
                ranked = behavior.top_items(windows, n, slide_seconds).join(broadcast_if_small(ends), "window_end", "left_semi")
                state.write_batch_delta(ranked, batch_id, f"{out}/rankings")
            touched.unpersist()
        finally:
            views.unpersist()
    events = stream_table(spark, folder, SCHEMAS["user_behavior"], glob, max_files)
    return sinks._start(events, checkpoint, None, None, available_now).foreachBatch(write).start()


def read_hot_items(spark: SparkSession, out: str) -> DataFrame:
    """Every window's latest ranking. A window gains items and never loses any, so each rank's latest row is right."""
    return state.read_upserts(spark, f"{out}/rankings", ["window_end", "rank"]).select("window_end", "rank", "item_id", "view_count")


def behavior_window_counts(spark: SparkSession, folder: str, out: str, checkpoint: str, size: str = "5 seconds",
                           slide: str | None = None, lateness: str = "1 hour", glob: str | None = None,
                           available_now: bool = False) -> StreamingQuery:
    """Events per behaviour type in tumbling (or sliding) event-time windows."""
    events = behavior_events(spark, folder, glob, lateness).where(F.col("behavior").isNotNull())
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    counts = events.groupBy(w.alias("w"), "behavior").agg(F.count(F.lit(1)).alias("events"))
    flat = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "behavior",
                         "events")
    return sinks.stream_to_table_files(flat, out, checkpoint, available_now=available_now)


# ---------------------------------------------------------------- CDN

def cdn_records(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    return line_stream(spark, folder, glob, max_files)


def cdn_domain_traffic(spark: SparkSession, folder: str, out: str, checkpoint: str, lateness_seconds: int = 10,
                       glob: str | None = None, available_now: bool = False,
                       max_files: int | None = None) -> StreamingQuery:
    """Traffic per domain and event-time minute, records over ``lateness_seconds`` late left out by the same rule for
    each record as in the batch query: the largest time seen so far is handed from batch to batch. Batches must come
    in arrival order. Writes ``traffic`` (read with :func:`read_domain_traffic`), ``late`` and ``rejects``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = cdn.parse_cdn_lines(batch).persist()
        try:
            valid = accepted(parsed).where(F.col("level") == "E").select("offset", "arrival_ts", "time", "domain", "traffic")
            marked = cdn.with_watermark(valid, lateness_seconds, partial(state.continue_running, batch_id=batch_id, path=f"{out}/_largest_time"))
            state.write_outputs({"traffic": cdn.domain_minute_traffic(marked.where(~F.col("late"))),
                                 "late": marked.where("late").select("offset", "time", "domain", "traffic", "watermark"),
                                 "rejects": rejected(parsed).select("offset", "line", F.col("error").alias("reason"))}, batch_id, out)
        finally:
            parsed.unpersist()
    return sinks._start(cdn_records(spark, folder, glob, max_files), checkpoint, None, None, available_now).foreachBatch(write).start()


def read_domain_traffic(spark: SparkSession, out: str) -> DataFrame:
    """(time, domain, traffics) of all complete batches; :func:`logweave.plans.cdn.traffic_documents` turns the rows
    into JSON documents."""
    return state.read_counters(spark, f"{out}/traffic", ["time", "domain"], "traffics", state.complete_until(spark, out))


def cdn_running_traffic(spark: SparkSession, folder: str, out: str, checkpoint: str, lanes: str | None = None,
                        glob: str | None = None, available_now: bool = False, max_files: int | None = None) -> StreamingQuery:
    """Cumulative traffic after each record, as a table of (offset, running_traffic), over the whole stream or, with
    ``lanes`` ('field', 'shuffle' or 'all'), for each processing lane, with the lane in front. Batches must come in
    arrival order."""
    keys = ["lane"] if lanes else []

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = accepted(cdn.parse_cdn_lines(batch)).where(F.col("level") == "E")
        laned = (cdn.assign_lanes(valid, lanes) if lanes else valid).select(*keys, "offset", "arrival_ts", "traffic").persist()
        try:
            running = state.continue_running(laned, batch_id, f"{out}/_totals", "traffic", cdn.ARRIVAL_ORDER, keys, out="running_traffic")
            state.write_batch_delta(running.select(*keys, "offset", "running_traffic"), batch_id, out)
        finally:
            laned.unpersist()
    return sinks._start(cdn_records(spark, folder, glob, max_files), checkpoint, None, None, available_now).foreachBatch(write).start()


def traffic_quota_alerts(spark: SparkSession, folder: str, owners: DataFrame, out: str, checkpoint: str,
                         levels: Sequence[int] = cdn.QUOTA_LEVELS, glob: str | None = None, available_now: bool = False,
                         max_files: int | None = None) -> StreamingQuery:
    """Alert once when an owner's running traffic reaches a quota level, at the record that takes it there. Totals are
    handed from batch to batch, also across restarts, and a retried batch replaces its own alerts. Batches must come in
    arrival order. Read it with :func:`read_quota_alerts`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        valid = accepted(cdn.parse_cdn_lines(batch)).where(F.col("level") == "E")
        owned = cdn.tag_owners(valid, owners).where("owner_id IS NOT NULL").select("owner_id", "offset", "arrival_ts", "traffic").persist()
        try:
            running = state.continue_running(owned, batch_id, f"{out}/_totals", "traffic", cdn.ARRIVAL_ORDER, ["owner_id"], out="total")
            state.write_outputs({"alerts": cdn.quota_alerts(running, levels)}, batch_id, out)
        finally:
            owned.unpersist()
    return sinks._start(cdn_records(spark, folder, glob, max_files), checkpoint, None, None, available_now).foreachBatch(write).start()


def read_quota_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised by complete batches."""
    alerts = state.latest_rows(spark, f"{out}/alerts", ["owner_id", "level"], state.complete_until(spark, out))
    return alerts.select("owner_id", "level", "offset", "arrived_at", "total")


def cdn_rejects(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
                available_now: bool = False) -> StreamingQuery:
    bad = rejected(cdn.parse_cdn_lines(cdn_records(spark, folder, glob)))
    return sinks.stream_to_table_files(bad.select("offset", "line", F.col("error").alias("reason")), out, checkpoint,
                                       available_now=available_now)


def cdn_owner_traffic(spark: SparkSession, folder: str, owners: DataFrame, out: str, checkpoint: str,
                      glob: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Clean CDN records tagged with their domain's current owner (owner table read
    once, stream-static join)."""
    valid = accepted(cdn.parse_cdn_lines(cdn_records(spark, folder, glob))).where(F.col("level") == "E")
    tagged = cdn.tag_owners(valid, owners).select("offset", "time", "domain", "traffic", "owner_id")
    return sinks.stream_to_table_files(tagged, out, checkpoint, available_now=available_now)


def cdn_minute_archive(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Raw CDN lines under one folder per arrival minute, files rolled at 20 minutes or 400 MB."""
    lines = cdn_records(spark, folder, glob).select("arrival_ts", "offset", "line")
    return sinks.stream_to_time_buckets(lines, out, checkpoint, order=cdn.ARRIVAL_ORDER, available_now=available_now,
                                        trigger=None if available_now else "20 minutes")


def cdn_to_topic(spark: SparkSession, folder: str, brokers: str, topic: str, checkpoint: str,
                 glob: str | None = None) -> StreamingQuery:
    valid = accepted(cdn.parse_cdn_lines(cdn_records(spark, folder, glob))).where(F.col("level") == "E")
    return sinks.stream_to_kafka(cdn.topic_messages(valid), brokers, topic, checkpoint)


# ---------------------------------------------------------------- location

def location_pings(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Land valid pings under ``out/pings`` and rejects under ``out/rejects`` in one
    query; the heat map is then :func:`logweave.plans.location.heatmap` over the pings."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = location.parse_location_lines(batch).persist()
        try:
            state.write_batch_delta(accepted(parsed).select("offset", "time", "lng_text", "lat_text", "longitude",
                                                            "latitude"), batch_id, f"{out}/pings")
            state.write_batch_delta(rejected(parsed).select("offset", "line", F.col("error").alias("reason")),
                                    batch_id, f"{out}/rejects")
        finally:
            parsed.unpersist()
    stream = line_stream(spark, folder, glob)
    return sinks._start(stream, checkpoint, None, None, available_now).foreachBatch(write).start()


def location_pipe_export(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
                         available_now: bool = False) -> StreamingQuery:
    valid = accepted(location.parse_location_lines(line_stream(spark, folder, glob)))
    return sinks.stream_to_delimited(location.pipe_text(valid), out, checkpoint, ["offset"], available_now=available_now)


# ---------------------------------------------------------------- landing and records

def log_union(spark: SparkSession, sources: Mapping[str, tuple[str, str | None]], out: str, checkpoint: str,
              available_now: bool = False) -> StreamingQuery:
    """Land several raw log streams in one table partitioned by ``source``; copies kept.
    ``sources`` maps a source tag to (folder, glob)."""
    parts = [stream_table(spark, folder, LINE_SCHEMA, glob).select(F.lit(tag).alias("source"), "offset",
                                                                     "arrival_ts", "line")
             for tag, (folder, glob) in sources.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return sinks.stream_to_table_files(union, out, checkpoint, partition_by=["source"], available_now=available_now)


def records_to_table(spark: SparkSession, lines: DataFrame, url: str, table: str, checkpoint: str,
                     properties: dict | None = None, rejects: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Parse comma records from a stream and append them to a database table, a
    retried batch replacing its own rows; rejects go to ``rejects`` when given."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = warehouse.parse_records(batch).persist()
        try:
            sinks.append_batch_to_jdbc(accepted(parsed).select("id", "type", "duration"), batch_id, url, table,
                                       properties)
            if rejects:
                state.write_batch_delta(rejected(parsed).select("line", "error"), batch_id, rejects)
        finally:
            parsed.unpersist()
    return sinks._start(lines, checkpoint, None, None, available_now).foreachBatch(write).start()


# ---------------------------------------------------------------- generic stream operators

def batch_word_count(lines: DataFrame, out: str, checkpoint: str, sep: str = " ", trigger: str = "5 seconds",
                     available_now: bool = False) -> StreamingQuery:
    """Word counts of each micro-batch on its own (not cumulative), one delta folder
    per batch id."""
    def write(b: DataFrame, i: int) -> None:
        from logweave.operators.relational import word_count

        state.write_batch_delta(word_count(b, "value", sep), i, out)
    return sinks._start(lines, checkpoint, None, trigger, available_now).foreachBatch(write).start()


def running_count(lines: DataFrame, out: str, checkpoint: str, sep: str = " ",
                  available_now: bool = False) -> StreamingQuery:
    """Word counts since the start of the stream, upserted per batch (update mode)."""
    from logweave.operators.relational import word_count

    return sinks.upsert_by_key(word_count(lines, "value", sep), out, checkpoint, mode="update",
                               available_now=available_now)


def window_sum(events: DataFrame, time_col: str, value: str, size: str, out: str, checkpoint: str,
               lateness: str = "0 seconds", available_now: bool = False) -> StreamingQuery:
    """Incremental sum of ``value`` per tumbling window, emitted once the watermark
    closes the window (``lateness`` "0 seconds" suits input already in time order)."""
    agg = (events.withWatermark(time_col, lateness).groupBy(F.window(time_col, size).alias("w"))
           .agg(F.sum(value).alias("total")))
    flat = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    return sinks.stream_to_table_files(flat, out, checkpoint, available_now=available_now)


def window_summary(events: DataFrame, time_col: str, size: str, out: str, checkpoint: str,
                   lateness: str = "0 seconds", available_now: bool = False) -> StreamingQuery:
    """Bounds and element count of every tumbling window."""
    agg = (events.withWatermark(time_col, lateness).groupBy(F.window(time_col, size).alias("w"))
           .agg(F.count(F.lit(1)).alias("records")))
    flat = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")
    return sinks.stream_to_table_files(flat, out, checkpoint, available_now=available_now)


def count_window_stream(stream: DataFrame, key: str, value: str, order: list[str], size: int = 10,
                        slide: int = 5) -> DataFrame:
    """Count windows on a stream: per ``key``, every ``slide``-th record emits the sum
    of ``value`` over its last ``size`` records. State per key is the record count
    and the last ``size - 1`` values; rows of a micro-batch are taken in ``order``, and every batch must follow the previous ones in that order. Output:
    key, n, ``<value>_sum`` (append mode)."""
    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    out_schema = f"{key} string, n long, {value}_sum long"
    state_schema = "n long, tail array<long>"

    def step(k, batches, state):
        n, tail = (state.get[0], list(state.get[1])) if state.exists else (0, [])
        rows = pd.concat(list(batches), ignore_index=True).sort_values(list(order), kind="stable")
        keys, ns, sums = [], [], []
        for v in rows[value].astype("int64").tolist():
            n += 1
            tail.append(v)
            if len(tail) > size:
                tail = tail[-size:]
            if n % slide == 0:
                keys.append(k[0])
                ns.append(n)
                sums.append(sum(tail))
        state.update((n, tail[-(size - 1):] if size > 1 else []))
        yield pd.DataFrame({key: keys, "n": ns, f"{value}_sum": sums})

    return stream.groupBy(key).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                      GroupStateTimeout.NoTimeout)


def running_word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the running word count over the documents under ``base`` as a stream (it
    processes what is there and stops) and return the final totals per word.
    Table and checkpoint live in a fresh folder under the session's checkpoint
    folder."""
    import uuid

    from logweave.session import ensure_checkpoint_dir

    run = f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/running_word_count/{uuid.uuid4().hex}"
    # The table may be one file or a folder of files with names of their own.
    running_word_count(spark, table_path(base, "documents"), f"{run}/table", f"{run}/checkpoint",
                       available_now=True).awaitTermination()
    return state.read_upserts(spark, f"{run}/table", ["word"])


LINES_TOGETHER = 10_000


def interval_words(lines: DataFrame, seconds: int = 5) -> DataFrame:
    """Word counts of every ``seconds`` of arrival. An interval's lines meet before they are split, so that the words
    they share are added up there and fewer are shuffled. As offsets don't repeat, at most LINES_TOGETHER lines meet,
    and a busy interval is spread over many tasks."""
    timed = lines.select(floor_time("arrival_ts", seconds).alias("batch_start"), F.floor(F.col("offset") / LINES_TOGETHER).alias("part"), "line")
    split = timed.repartition("batch_start", "part").select("batch_start", F.explode(split_drop_trailing("line", " ")).alias("word"))
    return split.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def arrival_batch_words(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None, seconds: int = 5,
                        available_now: bool = False) -> StreamingQuery:
    """Word counts of every ``seconds`` of arrival alone, as durable counters: what a later micro-batch
    still brings for an interval is added to it."""
    lines = line_stream(spark, folder, glob)

    def write(batch: DataFrame, batch_id: int) -> None:
        state.write_batch_delta(interval_words(batch, seconds), batch_id, out)
    return sinks._start(lines, checkpoint, None, None, available_now).foreachBatch(write).start()


def batch_word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the per-interval word count over the access log under ``base`` as a stream (it processes what is
    there and stops) and return every interval's counts."""
    import uuid

    from logweave.session import ensure_checkpoint_dir

    run = f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/batch_word_count/{uuid.uuid4().hex}"
    path = table_path(base, "access_lines")
    arrival_batch_words(spark, path, f"{run}/table", f"{run}/checkpoint", available_now=True).awaitTermination()
    return state.read_counters(spark, f"{run}/table", ["batch_start", "word"], "count", grouped=True)


BATCH_WORD_COUNT_SQL = r"""
WITH d AS (SELECT "offset", any_value(arrival_ts) AS arrival_ts, any_value(line) AS line FROM access_lines GROUP BY "offset"),
p AS (SELECT arrival_ts, unnest(string_split(CASE WHEN line = '' THEN '' ELSE line END, ' ')) AS word, line, generate_subscripts(string_split(line, ' '), 1) AS i FROM d),
kept AS (SELECT * FROM p WHERE line = '' OR i <= len(string_split(rtrim(line, ' '), ' ')) AND rtrim(line, ' ') <> '')
SELECT to_timestamp(floor(epoch(arrival_ts) / 5) * 5) AS batch_start, word, count(*) AS count FROM kept GROUP BY 1, 2
"""
