"""Streaming forms of the jobs reach the same final results as the batch queries,
also across a restart and a retried micro-batch."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.plans import cdn, clicks, behavior, words
from logweave.sources.tables import load
from logweave.streaming import jobs, sinks, state


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="logweave-stream-")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_course_click_counters_equal_batch(spark, base):
    out, ckpt = _tmp(), _tmp()
    jobs.course_clicks(spark, base, out, ckpt, glob="click_lines.parquet", available_now=True).awaitTermination()
    assert _rows(jobs.read_course_counters(spark, out)) == _rows(clicks.course_clicks_stream(spark, base))
    assert _rows(jobs.read_referral_counters(spark, out)) == _rows(clicks.search_referral_clicks_stream(spark, base))


def test_click_counters_survive_restart_and_retry(spark, base):
    src, out, ckpt = _tmp(), _tmp(), _tmp()
    lines = load(spark, base, "click_lines")
    # test-built replay in arrival order: the first half of the log, then (after a
    # restart) the second half
    cut = lines.selectExpr("percentile_approx(unix_micros(arrival_ts), 0.5)").collect()[0][0]
    lines.where(F.unix_micros("arrival_ts") <= cut).write.mode("overwrite").parquet(f"{src}/part1")
    jobs.course_clicks(spark, src, out, ckpt, available_now=True).awaitTermination()
    lines.where(F.unix_micros("arrival_ts") > cut).write.mode("overwrite").parquet(f"{src}/part2")
    jobs.course_clicks(spark, src, out, ckpt, available_now=True).awaitTermination()
    want = _rows(clicks.course_clicks_stream(spark, base))
    assert _rows(jobs.read_course_counters(spark, out)) == want
    # a retried batch rewrites its own delta instead of adding to it
    deltas = spark.read.parquet(f"{out}/courses")
    first = deltas.where("batch_id = 0").drop("batch_id")
    state.write_batch_delta(first, 0, f"{out}/courses")
    assert _rows(jobs.read_course_counters(spark, out)) == want


def test_running_word_count_equals_batch(spark, base):
    out, ckpt = _tmp(), _tmp()
    jobs.running_word_count(spark, base, out, ckpt, glob="documents.parquet", available_now=True).awaitTermination()
    assert _rows(state.read_upserts(spark, out, ["word"])) == _rows(words.word_count(spark, base))


def test_running_word_count_of_a_table_in_several_files(spark, base):
    folder = _tmp()
    load(spark, base, "documents").limit(50).repartition(3).write.parquet(f"{folder}/documents.parquet")
    want = _rows(words.word_count(spark, folder))
    assert want and _rows(jobs.running_word_count_stream(spark, folder)) == want


def _deliveries(table, time: str, parts: int) -> list:
    """A table cut into ``parts`` whose rows follow one another in time."""
    micros = F.unix_micros(time) if dict(table.dtypes)[time] == "timestamp" else F.col(time)
    timed = table.withColumn("_t", micros).persist()
    cuts = timed.selectExpr(f"percentile(_t, array({', '.join(str(i / parts) for i in range(1, parts))}))").first()[0]
    return [timed.where((F.col("_t") > low) & (F.col("_t") <= high)).drop("_t")
            for low, high in zip([float("-inf"), *cuts], [*cuts, float("inf")])]


def _deliver(rows, folder: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_hot_items_stream_corrects_rankings(spark, base):
    src, out, ckpt = _tmp(), _tmp(), _tmp()
    events = load(spark, base, "user_behavior")
    late = (F.hash("user_id", "ts") % 50) == 0  # these rows come last, days after their windows
    early = events.where(~F.coalesce(late, F.lit(False)))
    for part in _deliveries(early, "ts", 2):
        _deliver(part, src)
    jobs.hot_items(spark, src, out, ckpt, available_now=True, max_files=1).awaitTermination()
    before = _rows(jobs.read_hot_items(spark, out))
    _deliver(events.where(late), src)
    jobs.hot_items(spark, src, out, ckpt, available_now=True).awaitTermination()
    after = _rows(jobs.read_hot_items(spark, out))
    assert after == _rows(behavior.hot_items(spark, base)) and after != before


def test_cdn_traffic_stream_equals_batch(spark, base):
    src, out, ckpt = _tmp(), _tmp(), _tmp()
    for i, part in enumerate(_deliveries(load(spark, base, "cdn_lines"), "arrival_ts", 12)):
        _deliver(part, src)
        if i in (4, 11):  # the job stops after the first five deliveries and goes on later
            jobs.cdn_domain_traffic(spark, src, out, ckpt, available_now=True, max_files=1).awaitTermination()
    assert state.complete_until(spark, out) >= 11
    assert _rows(jobs.read_domain_traffic(spark, out).select("time", "domain", "traffics")) == _rows(cdn.cdn_domain_traffic(spark, base))
    assert _rows(spark.read.parquet(f"{out}/late").drop("batch_id")) == _rows(cdn.cdn_late_rows(spark, base))
    assert _rows(spark.read.parquet(f"{out}/rejects").drop("batch_id")) == _rows(cdn.cdn_rejects(load(spark, base, "cdn_lines")))


@pytest.mark.parametrize("lanes", [None, "field", "shuffle", "all"])
def test_running_traffic_stream_equals_batch(spark, base, lanes):
    src, out, ckpt = _tmp(), _tmp(), _tmp()
    for part in _deliveries(load(spark, base, "cdn_lines"), "arrival_ts", 2):
        _deliver(part, src)
    jobs.cdn_running_traffic(spark, src, out, ckpt, lanes, available_now=True, max_files=1).awaitTermination()
    want = cdn.cdn_lane_running_traffic(spark, base, lanes) if lanes else cdn.cdn_running_traffic(spark, base)
    got = spark.read.schema(f"{'lane string, ' if lanes else ''}offset long, running_traffic long, batch_id long").parquet(out)
    assert _rows(got.drop("batch_id")) == _rows(want)


def test_quota_alerts_are_raised_once_across_restarts(spark, base):
    src, out, ckpt = _tmp(), _tmp(), _tmp()
    owners = load(spark, base, "domain_owners")
    for part in _deliveries(load(spark, base, "cdn_lines"), "arrival_ts", 3):
        _deliver(part, src)
        jobs.traffic_quota_alerts(spark, src, owners, out, ckpt, available_now=True, max_files=1).awaitTermination()
    want = _rows(cdn.traffic_quota_alerts(spark, base))
    assert want and _rows(jobs.read_quota_alerts(spark, out)) == want
    assert spark.read.parquet(f"{out}/alerts").count() == sum(want.values())


def test_readers_wait_for_complete_batches_and_use_folded_tables(spark):
    out = _tmp()
    clicks_of = lambda n: spark.createDataFrame([("d", 1, n), ("d", 2, 1)], "day string, course_id long, click_count long")
    hosts_of = lambda n: clicks_of(n).withColumn("host", F.lit("h"))
    total = lambda: {r.course_id: r.click_count for r in jobs.read_course_counters(spark, out).collect()}
    for i in range(3):
        state.write_outputs({"courses": clicks_of(i), "referrals": hosts_of(i)}, i, out)
    state.write_batch_delta(clicks_of(100), 3, f"{out}/courses")  # a job that stopped between its two tables
    assert total() == {1: 3, 2: 3}
    jobs.fold_click_counters(spark, out)
    assert total() == {1: 3, 2: 3} and jobs.read_referral_counters(spark, out).count() == 2
    state.write_outputs({"courses": clicks_of(5), "referrals": hosts_of(5)}, 3, out)  # the batch is tried again
    assert total() == {1: 8, 2: 4}
    files = state.read_deltas(spark, f"{out}/courses")[1].inputFiles()
    assert files and all("batch_id=3" in f for f in files)
    state.fold_deltas(spark, f"{out}/courses", ["day", "course_id"], "click_count")
    assert total() == {1: 8, 2: 4} and state.read_deltas(spark, f"{out}/courses")[1] is None


def test_folded_upserts_keep_the_latest_row(spark):
    out = _tmp()
    for i, v in enumerate("abc"):
        state.write_batch_delta(spark.createDataFrame([("k", v), (v, v)], "k string, v string"), i, out)
        if i == 1:
            assert state.fold_deltas(spark, out, ["k"]) == 1
    assert dict(map(tuple, state.read_upserts(spark, out, ["k"]).collect())) == {"k": "c", "a": "a", "b": "b", "c": "c"}


def test_text_files_roll_by_size(spark):
    out, limit = _tmp(), 1000
    lines = spark.range(500).select(F.format_string("line %05d", "id").alias("value"), "id", (F.col("id") % 7 == 0).alias("bucket"))
    for _ in range(2):  # the second time replaces the files of the first
        sinks.write_sized_files(lines, 4, out, ["id"], limit, ["bucket"])
    files = [os.path.join(d, f) for d, _, names in os.walk(out) for f in names if f.startswith("part-")]
    assert len(files) > 5 and all(os.path.getsize(f) <= limit + 11 for f in files)
    assert sorted(open(f).read() for f in files)[0].startswith("line 00000\n")
    assert sorted(r.value for r in spark.read.text(out, recursiveFileLookup=True).collect()) == sorted(r.value for r in lines.collect())


def test_record_counts_leave_out_copies(spark, base):
    out, ckpt = _tmp(), _tmp()
    jobs.batch_record_counts(spark, base, out, ckpt, glob="click_lines.parquet", available_now=True).awaitTermination()
    want = load(spark, base, "click_lines").select("offset").distinct().count()
    assert spark.read.parquet(out).agg(F.sum("records")).first()[0] == want


def test_minute_archive_stream_equals_batch(spark, base):
    out, ckpt = _tmp(), _tmp()
    jobs.cdn_minute_archive(spark, base, out, ckpt, glob="cdn_lines.parquet", available_now=True).awaitTermination()
    text = spark.read.option("basePath", out).text(out)
    parts = F.split("value", "\t", 3)
    got = text.select(F.col("bucket").cast("string"), F.get(parts, 1).cast("long").alias("offset"),
                      F.get(parts, 2).alias("line"))
    assert _rows(got) == _rows(cdn.cdn_minute_archive(spark, base))


def test_jdbc_append_is_idempotent(spark):
    url, props = "jdbc:derby:memory:logweave_stream_test;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    batch = spark.createDataFrame([(1, "video", 10), (2, "class", None)], "id long, type string, duration int")
    for _ in range(2):
        sinks.append_batch_to_jdbc(batch, 7, url, "RECORDS", props)
    sinks.append_batch_to_jdbc(batch.limit(1), 8, url, "RECORDS", props)
    back = spark.read.jdbc(url, "RECORDS", properties=props)
    assert back.count() == 3 and back.where("batch_id = 7").count() == 2
    with pytest.raises(Exception, match="NO_SUCH_COLUMN"):  # rows that can't be deleted must not be inserted again
        sinks.append_batch_to_jdbc(batch, 7, url, "RECORDS", props, batch_column="NO_SUCH_COLUMN")
    assert spark.read.jdbc(url, "RECORDS", properties=props).count() == 3


def test_records_stream_to_table(spark, base):
    src, ckpt = _tmp(), _tmp()
    url, props = "jdbc:derby:memory:logweave_records_test;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [("1,video,30",), ("2,class,",), ("bad,row",), ("3,article,x",)]  # made-up record lines
    spark.createDataFrame(rows, "line string").write.parquet(f"{src}/a")
    stream = spark.readStream.schema("line string").option("recursiveFileLookup", True).parquet(src)
    jobs.records_to_table(spark, stream, url, "TYPED", ckpt, props, rejects=f"{src}-rejects",
                          available_now=True).awaitTermination()
    back = {tuple(r) for r in spark.read.jdbc(url, "TYPED", properties=props).select("id", "type", "duration").collect()}
    assert back == {(1, "video", 30), (2, "class", None)}
    assert spark.read.parquet(f"{src}-rejects").count() == 2


def test_line_streams_batch_and_running_counts(spark):
    from logweave.streaming.sources import stream_lines
    src = _tmp()
    with open(f"{src}/a.txt", "w") as fh:
        fh.write("a b a\nc\n")
    with open(f"{src}/b.txt", "w") as fh:
        fh.write("a\n")
    out, ckpt = _tmp(), _tmp()
    jobs.batch_word_count(stream_lines(spark, src, max_files=1), out, ckpt, available_now=True).awaitTermination()
    per_batch = {(r.batch_id, r.word): r["count"] for r in spark.read.parquet(out).collect()}
    assert sorted(per_batch.values()) == [1, 1, 1, 2] and len({b for b, _ in per_batch}) == 2
    out2, ckpt2 = _tmp(), _tmp()
    jobs.running_count(stream_lines(spark, src, max_files=1), out2, ckpt2, available_now=True).awaitTermination()
    assert {r.word: r["count"] for r in state.read_upserts(spark, out2, ["word"]).collect()} == {"a": 3, "b": 1, "c": 1}


def test_window_sum_and_summary(spark):
    src = _tmp()
    rows = [(t, 1) for t in (0, 1, 4, 5, 9, 12)] + [(1000, 1)]  # made-up events; the last closes all windows
    spark.createDataFrame(rows[:-1], "s long, v long").coalesce(1).write.parquet(f"{src}/a")
    spark.createDataFrame(rows[-1:], "s long, v long").coalesce(1).write.parquet(f"{src}/b")
    events = (spark.readStream.schema("s long, v long").option("recursiveFileLookup", True)
              .option("maxFilesPerTrigger", 1).parquet(src).withColumn("t", F.timestamp_seconds("s")))
    out, ckpt = _tmp(), _tmp()
    jobs.window_sum(events, "t", "v", "5 seconds", out, ckpt, available_now=True).awaitTermination()
    got = {r.window_start.timestamp(): r.total for r in spark.read.parquet(out).collect()}
    assert {k: v for k, v in got.items() if k < 1000} == {0: 3, 5: 2, 10: 1}
    out2, ckpt2 = _tmp(), _tmp()
    jobs.window_summary(events, "t", "5 seconds", out2, ckpt2, available_now=True).awaitTermination()
    assert sum(r.records for r in spark.read.parquet(out2).collect() if r.window_start.timestamp() < 1000) == 6


def test_sequence_source_repeats_per_instance(spark):
    from logweave.streaming.sources import stream_sequence
    seq = stream_sequence(spark, rate=10, parallelism=3)
    q = seq.writeStream.format("memory").queryName("logweave_seq").start()
    try:
        import time
        time.sleep(3)
        q.processAllAvailable()
    finally:
        q.stop()
    rows = spark.sql("SELECT value, instance FROM logweave_seq").collect()
    by_value = {}
    for r in rows:
        by_value.setdefault(r.value, set()).add(r.instance)
    assert rows and min(by_value) == 1 and all(v == {0, 1, 2} for v in by_value.values())


def test_count_window_stream_equals_batch(spark, base):
    from logweave.plans import cdn as cdn_plan
    src, out, ckpt = _tmp(), _tmp(), _tmp()
    records = cdn_plan.load_valid_e(spark, base).select("domain", "traffic", "arrival_ts", "offset")
    ordered = records.withColumn("t", F.unix_micros("arrival_ts"))
    cut = ordered.selectExpr("percentile_approx(t, 0.5)").collect()[0][0]
    # test-built replay in arrival order, two deliveries
    ordered.where(F.col("t") <= cut).write.parquet(f"{src}/a")
    ordered.where(F.col("t") > cut).write.parquet(f"{src}/b")
    stream = (spark.readStream.schema(ordered.schema).option("recursiveFileLookup", True)
              .option("maxFilesPerTrigger", 64).parquet(src))
    q = (jobs.count_window_stream(stream, "domain", "traffic", ["t", "offset"]).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert _rows(got.select("domain", "n", "traffic_sum")) == _rows(cdn_plan.cdn_count_window_traffic(spark, base))


def test_counters_of_one_grouped_batch_are_not_added_up(spark):
    out, keys = _tmp(), ["key"]
    state.write_batch_delta(spark.createDataFrame([("a", 2), ("b", 1), (None, 4)], "key string, n long"), 0, out)
    once = state.read_counters(spark, out, keys, "n", grouped=True)
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()
    assert _rows(once) == _rows(state.read_counters(spark, out, keys, "n"))
    state.write_batch_delta(spark.createDataFrame([("a", 5), (None, 1)], "key string, n long"), 1, out)
    assert {tuple(r) for r in state.read_counters(spark, out, keys, "n", grouped=True).collect()} == {("a", 7), ("b", 1), (None, 5)}


def test_lines_of_an_interval_meet_before_they_are_split(spark, monkeypatch):
    """Made up: an interval with more lines than may meet, empty lines, lines of spaces, a line that is null."""
    monkeypatch.setattr(jobs, "LINES_TOGETHER", 3)
    texts = ["a b a", " a  b ", "", "   ", None, "b", "a b", "a"]
    rows = [(n, 100 if n < 12 else 103 + n, texts[n % len(texts)]) for n in range(24)]
    lines = spark.createDataFrame(rows, "offset long, at long, line string").withColumn("arrival_ts", F.timestamp_seconds("at"))
    counts = jobs.interval_words(lines)
    want = Counter()
    for _, at, line in rows:
        for word in [] if line is None or line and not line.strip(" ") else line.rstrip(" ").split(" "):
            want[at // 5 * 5, word] += 1
    assert {(r.at, r.word): r.n for r in counts.selectExpr("unix_seconds(batch_start) AS at", "word", "count AS n").collect()} == want
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan[plan.index("Generate"):]
