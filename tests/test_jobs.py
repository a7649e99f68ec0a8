"""Batch jobs that write outputs: text with a record count, a day-partitioned
table with rejects, and per-day publication to a statistics database."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from logweave.plans import access
from logweave.sources.tables import load, table_path


def test_format_job_writes_text_and_counts(spark, base):
    out = tempfile.mkdtemp(prefix="logweave-job-")
    n = access.run_format_job(spark, table_path(base, "access_lines"), f"{out}/text", f"{out}/rejects")
    lines = spark.read.text(f"{out}/text")
    assert n == lines.count() == access.access_log_format(spark, base).count()
    assert lines.where(F.size(F.split("value", "\t")) != 4).count() == 0
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() > 0 and rejects.where("reason is null").count() == 0


def test_clean_job_from_folder_tree_replaces_days(spark, base):
    out = tempfile.mkdtemp(prefix="logweave-job-")
    tree = f"{out}/in/nested/deeper"
    os.makedirs(tree)
    shutil.copy(table_path(base, "access_lines"), f"{tree}/lines.parquet")
    access.run_clean_job(spark, f"{out}/in", table_path(base, "ip_ranges"), f"{out}/clean", f"{out}/rejects")
    stored = access.read_clean_day(spark, f"{out}/clean")
    assert stored.count() == access.access_log_clean(spark, base).count()
    # re-running on one day's lines rewrites that day only
    one_day = load(spark, base, "access_lines").where(F.col("line").contains("[02/Mar/2026:12"))
    one_day.write.parquet(f"{out}/day_only")
    before = {r.day: r["count"] for r in stored.groupBy("day").count().collect()}
    access.run_clean_job(spark, f"{out}/day_only", table_path(base, "ip_ranges"), f"{out}/clean", f"{out}/rej2")
    after = {r.day: r["count"] for r in access.read_clean_day(spark, f"{out}/clean").groupBy("day").count().collect()}
    changed = {d for d in before if before[d] != after.get(d)}
    assert after.keys() == before.keys() and 0 < len(changed) < len(before), (sorted(before.items()), sorted(after.items()))
    pruned = access.read_clean_day(spark, f"{out}/clean", "20260302")
    assert "PartitionFilters: [isnotnull(day" in pruned._jdf.queryExecution().executedPlan().toString()


def test_publish_daily_stats_replaces_a_day(spark, base):
    out = tempfile.mkdtemp(prefix="logweave-job-")
    access.run_clean_job(spark, table_path(base, "access_lines"), table_path(base, "ip_ranges"), f"{out}/clean",
                         f"{out}/rejects")
    url, props = "jdbc:derby:memory:logweave_stats;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for _ in range(2):
        access.publish_daily_stats(spark, f"{out}/clean", "20260302", url, props)
    back = spark.read.jdbc(url, "DAY_VIDEO_ACCESS", properties=props)
    want = access.daily_video_views(spark, base, "20260302")
    assert sorted(tuple(r) for r in back.select("day", "cms_id", "times").collect()) == sorted(
        tuple(r) for r in want.collect())
    top = spark.read.jdbc(url, "DAY_VIDEO_CITY_ACCESS", properties=props)
    assert top.count() == access.city_video_top_n(spark, base).where("day = '20260302'").count()
