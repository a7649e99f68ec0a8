"""Visits, purchases, billing, cell history, pairs and stream health against SQL or their own laws."""

import pytest
from conftest import assert_same

from logweave.plans import cdn, health, pairs


def test_log_quality_counts_every_delivered_row(spark, base, duck):
    rows = health.log_quality_report(spark, base).collect()
    delivered = sum(duck.execute(f"SELECT count(*) FROM {t}_lines").fetchone()[0] for t in ("access", "click", "cdn", "location"))
    assert sum(r.delivered for r in rows) == delivered
    assert all(0 <= r.rejected <= r.records <= r.delivered for r in rows)


def test_sorted_pairs_are_one_ordered_run_per_first_value(spark, tmp_path):
    lines = spark.createDataFrame([(1, "3 9"), (2, " 3\t-2 7"), (3, "4"), (4, "x 1"), (5, "  "), (6, "3 9"), (7, "1 99999999999")], "line_id long, line string")
    pairs.write_sorted_pairs(lines, f"{tmp_path}/out", f"{tmp_path}/bad")
    rows = [r.value for r in spark.read.text(f"{tmp_path}/out").collect()]
    assert [r for r in rows if r.startswith("3")] == ["3\t-2", "3\t9", "3\t9"] and "4\t0" in rows and len(rows) == 4
    assert {r.line_id for r in spark.read.parquet(f"{tmp_path}/bad").collect()} == {4, 7}
