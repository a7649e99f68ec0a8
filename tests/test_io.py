"""Round trips through the readers and writers, in fresh temporary folders."""

import gzip
import os
import tempfile
from pyspark.sql import types as T

from logweave.sinks import files as sinks


def _tmp():
    return tempfile.mkdtemp(prefix="logweave-io-")


def test_text_writer_and_documents(spark):
    d = _tmp()
    df = spark.createDataFrame([("2026-03-01 10:00", "d1", 5)], "time string, domain string, traffics long")
    sinks.write_text(df, f"{d}/t")
    assert [r.value for r in spark.read.text(f"{d}/t").collect()] == ["2026-03-01 10:00\td1\t5"]
    sinks.write_documents(df, f"{d}/docs", "traffic", ["time", "domain"])
    lines = [r.value for r in spark.read.text(f"{d}/docs").collect()]
    assert lines[0] == '{"index":{"_index":"traffic","_id":"2026-03-01 10:00-d1"}}'
    chart = sinks.chart_json(df, {"name": "domain", "value": "traffics"}, ["domain"]).collect()[0].json
    assert chart == '[{"name":"d1","value":5}]'
