"""Integer pairs in text lines, grouped by the first value and ordered by the second."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import piece, signed_int
from logweave.operators.prefix import running_aggregate
from logweave.operators.relational import accepted, rejected
from logweave.sources.tables import load

BLANK = " \t\n\r\f"


def parse_pairs(lines: DataFrame) -> DataFrame:
    """first, second (0 when missing) and ``error`` of every line that isn't blank."""
    pieces = lines.select("line_id", "line", F.split(F.btrim("line", F.lit(BLANK)), f"[{BLANK}]+").alias("_p")).where(piece(F.col("_p"), 0) != "")
    typed = pieces.select("line_id", "line", signed_int(piece(F.col("_p"), 0)).alias("first"),
                          signed_int(F.coalesce(piece(F.col("_p"), 1), F.lit("0"))).alias("second"))
    return typed.withColumn("error", F.when(F.col("first").isNull(), "bad first value").when(F.col("second").isNull(), "bad second value"))


def ordered_pairs(lines: DataFrame) -> DataFrame:
    """(first, second, pos) of the accepted lines: pos counts from 1 within first, by second. A first value with
    many lines is spread over range slices instead of one window partition."""
    pairs = accepted(parse_pairs(lines)).select("line_id", "first", "second")
    counted = running_aggregate(pairs, None, ["second", "line_id"], ["first"], how="count", out="pos")
    return counted.select("first", "second", F.col("pos").cast("long").alias("pos"))


def secondary_sort_pairs(spark: SparkSession, base: str) -> DataFrame:
    """All integer pairs, grouped by the first value and numbered by the second."""
    return ordered_pairs(load(spark, base, "pair_lines"))


def write_sorted_pairs(lines: DataFrame, path: str, rejects_path: str) -> None:
    """Write the pairs as tab-separated text, each first value one ordered run in one file, and the rejected
    lines with their reason, replacing earlier output."""
    parsed = parse_pairs(lines)
    runs = accepted(parsed).repartition("first").sortWithinPartitions("first", "second")
    runs.select(F.concat_ws("\t", "first", "second").alias("value")).write.mode("overwrite").text(path)
    rejected(parsed).select("line_id", "line", F.col("error").alias("reason")).write.mode("overwrite").parquet(rejects_path)


SORTED_PAIRS_SQL = r"""
WITH s AS (SELECT line_id, regexp_split_to_array(trim(line, E' \t\n\r\f'), '[ \t\n\r\f]+') AS p FROM pair_lines),
t AS (SELECT line_id, p[1] AS a, coalesce(p[2], '0') AS b FROM s WHERE p[1] <> ''),
v AS (SELECT line_id, try_cast(a AS INT) AS first, try_cast(b AS INT) AS second FROM t
      WHERE regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+'))
SELECT first, second, row_number() OVER (PARTITION BY first ORDER BY second, line_id) AS pos
FROM v WHERE first IS NOT NULL AND second IS NOT NULL
"""
