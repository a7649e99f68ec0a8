"""IPv4 range lookup as an equi-join.

A pure ``BETWEEN`` join condition plans as a nested loop. Each range is exploded
into the /16 blocks it touches, so the join is an equality on the block plus a
``BETWEEN`` check inside the block. The exploded range table is broadcast only
after its row count is proven small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import as_col
from logweave.operators.sizing import broadcast_if_small, row_count_at_most

# Range tables up to this many rows are checked for overlaps in one ordered pass.
MAX_CHECKED_RANGES = 1_000_000

IPV4_RE = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def ipv4_to_long(col: Column | str) -> Column:
    """Numeric value of a dotted IPv4 text; NULL unless four 0-255 parts."""
    c = as_col(col)
    parts = [F.regexp_extract(c, IPV4_RE, i).try_cast("long") for i in range(1, 5)]
    ok = c.rlike(IPV4_RE)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value)


def ranges_overlap(bounds: DataFrame) -> bool:
    """True when any two ranges of a ``_lo``/``_hi`` table overlap. The ordered pass
    runs in one task, so callers prove the table small first."""
    before = Window.orderBy("_lo", "_range_id").rowsBetween(Window.unboundedPreceding, -1)
    marked = bounds.select("_lo", F.max("_hi").over(before).alias("_prev_hi"))
    return marked.where(F.col("_lo") <= F.col("_prev_hi")).limit(1).count() > 0


def attach_ip_range(
    df: DataFrame,
    ip: str,
    ranges: DataFrame,
    keep: Sequence[str],
    start: str = "start_ip",
    end: str = "end_ip",
    range_id: str = "range_id",
    record_key: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join each row of ``df`` to the range containing its ``ip`` (inclusive).

    Adds columns ``keep`` from the range and ``range_id`` (NULL when none matches
    or ``ip`` is not IPv4). Should ranges overlap, an address matches several; with
    ``record_key`` only the lowest ``range_id`` per record is kept (a window per
    record, planned only when the range table overlaps or is too large to check).
    """
    bounds = (ranges
              .select(F.col(range_id).alias("_range_id"), *[F.col(k).alias(f"_r_{k}") for k in keep],
                      ipv4_to_long(start).alias("_lo"), ipv4_to_long(end).alias("_hi"))
              .where(F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & (F.col("_lo") <= F.col("_hi"))))
    r = broadcast_if_small(
        bounds.withColumn("_block", F.explode(F.sequence(F.shiftright("_lo", 16), F.shiftright("_hi", 16)))))
    d = df.withColumn("_ip", ipv4_to_long(ip)).withColumn("_block", F.shiftright("_ip", 16))
    cond = (d["_block"] == r["_block"]) & (d["_ip"] >= r["_lo"]) & (d["_ip"] <= r["_hi"])
    joined = d.join(r, cond, "left")
    out = joined.select(
        *[d[c] for c in df.columns],
        *[F.col(f"_r_{k}").alias(k) for k in keep],
        F.col("_range_id").alias(range_id),
    )
    if record_key and (not row_count_at_most(bounds, MAX_CHECKED_RANGES) or ranges_overlap(bounds)):
        out = out.withColumn("_lowest", F.min(range_id).over(Window.partitionBy(*record_key)))
        out = out.where(F.col(range_id).isNull() | (F.col(range_id) == F.col("_lowest"))).drop("_lowest")
    return out
