"""Running values, visits and busiest spans within keys of any size, with built-in functions only.

A window per key takes all rows of a hot key in one task. Here a window holds one key's rows of one chunk of the
ordering column: a span of time or of sequence numbers. What the other chunks add up to comes from one row per key and
chunk, so a key's rows spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
FOLDS = {"sum": F.sum, "min": F.min, "max": F.max}


def chunk_start(position: str, width: int) -> Column:
    """First position of the ``width`` wide chunk that holds ``position``, a whole number."""
    return F.col(position) - F.pmod(position, F.lit(width).cast("long"))


def running_values(df: DataFrame, position: str, width: int, values: Mapping[str, tuple[Sequence[str], str, Column]],
                   ties: Sequence[str] = (), backwards: bool = False, inclusive: bool = True) -> DataFrame:
    """Add a running value per entry of ``values``: its keys, 'sum', 'min' or 'max', and the expression to fold (nulls
    add nothing). Rows are taken by ``position``, a whole number, then ``ties``; ``backwards`` takes them from the last
    one. Without ``inclusive`` a row's own value is left out. Values may have different keys; put those with the fewest
    key columns first, and keys that extend them need no shuffle of their own.

    ``width`` bounds what one task holds: a key's rows of one chunk. A key's chunks are added up in one task, so they
    should be far fewer than its rows."""
    way = F.desc if backwards else F.asc
    marked = df.withColumns({CHUNK: chunk_start(position, width), **{f"_v_{out}": v for out, (_, _, v) in values.items()}})
    rows = marked.withColumn("_carried", F.lit(False))
    for out, (keys, how, _) in values.items():
        value = f"_v_{out}"
        before = Window.partitionBy(*keys).orderBy(way(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
        totals = marked.groupBy(*keys, CHUNK).agg(FOLDS[how](value).alias(value))
        carries = totals.withColumn(value, FOLDS[how](value).over(before)).where(F.col(value).isNotNull())
        rows = rows.unionByName(carries.withColumn("_carried", F.lit(True)), allowMissingColumns=True)
    for out, (keys, how, _) in values.items():
        order = [F.desc("_carried"), way(position), *[way(t) for t in ties]]
        so_far = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        rows = rows.withColumn(out, FOLDS[how](f"_v_{out}").over(so_far))
    return rows.where(~F.col("_carried")).select(*df.columns, *values)


def number_visits(events: DataFrame, keys: Sequence[str], time: str, gap: int, chunk: int | None = None,
                  out: str = "visit") -> DataFrame:
    """Number every key's visits from 1 in ``out``: one starts more than ``gap`` after the key's previous event, both in
    units of the whole number ``time``. Events without a time are left out.

    Each chunk of time (default: 24 gaps) finds its own pieces of visits. A key has few pieces for its span of time,
    however many events it has; they are joined up where no gap lies between, and events look up their piece."""
    chunk = chunk or 24 * gap
    keys = list(keys)
    moments = events.where(F.col(time).isNotNull()).select(*keys, time, chunk_start(time, chunk).alias(CHUNK)).distinct()
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(time)
    pause = F.col(time) - F.lag(time).over(in_chunk) > gap
    pieces = (moments.withColumn("_pause", F.coalesce(pause, F.lit(False)).cast("int"))
              .withColumn("_piece", F.sum("_pause").over(in_chunk))
              .groupBy(*keys, CHUNK, "_piece").agg(F.min(time).alias("_from"), F.max(time).alias("_to")))
    in_time = Window.partitionBy(*keys).orderBy("_from")
    starts = F.coalesce(F.col("_from") - F.lag("_to").over(in_time) > gap, F.lit(True)).cast("long")
    numbered = pieces.withColumn("_starts", starts).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(CHUNK).alias("_piece_chunk"), "_from", "_to", F.sum("_starts").over(in_time).alias(out))
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    placed = events.withColumn(CHUNK, chunk_start(time, chunk)).join(
        numbered, [*same, F.col(CHUNK) == F.col("_piece_chunk"), F.col(time).between(F.col("_from"), F.col("_to"))])
    return placed.select(*events.columns, out)


def busiest_spans(events: DataFrame, keys: Sequence[str], time: str, length: int, chunk: int = 3600) -> DataFrame:
    """Per key: ``events``, the ``peak`` number of them in any span from a moment t up to but not including t + ``length``,
    and ``peak_start``, the earliest event that such a span can begin with.

    Events are counted per moment first. The moments that begin a chunk also go to the chunk before, whose last spans
    reach into them; ``chunk`` must not be shorter than ``length``."""
    if chunk < length:
        raise ValueError("chunk must be at least as long as the span")
    counts = events.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("_n"))
    own = chunk_start(time, chunk)
    reached = F.when(F.col(time) - own < length - 1, F.array(own, own - chunk)).otherwise(F.array(own))
    spread = counts.withColumn("_own", own).withColumn(CHUNK, F.explode(reached))
    span = Window.partitionBy(*keys, CHUNK).orderBy(time).rangeBetween(0, length - 1)
    begun = spread.withColumn("_in_span", F.sum("_n").over(span)).where(F.col(CHUNK) == F.col("_own"))
    best = begun.groupBy(*keys).agg(F.sum("_n").alias("events"), F.max(F.struct("_in_span", (-F.col(time)).alias("_start"))).alias("_best"))
    return best.select(*keys, "events", F.col("_best._in_span").alias("peak"), (-F.col("_best._start")).alias("peak_start"))
