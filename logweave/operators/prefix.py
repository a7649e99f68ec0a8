"""Running (prefix) aggregates over an ordered table, in parallel.

A window ``ORDER BY`` without ``PARTITION BY`` runs in one task, and a
``PARTITION BY key`` window runs a hot key in one task. Both break at scale. This
operator instead:

1. range-partitions the rows on ``keys + order`` (sampled boundaries, so a hot
   key is spread over several slices) and sorts each slice;
2. scans each slice once with pandas, carrying the running value from batch to
   batch (``mapInPandas``);
3. pins that result with a reliable checkpoint so the next two steps see the same
   slices;
4. totals each (slice, key), turns those small totals into per-slice carries with
   a window over slices, and adds the carry back with a size-checked join.

Work is spread evenly whatever the key distribution; only the tiny table of
slice totals is ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.sizing import broadcast_if_small
from logweave.session import cut_lineage, shuffle_partitions

SLICE = "_slice"


def _scan_slices(specs: list[tuple[str, str, str]], keys: list[str], inclusive: bool):
    """``specs``: (value column, 'sum' or 'max', output column)."""

    def scan(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        slice_id = TaskContext.get().partitionId()
        low = np.iinfo(np.int64).min
        carries: dict[str, pd.Series] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            size = len(pdf)
            groups = [pdf[k].to_numpy() for k in keys] if keys else [np.zeros(size, dtype="int8")]
            if keys:
                index = pd.MultiIndex.from_arrays(groups) if len(keys) > 1 else pd.Index(groups[0])
            else:
                index = pd.Index(groups[0])
            pdf = pdf.copy()
            for value, how, out in specs:
                missing = low if how == "max" else 0
                vals = pdf[value].to_numpy(dtype="int64")
                grouped = pd.Series(vals).groupby(groups, sort=False)
                run = (grouped.cummax() if how == "max" else grouped.cumsum()).to_numpy(dtype="int64")
                carry = carries.get(out)
                prior = (carry.reindex(index, fill_value=missing).to_numpy(dtype="int64")
                         if carry is not None else np.full(size, missing, dtype="int64"))
                if how == "max":
                    incl = np.maximum(run, prior)
                    if inclusive:
                        result = incl
                    else:
                        before = pd.Series(run).groupby(groups, sort=False).shift(1, fill_value=missing)
                        result = np.maximum(before.to_numpy(dtype="int64"), prior)
                    mask = result == missing
                else:
                    incl = run + prior
                    result = incl if inclusive else incl - vals
                    mask = np.zeros(size, dtype=bool)
                last = pd.Series(incl, index=index)
                last = last[~last.index.duplicated(keep="last")]
                carries[out] = last if carry is None else last.combine_first(carry).astype("int64")
                pdf[out] = pd.arrays.IntegerArray(np.where(mask, 0, result).astype("int64"), mask)
            pdf[SLICE] = slice_id
            yield pdf

    return scan


def running_aggregates(
    df: DataFrame,
    specs: dict[str, tuple[str | None, str]],
    order: Sequence[str],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add one running aggregate per entry of ``specs`` (``out -> (value, how)``,
    ``how`` in 'sum', 'max', 'count') within each ``keys`` group, rows taken in
    ``order``; all computed in one pass.

    ``inclusive=False`` excludes the row itself (NULL for a group's first row under
    'max'). ``order`` should make rows unique within a group; rows that tie may be
    taken in any order. Values must not be NULL (filter first).
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    base_cols = list(df.columns)
    plan: list[tuple[str, str, str]] = []
    for out, (value, how) in specs.items():
        if how == "count":
            value, how = "_one", "sum"
            if "_one" not in df.columns:
                df = df.withColumn("_one", F.lit(1).cast("long"))
        elif how not in ("sum", "max"):
            raise ValueError(f"unsupported running aggregate {how!r}")
        else:
            df = df.withColumn(value, F.col(value).cast("long"))
        plan.append((value, how, out))
    n = slices or shuffle_partitions(spark)
    ordered = df.repartitionByRange(n, *(keys + order)).sortWithinPartitions(*(keys + order))
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.LongType()) for _, _, out in plan]
                          + [T.StructField(SLICE, T.IntegerType())])
    local = cut_lineage(ordered.mapInPandas(_scan_slices(plan, keys, inclusive), schema))

    # Per (slice, key) totals -> carries from all earlier slices of the same key.
    totals = local.groupBy(SLICE, *keys).agg(*[
        (F.sum(v) if how == "sum" else F.max(v)).alias(f"_t_{out}") for v, how, out in plan])
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    renamed = [F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)]
    rolls = [(F.sum(f"_t_{out}") if how == "sum" else F.max(f"_t_{out}")).over(before).alias(f"_c_{out}")
             for _, how, out in plan]
    carries = totals.select(F.col(SLICE).alias("_cslice"), *renamed, *rolls).where(
        F.col(f"_c_{plan[0][2]}").isNotNull())
    carries = broadcast_if_small(carries)
    cond = [F.col(SLICE) == F.col("_cslice")] + [F.col(k).eqNullSafe(F.col(f"_ck{i}")) for i, k in enumerate(keys)]
    joined = local.join(carries, cond, "left")
    results = []
    for _, how, out in plan:
        if how == "sum":
            expr = F.col(out) + F.coalesce(F.col(f"_c_{out}"), F.lit(0).cast("long"))
        else:
            expr = F.greatest(F.col(out), F.col(f"_c_{out}"))
        results.append(expr.cast("long").alias(out))
    return joined.select(*base_cols, *results)


def running_aggregate(
    df: DataFrame,
    value: str | None,
    order: Sequence[str],
    keys: Sequence[str] = (),
    how: str = "sum",
    inclusive: bool = True,
    out: str = "running",
    slices: int | None = None,
) -> DataFrame:
    """Single running aggregate; see :func:`running_aggregates`."""
    return running_aggregates(df, {out: (value, how)}, order, keys, inclusive, slices)
