"""Vectors for searches: which take part, and how a query set meets all rows in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, nonzero: bool = False, others: tuple[str, ...] = ()) -> DataFrame:
    """(vec_id, embedding as array<double>) and the columns ``others`` of the rows whose vector is present and finite throughout,
    and with ``nonzero`` not all zeros. An empty vector never takes part."""
    x = F.col("embedding")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    keep = x.isNotNull() & (F.size(x) > 0) & ~odd
    if nonzero:
        keep &= F.exists(x, lambda v: v != 0)
    return df.where("vec_id is not null").where(keep).select("vec_id", x.cast("array<double>").alias("embedding"), *others)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller vec_id, ranked from 1. Spark cuts every
    task's share to ``k`` rows a query before the shuffle."""
    from pyspark.sql import window as W

    order = W.Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
