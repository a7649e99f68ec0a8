"""Sorts, limits, top-k and output sharding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Total order on several keys with mixed directions (range-partitioned sort)."""
    return df.orderBy(*keys)


def first_n(df: DataFrame, n: int, order: Sequence[Column | str] | None = None, pos: str | None = None) -> DataFrame:
    """First ``n`` rows in ``order`` (any ``n`` rows without one).

    With an order this plans as ``TakeOrderedAndProject``: each task keeps its own
    top ``n`` and only those reach the final merge. ``pos`` numbers the kept rows
    1..n; the numbering window runs over at most ``n`` rows.
    """
    if order is None:
        return df.limit(n)
    top = df.orderBy(*order).limit(n)
    if pos is None:
        return top
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """First ``n`` rows of each group by ``order``, numbered from 1 in ``rank``.

    ``row_number() <= n`` lets Spark insert a partial ``WindowGroupLimit`` before the
    shuffle, so a huge group sends only its local top ``n`` per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def first_n_per_group(df: DataFrame, keys: Sequence[str], n: int, tie: Sequence[str]) -> DataFrame:
    """Any ``n`` rows of each group; ``tie`` (a unique column set) makes the pick stable."""
    return top_n_per_group(df, keys, list(tie), n, rank="_pick").drop("_pick")


def top_k(df: DataFrame, key: str, count: str, k: int = 10, rank: str = "rank", distinct: bool = False) -> DataFrame:
    """The ``k`` rows with the largest ``count``, ties by ``key`` ascending, ranked 1..k.
    ``distinct`` first collapses identical (key, count) pairs, for inputs that are
    already counted pairs rather than events."""
    rows = df.select(key, count).distinct() if distinct else df
    return first_n(rows, k, [F.col(count).desc(), F.col(key).asc()], pos=rank)


def global_sort(df: DataFrame, key: str, partitions: int, shard: str = "shard",
                sample_per_shard: int = 2000) -> DataFrame:
    """Split rows into ``partitions`` ordered shards by string ``key`` and sort each.

    Boundaries are quantiles of the ``partitions * sample_per_shard`` keys with the
    smallest hashes, found in one pass, so the same input always gives the same
    shards (a sampling range partitioner may not). Keys compare as UTF-8 bytes, like Spark strings; every key in shard ``i``
    is below every key in shard ``i + 1``.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    picked = keys.orderBy(F.xxhash64(key), key).limit(partitions * sample_per_shard)
    sample = sorted((r[0] for r in picked.collect()), key=lambda k: k.encode("utf-8"))
    bounds = [sample[(i * len(sample)) // partitions] for i in range(1, partitions)] if sample else []
    bounds = sorted(set(bounds), key=lambda k: k.encode("utf-8"))
    expr = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        expr = F.when(F.col(key) < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    tagged = df.withColumn(shard, expr.cast("int"))
    return tagged.repartitionByRange(partitions, shard).sortWithinPartitions(key)


def secondary_sort(df: DataFrame, first: str, second: str, partitions: int | None = None) -> DataFrame:
    """Group rows by ``first`` into partitions and order each by (``first``, ``second``)."""
    parts = (df.repartition(partitions, first) if partitions else df.repartition(first))
    return parts.sortWithinPartitions(first, second)


def alphabetic_shard(word: Column | str, n: int, letters: int = 2) -> Column:
    """Shard of a word by its first two letters: index = (c1 - 97) * 26 + (c2 - 97)
    from the code points of the first two characters (a missing second one reads
    as 'a'); shard = index div (676 div n), capped at n - 1; an index outside
    0..675 (empty word, capitals, digits, other scripts) goes to shard n - 1.
    With ``letters=1`` the first letter alone decides, and 26 takes the place of 676."""
    if letters not in (1, 2):
        raise ValueError("letters must be 1 or 2")
    places = 26 ** letters
    if n < 1 or n > places:
        raise ValueError(f"n must be between 1 and {places}")
    w = F.col(word) if isinstance(word, str) else word
    c1 = F.when(F.length(w) >= 1, F.ascii(w))
    c2 = F.when(F.length(w) >= 2, F.ascii(F.substring(w, 2, 1))).otherwise(F.lit(97))
    index = c1 - 97 if letters == 1 else (c1 - 97) * 26 + (c2 - 97)
    in_range = index.isNotNull() & (index >= 0) & (index < places)
    shard = F.least(F.floor(index / F.lit(places // n)).cast("int"), F.lit(n - 1))
    return F.when(in_range, shard).otherwise(F.lit(n - 1)).cast("int")


def shard_by_mapping(key: Column | str, named: Sequence[str]) -> Column:
    """Position of ``key`` in ``named`` (exact match), else ``len(named)``."""
    k = F.col(key) if isinstance(key, str) else key
    expr = F.lit(len(named))
    for i in reversed(range(len(named))):
        expr = F.when(k == F.lit(named[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")
