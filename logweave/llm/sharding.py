"""Spreading documents over weighted shards by rendezvous hashing.

Every shard draws a number for every record from a hash of the record's key and the shard, and the
largest number wins the record. A new shard draws numbers of its own and leaves the others alone, so it
only takes records into itself and none moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.texts import load_documents, numbered

SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to. Each shard's share of the keys is in proportion to its
    weight: it draws weight / -ln(u), u being its hash scaled to between 0 and 1. A null key is a key
    like any other; a weight of 0 gives a shard nothing."""
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("shards need weights of at least 0 and one above it")

    def draw(shard: int) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weights[shard])) / -F.log(uniform)).alias("drawn"), F.lit(shard).alias("shard"))

    drawn = [draw(k) for k, weight in enumerate(weights) if weight > 0]
    return (F.greatest(*drawn) if len(drawn) > 1 else drawn[0])["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """doc_id, size (UTF-8 bytes and 8 more), text_crc32, law, shard, slot (the document's number in its
    shard, from 0) and grown_shard (its shard if one of ``added_weight`` is added). A null text has no
    bytes. Documents with one id share a shard; other columns of ``docs`` are ignored. Texts are read
    once and never shuffled."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id", (F.octet_length(data).cast("long") + 8).alias("size"), F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, added_weight]).alias("grown_shard"))
    return numbered(placed, "shard", "doc_id", "slot").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over 24 equal shards, keyed by their id."""
    return shard_documents(load_documents(spark, sf_dir), [1.0] * SHARDS)
