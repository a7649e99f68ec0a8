"""What the text operators share: reading tables, the tokenizer folder, labelled samples, gapless numbering."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from logweave.sources.tables import table_path


def load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def load_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "labels"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents, drawn by a hash of the id.

    The ids are few by construction, so they are broadcast and the texts stay where they are read.
    Labels other than 0 and 1 are left out.
    """
    drawn = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def numbered(df: DataFrame, group: str, order: str, number: str, buckets: int = 64) -> DataFrame:
    """Add ``number``, counting the rows of each ``group`` from 0 without gaps.

    A group may hold a large share of all rows, so rows are numbered inside (group, bucket of the
    order column) and then moved up by the rows of the group's earlier buckets. Those counts are at
    most groups times ``buckets`` rows; callers pass columns with few distinct groups.
    """
    bucket = F.pmod(F.xxhash64(order), F.lit(buckets)).cast("int")
    spread = df.withColumn("_bucket", bucket)
    earlier = W.Window.partitionBy(group).orderBy("_bucket").rowsBetween(W.Window.unboundedPreceding, -1)
    starts = (spread.groupBy(group, "_bucket").count()
              .select(group, "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")))
    inside = W.Window.partitionBy(group, "_bucket").orderBy(order)
    return (spread.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), [group, "_bucket"])
            .withColumn(number, F.col("_start") + F.col("_inside")).drop("_bucket", "_inside", "_start"))
