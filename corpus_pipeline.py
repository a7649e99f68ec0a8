"""The corpus pipeline: documents that pass quality and toxicity, one of each near-duplicate group, packed.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes each result as Parquet and
gives it to the next stage. All but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import packing, quality, simhash, toxicity
from logweave.llm.texts import fold, load_documents, load_labels, tokenizer_file
from logweave.session import ensure_checkpoint_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that labelled neighbours vote good. Fitted on the stage's own documents; labels of
    others are ignored."""
    labels = load_labels(spark, sf_dir).where(fold(F.col("doc_id"), 3) != 1)
    score = quality.scorer(spark, quality.fit(docs, labels))
    return docs.where(score(F.col("text")) >= 0.5)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents with a sentence that is likely toxic."""
    labels = load_labels(spark, sf_dir).where(fold(F.col("doc_id"), 5) != 0)
    found = toxicity.scorer(spark, toxicity.fit(docs, labels))
    return docs.where(found(F.col("text"))["score"] < 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates keep the document with the smallest id. Rows that share an id are one
    document, of which one row stays, and so are rows without an id and with equal texts; those are compared with no
    others."""
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    copies = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    # The join has already brought rows of one id together.
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.sha2("text", 256))).orderBy(F.xxhash64(*docs.columns))
    kept = docs.join(copies, "doc_id", "left_anti").withColumn("_copy", F.row_number().over(same))
    return kept.where("_copy = 1").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in sequences of 2048 tokens. Worker processes still hold memory of the
    earlier stages here, so they remember fewer words."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), remembered=200_000)


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("simhash near-dedup", one_of_each_group),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``. Results between stages are Parquet tables in a new
    folder under the session's shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = load_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
