"""Word counts over document texts and their sorted / sharded outputs, plus TF-IDF.

Tokens are exploded JVM-side and counted with partial aggregation, so a very
frequent word ("the", or '') is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import lines_of, split_drop_trailing, strip_control
from logweave.operators.ordering import alphabetic_shard, global_sort
from logweave.session import shuffle_partitions
from logweave.sources.tables import load


def words_of_text(text: Column | str) -> Column:
    """Words of a text: lines cut at '\\n' (a '\\r' before it dropped), each line split
    on single spaces with trailing empty pieces dropped; '' lines give one ''."""
    return F.flatten(F.transform(lines_of(text), lambda line: split_drop_trailing(line, " ")))


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """(word, count) over all texts. Lines and then words are exploded with two
    generators, which stay in generated code (a lambda over the line array would
    be interpreted row by row)."""
    lines = texts.select(F.explode(lines_of(text)).alias("line"))
    words = lines.select(F.explode(split_drop_trailing("line", " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return count_words(load(spark, base, "documents").select("text"))


def decode_event_bodies(events: DataFrame, body: str = "body") -> DataFrame:
    """Event bodies (bytes) to text: UTF-8 decode, strip characters up to U+0020 at
    both ends. Works on batch and streaming input."""
    return events.select(strip_control(F.decode(F.col(body), "UTF-8")).alias("text"))


def body_word_count(events: DataFrame, body: str = "body") -> DataFrame:
    """Words of whole decoded bodies split on single spaces (trailing empties
    dropped, inner ones kept as ''); newlines stay inside words."""
    texts = decode_event_bodies(events, body)
    return texts.select(F.explode(split_drop_trailing("text", " ")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))


def global_sort_words(spark: SparkSession, base: str, shards: int = 4) -> DataFrame:
    """Word counts range-partitioned by word into ordered shards."""
    ordered = global_sort(word_count(spark, base), "word", shards)
    return ordered.select("word", "count", "shard")


def write_sorted_shards(sorted_counts: DataFrame, path: str) -> None:
    """One ordered tab-separated file per shard (``part-0000<i>``), replacing earlier
    output; files keep the range partitioning, so file i holds shard i."""
    sorted_counts.select(F.concat_ws("\t", "word", F.col("count").cast("string"))).write.mode(
        "overwrite").text(path)


def alphabetic_shards(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Word counts with their shard by first two letters."""
    return word_count(spark, base).withColumn("shard", alphabetic_shard("word", n))


def write_shard_folders(df: DataFrame, path: str, shard: str = "shard") -> None:
    """One output folder per shard (``shard=<i>``), replacing earlier output."""
    df.write.mode("overwrite").partitionBy(shard).parquet(path)


def document_terms(docs: DataFrame, text: str = "text") -> Column:
    """Terms: text split on single spaces, empty pieces dropped."""
    return F.filter(F.split(F.col(text), " ", -1), lambda t: t != "")


MAX_BROADCAST_TERMS = 1_000_000


def tf_idf(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per (document, term): tf, idf = ln((N + 1) / (df + 1)) and tf * idf, where N
    counts all documents.

    Texts are brought together by document before they are split, as their terms would
    take several times the space, and all steps reuse that shuffle. Terms of many
    documents are broadcast with their idf, so the rows that hold them stay where they
    are; only rows of rare terms are shuffled once more to meet theirs."""
    together = docs.select(id_col, text).repartition(shuffle_partitions(docs.sparkSession), id_col)
    terms = together.select(id_col, F.explode(F.split(F.col(text), " ", -1)).alias("term")).where(F.col("term") != "")
    tf = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    df = tf.groupBy("term").agg(F.count_if(F.col("tf") > 0).alias("df"))
    idf = df.select(F.col("term").alias("_term"), "df",
                    F.ln((n_docs + 1).cast("double") / (F.col("df") + 1)).alias("idf"))
    # All frequencies together are at most the number of pieces, so at most MAX_BROADCAST_TERMS terms reach this one.
    pieces = F.sum(F.when(F.col(text).isNotNull(), F.size(F.split(F.col(text), " ", -1))))
    often = docs.select(F.coalesce(pieces, F.lit(0)) / MAX_BROADCAST_TERMS).scalar()
    common, rare = F.broadcast(idf.where(F.col("df") >= often)), idf.where(F.col("df") < often)
    same = tf["term"] == idf["_term"]
    joined = tf.join(common, same).unionByName(tf.join(common, same, "left_anti").join(rare, same), allowMissingColumns=True)
    return joined.select(id_col, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def document_tf_idf(spark: SparkSession, base: str) -> DataFrame:
    return tf_idf(load(spark, base, "documents").select("doc_id", "text"))


WORD_COUNT_SQL = r"""
WITH l AS (SELECT unnest(string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10))) AS line FROM documents
           WHERE text IS NOT NULL),
w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word FROM l)
SELECT word, count(*)::BIGINT AS count FROM w GROUP BY word
"""

ALPHABETIC_SHARDS_SQL = """
WITH c AS (""" + WORD_COUNT_SQL + """),
i AS (SELECT word, count, CASE WHEN length(word) = 0 THEN NULL
                              ELSE (unicode(word) - 97) * 26 + (CASE WHEN length(word) >= 2 THEN unicode(substr(word, 2, 1)) ELSE 97 END - 97)
                         END AS idx FROM c)
SELECT word, count, CAST(CASE WHEN idx >= 0 AND idx < 676 THEN least(idx // 169, 3) ELSE 3 END AS INTEGER) AS shard FROM i
"""

DOCUMENT_TF_IDF_SQL = """
WITH t AS (SELECT doc_id, unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM t GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(*) AS n FROM documents)
SELECT tf.doc_id, tf.term, tf.tf, ln((n.n + 1)::DOUBLE / (df.df + 1)) AS idf, tf.tf * ln((n.n + 1)::DOUBLE / (df.df + 1)) AS tf_idf
FROM tf JOIN df USING (term), n
"""
