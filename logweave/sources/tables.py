"""Declared schemas of the raw log tables and dimensions, and their loaders.

Every table is read with its declared schema, never inferred, so a scan plans
without touching the data and projections/filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "access_lines": LINE_SCHEMA,
    "click_lines": LINE_SCHEMA,
    "cdn_lines": LINE_SCHEMA,
    "location_lines": LINE_SCHEMA,
    "user_behavior": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "air_readings": T.StructType([
        T.StructField("site", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("qc_name", T.StringType()),
    ]),
    "game_plays": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("duration", T.DoubleType()),
    ]),
    "movie_ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("rated_at", T.LongType()),
    ]),
    "course_ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("rated_at", T.LongType()),
    ]),
    "labelled_vectors": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
    "house_sales": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("square", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
    ]),
    "pair_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "cell_edits": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "content_catalog": T.StructType([
        T.StructField("cms_id", T.LongType()),
        T.StructField("cms_type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("duration_s", T.IntegerType()),
    ]),
    "ip_ranges": T.StructType([
        T.StructField("range_id", T.LongType()),
        T.StructField("start_ip", T.StringType()),
        T.StructField("end_ip", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
    ]),
    "domain_owners": T.StructType([
        T.StructField("owner_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
    "labels": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("toxic", T.IntegerType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
    "customer": T.StructType([
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]),
    "orders": T.StructType([
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]),
    "lineitem": T.StructType([
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.TimestampType()),
    ]),
    "part": T.StructType([
        T.StructField("p_partkey", T.LongType()),
        T.StructField("p_name", T.StringType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
        T.StructField("p_size", T.IntegerType()),
        T.StructField("p_retailprice", T.DoubleType()),
    ]),
    "nation": T.StructType([
        T.StructField("n_nationkey", T.IntegerType()),
        T.StructField("n_name", T.StringType()),
        T.StructField("n_regionkey", T.IntegerType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base, name))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``offset``. Replayed deliveries are exact copies (same offset,
    arrival time and line), and so is anything derived from them, so a plain
    ``distinct`` over the projected columns is exact. It plans as a hash aggregate
    with map-side combining; ``dropDuplicates(["offset"])`` would keep the other
    columns with ``first()``, which forces a sort-based aggregate."""
    return records.distinct()


def timestamp_from_seconds(col: str) -> F.Column:
    return F.timestamp_seconds(F.col(col))
