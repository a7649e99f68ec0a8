"""Content-catalog queries: blank names, prefixes, sorted first rows, per-type
picks, even/odd routing and a JSON-lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.ordering import first_n, first_n_per_group
from logweave.sources.tables import load


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "content_catalog")


def catalog_blank_names(spark: SparkSession, base: str) -> DataFrame:
    """Entries whose name is exactly '' or the text 'NULL' (SQL NULL does not match)."""
    return _catalog(spark, base).where(F.col("name").isin("", "NULL")).select("cms_id", "cms_type", "name")


def catalog_name_prefix(spark: SparkSession, base: str, prefix: str = "M") -> DataFrame:
    """Entries whose name starts with ``prefix`` (case-sensitive, untrimmed); the
    predicate reaches the Parquet reader as a pushed StringStartsWith filter."""
    return _catalog(spark, base).where(F.col("name").startswith(prefix)).select("cms_id", "cms_type", "name")


def catalog_sorted_first_n(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """First ``n`` rows by name descending (NULL names last), then id ascending."""
    order = [F.col("name").desc_nulls_last(), F.col("cms_id").asc()]
    top = first_n(_catalog(spark, base).select("cms_id", "name"), n, order, pos="pos")
    return top.select(F.col("pos").cast("int"), "cms_id", "name")


def catalog_first_n_per_type(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Any ``n`` rows of each content type (the lowest ids, for repeatability)."""
    picked = first_n_per_group(_catalog(spark, base), ["cms_type"], n, tie=["cms_id"])
    return picked.select("cms_type", "cms_id", "name")


def route(df: DataFrame, tag: F.Column, branch: str) -> DataFrame:
    """Tag rows and keep one named branch."""
    return df.withColumn("tag", tag).where(F.col("tag") == branch)


def catalog_even_odd_route(spark: SparkSession, base: str, branch: str = "even") -> DataFrame:
    tag = F.when(F.col("cms_id") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    return route(_catalog(spark, base), tag, branch).select("cms_id", "cms_type", "tag")


def catalog_json_export(spark: SparkSession, base: str) -> DataFrame:
    """cms_id and a compact JSON object {cms_id, name}; a NULL name omits the key."""
    return _catalog(spark, base).select(
        "cms_id", F.to_json(F.struct("cms_id", "name"), {"ignoreNullFields": "true"}).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON-lines files (UTF-8), replacing earlier output."""
    df.select("json").write.mode("overwrite").text(path)


CATALOG_BLANK_NAMES_SQL = "SELECT cms_id, cms_type, name FROM content_catalog WHERE name IN ('', 'NULL')"
CATALOG_NAME_PREFIX_SQL = "SELECT cms_id, cms_type, name FROM content_catalog WHERE starts_with(name, 'M')"
CATALOG_SORTED_FIRST_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name DESC NULLS LAST, cms_id) AS INTEGER) AS pos, cms_id, name
FROM content_catalog ORDER BY name DESC NULLS LAST, cms_id LIMIT 20
"""
CATALOG_EVEN_ODD_SQL = "SELECT cms_id, cms_type, 'even' AS tag FROM content_catalog WHERE cms_id % 2 = 0"
