"""Batch writers: delimited text, JSON lines, day-partitioned Parquet, database
tables, search-index documents and small chart payloads."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.sizing import row_count_at_most

# Largest result a chart payload may hold; bigger results are written as JSON lines.
MAX_CHART_ROWS = 100_000


def write_text(df: DataFrame, path: str, sep: str = "\t", files: int | None = None) -> None:
    """Delimited text (one line per row, NULL as empty), replacing earlier output.
    ``files`` sets the number of output files through a rebalance, never a
    single-task coalesce."""
    out = df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
                    .alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").text(path)


def write_json(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """JSON lines of the selected columns, replacing earlier output."""
    (df.select(*columns) if columns else df).write.mode("overwrite").json(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("day",)) -> None:
    """Parquet partitioned by ``by``, replacing only the partitions present in
    ``df``. A rebalance hint on the partition columns lets adaptive execution split
    a heavy partition into several files instead of one task."""
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append",
               batch_size: int = 1000, column_types: str | None = None) -> None:
    """Batched inserts, one transaction per partition. ``column_types`` (e.g.
    ``"day VARCHAR(8)"``) sets column types when the write creates the table."""
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


@contextmanager
def database(spark: SparkSession, url: str, properties: dict | None = None) -> Iterator[Any]:
    """A connection from the driver, for single statements."""
    jvm, props = spark.sparkContext._jvm, spark.sparkContext._jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        if key == "driver":
            jvm.java.lang.Class.forName(value)
        else:
            props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        yield connection
    finally:
        connection.close()


def table_exists(connection: Any, table: str) -> bool:
    """Databases differ in how they store unquoted names, so all three spellings count."""
    *schema, name = table.replace('"', "").split(".")
    return any(connection.getMetaData().getTables(None, spell(schema[-1]) if schema else None, spell(name), None).next()
               for spell in (str, str.upper, str.lower))


def delete_rows(spark: SparkSession, url: str, table: str, column: str, value: str | int, properties: dict | None = None) -> bool:
    """Delete the rows whose ``column`` equals ``value``; False if there is no such table. Any other error is
    raised: rows that stay behind would be there twice once they are inserted again."""
    with database(spark, url, properties) as connection:
        if not table_exists(connection, table):
            return False
        statement = connection.prepareStatement(f'DELETE FROM {table} WHERE "{column}" = ?')
        statement.setObject(1, value)
        statement.executeUpdate()
        statement.close()
        return True


def ensure_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 column_types: str | None = None) -> None:
    """Create ``table`` with ``df``'s columns when it does not exist yet (no rows written)."""
    with database(df.sparkSession, url, properties) as connection:
        exists = table_exists(connection, table)
    if not exists:
        write_jdbc(df.limit(0), url, table, properties, mode="append", column_types=column_types)


def replace_day_rows(df: DataFrame, url: str, table: str, day: str, properties: dict | None = None,
                     day_column: str = "day") -> None:
    """Replace one day's rows of a statistics table: delete the day, then append."""
    if not delete_rows(df.sparkSession, url, table, day_column, day, properties):
        raise RuntimeError(f"could not clear day {day}: there is no table {table}")
    write_jdbc(df.where(F.col(day_column) == day), url, table, properties)


def documents(df: DataFrame, id_cols: Sequence[str] | None = None, sep: str = "-") -> DataFrame:
    """Rows as search-index documents: ``id`` (id columns joined by ``sep``, NULL when
    none given) and the row as compact JSON."""
    doc_id = F.concat_ws(sep, *[F.col(c).cast("string") for c in id_cols]) if id_cols else F.lit(None).cast("string")
    return df.select(doc_id.alias("id"), F.to_json(F.struct(*df.columns)).alias("doc"))


def write_documents(df: DataFrame, path: str, index: str, id_cols: Sequence[str] | None = None) -> None:
    """Bulk-format text for a search index: an action line then the document, per row."""
    docs = documents(df, id_cols)
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("id").alias("_id")).alias("index")))
    docs.select(F.concat_ws("\n", action, F.col("doc")).alias("value")).write.mode("overwrite").text(path)


def chart_json(df: DataFrame, fields: dict[str, str], order: Sequence[str] = (),
               max_rows: int = MAX_CHART_ROWS) -> DataFrame:
    """One row holding a JSON array of objects ``{out_name: column}`` in ``order``.
    Charts take small results; the row count is checked before the array is built."""
    if not row_count_at_most(df, max_rows):
        raise ValueError(f"chart payload over {max_rows} rows; write JSON lines instead")
    sort_key = [F.col(c) for c in order] or [F.lit(0)]
    items = F.array_sort(F.collect_list(F.struct(*[k.alias(f"_o{i}") for i, k in enumerate(sort_key)],
                                                 *[F.col(c).alias(n) for n, c in fields.items()])))
    names = list(fields)
    return df.agg(F.to_json(F.transform(items, lambda x: F.struct(*[x[n].alias(n) for n in names]))).alias("json"))
