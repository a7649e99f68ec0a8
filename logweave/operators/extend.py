"""Extension points for user logic, all Arrow-batched.

The library's own jobs use built-in expressions; these wrappers let a caller plug
Python in where no built-in fits, on the vectorised path (pandas over Arrow
batches), never row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.sizing import row_count_at_most


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], return_type: T.DataType | str,
                 cols: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` = ``fn(*columns)`` computed on pandas Series batches."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def apply_table_function(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                         schema: T.StructType | str) -> DataFrame:
    """Zero or more output rows per input row: ``fn`` maps a batch of input rows to
    the rows they produce (a vectorised flat-map), run inside each partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def join_table_function(df: DataFrame, handler: type, schema: T.StructType | str, args: Sequence[str],
                        how: str = "inner") -> DataFrame:
    """Each row of ``df`` beside every row that ``handler().eval(*args)`` yields for it; ``how="left"`` also keeps rows
    for which it yields none, with nulls beside them."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = (None,) * len(fields)

    class OrNulls(handler):
        def eval(self, *values):
            empty = True
            for row in super().eval(*values) or ():
                empty = False
                yield row
            if empty:
                yield nulls

    # Spark 4.1 plans a left lateral join with a Python table function as an inner one, so the function adds the nulls.
    function = F.udtf(OrNulls if how == "left" else handler, returnType=fields)
    return df.lateralJoin(function(*[F.col(a).outer() for a in args]))


def apply_to_groups(df: DataFrame, handler: type, schema: T.StructType | str, keys: Sequence[str],
                    order: Sequence[Column | str] = ()) -> DataFrame:
    """Run a table function once per group of ``keys``: ``eval(row)`` sees the group's rows one by one in ``order``,
    ``terminate()`` ends it, and both may yield rows. It streams, so a group need not fit in memory."""
    table = df.asTable().partitionBy(*keys)
    return F.udtf(handler, returnType=schema)(table.orderBy(*order) if order else table)


def apply_aggregate(df: DataFrame, keys: Sequence[str], add: Callable[[pd.DataFrame], pd.DataFrame],
                    merge: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: T.StructType | str,
                    schema: T.StructType | str) -> DataFrame:
    """Mergeable user aggregate in two phases, like a combiner: ``add`` turns the
    rows of one key within one batch into a partial (one row, keys included); only
    partials are shuffled; ``merge`` folds all partials of a key into the result.
    A hot key therefore reaches the final task as a handful of partials."""
    key_list = list(keys)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            parts = [add(group) for _, group in pdf.groupby(key_list, sort=False, dropna=False)]
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return df.mapInPandas(partials, partial_schema).groupBy(*key_list).applyInPandas(merge, schema)


def apply_per_window(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                     fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` over all rows of each (key, tumbling window). A group is handed to
    ``fn`` whole, so prefer :func:`apply_aggregate` when the function is mergeable."""
    windowed = df.withColumn("window_start", F.window(time_col, size).start)
    return windowed.groupBy("window_start", *keys).applyInPandas(fn, schema)


def apply_per_partition(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame],
                        schema: T.StructType | str, open_resource: Callable[[], object] | None = None,
                        close_resource: Callable[[object], None] | None = None) -> DataFrame:
    """Open a resource once per partition, pass it with every batch, close it at the end."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource() if open_resource else None
        try:
            for pdf in batches:
                yield fn(pdf, resource)
        finally:
            if close_resource:
                close_resource(resource)
    return df.mapInPandas(run, schema)


def apply_with_side_input(df: DataFrame, path: str, fn: Callable[[pd.DataFrame, str], pd.DataFrame],
                          schema: T.StructType | str) -> DataFrame:
    """Ship a small file to every executor once and hand its local path to ``fn``."""
    import os

    spark = df.sparkSession
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local = SparkFiles.get(name)
        for pdf in batches:
            yield fn(pdf, local)
    return df.mapInPandas(run, schema)


def join_side_table(df: DataFrame, side: DataFrame, on: str | Sequence[str], how: str = "left",
                    max_rows: int = 1_000_000) -> DataFrame:
    """A side input that is a table: broadcast it when proven small, else a shuffle join."""
    side = F.broadcast(side) if row_count_at_most(side, max_rows) else side
    return df.join(side, on, how)
