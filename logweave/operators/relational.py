"""Relational building blocks: projections, predicates, routing, reject handling,
joins with fill values, grouped counts and sums, shares of a total, record
counting and SQL over registered tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from logweave.functions.text import split_all, split_drop_trailing


# ---------------------------------------------------------------- projections and predicates

def project(df: DataFrame, cols: Mapping[str, Column | str] | Sequence[str]) -> DataFrame:
    """Select and rename: a list of names, or a mapping output name -> column."""
    if isinstance(cols, Mapping):
        return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in cols.items()])
    return df.select(*cols)


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns from row expressions, e.g. ``derive(df, age=col("age") + 10)``."""
    return df.withColumns(exprs)


def filter_rows(df: DataFrame, cond: Column | str) -> DataFrame:
    """Rows satisfying a predicate (comparison, equality, modulo, conjunction...)."""
    return df.where(cond)


def filter_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text is '' or the literal text 'NULL'; SQL NULL does not match."""
    return df.where(F.col(col).isin("", "NULL"))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose text starts with ``prefix`` (pushed to Parquet as StringStartsWith)."""
    return df.where(F.col(col).startswith(prefix))


def tokenize(df: DataFrame, col: str, sep: str = " ", lower: bool = False, drop_empty: bool = False,
             regex: bool = False, out: str = "word") -> DataFrame:
    """One row per token. Literal separators keep inner empty tokens and drop
    trailing ones (line-tool semantics); ``regex=True`` splits on a pattern such as
    ``\\W+``; ``drop_empty`` removes '' tokens; ``lower`` folds case first."""
    text = F.lower(F.col(col)) if lower else F.col(col)
    tokens = F.split(text, sep, -1) if regex else split_drop_trailing(text, sep)
    exploded = df.select(F.explode(tokens).alias(out))
    return exploded.where(F.col(out) != "") if drop_empty else exploded


def route(df: DataFrame, rules: Mapping[str, Column], branch: str, out: str = "tags") -> DataFrame:
    """Tag rows with every rule they satisfy and keep those tagged ``branch``."""
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                    lambda t: t.isNotNull())
    tagged = df.withColumn(out, tags)
    return tagged.where(F.array_contains(out, branch))


def _rows_where(df: DataFrame, keep: Column) -> DataFrame:
    # A Filter on a parsed column would be pushed below the projections that parse
    # it, with the whole parse substituted inline and evaluated twice; selecting
    # through a generator keeps the parse computed once per row.
    packed = df.select(F.explode(F.when(keep, F.array(F.struct(*[F.col(c) for c in df.columns])))).alias("_r"))
    return packed.select("_r.*")


def split_rejects(df: DataFrame, error: str = "error") -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``error``, rejected rows with it): the dead-letter split
    of a parser that marks bad records instead of failing on them."""
    good = _rows_where(df, F.col(error).isNull()).drop(error)
    bad = _rows_where(df, F.col(error).isNotNull())
    return good, bad


def accepted(df: DataFrame, error: str = "error") -> DataFrame:
    return split_rejects(df, error)[0]


def rejected(df: DataFrame, error: str = "error") -> DataFrame:
    return split_rejects(df, error)[1]


# ---------------------------------------------------------------- joins

def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return left.join(right, on, "inner")


def _outer_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str, fill: str | None) -> DataFrame:
    """Each side brings a flag, whose absence tells an unmatched row from one that holds nulls."""
    keys = [on] if isinstance(on, str) else list(on)
    if fill is None:
        return left.join(right, keys, how)
    joined = left.withColumn("_left", F.lit(True)).join(right.withColumn("_right", F.lit(True)), keys, how)

    def filled(columns: Sequence[str], flag: str) -> list[Column]:
        return [F.when(F.col(flag), F.col(c).cast("string")).otherwise(fill).alias(c) for c in columns if c not in keys]

    own = filled(left.columns, "_left") if how == "full" else [F.col(c) for c in left.columns if c not in keys]
    return joined.select(*keys, *own, *filled(right.columns, "_right"))


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], fill: str | None = "-") -> DataFrame:
    """Left outer join; right-side columns are text and become ``fill`` in unmatched rows. Nulls of matched rows
    stay null. With ``fill`` the two sides must not share a column beside the keys."""
    return _outer_join(left, right, on, "left", fill)


def full_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], fill: str | None = "-") -> DataFrame:
    """Full outer join; the key comes from whichever side exists (USING join). Other columns are text, and those of
    the missing side become ``fill``."""
    return _outer_join(left, right, on, "full", fill)


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product: every left row with every right row. Output size is the
    product of the inputs, so keep it to small tables."""
    return left.crossJoin(right)


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return left.join(right, on, "left_anti")


# ---------------------------------------------------------------- aggregates

def word_count(df: DataFrame, col: str, sep: str = " ", lower: bool = False, drop_empty: bool = False,
               regex: bool = False) -> DataFrame:
    """Token frequencies; partial aggregation (the combiner) happens map-side."""
    words = tokenize(df, col, sep, lower, drop_empty, regex)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def sum_by(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value).alias(out or f"sum_{value}"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def share_of_total(df: DataFrame, key: str, group: Sequence[str] = (), scale: int = 1,
                   out: str = "share") -> DataFrame:
    """Rows per ``key`` (within ``group``) over all rows of the group, times ``scale``.
    The ratio is taken after aggregating, over a handful of rows per group."""
    counts = df.groupBy(*group, key).agg(F.count(F.lit(1)).alias("count"))
    numer = (F.col("count") * scale).cast("double")
    if group:
        return counts.withColumn(out, numer / F.sum("count").over(Window.partitionBy(*group)))
    total = df.agg(F.count(F.lit(1)).alias("_total"))  # one row, so no key has to move
    return counts.join(F.broadcast(total)).withColumn(out, numer / F.col("_total")).drop("_total")


def count_records(df: DataFrame, name: str = "records") -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in when ``df`` is written or collected:
    ``out, obs = count_records(df); out.write...; obs.get["rows"]``."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def sql_query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword name and run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, duplicates kept; works for tables and streams."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def delimited_fields(col: str, sep: str) -> Column:
    """Every ``sep``-separated field of a text, empty ones kept."""
    return split_all(col, sep)
