"""What a job keeps between micro-batches: its tables batch by batch, which batches are complete, the tables
folded so far, and the running values that the next batch goes on from.

A table is a folder with one ``batch_id=<id>`` folder per micro-batch, which a retried batch replaces. Folders whose
names begin with an underscore lie beside them: readers of the plain deltas pass over those.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.prefix import running_aggregate
from logweave.operators.sizing import broadcast_if_small

BATCH = "batch_id"


def numbered_children(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers N for which ``folder`` holds ``<name>=N``, ascending; none if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return sorted(int(m[1]) for n in names if (m := re.fullmatch(rf"{name}=(\d+)", n)))


def write_batch_delta(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one batch's rows to ``path/batch_id=<id>``, replacing that folder only."""
    (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


# ---------------------------------------------------------------- batches with several outputs

def write_outputs(outputs: Mapping[str, DataFrame], batch_id: int, out: str) -> None:
    """Write each table ``out/<name>`` and then mark the batch complete. Readers that ask
    :func:`complete_until` never see some of its tables without the others."""
    for name, rows in outputs.items():
        write_batch_delta(rows, batch_id, f"{out}/{name}")
        spark = rows.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/_complete/{BATCH}={batch_id}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def complete_until(spark: SparkSession, out: str) -> int:
    """The last batch whose tables are all written; -1 before the first. Batches finish one after another."""
    return max(numbered_children(spark, f"{out}/_complete", BATCH), default=-1)


# ---------------------------------------------------------------- folded tables

def read_deltas(spark: SparkSession, path: str, until: int | None = None) -> tuple[DataFrame | None, DataFrame | None]:
    """(the newest folded table, the deltas written after it), either None where there is none. With ``until``, what
    later batches wrote is left out."""
    folds = [n for n in numbered_children(spark, f"{path}/_folded", "until") if until is None or n <= until]
    since = folds[-1] if folds else -1
    new = [n for n in numbered_children(spark, path, BATCH) if n > since and (until is None or n <= until)]
    folded = spark.read.parquet(f"{path}/_folded/until={since}") if folds else None
    deltas = spark.read.option("basePath", path).parquet(*[f"{path}/{BATCH}={n}" for n in new]) if new else None
    return folded, deltas


def _joined(folded: DataFrame | None, deltas: DataFrame | None, path: str) -> DataFrame:
    if folded is None and deltas is None:
        raise FileNotFoundError(f"no batch has been written to {path}")
    return deltas if folded is None else folded if deltas is None else folded.unionByName(deltas)


def read_counters(spark: SparkSession, path: str, keys: Sequence[str], value: str, until: int | None = None,
                  grouped: bool = False) -> DataFrame:
    """Counter totals: the sum of every batch's delta. ``grouped`` tells that every batch wrote one row a key, so that
    what a single batch wrote are totals already."""
    folded, deltas = (d and d.select(*keys, value) for d in read_deltas(spark, path, until))
    rows = _joined(folded, deltas, path)
    if grouped and len(numbered_children(spark, path, BATCH)) == 1:
        return rows
    return rows.groupBy(*keys).agg(F.sum(value).alias(value))


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], until: int | None = None) -> DataFrame:
    """The row of each key's highest batch, with its ``batch_id``."""
    rows = _joined(*read_deltas(spark, path, until), path)
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, "_v.*")


def read_upserts(spark: SparkSession, path: str, keys: Sequence[str], until: int | None = None) -> DataFrame:
    """Latest value per key: the row of the highest batch id."""
    return latest_rows(spark, path, keys, until).drop(BATCH)


def fold_deltas(spark: SparkSession, path: str, keys: Sequence[str], value: str | None = None, until: int | None = None) -> int:
    """Fold all batches so far into one table, which readers use from then on together with later deltas. ``value``
    names a counter; without it the latest row per key stays. Run it beside the stream from time to time. Folding
    writes a new folder and leaves the old ones for those who still read them. Returns the last batch folded."""
    done = numbered_children(spark, path, BATCH)
    last = max((n for n in done if until is None or n <= until), default=-1)
    if last >= 0 and last not in numbered_children(spark, f"{path}/_folded", "until"):
        rows = read_counters(spark, path, keys, value, last) if value else latest_rows(spark, path, keys, last)
        # The name appears with the finished table, so no reader meets half of it.
        hidden, final = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_folded/{kind}={last}") for kind in ("writing", "until"))
        rows.write.mode("overwrite").parquet(hidden.toString())
        hidden.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(hidden, final)
    return last


# ---------------------------------------------------------------- running values

def continue_running(batch: DataFrame, batch_id: int, path: str, value: str, order: Sequence[str], keys: Sequence[str] = (),
                     how: str = "sum", inclusive: bool = True, out: str = "running") -> DataFrame:
    """The running aggregate ``out`` of :func:`logweave.operators.prefix.running_aggregate` over the whole stream, for
    one micro-batch. It goes on from the values that the batch before left under ``path`` and leaves its own there, so
    a retried batch starts from the same ones. Every batch must follow the earlier ones in ``order``."""
    spark, keys = batch.sparkSession, list(keys)
    earlier = [n for n in numbered_children(spark, path, BATCH) if n < batch_id]
    combine = F.sum if how == "sum" else F.max
    scanned = running_aggregate(batch, value, order, keys, how, inclusive, out)
    ends = batch.groupBy(*keys).agg(combine(value).cast("long").alias("_carry"))
    if earlier:
        before = spark.read.parquet(f"{path}/{BATCH}={earlier[-1]}")
        ends = ends.unionByName(before).groupBy(*keys).agg(combine("_carry").alias("_carry"))
        if keys:
            carried = broadcast_if_small(before.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_carry"))
            scanned = scanned.join(carried, [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys], "left").drop(*[f"_b_{k}" for k in keys])
        else:
            scanned = scanned.withColumn("_carry", F.lit(before.first()["_carry"]).cast("long"))
        together = F.col(out) + F.coalesce("_carry", F.lit(0)) if how == "sum" else F.greatest(out, "_carry")
        scanned = scanned.withColumn(out, together).drop("_carry")
    write_batch_delta(ends.coalesce(1) if not keys else ends, batch_id, path)
    return scanned
