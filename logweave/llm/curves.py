"""Approximate nearest neighbours over shifted space-filling curves.

Vectors are projected on a few random directions, shifted, and ordered along a Hilbert curve, which keeps
most close points close in the order. One curve cuts some neighbours apart, so several are used, each
with its own directions and shift. Each order is cut into key ranges; a query is compared exactly with
the rows of the ranges around its own on every curve, and the best of all curves are merged.

Nearness is the largest inner product, for which long vectors count more. One more coordinate fills every
candidate up to the length of the longest, so that the smallest angle to a query means the largest product.
Were lengths very unequal, it would outweigh all others; so vectors are first parted into bands by length,
each with its own curves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from logweave.llm.blocks import best_per_query, usable_vectors
from logweave.sources.tables import table_path

CELL_BITS = 4
TIE_BITS = 24
# Within a band lengths differ by a factor of two at most, but for the last, which takes all shorter ones.
BANDS = 8
BINS_PER_BAND = 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``cells``, whose coordinates have ``bits`` bits.

    Works on all rows at once, from the coarsest bit down: the coordinates' bits name an orthant, their
    Gray code is its place among the orthants, and the finer bits are turned into that orthant's frame."""
    x = cells.T.astype(np.int64).copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            set_ = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(set_, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(set_, below, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int, dimensions: int) -> np.ndarray:
    """Hilbert keys of unit vectors under a curve's own projection and shift."""
    draw = np.random.default_rng([curve, vectors.shape[1]])
    directions = np.linalg.qr(draw.normal(size=(vectors.shape[1], min(dimensions, vectors.shape[1]))))[0]
    # Projections of unit vectors spread by one over the root of the width; five spreads cover them.
    spread = vectors @ directions * math.sqrt(vectors.shape[1])
    cells = (spread + 2.5 + draw.random(directions.shape[1]) / 2) / 5.5 * (1 << CELL_BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << CELL_BITS) - 1).astype(np.int64), CELL_BITS)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, curves: int = 10, dimensions: int = 8, window: float = 0.1,
            range_rows: int = 1024, batch_queries: int = 8192) -> DataFrame:
    """The ``k`` largest inner products found for every query: query_id, rank, vec_id, score.

    Both tables hold (vec_id, embedding array<double>) without zero vectors. ``window`` is the share of all
    rows that a query meets on each curve; vectors without any structure need about 0.1 on 10 curves for
    a recall over 0.9, clustered ones far less. Of equal vectors only the ``k + 1`` smallest ids can ever be
    returned, so the others are set aside before the search. Ranges hold about ``range_rows`` rows and
    queries come in batches, so no task step grows with the data."""
    copies = W.Window.partitionBy("embedding").orderBy("vec_id")
    candidates = vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    length_bin = F.round(F.log2(length) * BINS_PER_BAND).cast("int")
    bands: list[dict] = []
    for r in sorted(candidates.groupBy(length_bin.alias("bin")).agg(F.count("*").alias("rows"), F.max(length).alias("longest")).collect(), key=lambda r: -r["bin"]):
        if not bands or r["bin"] <= bands[-1]["bin"] - BINS_PER_BAND and len(bands) < BANDS:
            bands.append(r.asDict())
        else:
            bands[-1]["rows"] += r["rows"]
            bands[-1]["longest"] = max(bands[-1]["longest"], r["longest"])
    bands = bands or [{"bin": 0, "rows": 0, "longest": 1.0}]
    band = sum((F.when(length_bin <= b["bin"], 1).otherwise(0) for b in bands[1:]), F.lit(0))
    per_band = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("band") + 1)

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch, longest in batches:
            made = np.zeros((len(batch), curves), np.int64)
            widths = batch.map(len).to_numpy()
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                x = np.stack(batch.iloc[rows].to_numpy())
                missing = np.sqrt(np.maximum(longest.to_numpy()[rows] ** 2 - (x * x).sum(axis=1), 0))
                x = np.column_stack([x, missing])
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                for c in range(curves):
                    made[rows, c] = curve_keys(x, c, dimensions)
            yield pd.Series(list(made), dtype=object)

    def on_curves(df: DataFrame, longest: Column) -> DataFrame:
        """One row per curve; the id's hash behind the key lets equal keys be cut into several ranges."""
        tie = F.pmod(F.xxhash64("vec_id"), F.lit(1 << TIE_BITS))
        return (df.select("vec_id", "embedding", "band", F.posexplode(keys("embedding", longest)).alias("curve", "key"))
                .withColumn("key", F.col("key") * (1 << TIE_BITS) + tie))

    ranges = [max(1, math.ceil(b["rows"] / range_rows)) for b in bands]
    widths = [min(n, 2 * max(1, math.ceil((n * window - 1) / 2)) + 1) for n in ranges]
    batches = max(1, math.ceil(queries.count() / batch_queries))
    ordered = on_curves(candidates.withColumn("band", band), per_band([b["longest"] for b in bands]))
    found = {(b, c): np.zeros(0, np.int64) for b in range(len(bands)) for c in range(curves)}
    cut = {b: np.linspace(0, 1, n + 1)[1:-1].tolist() for b, n in enumerate(ranges) if n > 1}
    if cut:
        borders = [F.percentile_approx(F.when(F.col("band") == b, F.col("key")), cuts, 20 * ranges[b]).alias(str(b)) for b, cuts in cut.items()]
        for r in ordered.groupBy("curve").agg(*borders).collect():  # one number per range and curve
            found |= {(b, r["curve"]): np.array(r[str(b)]) for b in cut}
    shared = vectors.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("int")
    def range_of(band: pd.Series, curve: pd.Series, key: pd.Series) -> pd.Series:
        placed = np.zeros(len(curve), np.int32)
        for (b, c), own in key.groupby([band, curve]).indices.items():
            placed[own] = np.searchsorted(shared.value[b, c], key.to_numpy()[own])
        return pd.Series(placed)

    rows = ordered.select("vec_id", "embedding", "band", "curve", range_of("band", "curve", "key").alias("range"),
                          F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"))
    # At either end of a curve the window moves inward, so that every query meets as many ranges.
    first = F.least(F.greatest(F.col("own") - per_band([w // 2 for w in widths]), F.lit(0)), per_band([n - w for n, w in zip(ranges, widths)]))
    near = F.sequence(first, first + per_band(widths) - 1)
    every_band = queries.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(len(bands) - 1))))
    asked = (on_curves(every_band, F.lit(0.0)).withColumn("own", range_of("band", "curve", "key"))
             .select("vec_id", "embedding", "band", "curve", F.explode(near).alias("range"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(batches)).cast("int").alias("batch")))

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(rows) and len(asked):
            for width in asked["embedding"].map(len).unique():
                own, ask = (x[x["embedding"].map(len) == width] for x in (rows.sort_values("vec_id"), asked))
                if not len(own):
                    continue
                ids, asking = own["vec_id"].to_numpy(), ask["vec_id"].to_numpy()
                scores = np.stack(ask["embedding"].to_numpy()) @ np.stack(own["embedding"].to_numpy()).T
                scores[asking[:, None] == ids[None, :]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                made = pd.DataFrame({"query_id": np.repeat(asking, best.shape[1]), "vec_id": ids[best].ravel(),
                                     "score": np.take_along_axis(scores, best, axis=1).ravel()})
                parts.append(made[made["score"] > -np.inf])
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})

    place = ["band", "curve", "range", "batch"]
    met = rows.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(compare, "query_id long, vec_id long, score double")
    return best_per_query(met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def neighbours_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest found for every twentieth embedding among all others."""
    vectors = usable_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")), nonzero=True)
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
