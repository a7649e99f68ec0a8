"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text is described by how it is written, not by its topic: pairs of bytes, runs of letter classes
(capitals, digits, punctuation) and repeated words. Labelled documents span a latent space; every
document is compared with all of their vectors in blocks and takes the similarity-weighted vote of
the nearest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.texts import fold, labelled_sample, load_documents, load_labels

PAIR_BINS, RUN_BINS = 1024, 1024
FEATURES = PAIR_BINS + RUN_BINS + 2
# Rare features next to the thousands of byte pairs of a text: counted this many times.
RUN_WEIGHT = 4
BLOCK = 256


def letter_classes() -> np.ndarray:
    """Class of each byte: lower case and beyond ASCII, upper case, digit, space; punctuation by character."""
    classes = np.arange(256, dtype=np.uint32) + 4
    for k, members in enumerate((range(0x80, 0x100), range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1),
                                 range(ord("0"), ord("9") + 1), (*range(0x09, 0x0E), 0x20))):
        classes[list(members)] = max(k - 1, 0)
    return classes


CLASSES = letter_classes()


def features(text: str | None) -> np.ndarray:
    """Counts of hashed byte pairs, hashed triples of letter-class runs, and repeated words."""
    counts = np.zeros(FEATURES, np.float32)
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(data) > 1:
        pairs = (data[:-1].astype(np.uint32) << 8 | data[1:]) * np.uint32(0x9E3779B1)
        counts[:PAIR_BINS] = np.bincount(pairs >> 22, minlength=PAIR_BINS)
        runs = CLASSES[data]
        runs = runs[np.flatnonzero(np.diff(runs, prepend=np.uint32(999)))]
        triples = (runs[:-2] * np.uint32(67_600) + runs[1:-1] * np.uint32(260) + runs[2:]) * np.uint32(0x9E3779B1)
        counts[PAIR_BINS:-2] = np.bincount(triples >> 22, minlength=RUN_BINS) * RUN_WEIGHT
    words = (text or "").split()
    counts[-2] = RUN_WEIGHT * sum(map(str.__eq__, words, words[1:]))
    counts[-1] = RUN_WEIGHT * (len(words) - len(set(words)))
    return counts


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class VotingModel:
    """Feature weights, the latent space's axes, and the labelled vectors that vote."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        return unit(unit(shares * self.weights) @ self.axes)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by the fourth power of their
        cosine. Texts without any features are like nothing and take the labels' overall share."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.embed(counts) @ self.vectors.T
        near = np.argpartition(-cosines, min(self.neighbours, len(self.labels)) - 1, axis=1)[:, : self.neighbours]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(float) ** 4
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-300), self.labels.mean())


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = 4000,
        dimensions: int = 32, neighbours: int = 5) -> VotingModel:
    """Learn from at most ``max_labelled`` labelled documents (drawn by a hash of their id). That bounds
    what reaches the driver and what is broadcast: 8 KB and 128 bytes a labelled document.
    ``labels`` holds doc_id and ``label`` (1: good); without any usable label every score is 0.5."""

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes(), na_action=None)

    rows = labelled_sample(docs, labels, label, max_labelled).select("doc_id", counted("text"), "label").collect()
    rows.sort(key=lambda r: r[0])
    counts = np.frombuffer(b"".join(bytes(r[1]) for r in rows), np.float32).reshape(-1, FEATURES)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = VotingModel(weights, np.eye(FEATURES, dtype=np.float32), counts[:0], np.array([r[2] for r in rows], float), neighbours)
    if not rows:
        return model
    shares = unit(np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * weights)
    axes = np.linalg.eigh(shares.T @ shares)[1][:, ::-1][:, :dimensions].astype(np.float32)
    return VotingModel(weights, axes, unit(shares @ axes), model.labels, neighbours)


def scorer(spark: SparkSession, model: VotingModel) -> Callable[[Column], Column]:
    """A function from a text column to its score, 0 to 1. Null texts score as empty ones."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            votes = [shared.value.vote(np.stack([features(t) for t in texts[i : i + BLOCK]])) for i in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate(votes) if votes else np.zeros(0))

    return score


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of the fit."""
    docs, held_out = load_documents(spark, sf_dir), fold(F.col("doc_id"), 3) == 1
    score = scorer(spark, fit(docs, load_labels(spark, sf_dir).where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
