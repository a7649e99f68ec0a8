"""Toxicity by multiple-instance learning: labels belong to documents, offence to single sentences.

A sentence is toxic with the logistic probability of its words' weights; a document is toxic unless
all its sentences are clean (noisy-or). The weights are trained through that formula from document
labels alone, so the same model afterwards tells which sentences offend.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.bpe import Remembered
from logweave.llm.texts import fold, labelled_sample, load_documents, load_labels
from logweave.session import cut_lineage

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
STEM_CHARS = (4, 5)
SUSPICIOUS = 0.2


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a word without its punctuation and, for longer words, of its first letters."""
    word = "".join(filter(str.isalnum, word))
    if not word:
        return ()
    return (zlib.crc32(word.encode()), *(zlib.crc32(b"<" + word[:n].encode()) for n in STEM_CHARS if len(word) > n))


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of the features it holds."""

    bias: float
    weights: dict[int, float]

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))


def document_features(docs: DataFrame) -> DataFrame:
    """doc_id, label and the distinct hashed features of each text."""

    @F.pandas_udf("array<long>")
    def distinct(texts: pd.Series) -> pd.Series:
        known = Remembered(word_features, 300_000)
        return pd.Series([np.array(sorted({f for w in set((t or "").lower().split()) for f in known[w]}), np.int64) for t in texts], dtype=object)

    return docs.select("doc_id", "label", distinct("text").alias("features"))


def telling_features(docs: DataFrame, least: float) -> list[int]:
    """The features whose share of toxic documents lies at least ``least`` standard errors above the overall
    share. The labelled documents are few by construction, and so are their features."""
    share = docs.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    found = (document_features(docs).select("label", F.explode("features").alias("feature")).groupBy("feature")
             .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where("toxic >= 2"))
    excess = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    return [r[0] for r in found.where(excess >= least).orderBy(excess.desc(), "feature").select("feature").collect()]


def train(bags: list[tuple[int, list[list[int]], int]], size: int, steps: int = 400, penalty: float = 0.02) -> tuple[float, np.ndarray]:
    """Fit bias and weights to (sentences without features, feature indices of each other sentence, label).

    Gradient descent with per-weight steps (Adam) on the noisy-or log-likelihood plus a ridge penalty.
    One offending sentence explains a document's label, and then teaches nothing about the others, so
    every step leaves out a random half of the sentences."""
    plain = np.array([b[0] for b in bags], float)
    label = np.array([b[2] for b in bags], float)
    sentences = [(d, s) for d, b in enumerate(bags) for s in b[1]]
    owner = np.array([d for d, _ in sentences], np.int64)
    member = np.repeat(np.arange(len(sentences)), [len(s) for _, s in sentences]).astype(np.int64)
    feature = np.array([f for _, s in sentences for f in s], np.int64)
    w = np.zeros(size + 1)  # the last is the bias
    w[-1] = -6.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    draw = np.random.default_rng(0)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(w[-1] + np.bincount(member, w[feature], len(sentences)), -30, 15)))
        p0 = 1 / (1 + np.exp(-np.clip(w[-1], -30, 15)))
        p *= draw.random(len(p)) < 0.5
        clean = np.bincount(owner, np.log1p(-p), len(bags)) + plain * np.log1p(-p0)
        pull = 1 - label / np.maximum(-np.expm1(clean), 1e-9)  # per document: how far its sentences should fall
        pull[(label == 1) & (np.bincount(owner, p, len(bags)) == 0)] = 0  # nothing is left that could explain the label
        slope = p * pull[owner]
        g = np.append(np.bincount(feature, slope[member], size), slope.sum() + (plain * p0 * pull).sum()) / len(bags)
        g[:-1] += penalty * w[:-1] / len(bags)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w -= 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return float(w[-1]), w[:-1]


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_labelled: int = 20_000, least_excess: float = 2.0) -> SentenceModel:
    """Learn from at most ``max_labelled`` labelled documents (drawn by a hash of their id); only the features that
    stand out in toxic ones by ``least_excess`` standard errors, and sentence counts, reach the driver. Without both labels
    present nothing can be learnt and every text counts as clean."""
    sample = cut_lineage(labelled_sample(docs, labels, label, max_labelled))
    chosen = telling_features(sample, least_excess)
    index = {f: i for i, f in enumerate(chosen)}

    @F.pandas_udf("plain int, sizes array<int>, features array<int>")
    def bags(texts: pd.Series) -> pd.DataFrame:
        known = Remembered(lambda w: tuple(index[f] for f in word_features(w) if f in index), 300_000)
        rows = []
        for t in texts:
            sentences = [{f for w in s.split() for f in known[w]} for s in SENTENCE.findall((t or "").lower())]
            held = [sorted(s) for s in sentences if s]
            rows.append((len(sentences) - len(held), [len(s) for s in held], [f for s in held for f in s]))
        return pd.DataFrame(rows, columns=["plain", "sizes", "features"])

    if not chosen:
        return SentenceModel(-12.0, {})
    made = []
    for doc_id, label_, bag in sorted(sample.select("doc_id", "label", bags("text")).collect(), key=lambda r: r[0]):
        ends = np.cumsum([0, *bag["sizes"]])
        made.append((bag["plain"], [bag["features"][a:b] for a, b in zip(ends, ends[1:])], label_))
    bias, weights = train(made, len(chosen))
    return SentenceModel(bias, {f: float(w) for f, w in zip(chosen, weights) if abs(w) > 1e-3})


def scorer(spark: SparkSession, model: SentenceModel) -> Callable[[Column], Column]:
    """A function from a text column to struct(score, starts, ends): the chance that some sentence is
    toxic, and where in the text the sentences of 0.5 and more lie. Sentences with a chance under SUSPICIOUS count
    nothing, so a text isn't toxic for being long. Null and empty texts score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, starts array<int>, ends array<int>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bias = shared.value.bias
        known = Remembered(shared.value.word_weight, 400_000)
        suspicious = math.log(SUSPICIOUS / (1 - SUSPICIOUS)) - bias
        for texts in batches:
            rows = []
            for t in texts:
                toxic, starts, ends = 0.0, [], []
                for s in SENTENCE.finditer(t or ""):
                    odds = sum(map(known.__getitem__, set(s[0].lower().split())))
                    if odds >= suspicious:
                        toxic += math.log1p(math.exp(min(bias + odds, 30.0)))  # minus the log of its chance to be clean
                    if bias + odds >= 0:
                        starts.append(s.start())
                        ends.append(s.end())
                rows.append((-math.expm1(-toxic), starts, ends))
            yield pd.DataFrame(rows, columns=["score", "starts", "ends"])

    return score


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; a fifth of the labels is held out of the fit."""
    docs, held_out = load_documents(spark, sf_dir), fold(F.col("doc_id"), 5) == 0
    found = scorer(spark, fit(docs, load_labels(spark, sf_dir).where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), found(F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    F.col("found.starts").alias("sentence_starts"), F.col("found.ends").alias("sentence_ends")))
