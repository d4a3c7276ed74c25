"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A document's features are the distinct character n-grams of its lower-cased
text. Each is scaled by the log ratio of its document frequencies in toxic and
clean labelled texts; a logistic regression on the scaled features gives the
score. Only the few n-grams with a marked ratio carry weight, so scoring looks
up one table entry per character.

Null and empty texts get the score of a text without known n-grams (the bias).
Repeated rows score alike. When one class has no labelled text, every score is
the share of toxic labels (0 when there are none at all).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import drawn_texts, fit_logistic, fold, small_batches, table

#: Characters hashed at once, so a very long text needs bounded memory.
CHUNK = 1 << 20


@dataclass(frozen=True)
class ToxicityParams:
    """``rows_per_class`` bounds the labelled documents the classifier is fitted on."""
    n: int = 5
    bits: int = 20
    rows_per_class: int = 4000
    min_docs: int = 4
    min_ratio: float = 1.0
    smoothing: float = 0.5
    l2: float = 1e-4
    threshold: float = 0.7


@dataclass(frozen=True)
class NgramModel:
    n: int
    bits: int
    weights: np.ndarray
    bias: float


def ngram_ids(text: str | None, n: int, bits: int) -> Iterator[np.ndarray]:
    """Hashed character n-grams of the lower-cased text, repeats included, in pieces of bounded size."""
    padded = f" {(text or '').lower()} "
    for start in range(0, len(padded), CHUNK):
        codes = np.frombuffer(padded[start:start + CHUNK + n - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        size = len(codes) - n + 1
        if size <= 0:
            continue
        h = codes[:size].astype(np.uint64)
        for i in range(1, n):
            h *= np.uint64(0x9E3779B97F4A7C15)
            h += codes[i:i + size]
        h *= np.uint64(0xD6E8FEB86659FD93)
        yield (h >> np.uint64(64 - bits)).astype(np.int32)


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int32)


def fit(sample: DataFrame, params: ToxicityParams = ToxicityParams()) -> NgramModel:
    """Fit the classifier on a bounded table of ``text`` and ``label``."""
    n, bits = params.n, params.bits

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _distinct(list(ngram_ids(t, n, bits))), na_action=None)

    with small_batches(sample.sparkSession):
        got = sample.select(features("text").alias("f"), "label").toArrow()
    y = got["label"].to_numpy().astype(float)
    lists = got["f"].combine_chunks()
    weights = np.zeros(1 << bits, np.float32)
    if len(y) == 0 or y.min() == y.max():
        share = float(y.mean()) if len(y) else 0.0
        return NgramModel(n, bits, weights, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    cols, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    a, ends = params.smoothing, np.concatenate([[0], sizes.cumsum()])
    toxic, clean = np.zeros(1 << bits), np.zeros(1 << bits)
    for i, label in enumerate(y):  # a text holds each of its n-grams once
        (toxic if label else clean)[cols[ends[i]:ends[i + 1]]] += 1
    ratio = np.log((toxic + a) / (y.sum() + 2 * a)) - np.log((clean + a) / (len(y) - y.sum() + 2 * a))
    kept = np.flatnonzero((toxic + clean >= params.min_docs) & (np.abs(ratio) >= params.min_ratio))
    place = np.full(1 << bits, -1, np.int32)
    place[kept] = np.arange(len(kept))
    use = place[cols] >= 0
    rows = np.repeat(np.arange(len(y), dtype=np.int32), sizes)[use]
    w, bias = fit_logistic(rows, place[cols[use]], ratio[cols[use]], y, len(kept), params.l2)
    weights[kept] = w * ratio[kept]
    return NgramModel(n, bits, weights, bias)


def scorer(spark: SparkSession, model: NgramModel) -> Callable[[Column | str], Column]:
    """A column function that scores texts from 0 (clean) to 1 (toxic)."""
    shared = spark.sparkContext.broadcast((model.n, model.bits, model.weights, model.bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        n, bits, weights, bias = shared.value
        for texts in batches:
            out = np.empty(len(texts))
            for i, text in enumerate(texts):
                marked = [ids[weights[ids] != 0] for ids in ngram_ids(text, n, bits)]
                z = bias + float(weights[_distinct(marked)].sum(dtype=np.float64))
                out[i] = 1 / (1 + np.exp(-min(max(z, -700.0), 700.0)))
            yield pd.Series(out)

    return score


def fitted_scorer(docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()):
    """Scorer learned from labelled documents outside the held-out fold (id hash modulo 3 equal to 1)."""
    seen = labels.where(fold(F.col("doc_id"), 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return scorer(docs.sparkSession, fit(drawn_texts(docs, seen, params.rows_per_class), params))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    Used to find texts to remove or review before training. Labels of the
    held-out fold are never learned from, so they can measure the classifier.
    """
    params = ToxicityParams()
    docs = table(spark, base_dir, "documents")
    score = fitted_scorer(docs, table(spark, base_dir, "labels"), params)
    return (docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= params.threshold).cast("int")))
