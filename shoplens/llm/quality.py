"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document is labelled. Every
passage is encoded from its make-up (shares of character classes and of each
punctuation mark, repeated words, word length); gated attention learns which
passages decide the label, and the attention-weighted representation of the
document is scored. One junk passage can so mark a long text.

Null and empty texts are one empty passage. Repeated rows score alike. With
labels of one class only, or none, every score is near that class, or 0.5.
Very long texts are scored whole, with about 30 bytes of memory for each of their bytes.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import drawn_texts, fold, table

#: Bytes of a passage.
PASSAGE = 1000
#: Character classes: control, space, digit, upper, lower, beyond ASCII, then every punctuation mark.
_CLASS = np.zeros(256, np.int64)
_CLASS[[9, 10, 13, 32]] = 1
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 2, 3, 4, 5
_CLASS[list(string.punctuation.encode())] = np.arange(6, 6 + len(string.punctuation))
CLASSES = int(_CLASS.max()) + 1
FEATURES = CLASSES + 3


@dataclass(frozen=True)
class QualityParams:
    """``rows_per_class`` bounds the labelled documents the model is fitted on."""
    rows_per_class: int = 2500
    width: int = 24
    gate: int = 16
    steps: int = 400
    rate: float = 0.01
    l2: float = 1e-4
    threshold: float = 0.3


def encode(text: str | None) -> np.ndarray:
    """One row of features per passage of the text."""
    raw = np.frombuffer((text or " ").encode("utf-8", "replace"), np.uint8)
    n = -(-len(raw) // PASSAGE)
    kinds, where = _CLASS[raw], np.arange(len(raw)) // PASSAGE
    shares = np.bincount(where * CLASSES + kinds, minlength=n * CLASSES).reshape(n, CLASSES)
    shares = np.sqrt(shares / shares.sum(1, keepdims=True))
    # A word is told from the next by its length and the sum of its mixed bytes.
    ends = np.append(np.flatnonzero(kinds == 1), len(raw))
    sums = np.append(0, np.cumsum(np.where(kinds == 1, 0, (raw.astype(np.int64) * 2654435761) % 1000003)))[ends]
    lengths, marks = np.diff(ends, prepend=-1) - 1, np.diff(sums, prepend=0)
    at = np.minimum(ends, len(raw) - 1) // PASSAGE
    again = np.append(False, (marks[1:] == marks[:-1]) & (lengths[1:] == lengths[:-1]) & (lengths[1:] > 0))
    words = np.maximum(np.bincount(at, minlength=n), 1)
    extra = [np.bincount(at, weights=again, minlength=n) / words,
             np.minimum(np.bincount(at, weights=lengths, minlength=n) / words, 50) / 10,
             np.minimum(words / (PASSAGE / 6), 2)]
    return np.column_stack([shares, *extra]).astype(np.float32)


def _forward(x: np.ndarray, starts: np.ndarray, doc: np.ndarray, p: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Hidden passages, gates, attention weights and document scores."""
    h = np.tanh(x @ p["W"] + p["b"])
    t, s = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
    e = (t * s) @ p["a"]
    e = np.exp(e - np.maximum.reduceat(e, starts)[doc])
    weight = e / np.add.reduceat(e, starts)[doc]
    z = np.add.reduceat(weight[:, None] * h, starts)
    score = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))
    return {"h": h, "t": t, "s": s, "weight": weight, "z": z, "score": score}


def train(x: np.ndarray, sizes: np.ndarray, y: np.ndarray, params: QualityParams) -> dict[str, np.ndarray]:
    """Fit the model on passages ``x``, of which ``sizes`` belong to each document labelled ``y``."""
    rng, k, g = np.random.default_rng(11), params.width, params.gate
    mean, scale = x.mean(0), x.std(0) + 0.02
    x = (x - mean) / scale
    starts, doc = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    p = {"W": rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], k)), "b": np.zeros(k), "V": rng.normal(0, k**-0.5, (k, g)),
         "U": rng.normal(0, k**-0.5, (k, g)), "a": rng.normal(0, g**-0.5, g), "c": rng.normal(0, k**-0.5, k),
         "d": np.zeros(())}
    m, v = ({n: np.zeros_like(w) for n, w in p.items()} for _ in range(2))
    for step in range(1, params.steps + 1):
        f = _forward(x, starts, doc, p)
        err = (f["score"] - y) / len(y)
        dz = err[:, None] * p["c"]
        dh = f["weight"][:, None] * dz[doc]
        de = f["weight"] * ((f["h"] - f["z"][doc]) * dz[doc]).sum(1)
        dt = de[:, None] * p["a"] * f["s"] * (1 - f["t"] ** 2)
        ds = de[:, None] * p["a"] * f["t"] * f["s"] * (1 - f["s"])
        dh += dt @ p["V"].T + ds @ p["U"].T
        dx = dh * (1 - f["h"] ** 2)
        grad = {"W": x.T @ dx, "b": dx.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ ds,
                "a": (de[:, None] * f["t"] * f["s"]).sum(0), "c": f["z"].T @ err, "d": err.sum()}
        for n in p:
            d = grad[n] + params.l2 * p[n]
            m[n], v[n] = 0.9 * m[n] + 0.1 * d, 0.999 * v[n] + 0.001 * d * d
            p[n] = p[n] - params.rate * (m[n] / (1 - 0.9**step)) / (np.sqrt(v[n] / (1 - 0.999**step)) + 1e-8)
    return p | {"mean": mean, "scale": scale}


def fit(sample: DataFrame, params: QualityParams = QualityParams()) -> dict[str, np.ndarray] | None:
    """Fit on a bounded table of ``text`` and ``label``; None when it is empty."""
    @F.pandas_udf("array<float>")
    def passages(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(t).ravel() for t in texts])

    got = sample.select(passages("text").alias("x"), "label").toArrow()
    if not got.num_rows:
        return None
    x = got["x"].combine_chunks()
    return train(x.flatten().to_numpy().reshape(-1, FEATURES).astype(float),
                 x.value_lengths().to_numpy() // FEATURES, got["label"].to_numpy().astype(float), params)


def scorer(spark: SparkSession, model: dict[str, np.ndarray] | None) -> Callable[[Column | str], Column]:
    """A column function that scores whole texts from 0 (junk) to 1 (good)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        p = shared.value
        for texts in batches:
            out = np.full(len(texts), 0.5)
            for i, text in enumerate(texts if p else ()):
                x = (encode(text) - p["mean"]) / p["scale"]
                out[i] = _forward(x, np.zeros(1, np.int64), np.zeros(len(x), np.int64), p)["score"][0]
            yield pd.Series(out)

    return score


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    Used to keep readable texts for training. Labels of the held-out fold (id
    hash modulo 5 equal to 0) are never learned from.
    """
    params, held_out = QualityParams(), fold(F.col("doc_id"), 5) == 0
    docs = table(spark, base_dir, "documents")
    known = table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = scorer(spark, fit(drawn_texts(docs, known, params.rows_per_class), params))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= params.threshold).cast("int")))
