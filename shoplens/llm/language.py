"""Language identification by prediction by partial matching (PPM).

For every language, a context tree holds how often each byte followed each
context of up to three bytes. The code length of a byte is that of its longest
known context; a byte unseen there pays the escape and falls back to the next
shorter context, down to a uniform one. Statistics are frozen after training,
so the code length of a text is an exact sum of table entries, one per byte,
and the language with the shortest code wins.

Defined results: null texts and texts without a letter are ``und`` with score
0; equal code lengths go to the alphabetically first language; with no
training text at all, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import drawn_texts, fold, table

UNDETERMINED = "und"
#: Context length in bytes.
ORDER = 3
#: Bytes coded at once, so a very long text needs bounded memory.
CHUNK = 1 << 19


@dataclass(frozen=True)
class ContextModel:
    """``cost[node * symbols + symbol]`` holds the bits per language; ``node`` maps three symbols to a context."""
    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    cost: np.ndarray


def _symbols(text: str, lut: np.ndarray) -> np.ndarray:
    return lut[np.frombuffer((" " * ORDER + text.lower()).encode("utf-8", "replace"), np.uint8)]


def _context_costs(grams: np.ndarray, lang: np.ndarray, counts: np.ndarray, size: int, n_lang: int,
                   shorter: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of one order and their cost table (context, symbol, language), escaping to ``shorter``."""
    contexts, row = np.unique(grams // size, return_inverse=True)
    seen = np.zeros((len(contexts), size, n_lang))
    np.add.at(seen, (row, grams % size, lang), counts)
    total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
    below = shorter(contexts)
    with np.errstate(divide="ignore", invalid="ignore"):
        coded = np.where(seen > 0, -np.log2(seen / (total + kinds)), -np.log2(kinds / (total + kinds)) + below)
    return contexts, np.where(total > 0, coded, below)


def fit(texts: list[str], labels: list[str]) -> ContextModel:
    """Count contexts in labelled texts and freeze the code lengths."""
    languages = sorted(set(labels))
    joined = {k: [t for t, x in zip(texts, labels, strict=True) if x == k] for k in languages}
    used = np.zeros(256, bool)
    for parts in joined.values():
        for t in parts:
            used[np.frombuffer((" " + t.lower()).encode("utf-8", "replace"), np.uint8)] = True
    size = int(used.sum()) + 1
    lut = np.zeros(256, np.int64)  # bytes never seen share symbol 0
    lut[used] = np.arange(1, size)
    n_lang = max(len(languages), 1)
    grams, lang, counts = [], [], []
    for k, name in enumerate(languages):
        codes = []
        for t in joined[name]:
            s = _symbols(t, lut)
            codes.append(((s[:-3] * size + s[1:-2]) * size + s[2:-1]) * size + s[3:])
        got, n = np.unique(np.concatenate(codes), return_counts=True)
        grams.append(got)
        counts.append(n)
        lang.append(np.full(len(got), k))
    node = np.zeros(size**ORDER, np.int32)
    costs = [np.full((1, size, n_lang), np.log2(size))]
    if languages:
        g, k, n = np.concatenate(grams), np.concatenate(lang), np.concatenate(counts)
        for order in range(ORDER + 1):
            table_, at, span = np.concatenate(costs), node.copy(), size**order
            contexts, cost = _context_costs(g % (span * size), k, n, size, n_lang, lambda c, t=table_, a=at: t[a[c]])
            node.reshape(-1, span)[:, contexts] = len(table_) + np.arange(len(contexts))
            costs.append(cost)
    return ContextModel(languages, lut, node, np.concatenate(costs).reshape(-1, n_lang).astype(np.float32))


def code_lengths(text: str, lut: np.ndarray, node: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Bits that each language needs for the text."""
    size = round(len(node) ** (1 / ORDER))
    s = _symbols(text, lut)
    total = np.zeros(cost.shape[1])
    for i in range(0, len(s) - ORDER, CHUNK):
        x = s[i:i + CHUNK + ORDER]
        context = (x[:-3] * size + x[1:-2]) * size + x[2:-1]
        total += cost[node[context] * size + x[3:]].sum(0, dtype=np.float64)
    return total


def identifier(spark: SparkSession, model: ContextModel) -> Callable[[Column | str], Column]:
    """A column function giving ``lang`` and ``score``, the language's share of probability."""
    shared = spark.sparkContext.broadcast((model.languages, model.symbol, model.node, model.cost))

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, lut, node, cost = shared.value
        for texts in batches:
            names, scores = [], []
            for text in texts:
                if not languages or not text or not any(map(str.isalpha, text)):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                bits = code_lengths(text, lut, node, cost)
                best = int(bits.argmin())
                names.append(languages[best])
                scores.append(float(1 / np.exp2(-np.minimum(bits - bits[best], 1000)).sum()))
            yield pd.DataFrame({"lang": names, "score": scores})

    return identify


def fitted_identifier(docs: DataFrame, texts_per_language: int = 600):
    """Identifier learned from at most so many texts of each language, outside the held-out fold.

    The held-out fold holds the ids whose hash modulo 4 is 2.
    """
    known = docs.where((fold(F.col("doc_id"), 4) != 2) & F.col("text").isNotNull())
    rows = drawn_texts(docs, known.select("doc_id", F.col("lang").alias("label")), texts_per_language).collect()
    return identifier(docs.sparkSession, fit([r.text for r in rows], [r.label for r in rows]))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``.

    Used to route texts to per-language processing and to drop texts that are
    in no language.
    """
    docs = table(spark, base_dir, "documents")
    got = fitted_identifier(docs)(F.col("text"))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), got.alias("got"))
            .select("doc_id", "held_out", F.col("got.lang").alias("lang_pred"), "got.score"))
