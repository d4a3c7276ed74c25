"""Results that are relevant but not near-copies of each other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_apart(ranks: np.ndarray, scores: np.ndarray, vectors: np.ndarray, k: int, relevance: float) -> list[tuple[int, float | None]]:
    """Greedy choice of ``k`` rows: ``(row, closest)``, starting from rank 1; ties go to the earlier row."""
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    picked, closest = [(int(ranks.argmin()), None)], np.full(len(x), -np.inf)
    while len(picked) < min(k, len(x)):
        last = picked[-1][0]
        closest = np.maximum(closest, x @ x[last])
        value = np.round(relevance * scores - (1 - relevance) * closest, 9)
        value[[row for row, _ in picked]] = -np.inf
        best = int(value.argmax())
        picked.append((best, float(closest[best])))
    return picked


def diverse_results(candidates: DataFrame, index: DataFrame, k: int = 10, relevance: float = 0.7) -> DataFrame:
    """Up to ``k`` candidates per request, each far from those before it.

    ``request_id, rank, item_id, title, candidate_rank, semantic_score, closest``.
    Every pick weighs ``relevance`` times its score against the rest times its
    cosine with the closest item already picked. A request's candidates are few
    (what retrieval keeps), so they are handled as one row.
    """
    rows = candidates.join(index.select("item_id", "embedding"), "item_id").groupBy("request_id").agg(F.sort_array(
        F.collect_list(F.struct("item_id", "title", "rank", "semantic_score", "embedding"))).alias("found"))

    @F.pandas_udf("array<struct<row:int,closest:double>>")
    def pick(ranks: pd.Series, scores: pd.Series, vectors: pd.Series) -> pd.Series:
        return pd.Series([[{"row": row, "closest": closest} for row, closest in pick_apart(
            np.asarray(r), np.asarray(s), np.array(list(v), np.float64), k, relevance)] for r, s, v in zip(ranks, scores, vectors, strict=True)])

    picked = rows.withColumn("picked", pick("found.rank", "found.semantic_score", "found.embedding"))
    one = picked.select("request_id", "found", F.posexplode("picked").alias("at", "pick")).withColumn("item", F.expr("found[pick.row]"))
    return one.select("request_id", (F.col("at") + 1).alias("rank"), "item.item_id", "item.title",
                      F.col("item.rank").alias("candidate_rank"), "item.semantic_score", "pick.closest")
