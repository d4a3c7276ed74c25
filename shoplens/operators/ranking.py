"""Per-request score normalisation, blending and ranking.

Every statistic is taken per request with a window partitioned by
``request_id``; a request holds at most the retrieved candidates (100 by
default), so no window partition is large, and requests spread evenly over
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import BlendWeights


def _w(by: str):
    return Window.partitionBy(by)


def minmax_norm(col: str, by: str = "request_id") -> Column:
    """``(x - min) / (max - min)`` over the request; 0 for all when ``max = min``."""
    x = F.col(col).cast("double")
    lo = F.min(x).over(_w(by))
    hi = F.max(x).over(_w(by))
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def minmax_norm_eps(col: str, by: str = "request_id", eps: float = 1e-9) -> Column:
    """``(x - min) / ((max - min) + eps)`` over the request: in [0, 1), 0 when all equal."""
    x = F.col(col).cast("double")
    lo = F.min(x).over(_w(by))
    hi = F.max(x).over(_w(by))
    return (x - lo) / ((hi - lo) + F.lit(eps))


def blend(semantic_norm: str = "semantic_norm", als_norm: str = "als_norm",
          weights: BlendWeights = BlendWeights()) -> Column:
    """``alpha * semantic_norm + beta * als_norm``."""
    return F.lit(weights.alpha) * F.col(semantic_norm) + F.lit(weights.beta) * F.col(als_norm)


def rank_by(df: DataFrame, score: str, by: str = "request_id", item: str = "item_id",
            rank_col: str = "rank") -> DataFrame:
    """Number rows per request by ``score`` descending, ties to the lower item id, from 1."""
    w = Window.partitionBy(by).orderBy(F.col(score).desc(), F.col(item).asc())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, score: str, k: int, by: str = "request_id", item: str = "item_id") -> DataFrame:
    return rank_by(df, score, by, item).filter(F.col("rank") <= k)


def score_ranges(candidates: DataFrame, by: str = "request_id", score: str = "semantic_score") -> DataFrame:
    """Per request: number of candidates and the smallest and largest score."""
    return candidates.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )


def semantic_only_ranking(candidates: DataFrame, weights: BlendWeights = BlendWeights()) -> DataFrame:
    """The blend with a zero collaborative score: ranks follow relevance alone."""
    df = (candidates.select("request_id", "item_id", "title", "semantic_score")
          .withColumn("semantic_norm", minmax_norm("semantic_score"))
          .withColumn("als_norm", F.lit(0.0))
          .withColumn("final_score", blend(weights=weights)))
    df = rank_by(df, "final_score")
    return df.select("request_id", "rank", "item_id", "title", "semantic_score", "semantic_norm", "final_score")


def hybrid_blend(scored: DataFrame, weights: BlendWeights = BlendWeights()) -> DataFrame:
    """Normalise both scores per request, blend them and rank.

    ``scored`` holds ``request_id, item_id, semantic_score, als_score`` and
    any columns to carry along.
    """
    df = (scored.withColumn("semantic_norm", minmax_norm("semantic_score"))
          .withColumn("als_norm", minmax_norm("als_score"))
          .withColumn("final_score", blend(weights=weights)))
    return rank_by(df, "final_score")
