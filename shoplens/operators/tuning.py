"""Choosing settings by held-out ratings: the blend weights and the factor model's rank and regularisation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import AlsParams
from .collaborative import holdout_rmse, train_als


def tune_blend(ranked: DataFrame, liked: DataFrame, usual: float = 0.7, steps: int = 10, top: int = 10) -> DataFrame:
    """How high each weight of relevance ranks liked products: ``alpha, n_requests, mrr, hit_share, chosen``.

    ``ranked`` holds ``request_id, user_id, item_id, semantic_norm, als_norm``,
    ``liked`` the ``user_id, item_id`` to rank high. Only requests with such a
    row are ranked again, for all weights at once. The highest mean reciprocal
    rank wins, ties go to the weight nearest ``usual``, then to the higher one.
    """
    marked = ranked.join(liked.select("user_id", "item_id", F.lit(True).alias("liked")), ["user_id", "item_id"], "left")
    asked = marked.where("liked").select("request_id").distinct()
    weights = F.explode(F.array(*(F.lit(n / steps) for n in range(steps + 1)))).alias("alpha")
    rows = marked.join(asked, "request_id", "left_semi").select("request_id", "item_id", "liked", "semantic_norm", "als_norm", weights)
    score = F.col("alpha") * F.col("semantic_norm") + (1 - F.col("alpha")) * F.col("als_norm")
    order = Window.partitionBy("request_id", "alpha").orderBy(score.desc(), "item_id")
    first = (rows.withColumn("rank", F.row_number().over(order)).where("liked")
             .groupBy("request_id", "alpha").agg(F.min("rank").alias("rank")))
    found = first.groupBy("alpha").agg(F.count("*").alias("n"), F.avg(1 / F.col("rank")).alias("mrr"),
                                       F.avg((F.col("rank") <= top).cast("double")).alias("hit_share"))
    every = ranked.sparkSession.createDataFrame([(n / steps,) for n in range(steps + 1)], "alpha double")
    # Eleven rows; means are compared on twelve decimals, as the order of summing changes the last bits.
    best = Window.orderBy(F.round("mrr", 12).desc_nulls_last(), F.round(F.abs(F.col("alpha") - usual), 9), F.desc("alpha"))
    return every.join(found, "alpha", "left").select(
        "alpha", F.coalesce("n", F.lit(0).cast("bigint")).alias("n_requests"), "mrr", "hit_share",
        (F.row_number().over(best) == 1).alias("chosen"))


def tune_factors(split: DataFrame, params: AlsParams, ranks: Iterable[int], regs: Iterable[float],
                 model_of: Callable[[AlsParams], object] | None = None) -> tuple[DataFrame, AlsParams]:
    """Error on the held-out ratings for every setting, and the setting with the lowest.

    ``rank, reg, n_scored, rmse, baseline_rmse, chosen``. ``split`` holds the
    ratings marked 'train' or 'test'. Ties go to the lower rank, then to the
    stronger regularisation. ``model_of`` may return a model that is already
    trained with a setting, or None.
    """
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    rows = []
    for rank in ranks:
        for reg in regs:
            setting = replace(params, rank=rank, reg=reg)
            model = (model_of and model_of(setting)) or train_als(train, setting)
            rows.append((rank, reg, *holdout_rmse(model, train, test).first()))
    best = min(rows, key=lambda r: (r[3] is None, r[3], r[0], -r[1]))
    table = split.sparkSession.createDataFrame(
        [(*r, r is best) for r in rows], "rank int, reg double, n_scored bigint, rmse double, baseline_rmse double, chosen boolean")
    return table, replace(params, rank=best[0], reg=best[1])
