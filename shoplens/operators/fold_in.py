"""Factors for users who arrived after training, from their ratings and the model's item factors."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_negative_minimum(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Per row, the non-negative x that minimises ``x·a·x - 2·b·x``, by coordinate descent over all rows at once.

    ``a`` holds a positive definite matrix per row.
    """
    x = np.zeros_like(b)
    for _ in range(rounds):
        before = x.copy()
        for i in range(b.shape[1]):
            x[:, i] = np.maximum(0, x[:, i] + (b[:, i] - (a[:, i] * x).sum(1)) / a[:, i, i])
        if np.abs(x - before).max(initial=0) <= 1e-9 * (1 + np.abs(x).max(initial=0)):
            break
    return x


def fold_in(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, rank: int, reg: float) -> DataFrame:
    """Non-negative factors of users without any: ``user_idx, n_ratings, features``.

    Solves each user's side of the factorisation with the items held fixed,
    regularised by ``reg`` times the user's number of ratings. Ratings enter as
    sums of products, combined on every task before the shuffle, so a user with
    very many ratings costs no more than another. Ratings of items without
    factors do not count.
    """
    known = user_factors.select(F.col("id").alias("user_idx"))
    items = item_factors.select(F.col("id").alias("item_idx"), F.col("features").cast("array<double>").alias("v"))
    rated = ratings.join(known, "user_idx", "left_anti").join(items, "item_idx")
    upper = list(combinations_with_replacement(range(rank), 2))
    sums = rated.groupBy("user_idx").agg(
        F.count("*").alias("n_ratings"),
        F.array(*(F.sum(F.col("v")[i] * F.col("v")[j]) for i, j in upper)).alias("products"),
        F.array(*(F.sum(F.col("rating").cast("double") * F.col("v")[i]) for i in range(rank))).alias("target"))

    @F.pandas_udf("array<float>")
    def solve(n: pd.Series, products: pd.Series, target: pd.Series) -> pd.Series:
        a = np.zeros((len(n), rank, rank))
        if len(n):
            i, j = np.array(upper).T
            a[:, i, j] = a[:, j, i] = np.vstack(products)
        a[:, range(rank), range(rank)] += reg * n.to_numpy(float)[:, None]
        return pd.Series(list(non_negative_minimum(a, np.vstack(target) if len(n) else np.zeros((0, rank))).astype(np.float32)))

    return sums.select("user_idx", "n_ratings", solve("n_ratings", "products", "target").alias("features"))
