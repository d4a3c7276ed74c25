"""Rings of accounts that review mostly the same products at the same time.

Two accounts are linked when they share at least half of the products of each.
So a linked pair must already meet among the rarer products of both, and only
accounts that do are compared in full: very popular products, which nearly
everybody reviews, lead to no comparisons of their own but count when links are
decided. Accounts with few products must meet on two of their rarer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graph import connected

#: Reviews of a product count as simultaneous up to this many microseconds apart.
SPAN = 30 * 24 * 3600 * 1_000_000
#: Accounts with up to this many products meet by pairs of products, those with over half as many by single ones.
FEW = 12


def _visits(reviews: DataFrame) -> DataFrame:
    """One row per account and product: ``user_id, item_id, times``, the number ``n`` of the account's products and
    the ``place`` of this one among them, rarest first."""
    visits = (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id", "item_id")
              .agg(F.collect_set(F.unix_micros("reviewed_at")).alias("times")).checkpoint())
    users = visits.groupBy("user_id").agg(F.count("*").alias("n")).where("n > 1")
    items = visits.groupBy("item_id").agg(F.count("*").alias("n_users"))
    order = Window.partitionBy("user_id").orderBy("n_users", "item_id")
    return visits.join(users, "user_id").join(items, "item_id").select(
        "user_id", "item_id", "times", "n", F.row_number().over(order).alias("place"))


def _meeting_points(visits: DataFrame) -> DataFrame:
    """Keys that every two linked accounts have in common: ``user_id, n, key``.

    An account with ``n`` products shares at least ``t = max(2, n / 2)`` of them
    with a linked one, so at least one of the ``n - t + 1`` rarest and two of the
    ``n - t + 2`` rarest. Time is cut into spans, and a review counts in its own
    and the next, so two simultaneous ones have a span in common.
    """
    spans = F.expr(f"array_distinct(flatten(transform(times, t -> array(t div {SPAN}, t div {SPAN} + 1))))")
    rare = visits.withColumn("rest", F.col("n") - F.greatest(F.lit(2), F.ceil(F.col("n") / 2))).withColumn("spans", spans)
    single = rare.where((F.col("n") > FEW // 2) & (F.col("place") <= F.col("rest") + 1)).select(
        "user_id", "n", F.explode("spans").alias("span"), "item_id").select("user_id", "n", F.xxhash64("item_id", "span").alias("key"))
    lists = rare.where((F.col("n") <= FEW) & (F.col("place") <= F.col("rest") + 2)).groupBy("user_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("place", "item_id", "spans"))).alias("items"))
    double = lists.select("user_id", "n", F.explode(F.expr(
        "flatten(transform(items, (x, i) -> flatten(transform(slice(items, i + 2, size(items)), "
        "y -> transform(x.spans, s -> xxhash64(x.item_id, y.item_id, s))))))")).alias("key"))
    return single.unionByName(double).distinct()


def links(reviews: DataFrame) -> DataFrame:
    """Pairs of accounts that meet on at least two products and half of the products of each: ``a, b`` with a < b."""
    visits = _visits(reviews).checkpoint()
    keys = _meeting_points(visits)
    left, right = (keys.select("key", F.col("user_id").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    met = left.join(right, "key").where("a < b AND n_a <= 2 * n_b AND n_b <= 2 * n_a").select("a", "b", "n_a", "n_b").distinct()
    own, other = (visits.select(F.col("user_id").alias(x), "item_id", F.col("times").alias(f"times_{x}")) for x in "ab")
    together = F.expr(f"exists(times_a, s -> exists(times_b, t -> abs(s - t) <= {SPAN}))")
    common = met.join(own, "a").join(other, ["b", "item_id"]).where(together).groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("m"))
    return common.where("m >= 2 AND 2 * m >= n_a AND 2 * m >= n_b").select("a", "b")


def review_rings(reviews: DataFrame) -> DataFrame:
    """Accounts with a link and the ring that links connect them to: ``user_id, ring_id, n_members, n_links``.

    ``reviews`` holds the current valid reviews. A ring is named after its lowest ``user_id``.
    """
    found = links(reviews).checkpoint()
    own = found.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count("*").alias("n_links"))
    rings = connected(found).select(F.col("node").alias("user_id"), F.col("root").alias("ring_id"))
    sizes = rings.groupBy("ring_id").agg(F.count("*").alias("n_members"))
    return rings.join(sizes, "ring_id").join(own, "user_id").select("user_id", "ring_id", "n_members", "n_links")
