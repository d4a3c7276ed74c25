"""Buyer statistics as they stood at an earlier time.

Every load that changes what a review says is turned into a change of its
product's totals. Totals at a time are running sums of these changes. They are
formed per product and day first, so a very popular product is spread over as
many tasks as its reviews have days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reviews import review_problem

TOTALS = ("n", "stars", "helpful", "verified")
DAY = 24 * 3600 * 1_000_000


def stat_changes(reviews: DataFrame) -> DataFrame:
    """What each load changed in a product's totals: ``item_id, at`` and one column per total.

    ``reviews`` holds raw review versions. A version counts from its ``loaded_at``
    until a higher one is loaded; one that arrives after a higher one never does.
    """
    says = F.when(review_problem().isNull(), F.struct(
        "item_id", F.lit(1).cast("bigint").alias("n"), F.col("rating").alias("stars"),
        F.coalesce("helpful_votes", F.lit(0)).cast("bigint").alias("helpful"),
        F.coalesce("verified", F.lit(False)).cast("bigint").alias("verified")))
    loads = reviews.groupBy("review_id", F.unix_micros("loaded_at").alias("at")).agg(
        F.max("version").alias("version"), F.max_by(F.struct(says.alias("says")), "version")["says"].alias("says"))
    earlier = Window.partitionBy("review_id").orderBy("at")
    before = F.max("version").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    newest = loads.withColumn("before", before).where("before IS NULL OR version > before")
    steps = newest.withColumn("said", F.lag("says").over(earlier))
    taken = F.struct(F.col("said.item_id").alias("item_id"), *((-F.col(f"said.{t}")).alias(t) for t in TOTALS))
    both = steps.select("at", F.explode(F.array("says", taken)).alias("change")).where("change.item_id IS NOT NULL")
    return both.groupBy("change.item_id", "at").agg(*(F.sum(f"change.{t}").alias(t) for t in TOTALS))


def stats_at(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """``rows`` (``request_id, item_id, rank, requested_at``) with the item's buyer statistics at that time.

    All four are null when the item had no valid review by then.
    """
    asked = rows.select("item_id", F.unix_micros("requested_at").alias("at"), "request_id", "rank")
    points = stat_changes(reviews).unionByName(asked, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / DAY))
    days = points.groupBy("item_id", "day").agg(*(F.sum(t).alias(t) for t in TOTALS))
    past = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("item_id", "day", *(F.coalesce(F.sum(t).over(past), F.lit(0)).alias(f"{t}_before") for t in TOTALS))
    today = Window.partitionBy("item_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = points.select("*", *(F.coalesce(F.sum(t).over(today), F.lit(0)).alias(f"{t}_today") for t in TOTALS))
    n, stars, helpful, verified = (F.col(f"{t}_before") + F.col(f"{t}_today") for t in TOTALS)
    known = n > 0
    return running.where("request_id IS NOT NULL").join(opening, ["item_id", "day"]).select(
        "request_id", "item_id", "rank", F.when(known, stars / n).alias("avg_rating"), F.when(known, n).alias("review_count"),
        F.when(known, helpful).alias("total_helpful_votes"), F.when(known, verified / n).alias("verified_purchase_ratio"))
