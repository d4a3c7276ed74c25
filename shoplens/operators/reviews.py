"""Review operators: current valid reviews, the quarantine, and buyer statistics.

Raw loads repeat rows and carry edits as higher versions. The current version
of a review is its highest version, found with a grouped ``max_by`` (partial
aggregation collapses repeats before the shuffle). Validation happens on the
current version only: an invalid edit removes the review rather than falling
back to an older valid version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx

REVIEW_COLUMNS = ["review_id", "version", "user_id", "item_id", "rating", "title", "body",
                  "helpful_votes", "verified", "reviewed_at", "loaded_at"]


def review_problem(item_id="item_id", rating="rating"):
    """First validation failure of a review row, or null when it is valid."""
    i, r = tx.col_of(item_id), tx.col_of(rating)
    return (F.when(i.isNull(), F.lit("missing_item"))
            .when(r.isNull() | F.isnan(r), F.lit("missing_rating"))
            .when((r < 1) | (r > 5), F.lit("bad_rating")))


def latest_versions(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: its highest version, whatever the arrival order."""
    rest = [c for c in REVIEW_COLUMNS if c != "review_id"]
    latest = F.max_by(F.struct(*rest), F.col("version")).alias("r")
    return reviews.groupBy("review_id").agg(latest).select("review_id", "r.*")


def clean_review_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "review_id", "version", "user_id", "item_id", "rating", "title", "body",
        F.coalesce("helpful_votes", F.lit(0).cast("bigint")).alias("helpful_votes"),
        F.coalesce("verified", F.lit(False)).alias("verified"),
        "reviewed_at", "loaded_at",
    )


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Current valid reviews: highest version per review, kept only when valid."""
    cur = latest_versions(reviews)
    return clean_review_columns(cur.filter(review_problem().isNull()))


def quarantine_reviews(reviews: DataFrame) -> DataFrame:
    """Every distinct failing ``(review_id, version)`` with the first failed check."""
    cols = ["review_id", "version", "item_id", "rating", "loaded_at"]
    return (reviews.select(*cols, review_problem().alias("reason")).filter(F.col("reason").isNotNull())
            .dropDuplicates(["review_id", "version"])
            .select("review_id", "version", "item_id", "rating", "reason", "loaded_at"))


def review_stats(current: DataFrame) -> DataFrame:
    """Per item: mean rating, review count, helpful votes and verified share."""
    return current.groupBy("item_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.sum("helpful_votes").cast("bigint").alias("total_helpful_votes"),
        F.avg(F.col("verified").cast("double")).alias("verified_purchase_ratio"),
    )


def orphan_reviews(current: DataFrame, products: DataFrame) -> DataFrame:
    """Items with valid current reviews but no product row at all."""
    known = products.select("item_id").distinct()
    per_item = current.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("orphan_reviews"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )
    return per_item.join(known, "item_id", "left_anti")


def trust_labels(products: DataFrame, stats: DataFrame) -> DataFrame:
    """Trust label of every catalogue item; items without reviews count as 0 and 0."""
    items = products.select("item_id").distinct()
    s = stats.select("item_id", "avg_rating", "review_count")
    out = items.join(s, "item_id", "left").select(
        "item_id",
        F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
        F.coalesce("review_count", F.lit(0).cast("bigint")).alias("review_count"),
    )
    return out.withColumn("trust_label", tx.trust_label())
