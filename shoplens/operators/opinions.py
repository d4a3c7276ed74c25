"""How buyers who write about a product's feature rate the product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.text import feature_tags

#: In running text "anc" must be a word of its own: reviews are full of "balance" and "chance".
REVIEW_PATTERNS = tuple((tag, "|".join(r"\banc\b" if p == "anc" else p for p in pattern.split("|")))
                        for tag, pattern in config.FEATURE_PATTERNS)


def feature_opinions(reviews: DataFrame, stats: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per product and tag that its reviews mention: ``n_reviews, avg_rating, rating_gap, claimed``.

    ``reviews`` holds current valid reviews, ``stats`` the ``avg_rating`` of each
    product, ``annotations`` its ``key_features``. The gap is to the product's
    mean rating; ``claimed`` tells whether the product's own text has the tag.
    """
    mentions = reviews.select("item_id", "rating", F.explode(feature_tags("title", "body", REVIEW_PATTERNS)).alias("tag"))
    found = mentions.groupBy("item_id", "tag").agg(F.count("*").alias("n_reviews"), F.avg("rating").alias("avg_rating"))
    usual = stats.select("item_id", F.col("avg_rating").alias("usual"))
    tags = annotations.select("item_id", "key_features")
    return found.join(usual, "item_id").join(tags, "item_id", "left").select(
        "item_id", "tag", "n_reviews", "avg_rating", F.round(F.col("avg_rating") - F.col("usual"), 9).alias("rating_gap"),
        F.coalesce(F.array_contains("key_features", F.col("tag")), F.lit(False)).alias("claimed"))
