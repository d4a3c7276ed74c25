"""Catalogue operators: current product versions and what is derived from them.

The export holds several versions per item and whole repeated rows. The
current version is the row with the greatest ``updated_at``; it is found with
a grouped ``max_by``, which Spark aggregates partially on each task before the
shuffle, so a heavily repeated item never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx

PRODUCT_COLUMNS = ["item_id", "title", "description", "features", "store", "main_category", "price", "updated_at"]


def current_products(products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``item_id``: the version with the greatest ``updated_at``."""
    cols = [c for c in (columns or PRODUCT_COLUMNS) if c not in ("item_id",)]
    if "updated_at" not in cols:
        cols.append("updated_at")
    latest = F.max_by(F.struct(*cols), F.col("updated_at")).alias("r")
    return products.groupBy("item_id").agg(latest).select("item_id", "r.*")


def ingest_products(products: DataFrame) -> DataFrame:
    """Current catalogue: title null becomes '', NaN price becomes null, plus ``product_text``."""
    cur = current_products(products)
    return cur.select(
        "item_id",
        F.coalesce("title", F.lit("")).alias("title"),
        "description", "features", "store", "main_category",
        tx.nan_to_null("price").alias("price"),
        "updated_at",
        tx.product_text(F.col("title"), F.col("features"), F.col("description")).alias("product_text"),
    )


def product_texts(products: DataFrame) -> DataFrame:
    """``(item_id, product_text)`` of every current product."""
    cur = current_products(products, ["title", "features", "description"])
    return cur.select("item_id", tx.product_text().alias("product_text"))


def short_titles(products: DataFrame) -> DataFrame:
    """Short display title of every current product."""
    cur = current_products(products, ["title"])
    st = tx.short_title("title")
    return cur.select("item_id", st.alias("short_title"), st.alias("display_title"))


def feature_tag_table(products: DataFrame) -> DataFrame:
    """Ordered feature tags of every current product, from its title and text."""
    cur = current_products(products, ["title", "features", "description"])
    return cur.select("item_id", tx.feature_tags(F.col("title"), tx.product_text()).alias("key_features"))


def price_buckets(products: DataFrame) -> DataFrame:
    """Price and four-level bucket of every current product."""
    cur = current_products(products, ["price"])
    return cur.select("item_id", "price", tx.price_bucket("price").alias("price_bucket"))


def product_annotations(current: DataFrame) -> DataFrame:
    """Per current product: display title and feature tags, computed once per catalogue version.

    ``current`` is the output of ``ingest_products``. Ranking jobs attach
    these to every request row that shows the product instead of re-running
    the tag patterns per row.
    """
    spread = spread_rows(current)
    return spread.select("item_id", tx.short_title("title").alias("short_title"),
                         tx.feature_tags(F.col("title"), F.col("product_text")).alias("key_features"))


def spread_rows(df: DataFrame) -> DataFrame:
    """At least one partition per core before CPU-heavy row work.

    Small tables arrive as one file (or are coalesced into one partition by
    adaptive execution); large ones already have many partitions and pass
    through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
