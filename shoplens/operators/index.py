"""Search-index operators over the encoder output.

A vector is usable when it comes from the current encoder, has the expected
length, only finite elements, and is not all zeros. The index holds, per
catalogue item, its newest usable vector scaled to unit length and its
current title.

The index can also be kept as a mergeable *state* table: per item, the newest
product version (``title``, ``updated_at``) and the newest usable vector
(``embedding``, ``embedded_at``), each present or not. Merging new exports
into the state keeps the newer of each half, so a merge is order-independent
and idempotent, and the published index (items with both halves) equals a
full rebuild over all inputs. The state is stored partitioned by a hash
bucket of ``item_id``; a merge rewrites only the buckets holding changed items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import l2_normalize, vector_problem
from .catalog import current_products


def invalid_item_vectors(embeddings: DataFrame, model: str = "enc-2", dims: int = 32) -> DataFrame:
    """Every embedding row that search cannot use, with the first failed check."""
    reason = vector_problem("embedding", dims=dims, model="model", expected_model=model)
    n_dims = F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int")
    return (embeddings.select("item_id", "model", "embedded_at", "embedding")
            .withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("item_id", "model", "embedded_at", n_dims.alias("n_dims"), "reason"))


def usable_vectors(embeddings: DataFrame, model: str = "enc-2", dims: int = 32) -> DataFrame:
    reason = vector_problem("embedding", dims=dims, model="model", expected_model=model)
    return embeddings.filter(reason.isNull())


def normalize_item_vectors(embeddings: DataFrame) -> DataFrame:
    """Every non-null vector scaled to unit length in double precision."""
    return (embeddings.filter(F.col("embedding").isNotNull())
            .select("item_id", "model", "embedded_at", l2_normalize("embedding").alias("unit")))


def items_missing_vectors(products: DataFrame, embeddings: DataFrame,
                          model: str = "enc-2", dims: int = 32) -> DataFrame:
    """Catalogue items without a usable vector, and whether they have any vector row."""
    items = products.select("item_id").distinct()
    reason = vector_problem("embedding", dims=dims, model="model", expected_model=model)
    per_item = embeddings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_vector_rows"),
        F.max(reason.isNull().cast("int")).alias("usable"),
    )
    joined = items.join(per_item, "item_id", "left")
    return (joined.filter(F.coalesce("usable", F.lit(0)) == 0)
            .select("item_id",
                    F.col("n_vector_rows").isNotNull().alias("has_any_vector"),
                    F.coalesce("n_vector_rows", F.lit(0).cast("bigint")).alias("n_vector_rows")))


def latest_usable_vectors(embeddings: DataFrame, model: str = "enc-2", dims: int = 32) -> DataFrame:
    """Per item, the usable vector with the greatest ``embedded_at``."""
    latest = F.max_by(F.struct("embedding", "embedded_at"), F.col("embedded_at")).alias("v")
    return (usable_vectors(embeddings, model, dims).groupBy("item_id").agg(latest)
            .select("item_id", "v.embedding", "v.embedded_at"))


def build_index(products: DataFrame, embeddings: DataFrame, model: str = "enc-2", dims: int = 32) -> DataFrame:
    """``(item_id, title, embedding)``: unit-length newest usable vector and current title."""
    titles = current_products(products, ["title"]).select("item_id", F.coalesce("title", F.lit("")).alias("title"))
    vecs = latest_usable_vectors(embeddings, model, dims)
    return titles.join(vecs, "item_id", "inner").select(
        "item_id", "title", l2_normalize("embedding").cast("array<float>").alias("embedding"))


# --- incremental index -------------------------------------------------------

STATE_COLUMNS = ["item_id", "bucket", "title", "updated_at", "embedding", "embedded_at"]


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64("item_id"), F.lit(n_buckets)).cast("int")


def index_changes(products: DataFrame, embeddings: DataFrame, model: str = "enc-2", dims: int = 32) -> DataFrame:
    """Newest product half and newest usable-vector half per item of a batch of exports."""
    prod = current_products(products, ["title"]).select(
        "item_id", F.coalesce("title", F.lit("")).alias("title"), "updated_at")
    vecs = latest_usable_vectors(embeddings, model, dims).select(
        "item_id", l2_normalize("embedding").cast("array<float>").alias("embedding"), "embedded_at")
    return prod.join(vecs, "item_id", "full_outer")


def index_state(products: DataFrame, embeddings: DataFrame, n_buckets: int,
                model: str = "enc-2", dims: int = 32) -> DataFrame:
    """Full index state built from scratch."""
    return index_changes(products, embeddings, model, dims).withColumn("bucket", _bucket(n_buckets)).select(*STATE_COLUMNS)


def merge_index_state(state: DataFrame, changes: DataFrame, n_buckets: int) -> DataFrame:
    """New content of the buckets touched by ``changes``; each half keeps the newer side.

    A later half replaces the stored one only when strictly newer, so merging
    the same changes twice leaves the state as it is.
    """
    ch = changes.withColumn("bucket", _bucket(n_buckets)).alias("c")
    touched = ch.select("bucket").distinct()
    old = state.join(F.broadcast(touched), "bucket", "left_semi").alias("s")
    merged = old.join(ch, ["item_id", "bucket"], "full_outer")
    newer_title = F.col("c.updated_at").isNotNull() & (
        F.col("s.updated_at").isNull() | (F.col("c.updated_at") > F.col("s.updated_at")))
    newer_vec = F.col("c.embedded_at").isNotNull() & (
        F.col("s.embedded_at").isNull() | (F.col("c.embedded_at") > F.col("s.embedded_at")))
    return merged.select(
        "item_id", "bucket",
        F.when(newer_title, F.col("c.title")).otherwise(F.col("s.title")).alias("title"),
        F.when(newer_title, F.col("c.updated_at")).otherwise(F.col("s.updated_at")).alias("updated_at"),
        F.when(newer_vec, F.col("c.embedding")).otherwise(F.col("s.embedding")).alias("embedding"),
        F.when(newer_vec, F.col("c.embedded_at")).otherwise(F.col("s.embedded_at")).alias("embedded_at"),
    )


def publish_index(state: DataFrame) -> DataFrame:
    """The searchable index: items holding both a product row and a usable vector."""
    return (state.filter(F.col("updated_at").isNotNull() & F.col("embedded_at").isNotNull())
            .select("item_id", "title", "embedding"))


def read_index_state(spark, path: str) -> DataFrame:
    """The stored state; a state without rows has no files to tell its columns, so they are declared."""
    return spark.read.schema("item_id string, title string, updated_at timestamp, embedding array<float>, "
                             "embedded_at timestamp, bucket int").parquet(path)


def write_index_state(state: DataFrame, path: str) -> None:
    state.write.mode("overwrite").partitionBy("bucket").parquet(path)


def upsert_index_state(spark, path: str, changes: DataFrame, n_buckets: int, staging: str) -> int:
    """Merge ``changes`` into the stored state, rewriting only touched buckets.

    Changes that the state already holds are dropped first, so a repeated
    refresh rewrites nothing. The merged buckets are first written to ``staging``
    (the job cannot read and overwrite the same files in one plan), then swapped
    in with dynamic partition overwrite. Returns the number of buckets rewritten.
    """
    state = read_index_state(spark, path)
    held = state.select("item_id", F.col("updated_at").alias("_u"), F.col("embedded_at").alias("_e"))
    changes = changes.join(held, "item_id", "left").where(
        "updated_at > _u or updated_at is not null and _u is null or embedded_at > _e or "
        "embedded_at is not null and _e is null").drop("_u", "_e")
    merge_index_state(state, changes, n_buckets).write.mode("overwrite").partitionBy("bucket").parquet(staging)
    staged = read_index_state(spark, staging)
    n = staged.select("bucket").distinct().count()
    if n:
        (staged.select(*STATE_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(path))
    return n
