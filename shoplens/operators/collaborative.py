"""Collaborative filtering: rating table, dense ids, split, ALS, scoring, recommendations.

The factor model is Spark ML's ALS (explicit ratings, non-negative factors).
Dense 32-bit ids are assigned without a global single-partition sort: ids are
hash-partitioned, numbered within each partition, and shifted by the running
count of the partitions before it (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import AlsParams
from .search import top_dot_products


def filter_interactions(current: DataFrame, min_user: int = 1, min_item: int = 1) -> DataFrame:
    """One rating per (user, item): the mean of that pair's reviews, and how many there are.

    Users with fewer than ``min_user`` items and items with fewer than
    ``min_item`` users are dropped, both counted over the unfiltered pairs.
    """
    pairs = (current.filter(F.col("user_id").isNotNull())
             .groupBy("user_id", "item_id")
             .agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n_reviews")))
    if min_user > 1:
        users = pairs.groupBy("user_id").count().filter(F.col("count") >= min_user).select("user_id")
    if min_item > 1:
        items = pairs.groupBy("item_id").count().filter(F.col("count") >= min_item).select("item_id")
    if min_user > 1:
        pairs = pairs.join(users, "user_id", "left_semi")
    if min_item > 1:
        pairs = pairs.join(items, "item_id", "left_semi")
    return pairs.select("user_id", "item_id", "rating", "n_reviews")


def dense_ids(values: DataFrame, id_col: str, idx_col: str, n_partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``id_col`` 0..n-1 as a 32-bit ``idx_col``.

    The numbering is a pure function of the hash partitioning, so recomputing
    it gives the same ids; callers store the result as the lookup anyway.
    """
    spark = values.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = (values.select(id_col).distinct()
           .repartition(n, id_col).sortWithinPartitions(id_col)
           .select(id_col, F.spark_partition_id().alias("_pid"),
                   F.monotonically_increasing_id().alias("_mono")))
    ids = ids.checkpoint(eager=True)
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-partition running sum here is tiny.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ids.join(F.broadcast(offsets), "_pid")
            .select(id_col, (local + F.col("_off")).cast("int").alias(idx_col)))


def index_interactions(pairs: DataFrame, user_lookup: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Integer-keyed rating rows ``(user_id, item_id, user_idx, item_idx, rating float)``."""
    return (pairs.join(user_lookup, "user_id").join(item_lookup, "item_id")
            .select("user_id", "item_id", "user_idx", "item_idx", F.col("rating").cast("float").alias("rating")))


def split_ratings(ratings: DataFrame, train_weight: float = 0.8, seed: int = 42) -> DataFrame:
    """Label each rating row 'train' or 'test' by a seeded hash of its ids.

    The assignment depends only on ``(user_idx, item_idx, seed)``, never on
    partitioning or on the rating itself.
    """
    u = F.xxhash64(F.col("user_idx"), F.col("item_idx"), F.lit(seed))
    draw = F.pmod(u, F.lit(1_000_000)) / F.lit(1_000_000.0)
    return ratings.withColumn("split", F.when(draw < F.lit(train_weight), "train").otherwise("test"))


def train_als(train: DataFrame, params: AlsParams = AlsParams()):
    """Fit explicit-feedback ALS with non-negative factors; cold ids are dropped at scoring."""
    from pyspark.ml.recommendation import ALS

    als = ALS(userCol="user_idx", itemCol="item_idx", ratingCol="rating", rank=params.rank,
              maxIter=params.max_iter, regParam=params.reg, nonnegative=True, implicitPrefs=False,
              coldStartStrategy="drop", seed=params.seed)
    return als.fit(train.select("user_idx", "item_idx", "rating"))


def factor_table(model) -> DataFrame:
    """``(kind, idx, features)`` rows for every user and item factor."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("idx"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").alias("idx"), "features")
    return users.unionByName(items).select("kind", F.col("idx").cast("int"), F.col("features").cast("array<float>"))


def holdout_rmse(model, train: DataFrame, test: DataFrame) -> DataFrame:
    """RMSE on test rows the model can score, against predicting the mean train rating."""
    mean = train.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    pred = model.transform(test.select("user_idx", "item_idx", "rating"))
    err = pred.withColumn("mean_rating", F.lit(mean))
    return err.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("mean_rating"), 2))).alias("baseline_rmse"),
    )


def score_pairs(model, pairs: DataFrame, user_lookup: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Factor prediction for (request, user, item) pairs; pairs without factors are dropped."""
    keyed = pairs.join(user_lookup, "user_id").join(item_lookup, "item_id")
    pred = model.transform(keyed)
    return pred.withColumnRenamed("prediction", "als_score")


def recommend(model, users: DataFrame | None = None, n: int = 10) -> DataFrame:
    """Top ``n`` items per user by predicted rating, rated items included, ties to lower item_idx."""
    uf = model.userFactors.select(F.col("id").alias("user_idx"), "features")
    if users is not None:
        uf = uf.join(users.select("user_idx"), "user_idx", "left_semi")
    itf = model.itemFactors.select(F.col("id").alias("item_idx"), "features")
    return top_dot_products(uf, itf, n)


def sample_users(ratings: DataFrame, n: int = 500, model=None) -> DataFrame:
    """The ``n`` lowest ``user_idx`` of the rating table (only users with factors when a model is given)."""
    users = ratings.select("user_idx").distinct()
    if model is not None:
        users = users.join(model.userFactors.select(F.col("id").alias("user_idx")), "user_idx", "left_semi")
    return users.orderBy("user_idx").limit(n)


def flatten_recommendations(recs: DataFrame) -> DataFrame:
    """Spark ML's nested ``(user_idx, recommendations)`` as one row per user and rank."""
    return (recs.select("user_idx", F.posexplode("recommendations").alias("pos", "rec"))
            .select("user_idx", (F.col("pos") + 1).cast("int").alias("rank"), F.col("rec.item_idx").alias("item_idx"),
                    F.col("rec.rating").cast("float").alias("als_score")))


def decode_ids(recs: DataFrame, user_lookup: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Attach external ids to integer-keyed rows; rows without a match keep null ids."""
    return recs.join(item_lookup, "item_idx", "left").join(user_lookup, "user_idx", "left")


def save_model(model, path: str) -> None:
    """Save a factor model, replacing any model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str):
    from pyspark.ml.recommendation import ALSModel
    return ALSModel.load(path)


def resolve_users(searchable: DataFrame, user_lookup: DataFrame) -> DataFrame:
    """Searchable requests whose user is known to the model (exact id match)."""
    return (searchable.filter(F.col("user_id").isNotNull()).select("request_id", "user_id")
            .join(user_lookup.select("user_id"), "user_id", "left_semi")
            .select("request_id", "user_id"))


def known_candidates(candidates: DataFrame, item_lookup: DataFrame, *more: str) -> DataFrame:
    """Candidates whose item is in the model's item space; ``more`` names further columns to keep."""
    return (candidates.join(item_lookup.select("item_id"), "item_id", "left_semi")
            .select("request_id", "item_id", "rank", "semantic_score", *more))


def scoring_pairs(known: DataFrame, resolved: DataFrame, *more: str) -> DataFrame:
    """Each known candidate paired with its request's resolved user; ``more`` names further columns to keep."""
    return known.join(resolved, "request_id").select("request_id", "item_id", "user_id", "semantic_score", *more)


def cold_start_share(candidates: DataFrame, known: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per request: candidates, how many the model knows, and the share it cannot score."""
    n_cand = candidates.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_candidates"))
    n_known = known.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_known_items"))
    users = resolved.select("request_id", F.lit(True).alias("user_known"))
    df = (n_cand.join(n_known, "request_id", "left").join(users, "request_id", "left")
          .select("request_id", "n_candidates",
                  F.coalesce("n_known_items", F.lit(0).cast("bigint")).alias("n_known_items"),
                  F.coalesce("user_known", F.lit(False)).alias("user_known")))
    share = F.when(F.col("user_known"), F.lit(1.0) - F.col("n_known_items") / F.col("n_candidates")).otherwise(F.lit(1.0))
    return df.withColumn("cold_share", share)


def cold_zero_scores(candidates: DataFrame, requests: DataFrame, model,
                     user_lookup: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Every candidate with a factor score, or 0 when the user or item has no factors."""
    uf = model.userFactors.select(F.col("id").alias("user_idx"), F.col("features").alias("uf"))
    itf = model.itemFactors.select(F.col("id").alias("item_idx"), F.col("features").alias("itf"))
    req = requests.select("request_id", "user_id").join(user_lookup, "user_id", "left").join(uf, "user_idx", "left")
    items = item_lookup.join(itf, "item_idx", "inner").select("item_id", "itf")
    df = candidates.join(req.select("request_id", "uf"), "request_id", "left").join(items, "item_id", "left")
    dotp = F.aggregate(F.zip_with("uf", "itf", lambda a, b: a.cast("double") * b.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    als = F.when(F.col("uf").isNotNull() & F.col("itf").isNotNull(), dotp).otherwise(F.lit(0.0))
    return df.withColumn("als_score", als.cast("float")).drop("uf", "itf")
