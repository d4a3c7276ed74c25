"""Dense ids, the hash split and the factor model on planted low-rank data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.config import AlsParams
from shoplens.operators import collaborative as cf


def test_dense_ids_are_dense_and_stable(spark):
    vals = spark.createDataFrame([(f"u{i % 37}",) for i in range(500)], "user_id string")
    a = cf.dense_ids(vals, "user_id", "user_idx", n_partitions=5).toPandas()
    b = cf.dense_ids(vals.repartition(3), "user_id", "user_idx", n_partitions=5).toPandas()
    assert sorted(a.user_idx) == list(range(37))
    assert dict(zip(a.user_id, a.user_idx)) == dict(zip(b.user_id, b.user_idx))


def test_split_is_reproducible_and_near_weights(spark):
    ratings = spark.range(20000).select((F.col("id") % 997).cast("int").alias("user_idx"),
                                        (F.col("id") / 997).cast("int").alias("item_idx"),
                                        F.lit(3.0).cast("float").alias("rating"))
    a = cf.split_ratings(ratings).toPandas().sort_values(["user_idx", "item_idx"]).reset_index(drop=True)
    b = cf.split_ratings(ratings.repartition(7)).toPandas().sort_values(["user_idx", "item_idx"]).reset_index(drop=True)
    assert (a.split == b.split).all()
    share = (a.split == "test").mean()
    assert 0.19 <= share <= 0.21


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    users, items, rank = 120, 80, 3
    u = rng.uniform(0.2, 1.2, size=(users, rank))
    v = rng.uniform(0.2, 1.2, size=(items, rank))
    truth = u @ v.T
    truth = 1 + 4 * (truth - truth.min()) / (truth.max() - truth.min())
    rows = [(i, j, float(truth[i, j])) for i in range(users) for j in range(items) if rng.random() < 0.5]
    ratings = spark.createDataFrame(rows, "user_idx int, item_idx int, rating float")
    split = cf.split_ratings(ratings)
    train = split.filter("split = 'train'")
    test = split.filter("split = 'test'")
    model = cf.train_als(train, AlsParams())
    return model, train, test


def test_model_beats_the_mean_on_planted_data(planted):
    model, train, test = planted
    r = cf.holdout_rmse(model, train, test).first()
    assert r["n_scored"] > 0 and r["rmse"] < r["baseline_rmse"]


def test_factors_non_negative_and_predictions_are_dot_products(planted):
    model, train, test = planted
    factors = cf.factor_table(model).toPandas()
    assert all(min(f) >= 0 and len(f) == 10 for f in factors.features)
    user = {r.idx: np.array(r.features) for r in factors.itertuples() if r.kind == "user"}
    item = {r.idx: np.array(r.features) for r in factors.itertuples() if r.kind == "item"}
    for r in model.transform(test).limit(50).collect():
        assert abs(float(user[r["user_idx"]] @ item[r["item_idx"]]) - r["prediction"]) < 1e-5


def test_reloaded_model_scores_the_same(planted, scratch_dir):
    from pyspark.ml.recommendation import ALSModel
    model, train, test = planted
    path = scratch_dir + "/model"
    model.write().overwrite().save(path)
    again = ALSModel.load(path)
    a = model.transform(test).select("user_idx", "item_idx", F.col("prediction").alias("a"))
    b = again.transform(test).select("user_idx", "item_idx", F.col("prediction").alias("b"))
    assert a.join(b, ["user_idx", "item_idx"]).filter("a != b").count() == 0


def test_recommendations_follow_dot_products(planted):
    model, _, _ = planted
    recs = cf.recommend(model, None, 10).toPandas()
    assert recs.groupby("user_idx").size().eq(10).all()
    for _, g in recs.groupby("user_idx"):
        s = g.sort_values("rank").als_score.to_numpy()
        assert (np.diff(s) <= 0).all()


def test_sample_flatten_and_decode(spark, planted):
    model, train, _ = planted
    sample = cf.sample_users(train, 5, model)
    assert [r["user_idx"] for r in sample.collect()] == sorted(r["user_idx"] for r in sample.collect())
    nested = model.recommendForUserSubset(sample, 3)
    flat = cf.flatten_recommendations(nested)
    assert flat.count() == 15 and flat.filter("rank < 1 or rank > 3").count() == 0
    users = spark.createDataFrame([(int(r["user_idx"]), f"u{r['user_idx']}") for r in sample.collect()][:4],
                                  "user_idx int, user_id string")
    items = spark.createDataFrame([], "item_idx int, item_id string")
    decoded = cf.decode_ids(flat, users, items)
    assert decoded.count() == 15 and decoded.filter("user_id is null").count() == 3


def test_pairs_keep_titles_so_that_ranking_needs_no_second_search(spark):
    found = spark.createDataFrame([(1, "a", 1, 0.5, "A"), (1, "b", 2, 0.4, "B")],
                                  "request_id bigint, item_id string, rank int, semantic_score double, title string")
    known = cf.known_candidates(found, spark.createDataFrame([("b",)], "item_id string"), "title")
    pairs = cf.scoring_pairs(known, spark.createDataFrame([(1, "u")], "request_id bigint, user_id string"), "title")
    assert [(r.item_id, r.user_id, r.title) for r in pairs.collect()] == [("b", "u", "B")]
