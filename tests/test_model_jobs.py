"""Laws of the jobs that depend on the trained factor model, on the odd tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs
from shoplens.plans.context import Pipeline
from tests.compare import diff_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


@pytest.fixture(scope="module")
def factors(spark, base):
    f = jobs.train_als_factors(spark, base).toPandas()
    users = {r.idx: np.array(r.features, dtype=np.float64) for r in f.itertuples() if r.kind == "user"}
    items = {r.idx: np.array(r.features, dtype=np.float64) for r in f.itertuples() if r.kind == "item"}
    return users, items


def test_factors_shape(factors):
    users, items = factors
    assert users and items
    assert all(len(v) == 10 and (v >= 0).all() for v in list(users.values()) + list(items.values()))


def test_score_pairs_are_factor_dot_products(spark, base, factors):
    users, items = factors
    p = Pipeline.of(spark, base)
    scored = (jobs.score_pairs(spark, base).join(p.user_lookup(), "user_id").join(p.item_lookup(), "item_id")
              .toPandas())
    assert len(scored) > 0 and (scored.als_score >= 0).all()
    for r in scored.itertuples():
        assert abs(float(users[r.user_idx] @ items[r.item_idx]) - r.als_score) < 1e-4
    pairs = jobs.scoring_pairs(spark, base)
    assert scored.shape[0] <= pairs.count()


def test_hybrid_rank_laws(spark, base):
    df = jobs.hybrid_rank(spark, base)
    pdf = df.toPandas()
    assert ((pdf.semantic_norm >= 0) & (pdf.semantic_norm <= 1) & (pdf.als_norm >= 0) & (pdf.als_norm <= 1)).all()
    assert np.allclose(pdf.final_score, 0.7 * pdf.semantic_norm + 0.3 * pdf.als_norm, atol=1e-12)
    for _, g in pdf.groupby("request_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert (np.diff(g.final_score.to_numpy()) <= 1e-15).all()
    known = jobs.resolve_request_users(spark, base).select("request_id")
    assert df.select("request_id").distinct().join(known, "request_id", "left_anti").count() == 0


def test_explanations_follow_the_personalised_ranking(spark, base):
    docs = jobs.hybrid_rank_explanations(spark, base)
    ranked = jobs.hybrid_rank(spark, base)
    got = docs.select("request_id", F.explode("top_results").alias("r")).select(
        "request_id", "r.rank", "r.item_id", "r.final_score").toPandas()
    want = ranked.where("rank <= 10").select("request_id", "rank", "item_id", "final_score").toPandas()
    g, w = diff_rows(got, want)
    assert len(want) and not g and not w
    assert docs.count() == ranked.select("request_id").distinct().count()


def test_only_explained_rows_get_statistics_and_text(spark, base, monkeypatch):
    p = Pipeline(spark, base)
    products = spark.createDataFrame(
        [(f"i{n}", "a waterproof bag", 10.0 + n, f"Bag {n}", ["Waterproof"]) for n in range(12)],
        "item_id string, product_text string, price double, short_title string, key_features array<string>")
    stats = spark.createDataFrame(
        [("i3", 4.5, 200, 7, 0.5)], "item_id string, avg_rating double, review_count bigint, "
        "total_helpful_votes bigint, verified_purchase_ratio double")
    monkeypatch.setattr(p, "product_details", lambda: products)
    monkeypatch.setattr(p, "review_stats", lambda: stats)
    ranked = spark.createDataFrame([(1, n + 1, f"i{n}", f"Bag {n}", 1 - n / 20) for n in range(12)],
                                   "request_id bigint, rank int, item_id string, title string, final_score double")
    rows = {r.item_id: r for r in p.annotate(ranked).collect()}
    assert set(rows) == {f"i{n}" for n in range(10)}
    assert (rows["i3"].avg_rating, rows["i3"].review_count, rows["i3"].price) == (4.5, 200, 13.0)
    assert (rows["i4"].avg_rating, rows["i4"].review_count, rows["i4"].display_title) == (0.0, 0, "Bag 4")


def test_cold_zero_equals_relevance_only_without_user_factors(spark, base):
    cold = jobs.hybrid_rank_cold_zero(spark, base)
    p = Pipeline.of(spark, base)
    model = p.model()
    with_factors = (p.searchable().select("request_id", "user_id").join(p.user_lookup(), "user_id")
                    .join(model.userFactors.select(F.col("id").alias("user_idx")), "user_idx")
                    .select("request_id"))
    cold_only = cold.join(with_factors, "request_id", "left_anti").select(
        "request_id", "rank", "item_id", "title", "semantic_score", "semantic_norm", "final_score")
    sem = jobs.semantic_only_ranking(spark, base).join(with_factors, "request_id", "left_anti")
    g, w = diff_rows(cold_only.toPandas(), sem.toPandas())
    assert not g and not w
    assert cold.count() == jobs.retrieve_candidates(spark, base).count()


def test_recommendations(spark, base, factors):
    users, items = factors
    recs = jobs.recommend_for_users(spark, base).toPandas()
    assert set(recs.user_idx) == set(users)
    k = min(10, len(items))
    assert recs.groupby("user_idx").size().eq(k).all()
    for uid, g in recs.groupby("user_idx"):
        g = g.sort_values("rank")
        exact = sorted(((float(users[uid] @ v), i) for i, v in items.items()), key=lambda t: (-np.float32(t[0]), t[1]))
        assert list(g.item_idx) == [i for _, i in exact[:k]]
        assert np.allclose(g.als_score, [s for s, _ in exact[:k]], atol=1e-5)
