"""Small examples worked by hand: requests and users, score ranges, prompts, ratings, recommendations, polishing."""

import os

import pytest

from shoplens.functions.rewrite import rewrite_prompt
from shoplens.operators import collaborative, ranking, rewrite


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_exact_known_users_are_resolved(spark):
    asked = spark.createDataFrame([(1, "ann"), (2, "Ann"), (3, None), (4, "bob"), (5, "ann")], "request_id bigint, user_id string")
    known = spark.createDataFrame([("ann", 0), ("cat", 1)], "user_id string, user_idx int")
    assert rows(collaborative.resolve_users(asked, known)) == [(1, "ann"), (5, "ann")]


def test_known_candidates_are_paired_with_the_requests_user(spark):
    found = spark.createDataFrame([(1, 1, "a", 0.9), (1, 2, "b", 0.5), (2, 1, "a", 0.4), (3, 1, "c", 0.3)],
                                  "request_id bigint, rank int, item_id string, semantic_score double")
    items = spark.createDataFrame([("a", 7), ("c", 8)], "item_id string, item_idx int")
    known = collaborative.known_candidates(found, items)
    assert rows(known) == [(1, "a", 1, 0.9), (2, "a", 1, 0.4), (3, "c", 1, 0.3)]
    users = spark.createDataFrame([(1, "ann"), (3, "bob"), (9, "cat")], "request_id bigint, user_id string")
    assert rows(collaborative.scoring_pairs(known, users)) == [(1, "a", "ann", 0.9), (3, "c", "bob", 0.3)]


def test_score_ranges_of_each_request(spark):
    found = spark.createDataFrame([(1, 0.25), (1, 0.75), (1, -0.5), (2, 0.1)], "request_id bigint, semantic_score double")
    got = {r.request_id: tuple(r)[1:] for r in ranking.score_ranges(found).collect()}
    assert set(got[1]) == {3, -0.5, 0.75} and set(got[2]) == {1, 0.1}


def test_prompt_holds_query_and_drafts(spark):
    df = spark.createDataFrame([("red mouse", "It is small.", "It lasts."), (None, "", None)], "q string, o string, w string")
    full, empty = (r[0] for r in df.select(rewrite_prompt("q", "o", "w")).collect())
    places = [full.index(part) for part in ("red mouse", "It is small.", "It lasts.")]
    assert places == sorted(places) and "overview" in full and "why_best_overall" in full and "JSON" in full
    assert empty is not None


def test_ratings_per_user_and_item(spark):
    current = spark.createDataFrame([("ann", "a", 5.0), ("ann", "a", 2.0), ("ann", "b", 4.0), ("bob", "a", 1.0), (None, "a", 3.0)],
                                    "user_id string, item_id string, rating double")
    assert rows(collaborative.filter_interactions(current)) == [("ann", "a", 3.5, 2), ("ann", "b", 4.0, 1), ("bob", "a", 1.0, 1)]
    # bob has one item and b has one user, both counted before anything is dropped
    assert rows(collaborative.filter_interactions(current, 2, 2)) == [("ann", "a", 3.5, 2)]


def test_nightly_job_recommends_the_best_items_of_the_saved_model(spark):
    from shoplens.plans import jobs
    from shoplens.plans.context import Pipeline
    from tests.conftest import data_dir
    got = jobs.train_and_recommend(spark, data_dir("sf0.001"), n_users=3, n=4).collect()
    model = Pipeline.of(spark, data_dir("sf0.001")).model()
    users = {r.id: r.features for r in model.userFactors.collect()}
    items = {r.id: r.features for r in model.itemFactors.collect()}
    assert {r.user_idx for r in got} == set(sorted(users)[:3])
    for user in {r.user_idx for r in got}:
        own = [r.als_score for r in sorted(got, key=lambda r: r["rank"]) if r.user_idx == user]
        best = sorted((sum(a * b for a, b in zip(users[user], v, strict=True)) for v in items.values()), reverse=True)[:4]
        assert own == pytest.approx(best, abs=1e-4)


def test_polishing_keeps_drafts_without_a_rewrite(spark):
    docs = spark.createDataFrame([(1, "draft 1", "why 1"), (2, "draft 2", "why 2")], "request_id bigint, overview string, why_best_overall string")
    answers = spark.createDataFrame([  # made-up answers of a language model
        (1, 1, '{"overview": "old", "why_best_overall": "old"}'), (1, 2, '{"overview": "new", "why_best_overall": "best"}'),
        (1, 3, "no object"), (2, 1, '{"overview": "only one key"}')], "request_id bigint, attempt int, raw_text string")
    got = {r.request_id: r.asDict() for r in rewrite.polish(docs, rewrite.parse_completions(answers)).collect()}
    assert {"new", "best", "draft 1", "why 1"} <= set(map(str, got[1].values())) and "old" not in got[1].values()
    assert list(got[2].values()).count("draft 2") == 2 and list(got[2].values()).count("why 2") == 2
