"""Known answers: winners, picks, common tags and blended scores of a worked example."""

import math

import pytest

from shoplens.operators import annotate as an
from shoplens.operators.ranking import hybrid_blend

SCHEMA = ("request_id bigint, rank int, item_id string, title string, final_score double, avg_rating double, review_count bigint, "
          "total_helpful_votes bigint, verified_purchase_ratio double, price_bucket string, key_features array<string>")


@pytest.fixture()
def top(spark):
    """Made-up results whose norms are all (nearly) 0, a half or 1."""
    rows = [(1, 1, "lamp", "Lamp", 0.8, 1.0, 0, 0, 0.0, "premium", ["comfort", "portable"]),
            (1, 2, "desk", "Desk", 0.6, 5.0, 200, 40, 1.0, "premium", ["comfort"]),
            (1, 3, "sofa", "Sofa", 0.4, 3.0, 100, 20, 0.5, "budget", ["school-friendly", "comfort"]),
            (1, 4, "vase", "Vase", 0.1, 1.0, 0, 0, 0.0, "unknown", ["tv/home use", "portable"])]
    return spark.createDataFrame(rows, SCHEMA)


def test_best_overall_and_value(top):
    # Desk: 0.5 * 0.6 + 0.2 + 0.15 + 0.1 + 0.05; Lamp only 0.5 * 0.8.
    overall = an.best_overall(an.payload(top)).first()
    assert overall["item_id"] == "desk" and math.isclose(overall["explanation_rank"], 0.8, abs_tol=1e-6)
    # Lamp: 0.65 * 0.8 = 0.52. Sofa: 0.65 * 0.4 + 0.2 * 0.15 + (0.1 + 0.05) at its norms, at most 0.44.
    value = an.best_value(an.payload(top)).first()
    assert value["item_id"] == "lamp" and math.isclose(value["value_rank"], 0.52, abs_tol=1e-6)


def test_picks_and_common_features(top):
    picks = {r["slot"]: r["item_id"] for r in an.specialized_picks(an.payload(top)).collect()}
    assert picks == {"best_for_school": "sofa", "best_for_home_use": "vase"}
    got = [(r["tag"], r["n_products"]) for r in an.common_features(an.payload(top)).orderBy("position").collect()]
    assert got == [("comfort", 3), ("portable", 2), ("school-friendly", 1), ("tv/home use", 1)]


def test_common_features_first_seen_beats_alphabet(spark):
    rows = [(1, 1, "a", "A", 0.9, 0.0, 0, 0, 0.0, "unknown", ["portable", "comfort"]),
            (1, 2, "b", "B", 0.8, 0.0, 0, 0, 0.0, "unknown", ["comfort"]),
            (1, 3, "c", "C", 0.7, 0.0, 0, 0, 0.0, "unknown", ["portable", "wireless"])]
    pay = an.payload(spark.createDataFrame(rows, SCHEMA))
    got = [r["tag"] for r in an.common_features(pay).orderBy("position").collect()]
    assert got == ["portable", "comfort", "wireless"]


def test_second_item_can_win_on_reviews(spark):
    rows = [(1, 1, "a", "A", 0.70, 2.0, 1, 0, 0.0, "premium", []),
            (1, 2, "b", "B", 0.69, 5.0, 500, 90, 1.0, "premium", [])]
    overall = an.best_overall(an.payload(spark.createDataFrame(rows, SCHEMA))).first()
    assert overall["item_id"] == "b"


def test_single_result_has_no_best_value(spark):
    rows = [(1, 1, "a", "A", 0.70, 2.0, 1, 0, 0.0, "premium", [])]
    df = spark.createDataFrame(rows, SCHEMA)
    assert an.best_value(an.payload(df)).count() == 0


def test_one_product_two_slots_takes_the_earlier(spark):
    rows = [(1, 1, "a", "A", 0.9, 0.0, 0, 0, 0.0, "unknown", []),
            (1, 2, "b", "B", 0.8, 0.0, 0, 0, 0.0, "unknown", []),
            (1, 3, "c", "C", 0.7, 0.0, 0, 0, 0.0, "unknown", ["school-friendly", "comfort"])]
    df = spark.createDataFrame(rows, SCHEMA)
    picks = an.specialized_picks(an.payload(df)).collect()
    assert [(r["slot"], r["item_id"]) for r in picks] == [("best_for_school", "c")]


def test_blend_of_known_norms(spark):
    rows = [(1, "x1", 0.9, 1.0), (1, "x2", 0.5, 3.0), (1, "x3", 0.7, 2.0)]
    df = spark.createDataFrame(rows, "request_id bigint, item_id string, semantic_score double, als_score float")
    got = {r["item_id"]: r["final_score"] for r in hybrid_blend(df).collect()}
    for item, score in (("x1", 0.7), ("x2", 0.3), ("x3", 0.5)):
        assert math.isclose(got[item], score, abs_tol=1e-6)


def test_blend_constant_scores_give_zero_norms(spark):
    df = spark.createDataFrame([(1, "a", 0.5, 1.0), (1, "b", 0.5, 1.0)],
                               "request_id bigint, item_id string, semantic_score double, als_score float")
    out = hybrid_blend(df).orderBy("rank").collect()
    assert [r["item_id"] for r in out] == ["a", "b"]
    assert all(r["semantic_norm"] == 0.0 and r["als_norm"] == 0.0 for r in out)


def test_family_from_one_title(spark):
    rows = [(1, 1, "a", "Quiet Mouse", 0.9, 0.0, 0, 0, 0.0, "unknown", []),
            (1, 2, "b", "Mouse pad for any screen", 0.8, 0.0, 0, 0, 0.0, "unknown", [])]
    req = spark.createDataFrame([(1, "wireless mouse")], "request_id bigint, query string")
    fam = an.product_family(an.payload(spark.createDataFrame(rows, SCHEMA), req)).first()["family"]
    assert fam == "monitor"
