"""Search demand and claims of reworded texts, on small rows with answers worked out by hand."""

from datetime import datetime

from shoplens.operators.demand import search_demand
from shoplens.operators.rewrite import fact_check


def test_search_demand_ignores_case_and_spacing(spark):
    day = [datetime(2024, 1, d) for d in range(1, 5)]
    requests = spark.createDataFrame(
        [(1, "u", "Red  Shoe ", day[2]), (2, "u", "red shoe", day[0]), (3, None, "RED SHOE", day[1]), (4, "v", None, day[3])],
        "request_id bigint, user_id string, query string, requested_at timestamp")
    results = spark.createDataFrame([(1, 1, 0.9), (1, 2, 0.5), (2, 1, 0.7), (3, 1, 0.8)],
                                    "request_id bigint, rank int, semantic_score double")
    rows = {r.query_text: r for r in search_demand(requests, results).collect()}
    shoe, blank = rows["red shoe"], rows[""]
    assert len(rows) == 2 and (shoe.n_requests, shoe.n_users) == (3, 1)
    assert (shoe.first_requested_at, shoe.last_requested_at) == (day[0], day[2])
    assert round(shoe.best_score, 9) == 0.8 and round(shoe.top10_score, 9) == 0.725
    assert (blank.n_requests, blank.best_score, blank.top10_score) == (1, None, None)


def test_fact_check_finds_claims_without_support(spark):
    # The rewrites are made up for the test.
    completions = spark.createDataFrame(
        [(1, 2, True, "Wireless with a MICROPHONE", "good balance"), (2, 1, True, "has ANC", "bluetooth"),
         (3, 1, False, None, None), (4, 1, True, "wireless", "")],
        "request_id bigint, attempt int, parsed boolean, overview string, why_best_overall string")
    requests = spark.createDataFrame([(1, "Wireless set"), (2, None), (3, "x"), (4, "x")], "request_id bigint, query string")
    top = spark.createDataFrame([(1, []), (1, ["over-ear"]), (2, ["wireless"]), (3, [])],
                                "request_id bigint, key_features array<string>")
    rows = {r.request_id: r[1:] for r in fact_check(completions, requests, top).collect()}
    assert rows == {1: (2, ["wireless", "microphone"], ["microphone"], False),
                    2: (1, ["wireless", "noise cancelling"], ["noise cancelling"], False)}
