"""Past statistics, opinions on features and trending searches, on small rows made up for these tests."""

import random
from datetime import datetime, timedelta

from shoplens.operators import history, opinions
from tests.compare import diff_rows

START = datetime(2024, 1, 1)
REVIEW = "review_id bigint, version int, item_id string, rating double, helpful_votes bigint, verified boolean, loaded_at timestamp"


def test_statistics_at_any_time_equal_a_replay_of_all_loads(spark):
    rng, loads = random.Random(5), {}
    for review in range(150):  # edits may arrive before the original, change the item or be invalid
        for version in range(1, rng.choice([2, 2, 3, 5])):
            item = rng.choice(["hot", "hot", "a", "b", None])
            loads[review, version] = (item, rng.choice([1.0, 2.5, 5.0, 0.0, None, float("nan")]), rng.choice([None, 0, 7]),
                                      rng.choice([None, True, False]), START + timedelta(hours=6 * rng.randrange(40)))
    asked = [(n, item, n % 3 + 1, START + timedelta(hours=6 * n - 12)) for n in range(45) for item in ("hot", "a", "b", "unseen")]
    want = []
    for request, item, rank, at in asked:
        current = {}
        for (review, version), said in sorted(loads.items()):
            if said[4] <= at:
                current[review] = said
        held = [s for s in current.values() if s[0] == item and s[1] is not None and 1 <= s[1] <= 5]
        want.append((request, item, rank, *((sum(s[1] for s in held) / len(held), len(held), sum(s[2] or 0 for s in held),
                                             sum(bool(s[3]) for s in held) / len(held)) if held else (None,) * 4)))
    rows = [(*key, *said) for key, said in loads.items()]
    found = history.stats_at(spark.createDataFrame(asked, "request_id bigint, item_id string, rank int, requested_at timestamp"),
                             spark.createDataFrame(rows + rows[:30], REVIEW))
    want = spark.createDataFrame(want, found.schema)
    assert diff_rows(found.toPandas(), want.toPandas()) == ([], [])


def test_opinions_count_whole_words_of_reviews(spark):
    reviews = spark.createDataFrame([
        ("x", 5.0, "Great ANC", None), ("x", 2.0, None, "Good balance, by chance"), ("x", 3.0, "", "word " * 5000 + "anc, and a MIC"),
        ("y", 4.0, None, None), ("z", 1.0, "Soft", "soft")], "item_id string, rating double, title string, body string")
    stats = reviews.groupBy("item_id").avg("rating").withColumnRenamed("avg(rating)", "avg_rating")
    tags = spark.createDataFrame([("x", ["noise cancelling"]), ("y", [])], "item_id string, key_features array<string>")
    found = {tuple(r) for r in opinions.feature_opinions(reviews, stats, tags).collect()}
    assert found == {("x", "noise cancelling", 2, 4.0, round(4 - 10 / 3, 9), True), ("x", "microphone", 1, 3.0, round(3 - 10 / 3, 9), False),
                     ("z", "comfort", 1, 1.0, 0.0, False)}
