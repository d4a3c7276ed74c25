"""Related products against a plain count, with a very active user and a very popular item."""

import random
from collections import defaultdict
from math import sqrt

import numpy as np
import pytest

from shoplens.operators import related


def _reviews(seed=2):
    """One user and one item each take part in about a third of all rows."""
    rng = random.Random(seed)
    pairs = {(0, i) for i in range(150)} | {(u, 0) for u in range(150)}
    return sorted(pairs | {(rng.randrange(60), rng.randrange(80)) for _ in range(200)})


@pytest.mark.parametrize("chunk", [256, 7])
def test_common_reviewers_equal_a_plain_count(spark, chunk):
    pairs = _reviews()
    want = defaultdict(int)
    for u, i in pairs:
        for v, j in pairs:
            if u == v and i < j:
                want[i, j] += 1
    df = spark.createDataFrame(pairs, "user_idx int, item_idx int")
    assert {(r.a, r.b): r.n_common for r in related.common_reviewers(df, chunk).collect()} == want


def test_ten_most_similar_items_each(spark):
    pairs = _reviews()
    rows = [(f"u{u}", f"item{i:03}", u, 900 - i, 5.0) for u, i in pairs]  # numbers run against ids
    users = defaultdict(set)
    for _, item, u, _, _ in rows:
        users[item].add(u)
    want = set()
    for item, own in users.items():
        both = [(-round(len(own & other) / sqrt(len(own) * len(other)), 9), name, len(own & other))
                for name, other in users.items() if name != item and len(own & other) >= 2]
        want |= {(item, n + 1, name, common, -s) for n, (s, name, common) in enumerate(sorted(both)[:10])}
    df = spark.createDataFrame(rows, "user_id string, item_id string, user_idx int, item_idx int, rating double")
    assert {tuple(r) for r in related.also_reviewed(df).collect()} == want
    assert related.also_reviewed(df.limit(0)).count() == 0


def test_blocks_and_chunks_change_no_related_items(spark):
    rows = [(f"u{u}", f"item{i:03}", u, 900 - i, 5.0) for u, i in _reviews()]
    df = spark.createDataFrame(rows, "user_id string, item_id string, user_idx int, item_idx int, rating double")
    want = sorted(tuple(r) for r in related.also_reviewed(df).collect())
    assert want and sorted(tuple(r) for r in related.also_reviewed(df, chunk=9, block_rows=120).collect()) == want


def test_pairs_of_a_very_active_user_are_not_sent(spark):
    """Pairs of items are counted where they are found: a user with 3,000 reviews has 4.5 million of them."""
    pairs = spark.range(3000).selectExpr("0 AS user_idx", "cast(id AS int) AS item_idx").union(
        spark.range(3000).selectExpr("cast(1 + id % 1000 AS int)", "cast(id AS int)"))
    rows = pairs.selectExpr("cast(user_idx AS string) AS user_id", "format_string('%05d', item_idx) AS item_id", "user_idx", "item_idx")
    found = related.also_reviewed(rows)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "flatten" not in plan
    got = {(r.item_id, r["rank"], r.related_item_id, r.n_common, r.similarity) for r in found.collect()}
    want = set()
    for i in range(3000):
        both = [j for j in range(i % 1000, 3000, 1000) if j != i]
        want |= {(f"{i:05}", n + 1, f"{j:05}", 2, 1.0) for n, j in enumerate(both)}
    assert got == want


def test_similarities_are_rounded_as_in_sql(spark):
    values = [2 / 2048, 3 / 1024, 1 / 3, 0.1234567885, 1.0]
    want = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").selectExpr("round(v, 9)").collect()]
    assert (related._rounded(np.array(values)) / 1e9).tolist() == want
