"""Connected groups, rings of accounts and grouped listings against plain versions on rows made up for these tests."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from shoplens.operators import listings, rings

START = datetime(2024, 1, 1)


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        p, q = sorted((find(a), find(b)))
        root[q] = p
    return {n: find(n) for n in nodes}


def _reviews(seed):
    """One product that a third of the accounts review, one account that reviews everything, and planted rings."""
    rng = random.Random(seed)
    rows = [(f"u{u:03}", "p000", rng.uniform(0, 400)) for u in range(0, 120, 2)]
    rows += [("busy", f"p{i:03}", rng.uniform(0, 400)) for i in range(60)]
    rows += [(f"u{rng.randrange(120):03}", f"p{int(rng.random() ** 2 * 60):03}", rng.uniform(0, 400)) for _ in range(350)]
    for ring in range(12):  # up to 20 products each, some at the very edge of the time span
        items, day = rng.sample(range(60), rng.choice([2, 3, 5, 9, 14, 20])), rng.uniform(0, 300)
        for member in range(4):
            for i in items[: max(2, int(len(items) * rng.uniform(0.5, 1)))]:
                rows.append((f"r{ring:02}-{member}", f"p{i:03}", day + rng.choice([0, 10, 30, 31])))
    return rows + [(None, "p001", 1.0), (None, "p002", 1.0)] + rows[:20]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rings_equal_a_plain_comparison_of_all_accounts(spark, seed):
    rows = [(u, i, START + timedelta(days=d)) for u, i, d in _reviews(seed)]
    seen = {}
    for u, i, t in rows:
        if u:
            seen.setdefault(u, {}).setdefault(i, set()).add(t)
    links = []
    for a, b in combinations(sorted(seen), 2):
        m = sum(any(abs(s - t) <= timedelta(days=30) for s in seen[a][i] for t in seen[b][i]) for i in seen[a].keys() & seen[b].keys())
        if m >= 2 and 2 * m >= len(seen[a]) and 2 * m >= len(seen[b]):
            links.append((a, b))
    roots = _roots({u for link in links for u in link}, links)
    names = list(roots.values())
    want = {(u, r, names.count(r), sum(u in link for link in links)) for u, r in roots.items()}
    found = rings.review_rings(spark.createDataFrame(rows, "user_id string, item_id string, reviewed_at timestamp")).collect()
    assert len(want) > 20 and len(found) == len(want) and {tuple(r) for r in found} == want


def _listings():
    """Product lines of different size, one of a third of all rows, copies of another length, and single listings."""
    rng = np.random.default_rng(4)
    lines = rng.normal(size=(12, 16))
    x = np.concatenate([lines[0] + rng.normal(scale=0.12, size=(150, 16)), lines[rng.integers(0, 12, 250)] + rng.normal(scale=0.14, size=(250, 16)),
                        rng.normal(size=(40, 16))]).astype(np.float32)
    x = np.concatenate([x, x[:5] * 3])
    return rng.permutation(10_000)[:len(x)].tolist(), x, x / np.linalg.norm(x, axis=1, keepdims=True)


def test_links_of_one_bucket_connect_what_all_pairs_connect():
    _, _, unit = _listings()
    bucket = np.repeat([3, 5, 9], [200, 1, len(unit) - 201])
    pairs = np.nonzero(np.triu((unit @ unit.T >= 0.97) & (bucket[:, None] == bucket), 1))
    found = listings.bucket_links(bucket, unit, 0.97)
    assert 0 < len(found[0]) < len(pairs[0])
    assert _roots(range(len(unit)), zip(*found)) == _roots(range(len(unit)), zip(*pairs))
    assert len(listings.bucket_links(bucket[:0], unit[:0], 0.97)[0]) == 0


@pytest.mark.parametrize("params", [listings.GroupParams(), listings.GroupParams(cuts=40, bucket_rows=60)])
def test_listing_groups_equal_a_comparison_of_all_pairs(spark, params):
    ids, x, unit = _listings()
    roots = _roots(ids, [(ids[i], ids[j]) for i, j in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.97, 1)))])
    names = list(roots.values())
    want = {(i, r, names.count(r)) for i, r in roots.items()}
    df = spark.createDataFrame(list(zip(ids, x.tolist())), "listing_id bigint, embedding array<float>")
    found = [tuple(r) for r in listings.group_listings(df, params).collect()]
    assert len(set(names)) > 20 and sorted(i for i, _, _ in found) == sorted(ids)
    assert len(want & set(found)) >= 0.99 * len(want)
    assert listings.group_listings(df.limit(0), params).count() == 0


def test_listings_are_compared_one_cut_at_a_time(spark):
    """Only one copy of the vectors is shuffled at once, and the session's setting is left as it was."""
    rows = [(i, [1.0, i % 2 * 1.0, 0.1 * (i % 3 == 0)]) for i in range(12)]
    before = spark.conf.get(listings.DROP_SHUFFLES)
    found = listings.alike_links(spark.createDataFrame(rows, "listing_id bigint, embedding array<float>"), listings.GroupParams(cuts=3))
    assert "posexplode" not in found._jdf.queryExecution().toString()
    assert {(r.a % 2, r.b % 2) for r in found.collect()} == {(0, 0), (1, 1)}
    assert spark.conf.get(listings.DROP_SHUFFLES) == before
