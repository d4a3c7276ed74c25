"""New users' factors reach the true minimum; chosen settings equal a plain recount."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.config import AlsParams
from shoplens.operators import fold_in, tuning


def _best_by_support(a, b):
    """The exact minimum, by trying every set of non-zero factors."""
    best = (0.0, np.zeros(len(b)))
    for size in range(1, len(b) + 1):
        for on in map(list, itertools.combinations(range(len(b)), size)):
            x = np.zeros(len(b))
            x[on] = np.linalg.solve(a[np.ix_(on, on)], b[on])
            if (x >= 0).all():
                best = min(best, (x @ a @ x - 2 * b @ x, x), key=lambda found: found[0])
    return best[1]


def test_folded_in_factors_are_the_true_minimum(spark):
    rng = np.random.default_rng(9)
    items = {i: np.maximum(0, rng.normal(0.3, 1, 4)).astype(np.float32) for i in range(40)}
    ratings = [(u, int(i), float(rng.integers(1, 6))) for u in range(30) for i in rng.choice(50, rng.integers(1, 9), replace=False)]
    ratings += [(99, i, 4.0) for i in range(40)] + [(77, 45, 3.0)]  # 77 rated nothing that has factors
    factors = "id int, features array<float>"
    got = fold_in.fold_in(spark.createDataFrame(ratings, "user_idx int, item_idx int, rating float"),
                          spark.createDataFrame([(u, [1.0] * 4) for u in range(5)], factors),
                          spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], factors), 4, 0.1).collect()
    own = {u: [(items[i].astype(float), r) for x, i, r in ratings if x == u and i in items] for u in {r[0] for r in ratings}}
    assert {r.user_idx for r in got} == {u for u, rows in own.items() if u >= 5 and rows}
    for r in got:
        v, y = np.array([x for x, _ in own[r.user_idx]]), np.array([y for _, y in own[r.user_idx]])
        assert r.n_ratings == len(y) and min(r.features) >= 0

        def loss(u, v=v, y=y):
            return ((y - v @ u) ** 2).sum() + 0.1 * len(y) * (u @ u)

        best = loss(_best_by_support(v.T @ v + 0.1 * len(y) * np.eye(4), v.T @ y))
        assert loss(np.array(r.features, float)) <= best * 1.001 + 1e-9


def test_blend_weights_equal_a_plain_recount(spark):
    rng = np.random.default_rng(1)
    rows = [(r, f"u{r % 7}", f"i{i:02}", round(float(rng.random()), 1), round(float(rng.random()), 1)) for r in range(20) for i in range(15)]
    liked = {(f"u{u}", f"i{i:02}") for u, i in ((1, 3), (1, 9), (2, 0), (5, 14), (6, 99))}
    df = spark.createDataFrame(rows, "request_id bigint, user_id string, item_id string, semantic_norm double, als_norm double")
    likes = spark.createDataFrame(sorted(liked), "user_id string, item_id string")
    got = {r.alpha: r for r in tuning.tune_blend(df, likes).collect()}
    means = {}
    for step in range(11):
        alpha, first = step / 10, []
        for request in range(20):
            own = sorted((-(alpha * s + (1 - alpha) * t), item, user) for r, user, item, s, t in rows if r == request)
            places = [n + 1 for n, (_, item, user) in enumerate(own) if (user, item) in liked]
            first += places[:1]
        means[alpha] = round(sum(1 / n for n in first) / len(first), 12)
        assert got[alpha].n_requests == len(first) and got[alpha].mrr == pytest.approx(means[alpha])
        assert got[alpha].hit_share == pytest.approx(sum(n <= 10 for n in first) / len(first))
    best = max(means, key=lambda a: (means[a], -round(abs(a - 0.7), 9), a))
    assert [a for a, r in got.items() if r.chosen] == [best]
    none = tuning.tune_blend(df, likes.limit(0)).collect()
    assert len(none) == 11 and {(r.n_requests, r.mrr, r.hit_share) for r in none} == {(0, None, None)}
    assert [r.alpha for r in none if r.chosen] == [0.7]


def test_factor_settings_are_judged_on_held_out_ratings(spark):
    rng = np.random.default_rng(3)
    users, items = rng.random((60, 2)), rng.random((40, 2))
    rows = [(u, i, float(1 + 3 * users[u] @ items[i]), "test" if rng.random() < 0.2 else "train")
            for u in range(60) for i in range(40) if rng.random() < 0.4]
    split = spark.createDataFrame(rows, "user_idx int, item_idx int, rating float, split string")
    table, best = tuning.tune_factors(split, AlsParams(max_iter=5), (1, 3), (0.05, 2.0))
    got = table.orderBy(F.col("rmse")).collect()
    assert len(got) == 4 and [r.chosen for r in got] == [True, False, False, False]
    assert (best.rank, best.reg) == (got[0]["rank"], got[0].reg) and got[0].reg == 0.05 and got[0].rmse < got[0].baseline_rmse
    assert len({(r.n_scored, round(r.baseline_rmse, 9)) for r in got}) == 1
