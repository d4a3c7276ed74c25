"""Blocked search equals brute force, whatever the block and chunk plan."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.operators import cells, search


def _data(spark, n_q=23, n_i=157, dims=8, seed=3):
    rng = np.random.default_rng(seed)
    q = rng.normal(size=(n_q, dims)).astype(np.float32)
    e = rng.normal(size=(n_i, dims)).astype(np.float32)
    if n_i > 11:
        e[10] = e[3]          # identical items: an exact tie broken by item id
        e[11] = e[3] * 2.0    # same direction, different length: also a tie
    if n_q > 5:
        q[5] = q[4]           # two requests with the same vector
    e /= np.linalg.norm(e, axis=1, keepdims=True)
    queries = spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in enumerate(q)],
                                    "request_id bigint, query_vec array<float>")
    items = spark.createDataFrame([(f"it{j:04d}", f"t{j}", [float(x) for x in v]) for j, v in enumerate(e)],
                                  "item_id string, title string, embedding array<float>")
    return q, e, queries, items


def _brute(q, e, k):
    qd, ed = q.astype(np.float64), e.astype(np.float64)
    s = (qd @ ed.T) / (np.linalg.norm(qd, axis=1)[:, None] * np.linalg.norm(ed, axis=1)[None, :])
    out = {}
    for i in range(len(q)):
        order = sorted(range(len(e)), key=lambda j: (-round(s[i, j], 12), f"it{j:04d}"))[:k]
        out[i] = [(f"it{j:04d}", s[i, j]) for j in order]
    return out


@pytest.mark.parametrize("plan", [dict(n_blocks=1, n_chunks=1), dict(n_blocks=3, n_chunks=5), dict()])
def test_semantic_search_matches_brute_force(spark, plan):
    q, e, queries, items = _data(spark)
    got = search.semantic_search(queries, items, k=10, **plan).collect()
    want = _brute(q, e, 10)
    by_req = {}
    for r in sorted(got, key=lambda r: (r["request_id"], r["rank"])):
        by_req.setdefault(r["request_id"], []).append((r["item_id"], r["semantic_score"]))
    assert set(by_req) == set(want)
    for rid, rows in by_req.items():
        assert [i for i, _ in rows] == [i for i, _ in want[rid]]
        assert np.allclose([s for _, s in rows], [s for _, s in want[rid]], atol=1e-9)
    assert [i for i, _ in by_req[4]] == [i for i, _ in by_req[5]]


def test_fewer_items_than_k(spark):
    q, e, queries, items = _data(spark, n_q=4, n_i=6)
    got = search.semantic_search(queries, items, k=10, n_blocks=2, n_chunks=2)
    assert got.groupBy("request_id").count().filter("count != 6").count() == 0


def test_cosine_scores_cover_every_pair(spark):
    q, e, queries, items = _data(spark, n_q=5, n_i=30)
    got = search.cosine_scores(queries, items, n_blocks=2, n_chunks=3).toPandas()
    assert len(got) == 5 * 30
    want = _brute(q, e, 30)
    for rid, rows in want.items():
        sub = got[got.request_id == rid].set_index("item_id")["score"]
        for item, s in rows:
            assert abs(sub[item] - s) < 1e-9


def test_top_dot_products_ties_to_lower_item(spark):
    users = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 0.0])], "user_idx int, features array<float>")
    items = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(7)], "item_idx int, features array<float>")
    got = search.top_dot_products(users, items, 3, n_blocks=1, n_chunks=2).orderBy("user_idx", "rank").collect()
    assert [(r["user_idx"], r["item_idx"]) for r in got] == [(0, 2), (0, 5), (0, 1), (1, 0), (1, 1), (1, 2)]


def _clustered(spark, n, n_lines=40, dims=8, seed=11):
    """Listings in lines of close vectors, one line holding a third, and queries near them."""
    rng = np.random.default_rng(seed)
    lines = rng.normal(size=(n_lines, dims))
    own = np.where(rng.random(n) < 0.33, 0, rng.integers(0, n_lines, n))
    items = [(int(i), [float(x) for x in v]) for i, v in enumerate(lines[own] + 0.2 * rng.normal(size=(n, dims)))]
    queries = [(int(i), [float(x) for x in v]) for i, v in enumerate(lines[rng.integers(0, n_lines, 60)] + 0.2 * rng.normal(size=(60, dims)))]
    return (spark.createDataFrame(queries, "request_id bigint, query_vec array<float>"),
            spark.createDataFrame(items, "listing_id bigint, embedding array<float>"))


@pytest.mark.parametrize("params", [cells.CellParams(), cells.CellParams(block_rows=150, query_rows=20)])
def test_cell_search_recall_and_scores(spark, params):
    queries, items = _clustered(spark, 3000)
    leaves, centres = cells.build_cells(items, "listing_id", params)
    got = cells.search_cells(queries, leaves, centres, 10, params).toPandas()
    named = items.select(F.col("listing_id").alias("item_id"), F.lit("").alias("title"), "embedding")
    exact = search.semantic_search(queries, named, k=10).toPandas()
    assert (got.groupby("request_id").id.nunique() == 10).all() and got.request_id.nunique() == 60
    both = got.merge(exact, left_on=["request_id", "id"], right_on=["request_id", "item_id"])
    assert len(both) >= 0.95 * len(exact) and np.allclose(both.semantic_score_x, both.semantic_score_y, atol=1e-9)
    ranked = got.sort_values(["request_id", "semantic_score", "id"], ascending=[True, False, True])
    assert (ranked["rank"].to_numpy().reshape(60, 10) == np.arange(1, 11)).all()


def test_compared_share_falls_as_the_catalogue_grows(spark):
    shares = []
    for n in (500, 5000, 50_000):
        queries, items = _clustered(spark, n)
        shares.append(cells.compared_share(queries, *cells.build_cells(items, "listing_id"), 10))
    assert shares[0] > 1.2 * shares[1] and shares[1] > 1.5 * shares[2] > 0, shares


def test_cell_search_of_small_catalogues(spark):
    queries, items = _clustered(spark, 4)
    assert cells.search_cells(queries, *cells.build_cells(items, "listing_id"), 10).count() == 240
    assert cells.search_cells(queries, *cells.build_cells(items.limit(0), "listing_id"), 10).count() == 0
    assert cells.search_cells(queries.limit(0), *cells.build_cells(items, "listing_id"), 10).count() == 0


def test_large_search_returns_only_the_best_of_each_query(spark):
    """Tasks hand on ``k`` rows per query and not ``k`` per part of the index, and skip no item that belongs to them."""
    rng = np.random.default_rng(5)
    lines = rng.normal(size=(30, 8))
    e = (lines[rng.integers(0, 30, 6000)] + 0.3 * rng.normal(size=(6000, 8))).astype(np.float32)
    e[4000:4040] = e[7]  # exact ties
    q = (lines[rng.integers(0, 30, 1100)] + 0.3 * rng.normal(size=(1100, 8))).astype(np.float32)
    q[0] = e[7]
    queries = spark.createDataFrame([(2 ** 60 + i, v.tolist()) for i, v in enumerate(q)], "request_id bigint, query_vec array<float>")
    items = spark.createDataFrame([(f"it{j:04d}", v.tolist()) for j, v in enumerate(e)], "item_id string, embedding array<float>")
    got = search.blocked_scores(queries, items, k=10).toPandas()
    assert len(got) == 11_000
    found = got.sort_values(["request_id", "rank"]).groupby("request_id").item_id.agg(list)
    want = _brute(q, e, 10)
    assert all(found[2 ** 60 + i] == [item for item, _ in rows] for i, rows in want.items())


def test_dot_products_of_a_large_catalogue(spark):
    rng = np.random.default_rng(6)
    u, v = (np.abs(rng.normal(size=(n, 5))).astype(np.float32) for n in (1100, 5000))
    users = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(u)], "user_idx int, features array<float>")
    items = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "item_idx int, features array<float>")
    got = search.top_dot_products(users, items, 10).toPandas().sort_values(["user_idx", "rank"])
    scores = (u.astype(float) @ v.T.astype(float)).astype(np.float32)
    assert (got.item_idx.to_numpy().reshape(1100, 10) == np.argsort(-scores, axis=1, kind="stable")[:, :10]).all()


def test_cell_search_copies_no_vectors(spark):
    """Queries come to the vectors, which stay where they are however many queries there are."""
    queries, items = _clustered(spark, 500)
    queries = queries.withColumn("request_id", F.col("request_id") + 2 ** 60)
    leaves, centres = cells.build_cells(items, "listing_id")
    found = cells.search_cells(queries, leaves, centres, 10)
    assert "sequence(0" not in found._jdf.queryExecution().toString()
    assert {r.request_id for r in found.collect()} == {2 ** 60 + i for i in range(60)}


def test_blocks_need_few_copies_of_the_index():
    n_blocks, n_chunks = search.plan_blocks(200_000, 500_000, 12)
    assert n_blocks * 500_000 + n_chunks * 200_000 < 10 * 700_000


def test_every_pair_needs_few_copies_of_both_tables():
    for n_queries, n_items in ((200_000, 500_000), (1_200_000, 3_000_000)):
        n_blocks, n_chunks = search.plan_blocks(n_queries, n_items, 12, every_pair=True)
        assert n_blocks * n_chunks >= 12
        assert n_blocks * n_items + n_chunks * n_queries < 10 * (n_queries + n_items)


def test_worse_items_are_dropped_without_ranking_all(monkeypatch):
    """Only the final best are put in order; exact ties, of which any number may exist, still take no more room."""
    rng = np.random.default_rng(8)
    q, x = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (rng.normal(size=(300, 8)), rng.normal(size=(40_000, 8))))
    for ties in (False, True):
        if ties:
            x[:] = x[0]
        ranked = []
        keep_best = search._Best.keep_best
        with monkeypatch.context() as m:
            m.setattr(search._Best, "keep_best", lambda self: ranked.append(self.n_found) or keep_best(self))
            block = search._Best(pa.array(range(300)), q, 10, True, np.zeros((0, 1)))
            for start in range(0, len(x), 1000):
                block.add(pa.table([pa.array(range(start, start + 1000))], names=["0"]), x[start:start + 1000])
                assert block.n_found <= block.room
            found = [pa.chunked_array([part[1]]) if isinstance(part[1], pa.Array) else part[1] for part in block.results()]
        got = np.concatenate([part.to_numpy() for part in found]).reshape(300, 10)
        assert (got == np.argsort(-np.round(q @ x.T, 12), axis=1, kind="stable")[:, :10]).all()
        assert ties or ranked == [3000]


def _topics(n_queries, n_items, seed=12):
    """Queries and items around 40 directions; many queries are equal, and some have no direction."""
    rng = np.random.default_rng(seed)
    lines = rng.normal(size=(40, 16))
    q, e = (lines[rng.integers(0, 40, n)] + 0.2 * rng.normal(size=(n, 16)) for n in (n_queries, n_items))
    q[:n_queries // 4] = q[0]
    q[-5:] = 0
    return q.astype(np.float32), e.astype(np.float32)


def test_items_are_sent_only_where_they_can_matter(spark):
    """More queries need more blocks, but an item is not copied to all of them."""
    q, e = _topics(4000, 6000)
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q[:-5])], "request_id bigint, query_vec array<float>")
    items = spark.createDataFrame([(f"it{j:04d}", v.tolist()) for j, v in enumerate(e)], "item_id string, embedding array<float>")
    seeds = spark.sparkContext.broadcast(search._matrix(pa.array(e.tolist()), True))
    block, needed_by = search._deal(queries, len(q) - 5, 16, 10, "request_id", "query_vec", "embedding", True, seeds)
    held = [r["count"] for r in queries.groupBy(block.alias("block")).count().collect()]
    assert len(held) == 16 and max(held) < 2 * len(q) / 16
    assert items.select(F.explode(needed_by)).count() < 4 * len(e)


def test_dealt_queries_miss_no_item(spark):
    q, e = _topics(3000, 5000)
    users = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(q)], "user_idx int, features array<float>")
    items = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(e)], "item_idx int, features array<float>")
    got = search.top_dot_products(users, items, 10).toPandas().sort_values(["user_idx", "rank"])
    scores = np.einsum("ij,kj->ik", q.astype(float), e.astype(float)).astype(np.float32)
    assert (got.item_idx.to_numpy().reshape(len(q), 10) == np.argsort(-scores, axis=1, kind="stable")[:, :10]).all()


def test_queries_are_compared_with_few_items_of_other_topics():
    q, e = (v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9) for v in _topics(4000, 6000))
    block = search._Best(pa.array(range(len(q) - 5)), q[:-5].astype(float), 10, True, e[::2])
    needed = block.groups.needs(e)[0]
    assert needed.sum(0) @ np.diff(block.starts) < 0.15 * len(q) * len(e)


def test_a_larger_index_is_bounded_by_more_of_its_items(spark, monkeypatch):
    """Bounds from few of many items are loose, and comparisons would grow faster than the index."""
    drawn = []
    deal = search._deal
    monkeypatch.setattr(search, "_deal", lambda *args: drawn.append(len(args[-1].value)) or deal(*args))
    vector = "array(cast(sin(id) AS float), cast(cos(id * 3) AS float), cast(sin(id * 7) AS float))"
    queries = spark.range(1100).selectExpr("id AS request_id", f"{vector} AS query_vec")
    for n in (20_000, 80_000):
        search.blocked_scores(queries, spark.range(n).selectExpr("id AS item_id", f"{vector} AS embedding"), k=10)
    assert drawn == [20_000, 80_000]
