"""Exact top-k search by inner product over a pivot-distance index.

The largest inner product is the smallest distance once every vector gets one
more component that evens out the lengths. In that space each vector is keyed
by its nearest pivot and its distance to it. A query then knows, from its own
distance to the pivot and the triangle inequality, how near any vector of an
annulus (a run of sorted distances) can be at best. It visits annuli from the
most promising one outwards and stops when the bound falls below the k-th score
it already has; a bounded sample of vectors gives every query a first score to
beat, which spares it whole cells.

Cells are cut into blocks of bounded size by a hash of the id, so a vector that
makes up a third of the table spreads over many tasks, and queries meet blocks
in groups of bounded size. Scores are exact for whole-number vectors.

Vectors that are null or hold null or non-finite components take no part; a
shorter vector counts as padded with zeros. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import stored, table

#: Pivots, and vectors in the sample that gives first scores to beat.
PIVOTS, SAMPLE = 32, 1024
#: Vectors of a block, queries that meet a block at once, vectors of an annulus.
BLOCK, QUERIES, ANNULUS = 16_384, 4096, 1024


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances between rows."""
    square = (x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def search_block(vectors: np.ndarray, ids: np.ndarray, distance: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 to_pivot: np.ndarray, beat: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, ...]:
    """Rows of ``(query, vector, score)`` with each query's best k of one block, leaving out what cannot win.

    ``distance`` and ``to_pivot`` are distances to the block's pivot, ``reach``
    the even squared length of the vectors, ``beat`` a score that k vectors
    elsewhere are known to reach.
    """
    order = np.argsort(distance, kind="stable")
    vectors, ids, distance = vectors[order], ids[order], distance[order]
    starts = np.arange(0, len(ids), ANNULUS)
    inner, outer = distance[starts], distance[np.minimum(starts + ANNULUS, len(ids)) - 1]
    gap = np.maximum(np.maximum(to_pivot[:, None] - outer, inner - to_pivot[:, None]), 0)
    bound = ((queries**2).sum(1)[:, None] + reach - gap**2) / 2
    bound += 1e-6 * (1 + np.abs(bound))  # rounding must not hide a tie
    visit, beat = np.argsort(-bound, axis=1), beat.copy()
    best = np.full((len(queries), k), -np.inf)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    open_ = np.arange(len(queries))
    for step in range(len(starts)):
        open_ = open_[bound[open_, visit[open_, step]] >= beat[open_]]
        for annulus in np.unique(visit[open_, step]):
            q = open_[visit[open_, step] == annulus]
            rows = slice(starts[annulus], starts[annulus] + ANNULUS)
            scores = queries[q] @ vectors[rows].T
            scores[query_ids[q][:, None] == ids[rows]] = -np.inf
            floor = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(q), -np.inf)
            at, column = np.nonzero((scores >= np.maximum(floor, beat[q])[:, None]) & (scores > -np.inf))
            who = np.concatenate([np.repeat(np.arange(len(q)), k), at])
            score = np.concatenate([best[q].ravel(), scores[at, column]])
            found = np.concatenate([best_id[q].ravel(), ids[rows][column]])
            ranked = np.lexsort((found, -score, who))
            first = np.searchsorted(who[ranked], np.arange(len(q)))
            keep = ranked[first[:, None] + np.arange(k)]
            best[q], best_id[q] = score[keep], found[keep]
            beat[q] = np.maximum(beat[q], best[q, -1])
    at, rank = np.nonzero(best > -np.inf)
    return query_ids[at], best_id[at, rank], best[at, rank]


def top_k(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """Each query's k best other vectors: ``query_id, rank, vec_id, score``.

    ``vectors`` holds ``vec_id`` and ``embedding`` (array of double); the rows for
    which the column ``is_query`` is true are searched against all rows.
    """
    spark = vectors.sparkSession
    fine = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('Infinity'))"
    usable = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(fine)
    shape = usable.agg(F.max(F.size("embedding")), F.max(F.expr(
        "aggregate(embedding, 0d, (s, x) -> s + x * x)"))).first()
    width, reach = shape[0] or 1, float(shape[1] or 0)
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample, sample_ids = np.zeros((len(drawn), width + 1)), np.array([r.vec_id for r in drawn], np.int64)
    for row, r in zip(sample, drawn, strict=True):
        row[:len(r.embedding)] = r.embedding
    sample[:, -1] = np.sqrt(np.maximum(reach - (sample**2).sum(1), 0))
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(PIVOTS, len(pivots))).astype(int)] if len(pivots) else np.zeros((1, width + 1))

    @F.pandas_udf("cell int, distance double, vector binary")
    def key(embeddings: pd.Series) -> pd.DataFrame:
        x = np.zeros((len(embeddings), width + 1))
        for row, v in zip(x, embeddings, strict=True):
            row[:len(v)] = v
        x[:, -1] = np.sqrt(np.maximum(reach - (x**2).sum(1), 0))
        d = _distances(x, pivots)
        return pd.DataFrame({"cell": d.argmin(1), "distance": d.min(1), "vector": [v.tobytes() for v in x[:, :width]]})

    index = stored(usable.select("vec_id", "asks", key("embedding").alias("key")).select("vec_id", "asks", "key.*"), "vector-index")
    cells = {r.cell: r for r in index.groupBy("cell").agg(
        F.count("*").alias("n"), F.min("distance").alias("inner"), F.max("distance").alias("outer"),
        F.sum(F.col("asks").cast("int")).alias("asking")).collect()}
    groups = sum(r.asking or 0 for r in cells.values()) // QUERIES + 1
    blocks = {c: r.n // BLOCK + 1 for c, r in cells.items()}
    span = {c: (r.inner, r.outer) for c, r in cells.items()}

    @F.pandas_udf("array<struct<cell:int,block:int,distance:double,beat:double>>")
    def targets(ids: pd.Series, packed: pd.Series) -> pd.Series:
        q = _matrix(packed)
        scores = q @ sample[:, :width].T
        scores[ids.to_numpy()[:, None] == sample_ids] = -np.inf
        beat = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(q), -np.inf)
        d = _distances(np.column_stack([q, np.zeros(len(q))]), pivots)
        out: list[list[dict]] = [[] for _ in q]
        for cell, (inner, outer) in span.items():
            gap = np.maximum(np.maximum(d[:, cell] - outer, inner - d[:, cell]), 0)
            bound = ((q**2).sum(1) + reach - gap**2) / 2
            for i in np.flatnonzero(bound + 1e-6 * (1 + np.abs(bound)) >= beat):
                out[i] += [{"cell": cell, "block": b, "distance": d[i, cell], "beat": beat[i]} for b in range(blocks[cell])]
        return pd.Series(out)

    n_blocks = F.create_map(*(F.lit(x) for item in (blocks or {0: 1}).items() for x in item))
    held = index.select(
        "cell", F.pmod(F.xxhash64("vec_id"), n_blocks[F.col("cell")]).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "vec_id", "distance", "vector")
    asked = index.where("asks").select("vec_id", "vector", F.explode(targets("vec_id", "vector")).alias("to")).select(
        "to.*", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("group"), "vec_id", "vector")

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        got = search_block(_matrix(rows.vector), rows.vec_id.to_numpy(), rows.distance.to_numpy(), _matrix(queries.vector),
                           queries.vec_id.to_numpy(), queries.distance.to_numpy(), queries.beat.to_numpy(), k, reach)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), got, strict=True)))

    keys = ("cell", "block", "group")
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector: ``query_id, rank, vec_id, score``.

    Components are scaled to whole numbers first (256 steps a unit), so scores
    are exact and repeatable.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    scaled = table(spark, base_dir, "embeddings").select("vec_id", F.when(F.expr(
        "forall(embedding, x -> x is not null and abs(x) < double('Infinity'))"), whole).alias("embedding"))
    return top_k(scaled, F.col("vec_id") % 50 == 0, 5).withColumn("score", F.col("score").cast("bigint"))
