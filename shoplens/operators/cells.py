"""Approximate vector search over a two-level index, for catalogues too large to compare with every query.

Vectors are dealt to cells by their nearest centre, and inside each cell to
leaves of a few dozen close vectors. A leaf is one row that holds its centre,
ids and vectors. A query visits its nearest cells and in each of them only the
nearest leaves, where scores are exact. The number of cells and leaves it visits
grows with the square root of how many there are, so the share of vectors it is
compared with falls as the catalogue grows.

Cell centres are fitted on a bounded sample; leaves are formed inside tasks.
A cell that holds too much for one task is split into blocks by a hash of the
id, each with leaves of its own. A task holds the leaves of one block while the
queries that visit it pass by, so no vector is copied, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .search import SCORE_DECIMALS, rank_top_k


@dataclass(frozen=True)
class CellParams:
    """Vectors in a leaf (about), in a task and in the sample of centres; queries compared at once.

    A query visits ``cells`` times the square root of all cells, and ``leaves`` times that of a block's leaves.
    """

    leaf_rows: int = 48
    block_rows: int = 32_768
    sample_rows: int = 65_536
    query_rows: int = 4096
    cells: float = 1.0
    leaves: float = 4.5


def unit_rows(vectors) -> np.ndarray:
    """A matrix of vectors scaled to unit length."""
    x = np.array(list(vectors), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cluster(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` or fewer clusters of unit vectors by spherical k-means, from a fixed start."""
    start = np.random.default_rng(0).permutation(len(x))[:k]
    centres = np.unique(x[start], axis=0)
    for _ in range(rounds):
        own = nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each row, with bounded memory."""
    return np.concatenate([(x[i:i + 8192] @ centres.T).argmax(1) for i in range(0, len(x), 8192)] or [np.zeros(0, int)])


def build_cells(vectors: DataFrame, id_col: str, params: CellParams = CellParams()) -> tuple[DataFrame, DataFrame]:
    """Index ``vectors`` (``id_col`` and ``embedding``, finite and not all zero; ids distinct).

    Returns ``leaves`` (``cell, block, centre, ids, vectors``) and ``cells``
    (``cell, centre, held, blocks``), which has about the cube root of the catalogue's rows.
    """
    spark, rows = vectors.sparkSession, vectors.select(F.col(id_col).alias("id"), F.col("embedding").cast("array<float>"))
    total = rows.count()
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(2_000_000 * params.sample_rows / max(total, 1)) + 1)
    sample = [r.embedding for r in drawn.select("embedding").limit(params.sample_rows).toLocalIterator()]
    centres = cluster(unit_rows(sample), max(1, round(total ** (1 / 3)))) if sample else np.zeros((0, 1))
    shared = spark.sparkContext.broadcast(centres)

    @F.pandas_udf("int")
    def cell_of(embeddings: pd.Series) -> pd.Series:
        return pd.Series(nearest(unit_rows(embeddings), shared.value)) if len(embeddings) else pd.Series([], dtype="int32")

    dealt = rows.withColumn("cell", cell_of("embedding"))
    held = {r["cell"]: r["count"] for r in dealt.groupBy("cell").count().collect()}
    cells = [(c, [float(v) for v in centre], held[c], held[c] // params.block_rows + 1)
             for c, centre in enumerate(centres) if c in held]
    cells = spark.createDataFrame(cells, "cell int, centre array<double>, held bigint, blocks int")

    def leaves(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        raw = np.array(list(group.embedding), np.float32)
        x = unit_rows(raw)
        leaf = nearest(x, cluster(x, max(1, len(x) // params.leaf_rows)))
        order = np.lexsort((group.id.to_numpy(), leaf))
        parts = np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1)
        return pd.DataFrame({"cell": key[0], "block": key[1], "centre": [x[p].mean(0).tobytes() for p in parts],
                             "ids": [group.id.to_numpy()[p] for p in parts], "vectors": [raw[p].tobytes() for p in parts]})

    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    schema = T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("block", T.IntegerType()),
                           T.StructField("centre", T.BinaryType()), T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)),
                           T.StructField("vectors", T.BinaryType())])
    return (dealt.join(F.broadcast(cells.select("cell", "blocks")), "cell").select("cell", block, "id", "embedding")
            .groupBy("cell", "block").applyInPandas(leaves, schema)), cells


def _visit(leaves: pd.DataFrame, queries: pd.DataFrame, k: int, effort: float) -> pd.DataFrame:
    """Each query's best ``k`` vectors in its nearest leaves of one block, and how many it was ``compared`` with."""
    q = unit_rows(queries.query_vec)
    centres = np.frombuffer(b"".join(leaves.centre), np.float64).reshape(len(leaves), -1)
    sizes = leaves.ids.map(len).to_numpy()
    order = np.argsort(-(q @ centres.T), axis=1, kind="stable")
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    who, at = np.nonzero((np.arange(len(leaves)) < effort * len(leaves) ** 0.5) | (before < k))  # enough leaves for k results
    leaf, found = order[who, at], []
    for n in np.unique(leaf):
        rows = who[leaf == n]
        x = unit_rows(np.frombuffer(leaves.vectors.iloc[n], np.float32).reshape(sizes[n], -1))
        scores = q[rows] @ x.T
        keys = np.round(scores, SCORE_DECIMALS)
        floor = np.partition(keys, -k, axis=1)[:, -k, None] if sizes[n] > k else -np.inf
        r, c = np.nonzero(keys >= floor)
        found.append(pd.DataFrame({"row": rows[r], "id": np.asarray(leaves.ids.iloc[n])[c], "score": scores[r, c], "score_key": keys[r, c]}))
    best = pd.concat(found).sort_values(["row", "score_key", "id"], ascending=[True, False, True]).groupby("row").head(k)
    compared = np.bincount(who, weights=sizes[leaf], minlength=len(q)).astype(np.int64)
    return pd.DataFrame({"request_id": queries.request_id.to_numpy()[best.row], "id": best.id, "score": best.score,
                         "score_key": best.score_key, "compared": compared[best.row]})


def visit_cells(queries: DataFrame, leaves: DataFrame, cells: DataFrame, k: int, params: CellParams = CellParams()) -> DataFrame:
    """What each query finds in each block it visits: ``request_id, cell, block, id, score, score_key, compared``."""
    known = cells.orderBy("cell").collect()
    if not known:
        return leaves.selectExpr("0L request_id", "cell", "block", "ids[0] id", "0D score", "0D score_key", "0L compared").limit(0)
    shared = queries.sparkSession.sparkContext.broadcast((
        np.array([r.centre for r in known]), np.array([r.held for r in known]), [(r.cell, r.blocks) for r in known]))

    @F.pandas_udf("array<struct<cell:int,block:int>>")
    def near(vectors: pd.Series) -> pd.Series:
        centres, held, names = shared.value
        order = np.argsort(-(unit_rows(vectors) @ centres.T), axis=1, kind="stable") if len(vectors) else np.zeros((0, 1), int)
        before = np.cumsum(held[order], axis=1) - held[order]
        return pd.Series([[{"cell": names[c][0], "block": b} for c in own[(np.arange(len(own)) < params.cells * len(own) ** 0.5) | (b4 < 4 * k)]
                           for b in range(names[c][1])] for own, b4 in zip(order, before, strict=True)])

    asked = queries.select("request_id", "query_vec", F.explode(near("query_vec")).alias("to")).select(
        "to.*", F.lit(1).alias("query"), "request_id", "query_vec")
    no_request = F.lit(0).cast(queries.schema["request_id"].dataType)  # a null would turn ids to floats
    met = (leaves.withColumns({"query": F.lit(0), "request_id": no_request}).unionByName(asked, allowMissingColumns=True)
           .repartition("cell", "block").sortWithinPartitions("cell", "block", "query"))
    schema = T.StructType([queries.schema["request_id"], T.StructField("cell", T.IntegerType()), T.StructField("block", T.IntegerType()),
                           T.StructField("id", leaves.schema["ids"].dataType.elementType), T.StructField("score", T.DoubleType()),
                           T.StructField("score_key", T.DoubleType()), T.StructField("compared", T.LongType())])

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, own = None, []
        for batch in batches:
            for (cell, block, query), rows in batch.groupby(["cell", "block", "query"]):
                if place != (cell, block):
                    place, own = (cell, block), []
                if not query:
                    own.append(rows[["centre", "ids", "vectors"]])
                    continue
                own = [pd.concat(own, ignore_index=True)]
                for start in range(0, len(rows), params.query_rows):
                    found = _visit(own[0], rows.iloc[start:start + params.query_rows], k, params.leaves)
                    found.insert(1, "cell", cell)
                    found.insert(2, "block", block)
                    yield found

    return met.mapInPandas(visit, schema)


def search_cells(queries: DataFrame, leaves: DataFrame, cells: DataFrame, k: int, params: CellParams = CellParams()) -> DataFrame:
    """Approximate best ``k`` per query by cosine: ``request_id, rank, id, semantic_score``, ties to the smaller id."""
    found = visit_cells(queries, leaves, cells, k, params).select("request_id", "id", "score", "score_key")
    return rank_top_k(found, k, "request_id", "id").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "id", F.col("score").alias("semantic_score"))


def compared_share(queries: DataFrame, leaves: DataFrame, cells: DataFrame, k: int, params: CellParams = CellParams()) -> float:
    """Share of the indexed vectors that a query is compared with, on average."""
    visited = visit_cells(queries, leaves, cells, k, params).groupBy("request_id", "cell", "block").agg(F.max("compared").alias("n"))
    total, asked = cells.agg(F.sum("held")).first()[0], queries.count()
    return (visited.agg(F.sum("n")).first()[0] or 0) / max(total or 0, 1) / max(asked, 1)
