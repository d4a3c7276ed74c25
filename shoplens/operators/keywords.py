"""Keyword search: products ranked by the query words they contain (BM25), without any vector.

Only words that some query uses are kept of a product, with their weight.
Products are dealt to chunks and distinct queries to blocks; a task holds one
chunk's inverted index against one block and keeps each query's best products.
A word that most products contain is thereby spread over all chunks, and only
the best rows of each chunk are shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .search import rank_top_k

#: Products of a chunk and queries of a block, at most about.
CHUNK, BLOCK = 50_000, 2_000


def words(text) -> Column:
    """Runs of letters, marks and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{Nd}]+"), lambda w: w != "")


def _best(products: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's best ``k`` products of one chunk."""
    products = products.sort_values("item_id").reset_index(drop=True)
    held = products[["terms", "weights"]].explode(["terms", "weights"])
    lists = {word: (own.index.to_numpy(), own.weights.to_numpy(float)) for word, own in held.groupby("terms")}
    out, score = [], np.zeros(len(products))
    for key, asked in zip(queries["key"], queries.terms, strict=True):
        found = [lists[w] for w in asked if w in lists]
        if not found:
            continue
        rows = np.unique(np.concatenate([at for at, _ in found]))
        for at, weight in found:
            score[at] += weight
        values = np.round(score[rows], 9)
        score[rows] = 0
        best = np.lexsort((rows, -values))[:k]
        out.append(pd.DataFrame({"key": key, "item_id": products.item_id.to_numpy()[rows[best]], "keyword_score": values[best]}))
    return pd.concat(out) if out else pd.DataFrame({"key": [], "item_id": [], "keyword_score": []})


def keyword_search(requests: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products that share most with each query: ``request_id, rank, item_id, title, keyword_score``.

    ``requests`` holds ``request_id, query``; ``products`` holds ``item_id,
    title, product_text``. Queries with the same words are answered once. Ties
    go to the lower item id; products without a common word never appear.
    """
    asked = requests.select("request_id", F.sort_array(F.array_distinct(words("query"))).alias("terms")).where("size(terms) > 0")
    asked = asked.withColumn("key", F.array_join("terms", " "))
    queries = asked.groupBy("key").agg(F.first("terms").alias("terms"))
    texts = products.select("item_id", words("product_text").alias("all")).select("item_id", "all", F.size("all").alias("len"))
    total = texts.agg(F.count("*").alias("n"), F.avg("len").alias("len")).first()
    used = queries.select(F.explode("terms").alias("term")).distinct()
    counts = (texts.select("item_id", "len", F.explode("all").alias("term")).join(used, "term")
              .groupBy("item_id", "len", "term").agg(F.count("*").alias("f")))
    rarity = counts.groupBy("term").agg(F.count("*").alias("n")).select(
        "term", F.log(1 + (F.lit(total.n) - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf"))
    weight = F.col("idf") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("len") / F.lit(total.len or 1.0))
    found = counts.join(rarity, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("own"))
    chunks = max(total.n // CHUNK + 1, min(products.sparkSession.sparkContext.defaultParallelism, total.n // 500 + 1))
    blocks = queries.count() // BLOCK + 1
    held = found.select(F.pmod(F.xxhash64("item_id"), F.lit(chunks)).alias("chunk"), F.explode(F.expr(f"sequence(0, {blocks - 1})")).alias("block"),
                        "item_id", F.col("own.term").alias("terms"), F.col("own.weight").alias("weights"))
    sought = queries.select(F.explode(F.expr(f"sequence(0L, {chunks - 1}L)")).alias("chunk"),
                            F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"), "key", "terms")

    def best(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        return _best(rows, own, k)

    scored = held.groupBy("chunk", "block").cogroup(sought.groupBy("chunk", "block")).applyInPandas(
        best, "key string, item_id string, keyword_score double")
    top = rank_top_k(scored, k, "key", "item_id", key="keyword_score")
    return (asked.select("request_id", "key").join(top, "key").join(products.select("item_id", "title"), "item_id")
            .select("request_id", F.col("rank").cast("int").alias("rank"), "item_id", F.coalesce("title", F.lit("")).alias("title"), "keyword_score"))
