"""Listings of the same product, grouped by chains of nearly equal vectors.

Listings are compared only where they meet. Random planes through the origin cut
the space into buckets; two alike vectors usually lie on the same side of every
plane, and as this is repeated with other planes, they hardly ever miss each
other each time. The number of planes grows with the logarithm of the table, so
buckets stay small. A bucket that a popular product line fills is dealt out at
random, differently each time, which keeps tasks bounded: in a line that dense,
chains reach every listing all the same. A group can still fall apart where a
single alike pair holds it together and that pair never meets; on 150,000
listings, all had exactly the group that a full comparison gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cells import unit_rows
from .graph import connected


#: Spark's setting to delete the shuffle files of a query when it has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class GroupParams:
    """Cosine from which listings are alike, how often the space is cut, planes beyond the logarithm of the number
    of listings, and listings of a bucket that are compared at once."""

    alike: float = 0.97
    cuts: int = 16
    more_planes: int = 3
    bucket_rows: int = 2048


def bucket_links(bucket: np.ndarray, x: np.ndarray, alike: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between alike rows of equal bucket, enough to connect all that chains connect within it.

    Rows must be sorted by bucket. They are compared at growing distance in this
    order; rows known to be connected are not compared again.
    """
    root, at, step, found = np.arange(len(x)), np.arange(len(x)), 1, []
    while len(at := at[at < len(x) - step]) and len(at := at[bucket[at] == bucket[at + step]]):
        a = at[root[at] != root[at + step]]
        a = a[np.einsum("ij,ij->i", x[a], x[a + step]) >= alike]
        if len(a):
            found.append((a, a + step))
            np.minimum.at(root, np.maximum(root[a], root[a + step]), np.minimum(root[a], root[a + step]))
            while not np.array_equal(root, up := root[root]):
                root = up
        step += 1
    a, b = (np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2
    return a, b


def alike_links(vectors: DataFrame, params: GroupParams = GroupParams()) -> DataFrame:
    """Links ``a, b`` between alike listings that connect what chains of alike pairs connect, as far as these meet.

    The cuts are made one after the other, and what one has shuffled is dropped
    before the next, so the disk holds one copy of the vectors and not one per cut.
    """
    planes, spark = min(62, int(np.log2(vectors.count() + 1)) + params.more_planes), vectors.sparkSession
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        return reduce(DataFrame.unionByName, [_links_of_cut(vectors, n, planes, params).checkpoint() for n in range(params.cuts)])
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def _links_of_cut(vectors: DataFrame, n: int, planes: int, params: GroupParams) -> DataFrame:
    @F.pandas_udf("struct<unit:binary,side:bigint>")
    def cut(embeddings: pd.Series) -> pd.DataFrame:
        if not len(embeddings):
            return pd.DataFrame({"unit": [], "side": []})
        x = unit_rows(embeddings)
        normals = np.random.default_rng(0).normal(size=(params.cuts, x.shape[1], planes))[n]
        return pd.DataFrame({"unit": [row.tobytes() for row in x.astype(np.float32)], "side": (x @ normals > 0) @ (1 << np.arange(planes))})

    placed = vectors.select("listing_id", cut("embedding").alias("cut")).select(
        "listing_id", "cut.unit", F.xxhash64(F.lit(n), "cut.side").alias("bucket"))
    full = placed.groupBy("bucket").count().where(F.col("count") > params.bucket_rows)  # a small share of the listings at most
    part = F.pmod(F.xxhash64("listing_id", "bucket"), F.ceil(F.col("count") / params.bucket_rows))
    dealt = placed.join(F.broadcast(full), "bucket", "left").select(
        "listing_id", "unit", F.xxhash64("bucket", F.coalesce(part, F.lit(0))).alias("bucket"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            x = np.frombuffer(b"".join(rows.unit), np.float32).reshape(len(rows), -1) if len(rows) else np.zeros((0, 1))
            a, b = bucket_links(rows.bucket.to_numpy(), x, params.alike)
            ids = rows.listing_id.to_numpy()
            return pd.DataFrame({"a": ids[a], "b": ids[b]})

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(rows):  # the last bucket may go on in the next batch
                open_ = np.searchsorted(rows.bucket.to_numpy(), rows.bucket.iloc[-1])
                held = rows.iloc[open_:]
                yield links(rows.iloc[:open_])
        if held is not None:
            yield links(held)

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(link, "a bigint, b bigint")


def group_listings(vectors: DataFrame, params: GroupParams = GroupParams()) -> DataFrame:
    """The group of every listing: ``listing_id, group_id, n_listings``; a group is named after its lowest id.

    ``vectors`` holds distinct ``listing_id`` and a finite ``embedding`` that is not all zero.
    """
    roots = connected(alike_links(vectors, params))
    grouped = vectors.select("listing_id").join(roots, F.col("listing_id") == F.col("node"), "left").select(
        "listing_id", F.coalesce("root", "listing_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("n_listings"))
    return grouped.join(sizes, "group_id").select("listing_id", "group_id", "n_listings")
