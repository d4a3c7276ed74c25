"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Each document gets a 64-bit fingerprint: a bit is 1 when more than half of its
word shingles have it set in their hash. Fingerprints that differ in at most
``max_bits`` bits are linked, and linked documents form groups.

Finding the links: equal fingerprints are collapsed first, so copies cost
nothing. Bits are cut into ``max_bits + 2`` blocks; two linked fingerprints
agree in at least two whole blocks, so every pair of blocks deals the
fingerprints into buckets that together hold every link. Within a bucket, the
Hamming distances of each fingerprint to a set of reference fingerprints are
tabled; by the triangle inequality, a pair whose distances to any reference
differ by more than ``max_bits`` is discarded, and the survivors are verified
bit by bit. A bucket emits only the links that join separate parts, never all
its pairs, and a bucket with too many members is split into pairs of chunks.

Texts without words (null, empty, blank) have fingerprint zero and are linked
like any other. Every input row is returned, repeated rows too; rows with a null
id take part but never name a group unless it has no other id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored, table

#: Shingles hashed at once, so a very long text needs bounded memory.
CHUNK = 1 << 15
#: Members of a bucket compared in one group; larger buckets are split.
BUCKET_LIMIT = 4096
#: Reference fingerprints in the distance table.
REFERENCES = 8


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of a text over shingles of so many words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle, len(words))
    starts, ends = starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK):
        part = range(i, min(i + CHUNK, len(starts)))
        h = np.fromiter((digest(joined[starts[j]:ends[j]], 42) for j in part), np.uint64, len(part))
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view(np.int64)[0])


def near_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal bucket, enough to connect all that are connected within it.

    Rows must be sorted by bucket. Pairs are compared at growing distance in
    the sorted order; a pair already connected is not looked at again.
    """
    refs = np.random.default_rng(7).integers(0, 2**64, REFERENCES, np.uint64)
    pivots = [np.bitwise_count(prints ^ r).astype(np.int8) for r in refs]
    root, left, right = np.arange(len(prints)), [], []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    a, step = np.arange(len(prints) - 1), 1
    while len(a):
        a = a[:np.searchsorted(a, len(prints) - step)]
        a = a[bucket[a] == bucket[a + step]]
        x = a[root[a] != root[a + step]]
        for distance in pivots:
            x = x[np.abs(distance[x] - distance[x + step]) <= max_bits]
        x = x[np.bitwise_count(prints[x] ^ prints[x + step]) <= max_bits]
        for i in x.tolist():
            p, q = find(i), find(i + step)
            if p != q:
                root[max(p, q)] = min(p, q)
                left.append(i)
                right.append(i + step)
        if len(x):
            while not np.array_equal(root, up := root[root]):
                root = up
        step += 1
    return np.array(left, np.int64), np.array(right, np.int64)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [F.shiftrightunsigned("fp", int(lo)).bitwiseAND(F.lit((1 << int(hi - lo)) - 1))
              for lo, hi in zip(edges, edges[1:], strict=False)]
    keys = F.array(*(F.xxhash64(F.lit(n), x, y) for n, (x, y) in enumerate(combinations(blocks, 2))))
    dealt = prints.select("fp", F.explode(keys).alias("bucket"))
    large = dealt.groupBy("bucket").count().where(F.col("count") > BUCKET_LIMIT)
    chunks = F.coalesce(F.ceil(2 * F.col("count") / BUCKET_LIMIT).cast("int"), F.lit(1))
    mine = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("chunks")).cast("int")
    dealt = (dealt.join(large, "bucket", "left").select("fp", "bucket", chunks.alias("chunks"))
             .select("fp", "bucket", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
             .select("fp", F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("bucket")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"bucket": np.zeros(0, np.int64), "fp": np.zeros(0, np.int64)})

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            fp = rows.fp.to_numpy()
            a, b = near_links(rows.bucket.to_numpy(), fp.view(np.uint64), max_bits)
            return pd.DataFrame({"a": fp[a], "b": fp[b]})

        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            if len(rows):
                open_ = np.searchsorted(rows.bucket.to_numpy(), rows.bucket.iloc[-1])
                held = rows.iloc[open_:]
                yield links(rows.iloc[:open_])
        yield links(held)

    return (dealt.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "fp")
            .mapInPandas(link, "a bigint, b bigint").distinct())


def connected(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: ``node, root`` (roots themselves are left out).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number
    of steps grows with the logarithm of the number of nodes.
    """
    star = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    mark = None
    while mark != (mark := tuple(star.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())):
        both = star.unionByName(star.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        up = (both.join(low, "node").where(F.col("root") > F.col("node"))
              .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(low, "node").where(F.col("root") != F.col("low")).select(F.col("root").alias("node"), "low")
        star = stored(down.unionByName(low).select("node", F.col("low").alias("root")).distinct(), "links")
    return star


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fp, component_id``.

    ``component_id`` is the smallest id reachable over links, itself included.
    """
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    marked = stored(docs.select("doc_id", fingerprint("text").alias("fp")), "fingerprints")
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected(fingerprint_links(prints, max_bits))
    grouped = (prints.join(roots, prints.fp == roots.node, "left")
               .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(lowest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id, fingerprint, component_id``.

    Four-word shingles, links at four or fewer differing bits. Used to keep
    one document of each group for training.
    """
    found = near_duplicates(table(spark, base_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
