"""Related products by shared reviewers: a sparse product of the user-item table with itself.

Items are dealt to blocks, and a task counts the common reviewers of the items
of one block with those of another. It goes through its items one after the
other, so counts are complete where they are made: pairs of items, of which a
very active user has the square of their reviews, are neither stored nor sent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pairs of items counted at once, and rows of the user-item table that a task holds (about).
CHUNK, BLOCK_ROWS = 2_000_000, 8_000_000
#: Decimals of a similarity.
DECIMALS = 9


def _count_common(item: np.ndarray, user: np.ndarray, other_user: np.ndarray, other: np.ndarray,
                  chunk: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Items, others and how many users both have; all of an item come together.

    ``item`` and ``other_user`` are sorted; ``user`` and ``other`` belong to them.
    """
    first = np.searchsorted(other_user, user)
    size = np.searchsorted(other_user, user, "right") - first
    ends, span = np.cumsum(size), int(other.max(initial=0)) + 1
    keys = counts = np.zeros(0, np.int64)
    start = 0
    while start < len(item):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] - size[start] + chunk, "right")))
        n = size[start:end]
        at = np.arange(n.sum()) + np.repeat(first[start:end] - (np.cumsum(n) - n), n)
        found = np.repeat(item[start:end] * span, n) + other[at]
        found.sort()
        cuts = np.flatnonzero(np.diff(found, prepend=-1))
        found, n = found[cuts], np.diff(cuts, append=len(found))
        if len(keys):  # the last item went on
            found, own = np.unique(np.concatenate([keys, found]), return_inverse=True)
            n = np.bincount(own, weights=np.concatenate([counts, n])).astype(np.int64)
        done = len(found) if end == len(item) else np.searchsorted(found, item[end] * span)
        yield found[:done] // span, found[:done] % span, n[:done]
        keys, counts, start = found[done:], n[done:], end


def _pair_items(pairs: DataFrame, pick: Callable, schema: str, chunk: int, block_rows: int) -> DataFrame:
    """What ``pick`` keeps of all pairs of items with a common user: ``a, b, n_common``.

    ``pairs`` holds distinct ``user_idx, item`` and ``n_users``, a number of the
    item. ``pick`` gets positions of both items, their common users and the
    numbers by position, and returns which pairs to keep. Positions run as items do.
    """
    n_pairs, cores = pairs.count(), pairs.sparkSession.sparkContext.defaultParallelism
    n_others = max(1, math.ceil(n_pairs / block_rows))
    n_blocks = max(n_others, math.ceil(2 * cores / n_others))
    block, other = F.pmod(F.xxhash64("item"), F.lit(n_blocks)), F.pmod(F.hash("item"), F.lit(n_others))
    users = pairs.groupBy("user_idx").agg(F.collect_set(block).alias("blocks"), F.count("*").alias("n_items")).where("n_items > 1")
    # An item meets the others of its users: it goes to every block of others, they go where its users have items.
    to = F.concat(F.transform(F.sequence(F.lit(0), F.lit(n_others - 1)),
                              lambda c: F.struct((block * n_others + c).cast("int").alias("part"), F.lit(True).alias("own"))),
                  F.transform("blocks", lambda b: F.struct((b * n_others + other).cast("int").alias("part"), F.lit(False).alias("own"))))
    dealt = pairs.join(users, "user_idx").select(F.explode(to).alias("to"), "user_idx", "item", "n_users").select(
        "to.part", "to.own", "user_idx", "item", "n_users")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy(zero_copy_only=False) for c in rows.columns] for rows in batches if rows.num_rows]
        if not held:
            return
        part, own, user, item, n_users = (np.concatenate(c) for c in zip(*held, strict=True))
        del held
        items, at, place = np.unique(item, return_index=True, return_inverse=True)
        n_users = n_users[at]
        for one in np.unique(part):
            mine, others = np.flatnonzero((part == one) & own), np.flatnonzero((part == one) & ~own)
            mine, others = mine[np.argsort(place[mine], kind="stable")], others[np.argsort(user[others], kind="stable")]
            for a, b, n in _count_common(place[mine], user[mine], user[others], place[others], chunk):
                kept = pick(a, b, n, n_users)
                for i in range(0, len(kept), 65_536):
                    some = kept[i:i + 65_536]
                    yield pa.RecordBatch.from_arrays([pa.array(items[a[some]]), pa.array(items[b[some]]), pa.array(n[some])],
                                                     names=["a", "b", "n_common"])

    return dealt.repartitionById(n_blocks * n_others, F.col("part")).mapInArrow(run, schema)


def common_reviewers(pairs: DataFrame, chunk: int = CHUNK, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How many users reviewed both of two items: ``a, b, n_common`` with a < b, at least 1.

    ``pairs`` holds distinct ``user_idx, item_idx``.
    """
    named = pairs.select("user_idx", F.col("item_idx").cast("int").alias("item"), F.lit(0).alias("n_users"))
    return _pair_items(named, lambda a, b, n, _: np.flatnonzero(a < b), "a int, b int, n_common bigint", chunk, block_rows)


def _rounded(similarity: np.ndarray) -> np.ndarray:
    """Similarities in units of the last decimal, halves rounded up as SQL does."""
    scaled = similarity * 10.0 ** DECIMALS
    units = np.floor(scaled + 0.5)
    close = np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6)
    values, own = np.unique(similarity[close], return_inverse=True)
    units[close] = np.array([float(Decimal(repr(float(v))).scaleb(DECIMALS).to_integral_value(ROUND_HALF_UP)) for v in values])[own]
    return units


def also_reviewed(interactions: DataFrame, k: int = 10, least: int = 2, chunk: int = CHUNK, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` items most similar to each by shared reviewers: ``item_id, rank, related_item_id, n_common, similarity``.

    ``interactions`` holds one row per user and item with both kinds of ids.
    Similarity is the cosine of the two items' reviewer sets; pairs with fewer
    than ``least`` common reviewers do not count. Ties go to the lower id.
    """
    def best(a: np.ndarray, b: np.ndarray, n: np.ndarray, n_users: np.ndarray) -> np.ndarray:
        good = np.flatnonzero((n >= least) & (a != b))
        a, b, n = a[good], b[good], n[good]
        order = np.lexsort((b, -_rounded(n / np.sqrt(n_users[a].astype(float) * n_users[b])), a))
        return good[order[np.arange(len(a)) - np.searchsorted(a, a) < k]]  # a is sorted already

    # Numbered in the order of their ids, so that tasks can break ties; stored, so that numbers stay the same.
    items = (interactions.groupBy("item_idx").agg(F.min("item_id").alias("id"), F.count("*").alias("n")).orderBy("id")
             .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    pairs = interactions.select("user_idx", "item_idx").join(items, "item_idx").select("user_idx", "item", F.col("n").alias("n_users"))
    found = _pair_items(pairs, best, "a bigint, b bigint, n_common bigint", chunk, block_rows)
    a, b = (items.select(F.col("item").alias(x), F.col("id").alias(f"id_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    similarity = F.round(F.col("n_common") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b")), DECIMALS)
    scored = found.join(a, "a").join(b, "b").select(
        F.col("id_a").alias("item_id"), F.col("id_b").alias("related_item_id"), "n_common", similarity.alias("similarity"))
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "related_item_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "related_item_id", "n_common", "similarity")
