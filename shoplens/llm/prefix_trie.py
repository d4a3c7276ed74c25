"""The trie of conversations that begin alike, by a skeleton of splitter paths.

A node stands for a distinct run of opening turns; conversations that open with
it are its members. The trie shows which openings are shared, and what caching
them once would save.

A conversation's path is the row of its turns' digests, so equal openings sort
next to each other. Splitters cut the sorted paths into shards of bounded size;
copies of a conversation are told apart by id, so many copies spread over many
shards. Only a node whose path begins a splitter can have members in several
shards. These nodes, the skeleton, are known to every task as the trie of the
splitter paths. Each shard finishes all its other nodes alone and hands in
partial counts for skeleton nodes, which are added up. The skeleton grows with
the number of shards, not with the conversations.

Null roles and texts count as empty, turns without a number come first and
turns with equal numbers in a fixed order. Repeated turns stay. Turns without a
conversation id take no part. Texts of any length are only digested where they
lie; a conversation's path takes 16 bytes a turn in one row. No conversations
give no nodes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Turns in a shard, about; paths looked at for each splitter.
SHARD_TURNS, SAMPLES = 100_000, 24
#: Bytes of a turn's digest.
STEP = 16

PARTS = ("node int, parent int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, bytes bigint, shard int, ends string")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@dataclass
class Node:
    """An open node of a sweep; ``id`` is its number in the skeleton, if it belongs to it."""
    id: int | None
    bytes: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    finished: list[list] = field(default_factory=list)  # children that wait for this node's conv_id


@dataclass(frozen=True)
class Skeleton:
    """Splitters ``(path, conv_id)`` in order, the node numbers along each path, and every node's parent."""
    splitters: list[tuple[bytes, int]]
    nodes: list[list[int]]
    parents: list[int | None]


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    most = min(len(a), len(b)) // STEP
    if a[:most * STEP] == b[:most * STEP]:
        return most
    return next(d for d in range(most) if a[d * STEP:(d + 1) * STEP] != b[d * STEP:(d + 1) * STEP])


def skeleton(paths: list[tuple[bytes, int]], shards: int) -> Skeleton:
    """Splitters that cut the sorted sample of ``paths`` into even shards, each as short as tells its neighbours apart."""
    paths, splitters = sorted(paths), []
    for n in range(1, shards):
        at = n * len(paths) // shards
        if at and paths[at - 1] < paths[at]:
            (before, _), (path, conv_id) = paths[at - 1], paths[at]
            splitters.append((path, conv_id) if before == path else (path[:(common_turns(before, path) + 1) * STEP], -2**63))
    splitters = sorted(set(splitters))
    nodes, parents = [], [None]
    for n, (path, _) in enumerate(splitters):
        shared = common_turns(splitters[n - 1][0], path) if n else 0
        own = nodes[-1][:shared + 1] if n else [0]
        while len(own) <= len(path) // STEP:
            parents.append(own[-1])
            own.append(len(parents) - 1)
        nodes.append(own)
    return Skeleton(splitters, nodes, parents)


def shard_nodes(shard: int, rows: list[tuple[bytes, int, list[int]]], splitters: list[tuple[bytes, int]],
                nodes: list[list[int]]) -> Iterator[list]:
    """Finished nodes of a shard, and its part of skeleton nodes.

    ``rows`` are ``(path, conv_id, text bytes per turn)``; ``splitters`` and ``nodes`` are the skeleton's.
    """
    bounds = [(splitters[n][0], nodes[n]) for n in (shard - 1, shard) if 0 <= n < len(splitters)]
    open_, last = [Node(0, 0)], b""

    def close() -> Iterator[list]:
        node, depth = open_.pop(), len(open_)
        if node.id is None:
            node.n_leaves += not node.n_children
            node.saved += (node.n_convs - 1) * node.bytes
        for child in node.finished:
            child[4] = node.conv_id
            yield child
        ends = ",".join(map(str, node.ends))
        row = [node.id, None, node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved,
               node.bytes, shard, ends if node.id is not None else hashlib.sha256(ends.encode()).hexdigest()]
        if open_:
            above = open_[-1]
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            above.n_convs += node.n_convs
            above.n_children += node.id is None
            above.n_leaves += node.n_leaves
            above.saved += node.saved
            if node.id is None:
                row[1] = above.id
                if above.id is None:
                    above.finished.append(row)
                    return
        yield row

    for path, conv_id, sizes in sorted(rows, key=lambda r: r[:2]):
        shared = common_turns(last, path)
        while len(open_) > shared + 1:
            yield from close()
        if len(path) > shared * STEP:
            known = [(common_turns(path, bound), own) for bound, own in bounds]
            for depth in range(shared + 1, len(path) // STEP + 1):
                open_.append(Node(next((own[depth] for most, own in known if depth <= most), None), sizes[depth - 1]))
        top, last = open_[-1], path
        top.n_convs += 1
        top.conv_id = conv_id if top.conv_id is None else min(top.conv_id, conv_id)
        top.ends.append(conv_id)
    while open_:
        yield from close()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's joined id lists, which arrive sorted by node; one list is held at a time."""
    node, running, begun = None, None, False
    for batch in batches:
        for own, ends in zip(batch.node, batch.ends, strict=True):
            if own != node:
                if running:
                    yield pd.DataFrame({"node": [node], "ends_sha256": [running.hexdigest()]})
                node, running, begun = own, hashlib.sha256(), False
            if ends:
                running.update(("," * begun + ends).encode())
                begun = True
    if running:
        yield pd.DataFrame({"node": [node], "ends_sha256": [running.hexdigest()]})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Digest path and text bytes of every conversation: ``conv_id, path, sizes``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.md5(role.cast("binary")), text).cast("binary"))
    steps = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("bytes")).alias("step"))
    paths = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    if conversations is not None:
        paths = conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left")
    return paths.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.bytes").alias("sizes")
                        ).withColumn("path", F.coalesce("path", F.lit(b"")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may name
    more ids, for those without turns. ``conv_id`` is a node's smallest member,
    ``saved_tokens`` what its subtree would save if every opening were kept once,
    in bytes of text, and ``ends_sha256`` the digest of the ids that end there.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    held = paths.agg(F.count("*").alias("n"), F.sum(F.length("path")).alias("bytes")).first()
    shards = spark.sparkContext.defaultParallelism + (held.bytes or 0) // STEP // SHARD_TURNS
    share = min(1.0, 1.2 * SAMPLES * shards / max(held.n, 1))
    sample = [(bytes(r.path), r.conv_id) for r in paths.select("path", "conv_id").sample(share, seed=1).toLocalIterator()]
    frame = skeleton(sample, shards)
    shared = spark.sparkContext.broadcast((frame.splitters, frame.nodes))

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value[0], key) for key in zip(path, conv_id, strict=True)], dtype="int32")

    def sweep(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        members = list(zip(rows.path, rows.conv_id.tolist(), rows.sizes, strict=True))
        found = pd.DataFrame(shard_nodes(key[0], members, *shared.value), columns=[c.split()[0] for c in PARTS.split(", ")])
        return found.astype({"node": "Int32", "parent": "Int32", "parent_conv_id": "Int64"})

    found = stored(paths.withColumn("shard", shard_of("path", "conv_id")).groupBy("shard").applyInPandas(sweep, PARTS), "trie-parts")
    parts = found.where("node is not null")
    digests = dict(parts.select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
                   .mapInPandas(_digests, "node int, ends_sha256 string").toLocalIterator())
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = {r.node: r.asDict() for r in parts.groupBy("node", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in counts)).toLocalIterator()}
    more: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])  # what skeleton nodes add to the one above
    for node in sorted(nodes, reverse=True):  # parents have smaller numbers
        own, (children, leaves, saved) = nodes[node], more[node]
        own["n_children"] += children
        leaves += not own["n_children"]
        saved += (own["n_convs"] - 1) * own["bytes"]
        own["n_leaves"] += leaves
        own["saved_tokens"] += saved
        above = frame.parents[node]
        own["parent_conv_id"] = None if above is None else nodes[above]["conv_id"]
        own["ends_sha256"] = digests[node]
        if above is not None:
            more[above] = [x + y for x, y in zip(more[above], (1, leaves, saved), strict=True)]
    types = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
    top = spark.createDataFrame([(n, *(own[c] for c in NODE)) for n, own in nodes.items()], f"parent int, {types}, ends_sha256 string")
    above = top.select("parent", F.col("conv_id").alias("above"))
    rest = found.where("node is null").join(above, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")).withColumnRenamed("ends", "ends_sha256")
    return rest.select(NODE).unionByName(top.select(NODE))
