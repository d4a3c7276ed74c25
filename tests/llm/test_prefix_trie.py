"""The conversation trie against one built in plain Python. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from shoplens.llm import prefix_trie

RNG = random.Random(11)
SCHEMA = "conv_id bigint, turn int, role string, text string, depth int, node string"  # with names that results use


def plain_trie(conversations):
    members, ends, size = defaultdict(list), defaultdict(list), {(): 0}
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                size[tuple(turns[:d])] = len(turns[d - 1][1].encode())
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * size[node]
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, own in members.items()}


def test_trie_equals_plain_trie_whatever_the_shards(spark, monkeypatch):
    conversations = {}
    for c in range(120):
        start = conversations[RNG.randrange(c)] if c and RNG.random() < 0.7 else []
        conversations[c] = start[:RNG.randrange(9)] + [(RNG.choice("ua"), RNG.choice(["", "é", "hi", "ok"])) for _ in range(RNG.randrange(4))]
    conversations |= {c: conversations[5] for c in range(200, 400)}  # many copies
    conversations |= {-3: [("u", "long")] * 300, 500: []}
    rows = [(c, n, r or None, t or None, 1, "x") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rows += [(None, 1, "u", "no conversation", 1, "x")]
    RNG.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 500]], "conv_id bigint")
    want = plain_trie(conversations)
    for size in (100_000, 40):
        monkeypatch.setattr(prefix_trie, "SHARD_TURNS", size)
        got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
        assert len(got) == len(want) and set(got) == want


def test_trie_of_odd_tables(spark):
    turns = spark.createDataFrame([(1, None, None, "b", 1, ""), (1, 0, "u", None, 1, ""), (1, 0, "u", None, 1, "")], SCHEMA)
    got = {(r.depth, r.n_convs, r.n_children) for r in prefix_trie.prefix_trie(turns).collect()}
    assert got == {(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 0)}  # repeated turns stay
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_skeleton_splits_copies_by_id():
    path = b"a" * 16
    frame = prefix_trie.skeleton([(path, n) for n in range(100)], 4)
    assert frame.splitters == [(path, 25), (path, 50), (path, 75)] and frame.nodes == [[0, 1]] * 3 and frame.parents == [None, 0]
