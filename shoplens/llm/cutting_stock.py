"""Packing by cutting-stock column generation: hardly any padding, and few documents cut.

Whole sequences are cut off documents longer than one. What remains is packed by
its histogram of lengths, which has at most ``capacity`` entries at any data size:

1. Lengths fall into 64 classes. A linear program says how often to use which
   pattern, a multiset of classes that together fill a sequence. Its columns are
   generated: a knapsack dynamic program over the program's prices finds the
   patterns that improve it most, until none does.
2. Rounded patterns get actual lengths, one of each class, that sum to exactly
   ``capacity``; another dynamic program picks the most plentiful ones. The
   program is solved again for what is left until it places nothing more.
3. The few documents still left are laid end to end and cut where sequences end.
   The last sequence is split into powers of two, which need no padding.

Pieces are ranked among those of their length where they are made, so the plan
finds their places without sorting or moving the texts.

Null and empty texts are one end-of-text token. Repeated rows, also with a null
id, are packed as often as they occur. Very long texts leave the tokenizer as
pieces of bounded size. An empty table gives an empty result.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ranked_by_length, stored, table
from .tokens import encoder, rank_file

#: Classes of lengths in the linear program.
CLASSES = 64
Plan = list[tuple[int, np.ndarray]]


def numbered_pieces(docs: DataFrame, capacity: int, end: int, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every text in pieces of at most ``capacity``; only the last piece may be shorter.

    ``doc_id, doc_tokens, start, length, ids, part, nth``: ``ids`` are
    little-endian unsigned 32-bit ids, the document's last one being ``end``;
    ``nth`` counts pieces of the same length within the task ``part``.
    """
    path, columns = rank_file(tokenizer_dir), ["doc_id", "doc_tokens", "start", "length", "ids", "part", "nth"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, seen = encoder(path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
                ids = encode(text) if text else array("I")
                ids.append(end)
                for start in range(0, len(ids), capacity):
                    raw = ids[start:start + capacity].tobytes()
                    length = len(raw) // 4
                    rows.append((doc_id, len(ids), start, length, raw, part, seen[length]))
                    seen[length] += 1
                    size += len(raw)
                    if size > 1 << 23:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id bigint, doc_tokens bigint, start bigint, length int, ids binary, part int, nth bigint")


def cheapest(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each total up to the number of classes: the lowest price of classes with that sum, and one of them."""
    cost, pick = np.full(len(prices) + 1, np.inf), np.zeros(len(prices) + 1, np.int64)
    cost[0] = 0
    for total in range(1, len(cost)):
        options = prices[:total] + cost[total - 1::-1]
        pick[total] = options.argmin() + 1
        cost[total] = options[pick[total] - 1]
    return cost, pick


def generate_columns(counts: np.ndarray, gap: float = 1e-3) -> list[tuple[float, tuple[int, ...]]]:
    """How often to use which pattern so that the most sequences are filled: ``(times, classes)``.

    ``counts[c - 1]`` documents have class c; the classes of a pattern sum to
    ``len(counts)``. Solved by the revised simplex method up to a relative ``gap``.
    """
    classes = np.flatnonzero(counts) + 1
    held, row = counts[classes - 1].astype(float), np.zeros(len(counts) + 1, np.int64)
    row[classes] = np.arange(len(classes))
    most = (held * classes).sum() / len(counts)
    inverse, left, price = np.eye(len(classes)), held.copy(), np.zeros(len(classes))
    basis: list[tuple[int, ...]] = [()] * len(classes)  # an empty pattern stands for documents left over
    while True:
        prices = np.full(len(counts), np.inf)
        prices[classes - 1] = np.maximum(price, 0)
        cost, pick = cheapest(prices)
        filled = sum(x for x, pattern in zip(left, basis, strict=True) if pattern)
        bound = min(most, held @ np.maximum(price, 0) + max(0, 1 - cost[-1]) * most)
        if filled >= bound * (1 - gap) or cost[-1] > 1 - 1e-9:
            return [(float(x), pattern) for x, pattern in zip(left, basis, strict=True) if pattern and x > 1e-9]
        with_class = prices[classes - 1] + cost[len(counts) - classes]
        for i in np.argsort(with_class, kind="stable"):
            if not with_class[i] < 1 - 1e-9:
                break
            pattern, room = [int(classes[i])], len(counts) - int(classes[i])
            while room:
                pattern.append(int(pick[room]))
                room -= pattern[-1]
            rows, copies = np.unique(row[pattern], return_counts=True)
            gain = 1 - price[rows] @ copies
            if gain < 1e-9:  # prices have moved since the columns were found
                continue
            change = inverse[:, rows] @ copies
            rising = np.flatnonzero(change > 1e-9)
            out = rising[(left[rising] / change[rising]).argmin()]
            times, entering = left[out] / change[out], inverse[out] / change[out]
            left = np.maximum(left - times * change, 0)
            inverse -= np.outer(change, entering)
            inverse[out], left[out], basis[out] = entering, times, tuple(sorted(pattern))
            price += gain * entering


def classes_of(left: np.ndarray) -> np.ndarray:
    """The class of each length: about its multiple of ``capacity / CLASSES``, at least 1.

    Lengths are rounded so that the sum over all pieces stays right; else patterns of classes would not come out even.
    """
    capacity, lengths = len(left) - 1, np.arange(len(left))
    step = capacity / CLASSES
    kinds = [np.maximum(1, np.floor(lengths / step + up)).astype(int) for up in np.linspace(0, 1, 33)]
    kind = min(kinds, key=lambda k: abs(left @ (lengths - step * k)))
    return np.where(lengths, kind, 0)


def fitting_lengths(pattern: tuple[int, ...], left: np.ndarray, kind: np.ndarray, turn: int) -> np.ndarray | None:
    """One length of each class that sum to the capacity, the rarest being as plentiful as can be.

    Slots of the same class share out its lengths, so no length is taken twice; ``turn`` changes who gets which.
    """
    capacity, slots = len(left) - 1, Counter(pattern)
    fit, picks, nth = np.zeros(capacity + 1, np.int64), [], Counter()
    fit[0] = np.iinfo(np.int64).max
    for c in pattern:
        lengths = np.flatnonzero((kind == c) & (left > 0))
        lengths = lengths[(lengths + nth[c] + turn) % slots[c] == 0]
        nth[c] += 1
        best, pick = np.zeros_like(fit), np.zeros_like(fit)
        for n in lengths.tolist():
            with_n = np.minimum(fit[:capacity + 1 - n], left[n])
            better = with_n > best[n:]
            best[n:][better], pick[n:][better] = with_n[better], n
        fit = best
        picks.append(pick)
    if not fit[capacity]:
        return None
    found, total = [], capacity
    for pick in reversed(picks):
        found.append(int(pick[total]))
        total -= found[-1]
    return np.array(found)


def plan_sequences(counts: np.ndarray) -> tuple[Plan, np.ndarray]:
    """Full sequences as ``(times, lengths)``, and how many pieces of each length they leave over.

    ``counts[n]`` pieces have length n; the last entry is the capacity.
    """
    left, plan = counts.copy(), [(int(counts[-1]), np.array([len(counts) - 1]))] if counts[-1] else []
    left[-1] = 0
    placed = True
    while placed and left.any():
        kind, placed = classes_of(left), False
        columns = generate_columns(np.bincount(kind, weights=left, minlength=CLASSES + 1)[1:CLASSES + 1].astype(np.int64))
        for share, pattern in sorted(columns, reverse=True):
            open_, turn = max(round(share), 1), 0
            while open_ and turn < max(Counter(pattern).values()):
                lengths = fitting_lengths(pattern, left, kind, turn)
                if lengths is None:
                    turn += 1
                    continue
                times = min(open_, int(left[lengths].min()))
                left[lengths] -= times
                open_ -= times
                plan.append((times, lengths))
                placed = True
    return plan, left


def pack_by_patterns(pieces: DataFrame, capacity: int) -> DataFrame:
    """Places of all token ids: ``doc_id, doc_tokens, start, length, ids, sequence_id, offset``.

    Takes what ``numbered_pieces`` returns. Pieces that the plan leaves over may be cut once more.
    """
    pieces, held = ranked_by_length(stored(pieces, "numbered-pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in held.items():
        counts[length] = n
    plan, left = plan_sequences(counts)
    runs: dict[int, list[tuple[int, int]]] = {}  # by length: address of the rank at which each run of places starts
    used, address = Counter(), 0
    for times, lengths in plan:
        for n in lengths.tolist():
            runs.setdefault(n, []).append((used[n], address))
            used[n] += times
            address += n
        address += (times - 1) * capacity
    for n in np.flatnonzero(left).tolist():  # laid end to end: steps of n, not of a sequence
        runs.setdefault(n, []).append((used[n], address))
        address += n * int(left[n])
    rest, tail = address % capacity, []
    while rest & (rest - 1):  # the last sequence ends in powers of two
        rest &= rest - 1
        tail.append(address // capacity * capacity + rest)
    shared = pieces.sparkSession.sparkContext.broadcast(
        {n: (np.array(own), used[n]) for n, own in runs.items()})

    @F.pandas_udf("bigint")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.Series:
        out, lengths, ranks = np.zeros(len(lengths), np.int64), lengths.to_numpy(), ranks.to_numpy()
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            own, whole = shared.value[int(n)]
            first, begin = own[np.searchsorted(own[:, 0], ranks[at], side="right") - 1].T
            out[at] = begin + (ranks[at] - first) * np.where(ranks[at] < whole, capacity, n)
        return pd.Series(out)

    placed = pieces.withColumn("address", place("length", "rank"))
    ends = F.array(*(F.lit(x).cast("bigint") for x in sorted(tail)))
    cuts = F.array_sort(F.filter(F.concat(F.array("address", F.expr(f"address - address % {capacity} + {capacity}")), ends),
                                 lambda x: (x >= F.col("address")) & (x < F.col("address") + F.col("length"))))
    cut = placed.withColumn("cuts", cuts).withColumn("ends", ends).select("*", F.posexplode_outer("cuts").alias("n", "from"))
    until = F.expr("coalesce(get(cuts, n + 1), address + length)")
    passed = F.expr("filter(ends, x -> x <= from)")
    skipped = F.col("from") - F.col("address")
    return cut.select(
        "doc_id", "doc_tokens", (F.col("start") + skipped).alias("start"), (until - F.col("from")).alias("length"),
        F.expr("substring(ids, int(4 * (from - address) + 1), int(4 * (coalesce(get(cuts, n + 1), address + length) - from)))").alias("ids"),
        (F.expr(f"from div {capacity}") + F.size(passed)).alias("sequence_id"),
        (F.col("from") - F.greatest(F.expr(f"from - from % {capacity}"), F.array_max(passed))).alias("offset"))


def patterned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's token ids in training sequences of 2048 tokens without padding.

    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``, one row a piece.
    """
    pieces = numbered_pieces(table(spark, base_dir, "documents"), 2048, end=1)
    return pack_by_patterns(pieces, 2048).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
