"""Best-fit packing: token pieces into as few fixed-length training sequences as possible.

Only the histogram of piece lengths decides how lengths combine; it has at most
``capacity`` entries at any data size. Over it stands a linear program whose
variables are configurations (multisets of lengths that fit one sequence). It
is solved by multiplicative weights: lengths that lag behind gain weight, and a
knapsack dynamic program finds the configuration of greatest weight. The
solution is rounded down, and what it leaves is filled in by best fit, again
over the histogram. Pieces are then dealt to the planned places by their rank
among pieces of their length. They are counted where they are made, so the texts
neither move nor are sorted.

Null and empty texts are one end-of-text token. Repeated rows are packed as
often as they occur.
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

#: Token id that ends every document.
END_OF_TEXT = 0


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every text, cut into pieces of at most ``capacity``.

    ``doc_id, piece, start, length, ids, part, nth``: ``ids`` are little-endian
    unsigned 32-bit token ids, the last one ending the document. Of a document
    that needs several pieces, the first may be the shorter one. ``nth`` counts
    the pieces of the same length within the task ``part``.
    """
    path, columns = rank_file(tokenizer_dir), ["doc_id", "piece", "start", "length", "ids", "part", "nth"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, seen = encoder(path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
                ids = encode(text) if text else array("I")
                ids.append(END_OF_TEXT)
                raw, start, piece = ids.tobytes(), 0, 0
                while start < len(ids):
                    length = (len(ids) - 1) % capacity + 1 if start == 0 else capacity
                    rows.append((doc_id, piece, start, length, raw[4 * start:4 * (start + length)], part, seen[length]))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
                size += len(raw)
                if size > 1 << 23:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, nth bigint")


def heaviest(weights: np.ndarray, capacity: int) -> np.ndarray:
    """Lengths of the configuration of greatest total weight (unbounded knapsack); ``weights[l - 1]`` is length l's."""
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = weights[:room] + best[room - 1::-1]
        pick[room] = total.argmax()
        best[room] = total[pick[room]]
    found = []
    while capacity > 0:
        length = int(pick[capacity]) + 1
        if weights[length - 1] > 0:  # a length without weight stands for room left free
            found.append(length)
        capacity -= length
    return np.array(found, np.int64)


def configurations(counts: dict[int, int], capacity: int, rounds: int = 400, rate: float = 0.1
                   ) -> list[tuple[int, np.ndarray]]:
    """How often to use which configuration: ``(times, lengths)``, together exactly the given counts of lengths."""
    left = np.zeros(capacity, np.int64)
    for length, n in counts.items():
        left[length - 1] = n
    plan: list[tuple[int, np.ndarray]] = []
    if left[-1]:
        plan.append((int(left[-1]), np.array([capacity])))
        left[-1] = 0
    need, sizes = left.astype(float), np.arange(1, capacity + 1)
    weights = np.where(need > 0, sizes / capacity, 0.0)
    covered, found = np.zeros(capacity), []
    for _ in range(rounds if need.any() else 0):
        lengths = heaviest(weights, capacity)
        kinds, copies = np.unique(lengths - 1, return_counts=True)
        times = (need[kinds] / copies).min()
        found.append((times, lengths))
        covered[kinds] += times * copies
        weights[kinds] *= np.exp(-rate * times * copies / need[kinds])
    scale = 1 / max((covered / np.maximum(need, 1)).max(), 1) if found else 0
    for times, lengths in found:
        kinds, copies = np.unique(lengths - 1, return_counts=True)
        whole = min(int(times * scale), int((left[kinds] // copies).min()))
        if whole:
            plan.append((whole, lengths))
            left[kinds] -= whole * copies
    while left.any():
        room, lengths, rest = capacity, [], left.copy()
        while room and (fit := np.flatnonzero(rest[:room])).size:
            length = int(fit[-1]) + 1
            copies = min(int(rest[length - 1]), room // length)
            lengths += [length] * copies
            rest[length - 1] -= copies
            room -= copies * length
        kinds, copies = np.unique(np.array(lengths) - 1, return_counts=True)
        times = int((left[kinds] // copies).min())
        plan.append((times, np.array(lengths)))
        left[kinds] -= times * copies
    return plan


def _places(plan: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """Runs of equal places: ranks from ``first`` of a length go to sequences from ``sequence`` at ``offset``."""
    rows, taken, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for length in lengths.tolist():
            first = taken.get(length, 0)
            rows.append((length, first, sequence, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; other columns are kept.

    Takes what ``token_pieces`` returns, with lengths from 1 to ``capacity``.
    """
    pieces, counts = ranked_by_length(stored(pieces, "pieces"))
    places = _places(configurations(counts, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(
        {int(k): tuple(g[c].to_numpy() for c in ("first", "sequence", "offset")) for k, g in places.groupby("length")})

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            first, sequence, offset = shared.value[int(length)]
            run = np.searchsorted(first, ranks[at], side="right") - 1
            out[at, 0] = sequence[run] + ranks[at] - first[run]
            out[at, 1] = offset[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = pieces.withColumn("_place", place("length", "rank")).drop("rank")
    return placed.select("*", "_place.sequence_id", "_place.offset").drop("_place")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; the
    checksum is over the piece's token ids.
    """
    pieces = token_pieces(table(spark, base_dir, "documents"), 2048)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
