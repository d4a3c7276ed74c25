"""Sampled SentencePiece segmentations without replacement, and decoding.

Training on several segmentations of one text makes a model robust to how words
are cut. All ways to cut a text into vocabulary pieces form a lattice; each has a
probability. Adding Gumbel noise to log-probabilities and taking the k largest
samples k distinct segmentations without replacement. The search never lists
them: it draws the best one piece by piece, puts for every piece the bound of all
segmentations that part ways there into a queue, and continues from the highest
bound. No piece spans two words, so the lattice is built once for every distinct
word of a group of texts, for all these words together.

The public model at hand merges pairs and has no piece probabilities; a piece's
weight is the inverse of its rank in the vocabulary, as word counts have it.
Characters outside the vocabulary are spelt in bytes. Samples depend on the row
key and the seed alone. Null and empty texts have one empty segmentation. Texts
with fewer ways to cut than asked for give all of them. Very long texts are
segmented whole; a word without any space takes about 40 microseconds a character.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

#: How the vocabulary writes a space.
SPACE = "▁"
#: A word with the spaces before it, as pieces hold it; spaces at the end of a text are a word of their own.
WORD = re.compile(" *[^ ]+| +")
#: Characters of the texts whose words share one lattice; a longer text has a lattice of its own.
GROUP_CHARS = 1 << 21
#: More than the greatest Gumbel noise that can come from a random number of 53 bits.
MOST_NOISE = 37
#: Places of a segmentation that get their noise at once.
STEP = 128


def model_file(tokenizer_dir: str | None = None) -> str:
    """The SentencePiece model in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """Pieces as bytes, their log-weights, and a prefix tree over them (``child[node, byte]``; ``piece[node]`` or -1)."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.spelling = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
                         for i, p in enumerate(pieces)]
        self.raw = pa.array(self.spelling, pa.large_binary())
        usable = [i for i in range(len(pieces)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
                  and WORD.fullmatch(self.spelling[i].decode())]
        self.log_weight = np.full(len(pieces), -math.log(len(usable) + 10))
        self.log_weight[usable] = -np.log(np.arange(len(usable)) + 10)
        self.byte = np.zeros(256, np.int32)
        for i in filter(model.is_byte, range(len(pieces))):
            self.byte[self.spelling[i][0]] = i
        links: dict[tuple[int, int], int] = {}
        ends = {}
        for i in usable:
            node = 0
            for b in self.spelling[i]:
                node = links.setdefault((node, b), len(links) + 1)
            ends[node] = i
        self.child = np.zeros((len(links) + 1, 256), np.int32)
        self.child[tuple(np.array(list(links)).T)] = list(links.values())
        self.piece = np.full(len(links) + 1, -1, np.int32)
        self.piece[list(ends)] = list(ends.values())

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids."""
        pieces = self.raw.take(pa.array(ids))
        size = pc.sum(pc.binary_length(pieces)).as_py() or 0
        return pieces.buffers()[2].to_pybytes()[:size].decode("utf-8", "replace")[1:] if size else ""


class Lattice:
    """All ways to cut some words into pieces.

    Edges lie together by the place where their piece starts, and places are
    numbered. ``chance`` is an edge's probability among those of its place,
    ``before`` that of the edges before it, ``rest`` that of all others, ``after`` the place it leads to, or -1 at
    the end of the word. ``start`` holds each word's first place.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.LargeBinaryArray):
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1) - 1
        data, inside = np.zeros(ends[-1] + 1, np.uint8), np.ones(ends[-1] + 1, bool)
        inside[ends] = False  # a zero byte ends each word, as no piece holds one
        data[inside] = np.frombuffer(words.buffers()[2], np.uint8)[:len(data) - len(ends)]
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(data))
        order = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable").astype(np.int32)
        lead = ((data & 0xC0) != 0x80) & inside
        char = np.cumsum(lead | ~inside, dtype=np.int32) - 1
        heads = np.append(np.flatnonzero(lead | ~inside), len(data))
        known = np.zeros(len(heads), bool)
        known[char[ends]] = True

        at, depth, found, steps = order[lead[order]], 0, [], vocabulary.child.ravel()
        node = np.zeros(len(at), np.int32)
        while len(at):
            node = steps[node * 256 + data[at + depth]]
            going = np.flatnonzero(node)
            at, node = at[going], node[going]
            depth += 1
            piece = vocabulary.piece[node]
            hit = np.flatnonzero(piece >= 0)
            found.append((at[hit], at[hit] + depth, piece[hit]))
            if depth <= 4:
                single = char[at[hit]]
                known[single[heads[single + 1] == at[hit] + depth]] = True
        spelt = order[~known[char[order]]]
        found.append((spelt, spelt + 1, vocabulary.byte[data[spelt]]))
        begin, end, self.piece = (np.concatenate(x) for x in zip(*found, strict=True))
        rank = np.empty(len(data), np.int32)
        rank[order] = np.arange(len(data), dtype=np.int32)
        by_place = np.argsort(rank[begin], kind="stable")
        begin, end, self.piece = begin[by_place], end[by_place], self.piece[by_place]
        self.first = np.flatnonzero(np.diff(begin, prepend=-1))
        self.size = np.diff(self.first, append=len(begin))
        self.place = np.repeat(np.arange(len(self.first), dtype=np.int32), self.size)

        # Weight of all ways to the end of the word, from its last letter to its first, for all words at once.
        weight, total = vocabulary.log_weight[self.piece], np.full(len(data), -np.inf)
        total[ends] = 0
        places = begin[self.first]
        steps = np.append(np.flatnonzero(np.diff(left[places], prepend=0)), len(places))
        edges = np.append(self.first, len(begin))
        for lo, hi in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            a, b = edges[lo], edges[hi]
            ways = weight[a:b] + total[end[a:b]]
            cuts = self.first[lo:hi] - a
            top = np.maximum(np.maximum.reduceat(ways, cuts), -1e300)
            total[places[lo:hi]] = top + np.log(np.maximum(np.add.reduceat(np.exp(ways - np.repeat(top, self.size[lo:hi])), cuts), 1e-300))
        self.chance = np.exp(weight + total[end] - total[begin])
        others = np.add.reduceat(np.where(self.chance > 0.5, 0, self.chance), self.first)
        self.rest = np.where(self.chance > 0.5, others[self.place], 1 - self.chance)
        passed = np.cumsum(self.chance) - self.chance
        self.before = passed - passed[self.first][self.place]
        number = np.full(len(data), -1, np.int32)
        number[places] = np.arange(len(places), dtype=np.int32)
        self.after = number[end]
        self.start = number[np.append(0, ends[:-1] + 1)]

    def draw(self, at: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges drawn from the given places to the ends of their words, in the given order; how many for each."""
        rows, steps, length = np.arange(len(at)), [], np.zeros(len(at), np.int64)
        while len(at):
            edge, seeds = self.first[at] + self.size[at] - 1, seeds + np.uint64(0x9E3779B97F4A7C15)
            chosen = _uniform(seeds)
            high = np.flatnonzero(self.before[edge] > chosen)
            while len(high):
                edge[high] -= 1
                high = high[self.before[edge[high]] > chosen[high]]
            steps.append((rows, edge))
            length[rows] += 1
            at = self.after[edge]
            more = at >= 0
            rows, at, seeds = rows[more], at[more], seeds[more]
        begin, path = np.cumsum(length) - length, np.empty(length.sum(), np.int64)
        for n, (rows, edge) in enumerate(steps):
            path[begin[rows] + n] = edge
        return path, length


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 that look random, one for each seed (SplitMix64)."""
    z = (seeds ^ (seeds >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


class Search:
    """The search for the k best segmentations of one text: what is found, and a queue of what is not looked into."""

    def __init__(self, lattice: Lattice, starts: np.ndarray, k: int, seed: list[int]):
        self.lattice, self.starts, self.k, self.rng = lattice, starts, k, np.random.default_rng(seed)
        self.found: list[tuple[np.ndarray, float]] = []
        self.queue: list[tuple] = []
        self.fixed, self.bound, self.barred = np.zeros(0, np.int64), float(self.rng.gumbel()), ()

    def choices(self, edge: int, barred: tuple[int, ...]) -> np.ndarray:
        """Edges that start where the given one does, without the barred ones."""
        begin = self.lattice.first[self.lattice.place[edge]]
        return np.array([e for e in range(begin, begin + self.lattice.size[self.lattice.place[edge]]) if e not in barred], np.int64)

    def next(self) -> np.ndarray:
        """Fix the beginning of the next segmentation; returns the places from which the rest is to be drawn."""
        if not self.found:
            return self.starts
        if not self.queue or len(self.found) == self.k:
            return self.starts[:0]
        noisy, _, _, path, at, barred = heapq.heappop(self.queue)
        lattice, open_ = self.lattice, self.choices(path[at], barred)
        edge = int(self.rng.choice(open_, p=lattice.chance[open_] / lattice.chance[open_].sum()))
        self.fixed, self.bound, self.barred = np.append(path[:at], edge), -noisy, barred
        later = self.starts[int((lattice.after[path[:at]] < 0).sum()) + 1:]
        if lattice.after[edge] >= 0:
            return np.append(lattice.after[edge], later)
        if len(later) == 0:
            self.take(later)
        return later

    def take(self, drawn: np.ndarray) -> None:
        """Add the segmentation that goes on as drawn; queue all that part ways with it after its fixed beginning.

        Only the k greatest bounds matter. Noise is limited, so places too unlikely to reach them get none.
        """
        path, at = np.concatenate([self.fixed, drawn]), max(len(self.fixed) - 1, 0)
        log = np.append(0.0, np.cumsum(np.log(self.lattice.chance[path])))
        self.found.append((path, float(log[-1])))
        barred, noisy, k = (*self.barred, int(path[at])), np.zeros(0), self.k
        while (i := at + len(noisy)) < len(path) and (
                len(noisy) < k or np.partition(noisy, -k)[-k] < log[i] + MOST_NOISE):
            rest = self.lattice.rest[path[i:i + STEP]]
            if i == at:
                rest[0] = self.lattice.chance[self.choices(path[at], barred)].sum()
            with np.errstate(divide="ignore"):
                noisy = np.append(noisy, np.log(rest) + self.rng.gumbel(size=len(rest)) + log[i:i + len(rest)])
        best = np.argpartition(-noisy, k - 1)[:k] if len(noisy) > k else np.arange(len(noisy))
        for i in best[np.isfinite(noisy[best])].tolist():
            bound = -float(np.logaddexp(-noisy[i], -self.bound))
            heapq.heappush(self.queue, (-bound, len(self.found), i, path, at + i, barred if i == 0 else (int(path[at + i]),)))

    def result(self) -> list[tuple[np.ndarray, float, float]]:
        cut = -self.queue[0][0] if self.queue else -math.inf
        return [(self.lattice.piece[path].astype(np.uint32), log,
                 1.0 if cut == -math.inf else -math.expm1(-math.exp(min(log - cut, 700)))) for path, log in self.found]


def sample(vocabulary: Vocabulary, texts: list[str | None], k: int, seeds: list[list[int]]
           ) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to k distinct segmentations of each text: ``(ids, log-probability, inclusion probability)``, best first."""
    words, cuts = split_words(texts)
    if not len(words):
        return [[(np.zeros(0, np.uint32), 0.0, 1.0)] for _ in texts]
    lattice = Lattice(vocabulary, words.dictionary)
    starts = np.split(lattice.start[words.indices.to_numpy()], cuts)
    searches = [Search(lattice, found, k, seed) if len(found) else None for found, seed in zip(starts, seeds, strict=True)]
    for _ in range(k):
        drawing = [(s, at) for s in searches if s and len(at := s.next())]
        if not drawing:
            continue
        path, length = lattice.draw(np.concatenate([at for _, at in drawing]), np.concatenate(
            [s.rng.integers(0, 2**64, len(at), np.uint64) for s, at in drawing]))
        ends = np.cumsum([0, *(len(at) for _, at in drawing)])
        cuts = np.append(0, np.cumsum(length))[ends]
        for (s, _), a, b in zip(drawing, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            s.take(path[a:b])
    return [s.result() if s else [(np.zeros(0, np.uint32), 0.0, 1.0)] for s in searches]


def split_words(texts: list[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of all texts with the spaces before them, and where the words of the second and later texts begin.

    The first word of a text gets a space, as the model has it.
    """
    raw = [b" " + t.encode("utf-8", "replace") if t else b"" for t in texts]
    begin = np.cumsum([0, *map(len, raw)])
    data = b"".join(raw)
    space = np.frombuffer(data, np.uint8) == ord(" ")
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[begin[begin < len(data)]] = True
    edges = np.append(np.flatnonzero(first), len(data))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return words.dictionary_encode(), np.searchsorted(edges, begin[1:-1])


def segmentations(docs: DataFrame, key: Column, k: int, seed: int = 0, tokenizer_dir: str | None = None) -> DataFrame:
    """Sampled segmentations of every text: the input's ``doc_id`` with ``sample, ids, log_prob, inclusion, restored``.

    ``key`` seeds the samples of a row; ``ids`` are little-endian unsigned
    32-bit piece ids; ``restored`` tells that they decode to the very text.
    """
    path = model_file(tokenizer_dir)
    columns = ["doc_id", "sample", "ids", "log_prob", "inclusion", "restored"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(path)
        for batch in batches:
            group = batch.text.map(lambda t: len(t or "")).cumsum() // GROUP_CHARS
            for _, texts in batch.groupby(group):
                found = sample(vocabulary, texts.text.tolist(), k, [[seed, row_key] for row_key in texts.key])
                yield pd.DataFrame([
                    (doc_id, n, ids.tobytes(), log, chance, vocabulary.decode(ids) == (text or ""))
                    for doc_id, text, samples in zip(texts.doc_id, texts.text, found, strict=True)
                    for n, (ids, log, chance) in enumerate(samples)], columns=columns)

    rows = docs.select("doc_id", "text", F.shiftrightunsigned(F.xxhash64(key), 1).alias("key"))
    return rows.mapInPandas(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, sample int, ids binary, log_prob double, "
             "inclusion double, restored boolean")


def sampled_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, as digests.

    ``doc_id, sample, pieces, ids_crc32, log_prob, inclusion, restored``.
    """
    found = segmentations(table(spark, base_dir, "documents"), F.col("doc_id"), 2)
    return found.select("doc_id", "sample", (F.octet_length("ids") / 4).cast("bigint").alias("pieces"),
                        F.crc32("ids").alias("ids_crc32"), "log_prob", "inclusion", "restored")
