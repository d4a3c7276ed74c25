"""Exact vector search in which tasks hold queries and let the indexed items pass by.

Queries are dealt to blocks of bounded size, one task each, with close queries
in the same block. A task reads items batch by batch and keeps only the ``k``
best of each query it holds, so neither its memory nor what it returns grows
with the index. Few queries and many items are split over the tasks by item as
well, and the best of each part are ranked again.

Queries are grouped by direction. How far an item is from a group's direction
bounds what any query of the group can score with it, and a sample of the items
tells what the best ``k`` score at least. So an item is sent only to the blocks,
and compared only with the groups, that can need it; the closest come first and
raise what is asked of later ones. Comparisons are in single precision; whatever
comes close to the best ``k`` is scored again in double precision, so results
are those of a full comparison.
``operators.cells`` has approximate search for catalogues too large for this.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Scores are compared on 12 decimals, so that an exact tie is not split by
# last-bit differences of the matrix product; the output keeps the full score.
SCORE_DECIMALS = 12
# Queries and items compared at once, so a task needs far less than 1 GB.
TILE_ROWS = 2048
# Queries in a task, most groups that queries are dealt by, and queries drawn to fit these.
BLOCK_ROWS, MAX_GROUPS, SAMPLE_ROWS = 32_768, 1024, 32_768
# Items drawn to bound scores: the more of a large index, the fewer items have to be sent and compared.
SEED_ROWS = 131_072
# Items from which on a sample of them bounds scores, and items compared at once with the groups of a task.
LARGE_INDEX, PASSING_ROWS = 4096, 4096
# Queries in a task that returns every pair.
PAIR_BLOCK_ROWS = 131_072
# Queries of a task that are compared with the same items (about).
GROUP_ROWS = 128
# Bound on the error of a single-precision product of two unit vectors.
MARGIN = 2e-5


def plan_blocks(n_queries: int, n_items: int, parallelism: int, every_pair: bool = False) -> tuple[int, int]:
    """Number of query blocks and item chunks for a search.

    Blocks are capped in rows so one fits comfortably in a task's memory. Items
    are split only when there are too few queries to give every core a block.
    For ``every_pair`` nothing is kept per query, so blocks can be larger, and both
    tables are split such that the fewest copies of their rows are sent to tasks.
    """
    if every_pair:
        least = max(1, math.ceil(n_queries / PAIR_BLOCK_ROWS))
        plans = ((b, max(1, math.ceil(parallelism / b))) for b in range(least, max(least, parallelism) + 1))
        return min(plans, key=lambda plan: plan[0] * n_items + plan[1] * n_queries)
    n_blocks = max(math.ceil(n_queries / BLOCK_ROWS), min(parallelism, math.ceil(n_queries / 128)), 1)
    n_chunks = min(math.ceil(parallelism / n_blocks), math.ceil(n_items / TILE_ROWS)) if n_blocks < parallelism else 1
    return n_blocks, max(1, n_chunks)


def _matrix(vectors: pa.Array, unit: bool) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    if unit:
        length = np.linalg.norm(x, axis=1, keepdims=True)
        x /= np.where(length == 0, 1.0, length)
    return x


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centre at the smallest distance from each row."""
    half = (centres ** 2).sum(1) / 2
    return np.concatenate([(x[i:i + 8192] @ centres.T - half).argmax(1) for i in range(0, len(x), 8192)] or [np.zeros(0, int)])


def _n_groups(n_queries: int) -> int:
    return min(MAX_GROUPS, max(n_queries // GROUP_ROWS, math.isqrt(n_queries)))


def _cluster(x: np.ndarray, n: int) -> np.ndarray:
    """Centres of at most ``n`` groups of close vectors, by k-means that starts far apart."""
    if not len(x):
        return x
    chosen, away = [0], np.full(len(x), np.inf)
    while len(chosen) < n:
        away = np.minimum(away, 1 - x @ x[chosen[-1]])
        if away.max() <= 1e-6:  # all others are copies
            break
        chosen.append(int(away.argmax()))
    centres = x[chosen]
    for _ in range(4):
        own = _nearest(x, centres)
        held = np.bincount(own, minlength=len(centres))[:, None]
        sums = np.stack([np.bincount(own, weights=column, minlength=len(centres)) for column in x.T], axis=1)
        centres = np.where(held > 0, sums / np.maximum(held, 1), centres)
    return centres


def _sample(rows: DataFrame, n_rows: int, most: int, row_id: str, vector: str, unit: bool) -> np.ndarray:
    """At most ``most`` vectors, drawn by a hash of their ids."""
    drawn = rows.where(F.pmod(F.xxhash64(row_id), F.lit(1_000_000)) < int(1_500_000 * most / max(n_rows, 1)) + 1)
    return _matrix(drawn.select(vector).limit(most).toArrow().column(0).combine_chunks(), unit)


class _Groups:
    """Queries grouped by direction, and which items a group can need.

    A query splits into a part along its group's direction and a part aside of it,
    and so does an item; the product of both is at most that of the parts along
    plus the lengths of the parts aside. Queries without direction are a group of their own.
    """

    def __init__(self, centres: np.ndarray):
        length = np.linalg.norm(centres, axis=1, keepdims=True)
        self.directions = np.concatenate([centres / np.where(length == 0, 1.0, length), np.zeros((1, centres.shape[1]))])
        self.single = self.directions.T.astype(np.float32)

    def place(self, q: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The group of each query, and its parts along and aside of the group's direction, at unit length."""
        length = np.linalg.norm(q, axis=1)
        x = q / np.where(length == 0, 1.0, length)[:, None]
        own = np.empty(len(x), int)
        for i in range(0, len(x), TILE_ROWS):
            along = x[i:i + TILE_ROWS] @ self.directions[:-1].T
            own[i:i + TILE_ROWS] = along.argmax(1)
            even = np.flatnonzero((along >= along.max(1, keepdims=True) - 1e-9).sum(1) > 1)
            if len(even):  # the last bits of a matrix product depend on the other rows, the choice must not
                own[i + even] = np.einsum("ij,kj->ik", x[i + even], self.directions[:-1]).argmax(1)
        own[length == 0] = len(self.directions) - 1
        along = np.einsum("ij,ij->i", x, self.directions[own])
        return own, along, np.linalg.norm(x - along[:, None] * self.directions[own], axis=1)

    def near(self, seeds: np.ndarray, k: int) -> np.ndarray:
        """Per group, the places of a few times ``k`` seeds that lie farthest along its direction."""
        n, single = min(len(seeds), 4 * k), seeds.T.astype(np.float32)
        return np.concatenate([np.argpartition(self.single.T[i:i + 64] @ single, -n, axis=1)[:, -n:] for i in range(0, len(self.directions), 64)])

    @staticmethod
    def least_scores(q: np.ndarray, own: np.ndarray, seeds: np.ndarray, near: np.ndarray, k: int) -> np.ndarray:
        """A score that the ``k`` best items of each query reach, since that many seeds near its group do."""
        least = np.full(len(q), -np.inf)
        if near.shape[1] >= k:
            order = np.argsort(own, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(own[order])) + 1) if len(q) else ():
                some = seeds[near[own[rows[0]]]].astype(np.float32)
                for i in range(0, len(rows), TILE_ROWS):
                    part = rows[i:i + TILE_ROWS]
                    least[part] = np.partition(q[part].astype(np.float32) @ some.T, -k, axis=1)[:, -k]
            least -= MARGIN * np.linalg.norm(q, axis=1) * np.linalg.norm(seeds, axis=1).max()
        return least

    def bound(self, low: np.ndarray, high: np.ndarray, aside: np.ndarray, least: np.ndarray) -> None:
        """Set the extent of each group and the lowest score, at unit length, that is asked in it."""
        self.low, self.high, self.aside, self.least = (v.astype(np.float32) for v in (low, high, aside, least))

    def needs(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether an item (row) can be among the best of a group (column), and its part along the group's direction."""
        needed, parts = np.empty((len(x), len(self.directions)), bool), np.empty((len(x), len(self.directions)), np.float32)
        for i in range(0, len(x), 256):
            square = np.einsum("ij,ij->i", x[i:i + 256], x[i:i + 256])[:, None]
            along = np.matmul(x[i:i + 256], self.single, out=parts[i:i + 256])
            aside = np.sqrt(np.maximum(square - along * along, 0) + 4e-6 * square)  # never too short, whatever the rounding
            most = np.maximum(along * self.low, along * self.high) + aside * self.aside
            needed[i:i + 256] = most >= self.least - MARGIN * np.sqrt(square)
        return needed, parts


class _Best:
    """The ``k`` best items of each query of a block, among the items seen so far."""

    def __init__(self, ids: pa.Array, q: np.ndarray, k: int, unit: bool, seeds: np.ndarray):
        self.ids, self.q, self.k, self.unit = ids, q, k, unit
        self.length = np.linalg.norm(q, axis=1)
        self.groups = _Groups(_cluster(q / np.where(self.length == 0, 1.0, self.length)[:, None], _n_groups(len(q))))
        own, self.along, self.aside = self.groups.place(q)
        self.least = np.full(len(q), -np.inf)  # no lower score can be among the best
        if len(seeds) >= k:
            self.least = self.groups.least_scores(q, own, seeds, self.groups.near(seeds, k), k)
        self.order = np.argsort(own, kind="stable")
        self.starts = np.searchsorted(own[self.order], np.arange(len(self.groups.directions) + 1))
        self.single = q[self.order].astype(np.float32)
        self.items, self.n_items, self.found, self.n_found = [], 0, [], 0
        self.room = 3 * k * len(q) // 2 + 100_000  # items found before the worse ones are dropped
        self._ask_more()

    def _ask_more(self) -> None:
        """Tell the groups what their queries ask of an item now."""
        asked = np.where(self.length == 0, -np.inf, self.least / np.where(self.length == 0, 1.0, self.length))
        held = np.flatnonzero(np.diff(self.starts))
        spans = []
        for values, pick, none in ((self.along, np.minimum, 0), (self.along, np.maximum, 0), (self.aside, np.maximum, 0), (asked, np.minimum, np.inf)):
            span = np.full(len(self.starts) - 1, none, np.float64)
            span[held] = pick.reduceat(values[self.order], self.starts[held])
            spans.append(span)
        self.groups.bound(*spans)

    def add(self, items: pa.Table, x: np.ndarray) -> None:
        single, before = x.astype(np.float32), self.n_found
        needed = np.ascontiguousarray(self.groups.needs(single)[0].T)
        margin = MARGIN * self.length * np.linalg.norm(x, axis=1).max()
        floor = self.least - margin
        for group in np.flatnonzero(needed.any(1)):
            part = np.flatnonzero(needed[group])
            columns = single[part].T
            for start in range(self.starts[group], self.starts[group + 1], TILE_ROWS):
                end = min(start + TILE_ROWS, self.starts[group + 1])
                rows = self.order[start:end]
                scores, low = self.single[start:end] @ columns, floor[rows]
                if len(part) > self.k and np.isneginf(low).any():
                    low = np.maximum(low, np.partition(scores, -self.k, axis=1)[:, -self.k] - 2 * margin[rows])
                r, c = np.divmod(np.flatnonzero(scores >= low[:, None].astype(np.float32)), len(part))
                if not len(r):
                    continue
                r, c = rows[r], part[c]
                exact = np.einsum("ij,ij->i", self.q[r], x[c])
                if not self.unit:  # factor dot product, reported as a 32-bit float
                    exact = exact.astype(np.float32).astype(np.float64)
                self.found.append((r, c + self.n_items, exact))
                self.n_found += len(r)
        if self.n_found > before:
            self.items.append(items)
            self.n_items += len(x)
        if self.n_found > self.room:
            self.drop_worse()
            self._ask_more()

    def drop_worse(self) -> None:
        """Drop items that can no longer be among the best ``k`` of their query, and raise the score asked of later ones."""
        row, item, score = (np.concatenate(part) for part in zip(*self.found, strict=True))
        span = 2 * np.abs(score).max() + 1
        ordered = np.sort(row * span - score)  # by query, best first
        held = np.bincount(row, minlength=len(self.q))
        full = np.flatnonzero(held >= self.k)
        last = full * span - ordered[(np.cumsum(held) - held)[full] + self.k - 1]
        slack = 10.0 ** -SCORE_DECIMALS + 1e-15 * span * (len(self.q) + 1)  # rounding of scores and of the sorted sums
        self.least[full] = np.maximum(self.least[full], last - slack)
        good = score >= self.least[row]
        row, item, score = row[good], item[good], score[good]
        used = np.zeros(self.n_items, bool)
        used[item] = True
        held = pa.concat_tables(self.items).take(np.flatnonzero(used)).combine_chunks()
        self.items, self.n_items = [held], held.num_rows
        self.found, self.n_found = [(row, (np.cumsum(used) - 1)[item], score)], len(row)
        if self.n_found > (self.room + self.k * len(self.q)) // 2:  # many exact ties
            self.keep_best()

    def keep_best(self) -> tuple[np.ndarray, ...]:
        """Drop all but the best ``k`` of each query; returns their rows, items, scores, keys and ranks in order."""
        (row, item, score), = self.found
        key = np.round(score, SCORE_DECIMALS) if self.unit else score
        order = np.lexsort((pc.rank(self.items[0].column(0)).to_numpy()[item], -key, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
        best = rank <= self.k
        row, item, score, key, rank = row[best], item[order][best], score[order][best], key[order][best], rank[best]
        self.found, self.n_found = [(row, item, score)], len(row)
        return row, item, score, key, rank

    def results(self) -> Iterator[list]:
        if self.n_found:
            self.drop_worse()
            every = self.keep_best()
            for i in range(0, len(every[0]), 65_536):
                row, item, score, key, rank = (part[i:i + 65_536] for part in every)
                yield [self.ids.take(pa.array(row)), *self.items[0].take(item).columns, score, key, rank]


class _Every:
    """All pairs of a block's queries and the items, handed on as they are scored."""

    def __init__(self, ids: pa.Array, q: np.ndarray, unit: bool):
        self.ids, self.q, self.unit = ids, q, unit

    def pairs(self, items: pa.Table, x: np.ndarray) -> Iterator[list]:
        step = max(1, 131_072 // len(x))
        for i in range(0, len(self.q), step):
            q = self.q[i:i + step]
            scores = (q @ x.T).ravel()
            columns = [pa.chunked_array(c.chunks * len(q), c.type) for c in items.columns]
            yield [self.ids.take(pa.array(np.repeat(np.arange(i, i + len(q)), len(x)))), *columns, scores, scores,
                   np.zeros(len(scores), int)]


def _passing_by(k: int | None, unit: bool, n_extra: int, seeds: Callable[[], np.ndarray], schema: pa.Schema):
    """Build the function of a task: rows ``part, away, query id, vector, item id, extra ...``, queries of a part first."""

    def batch(columns: list) -> Iterator[pa.RecordBatch]:
        arrays = [pa.array(c, f.type) if isinstance(c, np.ndarray) else c for c, f in zip(columns, schema, strict=True)]
        return iter(pa.table(arrays, schema=schema).combine_chunks().to_batches())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, vectors, block = None, [], [], None
        for rows in batches:
            place = np.stack([rows.column(n).to_numpy(zero_copy_only=False) for n in (0, 1)])
            place[1] = np.minimum(place[1], 0)
            cuts = [0, *(np.flatnonzero((np.diff(place) != 0).any(0)) + 1), rows.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if place[0, start] != part:
                    if k is not None and block is not None:
                        for found in block.results():
                            yield from batch(found)
                    part, ids, vectors, block = place[0, start], [], [], None
                own = rows.slice(start, end - start)
                if place[1, start] < 0:
                    ids.append(own.column(2))
                    vectors.append(_matrix(own.column(3), unit))
                    continue
                if not ids:
                    continue
                if block is None:
                    held = pa.concat_arrays(ids), np.concatenate(vectors)
                    block = _Every(*held, unit) if k is None else _Best(*held, k, unit, seeds())
                step = TILE_ROWS if k is None else PASSING_ROWS
                for at in range(0, own.num_rows, step):
                    tile = own.slice(at, step)
                    items = pa.table(tile.columns[4:], names=[str(n) for n in range(1 + n_extra)])
                    if k is None:
                        for found in block.pairs(items, _matrix(tile.column(3), unit)):
                            yield from batch(found)
                    else:
                        block.add(items, _matrix(tile.column(3), unit))
        if k is not None and block is not None:
            for found in block.results():
                yield from batch(found)

    return run


def _deal(queries: DataFrame, n_queries: int, n_blocks: int, k: int, q_id: str, q_vec: str, i_vec: str, unit: bool,
          seeds: Broadcast) -> tuple[Column, Column]:
    """The block of a query, close queries together, and the blocks that an item can matter to with how far ``away`` it is."""
    spark, drawn = queries.sparkSession, _sample(queries, n_queries, SAMPLE_ROWS, q_id, q_vec, unit)
    length = np.linalg.norm(drawn, axis=1, keepdims=True)
    centres = _cluster((drawn / np.where(length == 0, 1.0, length))[length[:, 0] > 0], _n_groups(n_queries))
    centres = np.unique(np.round(centres, 6), axis=0)
    centres = centres[np.argsort(_nearest(centres, _cluster(centres, math.isqrt(len(centres)))), kind="stable")]
    groups = _Groups(centres if len(centres) else np.zeros((1, drawn.shape[1])))
    near = spark.sparkContext.broadcast(groups.near(seeds.value, k))

    @F.arrow_udf("struct<own:int,along:double,aside:double,least:double>")
    def placed(vectors: pa.Array) -> pa.Array:
        q = _matrix(vectors, unit) if len(vectors) else np.zeros((0, drawn.shape[1]))
        own, along, aside = groups.place(q)
        length = np.linalg.norm(q, axis=1)
        least = groups.least_scores(q, own, seeds.value, near.value, k)
        least = np.where(length == 0, -np.inf, least / np.where(length == 0, 1.0, length))
        return pa.StructArray.from_arrays([pa.array(own, pa.int32()), *map(pa.array, (along, aside, least))], ["own", "along", "aside", "least"])

    extent = (queries.select(placed(q_vec).alias("q")).groupBy("q.own")
              .agg(F.count("*"), F.min("q.along"), F.max("q.along"), F.max("q.aside"), F.min("q.least")).collect())
    held, *spans = (np.full(len(groups.directions), none, np.float64) for none in (0, 0, 0, 0, np.inf))
    for own, n, *span in extent:
        held[own] = n
        for values, value in zip(spans, span, strict=True):
            values[own] = value
    groups.bound(*spans)
    before, scale = np.cumsum(held) - held, n_blocks / held.sum()
    first, last = (np.minimum(at * scale, n_blocks - 1).astype(int) for at in (before, before + held))
    far = float(np.linalg.norm(seeds.value, axis=1).max()) or 1.0

    @F.arrow_udf("int")
    def block_of(vectors: pa.Array, share: pa.Array) -> pa.Array:
        own = groups.place(_matrix(vectors, unit))[0] if len(vectors) else np.zeros(0, int)
        return pa.array(np.minimum((before[own] + share.to_numpy() * held[own]) * scale, n_blocks - 1).astype(np.int32))

    @F.arrow_udf("array<struct<blk:int,away:int>>")
    def needed_by(vectors: pa.Array) -> pa.Array:
        to = np.full((len(vectors), n_blocks), -1, np.int32)
        for i in range(0, len(vectors), TILE_ROWS):
            needed, along = groups.needs(_matrix(vectors.slice(i, TILE_ROWS), unit).astype(np.float32))
            away = np.where(needed, np.clip(32 * (1 - along / far), 0, 64), 99).astype(np.int32)
            for block in range(n_blocks):
                own = away[:, (first <= block) & (block <= last) & (held > 0)]
                nearest = own.min(axis=1, initial=99)
                to[i:i + TILE_ROWS, block] = np.where(nearest < 99, nearest, -1)
        rows, blocks = np.nonzero(to >= 0)
        ends = np.concatenate([[0], np.cumsum((to >= 0).sum(1))]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
            [pa.array(blocks, pa.int32()), pa.array(to[rows, blocks])], ["blk", "away"]))

    share = F.pmod(F.xxhash64(q_id), F.lit(1_000_000)) / 1_000_000
    return block_of(q_vec, share), needed_by(i_vec)


def blocked_scores(queries: DataFrame, items: DataFrame, *, k: int | None, metric: str = "cosine",
                   q_id: str = "request_id", q_vec: str = "query_vec",
                   i_id: str = "item_id", i_vec: str = "embedding", i_extra: tuple[str, ...] = (),
                   n_blocks: int | None = None, n_chunks: int | None = None) -> DataFrame:
    """Per query, its ``k`` best items (all items when ``k`` is None).

    Returns ``(q_id, i_id, *i_extra, score double, score_key double, rank int)``;
    ``score_key`` is the value ranks compare. ``i_extra`` item columns (such as
    the title) are carried to the output rows.
    """
    spark, unit = queries.sparkSession, metric == "cosine"
    n_items, n_queries = items.count(), 0
    if n_blocks is None or n_chunks is None:
        n_queries = queries.count()
        n_blocks, n_chunks = plan_blocks(n_queries, n_items, spark.sparkContext.defaultParallelism, k is None)
    seeds = np.zeros((0, 1))
    if k is not None and n_items >= LARGE_INDEX:
        seeds = _sample(items, n_items, SEED_ROWS, i_id, i_vec, unit)
    shared = spark.sparkContext.broadcast(seeds)
    if len(seeds) and n_blocks > 1 and n_queries >= 8 * GROUP_ROWS:
        block, needed_by = _deal(queries, n_queries, n_blocks, k, q_id, q_vec, i_vec, unit, shared)
    else:
        block = F.pmod(F.xxhash64(q_id), F.lit(n_blocks))
        needed_by = F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), lambda b: F.struct(b.alias("blk"), F.lit(0).alias("away")))

    part = (F.col("blk") * n_chunks + F.col("chunk")).cast("int").alias("part")
    q = (queries.select(F.col(q_id), F.col(q_vec).alias("vec"), block.alias("blk"),
                        F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("chunk"))
         .select(part, F.lit(-1).alias("away"), q_id, "vec"))
    i = (items.select(F.col(i_id), F.col(i_vec).alias("vec"), *i_extra, F.pmod(F.xxhash64(i_id), F.lit(n_chunks)).alias("chunk"),
                      F.explode(needed_by).alias("to"))
         .select("*", "to.*").select(part, "away", "vec", i_id, *i_extra))
    schema = T.StructType([
        T.StructField(q_id, queries.schema[q_id].dataType), *[T.StructField(c, items.schema[c].dataType) for c in (i_id, *i_extra)],
        T.StructField("score", T.DoubleType()), T.StructField("score_key", T.DoubleType()), T.StructField("rank", T.IntegerType())])
    met = q.unionByName(i, allowMissingColumns=True).select("part", "away", q_id, "vec", i_id, *i_extra)
    found = (met.repartitionById(n_blocks * n_chunks, F.col("part")).sortWithinPartitions("part", "away")
             .mapInArrow(_passing_by(k, unit, len(i_extra), lambda: shared.value, to_arrow_schema(schema)), schema))
    return found if k is None or n_chunks == 1 else rank_top_k(found.drop("rank"), k, q_id, i_id)


def rank_top_k(scored: DataFrame, k: int | None, by: str, item: str, key: str = "score_key",
               rank_col: str = "rank") -> DataFrame:
    """Rank rows per ``by`` on ``key`` descending, ties to the lower ``item``; keep ``k``."""
    w = Window.partitionBy(by).orderBy(F.col(key).desc(), F.col(item).asc())
    ranked = scored.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= k) if k is not None else ranked


def semantic_search(searchable: DataFrame, index: DataFrame, k: int = 10, **plan) -> DataFrame:
    """Exact top-``k`` items per request by cosine similarity.

    ``searchable`` has ``request_id`` and ``query_vec``; ``index`` has
    ``item_id``, ``title`` and ``embedding``. Output: ``request_id, rank,
    item_id, title, semantic_score``.
    """
    top = blocked_scores(searchable, index.select("item_id", "embedding", "title"), k=k, i_extra=("title",), **plan)
    return top.select("request_id", F.col("rank").cast("int").alias("rank"), "item_id", "title",
                      F.col("score").alias("semantic_score"))


def cosine_scores(searchable: DataFrame, index: DataFrame, **plan) -> DataFrame:
    """Cosine of every searchable request with every indexed item."""
    allpairs = blocked_scores(searchable, index.select("item_id", "embedding"), k=None, **plan)
    return allpairs.select("request_id", "item_id", "score")


def top_dot_products(users: DataFrame, items: DataFrame, k: int, **plan) -> DataFrame:
    """Top ``k`` items per user by factor dot product (float), ties to the lower item id.

    ``users`` is ``(user_idx, features)``, ``items`` is ``(item_idx, features)``.
    """
    u = users.select(F.col("user_idx"), F.col("features").alias("ufeat"))
    i = items.select(F.col("item_idx"), F.col("features").alias("ifeat"))
    top = blocked_scores(u, i, k=k, metric="dot", q_id="user_idx", q_vec="ufeat", i_id="item_idx", i_vec="ifeat", **plan)
    return top.select("user_idx", F.col("rank").cast("int").alias("rank"), "item_idx",
                      F.col("score").cast("float").alias("als_score"))
