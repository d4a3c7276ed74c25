"""Document fingerprints: invertible Bloom lookup sketches of paragraph digests.

A text is cut into paragraphs (at line breaks and sentence ends), and each
distinct paragraph's 64-bit digest is added to one cell in each of three small
tables. A cell keeps a count, the XOR of its digests and the XOR of their check
hashes. Subtracting the sketches of two versions cancels what they share; cells
left with a single digest give it away, which frees more cells, until every
differing digest is recovered. Where this gets stuck, the digests are dealt to
shards of a few each, and a stuck shard is retried with larger tables. Work so
grows with the length of a text, however long.

Everything is built-in column functions. Null and empty texts have no
paragraphs; two such texts are alike. A repeated paragraph counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where a paragraph ends.
PARAGRAPH_END = r"[.?]\\s+|\\n+"
#: Cells in each of a fingerprint's three tables, and the sizes that a stuck shard is retried with.
WIDTH, RETRIES = 4, (8, 32, 256)
#: Digests that a shard holds on average, and rounds of recovery before a sketch counts as stuck.
SHARD, ROUNDS = 2, 8


def _digests(text: str) -> str:
    return f"array_distinct(transform(filter(split(coalesce({text}, ''), '{PARAGRAPH_END}'), p -> p != ''), p -> xxhash64(p)))"


def _cells(digests: str, width: int) -> str:
    """SQL for the sketch of an array of digests: three tables of ``width`` cells, end to end."""
    return "concat(" + ", ".join(
        f"""transform(sequence(0, {width - 1}), i -> aggregate(
            filter({digests}, d -> (shiftright(d, {16 * t}) & {width - 1}) = i),
            named_struct('n', 0, 'key', 0L, 'mark', 0L),
            (c, d) -> named_struct('n', c.n + 1, 'key', c.key ^ d, 'mark', c.mark ^ xxhash64(d))))"""
        for t in range(3)) + ")"


def _difference(cells: str, other: str, width: int) -> str:
    """SQL for how many digests only one or only the other sketch holds; null when recovery gets stuck."""
    subtracted = (f"zip_with({cells}, {other}, (x, y) -> "
                  "named_struct('n', x.n - y.n, 'key', x.key ^ y.key, 'mark', x.mark ^ y.mark))")
    single = ("array_distinct(transform(filter(s.cells, c -> abs(c.n) = 1 AND c.mark = xxhash64(c.key)), "
              "c -> named_struct('n', c.n, 'key', c.key)))")
    without = f"""transform(s.cells, (c, i) -> aggregate(
        filter(found, f -> (shiftright(f.key, int(16 * (i div {width}))) & {width - 1}) = i % {width}), c,
        (c, f) -> named_struct('n', c.n - f.n, 'key', c.key ^ f.key, 'mark', c.mark ^ xxhash64(f.key))))"""
    step = f"""if(s.done, s, transform(array({single}), found -> if(size(found) = 0,
        named_struct('cells', s.cells, 'a', s.a, 'b', s.b, 'done', true), named_struct(
        'cells', {without}, 'a', s.a + size(filter(found, f -> f.n = 1)),
        'b', s.b + size(filter(found, f -> f.n = -1)), 'done', false)))[0])"""
    start = f"named_struct('cells', {subtracted}, 'a', 0, 'b', 0, 'done', false)"
    return f"""aggregate(sequence(1, {ROUNDS}), {start}, (s, r) -> {step},
        s -> if(forall(s.cells, c -> c.n = 0 AND c.key = 0), named_struct('a', s.a, 'b', s.b), null))"""


def _sharded(a: str, b: str) -> str:
    """SQL for the same counts from digest arrays, recovered shard by shard with growing tables."""
    tries = ", ".join(_difference(_cells("h.a", w), _cells("h.b", w), w) for w in (WIDTH, *RETRIES))
    exact = "named_struct('a', size(array_except(h.a, h.b)), 'b', size(array_except(h.b, h.a)))"
    side = f"greatest(1, int(ceil(sqrt((size({a}) + size({b})) / {SHARD}))))"

    def part(x: str, test: str) -> str:
        return f"filter({x}, d -> {test})"

    outer, inner = "pmod(shiftright(d, 48), n * n) div n = g", "pmod(pmod(shiftright(d, 48), n * n), n) = k"
    return f"""transform(array({side}), n -> aggregate(flatten(transform(sequence(0, n - 1), g -> flatten(transform(
        array(named_struct('a', {part(a, outer)}, 'b', {part(b, outer)})), w -> transform(sequence(0, n - 1), k ->
        transform(array(named_struct('a', {part("w.a", inner)}, 'b', {part("w.b", inner)})),
        h -> coalesce({tries}, {exact}))[0]))))),
        named_struct('a', 0, 'b', 0), (s, x) -> named_struct('a', s.a + x.a, 'b', s.b + x.b)))[0]"""


def sketched(df: DataFrame, texts: list[str]) -> DataFrame:
    """Add ``<name>_digests`` and ``<name>_cells`` for each named text column."""
    df = df.withColumns({f"{t}_digests": F.expr(_digests(f"`{t}`")) for t in texts})
    return df.withColumns({f"{t}_cells": F.expr(_cells(f"`{t}_digests`", WIDTH)) for t in texts})


def fingerprint(text: str):
    """The sketch of a text column prepared by ``sketched``, as a string; equal texts have equal ones."""
    return F.expr(f"array_join(transform(`{text}_cells`, c -> concat(hex(c.n), '.', hex(c.key))), ':')")


def likeness(text: str, other: str):
    """Share of distinct paragraphs that two texts have in common (0 to 1), recovered from their sketches."""
    a, b = f"`{text}_digests`", f"`{other}_digests`"
    counts = f"coalesce({_difference(f'`{text}_cells`', f'`{other}_cells`', WIDTH)}, {_sharded(a, b)})"
    return F.expr(f"""transform(array({counts}), x -> if(size({a}) + x.b = 0, 1d, (size({a}) - x.a) / (size({a}) + x.b)))[0]""")


def version_likeness(versions: DataFrame, *kept: str) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    Takes ``doc_id, text, edited, next`` and returns ``doc_id``, the columns named
    in ``kept``, ``fingerprint, edited_fingerprint, near_edited, near_next``: the
    text against its edited version and against another text.
    """
    return sketched(versions, ["text", "edited", "next"]).select(
        "doc_id", *kept, fingerprint("text").alias("fingerprint"), fingerprint("edited").alias("edited_fingerprint"),
        likeness("text", "edited").alias("near_edited"), likeness("text", "next").alias("near_next"))
