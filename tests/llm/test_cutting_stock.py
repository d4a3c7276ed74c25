"""Cutting-stock packing: its linear program, its plan, and that every document can be rebuilt from its pieces."""

import random

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import cutting_stock, tokens

RNG = random.Random(4)
#: Extra columns with names that the operator uses itself.
SCHEMA = "doc_id bigint, text string, length int, ids binary, part string"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, 3, b"x", "y") for i, t in rows], SCHEMA)


def words(n):
    return " ".join(RNG.choice(["stone", "river", "cloud", "green"]) for _ in range(n))


def test_generated_columns_reach_the_optimum():
    # Classes of 1 to 12 in sequences of 12. All documents fit exactly, so the optimum is their sum over 12.
    counts = np.array([0, 0, 40, 40, 0, 10, 0, 20, 0, 0, 0, 7])  # 3+3+3+3, 4+8, 4+4+4, 6+6, 12
    columns = cutting_stock.generate_columns(counts)
    assert all(sum(pattern) == 12 for _, pattern in columns)
    used = np.zeros(13)
    for times, pattern in columns:
        for c in pattern:
            used[c] += times
    assert (used[1:] <= counts + 1e-6).all()
    assert sum(times for times, _ in columns) > 0.998 * (counts @ np.arange(1, 13)) / 12


def test_plan_fills_sequences_exactly_and_leaves_little():
    counts = np.zeros(2049, np.int64)
    for _ in range(20_000):
        counts[min(int(RNG.lognormvariate(6, 1)) + 1, 2048)] += 1
    plan, left = cutting_stock.plan_sequences(counts)
    used = left.copy()
    for times, lengths in plan:
        assert times > 0 and lengths.sum() == 2048
        np.add.at(used, lengths, times)
    assert (used == counts).all() and left.sum() < 0.1 * counts.sum()


def test_documents_are_rebuilt_without_padding(spark):
    rows = [*enumerate([None, "", " \n\t", "x", "漢字 𝕏", words(9000), words(9000)]), (None, "no id"), (3, "twice"), (3, "twice")]
    rows += [(100 + n, words(RNG.randrange(1, 200))) for n in range(400)]
    pieces = cutting_stock.numbered_pieces(docs_of(spark, rows).repartition(5), 256, end=1)
    got = cutting_stock.pack_by_patterns(pieces, 256).toPandas()
    encode = tokens.encoder(tokens.rank_file())
    text = dict(rows)
    for doc_id, own in got.sort_values("start").groupby("doc_id"):
        if doc_id != 3:
            assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*encode(text[doc_id] or ""), 1]
            assert own.length.sum() == own.doc_tokens.iloc[0]
    assert got.length.sum() == sum(len(encode(t or "")) + 1 for _, t in rows) and (got.ids.map(len) == 4 * got.length).all()
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        total = int(own.length.sum())
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and total <= 256 and total & (total - 1) == 0
    assert (got.groupby("sequence_id").length.sum() < 256).sum() < 9  # only the last sequence is split up


def test_empty_table(spark):
    pieces = cutting_stock.numbered_pieces(docs_of(spark, [(1, "x")]).where(F.lit(False)), 256, end=1)
    assert cutting_stock.pack_by_patterns(pieces, 256).count() == 0
