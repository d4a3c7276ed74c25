"""Whitening against NumPy on small vectors, odd rows included."""

import numpy as np
import pytest

from shoplens.llm import whitening

SCHEMA = "vec_id bigint, vector array<bigint>, deviation int, whitened string"  # with names that results use


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    x[100:200] = x[7]  # copies count once in the fit
    rows = [*enumerate(x.tolist()), (None, x[3].tolist()), (900, None), (901, [1, None, 3, 4, 5, 6])]
    got = whitening.whitened(frame(spark, rows), 4).toPandas()
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(0)
    variance, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = ((x - mean) @ axes / np.sqrt(variance))[:, ::-1][:, :4]
    named = got[got.vec_id.notna()]
    found = named.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(found * np.sign((found * want).sum(0)) - want).max() < 1e-9
    assert sorted(got.n.unique()) == [n] and len(got) == 4 * 301 and got.identity_error.max() < 1e-9
    assert got.groupby("component").explained.first().to_numpy() == pytest.approx(variance[::-1][:4] / variance.sum())
    total = distinct.sum(0).tolist()
    for i, own in named.groupby("vec_id").deviation.first().items():
        assert own == sum((n * a - s) ** 2 for a, s in zip(x[int(i)].tolist(), total, strict=True))


def test_covariances_of_huge_numbers_are_exact():
    x = np.array([[3_000_000_000, -5], [-3_000_000_000, 7], [2_999_999_999, 1]])
    squares = [int(v) for v in whitening.polarised_squares(x)]
    assert squares == [sum(a * a for a in x[:, 0].tolist()), sum((a + b) ** 2 for a, b in x.tolist()), 25 + 49 + 1]
    matrix = whitening.covariances(3, [int(v) for v in x.sum(0)], squares)
    assert matrix == pytest.approx(np.cov(x.T.astype(float), bias=True), rel=1e-12)


def test_vectors_without_spread(spark):
    assert whitening.whitened(frame(spark, []), 4).count() == 0
    assert whitening.whitened(frame(spark, [(1, None), (2, [None])]), 4).count() == 0
    assert whitening.whitened(frame(spark, [(1, [4, 5]), (2, [4, 5])]), 4).count() == 0
    line = whitening.whitened(frame(spark, [(1, [0, 8]), (2, [2]), (3, [4, 8])]), 4, missing=8).collect()
    assert [(r.vec_id, r.component) for r in line] == [(1, 1), (2, 1), (3, 1)]  # only one direction has any
    far = whitening.whitened(frame(spark, [(1, [0]), (2, [2**40]), (3, [5])]), 1).collect()
    assert {r.deviation for r in far} == {None}  # beyond 64 bits
