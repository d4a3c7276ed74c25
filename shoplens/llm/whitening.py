"""Embedding whitening through polarised covariances.

Whitened vectors have uncorrelated components of equal spread. That needs the
covariance of every pair of dimensions, and here each comes from variances
alone: ``2 cov(a, b) = var(a + b) - var(a) - var(b)``. Every task sums the
squares of each centred dimension and of each sum of two centred dimensions.
Vectors are whole numbers, so all sums are exact and do not depend on how the
table is partitioned; the covariance matrix is only then rounded, and its
eigenvectors are the directions to project on.

The matrix is fitted on distinct vectors, so copies do not count twice, and all
rows are whitened. What reaches the driver grows with the square of the number
of dimensions, not with the table.

Null vectors and those with a null component take no part; a shorter vector
counts as padded with ``missing``. Directions in which all vectors agree have no
spread to scale and are left out, so a table of equal vectors, like an empty
one, gives no rows. Repeated rows and null ids are whitened like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored, table

#: Vectors handled at once inside a task.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """``axes`` holds one unit eigenvector per column, by falling ``variance``; ``total`` is the sum of all variances."""
    n: int
    sums: list[int]
    axes: np.ndarray
    variance: np.ndarray
    total: float


def _rows(vectors: pd.Series, width: int) -> np.ndarray:
    return np.array(list(vectors), np.int64).reshape(len(vectors), width)


def _exact(x: np.ndarray, largest: int) -> np.ndarray:
    """Whole numbers whose sums cannot overflow: 64 bits where they do, else of any size."""
    return x if largest * len(x) < 2**63 else x.astype(object)


def polarised_squares(x: np.ndarray) -> np.ndarray:
    """Sums over all rows of ``x[a] ** 2`` and, for every pair of columns, ``(x[a] + x[b]) ** 2``: row by row of the upper triangle."""
    x = _exact(x, 4 * int(np.abs(x).max(initial=0)) ** 2)
    return np.concatenate([((x[:, a:] + np.where(np.arange(x.shape[1] - a), x[:, a:a + 1], 0)) ** 2).sum(0)
                           for a in range(x.shape[1])])


def covariances(n: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from exact sums and polarised squares of the same numbers."""
    width = len(sums)
    a, b = np.triu_indices(width)
    variance = [Fraction(s, n) - Fraction(sums[i] + (sums[j] if i != j else 0), n) ** 2
                for i, j, s in zip(a.tolist(), b.tolist(), squares, strict=True)]
    own = [v for i, j, v in zip(a, b, variance, strict=True) if i == j]
    out = np.zeros((width, width))
    for i, j, v in zip(a, b, variance, strict=True):
        out[i, j] = out[j, i] = float(v if i == j else (v - own[i] - own[j]) / 2)
    return out


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Whitening of the distinct ``vector`` arrays, all of one length; None when there are fewer than two."""
    shape = vectors.agg(F.max(F.size("vector")).alias("width"), F.count("*").alias("n")).first()
    if not shape.width:
        return None
    width, n = shape.width, shape.n
    total = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect()  # one row per dimension
    sums = [0] * width
    for r in total:
        sums[r["at"]] = int(r["x"])
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)  # leaves less than 1 to correct for

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = 0
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                held = held + polarised_squares(_rows(batch.vector[start:start + ROWS], width) - centre).astype(object)
        if not isinstance(held, int):
            yield pd.DataFrame({"at": np.arange(len(held)), "x": list(map(str, held))})

    found = vectors.select("vector").mapInPandas(squares, "at int, x string").groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect()  # one row per pair of dimensions
    matrix = covariances(n, [s - n * int(c) for s, c in zip(sums, centre, strict=True)],
                         [int(r["x"]) for r in sorted(found, key=lambda r: r["at"])])
    variance, axes = np.linalg.eigh(matrix)
    variance, axes = variance[::-1], axes[:, ::-1]
    kept = np.flatnonzero(variance > variance[0] * width * np.finfo(float).eps)[:components] if variance[0] > 0 else []
    return Whitening(n, sums, axes[:, kept], variance[kept], float(np.trace(matrix))) if len(kept) else None


def whitener(spark: SparkSession, model: Whitening):
    """A column function from whole-number vectors to ``whitened`` components and their ``deviation``.

    ``deviation`` is the squared distance to the mean, times ``n`` squared: a
    whole number, null where it takes more than 64 bits.
    """
    shared = spark.sparkContext.broadcast((model.n, model.sums, model.axes / np.sqrt(model.variance)))

    @F.pandas_udf("whitened array<double>, deviation bigint")
    def whiten(vectors: pd.Series) -> pd.DataFrame:
        n, sums, axes = shared.value
        whole = np.array([s // n for s in sums], np.int64)
        rest = np.array([s % n for s in sums], np.int64)  # the mean is whole + rest / n
        x = _rows(vectors, len(sums)) - whole
        away = x - rest / n
        far = (away**2).sum(1) * float(n) ** 2 > 9.2e18
        exact = ((x * n - rest) ** 2).sum(1)  # right where it fits, as 64-bit sums wrap around
        return pd.DataFrame({"whitened": list(away @ axes), "deviation": pd.Series(exact, dtype="Int64").mask(far)})

    return whiten


def identity_error(vectors: DataFrame, whiten, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity matrix: its largest absolute difference."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            z = np.vstack(batch.z)
            z = np.column_stack([np.ones(len(z)), z])
            yield pd.DataFrame({"at": np.arange(z.shape[1] ** 2), "x": (z.T @ z).ravel()})

    rows = vectors.select(whiten("vector")["whitened"].alias("z")).mapInPandas(moments, "at int, x double").groupBy(
        "at").agg(F.sum("x").alias("x")).collect()  # one row per pair of components
    m = np.array([r["x"] for r in sorted(rows, key=lambda r: r["at"])]).reshape(components + 1, -1)
    m /= m[0, 0]
    return float(np.abs(m[1:, 1:] - np.outer(m[0, 1:], m[0, 1:]) - np.eye(components)).max())


def whitened(vectors: DataFrame, components: int, missing: int = 0) -> DataFrame:
    """Components of every vector: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` holds ``vec_id`` and ``vector`` (array of bigint). ``n`` distinct
    vectors were fitted; ``explained`` is the component's share of all variance.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "vector").where("vector is not null and not exists(vector, x -> x is null)")
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    usable = usable.withColumn("vector", F.expr(f"concat(vector, array_repeat({missing}L, {width} - size(vector)))"))
    distinct = stored(usable.select("vector").distinct(), "distinct-vectors")
    model = fit(distinct, components)
    if model is None:
        return usable.limit(0).selectExpr("vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained",
                                          "0D identity_error")
    whiten = whitener(spark, model)
    error = identity_error(distinct, whiten, len(model.variance))
    share = F.array(*(F.lit(float(v / model.total)) for v in model.variance))
    return (usable.select("vec_id", whiten("vector").alias("got"))
            .select("vec_id", "got.deviation", F.posexplode("got.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", share[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def _whole(x: Column) -> Column:
    return F.floor(x.cast("double") * 64).cast("bigint") + 1_000_000


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings, for clustering and for comparing by plain distance.

    Components become whole numbers first (64 steps a unit). Vectors with a
    null or non-finite component are left out, also if beyond 2**52.
    """
    fine = F.expr("forall(embedding, x -> x is not null and abs(x) < 4503599627370496D)")
    rows = table(spark, base_dir, "embeddings").select("vec_id", F.when(fine, F.transform("embedding", _whole)).alias("vector"))
    return whitened(rows, 16, missing=1_000_000)
