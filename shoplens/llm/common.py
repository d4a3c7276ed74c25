"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.workspace import _hadoop_path, root_dir, table_path

#: Rows handed to Python at once. Whole texts make rows large, and Spark and Python both hold a batch.
BATCH_ROWS = 512
#: Most rows of a table that is broadcast to rank pieces, about 50 MB in memory.
BROADCAST_ROWS = 1_000_000
#: Folders written inside ``temporary_tables``, innermost last.
_WRITTEN: list[list[str]] = []


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """An input table of a dataset folder."""
    return spark.read.parquet(table_path(base_dir, name))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python at most ``BATCH_ROWS`` rows at once in jobs that run inside this block."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(min(int(usual), BATCH_ROWS) if int(usual) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and return it read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run. Each
    call writes to a folder of its own.
    """
    spark = df.sparkSession
    path = f"{root_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    with small_batches(spark):
        df.write.parquet(path)
    if _WRITTEN:
        _WRITTEN[-1].append(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete every table that ``stored`` writes inside this block when the block ends.

    Gives the list of their folders, latest last; one taken off the list stays.
    """
    _WRITTEN.append([])
    try:
        yield _WRITTEN[-1]
    finally:
        for path in _WRITTEN.pop():
            fs, folder = _hadoop_path(spark, path)
            fs.delete(folder, True)


def ranked_by_length(pieces: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Add ``rank``, a piece's place from 0 among those of its length, and count the pieces of each length.

    ``pieces`` is a stored table whose tasks counted their own pieces of each
    length: ``part`` is the task, ``nth`` the count. So only the counts are
    sorted, and pieces stay where they are while the counts are few enough to
    send to every task.
    """
    held = pieces.groupBy("part", "length").agg(F.count("*").alias("held"))
    lengths = held.groupBy("length").agg(F.sum("held").alias("held"), F.count("*").alias("parts")).collect()
    order = Window.partitionBy("length").orderBy("part")
    before = held.select("part", "length", (F.sum("held").over(order) - F.col("held")).alias("before"))
    if sum(r.parts for r in lengths) <= BROADCAST_ROWS:
        before = F.broadcast(before)
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("nth") + F.col("before"))
    return ranked.drop("part", "nth", "before"), {int(r.length): int(r.held) for r in lengths}


def fold(doc_id: Column, folds: int) -> Column:
    """The cross-validation fold of an id: CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def drawn_texts(docs: DataFrame, known: DataFrame, rows_per_label: int) -> DataFrame:
    """At most ``rows_per_label`` documents of each label: ``text``, ``label``.

    ``known`` holds ``doc_id`` and ``label``. Ids are drawn in hash order, so
    the draw does not depend on partitioning, and texts are read only for the
    drawn ids, whose number is bounded. Null ids and labels are left out; an id
    labelled twice counts once, with its highest label.
    """
    ids = known.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    # Low hashes alone are sorted: about twice as many as are drawn, however many rows a label has.
    held = ids.groupBy("label").agg(F.count("*").alias("held"))  # one row per label
    share = (2 * rows_per_label + 100) / F.col("held")
    ids = ids.join(F.broadcast(held), "label").where(
        F.xxhash64("doc_id") / 2.0**63 <= 2 * share - 1).drop("held")
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = ids.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows_per_label).drop("nth")
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")


def fit_logistic(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, y: np.ndarray, n_cols: int,
                 l2: float, steps: int = 300, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-regularised logistic regression on sparse rows (Adam on the full batch)."""
    w = np.zeros(n_cols + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    share = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    w[-1] = np.log(share / (1 - share))
    for t in range(1, steps + 1):
        z = np.bincount(rows, weights=w[cols] * values, minlength=len(y)) + w[-1]
        err = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / max(len(y), 1)
        g = np.append(np.bincount(cols, weights=err[rows] * values, minlength=n_cols) + l2 * w[:-1], err.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-9)
    return w[:-1], float(w[-1])
